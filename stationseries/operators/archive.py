"""One daily series per station from every source, with dates put in the right century.

Delivered files name the period they cover. Two-digit years are resolved by a line's position in its file,
which puts some lines into the wrong century; where the other century lies in the stated period and the
resolved date does not, the other one is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.functions.dates import DEFAULT_PIVOT, date_or_null
from stationseries.operators import observations, series
from stationseries.sources import csv_deliveries
from stationseries.sources.tables import DAILY_OBS, MEASURES

#: Raise it whenever the rules below change, so that kept archives are built anew.
RULES_VERSION = 1
#: The last part of a file's name: the station's digits and the first and last day covered.
PERIOD_PATTERN = r"\Aobs_[0-9]+_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{4})([0-9]{2})([0-9]{2})\.csv\z"
ARCHIVE_COLUMNS = ["station_id", "date", "source", "file_id", "row_pos", *MEASURES]


# --- stated periods ------------------------------------------------------------------------

def stated_periods(files: DataFrame) -> DataFrame:
    """Per file of the register the period that its name states; null unless it states a valid one."""
    name = F.element_at(F.split("file_name", "/", -1), -1)
    parts = [F.regexp_extract(name, PERIOD_PATTERN, i).try_cast("int") for i in range(1, 7)]
    first, last = date_or_null(*parts[:3]), date_or_null(*parts[3:])
    return (files.groupBy("file_id").agg(F.max("file_name").alias("file_name"))
            .select("file_id", F.when(first <= last, first).alias("stated_first"), F.when(first <= last, last).alias("stated_last")))


def other_century(date: Column) -> Column:
    """The same day of the 1900s for a date in the 2000s, and the other way round."""
    return F.add_months(date, F.when(F.year(date) < 2000, 1200).otherwise(-1200))


def in_wrong_century(date: Column, first: Column, last: Column) -> Column:
    """Whether an ambiguous year put the date outside the period, while the other century lies within.

    Only years 1 to pivot - 1 of a century are ambiguous. Null without a date or a period.
    """
    ambiguous = (F.year(date) % 100).between(1, DEFAULT_PIVOT - 1)
    return ambiguous & ~date.between(first, last) & other_century(date).between(first, last)


def delivery_reconciliation(files: DataFrame, daily: DataFrame, lines: DataFrame) -> DataFrame:
    """Every file of the register, the daily lines or the raw lines, with what is there and what is misdated.

    All three sides are reduced to one row per file before they meet.
    """
    register = stated_periods(files).withColumn("registered", F.lit(True))
    date, first, last = F.col("date"), F.col("stated_first"), F.col("stated_last")
    daily_side = (observations.standardize_dates(daily).join(register.drop("registered"), "file_id", "left").groupBy("file_id")
                  .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(~date.between(first, last)).alias("n_outside"),
                       F.count_if(in_wrong_century(date, first, last)).alias("n_wrong_century")))
    raw_side = csv_deliveries.header_validation(lines).select("file_id", F.col("n_data_lines").alias("n_raw_lines"))
    joined = register.join(daily_side, "file_id", "full").join(raw_side, "file_id", "full")

    def or_zero(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).alias(column)

    def if_stated(column: str) -> Column:
        return F.when(first.isNotNull(), F.coalesce(column, F.lit(0))).alias(column)

    return joined.select("file_id", F.coalesce("registered", F.lit(False)).alias("registered"), or_zero("n_lines"), or_zero("n_raw_lines"),
                         "stated_first", "stated_last", if_stated("n_outside"), if_stated("n_wrong_century"))


# --- the archive ---------------------------------------------------------------------------

def delivered_lines(daily: DataFrame, parsed: DataFrame, files: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Repaired lines of all daily files and of the parsed CSV deliveries that are not among them."""
    others = parsed.join(daily.select("file_id").distinct(), "file_id", "left_anti")
    names = DAILY_OBS.fieldNames()
    date, first, last = F.col("date"), F.col("stated_first"), F.col("stated_last")
    dated = (observations.dated_lines(daily.select(names).unionByName(others.select(names)), distinct=False)
             .join(stated_periods(files), "file_id", "left")
             .withColumn("date", F.when(in_wrong_century(date, first, last), other_century(date)).otherwise(date)))
    return observations.repaired_series(dated.select("station_id", "file_id", "row_pos", "date", *MEASURES), observations.FILE_KEYS,
                                        copies=True, chunk_rows=chunk_rows)


def telemetry_days(rollup: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Daily values of automatic stations, repaired over all days of each station."""
    return observations.repaired_series(rollup.select("station_id", F.col("day").alias("date"), *MEASURES), ["station_id"], tie=None,
                                        chunk_rows=chunk_rows)


def consolidated_archive(lines: DataFrame, telemetry: DataFrame, files: DataFrame) -> DataFrame:
    """One row per station and date: the line of the file received last, or telemetry where no file has the day.

    A file missing from the register counts as the oldest; ties go to the larger file_id, then to the later
    line. The chosen line counts as a whole, nulls included. Rows without a station are left out. The
    candidates are divided by ranges of station and date, the order in which the archive is kept.
    """
    received = files.groupBy("file_id").agg(F.max("received_at").alias("received_at"))
    delivered = lines.join(received, "file_id", "left").withColumn("delivered", F.lit(True))
    reported = telemetry.select("station_id", "date", *MEASURES).withColumn("delivered", F.lit(False))
    ranked = ["delivered", "received_at", "file_id", "row_pos", *MEASURES]
    return (delivered.unionByName(reported, allowMissingColumns=True).where(F.col("station_id").isNotNull())
            .select("station_id", "date", *ranked).repartitionByRange("station_id", "date")
            .groupBy("station_id", "date").agg(F.max(F.struct(*ranked)).alias("chosen")).select("station_id", "date", "chosen.*")
            .withColumn("source", F.when(F.col("delivered"), "delivery").otherwise("telemetry")).select(*ARCHIVE_COLUMNS))
