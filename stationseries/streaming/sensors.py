"""Hourly automatic-station reports as a stream: de-duplication and daily tables.

Reports arrive late, are re-sent (same ``report_id`` and content, later ``received_at``) and are
sometimes stored twice. The stream is processed in micro-batches with ``foreachBatch``; each batch
is merged into tables partitioned by the observation day:

* ``reports``      one row per ``report_id``, the copy that arrived first (least received_at);
* ``daily``        daily T, extremes, humidity and precipitation per station;
* ``status``       report counts per station, day and normalised status;
* ``late``         reports arriving more than an hour after observation, and the worst delay;
* ``completeness`` share of the day's 24 hours covered by at least one report.

All tables are partitioned by the month of observation. Copies of a report share their
observation time, so a batch only touches the month partitions it carries: those partitions are
read, merged with the batch, saved once, and rewritten with dynamic partition overwrite. Re-running a batch after a failure gives the same tables, so a restart from
the checkpoint neither loses nor double-counts reports.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.operators import series
from stationseries.session import save_round
from stationseries.sources.tables import SENSOR_REPORTS

REPORT_COLUMNS = SENSOR_REPORTS.fieldNames()
LATE_SECONDS = 3600
SILENCE_HOURS = 3.0


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SENSOR_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def first_arrivals(reports: DataFrame) -> DataFrame:
    """One row per report_id: the copy with the least received_at (ties: any equal copy)."""
    pick = F.min_by(F.struct(*REPORT_COLUMNS), F.struct("received_at", "status"))
    return reports.groupBy("report_id").agg(pick.alias("_r")).select("_r.*")


def _finite(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def daily_rollup(reports: DataFrame) -> DataFrame:
    """Daily values per station from de-duplicated reports; null and NaN readings are skipped."""
    return (reports.withColumn("day", F.to_date("observed_at"))
            .groupBy("station_id", "day")
            .agg(F.count_distinct("report_id").alias("n_reports"),
                 F.avg(_finite("temp_c")).alias("T"), F.max(_finite("temp_c")).alias("Tmax"),
                 F.min(_finite("temp_c")).alias("Tmin"), F.avg(_finite("rh_pct")).alias("RH"),
                 F.sum(_finite("precip_mm")).alias("Precipitation")))


def status_summary(reports: DataFrame) -> DataFrame:
    """Report counts per station, day and status, ignoring case and surrounding white space."""
    norm = F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", ""))
    return (reports.withColumn("day", F.to_date("observed_at")).withColumn("status_norm", norm)
            .groupBy("station_id", "day", "status_norm")
            .agg(F.count_distinct("report_id").alias("n_reports")))


def late_arrivals(reports: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    delay = F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("received_at")) / 1e6
    return (reports.withColumn("day", F.to_date("observed_at")).withColumn("_delay", delay)
            .groupBy("station_id", "day")
            .agg(F.count_distinct("report_id").alias("n_reports"),
                 F.count_if(F.col("_delay") > late_seconds).alias("n_late"),
                 F.max("_delay").alias("max_delay_s")))


def nearest_hour(ts) -> F.Column:
    """Round a time without time zone to the nearest full hour, half past rounding up.

    date_trunc would take the time for one of the session's time zone, where an hour may be skipped.
    """
    later = ts + F.expr("INTERVAL 30 MINUTES")
    return later - F.make_dt_interval(mins=F.minute(later), secs=F.date_part(F.lit("SECOND"), later))


def hourly_completeness(reports: DataFrame) -> DataFrame:
    hour = nearest_hour(F.col("observed_at"))
    return (reports.withColumn("_hour", hour).withColumn("day", F.to_date("_hour"))
            .groupBy("station_id", "day")
            .agg(F.count_distinct("_hour").cast("int").alias("n_hours"))
            .withColumn("completeness", F.col("n_hours") / 24.0))


def silence_gaps(reports: DataFrame, hours: float = SILENCE_HOURS, chunk_micros: int = 30 * 86400 * 10**6) -> DataFrame:
    """Consecutive distinct observation times of a station more than ``hours`` apart."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    times = (reports.select("station_id", "observed_at").distinct()
             .withColumn("_t", F.timestamp_diff("MICROSECOND", epoch, F.col("observed_at"))))
    prev = series.with_previous(times, ["station_id"], "_t", ["observed_at"], chunk_micros)
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_observed_at"), F.col("observed_at")) / 3.6e9
    return (prev.withColumn("gap_hours", gap).filter(F.col("gap_hours") > hours)
            .select("station_id", F.col("prev_observed_at").alias("gap_start"),
                    F.col("observed_at").alias("gap_end"), "gap_hours"))


DAY_TABLES = {
    "daily": daily_rollup,
    "status": status_summary,
    "late": late_arrivals,
}


def _month(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def merge_batch(batch: DataFrame, out_dir: str) -> None:
    """Fold one micro-batch into the report table and refresh the month partitions it touches."""
    spark = batch.sparkSession
    out = out_dir.rstrip("/")
    parts = batch.select(_month("observed_at").alias("part")).distinct()
    existing = _read_or_none(spark, f"{out}/reports")
    candidates = batch.select(*REPORT_COLUMNS)
    if existing is not None:
        candidates = candidates.unionByName(existing.join(parts, "part", "left_semi").select(*REPORT_COLUMNS))
    merged = save_round(first_arrivals(candidates).withColumn("part", _month("observed_at")))
    write_parts(merged, f"{out}/reports")
    for name, build in DAY_TABLES.items():
        write_parts(build(merged).withColumn("part", _month("day")), f"{out}/{name}")
    # hours are rounded, so a report late on a month's last day can count toward the next month
    targets = parts.select(F.explode(F.array(
        "part", _month(F.add_months(F.to_date(F.concat("part", F.lit("-01"))), 1)))).alias("part")).distinct()
    sources = targets.select(F.explode(F.array(
        "part", _month(F.add_months(F.to_date(F.concat("part", F.lit("-01"))), -1)))).alias("part")).distinct()
    stored = spark.read.parquet(f"{out}/reports").join(sources, "part", "left_semi")
    done = hourly_completeness(stored).withColumn("part", _month("day")).join(targets, "part", "left_semi")
    write_parts(done, f"{out}/completeness")


def write_parts(df: DataFrame, path: str) -> None:
    """Replace the month partitions present in ``df``; others stay as they are.

    Rows are gathered by month first, so that each folder gets few files; large ones are split."""
    (df.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))


def run_sensor_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every report available at ``source`` (a folder or glob), then stop.

    The checkpoint remembers which input files were processed, so a later run only folds in
    new deliveries."""
    query = (read_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _epoch: merge_batch(batch, out_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table kept by the stream, without its partition column."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").drop("part")
