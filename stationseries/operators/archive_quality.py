"""Tests of every value of the station archive, and the history of merged station-days.

Values less than TOLERANCE apart count as equal throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseries.operators.observations import LINES_CTE
from stationseries.sources.tables import MEASURES

TOLERANCE = 1e-6
#: Raise it whenever the rules below change, so that kept tables are built anew.
RULES_VERSION = 1
TEMPERATURES = ("T", "Tmax", "Tmin")
#: The least and greatest value that each measure can have.
PLAUSIBLE = {"T": (-90.0, 60.0), "Tmax": (-90.0, 60.0), "Tmin": (-90.0, 60.0), "RH": (0.0, 100.0), "Precipitation": (0.0, 1825.0)}


def _below(a: Column, b: Column | float) -> Column:
    return b - a >= TOLERANCE


# --- quality control -----------------------------------------------------------------------

def _fail(df: DataFrame, test: str, failures: dict[str, Column]) -> DataFrame:
    """Judge all values together, then note the test and clear the value where one failed."""
    df = df.withColumns({f"_{measure}": F.coalesce(failed, F.lit(False)) for measure, failed in failures.items()})
    return df.withColumns({f"failed_{m}": F.when(F.col(f"_{m}"), F.lit(f"{m}:{test}")).otherwise(F.col(f"failed_{m}")) for m in failures}
                          | {m: F.when(~F.col(f"_{m}"), F.col(m)) for m in failures}).drop(*(f"_{m}" for m in failures))


def _streak_edges(measure: str) -> tuple[Column, Column]:
    """The date of each row that begins, and of each that ends, a run of consecutive days with the same value."""
    forward, backward = (Window.partitionBy("station_id").orderBy(order) for order in (F.col("date"), F.col("date").desc()))

    def edge(window: Window, step: int) -> Column:
        goes_on = (F.lag("date").over(window) == F.date_add("date", -step)) & (F.abs(F.lag(measure).over(window) - F.col(measure)) < TOLERANCE)
        return F.when(~F.coalesce(goes_on, F.lit(False)), F.col("date"))

    return edge(forward, 1), edge(backward, -1)


def quality_controlled_archive(archive: DataFrame, least_streak: int = 20, spike: float = 25.0) -> DataFrame:
    """The archive with implausible values removed, and what each of them failed.

    The tests run one after another: values outside the possible range, temperatures that stay the same for
    least_streak days, temperatures that leave both neighbouring days by `spike` degrees the same way, and
    temperatures that contradict each other, which both fail. A value that fails is missing in later tests.
    All windows run over one station in date order, at most one row for each calendar day. Stations are divided
    by ranges, the order in which the table is kept.
    """
    days = archive.select("station_id", "date", *MEASURES).repartitionByRange("station_id").withColumns({f"failed_{m}": F.lit(None).cast("string") for m in MEASURES})
    days = _fail(days, "range", {m: _below(F.col(m), low) | (F.col(m) - high >= TOLERANCE) for m, (low, high) in PLAUSIBLE.items()})

    forward, backward = (Window.partitionBy("station_id").orderBy(order) for order in (F.col("date"), F.col("date").desc()))
    edges = {m: _streak_edges(m) for m in TEMPERATURES}
    days = days.withColumns({f"_first_{m}": first for m, (first, _) in edges.items()} | {f"_last_{m}": last for m, (_, last) in edges.items()})
    upto = {name: window.rowsBetween(Window.unboundedPreceding, 0) for name, window in (("first", forward), ("last", backward))}
    days = days.withColumns({f"_{end}_{m}": F.last(f"_{end}_{m}", ignorenulls=True).over(window) for m in TEMPERATURES for end, window in upto.items()})
    days = _fail(days, "streak", {m: F.col(m).isNotNull() & (F.datediff(f"_last_{m}", f"_first_{m}") + 1 >= least_streak) for m in TEMPERATURES})
    days = days.drop(*(f"_{end}_{m}" for m in TEMPERATURES for end in upto))

    def neighbour(m: str, window: Window, step: int) -> Column:
        return F.when(F.lag("date").over(window) == F.date_add("date", -step), F.lag(m).over(window))

    days = days.withColumns({f"_{side}_{m}": neighbour(m, window, step) for m in TEMPERATURES
                             for side, window, step in (("before", forward, 1), ("after", backward, -1))})

    def stands_out(m: str) -> Column:
        before, after = F.col(m) - F.col(f"_before_{m}"), F.col(m) - F.col(f"_after_{m}")
        return (F.least(before, after) > spike - TOLERANCE) | (F.greatest(before, after) < TOLERANCE - spike)

    # least and greatest skip nulls, but a spike needs both neighbours.
    days = _fail(days, "spike", {m: F.col(f"_before_{m}").isNotNull() & F.col(f"_after_{m}").isNotNull() & stands_out(m) for m in TEMPERATURES})

    def contradicts(low: str, high: str) -> Column:
        return F.coalesce(_below(F.col(high), F.col(low)), F.lit(False))

    mean_high, mean_low, inverted = contradicts("T", "Tmax"), contradicts("Tmin", "T"), contradicts("Tmin", "Tmax")
    days = _fail(days, "extremes", {"T": mean_high | mean_low, "Tmax": mean_high | inverted, "Tmin": mean_low | inverted})
    failed = F.concat_ws(",", *(f"failed_{m}" for m in MEASURES))
    return days.select("station_id", "date", *MEASURES, F.when(failed != "", failed).alias("failed"))


# --- history -------------------------------------------------------------------------------

def station_day_history(repaired: DataFrame, files: DataFrame) -> DataFrame:
    """Every state that each merged station-day has had, with the time for which it held.

    Of the files received at one instant only the one with the largest file_id counts, and of its lines for a
    date the last one. Files missing from the register count as received together before all others. A
    delivery starts a new version if any measure differs from the delivery before it. Lines are divided by ranges
    of station and date once, which serves every step and the order in which the table is kept.
    """
    received = files.groupBy("file_id").agg(F.max("received_at").alias("received_at"))
    lines = repaired.join(received, "file_id", "left").select("station_id", "date", "received_at", "file_id", "row_pos", *MEASURES)
    deliveries = (lines.repartitionByRange("station_id", "date").groupBy("station_id", "date", "received_at")
                  .agg(F.max(F.struct("file_id", "row_pos", *MEASURES)).alias("line"))
                  .select("station_id", "date", F.col("received_at").alias("valid_from"), "line.*"))
    order = Window.partitionBy("station_id", "date").orderBy(F.col("valid_from").asc_nulls_first())
    changed = F.row_number().over(order) == 1
    for m in MEASURES:
        before = F.lag(m).over(order)
        changed |= F.coalesce(F.abs(before - F.col(m)) >= TOLERANCE, before.isNull() != F.col(m).isNull())
    versions = deliveries.withColumn("_changed", changed).where("_changed")
    return versions.select("station_id", "date", F.row_number().over(order).cast("long").alias("version"), "valid_from",
                           F.lead("valid_from").over(order).alias("valid_to"), "file_id", "row_pos", *MEASURES)


#: The history in SQL (DuckDB dialect), over views named daily_obs and obs_files.
STATION_DAY_HISTORY_SQL = "WITH " + LINES_CTE + f""",
deliveries AS (
  SELECT r.*, f.received_at FROM repaired r LEFT JOIN obs_files f USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY r.station_id, r.date, f.received_at ORDER BY r.file_id DESC, r.row_pos DESC) = 1
), compared AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(
      f"coalesce(abs({m} - lag({m}) OVER w) >= 1e-6, ({m} IS NULL) <> (lag({m}) OVER w IS NULL))" for m in MEASURES)} AS changed
  FROM deliveries WINDOW w AS (PARTITION BY station_id, date ORDER BY received_at NULLS FIRST)
)
SELECT station_id, date, row_number() OVER w AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
  file_id, row_pos, {", ".join(MEASURES)}
FROM compared WHERE changed WINDOW w AS (PARTITION BY station_id, date ORDER BY received_at NULLS FIRST)
"""
