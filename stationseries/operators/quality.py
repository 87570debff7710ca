"""Data-quality reports over delivered daily files: yield, order, repeats, gaps and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.functions.dates import DEFAULT_CUTOFF, DEFAULT_PIVOT
from stationseries.operators import observations, series
from stationseries.sources.tables import MEASURES


def ingest_profile(daily: DataFrame, pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per delivered file: stored rows, distinct lines, repeats, date yield and span, usability."""
    stored = daily.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_stored"))
    lines = observations.standardize_dates(daily, pivot, cutoff).groupBy("file_id").agg(
        F.max("station_id").alias("station_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("date").alias("n_valid_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return (lines.join(stored, "file_id")
            .select("station_id", "file_id", "n_stored", "n_rows",
                    (F.col("n_stored") - F.col("n_rows")).alias("n_repeated"),
                    "n_valid_dates", "first_date", "last_date",
                    (F.col("n_valid_dates") > 0).alias("usable")))


def head_sample(daily: DataFrame, n: int = 5, n_undated: int = 10, pivot: int = DEFAULT_PIVOT,
                cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """The first ``n`` raw date texts of each file in file order, ``n_undated`` when none parses."""
    lines = observations.standardize_dates(daily, pivot, cutoff)
    dated = lines.groupBy("file_id").agg((F.count("date") > 0).alias("_any"))
    head = series.top_per_group(lines.select("file_id", "row_pos", "date_raw"), ["file_id"],
                                [F.col("row_pos")], max(n, n_undated))
    return (head.join(dated, "file_id")
            .filter(F.col("_rank") <= F.when(F.col("_any"), F.lit(n)).otherwise(F.lit(n_undated)))
            .select("file_id", "row_pos", "date_raw"))


def century_order_audit(daily: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
                        pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Dated lines whose date is earlier than that of the nearest preceding dated line in file order."""
    dated = observations.dated_lines(daily, pivot, cutoff).select("file_id", "row_pos", "date")
    prev = series.with_previous(dated, ["file_id"], "row_pos", ["date"], chunk_rows)
    return (prev.filter(F.col("date") < F.col("prev_date"))
            .select("file_id", "row_pos", "date", "prev_date",
                    F.datediff("prev_date", "date").cast("bigint").alias("days_back")))


def duplicate_dates(daily: DataFrame, pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Dates held by two or more distinct lines of the same file."""
    return (observations.dated_lines(daily, pivot, cutoff)
            .groupBy("file_id", "date")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("row_pos").alias("first_row_pos"),
                 F.max("row_pos").alias("last_row_pos"))
            .filter(F.col("n_lines") >= 2))


def date_gap_report(daily: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
                    pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Runs of missing days between consecutive dated lines of each file, in date order."""
    ordered = observations.chronological_order(daily, pivot, cutoff)
    prev = series.with_previous(ordered, ["file_id"], "seq", ["date"], chunk_rows)
    gap = F.datediff("date", "prev_date")
    return (prev.filter(gap > 1)
            .select("file_id", "row_pos", F.col("prev_date").alias("gap_start"), F.col("date").alias("gap_end"),
                    (gap - 1).cast("bigint").alias("missing_days")))


def repair_audit(daily: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
                 pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """How often each repair rule fired per file, and how much humidity stayed missing."""
    from stationseries.functions.measures import impute_t, repair_tmax
    ordered = observations.chronological_order(daily, pivot, cutoff, keep_measures=True)
    t, tmax, tmin = F.col("T"), F.col("Tmax"), F.col("Tmin")
    flags = (ordered
             .withColumn("_r1", F.coalesce(tmax < tmin, F.lit(False)))
             .withColumn("_tmax1", repair_tmax(t, tmax, tmin))
             .withColumn("_r2", F.coalesce(t.isNull() & (F.col("_tmax1") > tmin), F.lit(False)))
             .withColumn("_t2", impute_t(t, F.col("_tmax1"), tmin))
             .withColumn("_r3", F.coalesce(tmin.isNull() | ((F.col("_tmax1") > F.col("_t2")) & (tmin > F.col("_t2"))),
                                           F.lit(False)))
             .withColumn("_rh_missing", F.col("RH").isNull())
             .withColumn("_p_missing", F.col("Precipitation").isNull()))
    filled = series.fill_forward(flags, ["file_id"], "seq", ["RH"], chunk_rows, prefix="_filled_")
    return filled.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_dated"),
        F.count_if("_r1").alias("n_tmax_fixed"),
        F.count_if("_r2").alias("n_t_imputed"),
        F.count_if("_r3").alias("n_tmin_fixed"),
        F.count_if("_p_missing").alias("n_precip_filled"),
        F.count_if(F.col("_rh_missing") & F.col("_filled_RH").isNotNull()).alias("n_rh_filled"),
        F.count_if(F.col("_filled_RH").isNull()).alias("n_rh_unfilled"),
    )


def value_ranges(repaired: DataFrame) -> DataFrame:
    """Least and greatest repaired value of each measure per file, nulls skipped."""
    aggs = []
    for m in MEASURES:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    return repaired.groupBy("file_id").agg(*aggs)


def null_counts(repaired: DataFrame) -> DataFrame:
    """Nulls left in each measure per file after repair."""
    return repaired.groupBy("file_id").agg(*[F.count_if(F.col(m).isNull()).alias(f"nulls_{m}") for m in MEASURES])


def late_deliveries(profile: DataFrame, files: DataFrame, min_days: int = 365) -> DataFrame:
    """Usable files received more than ``min_days`` after the midnight starting their last day."""
    start = F.col("last_date").cast("timestamp_ntz")
    return (profile.filter("usable").select("file_id", "last_date")
            .join(files.select("file_id", "station_id", "received_at"), "file_id")
            .filter(F.col("received_at") > start + F.make_dt_interval(F.lit(min_days)))
            .select("file_id", "station_id", "last_date", "received_at",
                    F.timestamp_diff("DAY", start, F.col("received_at")).cast("bigint").alias("lag_days")))


# --- the same reports as SQL (DuckDB dialect), over views named like the tables -------------

INGEST_PROFILE_SQL = "WITH " + observations.LINES_CTE + """,
stored AS (SELECT file_id, count(*) AS n_stored FROM daily_obs GROUP BY file_id)
SELECT max(s.station_id) AS station_id, s.file_id, max(st.n_stored) AS n_stored, count(*) AS n_rows,
  max(st.n_stored) - count(*) AS n_repeated, count(s.date) AS n_valid_dates,
  min(s.date) AS first_date, max(s.date) AS last_date, count(s.date) > 0 AS usable
FROM standardized s JOIN stored st USING (file_id)
GROUP BY s.file_id
"""

DUPLICATE_DATES_SQL = "WITH " + observations.LINES_CTE + """
SELECT file_id, date, count(*) AS n_lines, min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos
FROM standardized WHERE date IS NOT NULL
GROUP BY file_id, date HAVING count(*) >= 2
"""

HEAD_SAMPLE_SQL = "WITH " + observations.LINES_CTE + """,
ranked AS (
  SELECT file_id, row_pos, date_raw,
    row_number() OVER (PARTITION BY file_id ORDER BY row_pos) AS r,
    count(date) OVER (PARTITION BY file_id) AS n_dated
  FROM standardized
)
SELECT file_id, row_pos, date_raw FROM ranked WHERE r <= CASE WHEN n_dated > 0 THEN 5 ELSE 10 END
"""

CENTURY_ORDER_AUDIT_SQL = "WITH " + observations.LINES_CTE + """,
prev AS (
  SELECT file_id, row_pos, date, lag(date) OVER (PARTITION BY file_id ORDER BY row_pos) AS prev_date
  FROM standardized WHERE date IS NOT NULL
)
SELECT file_id, row_pos, date, prev_date, CAST(prev_date - date AS BIGINT) AS days_back
FROM prev WHERE date < prev_date
"""

DATE_GAP_REPORT_SQL = "WITH " + observations.LINES_CTE + """,
prev AS (SELECT file_id, row_pos, date, lag(date) OVER (PARTITION BY file_id ORDER BY seq) AS prev_date FROM ordered)
SELECT file_id, row_pos, prev_date AS gap_start, date AS gap_end, CAST(date - prev_date - 1 AS BIGINT) AS missing_days
FROM prev WHERE date - prev_date > 1
"""

VALUE_RANGES_SQL = "WITH " + observations.LINES_CTE + """
SELECT file_id, min(T) AS min_T, max(T) AS max_T, min(Tmax) AS min_Tmax, max(Tmax) AS max_Tmax,
  min(Tmin) AS min_Tmin, max(Tmin) AS max_Tmin, min(RH) AS min_RH, max(RH) AS max_RH,
  min(Precipitation) AS min_Precipitation, max(Precipitation) AS max_Precipitation
FROM repaired GROUP BY file_id
"""

NULL_COUNTS_SQL = "WITH " + observations.LINES_CTE + """
SELECT file_id, count(*) FILTER (WHERE T IS NULL) AS nulls_T, count(*) FILTER (WHERE Tmax IS NULL) AS nulls_Tmax,
  count(*) FILTER (WHERE Tmin IS NULL) AS nulls_Tmin, count(*) FILTER (WHERE RH IS NULL) AS nulls_RH,
  count(*) FILTER (WHERE Precipitation IS NULL) AS nulls_Precipitation
FROM repaired GROUP BY file_id
"""

REPAIR_AUDIT_SQL = "WITH " + observations.LINES_CTE + """,
flags AS (
  SELECT o.file_id, o.seq,
    coalesce(o.Tmax < o.Tmin, false) AS f1,
    coalesce(o.T IS NULL AND r1.Tmax > o.Tmin, false) AS f2,
    coalesce(o.Tmin IS NULL OR (r1.Tmax > r2.T AND o.Tmin > r2.T), false) AS f3,
    o.Precipitation IS NULL AS f4, o.RH IS NULL AS rh_missing, rp.RH IS NULL AS rh_unfilled
  FROM ordered o JOIN r1 USING (file_id, row_pos) JOIN r2 USING (file_id, row_pos) JOIN repaired rp USING (file_id, row_pos)
)
SELECT file_id, count(*) AS n_dated, count(*) FILTER (WHERE f1) AS n_tmax_fixed,
  count(*) FILTER (WHERE f2) AS n_t_imputed, count(*) FILTER (WHERE f3) AS n_tmin_fixed,
  count(*) FILTER (WHERE f4) AS n_precip_filled,
  count(*) FILTER (WHERE rh_missing AND NOT rh_unfilled) AS n_rh_filled,
  count(*) FILTER (WHERE rh_unfilled) AS n_rh_unfilled
FROM flags GROUP BY file_id
"""

LATE_DELIVERIES_SQL = "WITH " + observations.LINES_CTE + """,
profile AS (SELECT file_id, max(date) AS last_date FROM standardized GROUP BY file_id HAVING count(date) > 0)
SELECT p.file_id, f.station_id, p.last_date, f.received_at,
  CAST(floor(date_diff('microsecond', CAST(p.last_date AS TIMESTAMP), f.received_at) / 86400e6) AS BIGINT) AS lag_days
FROM profile p JOIN obs_files f USING (file_id)
WHERE f.received_at > CAST(p.last_date AS TIMESTAMP) + INTERVAL 365 DAY
"""
