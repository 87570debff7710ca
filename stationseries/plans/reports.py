"""Reports over the feature table and the repaired series: extremes, runs, losses, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.operators import series
from stationseries.plans.features import CLIMATE_FEATURE_TABLE_SQL, TARGET


def most_unstable_days(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows of each file with the highest published index (then DATE, row_pos)."""
    top = series.top_per_group(features, ["file_id"],
                               [F.col(TARGET).desc(), F.col("DATE"), F.col("row_pos")], n)
    return top.select("file_id", F.col("_rank").cast("int").alias("rank"), "row_pos", "DATE", TARGET)


def wettest_seven_day_stretch(signals: DataFrame) -> DataFrame:
    """Per file, the line ending the wettest run of seven consecutive dated lines."""
    best = series.top_per_group(signals.filter(F.col("precip_sum7").isNotNull()), ["file_id"],
                                [F.col("precip_sum7").desc(), F.col("seq")], 1)
    return best.select("file_id", F.col("row_pos").alias("end_row_pos"), F.col("date_lag6").alias("start_date"),
                       F.col("date").alias("end_date"), "precip_sum7")


def dry_spells(repaired: DataFrame, threshold: float = 0.5,
               chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per file, the longest run of consecutive dry lines (ties by earliest start)."""
    dry = repaired.select("file_id", "seq", "date", (F.col("Precipitation") <= threshold).alias("_dry"))
    prev = series.with_previous(dry, ["file_id"], "seq", ["_dry"], chunk_rows)
    starts = prev.withColumn("_run_start",
                             F.when(F.col("_dry") & ~F.coalesce(F.col("prev__dry"), F.lit(False)), F.col("seq")))
    runs = (series.fill_forward(starts, ["file_id"], "seq", ["_run_start"], chunk_rows)
            .filter(F.col("_dry"))
            .groupBy("file_id", "_run_start")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("date").alias("_first"),
                 F.max_by("date", "seq").alias("end_date"), F.min_by("date", "seq").alias("start_date")))
    best = series.top_per_group(runs, ["file_id"], [F.col("n_lines").desc(), F.col("_run_start")], 1)
    return best.select("file_id", "n_lines", "start_date", "end_date")


def complete_case_losses(repaired: DataFrame, features: DataFrame) -> DataFrame:
    """Per file: dated lines, rows kept by the feature table and rows dropped for incomplete features."""
    dated = repaired.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_dated"))
    kept = features.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_kept"))
    return (dated.join(kept, "file_id", "left")
            .select("file_id", "n_dated", F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"))
            .withColumn("n_dropped", F.col("n_dated") - F.col("n_kept")))


def dataset_summary(features: DataFrame, n_features: int = 25) -> DataFrame:
    """Per file: size, date span and index range of the finished feature table."""
    return features.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(n_features).alias("n_features"),
        F.min(F.to_date("DATE")).alias("first_date"),
        F.max(F.to_date("DATE")).alias("last_date"),
        F.min(TARGET).alias("cii_min"),
        F.max(TARGET).alias("cii_max"),
    )


# --- the same reports as SQL (DuckDB dialect), over a view named daily_obs -------------------

def _over_feature_table(select: str) -> str:
    return f"WITH feature_table AS ({CLIMATE_FEATURE_TABLE_SQL})\n{select}"


DATASET_SUMMARY_SQL = _over_feature_table("""
SELECT file_id, count(*) AS n_rows, CAST(25 AS INTEGER) AS n_features,
  min(CAST(DATE AS DATE)) AS first_date, max(CAST(DATE AS DATE)) AS last_date,
  min(climate_instability_index) AS cii_min, max(climate_instability_index) AS cii_max
FROM feature_table GROUP BY file_id
""")

MOST_UNSTABLE_DAYS_SQL = _over_feature_table("""
SELECT file_id, rank, row_pos, DATE, climate_instability_index FROM (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id
      ORDER BY climate_instability_index DESC, DATE, row_pos) AS INTEGER) AS rank,
    row_pos, DATE, climate_instability_index
  FROM feature_table
) WHERE rank <= 10
""")
