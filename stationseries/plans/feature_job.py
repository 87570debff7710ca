"""The batch entry point: raw CSV deliveries to the feature table, its CSV export and ranking.

Outputs under ``out_dir``:

* ``quarantine``    files whose header lacks a required column (parquet);
* ``date_rejects``  parsed lines whose date fails the century rule (parquet);
* ``feature_table`` the feature table, partitioned by station and file (parquet);
* ``feature_csv``   the feature table as CSV text with a header;
* ``feature_ranking`` the Spearman ranking of the 24 features per file (parquet).

Each output is replaced on rerun, so the same input always leaves the same outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.operators import observations, ranking, series
from stationseries.plans import features as fx
from stationseries.session import cut_lineage
from stationseries.sources import csv_deliveries, sinks


def rank_table(table: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["file_id"]
    rhos = ranking.spearman_by_feature(table, keys, fx.FEATURES, fx.TARGET)
    return ranking.rank_features(rhos, keys).select(*keys, "feature", "rho", "position")


def run_feature_job(lines: DataFrame, files: DataFrame, out_dir: str,
                    chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Run the whole job and return one summary row per delivered file of ``lines``."""
    out = out_dir.rstrip("/")
    checks = cut_lineage(csv_deliveries.header_validation(lines))
    checks.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")

    parsed = cut_lineage(csv_deliveries.parse_deliveries(lines, files))
    dates = cut_lineage(observations.standardize_dates(parsed))
    dates.filter(F.col("date").isNull()).select("station_id", "file_id", "row_pos", "date_raw") \
        .write.mode("overwrite").parquet(f"{out}/date_rejects")

    table = cut_lineage(fx.climate_feature_table(parsed, chunk_rows))
    sinks.write_by_file(table, f"{out}/feature_table")
    sinks.write_feature_csv(table, f"{out}/feature_csv")
    rank_table(table).write.mode("overwrite").parquet(f"{out}/feature_ranking")

    parsed_counts = dates.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.count("date").alias("n_valid_dates"))
    kept = table.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_feature_rows"), F.min("DATE").alias("first_date"),
        F.max("DATE").alias("last_date"), F.min(fx.TARGET).alias("cii_min"), F.max(fx.TARGET).alias("cii_max"))
    summary = (checks.select("file_id", "valid")
               .join(parsed_counts, "file_id", "left").join(kept, "file_id", "left")
               .select("file_id", "valid",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("n_rows", "n_valid_dates", "n_feature_rows")],
                       "first_date", "last_date", "cii_min", "cii_max"))
    status = (F.when(~F.col("valid"), "invalid_header")
              .when(F.col("n_valid_dates") == 0, "no_valid_dates")
              .when(F.col("n_feature_rows") == 0, "empty_output")
              .otherwise("ok"))
    return summary.withColumn("status", status)
