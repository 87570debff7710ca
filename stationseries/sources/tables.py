"""Declared schemas of the observation tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NETWORKS = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("reports_per_day", T.IntegerType()),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("network", T.StringType()),
    T.StructField("opened", T.DateType()),
    T.StructField("closed", T.DateType()),
])

OBS_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

MEASURES = ("T", "Tmax", "Tmin", "RH", "Precipitation")

DAILY_OBS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("date_raw", T.StringType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
])

CSV_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SENSOR_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("rh_pct", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

QC_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("suspect", T.IntegerType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "networks": NETWORKS,
    "stations": STATIONS,
    "obs_files": OBS_FILES,
    "daily_obs": DAILY_OBS,
    "csv_lines": CSV_LINES,
    "sensor_reports": SENSOR_REPORTS,
    "qc_reviews": QC_REVIEWS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema (no inference, no full scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
