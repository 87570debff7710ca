"""Jobs over the station archive, the lasting daily series of every station from all sources.

Each takes a session and the folder holding the tables. The archive is kept below the shared folder and
brought up to date first; as long as the tables are unchanged, that reads no table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationseries.operators import archive, archive_quality, climate, homogenisation, observations, regional_maps
from stationseries.plans import jobs
from stationseries.sources import csv_deliveries, snapshots
from stationseries.sources.tables import read_table, table_path

ARCHIVE_SOURCES = ("daily_obs", "csv_lines", "obs_files", "sensor_reports")


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files without lines, files missing from the register, and lines dated outside the period their file states."""
    return archive.delivery_reconciliation(*(read_table(spark, base_dir, name) for name in ("obs_files", "daily_obs", "csv_lines")))


def consolidated_station_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per station and date, from daily files, CSV deliveries and telemetry; kept as a table."""
    def build() -> DataFrame:
        daily, csv_lines, files = (read_table(spark, base_dir, name) for name in ARCHIVE_SOURCES[:3])
        lines = archive.delivered_lines(daily, csv_deliveries.parse_deliveries(csv_lines, files), files)
        return archive.consolidated_archive(lines, archive.telemetry_days(jobs.sensor_daily_rollup(spark, base_dir)), files)

    state = snapshots.files_state(spark, [table_path(base_dir, name) for name in ARCHIVE_SOURCES])
    folder = jobs.output_path(spark, base_dir, "station_archive")
    return snapshots.refresh(spark, folder, f"{archive.RULES_VERSION}:{state}", build, ["station_id", "date"])


def quality_controlled_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive without values that fail a test, and what they failed; kept as a table."""
    days = consolidated_station_archive(spark, base_dir)
    source = snapshots.last_entry(spark, jobs.output_path(spark, base_dir, "station_archive"))["snapshot"]
    return snapshots.refresh(spark, jobs.output_path(spark, base_dir, "clean_archive"), f"{archive_quality.RULES_VERSION}:{source}",
                             lambda: archive_quality.quality_controlled_archive(days), ["station_id", "date"])


def station_day_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every earlier state of the merged station-days with the time for which it held; kept as a table."""
    def build() -> DataFrame:
        repaired = observations.repaired_observations(read_table(spark, base_dir, "daily_obs"))
        return archive_quality.station_day_history(repaired, read_table(spark, base_dir, "obs_files"))

    state = snapshots.files_state(spark, [table_path(base_dir, name) for name in ("daily_obs", "obs_files")])
    return snapshots.refresh(spark, jobs.output_path(spark, base_dir, "station_day_history"), f"{archive_quality.RULES_VERSION}:{state}",
                             build, ["station_id", "date", "version"])


def warm_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells of at least three days that were unusually hot for the time of year."""
    return climate.warm_spells(consolidated_station_archive(spark, base_dir))


def drought_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month precipitation of every station, ranked among the same months of its other years."""
    return climate.drought_monitor(consolidated_station_archive(spark, base_dir))


def regional_temperature_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly temperature anomalies of the whole region, with each grid cell weighted by its area."""
    return climate.regional_temperature_series(consolidated_station_archive(spark, base_dir), read_table(spark, base_dir, "stations"))


def instability_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median instability of every station in each decade, with the components that drive it."""
    return climate.instability_by_decade(consolidated_station_archive(spark, base_dir))


def gridded_monthly_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly temperature anomalies for every one-degree cell within 500 km of a station."""
    return regional_maps.gridded_monthly_temperature(consolidated_station_archive(spark, base_dir), read_table(spark, base_dir, "stations"))


def heatwave_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heatwaves followed across grid cells and days: where each began, how far it spread and how long it lasted."""
    return regional_maps.heatwave_tracking(consolidated_station_archive(spark, base_dir), read_table(spark, base_dir, "stations"))


def homogenised_station_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive's temperatures without the jumps that station moves and new instruments leave."""
    return homogenisation.homogenised_station_archive(consolidated_station_archive(spark, base_dir), read_table(spark, base_dir, "stations"))
