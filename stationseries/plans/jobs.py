"""Ready-to-run jobs: each takes a session and the folder holding the tables, and returns a
lazy DataFrame (a few cut lineage eagerly into the shared checkpoint folder on the way).

Tables are read with their declared schemas from ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.functions.measures import seasonal_transition
from stationseries.operators import index, observations, quality, ranking, stations
from stationseries.plans import features as fx
from stationseries.plans import reports
from stationseries.session import cut_lineage, save_round
from stationseries.sources.tables import read_table

KEY = ["file_id", "row_pos"]


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_obs")


# --- lines and dates -------------------------------------------------------------------------

def base_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.base_variables(_daily(spark, base_dir))


def standardize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.standardize_dates(_daily(spark, base_dir))


def date_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.date_rejects(_daily(spark, base_dir))


def head_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.head_sample(_daily(spark, base_dir))


def ingest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.ingest_profile(_daily(spark, base_dir))


def chronological_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.chronological_order(_daily(spark, base_dir))


def century_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.century_order_audit(_daily(spark, base_dir))


def duplicate_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_dates(_daily(spark, base_dir))


def date_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_gap_report(_daily(spark, base_dir))


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    profile = quality.ingest_profile(_daily(spark, base_dir))
    return quality.late_deliveries(profile, read_table(spark, base_dir, "obs_files"))


# --- repairs ---------------------------------------------------------------------------------

def repaired_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations.repaired_observations(_daily(spark, base_dir))


def repair_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repair_audit(_daily(spark, base_dir))


def value_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.value_ranges(observations.repaired_observations(_daily(spark, base_dir)))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_counts(observations.repaired_observations(_daily(spark, base_dir)))


# --- row-local and window signals ----------------------------------------------------------

def _row_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.operators.signals import add_row_quantities
    return add_row_quantities(observations.repaired_observations(_daily(spark, base_dir)))


def vapor_pressure_deficit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _row_quantities(spark, base_dir).select(*KEY, "seq", "e_sat", "e_act", "vpd")


def air_mass_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    return _row_quantities(spark, base_dir).select(*KEY, "seq", "air_mass")


def _signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.file_signals(_daily(spark, base_dir))


def centered_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "T_ma3", "T_ma7", "T_ma30", "RH_ma7")


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "t_sd7", "rh_sd7", "vpd_sd3", "precip_sd7", "air_mass_sd5")


def step_shocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "t_shock", "rh_shock", "air_mass_shock")


def range_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "temp_range", "range_median30", "range_anomaly")


def temp_gradient(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "t_gradient")


def dry_wet_switch(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "wet_switch")


def rolling_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "t_rh_corr10")


def correlation_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "corr_breakdown")


def front_proxy(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signals(spark, base_dir).select(*KEY, "seq", "front_proxy")


def wettest_seven_day_stretch(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.wettest_seven_day_stretch(_signals(spark, base_dir))


def dry_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dry_spells(observations.repaired_observations(_daily(spark, base_dir)))


# --- seasonal normals, components and the index -------------------------------------------

def seasonal_normals(spark: SparkSession, base_dir: str) -> DataFrame:
    return index.seasonal_normals(observations.repaired_observations(_daily(spark, base_dir)), ["file_id"])


def seasonal_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = observations.repaired_observations(_daily(spark, base_dir))
    return index.add_seasonal_anomalies(rep, ["file_id"]).select(*KEY, "doy", "t_anomaly", "rh_anomaly")


def _component(spark: SparkSession, base_dir: str, name: str, weights: dict[str, float]) -> DataFrame:
    """One component of the index; Spark leaves out the windows of all signals it does not weigh."""
    return _signals(spark, base_dir).select(*KEY, index.weighted(weights).alias(name))


def thermal_instability(spark: SparkSession, base_dir: str) -> DataFrame:
    return _component(spark, base_dir, "thermal", index.THERMAL_WEIGHTS)


def moisture_instability(spark: SparkSession, base_dir: str) -> DataFrame:
    return _component(spark, base_dir, "moisture", index.MOISTURE_WEIGHTS)


def regime_instability(spark: SparkSession, base_dir: str) -> DataFrame:
    return _component(spark, base_dir, "regime", index.REGIME_WEIGHTS)


def seasonal_instability(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = observations.repaired_observations(_daily(spark, base_dir))
    terms = index.add_seasonal_anomalies(rep, ["file_id"]).withColumn("transition", seasonal_transition(F.col("doy")))
    return terms.select(*KEY, "transition", index.weighted(index.SEASONAL_WEIGHTS).alias("seasonal"))


def instability_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.file_instability(_daily(spark, base_dir), columns=[*KEY, "date"]).select(*KEY, "date", "cii_raw", fx.TARGET)


def regional_daily_instability(spark: SparkSession, base_dir: str) -> DataFrame:
    nets = read_table(spark, base_dir, "stations").select("station_id", "network")
    signals = fx.seasonal_signals(observations.repaired_observations(_daily(spark, base_dir)), ["file_id"], repair=False)
    # One exchange serves both the distinct files and the mean.
    return (index.add_components(signals).join(nets, "station_id", "left").select("network", "date", "file_id", "cii_raw")
            .repartition("network", "date").groupBy("network", "date")
            .agg(F.count_distinct("file_id").alias("n_files"), F.avg("cii_raw").alias("mean_cii_raw")))


# --- the feature table and its reports -----------------------------------------------------

def climate_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table, also stored by station and file next to the lines without a valid date."""
    daily = _daily(spark, base_dir)
    _stored(spark, base_dir, "date_rejects", observations.date_rejects(daily))
    return _stored_features(spark, base_dir, "feature_table", fx.climate_feature_table(daily), "station_id", "file_id")


def complete_case_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    repaired = observations.repaired_observations(_daily(spark, base_dir))
    return reports.complete_case_losses(repaired, fx.feature_rows(repaired, ["file_id"], ["file_id"], columns=[fx.TARGET]))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    repaired = observations.repaired_observations(_daily(spark, base_dir))
    return reports.dataset_summary(fx.feature_rows(repaired, ["file_id"], ["file_id"], columns=["DATE", fx.TARGET]))


def most_unstable_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.most_unstable_days(fx.climate_feature_table(_daily(spark, base_dir), columns=["DATE", fx.TARGET]))


def _feature_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    table, local = fx.climate_feature_table(_daily(spark, base_dir), columns=fx.COMPACT), fx.row_local()
    rhos = ranking.spearman_by_feature(table, ["file_id"], {f: local.get(f, F.col(f)) for f in fx.FEATURES}, fx.TARGET)
    return ranking.rank_features(rhos, ["file_id"]).select("file_id", "feature", "rho", "position")


def feature_ranking_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The features of every file by the strength of their correlation with the index; kept as a table."""
    return _stored(spark, base_dir, "feature_ranking", _feature_ranking(spark, base_dir))


def top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_ranking(spark, base_dir).filter(F.col("position") <= 10)


def pruning_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_ranking(spark, base_dir).filter(F.col("position") > len(fx.FEATURES) - 5)


def feature_rank_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.rank_consensus(_feature_ranking(spark, base_dir))


def pruning_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the index on held-out months, with all features and without the five weakest."""
    from stationseries.operators import pruning
    return pruning.pruning_validation(fx.climate_feature_table(_daily(spark, base_dir)))


# --- stations ------------------------------------------------------------------------------

def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = observations.repaired_observations(_daily(spark, base_dir))
    return stations.station_daily_merge(rep, read_table(spark, base_dir, "obs_files"))


def station_daily_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, base_dir, "station_days", _merged(spark, base_dir))


def monthly_station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.monthly_station_summary(_merged(spark, base_dir))


def annual_station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.annual_station_summary(_merged(spark, base_dir))


def annual_temperature_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.annual_temperature_trend(stations.annual_station_summary(_merged(spark, base_dir)))


def station_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.station_records(_merged(spark, base_dir))


def file_overlap_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.file_overlap_conflicts(observations.repaired_observations(_daily(spark, base_dir)))


def station_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.station_directory(read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "networks"),
                                      read_table(spark, base_dir, "obs_files"))


def network_coverage_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.network_coverage_by_decade(_merged(spark, base_dir), read_table(spark, base_dir, "stations"))


def nearest_neighbor_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.nearest_neighbor_station(read_table(spark, base_dir, "stations"))


def station_proximity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return stations.station_proximity_components(read_table(spark, base_dir, "stations"))


# --- CSV deliveries and exports --------------------------------------------------------------

def _out(spark: SparkSession, name: str) -> str:
    from stationseries.session import shared_dir
    return f"{shared_dir(spark)}/stationseries/{name}"


def _input_key(base_dir: str) -> str:
    """A folder name for the outputs of one input folder, so that runs over different inputs stay apart."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder of a job's table for one input folder."""
    return _out(spark, f"{name}/{_input_key(base_dir)}")


def _stored(spark: SparkSession, base_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Write a job's table below the shared folder, in place of what an earlier run over this input left."""
    table = save_round(table)
    table.write.mode("overwrite").parquet(output_path(spark, base_dir, name))
    return table


def _stored_features(spark: SparkSession, base_dir: str, name: str, table: DataFrame, *partitions: str) -> DataFrame:
    """Write a feature table below the shared folder by station or file, in place of what an earlier run left.

    The table reads rows that are saved already, in runs of some thousand lines of one series. So it is neither
    saved again nor exchanged to gather the rows of a folder.
    """
    table.write.mode("overwrite").option("compression", "zstd").partitionBy(*partitions).parquet(output_path(spark, base_dir, name))
    return table


def csv_header_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.sources import csv_deliveries
    checks = cut_lineage(csv_deliveries.header_validation(read_table(spark, base_dir, "csv_lines")))
    _stored(spark, base_dir, "invalid_headers", checks.where(~F.col("valid")))
    return checks


def csv_delivery_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.sources import csv_deliveries
    csv_header_validation(spark, base_dir)
    parsed = csv_deliveries.parse_deliveries(read_table(spark, base_dir, "csv_lines"), read_table(spark, base_dir, "obs_files"))
    return _stored(spark, base_dir, "delivered_daily_obs", parsed)


def run_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.plans import feature_job
    return feature_job.run_feature_job(read_table(spark, base_dir, "csv_lines"),
                                       read_table(spark, base_dir, "obs_files"), _out(spark, f"feature_job/{_input_key(base_dir)}"))


def feature_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.sources import sinks
    path = _out(spark, f"feature_csv_export/{_input_key(base_dir)}")
    sinks.write_feature_csv(fx.climate_feature_table(_daily(spark, base_dir), columns=fx.COMPACT), path)
    return sinks.read_feature_csv(spark, path)


# --- automatic-station telemetry (streamed) -------------------------------------------------

def _single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``; file stream sources take folders or globs."""
    return f"{path[:-1]}[{path[-1]}]"


def _sensor_tables(spark: SparkSession, base_dir: str) -> str:
    """Run the sensor stream over the stored reports (only new input files are processed on a
    rerun) and return the folder of its tables."""
    from stationseries.sources.tables import table_path
    from stationseries.streaming import sensors
    source = table_path(base_dir, "sensor_reports")
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    out = _out(spark, f"sensors/{tag}")
    sensors.run_sensor_stream(spark, _single_file_glob(source), f"{out}/tables", f"{out}/checkpoint")
    return f"{out}/tables"


def sensor_report_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.streaming import sensors
    return sensors.table(spark, _sensor_tables(spark, base_dir), "reports").select(*sensors.REPORT_COLUMNS)


def sensor_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.streaming import sensors
    t = sensors.table(spark, _sensor_tables(spark, base_dir), "daily")
    return t.select("station_id", "day", "n_reports", "T", "Tmax", "Tmin", "RH", "Precipitation")


def sensor_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.streaming import sensors
    return sensors.table(spark, _sensor_tables(spark, base_dir), "status").select(
        "station_id", "day", "status_norm", "n_reports")


def sensor_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.streaming import sensors
    return sensors.table(spark, _sensor_tables(spark, base_dir), "late").select(
        "station_id", "day", "n_reports", "n_late", "max_delay_s")


def sensor_hourly_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.streaming import sensors
    return sensors.table(spark, _sensor_tables(spark, base_dir), "completeness").select(
        "station_id", "day", "n_hours", "completeness")


def sensor_silence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.streaming import sensors
    return sensors.silence_gaps(sensors.table(spark, _sensor_tables(spark, base_dir), "reports"))


def sensor_vs_daily_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    roll = sensor_daily_rollup(spark, base_dir).select(
        "station_id", "day", F.col("T").alias("t_sensor"), F.col("Precipitation").alias("p_sensor"))
    merged = _merged(spark, base_dir).select(
        "station_id", F.col("date").alias("day"), F.col("T").alias("t_daily"), F.col("Precipitation").alias("p_daily"))
    return (roll.join(merged, ["station_id", "day"])
            .select("station_id", "day", "t_sensor", "t_daily", (F.col("t_sensor") - F.col("t_daily")).alias("t_diff"),
                    "p_sensor", "p_daily"))


def sensor_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table over each automatic station's daily rollup, one series per station."""
    roll = sensor_daily_rollup(spark, base_dir).withColumnRenamed("day", "date")
    repaired = observations.repaired_series(roll, ["station_id"], tie=None)
    return _stored_features(spark, base_dir, "sensor_features", fx.feature_rows(repaired, ["station_id"], ["station_id"]), "station_id")


# --- approximate summaries, clusters and neighbours ------------------------------------------

def approx_distinct_station_days(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.operators import approx
    return approx.approx_distinct_station_days(observations.dated_lines(_daily(spark, base_dir)),
                                               read_table(spark, base_dir, "stations"))


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.operators import approx
    return approx.approx_temperature_quantiles(_merged(spark, base_dir))


def approx_heavy_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.operators import approx
    return approx.heavy_stations(_daily(spark, base_dir))


def station_climate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.operators import clusters
    return clusters.kmeans_clusters(clusters.monthly_profiles(_merged(spark, base_dir)))


def neighbor_difference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = cut_lineage(stations.nearest_neighbor_station(read_table(spark, base_dir, "stations")))
    return stations.neighbor_difference_check(pairs, save_round(_merged(spark, base_dir)))


def station_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table over each station's merged daily series (repairs are not re-run)."""
    from stationseries.operators.series import number_in_date_order
    ordered = number_in_date_order(_merged(spark, base_dir), ["station_id"], "date", None)
    return _stored_features(spark, base_dir, "station_features", fx.feature_rows(ordered, ["station_id"], ["station_id"]), "station_id")


# --- learned and statistical scores ------------------------------------------------------------

def qc_suspect_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.operators import models
    return models.qc_suspect_scores(read_table(spark, base_dir, "qc_reviews"), _daily(spark, base_dir))


def next_day_temperature_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.operators import models
    return models.next_day_temperature(fx.add_feature_columns(_signals(spark, base_dir)))


def daily_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.operators import models
    return models.daily_anomaly_scores(save_round(_merged(spark, base_dir)))


def homogeneity_breakpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    measured = _merged(spark, base_dir).withColumn("T", stations.measured("T"))
    return stations.homogeneity_breakpoints(stations.annual_station_summary(measured), read_table(spark, base_dir, "stations"))


def neighbor_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = cut_lineage(stations.nearest_neighbor_station(read_table(spark, base_dir, "stations")))
    return stations.neighbor_gap_fill(save_round(_merged(spark, base_dir)), pairs)


# --- incremental and streaming deliveries ---------------------------------------------------

def streaming_delivery_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.sources.tables import table_path
    from stationseries.streaming import deliveries
    source = table_path(base_dir, "daily_obs")
    out = _out(spark, "delivery_profile/" + hashlib.sha1(source.encode()).hexdigest()[:12])
    return deliveries.run_delivery_profile(spark, _single_file_glob(source), f"{out}/tables", f"{out}/checkpoint")


def live_instability_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """A score for each daily line from the lines before it; a rerun only scores lines that are new."""
    from stationseries.sources.tables import table_path
    from stationseries.streaming import live_scores
    source = table_path(base_dir, "daily_obs")
    out = output_path(spark, base_dir, "live_scores")
    return live_scores.run_live_scores(spark, _single_file_glob(source), f"{out}/scores", f"{out}/checkpoint")


def incremental_feature_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    from stationseries.sources.tables import table_path
    from stationseries.streaming import deliveries
    out = _out(spark, "incremental/" + hashlib.sha1(table_path(base_dir, "daily_obs").encode()).hexdigest()[:12])
    paths = f"{out}/feature_table", f"{out}/date_rejects", f"{out}/processed_files"
    deliveries.refresh_features(_daily(spark, base_dir), read_table(spark, base_dir, "obs_files"), *paths)
    return deliveries.read_feature_table(spark, paths[0], paths[2])
