import pytest

from stationseries.operators import archive_quality, index, observations, quality, signals
from stationseries.plans import archive_jobs, features, jobs, reports
from tests.oracle import assert_same, duck

CASES = [
    ("standardize_dates", jobs.standardize_dates, observations.STANDARDIZED_DATES_SQL, ["file_id", "row_pos"]),
    ("date_rejects", jobs.date_rejects, observations.DATE_REJECTS_SQL, ["file_id", "row_pos"]),
    ("chronological_order", jobs.chronological_order, observations.CHRONOLOGICAL_ORDER_SQL, ["file_id", "row_pos"]),
    ("repaired_observations", jobs.repaired_observations, observations.REPAIRED_OBSERVATIONS_SQL, ["file_id", "row_pos"]),
    ("ingest_profile", jobs.ingest_profile, quality.INGEST_PROFILE_SQL, ["file_id"]),
    ("duplicate_dates", jobs.duplicate_dates, quality.DUPLICATE_DATES_SQL, ["file_id", "date"]),
    ("head_sample", jobs.head_sample, quality.HEAD_SAMPLE_SQL, ["file_id", "row_pos"]),
    ("century_order_audit", jobs.century_order_audit, quality.CENTURY_ORDER_AUDIT_SQL, ["file_id", "row_pos"]),
    ("date_gap_report", jobs.date_gap_report, quality.DATE_GAP_REPORT_SQL, ["file_id", "row_pos"]),
    ("value_ranges", jobs.value_ranges, quality.VALUE_RANGES_SQL, ["file_id"]),
    ("null_counts", jobs.null_counts, quality.NULL_COUNTS_SQL, ["file_id"]),
    ("repair_audit", jobs.repair_audit, quality.REPAIR_AUDIT_SQL, ["file_id"]),
    ("late_deliveries", jobs.late_deliveries, quality.LATE_DELIVERIES_SQL, ["file_id"]),
    ("vapor_pressure_deficit", jobs.vapor_pressure_deficit, signals.VAPOR_PRESSURE_DEFICIT_SQL, ["file_id", "row_pos"]),
    ("air_mass_indicator", jobs.air_mass_indicator, signals.AIR_MASS_INDICATOR_SQL, ["file_id", "row_pos"]),
    ("centered_means", jobs.centered_means, signals.CENTERED_MEANS_SQL, ["file_id", "row_pos"]),
    ("rolling_volatility", jobs.rolling_volatility, signals.ROLLING_VOLATILITY_SQL, ["file_id", "row_pos"]),
    ("step_shocks", jobs.step_shocks, signals.STEP_SHOCKS_SQL, ["file_id", "row_pos"]),
    ("range_anomaly", jobs.range_anomaly, signals.RANGE_ANOMALY_SQL, ["file_id", "row_pos"]),
    ("temp_gradient", jobs.temp_gradient, signals.TEMP_GRADIENT_SQL, ["file_id", "row_pos"]),
    ("dry_wet_switch", jobs.dry_wet_switch, signals.DRY_WET_SWITCH_SQL, ["file_id", "row_pos"]),
    ("rolling_correlation", jobs.rolling_correlation, signals.ROLLING_CORRELATION_SQL, ["file_id", "row_pos"]),
    ("correlation_breakdown", jobs.correlation_breakdown, signals.CORRELATION_BREAKDOWN_SQL, ["file_id", "row_pos"]),
    ("front_proxy", jobs.front_proxy, signals.FRONT_PROXY_SQL, ["file_id", "row_pos"]),
    ("seasonal_normals", jobs.seasonal_normals, index.SEASONAL_NORMALS_SQL, ["file_id", "doy"]),
    ("seasonal_anomalies", jobs.seasonal_anomalies, index.SEASONAL_ANOMALIES_SQL, ["file_id", "row_pos"]),
    ("thermal_instability", jobs.thermal_instability, index.THERMAL_INSTABILITY_SQL, ["file_id", "row_pos"]),
    ("moisture_instability", jobs.moisture_instability, index.MOISTURE_INSTABILITY_SQL, ["file_id", "row_pos"]),
    ("regime_instability", jobs.regime_instability, index.REGIME_INSTABILITY_SQL, ["file_id", "row_pos"]),
    ("seasonal_instability", jobs.seasonal_instability, index.SEASONAL_INSTABILITY_SQL, ["file_id", "row_pos"]),
    ("instability_index", jobs.instability_index, index.INSTABILITY_INDEX_SQL, ["file_id", "row_pos"]),
    ("climate_feature_table", jobs.climate_feature_table, features.CLIMATE_FEATURE_TABLE_SQL, ["file_id", "row_pos"]),
    ("dataset_summary", jobs.dataset_summary, reports.DATASET_SUMMARY_SQL, ["file_id"]),
    ("most_unstable_days", jobs.most_unstable_days, reports.MOST_UNSTABLE_DAYS_SQL, ["file_id", "rank"]),
    ("station_day_history", archive_jobs.station_day_history, archive_quality.STATION_DAY_HISTORY_SQL, ["station_id", "date", "version"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, job, sql, keys):
    base = f"{data_dir}/{folder}"
    assert_same(job(spark, base), duck(base, sql), keys)
