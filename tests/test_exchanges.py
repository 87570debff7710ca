"""How often the reports and the kept tables exchange their rows, which is what long archives cost most."""

import datetime as dt
import re

from stationseries.operators import archive_quality, climate
from stationseries.plans import jobs
from stationseries.sources.tables import MEASURES, OBS_FILES

DAYS = "station_id long, date date, " + ", ".join(f"{m} double" for m in MEASURES)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df, *keys):
    """The exchanges of a plan by keys that begin with the given ones."""
    return re.findall(r"Exchange \w+partitioning\(" + r"[^,]*, ".join(keys) + r"\b.*", plan(df))


def station_days(spark):
    return spark.createDataFrame([(s, dt.date(1999, 12, 1) + dt.timedelta(n), 1.0 * n, n + 5.0, n - 5.0, 50.0, 0.0)
                                  for s in (1, 2) for n in range(60)], DAYS)


def test_losses_are_counted_from_the_repaired_lines(spark, data_dir):
    losses = jobs.complete_case_losses(spark, f"{data_dir}/sf0.001")
    assert "daily_obs.parquet" not in plan(losses)
    assert {r.file_id: r.n_dated for r in losses.collect()} == {
        r.file_id: r["count"] for r in jobs.repaired_observations(spark, f"{data_dir}/sf0.001").groupBy("file_id").count().collect()}


def test_the_summary_saves_no_line_numbers(spark, data_dir):
    saved = jobs.dataset_summary(spark, f"{data_dir}/sf0.001").inputFiles()
    columns = {c for path in saved for c in spark.read.parquet(path).columns}
    assert "cii_raw" in columns and not columns & {"row_pos", "station_id"}


def test_regional_means_take_one_exchange(spark, data_dir):
    assert len(exchanges(jobs.regional_daily_instability(spark, f"{data_dir}/sf0.001"), "network")) == 1


def test_medians_by_decade_exchange_only_the_components(spark):
    by_decade = climate.instability_by_decade(station_days(spark))
    text = plan(by_decade)
    below = text[text.index("REPARTITION_BY_COL"):].splitlines()[1]
    assert "seasonal" in below and "cii_raw" not in below
    assert sorted((r.station_id, r.decade, r.n_days) for r in by_decade.collect()) == [(s, d, n) for s in (1, 2) for d, n in ((1990, 31), (2000, 29))]


def test_kept_tables_divide_their_rows_once(spark):
    days = station_days(spark)
    clean = archive_quality.quality_controlled_archive(days).orderBy("station_id", "date")
    files = spark.createDataFrame([(1, 1, "", dt.datetime(2020, 1, 1), "")], OBS_FILES)
    lines = days.selectExpr("*", "1L AS file_id", "0L AS row_pos")
    history = archive_quality.station_day_history(lines, files).orderBy("station_id", "date", "version")
    for table in (clean, history):
        assert len(exchanges(table, "station_id")) == 1
