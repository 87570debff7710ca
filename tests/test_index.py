import datetime as dt
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationseries.plans import features as fx
from stationseries.plans import jobs
from stationseries.session import shared_dir
from tests.helpers import by_key, daily_frame, dated_rows

START = dt.date(1950, 1, 1)


def _ramp(n=60):
    return dated_rows(START, [(i, i + 5, i - 5, 90 - i, 1) for i in range(n)])


@pytest.mark.parametrize("chunk_rows", [50_000, 31])
def test_ramp_features(spark, chunk_rows):
    daily = daily_frame(spark, _ramp())
    table = by_key(fx.climate_feature_table(daily, chunk_rows=chunk_rows))
    assert sorted(table) == list(range(29, 46))
    for i, r in table.items():
        assert r.temp_asymmetry == pytest.approx(5 / 10.01, abs=1e-12)
        assert r.T_ma3 == pytest.approx(i) and r.T_ma7 == pytest.approx(i)
        assert r.T_ma30 == pytest.approx(i - 0.5)
        assert r.precip_sum7 == 7 and r.precip_sum30 == 30
        assert r.T_lag7 == i - 7 and r.RH_lag1 == 90 - (i - 1)
    sig = by_key(fx.file_instability(daily, chunk_rows=chunk_rows))
    for i, r in sig.items():
        assert r.t_rh_corr10 == pytest.approx(0 if i < 9 else -1)
        assert r.corr_breakdown == pytest.approx(1 if 9 <= i <= 13 else 0)
        if i >= 6:
            assert r.thermal == pytest.approx(0.3 * math.sqrt(14 / 3) + 0.25 + 0.6, abs=1e-9)
        if i >= 14:
            assert r.regime == pytest.approx(0.24 + 0.2 * math.sqrt(2.5) + 0.18, abs=1e-9)


def test_ramp_length_edges(spark):
    assert fx.climate_feature_table(daily_frame(spark, _ramp(43))).count() == 0
    assert fx.climate_feature_table(daily_frame(spark, _ramp(44))).count() == 1


def test_flat_series_scaling_before_drop(spark):
    daily = daily_frame(spark, dated_rows(START, [(20, 25, 15, 50, 0)] * 60))
    table = by_key(fx.climate_feature_table(daily))
    assert table[29].climate_instability_index == pytest.approx(73.664459578, abs=1e-6)
    assert table[37].climate_instability_index == pytest.approx(93.225431711, abs=1e-6)
    assert table[45].climate_instability_index == pytest.approx(100, abs=1e-9)
    sig = by_key(fx.file_instability(daily))
    assert sig[0].vpd == pytest.approx(11.695234582, abs=1e-8)


def test_leap_day_shares_normal_with_first_of_march(spark):
    rows = [("01-03-99", 10.0, 12.0, 8.0, 50.0, 0.0), ("29-02-00", 20.0, 22.0, 18.0, 50.0, 0.0),
            ("01-03-00", 40.0, 42.0, 38.0, 50.0, 0.0)]
    sig = by_key(fx.file_instability(daily_frame(spark, rows)))
    assert [sig[i].t_normal for i in range(3)] == [15.0, 15.0, 40.0]
    assert [sig[i].t_anomaly for i in range(3)] == [5.0, 5.0, 0.0]


def test_constant_raw_index_gives_no_rows(spark):
    # every day the same date of year is impossible; a two-line file has no complete frames anyway
    daily = daily_frame(spark, dated_rows(START, [(20, 25, 15, 50, 0)] * 2))
    assert fx.climate_feature_table(daily).count() == 0
    scores = fx.file_instability(daily).select(fx.TARGET).collect()
    assert len(scores) == 2


def test_wet_switch(spark):
    rows = dated_rows(START, [(10, 12, 8, 50, p) for p in [1, 0.5, None, 0.75, 2]])
    sig = fx.file_instability(daily_frame(spark, rows)).orderBy("seq")
    assert [r.wet_switch for r in sig.collect()] == [1, 1, 0, 1, 0]
    assert sig.filter(F.col("moisture").isNull()).count() == 0


def _saved(spark):
    return sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*") if f.is_file())


def test_index_saves_few_bytes_per_line(spark, tmp_path):
    days = [(i % 37, i % 37 + 5, i % 37 - 5, 40 + i % 51, i % 3) for i in range(20_000)]
    daily_frame(spark, dated_rows(dt.date(1925, 1, 1), days)).write.parquet(f"{tmp_path}/daily_obs.parquet")
    before = _saved(spark)
    assert jobs.instability_index(spark, str(tmp_path)).count() == len(days)
    assert _saved(spark) - before < 100 * len(days)


def test_stored_feature_table_takes_few_bytes_per_line(spark, tmp_path):
    rng = random.Random(3)
    days = [(t, t + 6, t - 4, rng.randint(300, 999) / 10, rng.choice([0, 0, 2.5])) for t in (rng.randint(-100, 300) / 10 for _ in range(20_000))]
    daily_frame(spark, dated_rows(dt.date(1925, 1, 1), days)).write.parquet(f"{tmp_path}/daily_obs.parquet")
    before = _saved(spark)
    table = jobs.climate_feature_table(spark, str(tmp_path))
    assert _saved(spark) - before < 120 * len(days)
    assert table.count() == spark.read.parquet(jobs.output_path(spark, str(tmp_path), "feature_table")).count() == len(days) - 43
