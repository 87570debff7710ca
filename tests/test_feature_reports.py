"""The reports on features and the exported table, for one small file of made-up readings."""

import datetime as dt
import random
import tempfile

import pytest

from stationseries.plans import features as fx
from stationseries.plans import jobs

from tests.helpers import daily_frame


@pytest.fixture(scope="module")
def base(spark):
    rng = random.Random(1)
    lines = []
    for n in range(90):
        t = 10 + rng.gauss(0, 4)
        lines.append(((dt.date(1990, 1, 1) + dt.timedelta(n)).strftime("%d-%m-%y"), t, t + 1 + 5 * rng.random(), t - 1 - 5 * rng.random(), rng.uniform(40, 90), rng.choice([0.0, 3.0])))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily_frame(spark, lines).write.parquet(f"{folder}/daily_obs.parquet")
    return folder


def test_strongest_and_weakest_features_match_plain_ranks(spark, base):
    table = fx.climate_feature_table(spark.read.parquet(f"{base}/daily_obs.parquet")).toPandas()
    assert len(table) == 90 - 43
    rounded = table[[*fx.FEATURES, fx.TARGET]].round(9).rank()
    rho = rounded[fx.FEATURES].corrwith(rounded[fx.TARGET])
    order = sorted(fx.FEATURES, key=lambda f: (-round(abs(rho[f]), 9), f))
    top = {r.position: r for r in jobs.top_features(spark, base).collect()}
    weakest = {r.position: r for r in jobs.pruning_candidates(spark, base).collect()}
    assert sorted(top) == list(range(1, 11)) and sorted(weakest) == list(range(20, 25))
    for position, row in (top | weakest).items():
        assert row.feature == order[position - 1] and row.rho == pytest.approx(rho[row.feature])


def test_exported_text_has_a_header_and_the_order_and_values_of_the_table(spark, base):
    for _ in range(2):  # the second run replaces what the first wrote
        exported = jobs.feature_csv_export(spark, base)
    table = fx.climate_feature_table(spark.read.parquet(f"{base}/daily_obs.parquet"))
    assert exported.columns == table.columns
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, table.collect()))
    path = exported.inputFiles()
    text = [line for part in sorted(path) for line in open(part.removeprefix("file://")).read().splitlines()]
    header = ",".join(table.columns)
    positions = [int(line.split(",")[2]) for line in text if line != header]
    assert text[0] == header and positions == sorted(positions) and len(positions) == 47
