"""Live scores of made-up daily lines, against the signals of the whole series."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest

from stationseries.operators import index
from stationseries.plans import features as fx
from stationseries.sources.tables import DAILY_OBS
from stationseries.streaming import live_scores

from tests.helpers import daily_frame


def _rows(n):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        t = 12 + rng.gauss(0, 5)
        values = [t, t + rng.random() * 9, t - rng.random() * 9, rng.uniform(30, 99), rng.choice([0.0, 0.0, 0.3, 8.0])]
        if rng.random() < 0.1:
            values[rng.randrange(5)] = None
        rows.append(((dt.date(1999, 6, 1) + dt.timedelta(i)).strftime("%d-%m-%y"), *values))
    return rows


def test_scores_survive_restarts_and_follow_the_definition(spark):
    rows = _rows(500)
    whole = daily_frame(spark, rows).toPandas()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, checkpoint = (os.path.join(root, name) for name in ("in", "out", "checkpoint"))

    def deliver(name, lines):
        spark.createDataFrame([tuple(None if pd.isna(x) else x for x in row) for row in lines.itertuples(index=False)], DAILY_OBS).coalesce(1).write.parquet(f"{source}/{name}")
        return live_scores.run_live_scores(spark, f"{source}/*", out, checkpoint).toPandas().sort_values("row_pos")

    undated = pd.DataFrame([(10, 1, 500, "no date", *[1.0] * 5)], columns=whole.columns)
    first = deliver("a", pd.concat([whole[:210], whole[:5]]))
    # The second part comes with copies of scored lines, and without line 300, which comes last of all.
    deliver("b", pd.concat([whole[200:300], whole[301:], undated]))
    found = deliver("c", whole[295:305]).reset_index(drop=True)
    assert found["row_pos"].tolist() == list(range(500))
    assert found.loc[300, ["cii_raw", "live_score"]].isna().all()
    pd.testing.assert_frame_equal(found[:210], first.reset_index(drop=True))
    assert found["date"].tolist() == [dt.date(1999, 6, 1) + dt.timedelta(i) for i in range(500)]

    # Without normals, the raw index is that of the whole series; the normals so far are taken line by line.
    ordered = daily_frame(spark, rows[:300]).selectExpr("file_id", "date_add(DATE'1999-06-01', CAST(row_pos AS INT)) AS date", "row_pos AS seq", "T", "Tmax", "Tmin", "RH", "Precipitation")
    signals = index.add_components(fx.seasonal_signals(ordered, ["file_id"])).toPandas().sort_values("seq").reset_index(drop=True)
    raw = []
    for i, line in signals.iterrows():
        so_far = signals[:i + 1][signals["doy"][:i + 1] == line["doy"]]
        away = [abs(line[c] - so_far[c].mean()) for c in ("T", "RH")]
        seasonal = 0.4 * np.nan_to_num(away[0]) + 0.3 * np.nan_to_num(away[1]) + 0.3 * line["transition"]
        raw.append(0.3 * line["thermal"] + 0.3 * line["moisture"] + 0.25 * line["regime"] + 0.15 * seasonal)
    assert found["cii_raw"][:300].tolist() == pytest.approx(raw)
    expected = [100 * (x - min(raw[:i + 1])) / (max(raw[:i + 1]) - min(raw[:i + 1])) for i, x in enumerate(raw) if i]
    assert np.isnan(found["live_score"][0]) and found["live_score"][1:300].tolist() == pytest.approx(expected)
