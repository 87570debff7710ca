import datetime as dt
import os
import tempfile

import pandas as pd

from stationseries.sources.tables import SENSOR_REPORTS
from stationseries.streaming import sensors


def _reports():
    # made-up telemetry for the test: two stations, re-sent and duplicated reports, late arrivals
    base = dt.datetime(2022, 1, 31, 20, 0, 0)
    rows = []
    rid = 100
    for station in (1, 2):
        for h in range(10):
            obs = base + dt.timedelta(hours=h, seconds=30)
            rows.append((rid, station, obs, obs + dt.timedelta(minutes=5), 10.0 + h, 50.0, 0.5, " OK"))
            rid += 1
    rows.append((rows[3][0], *rows[3][1:3], rows[3][3] + dt.timedelta(hours=5), *rows[3][4:]))  # re-sent later
    rows.append(rows[5])                                                                      # exact copy
    rows.append((999, 1, base + dt.timedelta(hours=2, minutes=40), base + dt.timedelta(days=2), float("nan"),
                 None, 1.0, "degraded"))                                                       # late arrival
    return rows


def _write_parts(spark, rows, folder, parts):
    df = spark.createDataFrame(rows, SENSOR_REPORTS)
    chunks = [rows[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, SENSOR_REPORTS).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return df


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_stream_matches_batch_and_survives_restart(spark):
    rows = _reports()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "in")
    full = _write_parts(spark, rows[:-1], src, 3)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    sensors.run_sensor_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1)
    # a later delivery, picked up by a restart from the same checkpoint
    spark.createDataFrame(rows[-1:], SENSOR_REPORTS).write.parquet(os.path.join(src, "part9"))
    full = full.unionByName(spark.createDataFrame(rows[-1:], SENSOR_REPORTS))
    sensors.run_sensor_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1)

    expected = sensors.first_arrivals(full)
    got = sensors.table(spark, out, "reports").select(*sensors.REPORT_COLUMNS)
    pd.testing.assert_frame_equal(_sorted(got, ["report_id"]), _sorted(expected, ["report_id"]))
    assert got.count() == 21

    for name, build in sensors.DAY_TABLES.items():
        keys = ["station_id", "day"] + (["status_norm"] if name == "status" else [])
        want = _sorted(build(expected), keys)
        have = _sorted(sensors.table(spark, out, name).select(*want.columns), keys)
        pd.testing.assert_frame_equal(have, want, check_dtype=False)
    comp = _sorted(sensors.table(spark, out, "completeness").select("station_id", "day", "n_hours", "completeness"),
                   ["station_id", "day"])
    want = _sorted(sensors.hourly_completeness(expected), ["station_id", "day"])
    pd.testing.assert_frame_equal(comp, want, check_dtype=False)
    daily = {(r.station_id, r.day): r for r in sensors.table(spark, out, "daily").collect()}
    # the NaN reading is skipped, the report still counts
    assert daily[(1, dt.date(2022, 1, 31))].n_reports == 5


def test_status_normalisation_and_silence(spark):
    base = dt.datetime(2022, 3, 1, 0, 0, 0)
    rows = [(1, 1, base, base, 1.0, 1.0, 0.0, " OK"), (2, 1, base + dt.timedelta(hours=1), base, 1.0, 1.0, 0.0, "Ok "),
            (3, 1, base + dt.timedelta(hours=5), base, 1.0, 1.0, 0.0, "ok"),
            (4, 1, base + dt.timedelta(hours=6), base, 1.0, 1.0, 0.0, "maint")]
    df = spark.createDataFrame(rows, SENSOR_REPORTS)
    status = {r.status_norm: r.n_reports for r in sensors.status_summary(df).collect()}
    assert status == {"ok": 3, "maint": 1}
    gaps = sensors.silence_gaps(df, chunk_micros=3600 * 10**6).collect()
    assert [(g.gap_start, g.gap_end, g.gap_hours) for g in gaps] == [
        (base + dt.timedelta(hours=1), base + dt.timedelta(hours=5), 4.0)]
