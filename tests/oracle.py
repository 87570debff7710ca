"""Comparing a Spark result with SQL run by DuckDB over the same parquet tables."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("networks", "stations", "obs_files", "daily_obs", "csv_lines", "sensor_reports", "qc_reviews")


def duck(base_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(v):
    v = _norm(v)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def assert_same(spark_df, expected: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = {tuple(_key(r[k]) for k in keys): r for r in got.to_dict("records")}
    e = {tuple(_key(r[k]) for k in keys): r for r in expected.to_dict("records")}
    assert len(g) == len(got), "keys repeat in the Spark result"
    assert g.keys() == e.keys()
    bad = []
    for k, row in g.items():
        for c in got.columns:
            a, b = _norm(row[c]), _norm(e[k][c])
            if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
                a, b = a.isoformat()[:10], b.isoformat()[:10]
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    ok = a is None and b is None
                else:
                    ok = math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = a == b
            if not ok:
                bad.append((k, c, a, b))
    assert not bad, bad[:10]
