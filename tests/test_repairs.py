import datetime as dt

from stationseries.operators import observations
from tests.helpers import daily_frame, dated_rows

TRIPLES = [
    ((15, 20, 10), (15, 20, 10)),
    ((15, 8, 10), (15, 20, 10)),
    ((None, 20, 10), (15, 20, 10)),
    ((None, 10, 10), (None, 10, 10)),
    ((15, 20, None), (15, 20, 10)),
    ((15, 20, 17), (15, 20, 10)),
    ((None, 8, 10), (None, None, 10)),
    ((8, 9, 10), (8, 6, 10)),
    ((15, None, 10), (15, None, 10)),
    ((25, 20, 10), (25, 20, 10)),
]


def test_ordered_repair_rules(spark):
    rows = dated_rows(dt.date(1950, 1, 1), [(t, mx, mn, 50, 0) for (t, mx, mn), _ in TRIPLES])
    out = observations.repaired_observations(daily_frame(spark, rows)).orderBy("seq").collect()
    for (given, expected), r in zip(TRIPLES, out):
        got = (r.T, r.Tmax, r.Tmin)
        assert got == tuple(None if x is None else float(x) for x in expected), (given, got)


def test_humidity_forward_fill_and_precipitation(spark):
    rh = [None, 60, None, None, 70]
    p = [1, 0.5, None, 0.75, 2]
    rows = dated_rows(dt.date(1950, 1, 1), [(10, 12, 8, h, q) for h, q in zip(rh, p)])
    out = observations.repaired_observations(daily_frame(spark, rows)).orderBy("seq").collect()
    assert [r.RH for r in out] == [None, 60.0, 60.0, 60.0, 70.0]
    assert [r.Precipitation for r in out] == [1.0, 0.5, 0.0, 0.75, 2.0]


def test_stored_nan_and_infinity_become_null_but_sentinels_stay(spark):
    rows = dated_rows(dt.date(1950, 1, 1), [(float("nan"), float("inf"), -999, float("-inf"), float("nan"))])
    out = observations.base_variables(daily_frame(spark, rows)).collect()[0]
    assert (out.T, out.Tmax, out.Tmin, out.RH, out.Precipitation) == (None, None, -999.0, None, None)


def test_forward_fill_crosses_chunks(spark):
    # one known humidity, then a long missing run spanning several small chunks
    values = [(10, 12, 8, 55 if i == 0 else None, 0) for i in range(200)]
    rows = dated_rows(dt.date(1950, 1, 1), values)
    out = observations.repaired_observations(daily_frame(spark, rows), chunk_rows=40).collect()
    assert {r.RH for r in out} == {55.0}


def test_repeated_lines_count_once_in_the_order_and_for_the_century(spark):
    # Ten lines, two of them loaded again: the last two of ten are late in the file, so they belong to the 2000s.
    lines = daily_frame(spark, [(f"{i + 1:02d}-01-05", 10.0, 12.0, 8.0, 50.0 if i == 0 else None, 0.0) for i in range(10)])
    out = observations.repaired_observations(lines.union(lines.where("row_pos IN (3, 9)")), chunk_rows=3).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(10)) and [r.row_pos for r in out] == list(range(10))
    assert [r.date.year for r in out] == [1905] * 8 + [2005] * 2 and {r.RH for r in out} == {50.0}
