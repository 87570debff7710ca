import datetime as dt

from pyspark.sql import functions as F

from stationseries.operators import observations
from tests.helpers import daily_frame


def _parse(spark, cases):
    rows = [(10, 1, pos, raw, None, None, None, None, None) for raw, pos in cases]
    # pad the file to ten lines so that the century cut falls at position 8
    used = {pos for _, pos in cases}
    rows += [(10, 1, p, "junk", None, None, None, None, None) for p in range(10) if p not in used]
    df = spark.createDataFrame(rows, daily_frame(spark, []).schema)
    return {r.row_pos: r for r in observations.standardize_dates(df).collect()}


def test_century_rule_by_position(spark):
    out = _parse(spark, [("01-01-01", 7), ("01-01-01", 8), ("31-12-23", 9)])
    assert out[7].n_rows == 10
    assert out[7].date == dt.date(1901, 1, 1)
    assert out[8].date == dt.date(2001, 1, 1)
    assert out[9].date == dt.date(2023, 12, 31)
    assert out[8].iso_date == "2001-01-01"


def test_unambiguous_years_and_zero(spark):
    out = _parse(spark, [("01-01-24", 9), ("29-02-00", 0), ("5-3-50", 1)])
    assert out[9].date == dt.date(1924, 1, 1)
    assert out[0].date == dt.date(2000, 2, 29)
    assert out[1].date == dt.date(1950, 3, 5)


def test_rejected_texts(spark):
    bad = ["29-02-01", "1950-01-15", "15/01/50", "15-Jan-50", "1-1-50-1", None, "01-01-1950", "", "1-1-", "+1-1-50"]
    out = _parse(spark, [(raw, i) for i, raw in enumerate(bad)])
    for i, raw in enumerate(bad):
        assert out[i].date is None, raw
        assert out[i].iso_date is None


def test_white_space_around_fields_is_allowed(spark):
    out = _parse(spark, [(" 07-03-52 ", 0), ("7 - 3 - 52", 1)])
    assert out[0].date == dt.date(1952, 3, 7)
    assert out[1].date == dt.date(1952, 3, 7)


def test_repeated_loads_count_once(spark):
    df = daily_frame(spark, [("01-01-50", 1.0, 2.0, 0.0, 50.0, 0.0), ("02-01-50", 1.0, 2.0, 0.0, 50.0, 0.0)])
    twice = df.unionByName(df.filter("row_pos = 1"))
    sd = observations.standardize_dates(twice)
    assert sd.count() == 2
    assert {r.n_rows for r in sd.collect()} == {2}
    rejects = observations.date_rejects(twice.unionByName(daily_frame(spark, [("xx", None, None, None, None, None)], file_id=2)))
    assert [(r.file_id, r.date_raw) for r in rejects.collect()] == [(2, "xx")]


def test_chronological_order_breaks_date_ties_by_row_pos(spark):
    rows = [("03-01-50",) + (1.0,) * 5, ("01-01-50",) + (1.0,) * 5, ("03-01-50",) + (1.0,) * 5,
            ("bad",) + (1.0,) * 5, ("02-01-50",) + (1.0,) * 5]
    out = observations.chronological_order(daily_frame(spark, rows)).orderBy("seq")
    assert [(r.row_pos, r.seq) for r in out.collect()] == [(1, 0), (4, 1), (0, 2), (2, 3)]
    assert out.filter(F.col("row_pos") == 3).count() == 0
