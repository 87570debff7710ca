import datetime as dt
from statistics import median

import pytest
from stationseries.plans import features as fx
from tests.helpers import by_key, daily_frame, dated_rows


@pytest.fixture(scope="module")
def series():
    """130 days whose values never repeat a pattern; one day lacks its minimum and maximum."""
    values = [((i * 37) % 23, (i * 37) % 23 + 1 + (i * i) % 13, (i * 37) % 23 - (i * 7) % 11, 50 + i % 9, i % 4) for i in range(130)]
    values[60] = (values[60][0], None, None, 50, 0)
    return values


def test_signals_reach_over_the_edges_of_chunks(spark, series):
    out = by_key(fx.file_signals(daily_frame(spark, dated_rows(dt.date(1950, 1, 1), series)), chunk_rows=40))
    assert [out[i].T_next for i in range(130)] == [v[0] for v in series[1:]] + [None]
    ranges = [None if v[1] is None else float(v[1] - v[2]) for v in series]
    for i in range(130):
        frame = ranges[i - 29:i + 1] if i >= 29 else [None]
        assert out[i].range_median30 == (None if None in frame else median(frame)), i
