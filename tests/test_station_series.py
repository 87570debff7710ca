"""Breaks and gaps in station series, and reports taken from the window signals. All readings are made up."""

import datetime as dt

import pytest

from stationseries.operators import stations
from stationseries.plans import features as fx
from stationseries.plans import reports
from tests.helpers import daily_frame, dated_rows


def _noise(station, year):
    return ((station * 7 + year * 13 + station * year * 3) % 11 - 5) * 0.02


def _breaks(spark, annual):
    ids = sorted({s for s, _, _ in annual})
    places = spark.createDataFrame([(s, 50.0 + s * 0.1, 10.0) for s in ids], "station_id long, latitude double, longitude double")
    table = spark.createDataFrame(annual, "station_id long, year int, t_mean double")
    return {r.station_id: r for r in stations.homogeneity_breakpoints(table, places).collect()}


def test_a_moved_station_breaks_in_the_year_of_its_move(spark):
    years = range(1970, 2010)
    annual = [(s, y, 10.0 + s + 0.03 * (y - 1970) + _noise(s, y) + (2.0 if s == 1 and y >= 1990 else 0.0))
              for s in range(1, 9) for y in years]
    found = _breaks(spark, annual)
    assert found[1].break_year == 1990 and found[1].significant
    assert found[1].shift == pytest.approx(2.0, abs=0.2)


def test_a_warm_station_that_joins_moves_no_other_series(spark):
    annual = [(s, y, 10.0 + s + y % 3) for s in range(1, 5) for y in range(1970, 2010)]
    joined = annual + [(9, y, 35.0 + y % 3) for y in range(1990, 2010)]
    assert all(r.t_stat is None for r in _breaks(spark, joined).values())


def test_absent_days_and_missing_values_are_filled_from_the_neighbour(spark):
    def day(n):
        return dt.date(2020, 1, 1) + dt.timedelta(n)

    rows = [(2, day(n), 10.0 + n) for n in range(8)]
    # The first station has no row for one day and a placeholder on another.
    rows += [(1, day(n), -999.0 if n == 5 else 13.0 + n) for n in range(8) if n != 3]
    merged = spark.createDataFrame(rows, "station_id long, date date, T double")
    pairs = spark.createDataFrame([(1, 2), (2, 1)], "station_id long, neighbor_id long")
    found = {(r.station_id, r.date): (r["T"], r.filled) for r in stations.neighbor_gap_fill(merged, pairs).collect()}
    assert found == {(s, day(n)): ((13.0 if s == 1 else 10.0) + n, s == 1 and n in (3, 5)) for s in (1, 2) for n in range(8)}


def test_wettest_stretch_counts_lines_and_takes_the_first_of_ties(spark):
    rain = [0, 0, 5, 0, 0, 0, 0, 0, 0, 0, 0, 5, 0, 0]
    daily = daily_frame(spark, dated_rows(dt.date(1950, 1, 1), [(10, 15, 5, 80, r) for r in rain]))
    found = reports.wettest_seven_day_stretch(fx.file_signals(daily)).collect()
    assert [tuple(r) for r in found] == [(1, 6, dt.date(1950, 1, 1), dt.date(1950, 1, 7), 5.0)]
