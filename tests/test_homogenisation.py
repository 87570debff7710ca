"""Jumps in made-up temperature series, found and removed."""

import datetime as dt

import numpy as np
import pytest

from stationseries.operators.homogenisation import find_break, homogenised_station_archive, yearly_adjustments

STATIONS = "station_id long, latitude double, longitude double"
ARCHIVE = "station_id long, date date, T double, Tmax double, Tmin double"


def test_a_break_needs_five_years_on_each_side_and_a_clear_statistic():
    # Standardised, five values of -a and five of +a have a**2 = 0.9, so the statistic is 9.0 exactly.
    assert find_break(np.repeat([1.0, 3.0], 5), 5, 9.0) == 5
    assert find_break(np.repeat([1.0, 3.0], 5), 5, 9.1) is None
    assert find_break(np.repeat([1.0, 3.0], [5, 4]), 5, 9.0) is None
    assert find_break(np.full(40, 0.1), 5, 9.0) is None
    # A jump after two years is only seen at the first split allowed.
    assert find_break(np.repeat([0.0, 9.0], [2, 30]), 5, 9.0) == 5


def test_every_part_is_brought_to_the_level_of_the_last():
    q = np.repeat([0.0, 2.0, 1.0], [12, 12, 12]) + np.tile([0.01, -0.01], 18)
    assert yearly_adjustments(q) == pytest.approx(np.repeat([1.0, -1.0, 0.0], 12))


def test_daily_temperatures_follow_the_next_comparable_year(spark):
    rows = []
    for year in range(1980, 2000):
        for n in range(330):
            day = dt.date(year, 1, 1) + dt.timedelta(n)
            # Station 1 reads three degrees less until 1989, is silent on most days of 1985, and all share a warm 1995.
            if (year, n) < (1985, 0) or year > 1985 or n < 10:
                level = 10.0 - 3.0 * (year < 1990) + (year == 1995)
                rows.append((1, day, level, level + 5, -999.0 if n == 0 else level - 5))
            rows.append((2, day, 20.0 + (year == 1995), None, None))
        # Too far from the others to be compared.
        rows += [(3, dt.date(year, 1, 1) + dt.timedelta(n), float(year > 1990), None, None) for n in range(330)]
    rows.append((1, dt.date(2001, 5, 1), 10.0, None, None))
    stations = spark.createDataFrame([(1, 40.0, 0.0), (1, 40.0, 0.0), (2, 41.0, 0.0), (3, -40.0, 0.0), (4, None, 0.0)], STATIONS)
    archive = spark.createDataFrame(rows, ARCHIVE)
    found = homogenised_station_archive(archive, stations).toPandas()
    assert len(found) == len(rows) and not found.duplicated(["station_id", "date"]).any()
    found["year"] = found["date"].map(lambda day: day.year)
    own = found[found.station_id == 1]
    assert own[own.year < 1990].adjustment.to_numpy() == pytest.approx(3.0)
    assert own[own.year >= 1990].adjustment.to_numpy() == pytest.approx(0.0)
    assert own[own.year != 1995]["T"].to_numpy() == pytest.approx(10.0) and own.Tmin.isna().sum() == 21
    # Its only neighbour seems to jump the other way, and is brought to its latest level just as well.
    assert found[(found.station_id == 2) & (found.year < 1990)].adjustment.to_numpy() == pytest.approx(-3.0)
    assert (found[found.station_id == 3].adjustment == 0).all()
