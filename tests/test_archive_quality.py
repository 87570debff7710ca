"""Tests of archive values, the history of station-days, and models without weak features. All readings are made up."""

import datetime as dt

import numpy as np

from stationseries.operators import archive_quality
from stationseries.plans.features import FEATURES, TARGET
from stationseries.sources.tables import OBS_FILES

ARCHIVE_SCHEMA = "station_id long, date date, T double, Tmax double, Tmin double, RH double, Precipitation double"


def test_each_value_is_tested_and_notes_what_it_failed(spark):
    def day(n):
        return dt.date(2001, 1, 1) + dt.timedelta(n)

    rows = {n: [10.0 + n % 2, 15.0 + n % 3, 5.0 - n % 2, 50.0, 0.0] for n in range(70)}
    rows[3] = [-999.0, 15.0, 5.0, 101.0, -1.0]
    rows[5][0] = 36.0  # a spike: 25 above both neighbours; it also exceeds Tmax, but is missing by then
    rows[8][1] = 9.0  # below T of 10
    rows[10][2] = 40.0
    del rows[11]  # without the day after it, the value before the gap cannot be a spike
    for n in range(20, 40):
        rows[n][1] = 15.0 + 5e-7 * (n % 2)
    for n in range(42, 61):
        rows[n][2] = 3.0  # only 19 days
    table = spark.createDataFrame([(s, day(n), *row) for s in (1, 2) for n, row in rows.items()], ARCHIVE_SCHEMA)
    found = {(r.date - day(0)).days: r for r in archive_quality.quality_controlled_archive(table).where("station_id = 2").collect()}
    expected = {3: "T:range,RH:range,Precipitation:range", 5: "T:spike", 8: "T:extremes,Tmax:extremes", 10: "T:extremes,Tmax:extremes,Tmin:extremes"}
    expected |= dict.fromkeys(range(20, 40), "Tmax:streak")
    assert {n: r.failed for n, r in found.items() if r.failed} == expected and set(found) == set(rows)
    assert tuple(found[8])[2:7] == (None, None, 5.0, 50.0, 0.0) and tuple(found[42])[2:7] == tuple(rows[42])


def test_history_keeps_a_version_for_each_change(spark):
    when, date = [None, dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)], dt.date(1990, 5, 5)
    files = spark.createDataFrame([(f, 1, "", w, "") for f, w in ((2, when[1]), (3, when[1]), (4, when[2]), (5, when[3]))], OBS_FILES)
    # File 1 is not in the register, file 2 loses to file 3, file 4 changes nothing, file 5 takes humidity away.
    lines = [(1, 0, 1.0, 9.0), (2, 0, 5.0, 9.0), (3, 0, 7.0, 9.0), (3, 1, 2.0, 9.0), (4, 0, 2.0 + 1e-7, 9.0), (5, 0, 2.0, None)]
    repaired = spark.createDataFrame([(1, f, pos, date, pos, t, None, None, rh, 0.0) for f, pos, t, rh in lines],
                                     "station_id long, file_id long, row_pos long, date date, seq long, T double, Tmax double, Tmin double, RH double, Precipitation double")
    found = sorted(tuple(r)[2:8] for r in archive_quality.station_day_history(repaired, files).collect())
    assert found == [(1, None, when[1], 1, 0, 1.0), (2, when[1], when[3], 3, 1, 2.0), (3, when[3], None, 5, 0, 2.0)]
