"""The station archive and the jobs that read it. All readings are made up."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from stationseries.operators import archive, climate
from stationseries.plans import archive_jobs
from stationseries.sources import snapshots
from stationseries.sources.tables import CSV_LINES, DAILY_OBS, OBS_FILES
from tests.oracle import assert_same

ARCHIVE_SCHEMA = "station_id long, date date, T double, Tmax double, Tmin double, RH double, Precipitation double"


def register(spark, *rows):
    """rows: (file_id, file_name, year of receipt)."""
    return spark.createDataFrame([(f, 10, name, dt.datetime(year, 1, 1), "post") for f, name, year in rows], OBS_FILES)


def lines(spark, file_id, dates, t, station_id=10):
    return spark.createDataFrame([(station_id, file_id, i, d, *([float(t + i), t + i + 5.0, t + i - 5.0, 50.0, 1.0] if t is not None else [None] * 5))
                                  for i, d in enumerate(dates)], DAILY_OBS)


def test_reconciliation_finds_files_of_every_table_and_lines_in_the_wrong_century(spark):
    files = register(spark, (1, "in/obs_7_19020101_19020131.csv", 2000), (2, "obs_7_19020101_19020131.csv\n", 2000),
                     (3, "obs_7_19020230_19020301.csv", 2000), (4, "obs_7_19020201_19020101.csv", 2000))
    # The last two of ten lines get years of this century; one line lies outside in both centuries.
    dates = [f"{day:02}-01-02" for day in range(1, 10)]
    daily = lines(spark, 1, ["05-02-02", *dates], 0).union(lines(spark, 5, ["01-01-50", "no date"], 0))
    raw = spark.createDataFrame([(6, 0, "DATE,T"), (6, 1, "x"), (6, 2, "y"), (6, 3, "\r"), (1, 0, "DATE")], CSV_LINES)
    found = {r.file_id: tuple(r)[1:] for r in archive.delivery_reconciliation(files, daily.union(daily), raw).collect()}
    first, last = dt.date(1902, 1, 1), dt.date(1902, 1, 31)
    assert found == {1: (True, 10, 0, first, last, 3, 2), 5: (False, 2, 0, None, None, None, None), 6: (False, 0, 2, None, None, None, None),
                     **{f: (True, 0, 0, None, None, None, None) for f in (2, 3, 4)}}


def test_archive_takes_the_latest_file_whole_and_telemetry_only_for_absent_days(spark):
    dates = [f"{day:02}-01-02" for day in range(1, 11)]
    files = register(spark, (1, "obs_7_19020101_19020110.csv", 2000), (2, "other", 2001), (3, "raw", 1999))
    daily = (lines(spark, 1, dates, 0).union(lines(spark, 2, ["04-01-02"], None))
             .union(lines(spark, 99, ["02-01-02", "20-01-02", "x", "x", "x"], 90)).union(lines(spark, 98, ["25-01-02"], 0, None)))
    parsed = lines(spark, 3, ["03-01-02", "30-01-02", "x", "x", "x", "x", "x"], 70).union(lines(spark, 1, ["31-01-50"], 0))
    rollup = spark.createDataFrame([(10, dt.date(1902, 1, 5), 1.0, 2.0, 0.0, 9.0, None), (10, dt.date(2022, 5, 1), None, 4.0, 2.0, 9.0, None)],
                                   "station_id long, day date, T double, Tmax double, Tmin double, RH double, Precipitation double")
    days = archive.consolidated_archive(archive.delivered_lines(daily, parsed, files), archive.telemetry_days(rollup), files)
    found = {(r.date.year, r.date.month, r.date.day): (r.source, r.file_id, r.row_pos, r["T"], r.Precipitation) for r in days.collect()}
    expected = {(1902, 1, day): ("delivery", 1, day - 1, day - 1.0, 1.0) for day in range(1, 11)}
    expected |= {(1902, 1, 4): ("delivery", 2, 0, None, 0.0), (1902, 1, 20): ("delivery", 99, 1, 91.0, 1.0),
                 (1902, 1, 30): ("delivery", 3, 1, 71.0, 1.0), (2022, 5, 1): ("telemetry", None, None, 3.0, 0.0)}
    assert found == expected


def test_a_kept_table_changes_only_with_its_rows(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    built = []

    def refresh(inputs, *rows):
        def build():
            built.append(inputs)
            return spark.createDataFrame(rows, "k long, v string")
        return sorted(map(tuple, snapshots.refresh(spark, folder, inputs, build, ["k"]).collect()))

    assert refresh("a", (1, "x"), (2, None)) == [(1, "x"), (2, None)]
    before = set(os.listdir(folder))
    assert refresh("a", (3, "not built")) == refresh("b", (2, None), (1, "x")) == [(1, "x"), (2, None)]
    assert built == ["a", "b"] and set(os.listdir(folder)) == before
    assert refresh("c", (1, "y")) == [(1, "y")] and len(os.listdir(folder)) == len(before) + 1


def test_the_state_of_files_follows_their_changes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(5).write.parquet(f"{folder}/t")
    before = snapshots.files_state(spark, [f"{folder}/t"])
    assert snapshots.files_state(spark, [f"{folder}/t"]) == before
    spark.range(1).write.mode("append").parquet(f"{folder}/t")
    assert snapshots.files_state(spark, [f"{folder}/t"]) != before


def test_warm_spells_cross_the_turn_of_the_year_and_end_at_missing_days(spark):
    def day(year, month, number):
        return dt.date(year, month, number)

    rows = {day(y, m, d): 10.0 for y in range(1990, 2010) for m, d in [(12, n) for n in range(20, 32)] + [(1, n) for n in range(1, 12)]}
    rows |= dict.fromkeys([day(2000, 12, 30), day(2000, 12, 31), day(2001, 1, 1), day(2001, 1, 2)], 15.0) | {day(2001, 1, 1): 18.0}
    # A placeholder splits this run into two of two days.
    rows |= dict.fromkeys([day(1995, 1, n) for n in range(3, 8)], 12.0) | {day(1995, 1, 5): -999.0}
    table = spark.createDataFrame([(1, d, None, x, None, None, None) for d, x in rows.items()], ARCHIVE_SCHEMA)
    assert [tuple(r) for r in climate.warm_spells(table).collect()] == [(1, day(2000, 12, 30), day(2001, 1, 2), 4, 18.0, 5.75)]


def test_droughts_need_ten_years_and_three_usable_months(spark):
    rows = []
    for year in range(2000, 2011):
        for month in (11, 12, 1, 2):
            for number in range(1, 26 if (year, month) != (2005, 1) else 25):
                rows.append((1, dt.date(year, month, number), None, None, None, None, 0.1 if (year, month) in ((2003, 1), (2003, 2)) else 1.0))
    found = {(r.year, r.month): tuple(r)[3:] for r in climate.drought_monitor(spark.createDataFrame(rows, ARCHIVE_SCHEMA)).collect()}
    # January 2005 has 24 days; the first winter lacks its months of the year before.
    assert set(found) == {(year, month) for year in range(2001, 2011) for month in (1, 2)} - {(2005, 1), (2005, 2)}
    assert found[2003, 2] == (30.0, 9, 1, False) and found[2004, 1] == (75.0, 9, 9, False)
    longer = [(1, dt.date(year, month, n), None, None, None, None, 1.0) for year in range(2011, 2013) for month in (11, 12, 1, 2) for n in range(1, 26)]
    found = {(r.year, r.month): tuple(r)[3:] for r in climate.drought_monitor(spark.createDataFrame(rows + longer, ARCHIVE_SCHEMA)).collect()}
    assert found[2003, 2] == (30.0, 11, 1, True) and not found[2004, 2][3]


def test_the_region_weighs_cells_not_stations(spark):
    places = [(1, 1.0, 1.0), (2, 2.0, 2.0), (3, 61.0, 180.0), (4, 91.0, 0.0), (5, 62.0, -179.0)]
    jump = {1: 1.0, 2: 3.0, 3: 5.0, 4: 100.0, 5: 7.0}
    rows = [(s, dt.date(year, 7, n), s * 10.0 + (jump[s] if year == 2000 else 0.0), None, None, None, None)
            for s in jump for year in (1970, 2000) for n in range(1, 21)]
    rows += [(1, dt.date(2001, 7, n), 50.0, None, None, None, None) for n in range(1, 20)]
    stations = spark.createDataFrame(places, "station_id long, latitude double, longitude double")
    found = {r.year: tuple(r)[2:] for r in climate.regional_temperature_series(spark.createDataFrame(rows, ARCHIVE_SCHEMA), stations).collect()}
    # cos(2.5 degrees) = 0.99905, cos(62.5 degrees) = 0.46175
    assert found[1970] == (0.0, 4, 2)
    assert found[2000] == (pytest.approx((2.0 * 0.9990482 + 6.0 * 0.4617486) / (0.9990482 + 0.4617486), abs=1e-6), 4, 2) and len(found) == 2


@pytest.fixture(scope="module")
def station_archive(spark, data_dir):
    """The archive of a small copy of the tables with nulls and repeated rows, and DuckDB with the same rows."""
    base = f"{data_dir}/odd"
    days = archive_jobs.consolidated_station_archive(spark, base)
    con = duckdb.connect()
    con.register("days", days.toPandas())
    con.execute("CREATE TABLE station_archive AS SELECT * REPLACE (CAST(date AS DATE) AS date) FROM days")
    con.execute(f"CREATE VIEW stations AS SELECT * FROM read_parquet('{base}/stations.parquet')")
    return base, con


@pytest.mark.parametrize("job,sql,keys", [
    (archive_jobs.warm_spells, climate.WARM_SPELLS_SQL, ["station_id", "start_date"]),
    (archive_jobs.drought_monitor, climate.DROUGHT_MONITOR_SQL, ["station_id", "year", "month"]),
    (archive_jobs.regional_temperature_series, climate.REGIONAL_TEMPERATURE_SERIES_SQL, ["year", "month"]),
], ids=["warm_spells", "drought_monitor", "regional_temperature_series"])
def test_archive_jobs_match_sql(spark, station_archive, job, sql, keys):
    base, con = station_archive
    assert_same(job(spark, base), con.execute(sql).fetchdf(), keys)


def test_decades_hold_exact_medians_of_the_station_series(spark):
    from stationseries.operators import index
    from stationseries.plans import features as fx
    days = [dt.date(1999, 11, 1) + dt.timedelta(n) for n in range(130)]
    rows = [(s, d, 10.0 + n * s % 7, 15.0 + n % 5, 5.0 - n % 3, 50.0 + n * 3 % 11, float(n % 4 == 0)) for s in (1, 2) for n, d in enumerate(days)]
    table = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    found = {(r.station_id, r.decade): r for r in climate.instability_by_decade(table).collect()}
    numbered = spark.createDataFrame([(*r, i % 130) for i, r in enumerate(rows)], ARCHIVE_SCHEMA + ", seq long")
    plain = index.add_components(fx.seasonal_signals(numbered, ["station_id"], repair=False)).toPandas()
    assert set(found) == {(s, d) for s in (1, 2) for d in (1990, 2000)} and found[1, 1990].n_days == 61
    for (station, decade), row in found.items():
        own = plain[(plain.station_id == station) & (plain.date.map(lambda d: d.year // 10 * 10) == decade)]
        assert [row[c] for c in climate.INSTABILITY_PARTS] == pytest.approx([own[c].median() for c in climate.INSTABILITY_PARTS])
