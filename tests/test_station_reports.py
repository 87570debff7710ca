"""Reports on stations and files, against values worked out by hand. All readings and names are made up."""

import datetime as dt

import pytest

from stationseries.operators import stations
from stationseries.plans import reports

DAYS = "station_id long, file_id long, date date, T double, Tmax double, Tmin double, Precipitation double"


def day(year, month=1, number=1):
    return dt.date(year, month, number)


def rows(df, *keys):
    return sorted((tuple(r) for r in df.select(*(keys or df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def merged(spark):
    return spark.createDataFrame([
        (1, 1, day(1999), 10.0, 15.0, 5.0, 0.5), (1, 1, day(1999, 2), 14.0, 20.0, None, 0.6), (1, 1, day(2000), 13.0, 20.0, 5.0, 2.0),
        (1, 1, day(2001), None, None, 7.0, 0.0), (1, 1, day(2002), 17.0, 19.0, 5.5, 0.0),
        (2, 2, day(2005), 1.0, None, None, 0.0), (3, 3, day(2005), None, None, None, 0.0)], DAYS)


def test_yearly_summary_and_trend(merged):
    annual = stations.annual_station_summary(merged)
    found = {(r.station_id, r.year): tuple(r)[2:] for r in annual.collect()}
    assert found[1, 1999] == (2, 12.0, 20.0, 5.0, 1.1, 1)
    assert found[1, 2001] == (1, None, None, 7.0, 0.0, 0)
    # Means of 12, 13 and 17 degrees in 1999, 2000 and 2002: slope 8 / (14 / 3) a year.
    trends = {r.station_id: tuple(r)[1:] for r in stations.annual_temperature_trend(annual).collect()}
    assert trends[1] == (3, 1999, 2002, pytest.approx(10 * 8 / (14 / 3)))
    assert trends[2] == (1, 2005, 2005, None) and 3 not in trends


def test_records_take_the_earliest_date_of_a_tie(merged):
    assert rows(stations.station_records(merged)) == [
        (1, 20.0, day(1999, 2), 5.0, day(1999)), (2, None, None, None, None), (3, None, None, None, None)]


def test_monthly_summary(merged):
    found = {(r.station_id, r.year, r.month): tuple(r)[3:] for r in stations.monthly_station_summary(merged.selectExpr("*", "T * 5 AS RH")).collect()}
    assert len(found) == 7 and found[1, 1999, 2] == (1, 14.0, 20.0, None, 70.0, 0.6)


def test_coverage_counts_stations_without_a_register_entry(spark, merged):
    register = spark.createDataFrame([(1, "north"), (2, "north")], "station_id long, network string")
    assert rows(stations.network_coverage_by_decade(merged, register)) == sorted(
        [("north", 1990, 1, 2), ("north", 2000, 2, 4), (None, 2000, 1, 1)], key=str)


def test_conflicts_need_two_files_and_two_temperatures(spark):
    table = spark.createDataFrame([
        (1, 1, day(2000), 5.0), (1, 2, day(2000), 6.0), (1, 3, day(2000), None),
        (1, 1, day(2001), 5.0), (1, 1, day(2001), 6.0), (1, 1, day(2002), 5.0), (1, 2, day(2002), 5.0)], "station_id long, file_id long, date date, T double")
    assert rows(stations.file_overlap_conflicts(table)) == [(1, day(2000), 3, 5.0, 6.0)]


def test_directory_normalises_names(spark):
    register = spark.createDataFrame([(1, "A1", " Café  \tHILL ", "n"), (2, None, None, None)], "station_id long, station_code string, name string, network string")
    networks = spark.createDataFrame([("n", "the north")], "network string, description string")
    files = spark.createDataFrame([(1, 1), (2, 1), (3, 9)], "file_id long, station_id long")
    assert rows(stations.station_directory(register, networks, files)) == [
        (1, "A1", "Café HILL", "café hill", "n", "the north", 2), (2, None, None, None, None, None, 0)]


def test_neighbour_differences_and_their_outliers(spark):
    # Twenty-nine differences of one degree and one of 31: mean 2, sample deviation 5.477.
    table = spark.createDataFrame([(s, day(2000, 1, n), (31.0 if n == 30 else 1.0) if s == 1 else 0.0) for s in (1, 2) for n in range(1, 31)]
                                  + [(1, day(2001), 9.0), (2, day(2002), 9.0)], "station_id long, date date, T double")
    pairs = spark.createDataFrame([(1, 2), (2, 1)], "station_id long, neighbor_id long")
    found = {r.station_id: tuple(r)[1:] for r in stations.neighbor_difference_check(pairs, table).collect()}
    assert found == {1: (2, 30, pytest.approx(2.0), pytest.approx(30 ** 0.5), 1), 2: (1, 30, pytest.approx(-2.0), pytest.approx(30 ** 0.5), 1)}


def test_the_longest_dry_spell_crosses_chunks_and_ties_go_to_the_first(spark):
    rain = {1: [0.5, 0.0, 0.6, 0.0, 0.1, 2.0, 0.0], 2: [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 9.0], 3: [4.0]}
    table = spark.createDataFrame([(f, n, day(2000, 1, n + 1), p) for f, values in rain.items() for n, p in enumerate(values)],
                                  "file_id long, seq long, date date, Precipitation double")
    assert rows(reports.dry_spells(table, chunk_rows=2)) == [(1, 2, day(2000, 1, 1), day(2000, 1, 2)), (2, 5, day(2000, 1, 2), day(2000, 1, 6))]


def test_losses_count_files_without_a_complete_line(spark):
    dated = spark.createDataFrame([(1,)] * 5 + [(2,)] * 2, "file_id long")
    kept = spark.createDataFrame([(1,)] * 3, "file_id long")
    assert rows(reports.complete_case_losses(dated, kept)) == [(1, 5, 3, 2), (2, 2, 0, 2)]
