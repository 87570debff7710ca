"""Temperature on a grid and heatwaves across cells. All readings are made up."""

import datetime as dt

import duckdb

from stationseries.operators import climate, regional_maps
from tests.oracle import assert_same

ARCHIVE_SCHEMA = "station_id long, date date, T double, Tmax double, Tmin double, RH double, Precipitation double"
PLACES = "station_id long, latitude double, longitude double"


def test_grid_equals_a_search_over_all_cells(spark):
    places = [(1, 48.3, 11.2), (2, 50.0, 14.0), (3, 0.0, 179.9), (4, -1.5, -180.0), (5, 89.9, 20.0), (6, -90.0, 0.0), (7, 50.0, 14.0), (8, 86.2, -100.0), (9, 91.0, 0.0)]
    rows = [(s, dt.date(year, 7, n), s + 0.1 * n + (s if year == 2000 else 0), None, None, None, None)
            for s, *_ in places for year in (1980, 2000) for n in range(1, 22)]
    table, stations = spark.createDataFrame(rows, ARCHIVE_SCHEMA), spark.createDataFrame(places, PLACES)
    con = duckdb.connect()
    con.register("anomalies", climate.monthly_anomalies(table).toPandas())
    con.register("stations", stations.toPandas())
    expected = con.execute(regional_maps.GRIDDED_MONTHLY_TEMPERATURE_SQL).fetchdf()
    assert len(expected) > 2000
    assert_same(regional_maps.gridded_monthly_temperature(table, stations), expected, ["year", "month", "south", "west"], rel=1e-6, abs_tol=1e-6)


def test_a_heatwave_is_followed_over_cells_and_the_date_line(spark):
    places = [(1, 2.0, 177.0), (2, 2.0, -178.0), (3, 3.0, -178.0), (4, 7.0, -178.0), (5, 40.0, 10.0), (6, 2.0, 176.0), (7, 2.0, 175.5)]
    hot = {1: (4, 5), 2: (5, 6), 4: (6, 7), 5: (4, 5), 6: (5,)}  # of stations 2 and 3 one is hot, of 1, 6 and 7 one on the 4th

    def tmax(station, year, n):
        return 30.0 + station if year == 2010 and n in hot.get(station, ()) else 20.0

    rows = [(s, dt.date(year, 6, n), None, tmax(s, year, n), None, None, None) for s, *_ in places for year in range(2000, 2011) for n in range(1, 12)]
    found = regional_maps.heatwave_tracking(spark.createDataFrame(rows, ARCHIVE_SCHEMA), spark.createDataFrame(places, PLACES)).collect()
    # The 4th is too cool west of the date line, so the wave starts there on the 5th, in two cells.
    assert [tuple(r) for r in found] == [(dt.date(2010, 6, 5), 0, -180, dt.date(2010, 6, 7), 3, 2, 4, 36.0)]
