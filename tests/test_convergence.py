"""Jobs that repeat a step until nothing changes, and jobs that store what they return."""

import datetime as dt
import os
import tempfile

from stationseries.operators import approx, stations
from stationseries.operators.components import connected_components
from stationseries.plans import jobs
from stationseries.streaming import sensors


def test_long_chains_and_stars_are_one_component_each(spark):
    chain = [(k, k + 1) for k in range(1, 300)]
    star = [(1000, k) for k in range(1001, 1100)]
    found = connected_components(spark.createDataFrame(chain + star + [(5000, 5000)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(k, 1) for k in range(1, 301)] + [(k, 1000) for k in range(1000, 1100)]


def test_distant_ends_of_a_chain_of_stations_are_linked(spark):
    rows = [(k, 0.0, k * 0.4) for k in range(1, 121)] + [(500, 60.0, 0.0)]
    table = spark.createDataFrame(rows, "station_id long, latitude double, longitude double")
    found = {r.station_id: (r.component_id, r.component_size) for r in stations.station_proximity_components(table).collect()}
    assert found == {k: (1, 120) for k in range(1, 121)} | {500: (500, 1)}


def test_gaps_are_filled_along_a_chain_of_stations(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    rows = [(s, day(n), float(s + n)) for s in range(1, 25) for n in range(3)]
    rows += [(s, day(9), 100.0 if s == 24 else None) for s in range(1, 25)]
    merged = spark.createDataFrame(rows, "station_id long, date date, T double")
    pairs = spark.createDataFrame([(s, s + 1) for s in range(1, 24)], "station_id long, neighbor_id long")
    found = {r.station_id: (r["T"], r["rounds"]) for r in stations.neighbor_gap_fill(merged, pairs).where("date = '2020-01-10'").collect()}
    assert found == {s: (76.0 + s, 24 - s) for s in range(1, 25)}


def test_hours_are_counted_without_a_time_zone(spark):
    # The clocks of this zone skip an hour on that day.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Athens")
    try:
        rows = [(1, dt.datetime(2022, 3, 27, h, 0, 40)) for h in range(24)]
        found = sensors.hourly_completeness(spark.createDataFrame(rows, "station_id long, observed_at timestamp_ntz")).collect()
        assert [(r.day, r.n_hours) for r in found] == [(dt.date(2022, 3, 27), 24)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_heavy_stations_hold_their_share(spark):
    rows = spark.createDataFrame([(1,)] * 90 + [(2,)] * 6 + [(3,)] * 4, "station_id long")
    assert {r.station_id for r in approx.heavy_stations(rows).collect()} == {1, 2}


def test_stored_tables_are_replaced_by_a_second_run(spark, data_dir):
    for job in (jobs.csv_header_validation, jobs.csv_delivery_ingest, jobs.station_daily_merge):
        assert job(spark, f"{data_dir}/sf0.001").count() == job(spark, f"{data_dir}/sf0.001").count()
    path = jobs._out(spark, "station_days/" + jobs._input_key(f"{data_dir}/sf0.001"))
    assert spark.read.parquet(path).count() == job(spark, f"{data_dir}/sf0.001").count()


def test_station_and_sensor_features_are_stored_apart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    returned = {"station_features": jobs.station_feature_table(spark, base), "sensor_features": jobs.sensor_feature_table(spark, base)}
    jobs.station_feature_table(spark, base)
    for name, table in returned.items():
        path = jobs._out(spark, f"{name}/{jobs._input_key(base)}")
        stored = spark.read.schema(table.schema).parquet(path).select(table.columns)
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, table.collect()))
        assert {x for x in os.listdir(path) if "=" in x} == {f"station_id={r.station_id}" for r in table.select("station_id").distinct().collect()}
    assert returned["station_features"].count() > 0
