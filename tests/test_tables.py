import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationseries.plans import features as fx
from stationseries.plans import jobs
from stationseries.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_chunked_feature_table_equals_whole_series(spark, small):
    daily = read_table(spark, small, "daily_obs")
    key = ["file_id", "row_pos"]
    a = fx.climate_feature_table(daily).toPandas().sort_values(key).reset_index(drop=True)
    b = fx.climate_feature_table(daily, chunk_rows=97).toPandas().sort_values(key).reset_index(drop=True)
    assert len(a) > 0
    pd.testing.assert_frame_equal(a, b, rtol=1e-9)
    assert a["climate_instability_index"].between(0, 100).all()
    assert a[fx.PUBLISHED].notna().all().all()


def test_ranking_has_24_features_per_file(spark, small):
    report = jobs.feature_ranking_report(spark, small)
    per_file = report.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("p")).collect()
    assert per_file and all(r.n == 24 and r.p == 24 for r in per_file)


def test_profile_counts_repeats(spark, small):
    prof = jobs.ingest_profile(spark, small).toPandas()
    raw = read_table(spark, small, "daily_obs").groupBy("file_id").count().toPandas()
    merged = prof.merge(raw, on="file_id")
    assert (merged["n_stored"] == merged["count"]).all()
    assert (merged["n_repeated"] >= 0).all()
    assert (merged["n_valid_dates"] <= merged["n_rows"]).all()


def test_merge_keeps_latest_delivery(spark, small):
    merged = jobs.station_daily_merge(spark, small)
    assert merged.groupBy("station_id", "date").count().filter("count > 1").count() == 0


def test_nearest_neighbour_matches_brute_force(spark, small):
    got = {r.station_id: (r.neighbor_id, r.distance_km) for r in jobs.nearest_neighbor_station(spark, small).collect()}
    st = read_table(spark, small, "stations").toPandas()
    import math
    for _, a in st.iterrows():
        best = None
        for _, b in st.iterrows():
            if a.station_id == b.station_id:
                continue
            p1, p2 = math.radians(a.latitude), math.radians(b.latitude)
            dl = math.radians(b.longitude - a.longitude)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
            d = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))
            if best is None or (d, b.station_id) < best:
                best = (d, b.station_id)
        assert got[a.station_id][0] == best[1]
        assert got[a.station_id][1] == pytest.approx(best[0], rel=1e-9)
