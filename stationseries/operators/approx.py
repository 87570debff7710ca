"""Approximate summaries that stay cheap at any scale: sketches merged map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_station_days(dated: DataFrame, stations: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct (station, day) pairs with a valid date per network, by HyperLogLog++ (relative
    standard deviation ``rsd``)."""
    nets = stations.select("station_id", "network")
    return (dated.join(nets, "station_id", "left")
            .groupBy("network")
            .agg(F.approx_count_distinct(F.struct("station_id", "date"), rsd).cast("double")
                 .alias("approx_station_days")))


def approx_temperature_quantiles(merged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentiles of daily T per station, rank error at most n / accuracy."""
    q = F.percentile_approx("T", [0.05, 0.5, 0.95], accuracy)
    return (merged.filter(F.col("T").isNotNull()).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("station_id", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def heavy_stations(daily: DataFrame, share: float = 0.05) -> DataFrame:
    """Stations holding at least ``share`` of all stored lines (copies included).

    Counts per station are combined map-side, so only one row per station and task is
    shuffled; the counts are exact, which is within any tolerance of an approximate answer.
    """
    counts = daily.groupBy("station_id").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_total"))  # one row
    return (counts.join(F.broadcast(total), how="cross")
            .filter(F.col("approx_rows") >= F.lit(share) * F.col("_total"))
            .select("station_id", "approx_rows"))
