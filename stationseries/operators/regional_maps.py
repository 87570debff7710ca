"""What happens across the region: monthly temperature on a fine grid, and heatwaves followed from cell to cell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.operators.climate import grid_cells, hot_days, monthly_anomalies, plausible_temperature
from stationseries.operators.components import connected_components
from stationseries.operators.stations import EARTH_RADIUS_KM, great_circle_km
from stationseries.session import save_round

# --- monthly temperature on a grid ---------------------------------------------------------


def cells_in_reach(stations: DataFrame, reach_km: float) -> DataFrame:
    """Each station's cells of one degree whose centre is less than reach_km away, with the distance.

    For each row of cells the spherical distance gives the span of longitudes in reach, so hardly any cell is
    tried in vain. Spans run across longitude 180, and near a pole around it.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    degrees = math.degrees(reach_km / EARTH_RADIUS_KM)
    usable = latitude.between(-90, 90) & longitude.between(-180, 180)
    souths = F.sequence(F.greatest(F.floor(latitude - degrees - 0.5), F.lit(-90)), F.least(F.floor(latitude + degrees), F.lit(89)))
    rows = (stations.where(usable).dropDuplicates(["station_id"]).select("station_id", "latitude", "longitude", F.explode(souths).alias("south"))
            .withColumn("middle", F.col("south") + 0.5))
    # The haversine formula solved for the difference of longitudes; 1 or more where all of them are in reach.
    room = F.lit(math.sin(reach_km / EARTH_RADIUS_KM / 2) ** 2) - F.pow(F.sin(F.radians(F.col("middle") - latitude) / 2), 2)
    part = F.coalesce(F.try_divide(room, F.cos(F.radians(latitude)) * F.cos(F.radians("middle"))), F.lit(1.0))
    half = F.degrees(2 * F.asin(F.sqrt(F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0)))))
    first = F.floor(longitude - half - 0.5)
    wests = F.sequence(first, F.least(F.floor(longitude + half), first + 359))
    return (rows.withColumn("west", F.explode(wests)).withColumn("west", F.pmod(F.col("west") + 180, F.lit(360)) - 180)
            .withColumn("km", great_circle_km(latitude, longitude, F.col("middle"), F.col("west") + 0.5)).where(F.col("km") < reach_km)
            .select("station_id", F.col("south").cast("int").alias("south"), F.col("west").cast("int").alias("west"), "km"))


def gridded_monthly_temperature(archive: DataFrame, stations: DataFrame, reach_km: float = 500.0) -> DataFrame:
    """Monthly temperature anomalies for every cell of one degree that has a station in reach.

    A cell takes the mean of all anomalies in reach of its centre, weighted by (r^2 - d^2) / (r^2 + d^2), so a
    station changes no cell beyond its reach.
    """
    weight = (reach_km ** 2 - F.col("km") * F.col("km")) / (reach_km ** 2 + F.col("km") * F.col("km"))
    return (monthly_anomalies(archive).join(cells_in_reach(stations, reach_km), "station_id").groupBy("year", "month", "south", "west")
            .agg((F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"), F.count(F.lit(1)).alias("n_stations"),
                 F.min("km").alias("nearest_km")))


#: The grid in SQL (DuckDB dialect) over a view named anomalies with station_id, year, month and anomaly, and stations.
GRIDDED_MONTHLY_TEMPERATURE_SQL = """
WITH cells AS (SELECT CAST(s AS INTEGER) AS south, CAST(w AS INTEGER) AS west FROM range(-90, 90) a(s), range(-180, 180) b(w)),
reach AS (
  SELECT station_id, south, west, 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(south + 0.5 - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(south + 0.5)) * pow(sin(radians(west + 0.5 - longitude) / 2), 2)))) AS km
  FROM stations, cells WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT year, month, south, west, sum(anomaly * (250000 - km * km) / (250000 + km * km)) / sum((250000 - km * km) / (250000 + km * km)) AS anomaly,
  count(*) AS n_stations, min(km) AS nearest_km
FROM anomalies JOIN reach USING (station_id) WHERE km < 500 GROUP BY ALL
"""


# --- heatwaves -----------------------------------------------------------------------------

def heatwave_tracking(archive: DataFrame, stations: DataFrame, degrees: int = 5, least_days: int = 3) -> DataFrame:
    """Heatwaves as connected sets of hot grid cells and days.

    A cell is hot on a day when at least half of its stations with a maximum temperature are hot for the time
    of year. Hot cells are linked to the same cell on the next day and to their northern and eastern neighbours
    on the same day, across longitude 180 too. Each heatwave of at least least_days dates is one row.
    """
    cells = grid_cells(stations, degrees)
    columns, n_cells = 360 // degrees, 360 // degrees * (180 // degrees)
    measured = (archive.where(plausible_temperature("Tmax").isNotNull()).join(cells, "station_id").groupBy("date", "south", "west")
                .agg(F.count(F.lit(1)).alias("n")))
    hot = save_round(hot_days(archive).select("station_id", "date", "Tmax").join(cells, "station_id"))
    row, column = (F.col("south") + 90) / degrees, (F.col("west") + 180) / degrees

    def number(row, column, day=0):
        return ((F.unix_date("date") + day) * n_cells + row * columns + column).cast("long")

    hot_cells = save_round(
        hot.groupBy("date", "south", "west").agg(F.count(F.lit(1)).alias("n_hot")).join(measured, ["date", "south", "west"])
        .where(F.col("n_hot") * 2 >= F.col("n"))
        .select("date", "south", "west", number(row, column).alias("node"),
                F.array(number(row, column, 1), number(row, (column + 1) % columns), F.when(row + 1 < 180 // degrees, number(row + 1, column))).alias("next")))
    links = hot_cells.select(F.col("node").alias("a"), F.explode("next").alias("b")).join(hot_cells.select(F.col("node").alias("b")), "b")
    waves = save_round(hot_cells.drop("next").join(connected_components(links.select("a", "b")), "node").drop("node"))

    by_date = waves.groupBy("component", "date").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("south", "west")).alias("corner"))
    spans = by_date.groupBy("component").agg(
        F.min("date").alias("start_date"), F.min_by("corner", "date").alias("corner"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_dates"), F.max("n").alias("max_cells")).where(F.col("n_dates") >= least_days)
    extent = waves.select("component", "south", "west").distinct().groupBy("component").agg(F.count(F.lit(1)).alias("n_cells"))
    touched = (hot.join(waves, ["date", "south", "west"]).groupBy("component", "station_id").agg(F.max("Tmax").alias("Tmax"))
               .groupBy("component").agg(F.count(F.lit(1)).alias("n_stations"), F.max("Tmax").alias("peak_tmax")))
    return spans.join(extent, "component").join(touched, "component").select(
        "start_date", "corner.south", "corner.west", "end_date", "n_cells", "max_cells", "n_stations", "peak_tmax")
