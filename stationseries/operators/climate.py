"""Climate monitoring over the station archive: warm spells, droughts, the regional series and instability by decade.

The archive holds one row per station and date, so a station has at most one row for each calendar day, and
windows over one station are bounded by the calendar, whatever the number of files delivered. Each statement
in SQL (DuckDB dialect) runs over a view named station_archive and, where needed, one named stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseries.operators import index, series
from stationseries.plans import features as fx

#: Temperatures outside this range are not measurements.
LEAST_TEMPERATURE, GREATEST_TEMPERATURE = -90.0, 60.0
DAYS_OF_YEAR = 366


def plausible_temperature(column: str) -> Column:
    return F.when(F.col(column).between(LEAST_TEMPERATURE, GREATEST_TEMPERATURE), F.col(column))


# --- warm spells ---------------------------------------------------------------------------

def hot_day_thresholds(archive: DataFrame, around: int = 7, tenths: int = 9) -> DataFrame:
    """Per station and day of year the least maximum temperature that tenths of ten values do not exceed.

    The values are those of all years on days of year at most `around` away, where the year closes on itself.
    They are gathered once per day of year (one value a year at most), and the first and last days are
    repeated beyond the ends of the year, so that a window of days needs no value copied to its neighbours.
    """
    by_day = (archive.select("station_id", F.dayofyear("date").alias("doy"), plausible_temperature("Tmax").alias("x"))
              .groupBy("station_id", "doy").agg(F.collect_list("x").alias("values")))
    places = F.filter(F.array(*(F.col("doy") + shift for shift in (-DAYS_OF_YEAR, 0, DAYS_OF_YEAR))),
                      lambda d: d.between(1 - around, DAYS_OF_YEAR + around))
    # A day of year without any row still counts its neighbours, but no row asks for its threshold.
    window = Window.partitionBy("station_id").orderBy("place").rangeBetween(-around, around)
    pooled = (by_day.withColumn("place", F.explode(places))
              .select("station_id", "doy", "place", F.sort_array(F.flatten(F.collect_list("values").over(window))).alias("pooled")))
    # The smallest whole number of values that makes up at least the share.
    needed = F.floor((F.size("pooled") * tenths + 9) / 10).cast("int")
    return (pooled.where((F.col("place") == F.col("doy")) & (F.size("pooled") > 0))
            .select("station_id", "doy", F.element_at("pooled", needed).alias("threshold")))


def hot_days(archive: DataFrame) -> DataFrame:
    """Station-days with a maximum temperature above the threshold of their day of year."""
    days = archive.select("station_id", "date", F.dayofyear("date").alias("doy"), plausible_temperature("Tmax").alias("Tmax"))
    return days.join(hot_day_thresholds(archive), ["station_id", "doy"]).where(F.col("Tmax") > F.col("threshold"))


def warm_spells(archive: DataFrame, least_days: int = 3) -> DataFrame:
    """Longest runs of consecutive hot calendar days at each station.

    A day without a row or without a plausible maximum ends a run. In date order, the distance between a hot
    day's date and its number is the same for all days of a run.
    """
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    return (hot_days(archive).withColumn("run", F.date_sub("date", number))
            .groupBy("station_id", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"),
                 F.max("Tmax").alias("peak_tmax"), F.avg(F.col("Tmax") - F.col("threshold")).alias("mean_excess"))
            .where(F.col("n_days") >= least_days).drop("run"))


WARM_SPELLS_SQL = """
WITH days AS (
  SELECT station_id, date, dayofyear(date) AS doy, Tmax FROM station_archive WHERE Tmax BETWEEN -90 AND 60
), year_days AS (SELECT DISTINCT station_id, doy FROM days),
pooled AS (
  SELECT y.station_id, y.doy, d.Tmax AS x,
    row_number() OVER (PARTITION BY y.station_id, y.doy ORDER BY d.Tmax) AS place,
    count(*) OVER (PARTITION BY y.station_id, y.doy) AS n
  FROM year_days y JOIN days d ON y.station_id = d.station_id AND least(abs(y.doy - d.doy), 366 - abs(y.doy - d.doy)) <= 7
), thresholds AS (SELECT station_id, doy, min(x) AS threshold FROM pooled WHERE 10 * place >= 9 * n GROUP BY ALL),
hot AS (
  SELECT d.*, threshold, date - CAST(row_number() OVER (PARTITION BY d.station_id ORDER BY date) AS INTEGER) AS run
  FROM days d JOIN thresholds t ON d.station_id = t.station_id AND d.doy = t.doy WHERE Tmax > threshold
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(Tmax) AS peak_tmax,
  avg(Tmax - threshold) AS mean_excess
FROM hot GROUP BY station_id, run HAVING count(*) >= 3
"""


# --- droughts ------------------------------------------------------------------------------

def drought_monitor(archive: DataFrame, least_days: int = 25, least_years: int = 10) -> DataFrame:
    """Precipitation over three calendar months, ranked among the same months of the station's other years.

    A month counts if least_days of its days have a value that is not negative, and a row needs three such
    months in a row. Ties count as equally dry. A season is a drought if at most a tenth of at least
    least_years seasons were as dry.
    """
    amount = F.when(F.col("Precipitation") >= 0, F.col("Precipitation"))
    months = (archive.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
              .agg(F.count(amount).alias("n"), F.sum(amount).alias("total")).where(F.col("n") >= least_days)
              .withColumn("at", F.col("year") * 12 + F.col("month")))
    season = Window.partitionBy("station_id").orderBy("at").rangeBetween(-2, 0)
    seasons = (months.withColumn("n_months", F.count(F.lit(1)).over(season)).withColumn("precip_3m", F.round(F.sum("total").over(season), 2))
               .where("n_months = 3"))
    years = Window.partitionBy("station_id", "month")
    n_years = F.count(F.lit(1)).over(years)
    as_dry = F.count(F.lit(1)).over(years.orderBy("precip_3m").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (seasons.select("station_id", "year", "month", "precip_3m", n_years.alias("n_years"), as_dry.alias("n_as_dry"))
            .withColumn("drought", (F.col("n_years") >= least_years) & (F.col("n_as_dry") * 10 <= F.col("n_years"))))


DROUGHT_MONITOR_SQL = """
WITH months AS (
  SELECT station_id, year(date) * 12 + month(date) - 1 AS at, sum(Precipitation) AS total
  FROM station_archive WHERE Precipitation >= 0 GROUP BY ALL HAVING count(*) >= 25
), seasons AS (
  SELECT a.station_id, a.at, round(a.total + b.total + c.total, 2) AS precip_3m
  FROM months a JOIN months b ON a.station_id = b.station_id AND b.at = a.at - 1 JOIN months c ON a.station_id = c.station_id AND c.at = a.at - 2
)
SELECT s.station_id, CAST(s.at // 12 AS INTEGER) AS year, CAST(s.at % 12 + 1 AS INTEGER) AS month, s.precip_3m, count(*) AS n_years,
  count(*) FILTER (o.precip_3m <= s.precip_3m) AS n_as_dry,
  count(*) >= 10 AND 10 * count(*) FILTER (o.precip_3m <= s.precip_3m) <= count(*) AS drought
FROM seasons s JOIN seasons o ON s.station_id = o.station_id AND s.at % 12 = o.at % 12 GROUP BY ALL
"""


# --- the regional series -------------------------------------------------------------------

def grid_cells(stations: DataFrame, degrees: int = 5) -> DataFrame:
    """Stations with a usable position and the southern and western edges of their cells."""
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    south = F.least(F.floor(F.col("latitude") / degrees) * degrees, F.lit(90 - degrees))
    return (stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).dropDuplicates(["station_id"])
            .select("station_id", south.cast("int").alias("south"), (F.floor(longitude / degrees) * degrees).cast("int").alias("west")))


def monthly_anomalies(archive: DataFrame, first_year: int = 1961, last_year: int = 1990, least_days: int = 20) -> DataFrame:
    """Each station's monthly mean temperature as its distance from that of the base years."""
    t = plausible_temperature("T")
    months = (archive.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
              .agg(F.count(t).alias("n"), F.avg(t).alias("t")).where(F.col("n") >= least_days))
    base = F.avg(F.when(F.col("year").between(first_year, last_year), F.col("t"))).over(Window.partitionBy("station_id", "month"))
    return months.select("station_id", "year", "month", (F.col("t") - base).alias("anomaly")).where("anomaly IS NOT NULL")


def regional_temperature_series(archive: DataFrame, stations: DataFrame, degrees: int = 5) -> DataFrame:
    """One temperature anomaly a month for the whole region.

    Stations are averaged within grid cells first, and cells are weighted by their area, so that a dense
    network counts no more than a sparse one. Anomalies keep stations that join or leave from moving the mean.
    """
    cells = (monthly_anomalies(archive).join(grid_cells(stations, degrees), "station_id").groupBy("year", "month", "south", "west")
             .agg(F.avg("anomaly").alias("anomaly"), F.count(F.lit(1)).alias("n")))
    area = F.cos(F.radians(F.col("south") + degrees / 2))
    return cells.groupBy("year", "month").agg((F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly"),
                                              F.sum("n").alias("n_stations"), F.count(F.lit(1)).alias("n_cells"))


REGIONAL_TEMPERATURE_SERIES_SQL = """
WITH months AS (
  SELECT station_id, year(date) AS year, month(date) AS month, avg(T) AS t
  FROM station_archive WHERE T BETWEEN -90 AND 60 GROUP BY ALL HAVING count(*) >= 20
), normals AS (SELECT station_id, month, avg(t) AS normal FROM months WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL),
places AS (
  SELECT station_id, CASE WHEN latitude = 90 THEN 85 ELSE floor(latitude / 5) * 5 END AS south,
    CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude / 5) * 5 END AS west
  FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), cells AS (
  SELECT year, month, south, west, avg(t - normal) AS anomaly, count(*) AS n
  FROM months JOIN normals USING (station_id, month) JOIN places USING (station_id) GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  sum(anomaly * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly,
  CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_cells
FROM cells GROUP BY year, month
"""


# --- instability by decade -----------------------------------------------------------------

INSTABILITY_PARTS = (*index.INDEX_WEIGHTS, "cii_raw")


def instability_by_decade(archive: DataFrame) -> DataFrame:
    """Exact medians of the raw index and its components for each station and decade.

    Signals and normals run over the station's whole series, across decades. The archive's values are
    repaired already. The unscaled index is used, as scaled ones cannot be compared between stations. It follows
    from the components, so only these are exchanged to bring the days of a decade together.
    """
    ordered = series.number_in_date_order(archive.select("station_id", "date", "T", "Tmax", "Tmin", "RH", "Precipitation"), ["station_id"], tie=None)
    parts = index.add_components(fx.seasonal_signals(ordered, ["station_id"], repair=False))
    decade = (F.floor(F.year("date") / 10) * 10).cast("int").alias("decade")
    return (parts.select("station_id", decade, *index.INDEX_WEIGHTS).repartition("station_id", "decade")
            .withColumn("cii_raw", index.weighted(index.INDEX_WEIGHTS)).groupBy("station_id", "decade")
            .agg(F.count(F.lit(1)).alias("n_days"), *(F.median(part).alias(part) for part in INSTABILITY_PARTS)))
