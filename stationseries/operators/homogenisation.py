"""Remove the jumps that station moves and new instruments leave in long temperature series.

A jump shows where a station departs from the stations around it, as those share its climate but not its
instruments. Everything is judged on yearly values, so what goes to Python is one short series a station.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationseries.operators.climate import plausible_temperature
from stationseries.operators.stations import stations_within

#: Values of the test statistic less than this apart count as tied.
TOLERANCE = 1e-9


def yearly_departures(archive: DataFrame, stations: DataFrame, least_days: int = 330, near_km: float = 1000.0) -> DataFrame:
    """How much warmer each station's year was than those of its neighbours, all as deviations from their own means.

    A year counts with least_days temperatures. Years in which no other station within near_km counts are left out.
    """
    t = plausible_temperature("T")
    means = (archive.groupBy("station_id", F.year("date").alias("year")).agg(F.count(t).alias("n"), F.avg(t).alias("t"))
             .where(F.col("n") >= least_days))
    years = means.select("station_id", "year", (F.col("t") - F.avg("t").over(Window.partitionBy("station_id"))).alias("deviation"))
    others = (stations_within(stations, near_km)
              .join(years.select(F.col("station_id").alias("b_id"), "year", F.col("deviation").alias("other")), "b_id")
              .groupBy(F.col("a_id").alias("station_id"), "year").agg(F.avg("other").alias("others")))
    return years.join(others, ["station_id", "year"]).select("station_id", "year", (F.col("deviation") - F.col("others")).alias("q"))


def find_break(q: np.ndarray, least_years: int, critical: float) -> int | None:
    """The number of values before the most likely jump, or None if no split reaches the critical statistic."""
    n = len(q)
    spread = q.std(ddof=1) if n >= 2 * least_years else 0.0
    if spread < TOLERANCE:
        return None
    sums = np.cumsum((q - q.mean()) / spread)
    before = np.arange(least_years, n - least_years + 1)
    first = sums[before - 1]
    statistic = first**2 / before + (sums[-1] - first) ** 2 / (n - before)
    if statistic.max() < critical - TOLERANCE:
        return None
    return int(before[np.argmax(statistic >= statistic.max() - TOLERANCE)])


def yearly_adjustments(q: np.ndarray, least_years: int = 5, critical: float = 9.0) -> np.ndarray:
    """What to add to each year so that all parts between jumps agree with the last one."""
    means, pending = np.empty(len(q)), [(0, len(q))]
    while pending:
        start, end = pending.pop()
        split = find_break(q[start:end], least_years, critical)
        if split is None:
            means[start:end] = q[start:end].mean()
        else:
            pending += [(start, start + split), (start + split, end)]
    return means[-1] - means


def homogenised_station_archive(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """The archive's temperatures, with the time before each jump brought to the level of the latest years.

    Implausible temperatures become null. Years that cannot be compared take the adjustment of the next year
    that can, and those after the last such year stay as they are.
    """
    def adjust(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year")
        return series[["station_id", "year"]].assign(found=yearly_adjustments(series["q"].to_numpy()))

    found = yearly_departures(archive, stations).groupBy("station_id").applyInPandas(adjust, "station_id long, year int, found double")
    days = archive.select("station_id", "date", F.year("date").alias("year"), *(plausible_temperature(c).alias(c) for c in ("T", "Tmax", "Tmin")))
    onwards = Window.partitionBy("station_id").orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    by_year = (days.select("station_id", "year").distinct().join(found, ["station_id", "year"], "left")
               .select("station_id", "year", F.coalesce(F.first("found", ignorenulls=True).over(onwards), F.lit(0.0)).alias("adjustment")))
    return days.join(by_year, ["station_id", "year"]).select(
        "station_id", "date", "adjustment", *((F.col(c) + F.col("adjustment")).alias(c) for c in ("T", "Tmax", "Tmin")))
