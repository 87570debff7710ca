"""Station-level jobs: merging deliveries, climate summaries, the register and neighbours."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseries.functions.text import clean_name, name_key
from stationseries.operators.components import connected_components
from stationseries.sources.tables import MEASURES

EARTH_RADIUS_KM = 6371.0


# --- merged daily values -------------------------------------------------------------------

def station_daily_merge(repaired: DataFrame, files: DataFrame) -> DataFrame:
    """One value set per station and day: the line of the latest-received file (ties by larger
    file_id), and within it the line with the largest row_pos for that date.

    A grouped ``max`` over (station_id, date) of the line behind what it is ranked by: partial aggregation
    keeps a busy station's many re-deliveries from meeting in one task, and the key spreads a station over its days.
    """
    received = files.select("file_id", "received_at")
    lines = repaired.join(received, "file_id", "left")
    pick = F.max(F.struct("received_at", "file_id", "row_pos", *MEASURES)).alias("_pick")
    return (lines.groupBy("station_id", "date").agg(pick)
            .select("station_id", "date", "_pick.file_id", "_pick.row_pos", *[f"_pick.{m}" for m in MEASURES]))


def monthly_station_summary(merged: DataFrame) -> DataFrame:
    return (merged.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("T").alias("t_mean"), F.avg("Tmax").alias("tmax_mean"),
                 F.avg("Tmin").alias("tmin_mean"), F.avg("RH").alias("rh_mean"),
                 F.sum("Precipitation").alias("precip_total")))


def annual_station_summary(merged: DataFrame, wet_threshold: float = 0.5) -> DataFrame:
    return (merged.groupBy("station_id", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("T").alias("t_mean"), F.max("Tmax").alias("tmax_max"),
                 F.min("Tmin").alias("tmin_min"), F.sum("Precipitation").alias("precip_total"),
                 F.count_if(F.col("Precipitation") > wet_threshold).alias("n_wet_days")))


def annual_temperature_trend(annual: DataFrame) -> DataFrame:
    """Least-squares slope of annual mean temperature against year, per decade."""
    used = annual.filter(F.col("t_mean").isNotNull())
    return used.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.regr_slope(F.col("t_mean"), F.col("year").cast("double")) * 10).alias("slope_per_decade"),
    )


def _earliest_date_of_extreme(value: str, largest: bool) -> Column:
    key = -F.col(value) if largest else F.col(value)
    return F.min_by(F.col("date"), F.when(F.col(value).isNotNull(), F.struct(key, F.col("date"))))


def station_records(merged: DataFrame) -> DataFrame:
    return merged.groupBy("station_id").agg(
        F.max("Tmax").alias("max_tmax"), _earliest_date_of_extreme("Tmax", True).alias("max_tmax_date"),
        F.min("Tmin").alias("min_tmin"), _earliest_date_of_extreme("Tmin", False).alias("min_tmin_date"),
    )


def file_overlap_conflicts(repaired: DataFrame) -> DataFrame:
    """Station-days delivered by several files whose repaired temperatures disagree."""
    return (repaired.groupBy("station_id", "date")
            .agg(F.count_distinct("file_id").alias("n_files"), F.min("T").alias("t_low"), F.max("T").alias("t_high"))
            .filter((F.col("n_files") >= 2) & (F.col("t_low") < F.col("t_high"))))


# --- register -----------------------------------------------------------------------------

def station_directory(stations: DataFrame, networks: DataFrame, files: DataFrame) -> DataFrame:
    """The station register as a lookup table: normalised names, network description, file count."""
    n_files = files.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_files"))
    nets = networks.select("network", F.col("description").alias("network_description"))
    out = (stations.select("station_id", "station_code", "name", "network")
           .join(nets, "network", "left")
           .join(n_files, "station_id", "left")
           .withColumn("name_clean", clean_name(F.col("name"))))
    return out.select("station_id", "station_code", "name_clean", name_key(F.col("name_clean")).alias("name_key"),
                      "network", "network_description",
                      F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"))


def network_coverage_by_decade(merged: DataFrame, stations: DataFrame) -> DataFrame:
    nets = stations.select("station_id", "network")
    return (merged.join(nets, "station_id", "left")
            .withColumn("decade", (F.floor(F.year("date") / 10) * 10).cast("int"))
            .groupBy("network", "decade")
            .agg(F.count_distinct("station_id").alias("n_stations"), F.count(F.lit(1)).alias("n_station_days")))


# --- distances and neighbours -------------------------------------------------------------

def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _chord_for_km(km: float, radius: float = EARTH_RADIUS_KM) -> float:
    return 2 * math.sin(min(km / radius, math.pi) / 2)


def _cells(stations: DataFrame, cell: float) -> DataFrame:
    x, y, z = _unit_vector(F.col("latitude"), F.col("longitude"))
    return (stations.select("station_id", "latitude", "longitude")
            .withColumn("_cx", F.floor(x / cell)).withColumn("_cy", F.floor(y / cell))
            .withColumn("_cz", F.floor(z / cell)))


def nearest_neighbor_station(stations: DataFrame, start_km: float = 100.0) -> DataFrame:
    """For every station the closest other one (ties by smaller station_id).

    Search rounds on a 3-D grid: a round with cells of chord ``c`` finds every station within
    chord ``c`` for sure, so a station whose best candidate lies within that radius is settled;
    the others move to the next round with cells twice as large. No all-pairs product is formed.
    """
    from stationseries.session import cut_lineage
    pending = stations.select("station_id", "latitude", "longitude")
    found = None
    km = start_km
    while True:
        chord = _chord_for_km(km)
        cands = candidate_pairs_for(pending, stations, chord)
        best = (cands.groupBy("a_id")
                .agg(F.min_by(F.struct("distance_km", "b_id"), F.struct("distance_km", "b_id")).alias("_b"))
                .select(F.col("a_id").alias("station_id"), F.col("_b.b_id").alias("neighbor_id"),
                        F.col("_b.distance_km").alias("distance_km")))
        settled = cut_lineage(best.filter(F.col("distance_km") <= km))
        found = settled if found is None else found.unionByName(settled)
        pending = cut_lineage(pending.join(settled.select("station_id"), "station_id", "left_anti"))
        if km >= math.pi * EARTH_RADIUS_KM or pending.limit(1).count() == 0:
            break
        km *= 2
    return found


def candidate_pairs_for(probes: DataFrame, stations: DataFrame, cell: float) -> DataFrame:
    """Pairs from ``probes`` to ``stations`` whose 3-D grid cells (edge ``cell`` in chord length on
    the unit sphere) differ by at most one on every axis. Every pair closer than ``cell`` in
    chord length is among them, and far pairs are never formed."""
    grid_p = _cells(probes, cell).select(F.col("station_id").alias("a_id"), F.col("latitude").alias("a_lat"),
                                         F.col("longitude").alias("a_lon"), "_cx", "_cy", "_cz")
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    grid_p = (grid_p.withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
              .withColumn("_dz", F.explode(offsets))
              .select("a_id", "a_lat", "a_lon", (F.col("_cx") + F.col("_dx")).alias("_cx"),
                      (F.col("_cy") + F.col("_dy")).alias("_cy"), (F.col("_cz") + F.col("_dz")).alias("_cz")))
    grid_s = _cells(stations, cell).select(F.col("station_id").alias("b_id"), F.col("latitude").alias("b_lat"),
                                           F.col("longitude").alias("b_lon"), "_cx", "_cy", "_cz")
    return (grid_p.join(grid_s, ["_cx", "_cy", "_cz"]).filter(F.col("a_id") != F.col("b_id"))
            .select("a_id", "b_id",
                    great_circle_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")).alias("distance_km")))


def proximity_edges(stations: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Undirected edges (both directions) between stations at most ``max_km`` apart."""
    return (candidate_pairs_for(stations, stations, _chord_for_km(max_km))
            .filter(F.col("distance_km") <= max_km).select("a_id", "b_id"))


def stations_within(stations: DataFrame, max_km: float) -> DataFrame:
    """:func:`proximity_edges` of a register that may hold repeated rows and unusable positions."""
    placed = stations.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return proximity_edges(placed.dropDuplicates(["station_id"]), max_km)


def station_proximity_components(stations: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Groups of stations that are linked by steps of at most ``max_km``, named by their least id."""
    edges = proximity_edges(stations, max_km).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    linked = connected_components(edges).withColumnRenamed("node", "station_id")
    labels = (stations.select("station_id").join(linked, "station_id", "left")
              .select("station_id", F.coalesce("component", "station_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("station_id", F.col("label").alias("component_id"), "component_size"))


def neighbor_difference_check(pairs: DataFrame, merged: DataFrame, k_sd: float = 4.0) -> DataFrame:
    """Daily T difference between each station and its nearest neighbour on common days: mean,
    sample spread, and days departing by more than ``k_sd`` spreads from the mean."""
    from stationseries.session import save_round
    t = merged.filter(F.col("T").isNotNull()).select("station_id", "date", "T")
    other = t.select(F.col("station_id").alias("neighbor_id"), "date", F.col("T").alias("_tn"))
    diffs = save_round(pairs.select("station_id", "neighbor_id").join(t, "station_id")
                        .join(other, ["neighbor_id", "date"])
                        .select("station_id", "neighbor_id", (F.col("T") - F.col("_tn")).alias("diff")))
    stats = (diffs.groupBy("station_id", "neighbor_id")
             .agg(F.count(F.lit(1)).alias("n_common"), F.avg("diff").alias("mean_diff"),
                  F.stddev_samp("diff").alias("sd_diff"))
             .filter(F.col("n_common") >= 2))
    outliers = (diffs.join(stats, ["station_id", "neighbor_id"])
                .groupBy("station_id", "neighbor_id")
                .agg(F.count_if((F.col("sd_diff") > 0)
                                & (F.abs(F.col("diff") - F.col("mean_diff")) > k_sd * F.col("sd_diff")))
                     .alias("n_outliers")))
    return (stats.join(outliers, ["station_id", "neighbor_id"])
            .select("station_id", "neighbor_id", "n_common", "mean_diff", "sd_diff", "n_outliers"))


def measured(column: str) -> Column:
    """The column without the value that stations report in place of a missing measurement."""
    return F.nullif(F.col(column), F.lit(-999.0))


def _near_baseline(years: DataFrame, stations: DataFrame, near_km: float) -> DataFrame:
    """Per station and year of its span, a temperature level built up from the yearly changes at near stations.

    Changes since the year before are averaged over the other stations of the surrounding grid cells, or
    over all others in years when none of those reports. As only changes count, a warm or cold station that
    joins or leaves does not move the level. Cells are summed first, so no pairs of stations are formed.
    """
    before = years.select("station_id", (F.col("year") + 1).alias("year"), F.col("t_mean").alias("_before"))
    own = years.join(before, ["station_id", "year"]).select(
        "station_id", "year", (F.col("t_mean") - F.col("_before")).alias("_own"))
    grid = ["_cx", "_cy", "_cz"]
    cells = _cells(stations.dropDuplicates(["station_id"]), _chord_for_km(near_km)).select("station_id", *grid)
    in_cell = own.join(cells, "station_id").groupBy(*grid, "year").agg(F.sum("_own").alias("_s"), F.count("_own").alias("_n"))
    around = cells
    for axis in grid:
        around = around.withColumn("_d", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(axis, F.col(axis) + F.col("_d"))
    near = around.join(in_cell, grid).groupBy("station_id", "year").agg(F.sum("_s").alias("_near"), F.sum("_n").alias("_n_near"))
    everywhere = own.groupBy("year").agg(F.sum("_own").alias("_all"), F.count("_own").alias("_n_all"))
    spans = years.groupBy("station_id").agg(F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    joined = (spans.join(own, ["station_id", "year"], "left").join(near, ["station_id", "year"], "left")
              .join(everywhere, "year", "left"))
    own_change, counted = F.coalesce("_own", F.lit(0.0)), F.col("_own").isNotNull().cast("int")

    def others(total: str, n: str) -> Column:
        return F.when(F.col(n) > counted, (F.col(total) - own_change) / (F.col(n) - counted))

    upto = Window.partitionBy("station_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    change = F.coalesce(others("_near", "_n_near"), others("_all", "_n_all"), F.lit(0.0))
    return joined.select("station_id", "year", F.sum(change).over(upto).alias("_level"))


def homogeneity_breakpoints(annual: DataFrame, stations: DataFrame, critical: float = 9.0, min_years: int = 10,
                            near_km: float = 300.0) -> DataFrame:
    """Most likely shift in each station's annual mean temperature (standard normal homogeneity
    test).

    The tested series is the station's annual mean minus a level that follows the yearly changes at
    near stations, which removes the shared climate signal; it is standardised, and for every split
    year k the statistic ``k * mean_before^2 + (n - k) * mean_after^2`` is computed from prefix
    sums (windows over one station's years only). The split with the largest statistic is
    reported; ``significant`` marks statistics above ``critical``. Stations with under ``min_years``
    years, or without any variation, have no statistic.
    """
    years = annual.filter(F.col("t_mean").isNotNull()).select("station_id", "year", "t_mean")
    rel = (years.join(_near_baseline(years, stations, near_km), ["station_id", "year"])
           .withColumn("x", F.round(F.col("t_mean") - F.col("_level"), 9)))
    k = Window.partitionBy("station_id")
    z = (rel.withColumn("_mu", F.avg("x").over(k)).withColumn("_sd", F.stddev_samp("x").over(k))
         .withColumn("_n_years", F.count(F.lit(1)).over(k))
         .filter((F.col("_n_years") >= min_years) & (F.col("_sd") > 0))
         .withColumn("z", (F.col("x") - F.col("_mu")) / F.col("_sd")))
    upto = k.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    stat = (z.withColumn("_k", F.count(F.lit(1)).over(upto)).withColumn("_s", F.sum("z").over(upto))
            .withColumn("_s_all", F.sum("z").over(k))
            .filter(F.col("_k") < F.col("_n_years"))
            .withColumn("t_stat", F.col("_k") * F.pow(F.col("_s") / F.col("_k"), 2)
                        + (F.col("_n_years") - F.col("_k"))
                        * F.pow((F.col("_s_all") - F.col("_s")) / (F.col("_n_years") - F.col("_k")), 2))
            .withColumn("_after", (F.col("_s_all") - F.col("_s")) / (F.col("_n_years") - F.col("_k")))
            .withColumn("_before", F.col("_s") / F.col("_k")))
    best = series_top(stat, "station_id", F.col("t_stat").desc())
    found = best.select("station_id", F.col("_n_years").cast("bigint").alias("n_years"),
                       (F.col("year") + 1).alias("break_year"), "t_stat",
                       ((F.col("_after") - F.col("_before")) * F.col("_sd")).alias("shift"),
                       (F.col("t_stat") > critical).alias("significant"))
    every = years.groupBy("station_id").agg(F.count(F.lit(1)).alias("_years"))
    return (every.join(found, "station_id", "left").withColumn("n_years", F.coalesce("n_years", "_years"))
            .select(found.columns))


def series_top(df: DataFrame, key: str, order: Column) -> DataFrame:
    w = Window.partitionBy(key).orderBy(order, F.col("year"))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def neighbor_gap_fill(merged: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fill missing daily T from the nearest neighbour, offset by the pair's mean difference,
    repeating while new fills appear: a day filled in one round can fill its neighbour's
    station in the next. Every day from a station's first to its last one is returned, also those
    without a row in ``merged``, with ``filled`` marking estimated values and ``rounds`` the round
    that produced them (0 for observations).

    A gap that stayed open can only be filled from a value of the last round, so a round reads the open
    gaps and these values, and writes what changed.
    """
    from stationseries.session import cut_lineage, save_round
    merged = merged.select("station_id", "date", measured("T").alias("T"))
    days = merged.groupBy("station_id").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    offsets = cut_lineage(neighbor_difference_check(pairs, merged).select("station_id", "neighbor_id", "mean_diff"))
    every = save_round(days.join(merged, ["station_id", "date"], "left"))

    def of_round(values: DataFrame, r: int) -> DataFrame:
        return values.select("station_id", "date", "T", F.lit(r > 0).alias("filled"), F.lit(r).alias("rounds"))

    latest, gaps = every.filter(F.col("T").isNotNull()), every.filter(F.col("T").isNull())
    known = of_round(latest, 0)
    for r in count(1):
        near = latest.select(F.col("station_id").alias("neighbor_id"), "date", F.col("T").alias("_tn"))
        latest = save_round(gaps.select("station_id", "date").join(offsets, "station_id").join(near, ["neighbor_id", "date"])
                            .select("station_id", "date", (F.col("_tn") + F.col("mean_diff")).alias("T")))
        if latest.isEmpty():
            return known.unionByName(of_round(gaps, 0))
        known = known.unionByName(of_round(latest, r))
        gaps = save_round(gaps.join(latest, ["station_id", "date"], "left_anti"))
