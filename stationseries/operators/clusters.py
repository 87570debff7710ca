"""K-means grouping of stations by their annual temperature cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = list(range(1, 13))


def monthly_profiles(merged: DataFrame) -> DataFrame:
    """One row per station with its 12 monthly mean temperatures; stations with a month missing
    are left out."""
    wide = (merged.filter(F.col("T").isNotNull()).withColumn("_m", F.month("date"))
            .groupBy("station_id").pivot("_m", MONTHS).agg(F.avg("T")))
    cols = [F.col(str(m)) for m in MONTHS]
    return (wide.select("station_id", F.array(*cols).alias("profile"))
            .filter(F.forall("profile", lambda x: x.isNotNull())))


def _assign(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (ties to the lower number) and the distance to it."""
    d2 = [F.aggregate(F.zip_with("profile", F.array(*[F.lit(float(v)) for v in c]), lambda a, b: (a - b) * (a - b)),
                      F.lit(0.0), lambda acc, x: acc + x) for c in centres]
    best = F.array_min(F.array(*[F.struct(d.alias("d2"), F.lit(i).alias("i")) for i, d in enumerate(d2)]))
    return profiles.withColumn("_best", best).select(
        "station_id", "profile", F.col("_best.i").cast("int").alias("cluster"),
        F.sqrt(F.col("_best.d2")).alias("dist"))


def kmeans_clusters(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Lloyd iterations from the profiles of the ``k`` smallest station ids until no assignment
    changes. Only the ``k`` centres (k x 12 numbers) are collected between iterations."""
    from stationseries.session import cut_lineage
    profiles = cut_lineage(profiles)
    seeds = profiles.orderBy("station_id").limit(k).collect()
    centres = [list(r.profile) for r in seeds]
    if not centres:
        return profiles.select("station_id", F.lit(None).cast("int").alias("cluster"),
                               F.lit(None).cast("double").alias("dist")).limit(0)
    previous = None
    assigned = None
    while True:
        assigned = cut_lineage(_assign(profiles, centres))
        current = assigned.select("station_id", F.col("cluster").alias("_prev"))
        if previous is not None and assigned.join(previous, "station_id").filter(
                F.col("cluster") != F.col("_prev")).limit(1).count() == 0:
            break
        previous = current
        means = (assigned.groupBy("cluster")
                 .agg(*[F.avg(F.col("profile")[i]).alias(f"m{i}") for i in range(12)]).collect())
        for row in means:
            centres[row.cluster] = [row[f"m{i}"] for i in range(12)]
    return assigned.select("station_id", "cluster", "dist")
