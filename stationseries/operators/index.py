"""Seasonal normals and the four-component climate instability index (CII).

Components add weighted terms in their own units; a null term counts as zero and the other
weights are not rescaled, so no component is ever null. The published index scales the raw
index to 0-100 over every dated line of the series, including lines the feature table later
drops, so appending lines can change every score of that series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.functions.measures import seasonal_transition, z
from stationseries.operators import series
from stationseries.operators.observations import LINES_CTE
from stationseries.session import save_round

THERMAL_WEIGHTS = {"t_sd7": 0.3, "t_shock": 0.25, "range_anomaly": 0.25, "t_gradient": 0.2}
MOISTURE_WEIGHTS = {"rh_sd7": 0.25, "rh_shock": 0.2, "vpd_sd3": 0.3, "precip_sd7": 0.15, "wet_switch": 0.1}
REGIME_WEIGHTS = {"air_mass_shock": 0.3, "air_mass_sd5": 0.25, "corr_breakdown": 0.25, "front_proxy": 0.2}
SEASONAL_WEIGHTS = {"t_anomaly": 0.4, "rh_anomaly": 0.3, "transition": 0.3}
INDEX_WEIGHTS = {"thermal": 0.3, "moisture": 0.3, "regime": 0.25, "seasonal": 0.15}


def weighted(weights: dict[str, float]):
    terms = [z(F.col(name)) * w for name, w in weights.items()]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def seasonal_normals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean T and RH per series and ordinal day of year (29 February shares day 60 with 1 March
    of common years), nulls skipped. At most 366 rows per series."""
    return (df.withColumn("doy", F.dayofyear("date"))
            .groupBy(*keys, "doy")
            .agg(F.avg("T").alias("t_normal"), F.avg("RH").alias("rh_normal"), F.count(F.lit(1)).alias("n_lines")))


def add_distances(df: DataFrame) -> DataFrame:
    """How far T and RH are from their normals."""
    return (df.withColumn("t_anomaly", F.abs(F.col("T") - F.col("t_normal")))
            .withColumn("rh_anomaly", F.abs(F.col("RH") - F.col("rh_normal"))))


def add_chunk_normals(chunked: DataFrame, df: DataFrame, keys: Sequence[str], chunk_rows: int) -> DataFrame:
    """Add ``doy`` and the normals of its day of year to each row of ``chunked``, which is ``df`` cut into chunks.

    The normals of a series travel as one row for each of its chunks and meet the chunk's rows in the
    exchange that windows over chunks need anyway, so the rows cross the network no second time.
    """
    by_day = (df.groupBy(*keys, F.dayofyear("date").alias("doy"))
              .agg(F.avg("T").alias("t"), F.avg("RH").alias("rh"), F.max("seq").alias("last")))
    by_series = by_day.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("doy", F.struct("t", "rh")))).alias("normals"),
                                          F.floor(F.max("last") / chunk_rows).alias("last_chunk"))

    def by_doy(value: str) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(366)), lambda doy: F.element_at("normals", doy)[value]).alias(f"_{value}_normals")

    by_chunk = by_series.select(
        *keys, by_doy("t"), by_doy("rh"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), "last_chunk")).alias(series.CHUNK))
    return (chunked.join(by_chunk.hint("shuffle_hash"), [*keys, series.CHUNK]).withColumn("doy", F.dayofyear("date"))
            .withColumn("t_normal", F.get("_t_normals", F.col("doy") - 1)).withColumn("rh_normal", F.get("_rh_normals", F.col("doy") - 1))
            .drop("_t_normals", "_rh_normals"))


def add_seasonal_anomalies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Absolute distance of T and RH from the series' day-of-year normals; a line counts toward
    its own normal. The normals are a small aggregate joined back on (keys, doy)."""
    normals = seasonal_normals(df, keys).drop("n_lines")
    return add_distances(df.withColumn("doy", F.dayofyear("date")).join(normals, [*keys, "doy"]))


def add_components(df: DataFrame) -> DataFrame:
    return (df.withColumn("transition", seasonal_transition(F.col("doy")))
            .withColumn("thermal", weighted(THERMAL_WEIGHTS))
            .withColumn("moisture", weighted(MOISTURE_WEIGHTS))
            .withColumn("regime", weighted(REGIME_WEIGHTS))
            .withColumn("seasonal", weighted(SEASONAL_WEIGHTS))
            .withColumn("cii_raw", weighted(INDEX_WEIGHTS)))


def add_scaled_index(df: DataFrame, keys: Sequence[str], raw: str = "cii_raw",
                     out: str = "climate_instability_index") -> DataFrame:
    """(raw - lo) / (hi - lo) * 100 with lo, hi over the whole series; null when hi == lo.

    lo and hi come from a one-row-per-series aggregate (partial aggregation, no hot task), saved so that
    Spark knows how small it is. ``df`` is read twice."""
    bounds = save_round(df.groupBy(*keys).agg(F.min(raw).alias("_lo"), F.max(raw).alias("_hi")))
    return (df.join(bounds, list(keys))
            .withColumn(out, F.try_divide(F.col(raw) - F.col("_lo"), F.col("_hi") - F.col("_lo")) * 100)
            .drop("_lo", "_hi"))


# --- normals and anomalies as SQL (DuckDB dialect), over a view named daily_obs -------------

def _normals_cte() -> str:
    return "WITH " + LINES_CTE + """,
normals AS (
  SELECT file_id, dayofyear(date) AS doy, avg(T) AS t_normal, avg(RH) AS rh_normal, count(*) AS n_lines
  FROM repaired GROUP BY file_id, dayofyear(date)
)
"""


SEASONAL_NORMALS_SQL = _normals_cte() + "SELECT file_id, doy, t_normal, rh_normal, n_lines FROM normals"

SEASONAL_ANOMALIES_SQL = _normals_cte() + """
SELECT r.file_id, r.row_pos, n.doy, abs(r.T - n.t_normal) AS t_anomaly, abs(r.RH - n.rh_normal) AS rh_anomaly
FROM repaired r JOIN normals n ON r.file_id = n.file_id AND dayofyear(r.date) = n.doy
"""


def _weighted_sql(weights: dict[str, float]) -> str:
    return " + ".join(f"coalesce({name}, 0) * {w}" for name, w in weights.items())


def index_cte() -> str:
    """Common table expressions ending in ``scaled``: every dated line with its signals, the four
    components, the raw index and its 0-100 scaling over each file."""
    from stationseries.operators.signals import SIGNALS_CTE
    return "WITH " + LINES_CTE + SIGNALS_CTE + f""",
normals AS (
  SELECT file_id, dayofyear(date) AS doy, avg(T) AS t_normal, avg(RH) AS rh_normal
  FROM repaired GROUP BY file_id, dayofyear(date)
),
terms AS (
  SELECT b.*, abs(temp_range - range_median30) AS range_anomaly, abs(m_now - m_before) AS t_gradient,
    abs(b.T - n.t_normal) AS t_anomaly, abs(b.RH - n.rh_normal) AS rh_anomaly,
    sin(4 * pi() * n.doy / 365.25) AS _s
  FROM breakdown b JOIN normals n ON b.file_id = n.file_id AND dayofyear(b.date) = n.doy
),
with_transition AS (SELECT *, _s * _s AS transition FROM terms),
components AS (
  SELECT *,
    {_weighted_sql(THERMAL_WEIGHTS)} AS thermal,
    {_weighted_sql(MOISTURE_WEIGHTS)} AS moisture,
    {_weighted_sql(REGIME_WEIGHTS)} AS regime,
    {_weighted_sql(SEASONAL_WEIGHTS)} AS seasonal
  FROM with_transition
),
indexed AS (
  SELECT *, {_weighted_sql(INDEX_WEIGHTS)} AS cii_raw FROM components
),
scaled AS (
  SELECT *, (cii_raw - min(cii_raw) OVER (PARTITION BY file_id))
    / nullif(max(cii_raw) OVER (PARTITION BY file_id) - min(cii_raw) OVER (PARTITION BY file_id), 0) * 100
    AS climate_instability_index
  FROM indexed
)
"""


def _index_sql(columns: str) -> str:
    return index_cte() + f"SELECT file_id, row_pos, {columns} FROM scaled"


THERMAL_INSTABILITY_SQL = _index_sql("thermal")
MOISTURE_INSTABILITY_SQL = _index_sql("moisture")
REGIME_INSTABILITY_SQL = _index_sql("regime")
SEASONAL_INSTABILITY_SQL = _index_sql("transition, seasonal")
INSTABILITY_INDEX_SQL = _index_sql("date, cii_raw, climate_instability_index")
