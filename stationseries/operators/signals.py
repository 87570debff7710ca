"""Rolling, lagged and seasonal signals of a repaired daily series.

All frames count rows of the series (``seq``), never days: the previous row is the previous
dated line even across a gap of years, and repeated dates are separate rows. A statistic over a
frame is null unless every row of the frame exists and holds a non-null value. Windows run on
the halo chunks built by :func:`stationseries.operators.series.with_halo`, so one
window operator serves every frame of a series without a whole-series sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseries.functions.measures import (
    air_mass,
    saturation_vapor_pressure,
    z,
)
from stationseries.operators.observations import LINES_CTE
from stationseries.operators.series import CHUNK, CORE, frame, full

SIGNAL_COLUMNS = [
    "temp_range", "e_sat", "e_act", "vpd", "air_mass", "wet",
    "T_lag1", "T_lag3", "T_lag7", "Tmax_lag1", "RH_lag1", "precip_lag1",
    "T_ma3", "T_ma7", "T_ma30", "RH_ma7", "precip_sum7", "precip_sum30",
    "t_sd7", "rh_sd7", "vpd_sd3", "precip_sd7", "air_mass_sd5",
    "t_shock", "rh_shock", "air_mass_shock",
    "range_median30", "range_anomaly", "m_now", "m_before", "t_gradient",
    "wet_switch", "t_rh_corr10", "corr_breakdown", "front_proxy",
]


def add_row_quantities(df: DataFrame) -> DataFrame:
    """Row-local inputs of the windows: range, vapour pressures, air mass and the wet flag."""
    t, rh = F.col("T"), F.col("RH")
    e_sat = saturation_vapor_pressure(t)
    return (
        df.withColumn("temp_range", F.col("Tmax") - F.col("Tmin"))
        .withColumn("e_sat", e_sat)
        .withColumn("e_act", F.col("e_sat") * (rh / 100))
        .withColumn("vpd", F.col("e_sat") - F.col("e_act"))
        # The formula has no finite value just below -237.3 degrees.
        .withColumn("vpd", F.when(F.abs("vpd") < float("inf"), F.col("vpd")))
        .withColumn("air_mass", air_mass(t, rh))
        .withColumn("wet", F.col("Precipitation") > 0.5)
    )


def trailing_median(x: Column | str, w: Window, rows: int) -> Column:
    """The median of the last ``rows`` rows, an even number, or null unless all exist and hold a non-null ``x``.

    The few values are sorted; a percentile over the frame would count them in a hash map for every row.
    """
    values = F.collect_list(x).over(w.rowsBetween(1 - rows, 0))
    middle = F.slice(F.sort_array(values), rows // 2, 2)
    return F.when(F.size(values) == rows, F.aggregate(middle, F.lit(0.0), lambda total, value: total + value * 0.5))


def add_window_signals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lags, centred means, trailing sums, volatilities, shocks, median, gradient, switches and
    the ten-row temperature-humidity correlation; then its five-row breakdown.

    ``df`` must carry halo chunks; the result keeps only core rows and drops the chunk columns.
    """
    w = frame(keys)
    T, RH, P = F.col("T"), F.col("RH"), F.col("Precipitation")

    def lag(x, n=1):
        return F.lag(x, n).over(w)

    c10 = w.rowsBetween(-9, 0)
    pair_complete = F.count(T + RH).over(c10) == 10
    corr = F.try_divide(F.covar_samp(T, RH).over(c10),
                        F.stddev_samp(T).over(c10) * F.stddev_samp(RH).over(c10))
    first = df.select(
        "*",
        lag(T, 1).alias("T_lag1"), lag(T, 3).alias("T_lag3"), lag(T, 7).alias("T_lag7"),
        lag(F.col("Tmax"), 1).alias("Tmax_lag1"), lag(RH, 1).alias("RH_lag1"), lag(P, 1).alias("precip_lag1"),
        lag(F.col("date"), 6).alias("date_lag6"), F.lead(T).over(w).alias("T_next"),
        full(F.avg, T, w, -1, 1).alias("T_ma3"),
        full(F.avg, T, w, -3, 3).alias("T_ma7"),
        full(F.avg, T, w, -15, 14).alias("T_ma30"),
        full(F.avg, RH, w, -3, 3).alias("RH_ma7"),
        full(F.sum, P, w, -6, 0).alias("precip_sum7"),
        full(F.sum, P, w, -29, 0).alias("precip_sum30"),
        full(F.stddev_samp, T, w, -6, 0).alias("t_sd7"),
        full(F.stddev_samp, RH, w, -6, 0).alias("rh_sd7"),
        full(F.stddev_samp, "vpd", w, -2, 0).alias("vpd_sd3"),
        full(F.stddev_samp, P, w, -6, 0).alias("precip_sd7"),
        full(F.stddev_samp, "air_mass", w, -4, 0).alias("air_mass_sd5"),
        F.abs(T - lag(T)).alias("t_shock"),
        F.abs(RH - lag(RH)).alias("rh_shock"),
        F.abs(F.col("air_mass") - lag(F.col("air_mass"))).alias("air_mass_shock"),
        trailing_median("temp_range", w, 30).alias("range_median30"),
        full(F.avg, T, w, -2, 0).alias("m_now"),
        full(F.avg, T, w, -5, -3).alias("m_before"),
        (F.col("wet") != F.coalesce(lag(F.col("wet")), F.lit(False))).cast("int").alias("wet_switch"),
        z(F.when(pair_complete, corr)).alias("t_rh_corr10"),
        F.abs((T - lag(T)) + (RH - lag(RH)) * 0.1).alias("front_proxy"),
    )
    second = first.select(
        "*",
        z(F.abs(F.col("t_rh_corr10") - F.lag("t_rh_corr10", 5).over(w))).alias("corr_breakdown"),
    )
    return (
        second.filter(F.col(CORE))
        .withColumn("range_anomaly", F.abs(F.col("temp_range") - F.col("range_median30")))
        .withColumn("t_gradient", F.abs(F.col("m_now") - F.col("m_before")))
        .drop(CHUNK, CORE)
    )


# --- the same signals as SQL (DuckDB dialect), over a view named daily_obs -------------------
#
# Each statement extends the repair steps of ``observations.LINES_CTE`` with the row quantities
# and one window per signal over (file_id ORDER BY seq); a frame statistic is kept only when its
# count of non-null values equals the frame width, as in :func:`stationseries.operators.series.full`.

def _bound(offset: int) -> str:
    if offset < 0:
        return f"{-offset} PRECEDING"
    if offset > 0:
        return f"{offset} FOLLOWING"
    return "CURRENT ROW"


def frame_sql(start: int, end: int) -> str:
    return f"PARTITION BY file_id ORDER BY seq ROWS BETWEEN {_bound(start)} AND {_bound(end)}"


def full_sql(agg: str, x: str, start: int, end: int) -> str:
    frame = frame_sql(start, end)
    return f"CASE WHEN count({x}) OVER ({frame}) = {end - start + 1} THEN {agg}({x}) OVER ({frame}) END"


def lag_sql(x: str, n: int = 1) -> str:
    return f"lag({x}, {n}) OVER (PARTITION BY file_id ORDER BY seq)"


QUANTITIES_CTE = r""",
quantities AS (
  SELECT *, Tmax - Tmin AS temp_range,
    6.11 * exp(17.27 * T / nullif(T + 237.3, 0)) AS e_sat,
    T + (RH - 50) * 0.2 AS air_mass,
    Precipitation > 0.5 AS wet
  FROM repaired
),
rowwise AS (
  SELECT *, e_sat * (RH / 100) AS e_act, e_sat - e_sat * (RH / 100) AS vpd FROM quantities
)
"""

_CORR10 = (
    f"CASE WHEN count(T + RH) OVER ({frame_sql(-9, 0)}) = 10 THEN "
    f"covar_samp(T, RH) OVER ({frame_sql(-9, 0)}) / nullif(stddev_samp(T) OVER ({frame_sql(-9, 0)}) "
    f"* stddev_samp(RH) OVER ({frame_sql(-9, 0)}), 0) END"
)

SIGNALS_CTE = QUANTITIES_CTE + f""",
signals AS (
  SELECT *,
    {full_sql('avg', 'T', -1, 1)} AS T_ma3,
    {full_sql('avg', 'T', -3, 3)} AS T_ma7,
    {full_sql('avg', 'T', -15, 14)} AS T_ma30,
    {full_sql('avg', 'RH', -3, 3)} AS RH_ma7,
    {full_sql('stddev_samp', 'T', -6, 0)} AS t_sd7,
    {full_sql('stddev_samp', 'RH', -6, 0)} AS rh_sd7,
    {full_sql('stddev_samp', 'vpd', -2, 0)} AS vpd_sd3,
    {full_sql('stddev_samp', 'Precipitation', -6, 0)} AS precip_sd7,
    {full_sql('stddev_samp', 'air_mass', -4, 0)} AS air_mass_sd5,
    abs(T - {lag_sql('T')}) AS t_shock,
    abs(RH - {lag_sql('RH')}) AS rh_shock,
    abs(air_mass - {lag_sql('air_mass')}) AS air_mass_shock,
    {full_sql('median', 'temp_range', -29, 0)} AS range_median30,
    {full_sql('avg', 'T', -2, 0)} AS m_now,
    {full_sql('avg', 'T', -5, -3)} AS m_before,
    CAST(wet <> coalesce({lag_sql('wet')}, false) AS INTEGER) AS wet_switch,
    coalesce({_CORR10}, 0) AS t_rh_corr10,
    abs((T - {lag_sql('T')}) + (RH - {lag_sql('RH')}) * 0.1) AS front_proxy
  FROM rowwise
),
breakdown AS (
  SELECT *, coalesce(abs(t_rh_corr10 - {lag_sql('t_rh_corr10', 5)}), 0) AS corr_breakdown FROM signals
)
"""


def _signals_sql(columns: str) -> str:
    return "WITH " + LINES_CTE + SIGNALS_CTE + f"SELECT file_id, row_pos, seq, {columns} FROM breakdown"


VAPOR_PRESSURE_DEFICIT_SQL = _signals_sql("e_sat, e_act, vpd")
AIR_MASS_INDICATOR_SQL = _signals_sql("air_mass")
CENTERED_MEANS_SQL = _signals_sql("T_ma3, T_ma7, T_ma30, RH_ma7")
ROLLING_VOLATILITY_SQL = _signals_sql("t_sd7, rh_sd7, vpd_sd3, precip_sd7, air_mass_sd5")
STEP_SHOCKS_SQL = _signals_sql("t_shock, rh_shock, air_mass_shock")
RANGE_ANOMALY_SQL = _signals_sql("temp_range, range_median30, abs(temp_range - range_median30) AS range_anomaly")
TEMP_GRADIENT_SQL = _signals_sql("abs(m_now - m_before) AS t_gradient")
DRY_WET_SWITCH_SQL = _signals_sql("wet_switch")
ROLLING_CORRELATION_SQL = _signals_sql("t_rh_corr10")
CORRELATION_BREAKDOWN_SQL = _signals_sql("corr_breakdown")
FRONT_PROXY_SQL = _signals_sql("front_proxy")
