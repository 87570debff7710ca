"""The feature job: raw daily lines to 24 features and the 0-100 instability index.

Per series (a delivered file, or a station's merged days): order the dated lines, repair them,
derive the window signals, the seasonal normals and the index, scale it over the whole series,
then keep only rows with no null among the published columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.functions.dates import DEFAULT_CUTOFF, DEFAULT_PIVOT, iso_date
from stationseries.functions.measures import day_angle, month_angle, temp_asymmetry
from stationseries.operators import index, observations, series, signals
from stationseries.session import cut_lineage, save_round

FEATURES = [
    "T", "Tmax", "Tmin", "RH", "Precipitation",
    "temp_range", "temp_midpoint", "temp_asymmetry",
    "T_lag1", "T_lag3", "T_lag7", "Tmax_lag1", "RH_lag1", "precip_lag1",
    "T_ma3", "T_ma7", "T_ma30", "RH_ma7", "precip_sum7", "precip_sum30",
    "month_sin", "month_cos", "day_sin", "day_cos",
]
TARGET = "climate_instability_index"
PUBLISHED = ["DATE", *FEATURES, TARGET]
FILE_ID_COLUMNS = ["station_id", "file_id", "row_pos"]


def seasonal_signals(ordered: DataFrame, keys: Sequence[str],
                     chunk_rows: int = series.DEFAULT_CHUNK_ROWS, repair: bool = True) -> DataFrame:
    """One row per ordered line with repaired measures, every signal and the distances from seasonal normals.

    ``ordered`` holds ``keys``, ``date``, ``seq`` and the five measures, and is read twice. Nothing wide is
    saved on the way, so that callers pay only for the signals they use.
    """
    if repair:
        ordered = cut_lineage(series.fill_forward(observations.repair_row_local(ordered), keys, "seq", ["RH"], chunk_rows))
    frame = index.add_chunk_normals(series.with_halo(ordered, chunk_rows), ordered, keys, chunk_rows)
    signal = signals.add_window_signals(signals.add_row_quantities(frame), keys)
    return index.add_distances(signal.drop("date_lag6", "T_next", "e_sat", "e_act", "wet"))


def instability_frame(ordered: DataFrame, keys: Sequence[str], chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
                      repair: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """:func:`seasonal_signals` with the components and the index, raw and scaled over the series.

    Scaling needs the raw index of the whole series first, so the rows are saved in between; name the
    ``columns`` needed besides ``keys`` and the index to save no others.
    """
    parts = index.add_components(seasonal_signals(ordered, keys, chunk_rows, repair))
    if columns is not None:
        parts = parts.select(*dict.fromkeys([*keys, *columns, "cii_raw"]))
    return index.add_scaled_index(save_round(parts), keys)


# Published columns that follow from the date and the measures of their own row, with what each needs.
ROW_LOCAL = {
    "temp_range": ("Tmax", "Tmin"), "temp_midpoint": ("Tmax", "Tmin"), "temp_asymmetry": ("T", "Tmax", "Tmin"),
    "month_sin": ("date",), "month_cos": ("date",), "day_sin": ("date",), "day_cos": ("date",), "DATE": ("date",),
}
# The feature table without these, for steps that sort or exchange its rows first and publish them afterwards.
COMPACT = ["date", *[c for c in FEATURES if c not in ROW_LOCAL], TARGET]


def row_local() -> dict[str, Column]:
    """The columns of ``ROW_LOCAL``: range, midpoint, asymmetry, calendar encodings and DATE."""
    month, doy = month_angle(F.month("date")), day_angle(F.dayofyear("date"))
    t, tmax, tmin = F.col("T"), F.col("Tmax"), F.col("Tmin")
    return {
        "temp_range": tmax - tmin, "temp_midpoint": (tmax + tmin) / 2, "temp_asymmetry": temp_asymmetry(t, tmax, tmin),
        "month_sin": F.sin(month), "month_cos": F.cos(month), "day_sin": F.sin(doy), "day_cos": F.cos(doy), "DATE": iso_date("date"),
    }


def add_feature_columns(df: DataFrame) -> DataFrame:
    """The remaining published columns: midpoint, asymmetry, calendar encodings and DATE."""
    return df.withColumns(row_local())


def feature_rows(ordered: DataFrame, keys: Sequence[str], id_columns: Sequence[str], chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
                 columns: Sequence[str] = PUBLISHED) -> DataFrame:
    """The rows of repaired series that have every published column, with the ids and the given ``columns``.

    Rows with a null are left out only after the index was scaled over the whole series. The rows saved
    for that hold no column that the others of the row give; reading the result works these out.
    """
    full = index.add_components(seasonal_signals(ordered, keys, chunk_rows, repair=False))
    local = row_local()
    complete = reduce(and_, [local.get(c, F.col(c)).isNotNull() for c in PUBLISHED if c != TARGET])
    needed = dict.fromkeys(source for c in columns if c != TARGET for source in ROW_LOCAL.get(c, (c,)))
    rows = save_round(full.select(*id_columns, *needed, "cii_raw", complete.alias("_complete")))
    scaled = index.add_scaled_index(rows, keys)
    return scaled.where(F.col("_complete") & F.col(TARGET).isNotNull()).select(
        *id_columns, *[local.get(c, F.col(c)).alias(c) for c in columns])


def file_signals(daily: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
                 pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Repaired lines of every file with all window signals (no normals, no index)."""
    repaired = observations.repaired_observations(daily, chunk_rows, pivot, cutoff)
    return signals.add_window_signals(signals.add_row_quantities(series.with_halo(repaired, chunk_rows)), observations.FILE_KEYS)


def file_instability(daily: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS, pivot: int = DEFAULT_PIVOT,
                     cutoff: float = DEFAULT_CUTOFF, columns: Sequence[str] | None = None) -> DataFrame:
    """:func:`instability_frame` for every delivered file of ``daily``."""
    repaired = observations.repaired_observations(daily, chunk_rows, pivot, cutoff)
    return instability_frame(repaired, observations.FILE_KEYS, chunk_rows, repair=False, columns=columns)


def climate_feature_table(daily: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS, pivot: int = DEFAULT_PIVOT,
                          cutoff: float = DEFAULT_CUTOFF, columns: Sequence[str] = PUBLISHED) -> DataFrame:
    """The cleaned feature table of every file: ids, DATE, 24 features and the index, or only the given ``columns``."""
    repaired = observations.repaired_observations(daily, chunk_rows, pivot, cutoff)
    return feature_rows(repaired, observations.FILE_KEYS, FILE_ID_COLUMNS, chunk_rows, columns)


# --- the feature table as SQL (DuckDB dialect), over a view named daily_obs -------------------

def _feature_table_sql() -> str:
    from stationseries.operators.index import index_cte
    from stationseries.operators.signals import full_sql, lag_sql
    asymmetry = """CASE WHEN _ratio < 0 THEN 0.0 WHEN _ratio > 1 THEN 1.0 ELSE _ratio END"""
    return index_cte() + f""",
published AS (
  SELECT station_id, file_id, row_pos, strftime(date, '%Y-%m-%d') AS DATE, T, Tmax, Tmin, RH, Precipitation,
    temp_range, (Tmax + Tmin) / 2 AS temp_midpoint,
    CASE WHEN (Tmax - Tmin) + 0.01 = 0
         THEN (CASE WHEN T - Tmin > 0 THEN 1.0 WHEN T - Tmin < 0 THEN 0.0 END)
         ELSE (T - Tmin) / ((Tmax - Tmin) + 0.01) END AS _ratio,
    {lag_sql('T', 1)} AS T_lag1, {lag_sql('T', 3)} AS T_lag3, {lag_sql('T', 7)} AS T_lag7,
    {lag_sql('Tmax', 1)} AS Tmax_lag1, {lag_sql('RH', 1)} AS RH_lag1, {lag_sql('Precipitation', 1)} AS precip_lag1,
    T_ma3, T_ma7, T_ma30, RH_ma7,
    {full_sql('sum', 'Precipitation', -6, 0)} AS precip_sum7,
    {full_sql('sum', 'Precipitation', -29, 0)} AS precip_sum30,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * dayofyear(date) / 365.25) AS day_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS day_cos,
    climate_instability_index
  FROM scaled
)
SELECT station_id, file_id, row_pos, DATE, T, Tmax, Tmin, RH, Precipitation, temp_range, temp_midpoint,
  {asymmetry} AS temp_asymmetry, {", ".join(PUBLISHED[PUBLISHED.index("temp_asymmetry") + 1:])}
FROM published
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in PUBLISHED if c != "temp_asymmetry")} AND _ratio IS NOT NULL
"""


CLIMATE_FEATURE_TABLE_SQL = _feature_table_sql()
