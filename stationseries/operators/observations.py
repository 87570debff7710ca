"""Daily lines: de-duplication, date standardisation, ordering and repair.

Each delivered file is one series. Lines loaded twice are equal in every column. Where lines are put in
order anyway, copies are neighbours there and are dropped on the way; elsewhere they are collapsed by a
map-side partial aggregate, so that a hot group of copies shrinks before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.functions.dates import DEFAULT_CUTOFF, DEFAULT_PIVOT, choose_century, iso_date, with_date_candidates
from stationseries.functions.measures import (
    fill_precipitation,
    finite_or_null,
    impute_t,
    repair_tmax,
    repair_tmin,
)
from stationseries.operators import series
from stationseries.session import save_round
from stationseries.sources.tables import DAILY_OBS, MEASURES

FILE_KEYS = ("file_id",)


def distinct_lines(daily: DataFrame) -> DataFrame:
    """One row per (file_id, row_pos); repeated loads of a line count once.

    Repeated loads are equal in every column, so a plain ``distinct`` is exact. It runs as a hash
    aggregate with a map-side partial step, and every consumer of the de-duplicated lines shares
    the same plan, so their shuffles are reused instead of repeated."""
    return daily.select(*DAILY_OBS.fieldNames()).distinct()


def base_variables(daily: DataFrame, distinct: bool = True) -> DataFrame:
    """The five measures as doubles, stored NaN and infinities turned into nulls."""
    return (distinct_lines(daily) if distinct else daily).select(
        "station_id", "file_id", "row_pos", "date_raw",
        *[finite_or_null(F.col(m)).alias(m) for m in MEASURES],
    )


def file_sizes(daily: DataFrame) -> DataFrame:
    """``n_rows``: distinct lines of every file.

    Line numbers are marked in bitmaps, so that a few KB per file are shuffled instead of every line.
    """
    marked = daily.groupBy("file_id", F.bitmap_bucket_number("row_pos").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row_pos")).alias("lines"), F.count_if(F.col("row_pos").isNull()).alias("unnumbered"))
    return save_round(marked.groupBy("file_id").agg(F.sum(F.bitmap_count("lines") + F.col("unnumbered")).alias("n_rows")))


def standardize_dates(daily: DataFrame, pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF,
                      keep_measures: bool = False, distinct: bool = True) -> DataFrame:
    """Every line with ``n_rows`` (distinct lines of its file, dated or not), ``date`` and ``iso_date``.

    Repeated loads of a line count once, or stay if ``distinct`` is false."""
    parsed = with_date_candidates(base_variables(daily, distinct), pivot=pivot)
    out = choose_century(parsed.join(file_sizes(daily), "file_id"), cutoff=cutoff)
    out = out.withColumn("iso_date", iso_date("date"))
    cols = ["station_id", "file_id", "row_pos", "date_raw", "n_rows", "date", "iso_date"]
    if keep_measures:
        cols += list(MEASURES)
    return out.select(*cols)


def date_rejects(daily: DataFrame, pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Lines whose date text fails the century-rule parse, with the text exactly as stored.

    Copies of a line have the same date, so they are collapsed only among the few lines without one."""
    undated = standardize_dates(daily, pivot, cutoff, keep_measures=True, distinct=False).filter(F.col("date").isNull())
    return undated.distinct().select("station_id", "file_id", "row_pos", "date_raw")


def dated_lines(daily: DataFrame, pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF, distinct: bool = True) -> DataFrame:
    """Lines with a valid date and cleaned measures; undated lines are dropped before any window."""
    return standardize_dates(daily, pivot, cutoff, keep_measures=True, distinct=distinct).filter(F.col("date").isNotNull())


def chronological_order(daily: DataFrame, pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF,
                        keep_measures: bool = False) -> DataFrame:
    """Dated lines numbered ``seq`` within their file by date, then row_pos."""
    measures = list(MEASURES) if keep_measures else []
    dated = dated_lines(daily, pivot, cutoff, distinct=False).select("station_id", "file_id", "row_pos", "date", *measures)
    out = series.number_in_date_order(dated, FILE_KEYS, copies=True)
    return out.select("station_id", "file_id", "row_pos", "date", "seq", *measures)


def repair_row_local(df: DataFrame) -> DataFrame:
    """Rules R1 to R4, in order, each on the previous one's result."""
    t, tmax, tmin = F.col("T"), F.col("Tmax"), F.col("Tmin")
    df = df.withColumn("Tmax", repair_tmax(t, tmax, tmin))
    df = df.withColumn("T", impute_t(F.col("T"), F.col("Tmax"), F.col("Tmin")))
    df = df.withColumn("Tmin", repair_tmin(F.col("T"), F.col("Tmax"), F.col("Tmin")))
    return df.withColumn("Precipitation", fill_precipitation(F.col("Precipitation")))


REPAIRED_COLUMNS = ["station_id", "file_id", "row_pos", "date", "seq", *MEASURES]


def repaired_series(dated: DataFrame, keys: Sequence[str], tie: str | None = "row_pos", copies: bool = False,
                    chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rows of each series, numbered ``seq`` by date and ``tie``, with their measures repaired by rules R1-R5.

    R5 carries humidity forward, which needs no more than the order that the numbering makes anyway.
    """
    return series.number_in_date_order(repair_row_local(dated), keys, tie=tie, copies=copies, carried=["RH"], block_days=chunk_rows)


def repaired_observations(daily: DataFrame, chunk_rows: int = series.DEFAULT_CHUNK_ROWS,
                          pivot: int = DEFAULT_PIVOT, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Every dated line with its measures repaired by rules R1-R5."""
    dated = dated_lines(daily, pivot, cutoff, distinct=False).select("station_id", "file_id", "row_pos", "date", *MEASURES)
    return repaired_series(dated, FILE_KEYS, copies=True, chunk_rows=chunk_rows).select(*REPAIRED_COLUMNS)


# --- the same steps as SQL (DuckDB dialect), over a view named daily_obs ----------------------

# Common table expressions: distinct lines, file sizes, century-rule dates, date order, repairs.
LINES_CTE = r"""
lines AS (
  SELECT DISTINCT station_id, file_id, row_pos, date_raw,
    CASE WHEN isnan(T) OR isinf(T) THEN NULL ELSE T END AS T,
    CASE WHEN isnan(Tmax) OR isinf(Tmax) THEN NULL ELSE Tmax END AS Tmax,
    CASE WHEN isnan(Tmin) OR isinf(Tmin) THEN NULL ELSE Tmin END AS Tmin,
    CASE WHEN isnan(RH) OR isinf(RH) THEN NULL ELSE RH END AS RH,
    CASE WHEN isnan(Precipitation) OR isinf(Precipitation) THEN NULL ELSE Precipitation END AS Precipitation
  FROM daily_obs
),
sized AS (SELECT *, count(*) OVER (PARTITION BY file_id) AS n_rows FROM lines),
fields AS (
  SELECT *,
    try_cast(nullif(regexp_extract(date_raw, '^\s*([0-9]+)\s*-\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS dd,
    try_cast(nullif(regexp_extract(date_raw, '^\s*([0-9]+)\s*-\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 2), '') AS BIGINT) AS mm,
    try_cast(nullif(regexp_extract(date_raw, '^\s*([0-9]+)\s*-\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 3), '') AS BIGINT) AS yy
  FROM sized
),
years AS (
  SELECT *, CASE WHEN yy >= 100 THEN NULL WHEN yy >= 24 THEN 1900 + yy WHEN yy = 0 THEN 2000
                 WHEN CAST(row_pos AS DOUBLE) < 0.8e0 * n_rows THEN 1900 + yy ELSE 2000 + yy END AS year
  FROM fields
),
standardized AS (
  SELECT station_id, file_id, row_pos, date_raw, n_rows, T, Tmax, Tmin, RH, Precipitation,
    CASE WHEN year IS NOT NULL AND mm BETWEEN 1 AND 12 AND dd BETWEEN 1 AND 31
         THEN try_cast(printf('%04d-%02d-%02d', year, mm, dd) AS DATE) END AS date
  FROM years
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY date, row_pos) - 1 AS seq
  FROM standardized WHERE date IS NOT NULL
),
r1 AS (SELECT * REPLACE (CASE WHEN Tmax < Tmin THEN T + (T - Tmin) ELSE Tmax END AS Tmax) FROM ordered),
r2 AS (SELECT * REPLACE (CASE WHEN T IS NULL AND Tmax > Tmin THEN (Tmax + Tmin) / 2 ELSE T END AS T) FROM r1),
r3 AS (SELECT * REPLACE (CASE WHEN Tmin IS NULL OR (Tmax > T AND Tmin > T) THEN T - (Tmax - T) ELSE Tmin END AS Tmin) FROM r2),
repaired AS (
  SELECT * REPLACE (coalesce(Precipitation, 0e0) AS Precipitation,
    last_value(RH IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS RH)
  FROM r3
)
"""

STANDARDIZED_DATES_SQL = "WITH " + LINES_CTE + """
SELECT station_id, file_id, row_pos, date_raw, n_rows, date, strftime(date, '%Y-%m-%d') AS iso_date
FROM standardized
"""

DATE_REJECTS_SQL = "WITH " + LINES_CTE + """
SELECT station_id, file_id, row_pos, date_raw FROM standardized WHERE date IS NULL
"""

CHRONOLOGICAL_ORDER_SQL = "WITH " + LINES_CTE + """
SELECT station_id, file_id, row_pos, date, seq FROM ordered
"""

REPAIRED_OBSERVATIONS_SQL = "WITH " + LINES_CTE + """
SELECT station_id, file_id, row_pos, date, seq, T, Tmax, Tmin, RH, Precipitation FROM repaired
"""
