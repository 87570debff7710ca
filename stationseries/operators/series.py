"""Ordering and chunking of daily series.

A series is the set of rows sharing ``keys`` (one delivered file, or one station). Its rows are
numbered ``seq = 0..n-1`` by date, then by a tie-breaker column. Rolling windows in this library
count rows, not days, and look at most ``BACK`` rows back and ``AHEAD`` rows ahead, so a series is
cut into chunks of ``chunk_rows`` consecutive ``seq`` values and each chunk is extended with copies
of the ``BACK`` rows before it and the ``AHEAD`` rows after it (its *halo*). Window partitions are
then ``keys + chunk``: a series of any length, even one holding a large share of all rows, is spread
over many tasks, and every core row sees exactly the rows a whole-series window would give it.

Numbering avoids a whole-series sort too: rows are numbered within blocks of some years, and the rows
of the blocks before, from a table of one row per block, are added. Rows cross the network once for it;
copies are dropped and values carried forward in the same pass. The numbered rows are saved, since
compressed columns take far less space than another exchange, and small tables are saved so that Spark
knows their true size and sends them to the rows instead of exchanging all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseries.session import save_round

# Widest look-back of any signal: 30-row trailing sums and medians reach 29 rows back.
BACK = 29
# Widest look-ahead: the 30-row centred mean reaches 14 rows ahead.
AHEAD = 14
# Rows per chunk: small enough that even a few series spread evenly over the tasks, large
# enough that the copied halo rows (43 per chunk) stay under one percent.
DEFAULT_CHUNK_ROWS = 5_000

CHUNK = "_chunk"
CORE = "_core"


def number_in_date_order(df: DataFrame, keys: Sequence[str], date: str = "date", tie: str | None = "row_pos", seq: str = "seq",
                         copies: bool = False, carried: Sequence[str] = (), block_days: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``seq``: 0-based position of each row within its series, ordered by ``date`` then ``tie``.

    With ``copies``, only one of several rows that are equal in every column stays.
    A null in a ``carried`` column takes the last earlier value of its series, without limit.
    """
    keys = list(keys)
    order = [date, tie] if tie else [date]
    if copies:  # equal rows become neighbours
        order += [c for c in df.columns if c not in (*keys, *order)]
    blocks = Window.partitionBy(*keys, "_block").orderBy(*order)
    so_far = blocks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.dense_rank() if copies else F.row_number()
    ranked = df.withColumn("_block", F.floor(F.unix_date(date) / F.lit(block_days)).cast("int")).select(
        *[c for c in df.columns if c not in carried], "_block", place.over(blocks).alias("_place"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in carried],
        (F.row_number().over(blocks) == F.rank().over(blocks)).alias("_first"))
    if copies:
        ranked = ranked.where("_first")
    rows = save_round(ranked.drop("_first"))
    ends = rows.groupBy(*keys, "_block").agg(F.max("_place").alias("_n"), *[F.max_by(c, "_place").alias(c) for c in carried])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = save_round(ends.select(*keys, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                                    *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in carried]))
    return rows.join(starts, [*keys, "_block"]).select(
        *[F.coalesce(c, f"_carry_{c}").alias(c) if c in carried else c for c in df.columns],
        (F.col("_offset") + F.col("_place") - 1).alias(seq))


def _chunk_of(seq: Column, chunk_rows: int) -> Column:
    return F.floor(seq / F.lit(chunk_rows)).cast("bigint")


def with_halo(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, back: int = BACK,
              ahead: int = AHEAD, seq: str = "seq") -> DataFrame:
    """Assign rows to chunks and copy the boundary rows into neighbouring chunks.

    Adds ``_chunk`` and ``_core`` (true on the copy that belongs to its own chunk). Windows must
    partition by ``keys + ["_chunk"]`` and results must be read from ``_core`` rows only.
    """
    if not (0 <= back < chunk_rows and 0 <= ahead < chunk_rows):
        raise ValueError("halo widths must be smaller than the chunk")
    s = F.col(seq)
    own = _chunk_of(s, chunk_rows)
    pos = s - own * chunk_rows
    targets = F.array(
        own,
        F.when(pos >= chunk_rows - back, own + 1),
        F.when((pos < ahead) & (own > 0), own - 1),
    )
    return (
        df.withColumn("_own", own)
        .withColumn(CHUNK, F.explode(F.filter(targets, lambda x: x.isNotNull())))
        .withColumn(CORE, F.col(CHUNK) == F.col("_own"))
        .drop("_own")
    )


def frame(keys: Sequence[str], seq: str = "seq", chunked: bool = True) -> Window:
    """Window ordered along the series; partitioned by chunk when the frame carries halos."""
    parts = [*keys, CHUNK] if chunked else list(keys)
    return Window.partitionBy(*parts).orderBy(seq)


def full(agg, x: Column | str, w: Window, start: int, end: int) -> Column:
    """``agg(x)`` over rows ``start..end`` relative to the current row, or null unless all
    ``end - start + 1`` rows exist and hold a non-null ``x``."""
    col = F.col(x) if isinstance(x, str) else x
    fr = w.rowsBetween(start, end)
    return F.when(F.count(col).over(fr) == (end - start + 1), agg(col).over(fr))


def _chunked(order: str, chunk_rows: int) -> Column:
    return F.floor(F.col(order) / F.lit(chunk_rows)).cast("bigint")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str],
                  chunk_rows: int = DEFAULT_CHUNK_ROWS, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the row just before, by ``order``, in the same series.

    Rows are windowed by (keys, chunk of ``order``); the first row of a chunk takes the last row of
    the nearest earlier chunk from a one-row-per-chunk table, so no window spans a whole series.
    ``order`` must be unique within a series.
    """
    keys = list(keys)
    df = df.withColumn("_pchunk", _chunked(order, chunk_rows))
    w = Window.partitionBy(*keys, "_pchunk").orderBy(order)
    tails = df.groupBy(*keys, "_pchunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_tail"))
    before = Window.partitionBy(*keys).orderBy("_pchunk")
    carry = tails.select(*keys, "_pchunk", F.lag("_tail").over(before).alias("_carry"))
    out = df.join(carry, [*keys, "_pchunk"], "left")
    first = F.lag(F.col(order)).over(w).isNull()
    for c in columns:
        out = out.withColumn(prefix + c, F.when(first, F.col("_carry." + c)).otherwise(F.lag(c).over(w)))
    return out.drop("_pchunk", "_carry")


def fill_forward(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str],
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, prefix: str = "") -> DataFrame:
    """Add ``<prefix><c>``: the last non-null ``c`` at or before each row, by ``order``, in the series."""
    keys = list(keys)
    df = df.withColumn("_fchunk", _chunked(order, chunk_rows))
    lasts = df.groupBy(*keys, "_fchunk").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_l_{c}") for c in columns])
    earlier = Window.partitionBy(*keys).orderBy("_fchunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(*keys, "_fchunk",
                         *[F.last(f"_l_{c}", ignorenulls=True).over(earlier).alias(f"_k_{c}") for c in columns])
    running = Window.partitionBy(*keys, "_fchunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(carry, [*keys, "_fchunk"], "left")
    for c in columns:
        out = out.withColumn(prefix + c, F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(running),
                                                    F.col(f"_k_{c}")))
    return out.drop("_fchunk", *[f"_k_{c}" for c in columns])


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank: str = "_rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``rank``.

    Spark plans a row_number filter as a window group limit with a partial (map-side) step,
    so a large group is cut to ``n`` rows per task before it is shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)
