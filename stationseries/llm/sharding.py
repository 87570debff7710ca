"""Deal documents into shards of nearly equal size by a histogram sort."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseries.session import cut_lineage

#: Bits of the key that each round of probes resolves, within the bracket of each splitter.
PROBE_BITS = 12


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftright(key, 64 - bits)


def find_splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which to cut the rows (key, size), sorted by key, into shards of equal total size.

    Each round counts the exact bytes below evenly spaced probe keys. Around each splitter only the gap
    between two probes is probed again, until a probe is off by at most tolerance times a shard's size.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    splitters: dict[int, int] = {}
    # Splitter -> (prefix of the keys in its bracket, bytes below the bracket); None holds all keys.
    brackets: dict[int, tuple[int | None, int]] = {s: (None, 0) for s in range(1, shards)} if total else {}
    bits = 0
    while brackets:
        rows = sizes
        if bits:
            rows = rows.where(_prefix(F.col("key"), bits).isin(sorted({prefix for prefix, _ in brackets.values()})))
        last, bits = bits, min(64, bits + PROBE_BITS)
        counted = rows.groupBy(_prefix(F.col("key"), bits).alias("probe")).agg(F.sum("size").alias("size"))
        # At most 2**PROBE_BITS rows for each splitter.
        histogram = sorted((row["probe"], row["size"]) for row in counted.collect())
        narrowed = {}
        for splitter, (prefix, below) in brackets.items():
            target = total * splitter / shards
            own = [(p, n) for p, n in histogram if prefix is None or p >> (bits - last) == prefix]
            for (probe, size), upto in zip(own, accumulate((n for _, n in own), initial=below)):
                if upto + size >= target:
                    break
            if min(target - upto, upto + size - target) <= allowed or bits == 64:
                above = upto + size - target < target - upto
                splitters[splitter] = (probe + above) << (64 - bits)
            else:
                narrowed[splitter] = (probe, upto)
        brackets = narrowed
    return [splitters[s] for s in sorted(splitters)]


def shard_by_size(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text",
                  tolerance: float = 0.001, range_bytes: int = 64 << 20) -> DataFrame:
    """Put all documents into `shards` shards whose sizes in bytes are nearly equal.

    A document's size is its text's UTF-8 bytes plus 1 (a null text has none). Documents are sorted by a
    hash of id and text, so that sources and copies spread over all shards. Shards are cut at the
    keys nearest to equal sizes; they differ by the tolerance and one document's size at most, unless
    rows equal in id and text, which stay together, outweigh that.

    Returns docs with the columns size, shard (from 0) and slot (the place in the shard, gapless from 0);
    columns of docs with these names are replaced. Documents move once, in key ranges of about
    range_bytes, so that a shard is not the work of one task.
    """
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    sizes = cut_lineage(docs.select(key.alias("key"), size.alias("size")))
    splitters = find_splitters(sizes, shards, tolerance)
    total = sizes.agg(F.sum("size")).first()[0] or 1
    bits = min(32, 4 + math.ceil(math.log2(1 + total / range_bytes)))

    def placed(rows: DataFrame, key: Column) -> DataFrame:
        shard = sum((F.when(key >= F.lit(s), 1).otherwise(0) for s in splitters), F.lit(0))
        return rows.withColumns({"shard": shard.cast("int"), "_range": _prefix(key, bits)})

    ranges = placed(sizes, F.col("key")).groupBy("shard", "_range").agg(F.count("*").alias("_rows"))
    by_range = Window.partitionBy("shard").orderBy("_range")
    offsets = ranges.select("shard", "_range", (F.sum("_rows").over(by_range) - F.col("_rows")).alias("_before"))
    within = Window.partitionBy("shard", "_range").orderBy("_key")
    rows = placed(docs.drop("shard", "slot", "size").withColumns({"_key": key, "size": size}), F.col("_key"))
    numbered = rows.withColumn("_place", F.row_number().over(within) - 1)
    return (numbered.join(offsets, ["shard", "_range"])
            .withColumn("slot", (F.col("_before") + F.col("_place")).cast("long"))
            .drop("_key", "_range", "_before", "_place"))
