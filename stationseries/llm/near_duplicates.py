"""Group documents whose sets of word shingles are nearly equal."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.llm.sequences import LOWER_ASCII, Runs, batches_by_size, mix, text_bytes, word_hashes
from stationseries.operators.components import connected_components
from stationseries.session import cut_lineage

BATCH_BYTES = 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct hashes of each text's shingles, ascending; a shorter text is one shingle."""
    hashes, offsets = word_hashes(*text_bytes(texts), spelling=LOWER_ASCII)
    runs, counts = Runs(hashes), np.diff(offsets)
    sets = []
    for start, count in zip(offsets, counts):
        at = np.arange(start, start + max(min(count, 1), count - words + 1))
        sets.append(np.unique(runs.hashes(at, at + min(words, count))))
    return sets


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                          percent: int = 80, sketch: int = 24, unit_rows: int = 2000) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Words are separated by white space and A-Z count as a-z. Each set is sketched by its `sketch` lowest
    hashes. Inverted lists hold the sets that retain the same two hashes in a row; sets that meet in a
    list, directly or through others, form a candidate cluster. At a similarity of 0.8 a pair misses every
    list with a chance of about 2e-7 at 24 hashes, and never if the sketches hold the whole sets. Within
    clusters the union of two sketches estimates the similarity, and full sets confirm each link.
    Equal sets are handled once. Large clusters are split by set size and compared in units of about
    unit_rows sets; only their links are returned, never all pairs.

    Returns one row for each row of docs: the id column, n_shingles and component_id, the least id that
    links lead to. Null and empty texts have no shingles and no links. Other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.md5(text_column).alias("key"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches_by_size(batches, "text", BATCH_BYTES):
            sets = shingle_sets(part["text"], shingle_words)
            # A set's own hash is its node in the graph of links.
            sums = mix(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["key"], pa.array(sums, pa.int64(), mask=np.array([not len(s) for s in sets])), pa.array(map(len, sets), pa.int64()),
                 pa.array([s[:sketch].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["id", "key", "node", "n_shingles", "lowest"])

    profiles = cut_lineage(texts.mapInArrow(profile, f"id {id_type}, key string, node long, n_shingles long, lowest array<long>"))
    sets = profiles.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("id", "key")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("lowest").alias("lowest"))

    following = F.transform("lowest", lambda v, k: F.xxhash64(v, F.get("lowest", k + 1)))
    lists = sets.select("node", F.explode(F.when(F.size("lowest") > 1, F.slice(following, 1, F.size("lowest") - 1))).alias("list"))
    heads = lists.groupBy("list").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    meetings = lists.join(heads, "list").where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    clusters = connected_components(meetings)

    links = _confirmed_links(texts, sets, clusters, shingle_words, percent, sketch, unit_rows)
    linked = connected_components(links)
    firsts = (sets.select("node", "first.id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = firsts.groupBy("component").agg(F.min("id").alias("component_id"))
    found = profiles.select("id", "node", "n_shingles").join(firsts.select("node", "component").join(least, "component"), "node", "left")
    return found.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _confirmed_links(texts: DataFrame, sets: DataFrame, clusters: DataFrame, shingle_words: int, percent: int,
                     sketch: int, unit_rows: int) -> DataFrame:
    """Links (a, b) that join the same sets as all pairs of similar sets in the clusters would."""
    members = clusters.join(sets.select("node", "first", "n_shingles"), "node").select(
        "node", "component", F.col("first.id").alias("id"), F.col("first.key").alias("key"), "n_shingles")
    # Similar sets have sizes in the same class or in neighbouring ones.
    size_class = F.floor(F.log("n_shingles") / -math.log(percent / 100)).cast("int")
    large = members.groupBy("component").agg((F.count("*") > unit_rows).alias("large"))
    members = members.join(large, "component").withColumn("class", F.when(F.col("large"), size_class).otherwise(0))
    classes = members.groupBy("component", "class").agg(F.ceil(F.count("*") / unit_rows).alias("parts"))
    members = cut_lineage(members.join(classes, ["component", "class"]).withColumn("part", F.pmod("node", "parts"))
                          .select("node", "component", "id", "key", F.struct("class", "part").alias("unit")))
    units = members.select("component", "unit").distinct()
    left, right = units.withColumnRenamed("unit", "u"), units.withColumnRenamed("unit", "v")
    pairs = left.join(right, "component").where("u <= v AND v.class <= u.class + 1")
    seats = pairs.select("component", "u", "v", F.explode(F.array_distinct(F.array("u", "v"))).alias("unit"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches_by_size(batches, "text", BATCH_BYTES):
            packed = [s.tobytes() for s in shingle_sets(part["text"], shingle_words)]
            yield pa.RecordBatch.from_arrays([part["node"], part["component"], part["unit"], pa.array(packed, pa.binary())],
                                             names=["node", "component", "unit", "shingles"])

    full = (texts.join(members, (texts["key"] == members["key"]) & texts["id"].eqNullSafe(members["id"]))
            .select("node", "component", "unit", "text")
            .mapInArrow(fill, "node long, component long, unit struct<class:int,part:long>, shingles binary"))
    seated = full.join(seats, ["component", "unit"]).select(
        "node", "component", "u", "v", "shingles", (F.col("unit") == F.col("u")).alias("left"), (F.col("unit") == F.col("v")).alias("right"))
    return seated.groupBy("component", "u", "v").applyInArrow(lambda table: link_similar(table, percent, sketch), "a long, b long")


class _Postings:
    """For some sets, which of them hold a hash."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.count = len(sets)
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
        self.hashes, self.starts = np.unique(hashes[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(hashes))

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """How many of these hashes each set holds."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = at[self.hashes[at] == hashes]
        lengths = self.ends[at] - self.starts[at]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return np.bincount(self.owners[np.repeat(self.starts[at], lengths) + within], minlength=self.count)


def link_similar(table: pa.Table, percent: int, sketch: int) -> pa.Table:
    """Links between the left and the right sets of a table that join whatever similar pairs join."""
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    nodes, sizes = table["node"].to_numpy(), np.array([len(s) for s in sets])
    right = np.flatnonzero(table["right"].to_numpy(zero_copy_only=False))
    left = np.flatnonzero(table["left"].to_numpy(zero_copy_only=False))
    lowest, full = _Postings([sets[k][:sketch] for k in right]), _Postings([sets[k] for k in right])
    labels, links = np.arange(len(sets)), []
    for k in left:
        # Two similar sets share about `percent` of their union's lowest hashes; half of that is enough to go on.
        least = np.minimum(sketch, np.minimum(sizes[k], sizes[right])) * percent / 200
        open_to = (lowest.shared(sets[k][:sketch]) >= least) & (labels[right] != labels[k])
        if not open_to.any():
            continue
        shared = full.shared(sets[k])
        similar = right[open_to & (100 * shared >= percent * (sizes[k] + sizes[right] - shared))]
        joined, first = np.unique(labels[similar], return_index=True)
        links += [(nodes[k], nodes[other]) for other in similar[first]]
        labels[np.isin(labels, joined)] = labels[k]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
