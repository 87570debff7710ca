"""Show how filters of documents interact: what each removes, in every order of applying them."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.session import save_round

SYMBOLS = b"#$%&*|"
UPPER_CASE = bytes(range(65, 91))

#: Filters of single texts by letter, each true for a text that fails it. They get the text, its UTF-8 bytes
#: and its words, which are separated by white space.
TEXT_FILTERS: dict[str, Callable[[str, bytes, list[bytes]], bool]] = {
    "A": lambda text, data, words: len(words) < 50,
    "B": lambda text, data, words: 100 * len(set(words)) < 65 * len(words),
    "C": lambda text, data, words: 100 * (len(data) - len(data.translate(None, UPPER_CASE))) > 5 * len(text),
    "D": lambda text, data, words: len(data.translate(None, SYMBOLS)) < len(data),
}
#: Fails a document whose text some document with a smaller id has.
COPY_FILTER = "E"
SUMS = ("documents", "removed", "gone", "failing", "unique_fails", "good_lost", "toxic_lost", "shapley")


def apply_filters(docs: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """For each document its id, part, a digest of its text, and the filters of single texts that it fails."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, failed = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                data = text.encode()
                words = data.split()  # cuts at the six white space characters of ASCII
                digests.append(hashlib.blake2b(data, digest_size=16).digest())
                failed.append("".join(letter for letter, fails in TEXT_FILTERS.items() if fails(text, data, words)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], pa.array(digests, pa.binary()), pa.array(failed)],
                                             names=["id", "part", "digest", "failed"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                        F.col(text_column).alias("text"))
            .mapInArrow(apply, f"id {id_type}, part string, digest binary, failed string"))


def absent(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Those of the ascending ids that the ascending others lack.

    Each id is sought by halving steps in the rest of the others, so runs without common ids are leapt over.
    """
    if not len(ids) or not len(others):
        return ids
    place = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    return ids[others[place] != ids]


def audit_lists(size: int, failing: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """For each set of earlier filters and each filter after it, the SUMS over the documents of one id range.

    failing holds each filter's ascending list of the documents that fail it. Sets are bit masks. Unions grow
    from smaller ones by merging in what they lack.
    """
    n = len(failing)
    union = [np.zeros(0, np.int64)] * (1 << n)
    for members in range(1, 1 << n):
        last = members.bit_length() - 1
        rest = union[members ^ 1 << last]
        new = absent(failing[last], rest)
        union[members] = np.insert(rest, np.searchsorted(rest, new), new)
    found = []
    everyone = (1 << n) - 1
    removed_after = {(before, f): absent(failing[f], union[before]) for before in range(1 << n) for f in range(n) if not before >> f & 1}
    alone = [len(removed_after[everyone ^ 1 << f, f]) for f in range(n)]
    # A set of k filters comes before a given one, in any order, in k! (n - 1 - k)! of all orders.
    weighted = [sum(len(removed) * math.factorial(before.bit_count()) * math.factorial(n - 1 - before.bit_count())
                    for (before, g), removed in removed_after.items() if g == f) for f in range(n)]
    for (before, f), removed in removed_after.items():
        lost = [len(removed) - len(absent(removed, labelled)) for labelled in (good, toxic)]
        found.append((before, f, np.array([size, len(removed), len(union[before | 1 << f]), len(failing[f]), alone[f], *lost, weighted[f]])))
    return found


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "source", range_rows: int = 100_000) -> DataFrame:
    """Count, for each part of the documents and each order of five filters, what every step removes.

    A fails texts under 50 words, B those with under 65 % distinct words, C those with over 5 % capital letters
    A-Z, D those with one of #$%&*|, and E those that a document with a smaller id has too, in any part. labels
    holds the id column, quality and toxic (1 where true).

    Returns one row for each part (null counts as ''), filter_order and step from 1, with numbers of documents in
    this part: kept after the step, removed by it, redundant (failing its filter but removed before),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed here with such a label) and shapley
    (removed by its filter, summed over all orders). A null text counts as empty. Rows with equal ids count one
    by one; those with the same text are no copies of each other. Labels without a document are ignored; of
    several for one id each 1 counts. Without documents there are no rows.

    Documents are sorted by id, and each task keeps lists of failing ids for ranges of range_rows documents.
    Numbers of separate ranges add up, so neither a large part nor all ids need to fit into one task.
    """
    measured = save_round(apply_filters(docs, id_column, text_column, part_column))
    first = measured.groupBy("digest").agg(F.min("id").alias("id"), F.lit(True).alias("first"))
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")))
    judged = (measured.join(first, ["id", "digest"], "left").join(marks, "id", "left")
              .select("id", "part", F.concat("failed", F.when(F.col("first"), "").otherwise(COPY_FILTER)).alias("failed"),
                      F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))
    letters = [*TEXT_FILTERS, COPY_FILTER]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int, int], np.ndarray] = {}
        for table in _ranges(batches, range_rows):
            part = table["part"].combine_chunks().dictionary_encode()
            codes, failed = part.indices.to_numpy(), table["failed"].to_pandas()
            by_part = np.argsort(codes, kind="stable")
            cuts = np.searchsorted(codes[by_part], np.arange(len(part.dictionary) + 1))
            # Rows are in the order of their ids, so their places stand for them.
            lists = [failed.str.contains(letter, regex=False).to_numpy(bool) for letter in letters]
            lists += [table[c].to_numpy() for c in ("good", "toxic")]
            for name, a, b in zip(part.dictionary.to_pylist(), cuts, cuts[1:]):
                *failing, good, toxic = (by_part[a:b][holds[by_part[a:b]]] for holds in lists)
                for before, f, numbers in audit_lists(int(b - a), failing, good, toxic):
                    sums[name, before, f] = sums.get((name, before, f), 0) + numbers
        if sums:
            keys = list(zip(*sums))
            columns = np.array(list(sums.values())).T
            yield pa.RecordBatch.from_arrays([pa.array(keys[0]), *(pa.array(k, pa.int32()) for k in keys[1:]), *map(pa.array, columns)],
                                             names=["part", "before", "filter", *SUMS])

    numbers = (judged.repartitionByRange("id").sortWithinPartitions("id")
               .mapInArrow(audit, "part string, before int, filter int, " + ", ".join(f"{name} long" for name in SUMS))
               .groupBy("part", "before", "filter").agg(*(F.sum(name).alias(name) for name in SUMS)))
    steps = [("".join(order), k + 1, sum(1 << letters.index(letter) for letter in order[:k]), letters.index(order[k]))
             for order in permutations(letters) for k in range(len(letters))]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    # One row for each order and step, whatever the documents.
    return numbers.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("gone")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")


def _ranges(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Put batches together until they hold about so many rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)
