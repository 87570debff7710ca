"""Find the runs of symbols that occur more than once in a corpus, and mark what they cover.

The texts are dealt into blocks of a few megabytes. A block does not send its rows around: it asks,
once for each distinct hash it holds, whether that hash occurs anywhere else. Hashes are dealt into
buckets; one task sorts one bucket at a time and answers every block with one bit for each hash.
What a hot passage costs is therefore one question for each block, however many copies a block has.

Only few runs need to be asked about. Positions are sampled by a difference cover: for any two
positions there is a shift below the cover's period that takes both into the sample. Two equal runs
of `length` symbols thus hold an aligned pair of sampled positions, followed by equal anchors of
`length - period + 1` symbols. First the anchors are asked about. Around each repeated anchor its
context is next, which holds all runs that contain the anchor: where it is repeated, they all are, and
one block stands for all that share it. What is left to ask about are single runs at the edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.llm.sequences import Runs

#: Difference covers by period: every difference modulo the period occurs between two members.
COVERS = {
    21: (3, 6, 7, 12, 14),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}

QUESTIONS = "block long, step int, bucket int, hashes binary, several binary"
ANSWERS = "block long, step int, bucket int, repeated binary, first binary"


@dataclass(frozen=True)
class RepeatFinder:
    """Marks the symbols covered by runs of `length` symbols that also start anywhere else.

    symbols takes an Arrow column of texts and returns a 64-bit value for each symbol and the
    offsets of each text's symbols.
    """

    symbols: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]
    length: int
    period: int
    block_bytes: int = 4 << 20
    bucket_hashes: int = 1 << 20

    def apply(self, docs: DataFrame, id_column: str, text_column: str,
              report: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], columns: str) -> DataFrame:
        """report gets a block's rows (id, text), the mask of covered symbols and their offsets.

        It returns the id and the given columns for each row.
        """
        size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
        blocks = max(1, math.ceil(size / self.block_bytes))
        buckets = max(1, math.ceil(size / 10 / self.bucket_hashes))
        # Copies of a text have ids of their own, so they are spread over the blocks.
        block: Column = F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks))
        texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), block.alias("block"))
        # All steps read this one exchange of the texts.
        dealt = texts.repartition(blocks, "block").groupBy("block")

        def ask_anchors(table: pa.Table) -> pa.Table:
            return _Block(self, buckets, table).questions(1)

        def ask_contexts(table: pa.Table, answers: pa.Table) -> pa.Table:
            return _Block(self, buckets, table).questions(2, answers)

        def ask_runs(table: pa.Table, answers: pa.Table) -> pa.Table:
            return _Block(self, buckets, table).questions(3, answers)

        def mark(table: pa.Table, answers: pa.Table) -> pa.Table:
            own = _Block(self, buckets, table)
            return report(table, own.covered(answers), own.offsets)

        anchors = _answered(dealt.applyInArrow(ask_anchors, QUESTIONS))
        contexts = _answered(dealt.cogroup(anchors.groupBy("block")).applyInArrow(ask_contexts, QUESTIONS))
        known = anchors.unionByName(contexts)
        runs = _answered(dealt.cogroup(known.groupBy("block")).applyInArrow(ask_runs, QUESTIONS))
        return dealt.cogroup(known.unionByName(runs).groupBy("block")).applyInArrow(
            mark, f"id {docs.schema[id_column].dataType.simpleString()}, {columns}").withColumnRenamed("id", id_column)


class _Block:
    """The symbols of one block's texts, and the hashes at which it asks."""

    def __init__(self, finder: RepeatFinder, buckets: int, table: pa.Table) -> None:
        self.finder, self.buckets, self.table = finder, buckets, table
        symbols, self.offsets = finder.symbols(table["text"])
        self.size = len(symbols)
        self.hashed = Runs(symbols)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions with room for an anchor in their text, and the anchors' hashes."""
        finder = self.finder
        anchor = finder.length - finder.period + 1
        # A text shorter than a whole run cannot hold one.
        last = np.where(np.diff(self.offsets) >= finder.length, self.offsets[1:] - anchor, self.offsets[:-1] - 1)
        periods = np.maximum(0, (last - self.offsets[:-1]) // finder.period + 1)
        firsts = np.repeat(self.offsets[:-1] - finder.period * (np.cumsum(periods) - periods), periods) + finder.period * np.arange(periods.sum())
        at = (firsts[:, None] + np.array(COVERS[finder.period])).ravel()
        at = at[at <= np.repeat(last, periods * len(COVERS[finder.period]))]
        return at, self.hashed.hashes(at, at + anchor)

    def contexts(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Repeated anchors with room for all runs around them, and the hashes of those runs together."""
        at = self._repeated_anchors(answers)
        starts, ends = at - self.finder.period + 1, at + self.finder.length
        inside = (starts >= self._bound(at, 0)) & (ends <= self._bound(at, 1))
        return at[inside], self.hashed.hashes(starts[inside], ends[inside])

    def runs(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and hashes of the runs to ask about, and a mask of the starts of runs that are surely repeated.

        Where a whole context is repeated, so are all runs in it. One block asks about them for all others.
        """
        at, hashes = self.contexts(answers)
        repeated, chosen = self._answers(hashes, answers, 2)
        sure = self._around(at[repeated])
        starts = np.flatnonzero((self._around(self._repeated_anchors(answers)) & ~sure) | self._around(at[repeated & chosen]))
        starts = starts[starts + self.finder.length <= self._bound(starts, 1)]
        return starts, self.hashed.hashes(starts, starts + self.finder.length), sure

    def _repeated_anchors(self, answers: pa.Table) -> np.ndarray:
        at, hashes = self.anchors()
        return at[self._answers(hashes, answers, 1)[0]]

    def _bound(self, at: np.ndarray, side: int) -> np.ndarray:
        """Where the text around each position begins (side 0) or ends (side 1)."""
        return self.offsets[np.searchsorted(self.offsets, at, side="right") - 1 + side]

    def _around(self, anchors: np.ndarray) -> np.ndarray:
        """A mask of the positions at which a run around one of the anchors can start."""
        change = np.zeros(self.size + 1, np.int32)
        np.add.at(change, np.maximum(self._bound(anchors, 0), anchors - self.finder.period + 1), 1)
        np.add.at(change, anchors + 1, -1)
        return np.cumsum(change[:-1], dtype=np.int32) > 0

    def covered(self, answers: pa.Table) -> np.ndarray:
        """A mask of the symbols that lie in a repeated run."""
        starts, hashes, sure = self.runs(answers)
        sure[starts[self._answers(hashes, answers, 3)[0]]] = True
        starts = np.flatnonzero(sure)
        change = np.zeros(self.size + 1, np.int32)
        change[starts] += 1
        change[starts + self.finder.length] -= 1
        return np.cumsum(change[:-1], dtype=np.int32) > 0

    def questions(self, step: int, answers: pa.Table | None = None) -> pa.Table:
        """The distinct hashes by bucket, and which of them this block holds several times itself."""
        hashes = (self.anchors() if step == 1 else self.contexts(answers) if step == 2 else self.runs(answers))[1]
        values, counts = np.unique(hashes, return_counts=True)
        cuts = self._bucket_cuts(values)
        parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({
            "block": pa.array([self.table["block"][0].as_py()] * len(parts), pa.int64()),
            "step": pa.array([step] * len(parts), pa.int32()),
            "bucket": pa.array([k for k, _ in parts], pa.int32()),
            "hashes": pa.array([values[part].tobytes() for _, part in parts], pa.binary()),
            "several": pa.array([np.packbits(counts[part] > 1).tobytes() for _, part in parts], pa.binary()),
        })

    def _answers(self, hashes: np.ndarray, answers: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes occur more than once in the corpus, and for which this block is the first to hold them."""
        values, place = np.unique(hashes, return_inverse=True)
        cuts = self._bucket_cuts(values)
        found = np.zeros((2, len(values)), bool)
        for of, bucket, *bits in zip(*(answers[x].to_pylist() for x in ("step", "bucket", "repeated", "first"))):
            if of == step:
                a, b = cuts[bucket], cuts[bucket + 1]
                for row, packed in zip(found, bits):
                    row[a:b] = np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a)
        return found[0][place], found[1][place]

    def _bucket_cuts(self, values: np.ndarray) -> np.ndarray:
        """Where each bucket begins among ascending hashes: buckets are equal ranges of hashes."""
        bucket = ((values >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)
        return np.searchsorted(bucket, np.arange(self.buckets + 1, dtype=np.uint64))


def _answered(asked: DataFrame) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(answer_bucket, ANSWERS)


def answer_bucket(table: pa.Table) -> pa.Table:
    """Sort one bucket; a hash is repeated if two blocks hold it or one holds it several times."""
    table = table.sort_by("block")
    rows = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
    own = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(r)).astype(bool)
           for x, r in zip(table["several"], rows)]
    ordered = np.sort(np.concatenate(rows + [r[several] for r, several in zip(rows, own)]))
    found = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated, first, taken = [], [], np.zeros(len(found) + 1, bool)
    for row in rows:
        place = np.searchsorted(found, row)
        place[np.append(found, 0)[place] != row] = len(found)
        among = place < len(found)
        repeated.append(np.packbits(among).tobytes())
        first.append(np.packbits(among & ~taken[place]).tobytes())
        taken[place[among]] = True
    return pa.table([table["block"], table["step"], table["bucket"], pa.array(repeated, pa.binary()), pa.array(first, pa.binary())],
                    names=["block", "step", "bucket", "repeated", "first"])
