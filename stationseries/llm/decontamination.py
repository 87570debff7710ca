"""Find the parts of documents that repeat items of a benchmark."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.llm.sequences import IDENTITY, LOWER_ASCII, batches_by_size, text_bytes, word_hashes

#: Letters, digits and all bytes of characters beyond ASCII.
IN_WORD = (((IDENTITY >= 48) & (IDENTITY <= 57)) | ((LOWER_ASCII >= 97) & (LOWER_ASCII <= 122)) | (IDENTITY >= 128))
BATCH_BYTES = 1 << 20


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(texts), in_word=IN_WORD, spelling=LOWER_ASCII)


@dataclass
class Windows:
    """All windows of some benchmark items, joined to documents by their rarest word.

    words: the hashed words of all items in a row; items: the ids of each item's copies.
    """

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_of: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, texts: list[str], items: list[list[str]], length: int) -> Windows:
        words, offsets = _words(pa.array(texts, pa.string()))
        counts = np.diff(offsets)
        windows = np.where(counts > 0, np.maximum(1, counts - length + 1), 0)
        item_of = np.repeat(np.arange(len(texts)), windows)
        within = np.arange(len(item_of)) - np.repeat(np.cumsum(windows) - windows, windows)
        return cls(words, offsets[item_of] + within, np.minimum(counts, length)[item_of], item_of, items)

    def order_by_rarity(self, counted: dict[int, int]) -> None:
        """Choose each window's rarest word by the corpus counts: a window can only occur around it.

        To hold all words of a window, a text must hold the first one in any order of words, so that
        word is the whole prefix to be joined; the order by rarity makes the join small.
        """
        vocabulary = np.unique(self.words)
        frequency = np.array([counted.get(int(w.view(np.int64)), 0) for w in vocabulary], np.int64)
        of_word = frequency[np.searchsorted(vocabulary, self.words)]
        rarest, fewest = np.zeros(len(self.starts), np.int64), np.full(len(self.starts), np.iinfo(np.int64).max)
        for k in range(int(self.lengths.max(initial=0))):
            inside = np.flatnonzero(k < self.lengths)
            better = inside[of_word[self.starts[inside] + k] < fewest[inside]]
            rarest[better], fewest[better] = k, of_word[self.starts[better] + k]
        keys = self.words[self.starts + rarest]
        order = np.argsort(keys, kind="stable")
        self.starts, self.lengths, self.item_of = self.starts[order], self.lengths[order], self.item_of[order]
        self.rarest = rarest[order]
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.many = np.diff(np.append(self.first, len(order)))

    def occurrences(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur in the texts, and the word at which each occurrence starts."""
        found_window, found_start = [], []
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        key = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[key] == words)
        key, text = key[at], np.searchsorted(offsets, at, side="right") - 1
        # The r-th window of every key at a time, so that memory is bounded by the words.
        for r in range(int(self.many[key].max(initial=0))):
            more = self.many[key] > r
            key, at, text = key[more], at[more], text[more]
            window = self.first[key] + r
            start = at - self.rarest[window]
            # The whole window must lie in the text at this position.
            fits = (start >= offsets[text]) & (start + self.lengths[window] <= offsets[text + 1])
            window, start = window[fits], start[fits]
            for k in range(int(self.lengths.max())):
                inside = k < self.lengths[window]
                same = np.ones(len(window), bool)
                same[inside] = words[start[inside] + k] == self.words[self.starts[window[inside]] + k]
                window, start = window[same], start[same]
            found_window.append(window)
            found_start.append(start)
        return np.concatenate(found_window or [np.zeros(0, np.int64)]), np.concatenate(found_start or [np.zeros(0, np.int64)])


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each benchmark word occurs in the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for part in batches_by_size(batches, "text", BATCH_BYTES):
            words, _ = _words(part["text"])
            place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            total += np.bincount(place[vocabulary[place] == words], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[seen].view(np.int64)), pa.array(total[seen])], names=["word", "n"])

    if not len(vocabulary):
        return {}
    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"]: row["n"] for row in counted.toLocalIterator()}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text", length: int = 10,
                            most_item_bytes: int = 32 << 20) -> DataFrame:
    """Find every occurrence of `length` consecutive words of a benchmark item in the documents.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. An item with
    fewer words counts as one window. Benchmark texts go to the executors in parts of most_item_bytes at
    most (or one item); each part marks the documents in a pass of its own, without a shuffle.

    Returns one row for each row of docs: the id column, n_words, n_hit (words inside any occurrence) and
    items (the distinct ids of the items found, as strings; null ids are not listed). Null and empty texts
    have no words. Rows with equal ids stay apart, and other columns are ignored.
    """
    items = (benchmark.select(F.col(item_text_column).alias("text"), F.col(item_column).cast("string").alias("item"))
             .where("text IS NOT NULL").groupBy("text").agg(F.collect_set("item").alias("items")))
    cuts = items.select("*", F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("key"))
    size = cuts.agg(F.sum("bytes")).first()[0] or 0
    parts = max(1, -(-size // most_item_bytes))

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.select("*", F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    for part in range(parts):
        rows = cuts.where(F.pmod("key", F.lit(parts)) == part).select("text", "items").collect()
        windows = Windows.of([row["text"] for row in rows], [row["items"] for row in rows], length)
        windows.order_by_rarity(_count_words(texts, np.unique(windows.words)))
        if part < parts - 1:
            found = found.mapInArrow(_marker(windows), found.schema)
    # The last part is marked and counted by the same Python worker.
    mark = _marker(windows)
    counted = found.mapInArrow(lambda batches: _count_hits(mark(batches)),
                               f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_hit long, items array<string>")
    return counted.withColumnRenamed("id", id_column)


def _marker(windows: Windows):
    """Add a benchmark part's occurrences to each text's bits of hit words and its items."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches_by_size(batches, "text", BATCH_BYTES):
            words, offsets = _words(part["text"])
            window, start = windows.occurrences(words, offsets)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + windows.lengths[window], -1)
            hit = np.cumsum(change[:-1]) > 0
            pairs = np.unique(np.stack([np.searchsorted(offsets, start, side="right") - 1, windows.item_of[window]]), axis=1)
            cuts = np.searchsorted(pairs[0], np.arange(len(part) + 1))
            bits, items = [], []
            for k, (before, known) in enumerate(zip(part["hit"].to_pylist(), part["items"].to_pylist())):
                own = np.packbits(hit[offsets[k]:offsets[k + 1]])
                bits.append((own | np.frombuffer(before, np.uint8) if before else own).tobytes())
                items.append(sorted({i for item in pairs[1][cuts[k]:cuts[k + 1]] for i in windows.items[item]}.union(known or [])))
            yield pa.RecordBatch.from_arrays([part["id"], part["text"], pa.array(bits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
                                             names=["id", "text", "hit", "items"])
    return mark


def _count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches_by_size(batches, "text", BATCH_BYTES):
        _, offsets = _words(part["text"])
        hits = [int(np.unpackbits(np.frombuffer(bits, np.uint8)).sum()) for bits in part["hit"].to_pylist()]
        yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(offsets)), pa.array(hits, pa.int64()), part["items"]],
                                         names=["id", "n_words", "n_hit", "items"])
