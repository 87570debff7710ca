"""Identify the language of texts by unigram models over the pieces of a public vocabulary."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.llm.sequences import BYTE_VALUES, NOT_WHITE_SPACE, Runs, batches_by_size, text_bytes, word_bounds

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LONGEST_PIECE = 10
#: Words of more bytes are gone through in parts of at least LEAST_PART bytes.
LONG_WORD, LEAST_PART = 8192, 256
BATCH_BYTES = 2 << 20
#: The distinct words that a worker keeps with their scores; beyond it, it starts over.
CACHED_WORDS = 2_000_000
UNKNOWN = "und"


def vocabulary_pieces(tokenizer_dir: str) -> list[bytes]:
    """The tokens of a byte-level vocabulary that can lie inside a word; all single bytes are among them."""
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as file:
        tokens = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    inside = {t for t in tokens if len(t) <= LONGEST_PIECE and t.split() == [t]}
    return sorted(inside | {bytes([b]) for b in range(256)})


class Pieces:
    """Finds the vocabulary's pieces in words."""

    def __init__(self, pieces: list[bytes]) -> None:
        data, offsets = text_bytes(pa.array(pieces, pa.binary()))
        hashes = Runs(BYTE_VALUES[data]).hashes(offsets[:-1], offsets[1:])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.hashes >> np.uint64(42)] = True

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        at = np.flatnonzero(self.likely[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[place] == hashes[at]
        found[at[same]] = self.order[place[same]]
        return found


def long_word_log_probability(runs: Runs, start: int, end: int, pieces: Pieces, models: np.ndarray) -> np.ndarray:
    """The same as word_log_probabilities for one word from start to end, cut into parts that are gone through together.

    The forward values at the end of a part depend linearly on the last LONGEST_PIECE ones before it, so each
    part is gone through from every one of those, and the parts are then put together one after another. No
    segmentation is left out.
    """
    by_piece = np.ascontiguousarray(models.T)
    size = max(LEAST_PART, math.isqrt(end - start))

    def go_through(starts: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        # By how far back the value lies, part, how far back the walk began, and language.
        recent = np.zeros((LONGEST_PIECE, len(starts), LONGEST_PIECE, len(models)))
        for back in range(LONGEST_PIECE):
            recent[-back % LONGEST_PIECE, :, back] = 1
        scale = np.zeros((len(starts), len(models)))
        for position in range(1, steps + 1):
            at = starts + position
            value = np.zeros(recent.shape[1:])
            for length in range(1, LONGEST_PIECE + 1):
                # Before the word's start every value is 0, whatever is read there.
                value += recent[(position - length) % LONGEST_PIECE] * by_piece[pieces.ids(runs.hashes(np.maximum(at - length, 0), at))][:, None]
            recent[position % LONGEST_PIECE] = value
            if position % 8 == 0 or position == steps:
                top = recent.max(axis=(0, 2))
                recent /= top[None, :, None]
                scale += np.log(top)
        return recent[(steps - np.arange(LONGEST_PIECE)) % LONGEST_PIECE], scale

    first = (end - start) % size or size
    value = np.zeros((LONGEST_PIECE, len(models)))
    value[0] = 1
    total = np.zeros(len(models))
    for starts, steps in ((np.array([start]), first), (np.arange(start + first, end, size), size)):
        if len(starts):
            after, scale = go_through(starts, steps)
            total += scale.sum(axis=0)
            for part in range(len(starts)):
                value = (after[:, part] * value).sum(axis=1)
                top = value.max(axis=0)
                value /= top
                total += np.log(top)
    return total + np.log(value[0])


def word_log_probabilities(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces, models: np.ndarray) -> np.ndarray:
    """For each word and language, the logarithm of its probability summed over all segmentations.

    models has a row of piece probabilities for each language, and a last column of zeros. The
    forward algorithm runs over all words at once, one byte position at a time.
    """
    order = np.argsort(starts - ends, kind="stable")
    lengths = (ends - starts)[order]
    # The words one after another, longest first, so that each step reads memory in order.
    packed = np.cumsum(lengths) - lengths
    runs = Runs(BYTE_VALUES[data[np.repeat(starts[order] - packed, lengths) + np.arange(lengths.sum())]])
    by_piece = np.ascontiguousarray(models.T)
    # The last LONGEST_PIECE forward values of each word, scaled so that the largest is 1.
    recent = np.zeros((LONGEST_PIECE, len(order), len(models)))
    recent[0] = 1
    scale = np.zeros((len(order), len(models)))
    for position in range(1, int(lengths.max(initial=0)) + 1):
        n = int(np.searchsorted(-lengths, -position, side="right"))  # the words at least this long come first
        end = packed[:n] + position
        value = np.zeros((n, len(models)))
        for size in range(1, min(position, LONGEST_PIECE) + 1):
            value += recent[(position - size) % LONGEST_PIECE, :n] * by_piece[pieces.ids(runs.hashes(end - size, end))]
        # A slot is overwritten once no piece can reach back to it.
        recent[position % LONGEST_PIECE, :n] = value
        if position % 8 == 0:
            top = recent[:, :n].max(axis=0)
            recent[:, :n] /= top
            scale[:n] += np.log(top)
    total = np.empty((len(order), len(models)))
    total[order] = np.log(recent[lengths % LONGEST_PIECE, np.arange(len(order))]) + scale
    return total


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: a row for each language, a column for each piece and a last one of zeros."""

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray


def learn_languages(labelled: DataFrame, tokenizer_dir: str, text_column: str = "text", language_column: str = "lang",
                    most_rows: int = 20_000) -> LanguageModel:
    """Count how often each piece occurs in the words of each language.

    Rows without a text or language are left out. Of a language with more than most_rows rows about that
    many are used, chosen by a hash of the text; rarer languages keep all theirs. Without any labelled row the
    model knows no language.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = rows.join(F.broadcast(sizes), "lang").where(place * F.col("n") < 1_000_000 * most_rows).select("text", "lang")
    pieces = vocabulary_pieces(tokenizer_dir)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, totals = Pieces(pieces), {}
        for part in batches_by_size(batches, "text", BATCH_BYTES):
            for lang in pc.unique(part["lang"]).to_pylist():
                data, offsets = text_bytes(part.filter(pc.equal(part["lang"], lang))["text"])
                starts, ends, _ = word_bounds(data, offsets, NOT_WHITE_SPACE)
                runs, total = Runs(BYTE_VALUES[data]), totals.setdefault(lang, np.zeros(len(pieces), np.int64))
                for size in range(1, LONGEST_PIECE + 1):
                    room = np.maximum(0, ends - starts - size + 1)
                    at = np.arange(room.sum()) + np.repeat(starts - np.cumsum(room) + room, room)
                    ids = finder.ids(runs.hashes(at, at + size))
                    total += np.bincount(ids[ids >= 0], minlength=len(pieces))
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                                             names=["lang", "piece", "n"])

    # At most one row for each language and piece.
    counted = chosen.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row["lang"] for row in counted})
    counts = np.full((len(languages), len(pieces)), 0.1)
    for row in counted:
        counts[languages.index(row["lang"]), row["piece"]] += row["n"]
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, pieces, np.hstack([probabilities, np.zeros((len(languages), 1))]))


class _WordScores:
    """Scores each distinct word once."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.pieces = model, Pieces(model.pieces)
        self._forget()

    def _forget(self) -> None:
        self.words, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(self.model.languages)))

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The log probability of each text's words in each language."""
        data, offsets = text_bytes(texts)
        starts, ends, word_offsets = word_bounds(data, offsets, NOT_WHITE_SPACE)
        runs = Runs(BYTE_VALUES[data])
        words, first, place = np.unique(runs.hashes(starts, ends), return_index=True, return_inverse=True)
        new = first[~np.isin(words, self.words, assume_unique=True)]
        if len(self.words) + len(new) > CACHED_WORDS:
            self._forget()
            new = first
        scores = np.empty((len(new), len(self.model.languages)))
        long = ends[new] - starts[new] > LONG_WORD
        scores[~long] = word_log_probabilities(data, starts[new[~long]], ends[new[~long]], self.pieces, self.model.probabilities)
        for place_of_long in np.flatnonzero(long):
            word = new[place_of_long]
            scores[place_of_long] = long_word_log_probability(runs, starts[word], ends[word], self.pieces, self.model.probabilities)
        merged = np.concatenate([self.words, runs.hashes(starts[new], ends[new])])
        order = np.argsort(merged, kind="stable")
        self.words, self.scores = merged[order], np.concatenate([self.scores, scores])[order]
        of_word = self.scores[np.searchsorted(self.words, words)][place]
        sums = np.vstack([np.zeros((1, of_word.shape[1])), np.cumsum(of_word, axis=0)])
        return sums[word_offsets[1:]] - sums[word_offsets[:-1]]


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every text.

    A word's probability in a language is summed over all ways to cut it into vocabulary pieces; a text's is
    the product over its words. All languages are equally likely beforehand.

    Returns one row for each row of docs: the id column, lang_pred and score, the probability of that language.
    A null text, or one without any letter, gets "und" and the score 0, and so does every text if the model knows
    no language. Other columns of docs are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    if not model.languages:
        return docs.select(id_column, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(model)
        for part in batches_by_size(batches, "text", BATCH_BYTES):
            logs = known.of_texts(part["text"])
            chances = np.exp(logs - logs.max(axis=1, keepdims=True))
            best = chances.argmax(axis=1)
            score = 1 / chances.sum(axis=1)
            lettered = pc.match_substring_regex(part["text"].fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            names = [model.languages[k] if has else UNKNOWN for k, has in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))],
                                             names=["id", "lang_pred", "score"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(identify, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column))
