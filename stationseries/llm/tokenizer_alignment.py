"""Align the tokens that two tokenizers make of the same texts, and count which tokens meet."""

from __future__ import annotations

import math
import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.llm.bpe_codec import byte_characters
from stationseries.llm.spaced_pieces import ByteLevelEncoder, cut_at_spaces
from stationseries.session import save_round

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"


class Tokens:
    """The bytes of a vocabulary's tokens, one after another."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        return self.data[np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


class TokenizerPair:
    """A byte-level vocabulary (A) and one of pieces with byte fallback (B), and the bytes of their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str) -> None:
        self.a = ByteLevelEncoder(byte_level_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        byte_of = {character: byte for byte, character in byte_characters().items()}
        a_names = map(self.a.tokenizer.id_to_token, range(self.a.tokenizer.get_vocab_size()))
        b_names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.tokens = (Tokens([bytes(map(byte_of.__getitem__, name)) for name in a_names]),
                       Tokens([bytes([int(name[3:5], 16)]) if self.b.is_byte(number) else name.replace(SPACE_MARK, " ").encode()
                               for number, name in enumerate(b_names)]))
        #: Every id in print, with each mark that can follow it.
        self.printed = [f"{number}{mark}" for number in range(max(len(t.lengths) for t in self.tokens)) for mark in ",|;\n"]

    def encode(self, pieces: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """For A and B all ids, one after another, and the number of ids of each piece, led by a space."""
        packed = self.a.pack_after_space(pieces)
        a_ids = [packed[piece] for piece in pieces]
        b_ids = self.b.encode(pieces, num_threads=1)  # it adds the space itself
        return ((np.frombuffer(b"".join(a_ids), self.a.id_type).astype(np.int64), np.array(list(map(len, a_ids)), np.int64) // self.a.id_type.itemsize),
                (np.array([i for ids in b_ids for i in ids], np.int64), np.array(list(map(len, b_ids)), np.int64)))


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values with the given lengths."""
    upto, last = np.concatenate([[0], np.cumsum(values)]), np.cumsum(lengths)
    return upto[last] - upto[last - lengths]


class Alignment:
    """The tokens of distinct pieces of text, each led by a space, cut into groups and linked.

    All pieces lie one after another on one axis of bytes; no token crosses pieces.
    """

    def __init__(self, pair: TokenizerPair, pieces: list[str]) -> None:
        encoded = pair.encode(pieces)
        led = [(" " + piece).encode() for piece in pieces]
        sizes = np.fromiter(map(len, led), np.int64, len(led))
        text = np.frombuffer(b"".join(led), np.uint8)
        #: Whether both tokenizers keep each piece's bytes as they are. Other pieces have no tokens here.
        self.faithful = np.ones(len(pieces), bool)
        for tokens, (ids, lengths) in zip(pair.tokens, encoded):
            same = _sums(tokens.lengths[ids], lengths) == sizes
            differs = np.zeros(len(text), bool)
            differs[np.repeat(same, sizes)] = tokens.spell(ids[np.repeat(same, lengths)]) != text[np.repeat(same, sizes)]
            self.faithful &= same & (_sums(differs, sizes) == 0)
        ids = [ids[np.repeat(self.faithful, lengths)] for ids, lengths in encoded]
        self.n_a, self.n_b = (lengths * self.faithful for _, lengths in encoded)
        ends = [np.cumsum(tokens.lengths[own]) for tokens, own in zip(pair.tokens, ids)]
        starts = [end - tokens.lengths[own] for tokens, own, end in zip(pair.tokens, ids, ends)]
        self._group(pair, ids, starts, ends)
        self._link(ids, starts, ends)
        self.counts = np.array([self.n_a, self.n_b, self.n_groups, self.n_links], np.int64)

    def _group(self, pair: TokenizerPair, ids: list[np.ndarray], starts: list[np.ndarray], ends: list[np.ndarray]) -> None:
        """Order all tokens by start; a group ends where the next start reaches the greatest end so far."""
        start, end = np.concatenate(starts), np.concatenate(ends)
        side = np.repeat([0, 1], [len(own) for own in ids])
        order = np.lexsort((side, start))
        reached = np.maximum.accumulate(end[order])
        first = np.ones(len(order), bool)
        first[1:] = start[order][1:] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(first) - 1
        piece = np.concatenate([np.repeat(np.arange(len(n)), n) for n in (self.n_a, self.n_b)])
        # In print, a group's A tokens come first, and each piece has its own string.
        shown = np.lexsort((start, side, group))
        following = np.append(shown[1:], -1) if len(shown) else shown
        mark = np.where(piece[shown] != piece[following], 3, np.where(group[shown] != group[following], 2, side[shown] != side[following]))
        mark[-1:] = 3
        printed = "".join(map(pair.printed.__getitem__, (4 * np.concatenate(ids)[shown] + mark).tolist()))
        self.printed = np.full(len(self.n_a), "", object)
        self.printed[self.n_a > 0] = printed.split("\n")[:-1]
        self.n_groups = np.bincount(piece[order][first], minlength=len(self.n_a))

    def _link(self, ids: list[np.ndarray], starts: list[np.ndarray], ends: list[np.ndarray]) -> None:
        """Expand each A token into its links: the B tokens that share a byte with it."""
        low = np.searchsorted(ends[1], starts[0], side="right")
        count = np.searchsorted(starts[1], ends[0], side="left") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        self.linked = np.repeat(ids[0], count) << 32 | ids[1][at]
        owner = np.repeat(np.repeat(np.arange(len(self.n_a)), self.n_a), count)
        self.n_links = np.bincount(owner, minlength=len(self.n_a))


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class KnownPieces:
    """The alignments of all pieces met so far, each made once.

    With more than most_pieces of them it starts over when it gets the next block of texts.
    """

    def __init__(self, pair: TokenizerPair, most_pieces: int = 500_000) -> None:
        self.pair, self.most_pieces = pair, most_pieces
        self._start_over()

    def _start_over(self) -> None:
        self.numbers = _Numbers()
        none = Alignment(self.pair, [])
        self.faithful, self.printed, self.linked = none.faithful, none.printed, none.linked
        #: Tokens of A, tokens of B, groups and links of each piece.
        self.counts = none.counts

    def number(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's pieces. Texts that a tokenizer alters have none."""
        if len(self.numbers) > self.most_pieces:
            self._start_over()
        before, number = len(self.numbers), self.numbers.__getitem__
        of_text = [np.array(list(map(number, cut_at_spaces(text))) if text else [], np.int64) for text in texts]
        new = list(islice(self.numbers, before, None))
        # In parts, as the arrays of one part are several times as long as its text.
        added = [Alignment(self.pair, new[at:at + 20_000]) for at in range(0, len(new), 20_000)]
        for name, axis in (("faithful", 0), ("printed", 0), ("linked", 0), ("counts", 1)):
            setattr(self, name, np.concatenate([getattr(self, name), *(getattr(x, name) for x in added)], axis))
        return [own if self.faithful[own].all() else own[:0] for own in of_text]


class _Block:
    """The texts of one block as numbers of pieces, and the links of the pieces that it holds."""

    def __init__(self, known: KnownPieces, texts: list[str | None]) -> None:
        self.texts = known.number(texts)
        self.known = known
        often = np.bincount(np.concatenate([*self.texts, np.zeros(0, np.int64)]), minlength=len(known.numbers))
        self.pieces = np.flatnonzero(often)
        links = known.counts[3]
        self.n_links = links[self.pieces]
        first = (np.cumsum(links) - links)[self.pieces]
        self.linked = known.linked[np.repeat(first - np.cumsum(self.n_links) + self.n_links, self.n_links) + np.arange(self.n_links.sum())]
        self.often = np.repeat(often[self.pieces], self.n_links)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs of ids and their numbers of links in this block."""
        pairs, place = np.unique(self.linked, return_inverse=True)
        return pairs, np.bincount(place, self.often, len(pairs)).astype(np.int64)

    def sums(self, of_link: np.ndarray) -> np.ndarray:
        """The sum over the links of each known piece; 0 for those that the block lacks."""
        found = np.zeros(len(self.known.numbers), np.int64)
        found[self.pieces] = _sums(of_link, self.n_links)
        return found


@lru_cache(maxsize=1)
def _known() -> KnownPieces:
    return KnownPieces(TokenizerPair(SparkFiles.get(BYTE_LEVEL_FILE), SparkFiles.get(PIECE_FILE)))


def align_tokenizers(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text_column: str = "text",
                     block_bytes: int = 2 << 20) -> DataFrame:
    """Encode every text with two tokenizers and align their tokens byte by byte.

    Both encode the text led by one space. Where tokens of both end at the same byte, a group ends. Each pair
    of an A and a B token that share a byte is a link; how often two ids are linked is counted over all texts.

    Returns one row for each row of docs: the id column, n_a, n_b (tokens), n_groups, n_links, n_best (links
    whose pair of ids is the most frequent one of its B id, ties included), count_sum (the sum of all links'
    counts) and groups, the ids of each group's tokens such as "5,6|7;8|9,10". A null or empty text, or one that
    a tokenizer alters, has no tokens: zeros and an empty string. Rows with equal ids stay apart.

    Texts are dealt into blocks of about block_bytes. Blocks report how often they hold each pair, and get the
    totals of just these pairs back, so that no task holds the counts of all pairs.
    """
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        docs.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir, name))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    block = F.pmod(F.xxhash64(id_column, text_column), F.lit(max(1, math.ceil(size / block_bytes))))
    blocks = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), block.alias("block")).repartition("block").groupBy("block")

    def count(table: pa.Table) -> pa.Table:
        pairs, counts = _Block(_known(), table["text"].to_pylist()).pairs()
        return pa.table({"block": pa.repeat(table["block"][0], len(pairs)), "pair": pairs, "n": counts})

    def align(table: pa.Table, totals: pa.Table) -> pa.Table:
        own = _Block(_known(), table["text"].to_pylist())
        totals = totals.sort_by("pair")
        place = np.searchsorted(totals["pair"].to_numpy(), own.linked)  # every pair of the block has a total
        sums = np.array([*own.known.counts, own.sums(totals["best"].to_numpy()[place]), own.sums(totals["total"].to_numpy()[place])])
        of_text = np.array([sums[:, pieces].sum(axis=1) for pieces in own.texts], np.int64).reshape(-1, len(sums))
        return pa.table([table["id"], *map(pa.array, of_text.T), pa.array([";".join(own.known.printed[pieces]) for pieces in own.texts], pa.string())],
                        names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    counted = save_round(blocks.applyInArrow(count, "block long, pair long, n long"))
    totals = counted.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    asked = counted.select("block", "pair").join(judged, "pair")
    id_type = docs.schema[id_column].dataType.simpleString()
    return blocks.cogroup(asked.groupBy("block")).applyInArrow(
        align, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    ).withColumnRenamed("id", id_column)
