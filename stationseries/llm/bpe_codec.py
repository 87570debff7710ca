"""Encode texts with a byte-level BPE vocabulary of ranked tokens, and decode the ids again."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The pieces kept with their ids; beyond it a worker starts over.
CACHED_PIECES = 200_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the tokenizers library's vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class Codec:
    """One vocabulary, given as lines of a base64 token and its rank, which is its id."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        characters = byte_characters()
        spelled = {token: "".join(characters[b] for b in token) for token in tokens}
        # A token may be merged from any two tokens that spell it; lower ranks merge first.
        merges = [(spelled[token[:k]], spelled[token[k:]]) for token in sorted(tokens, key=tokens.get)
                  for k in sorted(range(1, len(token)), key=lambda k, t=token: (tokens.get(t[:k], 0), tokens.get(t[k:], 0)))
                  if token[:k] in tokens and token[k:] in tokens]
        model = models.BPE(vocab={spelled[t]: rank for t, rank in tokens.items()}, merges=merges)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces, self.texts = Tokenizer(model), Tokenizer(model)  # they share the vocabulary
        self.pieces.pre_tokenizer = as_bytes
        self.texts.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), as_bytes])
        white_space = SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.split = regex.compile(white_space).findall
        self.unassigned = regex.compile(r"\p{Cn}").search
        self.bytes_of = [b""] * (max(tokens.values(), default=-1) + 1)
        for token, rank in tokens.items():
            self.bytes_of[rank] = token
        self.lengths = np.array([len(t) for t in self.bytes_of], np.int64)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        The pattern's matches are encoded separately, so each distinct one is encoded once.
        """
        found = []
        for text in texts:
            if self.unassigned(text):
                # Characters newer than the regex module's tables: let the tokenizer split the text.
                found.append(_packed(self.texts.encode(text, add_special_tokens=False).ids))
                continue
            pieces = self.split(text)
            if new := [piece for piece in set(pieces) if piece not in self.known]:
                if len(self.known) + len(new) > CACHED_PIECES:
                    self.known.clear()
                    new = list(set(pieces))
                encoded = self.pieces.encode_batch_fast(new, add_special_tokens=False)
                self.known.update((piece, _packed(e.ids)) for piece, e in zip(new, encoded))
            found.append(b"".join(map(self.known.__getitem__, pieces)))
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; a character may be split over several ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def character_ends(self, ids: np.ndarray, text: bytes) -> np.ndarray:
        """For each id the number of characters that are complete where its bytes end."""
        starts = np.zeros(len(text) + 1, np.int32)
        np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, out=starts[1:])
        ends = np.cumsum(self.lengths[ids])
        complete = np.append((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, True)
        return starts[ends] - ~complete[ends]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _codec(file_name: str) -> Codec:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    with open(SparkFiles.get(file_name), "rb") as file:
        return Codec(file.read())


def encode_and_decode(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text by the ranks in tokenizer_dir, without special tokens, and decode the ids.

    The rank file is sent to the executors. Returns one row for each row of docs: the id column,
    ids (little-endian unsigned 32-bit integers), ends (for each id, how many characters of the text
    are complete after it, packed alike) and decoded (the bytes that the ids spell). A null text
    counts as empty and has no ids. Other columns of docs are ignored.
    """
    docs.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir, RANKS_FILE))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(RANKS_FILE)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                packed = codec.encode([text or "" for text in part["text"].to_pylist()])
                ids = [np.frombuffer(x, "<u4") for x in packed]
                decoded = [codec.decode(x) for x in ids]
                ends = [codec.character_ends(x, text).astype("<u4").tobytes() for x, text in zip(ids, decoded)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *(pa.array(x, pa.binary()) for x in (packed, ends, decoded))],
                    names=["id", "ids", "ends", "decoded"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
            .mapInArrow(convert, f"id {id_type}, ids binary, ends binary, decoded binary")
            .withColumnRenamed("id", id_column))
