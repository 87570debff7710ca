"""Turn a column of texts into flat arrays of hashed symbols (bytes or words) and hash runs of them.

Texts of one Arrow array lie back to back in memory, so a whole batch is cut into words and hashed
with a few array operations. A run's hash is a polynomial in an odd base modulo 2**64, taken from
prefix sums, so a run of any length costs the same. Two different runs share a hash with a chance
of about 2**-64, unless they were built to collide, which takes over 2,000 symbols.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b"\t\n\x0b\x0c\r "


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their high bits are as random as their low ones."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IDENTITY = np.arange(256, dtype=np.uint8)
#: Maps the bytes of A-Z to a-z and every other byte to itself.
LOWER_ASCII = np.where((IDENTITY >= 65) & (IDENTITY <= 90), IDENTITY + 32, IDENTITY).astype(np.uint8)
#: True for the bytes that belong to words separated by white space.
NOT_WHITE_SPACE = ~np.isin(IDENTITY, np.frombuffer(WHITE_SPACE, np.uint8))

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; kept between calls and grown when needed."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), np.uint64(base))
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


class Runs:
    """Hashes of any run of consecutive symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers_of(BASE, len(symbols)), out=self.sums[1:])
        self.inverse = _powers_of(pow(BASE, -1, 2**64), len(symbols) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets at which each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the offsets of each text's words among them.

    in_word holds for each byte value whether it belongs to a word. No word crosses texts.
    """
    inside = in_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_WHITE_SPACE,
                spelling: np.ndarray = IDENTITY) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word of each text, and the offsets of each text's words.

    spelling maps each byte value to the one it counts as, such as LOWER_ASCII.
    """
    starts, ends, word_offsets = word_bounds(data, offsets, in_word)
    return Runs(BYTE_VALUES[spelling][data]).hashes(starts, ends), word_offsets


def batches_by_size(batches, column: str, most_bytes: int):
    """Cut Arrow batches so that the texts of each part hold most_bytes at most, or are one text."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send fewer rows to Python workers at once than by default, since texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
