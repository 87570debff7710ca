"""Remove long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationseries.llm.repeats import RepeatFinder
from stationseries.llm.sequences import BYTE_VALUES, text_bytes


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    No suffix array is built, as only the equality of strings matters here, not their order. The search is
    that of remove_repeated_passages, over bytes: a difference cover chooses positions whose hashed
    anchors tell where strings can repeat at all, and only there are the 64-bit hashes of `length` bytes
    compared. So repeats of any length cost the same. Results are exact but for collisions of these
    hashes. Matches never cross texts.

    Returns one row for each row of docs: the id column, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (the remaining UTF-8 bytes, which may cut a character). A null or empty text has no
    bytes. Rows with equal ids stay apart, and other columns of docs are ignored.
    """
    if length < 133:
        raise ValueError("length must be at least 133 bytes")
    finder = RepeatFinder(symbols=_bytes, length=length, period=133)
    return finder.apply(docs, id_column, text_column, _kept_bytes,
                        "n_bytes long, n_removed long, n_spans long, kept binary")


def _bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return BYTE_VALUES[data], offsets


def _kept_bytes(table: pa.Table, covered: np.ndarray, offsets: np.ndarray) -> pa.Table:
    data, _ = text_bytes(table["text"])
    kept, removed, spans = [], [], []
    for a, b in zip(offsets, offsets[1:]):
        gone = covered[a:b]
        kept.append(data[a:b][~gone].tobytes())
        removed.append(int(gone.sum()))
        spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
    return pa.table([table["id"], pa.array(np.diff(offsets), pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
