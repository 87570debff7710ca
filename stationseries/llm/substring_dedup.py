"""Remove passages of many words that occur more than once in a corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationseries.llm.repeats import RepeatFinder
from stationseries.llm.sequences import text_bytes, word_hashes


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 35) -> DataFrame:
    """Remove every word covered by `window` consecutive words that also start anywhere else.

    Words are separated by white space. Windows at the positions of a difference cover are hashed;
    any two equal windows share such an anchor, which is then extended to the whole windows
    around it. All copies of a passage go, the first included; windows are judged on the input.

    Returns one row for each row of docs: the id column, n_words, n_removed and kept (the other words
    joined by one space). A null or empty text has no words and keeps an empty text. Rows with equal
    ids stay apart, and other columns of docs are ignored.
    """
    if window < 21:
        raise ValueError("window must be at least 21 words")
    finder = RepeatFinder(symbols=_words, length=window, period=21)
    return finder.apply(docs, id_column, text_column, _kept_words,
                        "n_words long, n_removed long, kept string")


def _words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(texts))


def _kept_words(table: pa.Table, covered: np.ndarray, offsets: np.ndarray) -> pa.Table:
    kept = []
    for text, a, b in zip(table["text"], offsets, offsets[1:]):
        # bytes.split() cuts at the same six white space characters.
        words = (text.as_py() or "").encode().split()
        if covered[a:b].any():
            words = compress(words, ~covered[a:b])
        kept.append(b" ".join(words))
    removed = np.add.reduceat(np.append(covered, False).astype(np.int64), offsets[:-1]) * (np.diff(offsets) > 0)
    return pa.table([table["id"], pa.array(np.diff(offsets), pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "n_removed", "kept"])
