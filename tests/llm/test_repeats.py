"""Repeat removal against a plain search over small invented texts."""

import random
from collections import Counter
from itertools import product

import pytest

from stationseries.llm.repeats import COVERS
from stationseries.llm.substring_dedup import remove_repeated_passages
from stationseries.llm.suffix_dedup import remove_repeated_strings


def _invented_texts() -> list[str | None]:
    """Random texts with shared passages, copies, a text that repeats itself, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 6)))
    fresh = lambda n: [word() for _ in range(n)]
    shared = [fresh(n) for n in (20, 34, 35, 36, 80, 200)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "  not white space "]
    for k in range(40):
        parts = [fresh(rng.randint(0, 60)), rng.choice(shared), fresh(rng.randint(0, 30)), rng.choice(shared)]
        texts.append(rng.choice(" \n\t").join(w for part in parts for w in part))
    texts += [texts[7], texts[7], "la " * 300, "ab" * 900, " ".join(fresh(5000))]
    return texts


def _covered(runs: list[list], length: int) -> list[list[bool]]:
    seen = Counter(tuple(run[i:i + length]) for run in runs for i in range(len(run) - length + 1))
    marks = []
    for run in runs:
        mark = [False] * len(run)
        for i in range(len(run) - length + 1):
            if seen[tuple(run[i:i + length])] > 1:
                mark[i:i + length] = [True] * length
        marks.append(mark)
    return marks


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_every_difference(period):
    assert {(a - b) % period for a, b in product(COVERS[period], repeat=2)} == set(range(period))


def test_repeated_passages_match_plain_search(spark):
    texts = _invented_texts()
    docs = spark.createDataFrame([(k // 2, t, k, "x") for k, t in enumerate(texts)], "doc_id long, text string, block int, kept string")
    words = [(t or "").encode().split() for t in texts]
    expected = sorted((k // 2, len(w), sum(m), b" ".join(x for x, gone in zip(w, m) if not gone).decode())
                      for k, (w, m) in enumerate(zip(words, _covered(words, 35))))
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == expected
    assert sum(row[2] for row in expected) > 500


def test_repeated_strings_match_plain_search(spark):
    texts = _invented_texts()
    docs = spark.createDataFrame([(k // 2, t, k) for k, t in enumerate(texts)], "doc_id long, text string, id int")
    runs = [list((t or "").encode()) for t in texts]
    expected = []
    for k, (run, mark) in enumerate(zip(runs, _covered(runs, 400))):
        spans = sum(now and not before for before, now in zip([False, *mark], mark))
        expected.append((k // 2, len(run), sum(mark), spans, bytes(b for b, gone in zip(run, mark) if not gone)))
    found = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_strings(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(row[2] for row in expected) > 2000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_repeated_strings(docs).count() == 0
