"""Tokenizer alignment, token files and the audit of filters, against plain versions on small invented rows."""

import os
import random
import tempfile
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stationseries.llm.bpe_codec import byte_characters
from stationseries.llm.entropy_code import LANES, EntropyCode, scale_frequencies
from stationseries.llm.filter_audit import audit_filters
from stationseries.llm.token_files import BLOCK_IDS, read_token_files, write_token_files
from stationseries.llm.tokenizer_alignment import align_tokenizers
from stationseries.session import shared_dir

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
TOKENIZER_PATH = os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, id long, block int"


def odd_texts():
    """Made up: white space in odd places, special tokens as text, marks that a tokenizer alters, long runs."""
    rng = random.Random(5)
    fixed = [None, "", " ", "  two  spaces ", "a\nb \n c\t", "it's <|endoftext|> # <s>", "one ▁ mark", "漢字 é😀 naïve", "　wide space x",
             "x" * 3000, "same text here", "same text here", "nul \x00 byte", "a\x1c b"]
    return fixed + ["".join(rng.choice("ab é \n1漢,'s ") for _ in range(rng.randrange(200))) for _ in range(60)]


def tokenizer():
    found = Tokenizer.from_file(TOKENIZER_PATH)
    found.encode_special_tokens = True
    return found


def frame(spark, texts):
    return spark.createDataFrame([(i * 3, text, None, 7, 1) for i, text in enumerate(texts)], SCHEMA)


def aligned_plainly(texts):
    a, b = tokenizer(), sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZER_DIR, "piece_bpe_32k.model"))
    byte_of = {c: n for n, c in byte_characters().items()}
    found, counts = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not (b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()):
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        links = [(x, y) for x, ax, az in zip(a_ids, [0, *a_ends], a_ends) for y, bx, bz in zip(b_ids, [0, *b_ends], b_ends) if ax < bz and bx < az]
        counts.update(links)
        groups, last = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if last < e <= end) for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))))
            last = end
        found.append((a_ids, b_ids, groups, links))
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return [(len(a_ids), len(b_ids), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
            for a_ids, b_ids, groups, links in found]


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_alignment_equals_a_plain_version(spark, block_bytes):
    texts = odd_texts()
    rows = align_tokenizers(frame(spark, texts), TOKENIZER_DIR, block_bytes=block_bytes).collect()
    expected = {i * 3: row for i, row in enumerate(aligned_plainly(texts))}
    assert {row["doc_id"]: tuple(row[1:]) for row in rows} == expected and len(rows) == len(texts)
    assert expected[6 * 3][0] == 0 < expected[7 * 3][0]


def test_alignment_of_no_texts(spark):
    assert align_tokenizers(frame(spark, []), TOKENIZER_DIR).count() == 0
    assert [tuple(r) for r in align_tokenizers(frame(spark, [None]), TOKENIZER_DIR).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]


def test_entropy_code_gives_back_all_ids():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(LANES * 3, int), rng.integers(0, 50_000, LANES * 40), np.minimum(rng.zipf(1.3, LANES * 400), 9_999)):
        frequencies = scale_frequencies(np.bincount(ids, minlength=60_000))
        assert frequencies.sum() == 1 << 20 and frequencies[ids].min() > 0
        code, blocks = EntropyCode(frequencies), ids.reshape(2 if len(ids) % (2 * LANES) == 0 else 1, -1)
        assert (code.decode(code.encode(blocks), blocks.shape[1]) == blocks).all()
    assert scale_frequencies(np.zeros(3, int)).sum() == 0


@pytest.mark.parametrize("file_ids", [300, 1 << 20])
def test_token_files_give_back_all_ids_in_order(spark, file_ids):
    long = " ".join(map(str, range(BLOCK_IDS)))  # spans several blocks
    texts = [*odd_texts(), long, "end"]
    folder = tempfile.mkdtemp(prefix="tokens-", dir=shared_dir(spark).removeprefix("file:"))
    write_token_files(frame(spark, texts).repartition(5), TOKENIZER_PATH, f"{folder}/new", end_id=2, file_ids=file_ids)
    rows = sorted(read_token_files(spark, f"{folder}/new", most_ids=1000).collect())
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2] if i < 30 or i > 70 else np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i * 3, start, len(ids))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="tokens-", dir=shared_dir(spark).removeprefix("file:"))
    write_token_files(frame(spark, []), TOKENIZER_PATH, f"{folder}/new", end_id=2)
    assert read_token_files(spark, f"{folder}/new").count() == 0


def audited_plainly(rows, labels):
    """rows: (id, text, source). Applies the filters one after another, in each order."""
    def fails(letter, doc, text):
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                "D": any(c in "#$%&*|" for c in text), "E": any((other or "") == text and i < doc for i, other, _ in rows)}[letter]

    failed = {(doc, letter): fails(letter, doc, text or "") for doc, text, _ in rows for letter in "ABCDE"}
    found = {}
    for part in {source or "" for *_, source in rows}:
        own = [doc for doc, _, source in rows if (source or "") == part]
        removed_by = Counter()
        for order in permutations("ABCDE"):
            kept = own
            for step, letter in enumerate(order, 1):
                gone = [doc for doc in kept if failed[doc, letter]]
                failing = [doc for doc in own if failed[doc, letter]]
                kept = [doc for doc in kept if not failed[doc, letter]]
                removed_by[letter] += len(gone)
                found[part, "".join(order), step] = [
                    len(kept), len(gone), len(failing) - len(gone), sum(sum(failed[doc, x] for x in "ABCDE") == 1 for doc in failing),
                    sum(labels.get(doc, (0, 0))[0] == 1 for doc in gone), sum(labels.get(doc, (0, 0))[1] == 1 for doc in gone), letter]
        for key, row in found.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return found


@pytest.mark.parametrize("range_rows", [7, 100_000])
def test_audit_equals_filtering_in_every_order(spark, range_rows):
    rng = random.Random(8)
    texts = [None, "", *[" ".join(rng.choice(["Up", "low", "mid", "é#" if rng.random() < 0.1 else "z", str(rng.randrange(99))])
                                  for _ in range(rng.choice([3, 49, 50, 51, 80]))) for _ in range(60)]]
    rows = [(i * 5 % 317, rng.choice(texts), rng.choice([None, "", "web", "news"])) for i in range(150)]
    labels = {doc: (rng.choice([0, 1, None]), rng.choice([0, 1])) for doc, *_ in rows[::2]} | {9999: (1, 1)}
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, source string, id long, part string")
    found = audit_filters(docs, spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"), range_rows=range_rows).collect()
    expected = audited_plainly(rows, labels)
    assert len(found) == len(expected) and {tuple(row[:3]): list(row[3:]) for row in found} == expected


def test_audit_of_no_documents(spark):
    assert audit_filters(frame(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
