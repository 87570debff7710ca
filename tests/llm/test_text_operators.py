"""Operators on single texts and their groups, on small invented rows."""

import base64
import os
import random
import re
import tempfile
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from stationseries.llm.bpe_codec import RANKS_FILE, SPLIT_PATTERN, Codec, encode_and_decode
from stationseries.llm.decontamination import find_benchmark_passages
from stationseries.llm.html_text import main_text
from stationseries.llm.language_id import Pieces, identify_language, learn_languages, long_word_log_probability, vocabulary_pieces, word_log_probabilities
from stationseries.llm.near_duplicates import group_near_duplicates
from stationseries.llm.personal_data import find_personal_data, find_spans
from stationseries.llm.quality_rules import judge_quality
from stationseries.llm.sequences import BYTE_VALUES, Runs
from stationseries.llm.sharding import shard_by_size
from stationseries.session import shared_dir

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_another_library():
    with open(os.path.join(TOKENIZER_DIR, RANKS_FILE), "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines())}
    other, codec, rng = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), Codec(content), random.Random(3)
    texts = ["", " ", "it's  漢字 😀\n\n x", "a" * 500] + ["".join(chr(rng.choice([rng.randrange(32, 0xD7FF), rng.randrange(0xE000, 0x20000), 32, 97]))
                                                              for _ in range(30)) for _ in range(500)]
    for text, packed in zip(texts, codec.encode(texts)):
        ids = np.frombuffer(packed, "<u4")
        assert ids.tolist() == other.encode_ordinary(text) and codec.decode(ids).decode() == text
        assert not len(ids) or codec.character_ends(ids, text.encode())[-1] == len(text)


def test_personal_data_follows_the_patterns():
    # All invented: numbers and addresses that belong to nobody.
    text = "a@b a@b.cd+x@y.org 1.2.3.4.5.6.7.8.9 300.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999 DE89 3704 0044 0532 0130 00 ssn 123-45-6789 or 123-45-6780"
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found = find_spans(text)
    assert [s[1:3] for s in found if s[0] == "email"] == email
    assert [text[a:b] for k, a, b, _ in found if k == "ip"] == ["1.2.3.4", "5.6.7.8"]
    assert [k for k, *_ in found].count("iban") == 1 and "ssn" in [k for k, *_ in found]


def test_main_text_leaves_out_what_is_around_the_article():
    article = "<article><h1>Title</h1><p>" + "Some long text. " * 20 + "<p>Short &amp; sweet.<br>Next</p></article>"
    page = f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>Accept</div>{article}<div id=comments><p>Nice!</p></div><footer>Foot"
    assert main_text(page) == "Title\n" + ("Some long text. " * 20).strip() + "\nShort & sweet. Next"
    assert main_text("") == "" and main_text("<p>") == "" and main_text("plain") == "plain"


def test_main_text_keeps_every_part_of_the_article():
    long, short = ("Some long text. " * 60).strip(), "A short last part."
    title = f"<h1>Title</h1><div class='entry-content'><p>{long}</p><p>{long}</p></div>"
    assert main_text(f"<body><article>{title}</article><div><p>{short}</p></div>") == f"Title\n{long}\n{long}"
    parts = f"<div><p>{long}</p><p>{long}</p></div><div><p>{short}</p></div>"
    for page in (f"<article>{parts}</article>", f"<div>{parts}</div>", parts):
        assert main_text(f"<body>{page}") == f"{long}\n{long}\n{short}"


def test_main_text_looks_into_layout_elements_around_the_article():
    long = ("Some long text. " * 20).strip()
    sidebar = "<div class='sidebar'><p>Elsewhere on this site.</p></div>"
    comments = f"<div id='comments'><article class='comment'><p>{long[:100]}</p></article></div>"
    for text in (f"<article><p>{long}</p></article>", f"<main><p>{long}</p></main>", f"<div><p>{long}</p><p>{long}</p></div>"):
        for wrapper in ("<div class='content-sidebar-wrap'>", "<div id='page' class='has-sidebar'><div class='no-banner'>"):
            found = main_text(f"<body>{wrapper}{text}{sidebar}{comments}</div>")
            assert found == "\n".join([long] * text.count(long))
    assert main_text("<body><div class='has-sidebar'><article><p>Brief.</p></article></div>") == "Brief."
    assert main_text(f"<body><div class='ad'>{long}</div><article><p>Brief.</p></article>") == "Brief."


def test_main_text_keeps_links_of_the_article_but_no_menus():
    article = "<article><p>Some text that is long enough.</p><p><a>Read the full report</a></p><ul><li><a>One</a><li><a>Two</a></ul></article>"
    expected = "Some text that is long enough.\nRead the full report\nOne\nTwo"
    assert main_text(f"<body><ul><li><a>Home</a></ul>{article}<ul><li><a>Next</a></ul>") == expected
    assert main_text("<div><ul><li><a>Home</a></ul><p>Some text that is long enough.</p></div>") == "Some text that is long enough."


@pytest.mark.parametrize("tag", ["<div>", "<span>", "<div class='ad'>", "<ul><li>"])
def test_pages_with_many_unclosed_elements_take_little_time(tag):
    before = time.process_time()
    main_text("<p>text" + tag.join(f"some words {k}" for k in range(8000)))
    assert time.process_time() - before < 3


def test_pipeline_stores_what_each_stage_hands_on(spark, monkeypatch):
    folder, read = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    spark.range(3).write.parquet(f"{folder}/documents.parquet")

    def stage(spark, docs, sf_dir):
        read.append(docs.inputFiles()[0])
        return docs.withColumn("id", F.col("id") + 1)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("a", stage), ("b", stage), ("c", stage)])
    assert sorted(r.id for r in corpus_pipeline.run(spark, folder).collect()) == [3, 4, 5]
    assert folder in read[0] and all(shared_dir(spark) in path for path in read[1:]) and len({os.path.dirname(path) for path in read}) == 3


@pytest.fixture(scope="module")
def docs(spark):
    """Two invented languages, copies, null and empty texts, repeated rows and columns with clashing names."""
    rng = random.Random(1)
    rows = []
    for k in range(60):
        syllables = ("ka", "no", "ri", "to", "mi") if k % 2 else ("sch", "ung", "ber", "eit", "gen")
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(30, 90))]
        rows.append((k, " ".join(words), "a" if k % 2 else "b"))
    rows += [(100, rows[3][1].upper(), None), (101, rows[3][1] + " tail", None), (102, None, None), (103, "", "a"), (104, "12 !", "b"), (5, rows[5][1], "a"), (None, "x", None)]
    return spark.createDataFrame([(*r, 1, "y") for r in rows], "doc_id long, text string, lang string, id int, items string")


def test_near_copies_are_grouped(docs):
    found = {(r.doc_id, r.component_id) for r in group_near_duplicates(docs, shingle_words=4).collect()}
    assert {(3, 3), (100, 3), (101, 3), (102, 102), (103, 103), (5, 5), (None, None)} <= found and len(found) == docs.count() - 1


def test_languages_are_told_apart(docs):
    model = learn_languages(docs.where("doc_id < 40"), TOKENIZER_DIR)
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()}
    assert all(found[k] == ("a" if k % 2 else "b") for k in range(60)) and {found[k] for k in (102, 103, 104)} == {"und"}


def test_without_labelled_rows_no_language_is_known(docs):
    model = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")), TOKENIZER_DIR)
    assert {(r.lang_pred, r.score) for r in identify_language(docs, model).collect()} == {("und", 0.0)}
    assert identify_language(docs.limit(0), model).count() == 0


def test_long_words_are_scored_like_short_ones():
    pieces, rng = vocabulary_pieces(TOKENIZER_DIR), np.random.default_rng(1)
    models = rng.random((3, len(pieces))) ** 6
    models = np.hstack([models / models.sum(axis=1, keepdims=True), np.zeros((3, 1))])
    for length in (1, 256, 257, 3000):
        data = np.frombuffer(("x " + "".join(rng.choice(list("abteh漢é"), length))).encode(), np.uint8)
        whole = word_log_probabilities(data, np.array([2]), np.array([len(data)]), Pieces(pieces), models)[0]
        assert long_word_log_probability(Runs(BYTE_VALUES[data]), 2, len(data), Pieces(pieces), models) == pytest.approx(whole)


def test_rare_languages_are_learned_from_all_their_rows(spark):
    rows = [(f"common words {k}", "a") for k in range(2000)] + [("seltene Texte", "b"), ("noch einer", "b")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), TOKENIZER_DIR, most_rows=20)
    assert model.languages == ["a", "b"]


def test_benchmark_items_are_found(spark, docs):
    text = docs.where("doc_id = 7").first().text.split()
    items = spark.createDataFrame([(1, " ".join(text[5:16]).upper()), (1, None), (2, "nowhere at all"), (3, text[0] + " " + text[1]), (4, "")], "item_id int, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in find_benchmark_passages(docs, items).collect()}
    assert found[7] == (13, ["1", "3"]) and found[102] == (0, [])


def test_shards_are_even_and_gapless(docs):
    rows = shard_by_size(docs, shards=4).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == docs.count() and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(4))


def test_quality_keeps_clean_texts_and_drops_repeats(spark, docs):
    bad = spark.createDataFrame([(900, "spam egg " * 50, None, 1, "y")], docs.schema)
    found = {r.doc_id: r for r in judge_quality(docs.union(bad)).collect()}
    assert sum(found[k].kept for k in range(60)) >= 57 and not any(found[k].kept for k in (102, 103, 104, 900))
    assert found[900].n_repeat_words == 100


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for frame in (encode_and_decode(none, TOKENIZER_DIR), find_personal_data(none), shard_by_size(none), judge_quality(none), group_near_duplicates(none),
                  find_benchmark_passages(none, none.select(F.col("id").alias("item_id"), "text"))):
        assert frame.count() == 0
