"""Turn raw documents into token ids: filter by language, drop copies and benchmark text, mask, encode.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return the columns of docs.
Documents are told apart by doc_id and text, so rows with equal ids are judged one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.llm.bpe_codec import encode_and_decode
from stationseries.llm.decontamination import find_benchmark_passages
from stationseries.llm.language_id import UNKNOWN, identify_language, learn_languages
from stationseries.llm.near_duplicates import group_near_duplicates
from stationseries.llm.personal_data import find_personal_data
from stationseries.llm.sequences import bound_batches
from stationseries.session import save_round

LEAST_LANGUAGE_SCORE = 0.5


def _with_row(docs: DataFrame, *left_out: str) -> DataFrame:
    """Add a column `row` that holds the whole row, to be carried through an operator as its id."""
    bound_batches(docs.sparkSession)
    return docs.select(F.struct(*(docs[c] for c in docs.columns if c not in left_out)).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that no language fits better than all others together."""
    if docs.where("lang IS NOT NULL AND text IS NOT NULL").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))  # nothing to learn from
    model = learn_languages(docs, os.environ["TOKENIZER_DIR"])
    found = identify_language(_with_row(docs), model, id_column="row")
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    marked = docs.withColumn("_own", F.struct("doc_id", F.md5("text").alias("key")))
    groups = group_near_duplicates(marked, id_column="_own")
    kept = groups.where(F.col("_own") == F.col("component_id")).select("_own").distinct()
    return marked.dropDuplicates(["_own"]).join(kept, "_own").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_benchmark_passages(_with_row(docs), benchmark, id_column="row").where("n_hit = 0").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the names of their kinds."""
    found = find_personal_data(_with_row(docs, "text", "n_chars"), id_column="row").select("row.*", F.col("masked").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, little-endian in 32 bits each, and whether they decode to its text."""
    found = encode_and_decode(_with_row(docs.withColumn("digest", F.md5(F.coalesce("text", F.lit("")))), *(c for c in docs.columns if c != "doc_id")), os.environ["TOKENIZER_DIR"], id_column="row")
    return found.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                        (F.md5("decoded") == F.col("row.digest")).alias("round_trip"))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents.

    Each result is stored before the next stage reads it, so that no stage repeats the work of earlier ones.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = save_round(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
