"""The operators with production settings over whole tables; long results are reduced to digests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.llm.bpe_codec import encode_and_decode
from stationseries.llm.decontamination import find_benchmark_passages
from stationseries.llm.filter_audit import audit_filters
from stationseries.llm.html_text import extract_main_text
from stationseries.llm.language_id import identify_language, learn_languages
from stationseries.llm.near_duplicates import group_near_duplicates
from stationseries.llm.personal_data import CERTAIN_KINDS, find_personal_data
from stationseries.llm.quality_rules import judge_quality
from stationseries.llm.sequences import bound_batches
from stationseries.llm.sharding import shard_by_size
from stationseries.llm.substring_dedup import remove_repeated_passages
from stationseries.llm.suffix_dedup import remove_repeated_strings
from stationseries.llm.token_files import read_token_files, write_token_files
from stationseries.llm.tokenizer_alignment import align_tokenizers
from stationseries.session import shared_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document because 35 words in a row occur elsewhere."""
    found = remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def strings_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from each document because 400 bytes in a row occur elsewhere."""
    found = remove_repeated_strings(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts and positions."""
    found = find_personal_data(_table(spark, sf_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN_KINDS),
        F.sha2(listed(of_kind(*CERTAIN_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_sharded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size."""
    placed = shard_by_size(_table(spark, sf_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_encoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, and what they decode to."""
    found = encode_and_decode(_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat ten words in a row of a benchmark item."""
    found = find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates_grouped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles; the least id of each is kept."""
    found = group_near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def pages_extracted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = extract_main_text(_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_judged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it is probably good."""
    return judge_quality(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def languages_identified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three of four folds of the labelled ones."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out), os.environ["TOKENIZER_DIR"])
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizers_aligned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document."""
    found = align_tokenizers(_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def filters_audited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of applying them."""
    return audit_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def token_files_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's token ids are in the compressed files written for the corpus, and their checksum."""
    folder = f"{shared_dir(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
