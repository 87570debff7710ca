"""Judge documents by rules that vote, weighted by how accurate each rule turns out to be."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\f\r"
SPACES, NO_SPACE = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """Votes for a document if good holds, against it if bad holds, and abstains otherwise."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule("word_length", "word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars < 2 * n_words OR word_chars > 14 * n_words"),
    Rule("symbols", "20 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    Rule("lines", "5 * n_dup_lines <= n_lines", "3 * n_dup_lines > n_lines"),
    Rule("repeats", "10 * n_repeat_words <= n_words", "6 * n_repeat_words > n_words"),
    Rule("letters", "10 * n_letters >= 9 * word_chars", "10 * n_letters < 7 * word_chars"),
    Rule("variety", "5 * n_distinct >= n_words", "10 * n_distinct < n_words"),
)


def measure(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Counts that the rules are written in; a null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_SPACE))
    # Columns used several times are projected first, so that each is computed once.
    words = docs.select(F.col(id_column).alias("id"), text.alias("text"), lines.alias("lines"),
                        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("words"))
    hashed = words.select(
        "id", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("text", r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    last = F.size("hashes") - REPEAT_WINDOW
    windows = hashed.select(
        "*", F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct"),
        F.when(last < 0, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), last), lambda k: F.xxhash64(*(F.get("hashes", k + j) for j in range(REPEAT_WINDOW))))).alias("windows"))
    ordered = windows.drop("hashes").select(
        "*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))).alias("ordered"))
    # Equal windows are neighbours now.
    repeated = F.filter("ordered", lambda w, k: (w["h"] == F.get("ordered", k - 1)["h"]) | (w["h"] == F.get("ordered", k + 1)["h"]))
    starts = ordered.drop("windows").select("*", F.sort_array(F.transform(repeated, lambda w: w["k"])).alias("starts")).drop("ordered")
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda state, k: F.struct((state["words"] + k + REPEAT_WINDOW - F.greatest(state["end"], k)).alias("words"), (k + REPEAT_WINDOW).alias("end")),
        lambda state: state["words"])
    return starts.select("*", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).drop("starts")


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and how often each rule casts each vote on good and on bad ones."""

    good_share: float
    on_good: dict[tuple[str, int], float]
    on_bad: dict[tuple[str, int], float]

    def probability(self) -> Column:
        """The probability that a row with one column of votes for each rule is a good document."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for name, vote in self.on_good:
            weight = math.log(self.on_good[name, vote] / self.on_bad[name, vote])
            odds += F.when(F.col(name) == vote, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate_votes(votes: DataFrame, names: list[str], tolerance: float = 1e-4) -> VoteModel:
    """Estimate how well the rules' votes tell good from bad documents by expectation maximisation.

    Votes are 1 (good), -1 (bad) or 0 (no opinion). Documents with equal votes are alike, so the rounds run over
    at most 3 ** len(names) rows. A round weighs each of them by the probability that it is good, and counts the
    votes of each rule on good and on bad documents anew. It starts from rules that are mostly right.
    """
    patterns = cut_lineage(votes.groupBy(*names).agg(F.count("*").alias("n")))
    kinds = [(name, vote) for name in names for vote in (1, 0, -1)]
    start = {1: (0.8, 0.4), 0: (0.18, 0.2), -1: (0.02, 0.4)}
    model = VoteModel(0.8, {k: start[k[1]][0] for k in kinds}, {k: start[k[1]][1] for k in kinds})
    while True:
        good = F.col("n") * F.col("p")
        sums = [F.sum(F.when(F.col(name) == vote, weight)) for weight in (good, F.col("n") - good) for name, vote in kinds]
        row = patterns.withColumn("p", model.probability()).agg(F.sum(good), F.sum(F.col("n") - good), *sums).first()
        n_good, n_bad, *counts = (value or 0.0 for value in row)
        # One more document with every vote keeps all shares above 0.
        on_good = {k: (c + 1) / (n_good + 3) for k, c in zip(kinds, counts)}
        on_bad = {k: (c + 1) / (n_bad + 3) for k, c in zip(kinds, counts[len(kinds):])}
        after = VoteModel((n_good + 1) / (n_good + n_bad + 2), on_good, on_bad)
        change = max(abs(x - y) for x, y in zip([after.good_share, *on_good.values(), *on_bad.values()],
                                                [model.good_share, *model.on_good.values(), *model.on_bad.values()]))
        model = after
        if change <= tolerance:
            return model


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_probability: float = 0.5) -> DataFrame:
    """Keep the documents that are probably good, given the votes of all rules.

    Documents with under 20 words, or with over 30 % of their words in repeated windows of eight words, fail at
    once. For the others the votes, weighted by how well each rule's votes tell good from bad, give the probability of being good.

    Returns one row for each row of docs: the id column, the measures, base_failed, probability and kept. Null and
    empty texts have no words and fail. Rows with equal ids stay apart, and other columns of docs are ignored.
    """
    names = [f"vote_{rule.name}" for rule in RULES]
    votes = {name: F.when(F.expr(rule.good), 1).when(F.expr(rule.bad), -1).otherwise(0) for name, rule in zip(names, RULES)}
    measured = cut_lineage(measure(docs, id_column, text_column)).withColumns(votes)
    probability = estimate_votes(measured, names).probability()
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return (measured.withColumns({"base_failed": failed, "probability": probability})
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= least_probability)).drop(*names).withColumnRenamed("id", id_column))
