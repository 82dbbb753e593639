"""Quality rules as weak supervision: rules vote, EM weighs the votes, a posterior decides.

Each rule looks at a few statistics of a text and votes that it is good (1),
bad (-1), or abstains (0). No rule decides alone. Expectation-maximisation over
the vote patterns of the whole corpus estimates how often each rule votes each
way on good and on bad texts; a text's posterior probability of being good
follows from its votes.

Everything that touches documents is a DataFrame expression. Only the counts of
distinct vote patterns reach Spark's driver: at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import saved

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_distinct_words", "n_marks", "n_letters"]


@dataclass(frozen=True)
class Rule:
    """A measure of a text with the ranges in which the rule votes.

    ``bad`` and ``good`` are SQL conditions over the statistics; when neither
    holds, or both are NULL, the rule abstains. ``bad`` is asked first.
    """

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("letters", "n_letters < 0.9 * word_chars", "n_letters > 0.92 * word_chars"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"),
    Rule("marks", "n_marks > 0.3 * n_words", "n_marks < 0.05 * n_words"),
    Rule("repetition", "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.2 * n_words"),
    Rule("variety", "n_words >= 50 and n_distinct_words < 0.1 * n_words",
         "n_words >= 50 and n_distinct_words > 0.2 * n_words"),
    Rule("lines", "n_lines >= 5 and n_dup_lines > 0.6 * n_lines",
         "n_lines >= 5 and n_dup_lines < 0.2 * n_lines"),
    Rule("word_length", "word_chars < 3 * n_words or word_chars > 12 * n_words",
         "word_chars between 4 * n_words and 9 * n_words"),
)


def _count(text: str, characters: str) -> Column:
    """How many characters of ``text`` are in the regex class ``characters`` (ASCII)."""
    return F.octet_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _joined(hashes: str, step: int) -> Column:
    """Hashes of runs twice as long: each joined with the one ``step`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of STATISTICS; columns of these names are replaced.

    Words are runs of characters other than the six ASCII blanks. A NULL text
    counts as an empty one, with zero everywhere. ``n_repeat_words`` counts the
    words inside 8-word windows that occur twice or more in the same text, the
    first occurrence included; ``n_dup_lines`` the lines with a word that equal
    an earlier line; ``n_letters`` letters and digits of any script.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in STATISTICS]
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    # One pass over the text leaves the few characters that are counted.
    first = docs.select(
        *kept, words.alias("_words"), lines.alias("_lines"),
        F.regexp_replace(body, r"[^A-Z#*$%&|<>!?]+", "").alias("_signs"),
        F.length(F.regexp_replace(body, r"[^\p{L}\p{N}]+", "")).cast("long").alias("n_letters"))
    second = first.select(
        *kept, "n_letters", _count("_signs", "#*$%&|<>").alias("n_symbols"),
        _count("_signs", "A-Z").alias("n_capitals"), _count("_signs", "!?").alias("n_marks"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_1"))
    third = (second.withColumn("n_distinct_words", F.size(F.array_distinct("_1")).cast("long"))
             .withColumn("_2", _joined("_1", 1)).withColumn("_4", _joined("_2", 2))
             .withColumn("_8", _joined("_4", 4)))
    third = third.select(
        *kept, *[c for c in STATISTICS if c != "n_repeat_words"],
        F.slice("_8", 1, F.greatest(F.size("_8") - (WINDOW - 1), F.lit(0))).alias("_windows"))
    # Most texts repeat no window; only the others pay for the sort.
    fourth = third.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def same(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("_sorted", j)["h"] == x["h"], F.lit(False))

    fifth = fourth.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, j: same(x, j - 1) | same(x, j + 1)),
        lambda x: x["i"])))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, s: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), s - a["last"])).cast("long").alias("n"),
            s.alias("last")),
        lambda a: a["n"])
    return fifth.select(*kept, *[
        F.coalesce(covered, F.lit(0)).cast("long").alias(c) if c == "n_repeat_words" else F.col(c)
        for c in STATISTICS])


def votes(rules: Sequence[Rule] = RULES) -> Column:
    """The rules' votes on a measured text, in order, as an array of -1, 0 and 1."""
    return F.array(*[
        F.when(F.expr(r.bad), F.lit(-1)).when(F.expr(r.good), F.lit(1)).otherwise(F.lit(0))
        for r in rules])


def fit_votes(patterns: Mapping[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a text is good for each pattern of votes, by EM over their counts.

    Texts are good or bad, and on each side every rule has its own rate of
    votes for and against. The fit starts by taking texts with two objections or
    more for bad, then alternates between rates and posteriors. A rule earns
    its weight by agreeing with others: one that objects at random does so on
    both sides alike, and its lone objection decides nothing. Abstentions count
    for nothing.
    """
    if not patterns:
        return {}
    n_rules = len(next(iter(patterns)))
    good = {p: 0.1 if p.count(-1) > 1 else 0.9 for p in patterns}
    for _ in range(rounds):
        mass = [1.0, 1.0]
        cast = [[{-1: 1.0, 1: 1.0} for _ in range(n_rules)] for _ in mass]
        for p, n in patterns.items():
            for side, share in enumerate((good[p], 1 - good[p])):
                mass[side] += share * n
                for i, v in enumerate(p):
                    if v:
                        cast[side][i][v] += share * n
        for p in patterns:
            logs = [math.log(mass[side]) + sum(
                math.log(rates[i][v] / (rates[i][1] + rates[i][-1])) for i, v in enumerate(p) if v)
                for side, rates in enumerate(cast)]
            odds = [math.exp(x - max(logs)) for x in logs]
            good[p] = odds[0] / sum(odds)
    return good


def judged(stats: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """Measured texts with ``votes``, ``quality`` (posterior) and ``kept``.

    ``base_failed`` marks texts of under 20 words, or with over 30% of their
    words in repeated windows; they are never kept. ``stats`` is read twice, so
    pass a saved table.
    """
    voted = stats.drop("votes", "quality", "base_failed", "kept").withColumn("votes", votes(rules))
    patterns = {tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()}
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    posterior = voted.sparkSession.createDataFrame(
        [(list(p), q) for p, q in fit_votes(patterns).items()], "votes array<int>, quality double")
    return (voted.join(F.broadcast(posterior), "votes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns they came with."""
    kept = judged(saved(measured(docs.select(F.struct("*").alias("doc"), F.col("text"))),
                        "quality")).filter("kept")
    return kept.select("doc.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics, votes and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stats = saved(measured(docs.select("doc_id", "text")).drop("text"), "quality")
    return judged(stats).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality", "votes")
