"""Quality rules as a short-circuit cascade.

Every rule is a condition that rejects a document. The rules' cost and share
of rejections are measured on a sample; the cascade then tries the rule that
rejects most per second first, and a document that one rule rejects is not
looked at by the rules after it. The order changes the run time and which
rule is named for a rejected document, never the set of documents kept.

Everything is built from Spark's own column functions.

Defined results: a null text has no words and is rejected as too short;
repeated rows are judged separately and alike; other columns pass through.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import let, read_table, stored

SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named condition; a document for which it is true is rejected."""

    name: str
    rejects: Column


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    text = F.coalesce(text, F.lit(""))
    kept = F.translate(text, characters, "")
    return (F.char_length(text) - F.char_length(kept)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the same text."""
    lines = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.char_length(F.translate(line, SPACE, "")) > 0,
    )
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words covered by a three-word window that occurs again in the text.

    Windows are compared by a 64-bit hash. Only texts in which some window
    repeats are sorted to find where.
    """

    def positions(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )
        return let(
            ordered,
            lambda s: F.array_compact(
                F.transform(
                    s,
                    lambda e, k: F.when(
                        ((k > 0) & (F.get(s, k - 1)["h"] == e["h"]))
                        | (F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))),
                        e["i"],
                    ),
                )
            ),
        )

    def covered(at: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return (
        F.when(F.size(words) < 3, 0)
        .otherwise(
            let(
                windows,
                lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(positions(h))),
            )
        )
        .cast("long")
    )


def word_measures(text: Column) -> Column:
    """Number of words, code points in words, and repeated words of a text."""
    return let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def standard_rules(text: Column, measures: Column | None = None) -> list[Rule]:
    """The rules of this library.

    ``measures`` names a column that already holds ``word_measures``; without
    it the rules compute what they need from the text, each for itself.
    """
    text = F.coalesce(text, F.lit(""))
    n_words = measures["n_words"] if measures is not None else F.size(words_of(text))
    repeats = (
        100 * measures["n_repeat_words"] > 50 * measures["n_words"]
        if measures is not None
        else let(words_of(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w))
    )
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    capitals = F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return [
        Rule("too_few_words", n_words < 50),
        Rule("repeated_words", repeats),
        Rule("symbols", count_of(text, SYMBOLS) * 2 > n_words),
        Rule("table_cells", F.size(F.split(text, r" \| ")) * 4 > n_words),
        Rule("capitals", capitals * 2 > letters),
        Rule("no_letters", letters * 2 < F.char_length(F.translate(text, SPACE, ""))),
        Rule("long_words", F.char_length(text) > 40 * n_words),
    ]


def sampled(docs: DataFrame, rows: int = 2_000) -> DataFrame:
    """About ``rows`` documents, drawn from the whole table."""
    return docs.sample(min(1.0, rows / max(docs.count(), 1)), seed=7)


def order_by_yield(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Order ``rules`` by rejected documents per second, measured on ``sample``.

    Ties keep the given order.
    """
    sample = stored(sample, "rule-sample")

    def run(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, found

    idle = min(run(F.lit(False))[0] for _ in range(2))
    gain = {}
    for rule in rules:
        (first, found), (second, _) = run(rule.rejects), run(rule.rejects)
        gain[rule.name] = found / max(min(first, second) - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row, null if none does."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return verdict.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents no rule rejects, with their columns unchanged."""
    rules = order_by_yield(sampled(docs.select(text)), standard_rules(F.col(text)))
    return docs.where(first_rejection(rules).isNull())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts under 50 words or with over half of their
    words in repeated three-word windows; ``kept`` is the cascade's verdict.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text, m = F.col("text"), F.col("measures")
    sample = sampled(docs.select("text")).withColumn("measures", word_measures(text))
    rules = order_by_yield(sample, standard_rules(text, m))
    base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return docs.withColumn("measures", word_measures(text)).select(
        "doc_id",
        m["n_words"].alias("n_words"),
        (F.char_length(F.coalesce(text, F.lit(""))) - count_of(text, SPACE)).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        first_rejection(rules).isNull().alias("kept"),
    )
