"""Judge web addresses by rules, and by the words in them where no rule fits.

Host names run words together ("freebets"). A unigram Viterbi search splits
every name into its most likely words; multinomial naive Bayes then weighs
the words of host and path. Its examples come from the addresses themselves:
those holding a word of ``BLOCKED_WORDS`` stand for blocked ones, the rest for
allowed ones, so words that keep such company count too.

Word counts, splits and weights are tables that Spark joins; only distinct
names are split, and nothing of the corpus is gathered in one place.

Defined results: a null url, or one without ``://``, has an empty host and
path and is allowed; repeated rows are judged each; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.llm.common import keeps_columns, read_table, stored

#: Words of addresses that are not wanted.
BLOCKED_WORDS = (
    "adult bet bets betting bingo casino cialis escort escorts gambling hentai loans lottery nude pills poker "
    "porn porno replica roulette sex sexy slots spam viagra warez xxx"
).split()
#: Words often joined to others in names.
COMMON_WORDS = (
    "best blog buy cheap club daily deals farm forum free game games hot info live mobile new news now official "
    "online offer pharmacy play shop site store the top video web win world"
).split()
#: Pages that a listed word counts for when names are split.
LISTED_WEIGHT = 20
#: Log-odds that a listed word starts with; the examples then add to them.
LISTED_ODDS = 3.0
#: Log-odds above which an address is blocked; unwanted ones are the rarer.
BLOCKED_ABOVE = 2.0
LONGEST_WORD = 20

RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://``, and the path after it."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = found.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return found.otherwise(F.lit(None)) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Viterbi: the split of ``name`` whose words are likeliest together.

    An unknown stretch is possible but loses a factor of ten per letter.
    """
    best, last = [0.0], [0]
    for end in range(1, len(name) + 1):
        scores = []
        for start in range(max(0, end - LONGEST_WORD), end):
            seen = counts.get(name[start:end])
            chance = math.log(seen / total) if seen else math.log(10 / total) - (end - start) * math.log(10)
            scores.append((best[start] + chance, start))
        score, start = max(scores)
        best.append(score)
        last.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[last[end] : end])
        end = last[end]
    return words[::-1]


def split_names(names: DataFrame) -> DataFrame:
    """Words of every distinct name, from columns ``name`` and ``n``.

    ``n`` says in how many addresses a name stands alone; names seen in
    several count as words. Each name meets only the words found within it.
    """
    spark = names.sparkSession
    listed = spark.createDataFrame([(w, LISTED_WEIGHT) for w in {*BLOCKED_WORDS, *COMMON_WORDS}], "word string, n long")
    seen = names.where((F.col("n") > 1) & F.length("name").between(2, LONGEST_WORD)).select(F.col("name").alias("word"), "n")
    lexicon = seen.union(listed).groupBy("word").agg(F.sum("n").alias("n"))
    total = lexicon.agg(F.sum("n")).first()[0]
    starts = F.explode(F.sequence(F.lit(1), F.length("name") - 1))
    lengths = F.explode(F.sequence(F.lit(2), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("at") + 1)))
    inside = (
        names.where(F.length("name") > 1)
        .select("name", starts.alias("at"))
        .select("name", F.expr("at"), lengths.alias("size"))
        .select("name", F.substring("name", F.col("at"), F.col("size")).alias("word"))
        .distinct()
        .join(lexicon, "word")
        .groupBy("name")
        .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))
    )

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for name, words, counts in batches:
            yield pd.Series(
                [split_name(n, dict(zip(w, c, strict=True)), total) for n, w, c in zip(name, words, counts, strict=True)]
            )

    none = lambda column, kind: F.coalesce(column, F.expr(f"cast(array() as array<{kind}>)"))
    return names.join(inside, "name", "left").select(
        "name", split("name", none("words", "string"), none("counts", "bigint")).alias("words")
    )


def address_scores(addresses: DataFrame) -> DataFrame:
    """Log-odds of being blocked for every distinct ``address``.

    An address is a string of names parted by blanks.
    """
    spark = addresses.sparkSession
    named = addresses.select("address", F.explode(F.split("address", " ")).alias("name")).where("name != ''")
    words = split_names(named.groupBy("name").agg(F.count_distinct("address").alias("n")))
    tokens = stored(named.join(words, "name").select("address", F.explode("words").alias("word")), "address-words")
    blocked = F.col("word").isin(BLOCKED_WORDS)
    labelled = tokens.groupBy("address").agg(F.max(blocked).alias("blocked"))
    counts = (
        tokens.join(labelled, "address")
        .groupBy("word")
        .agg(F.count_if("blocked").alias("b"), F.count_if(~F.col("blocked")).alias("a"))
    )
    n = counts.agg(F.coalesce(F.sum("b"), F.lit(0)).alias("b"), F.coalesce(F.sum("a"), F.lit(0)).alias("a")).first()
    # Both classes are held equally likely and smoothed by the same share, one
    # word of the smaller class, so their sizes alone say nothing.
    share = lambda seen: F.col(seen) / max(n[seen], 1) + 1 / (min(n) + 1)
    odds = counts.select("word", (F.log(share("b") / share("a")) + F.when(blocked, LISTED_ODDS).otherwise(0)).alias("odds"))
    return tokens.join(odds, "word").groupBy("address").agg(F.sum("odds").alias("score"))


@keeps_columns("host", "path", "rule", "verdict", "score")
def judge_urls(pages: DataFrame, url: str = "url", rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every page.

    Words are learnt from all addresses; a rule that fits only decides the verdict.
    """
    host, path = host_and_path(F.col(url))
    names = F.array_join(F.filter(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z]+"), lambda x: x != ""), " ")
    judged = (
        pages.withColumns({"host": host, "path": path})
        .withColumns({"_rule": longest_rule(F.col("host"), F.col("path"), rules), "_address": names})
    )
    scores = address_scores(judged.select(F.col("_address").alias("address")).distinct())
    verdict = F.when(F.col("score") > BLOCKED_ABOVE, "block").otherwise("allow")
    return (
        judged.join(scores.withColumnRenamed("address", "_address"), "_address", "left")
        .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", verdict)})
        .drop("_rule", "_address")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
