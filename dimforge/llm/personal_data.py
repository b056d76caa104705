"""Find personal data by its form, then unseen identifiers by the words around them.

E-mail addresses, IP addresses, card and phone numbers have a form of their
own. These are the seeds of a bootstrapped extraction: the two words before an
entity, and the word on either side of it, are its lexical patterns. Spark
links patterns and the values found in them, over the whole corpus, and scores
the graph round by round: a pattern is as good as the share of personal values
among all identifier-like values it surrounds, with two doubtful ones added to
each; a value in a pattern of at least ``CONFIDENT`` counts as personal from
then on and induces patterns itself. Such values are reported as ``id``
wherever they stand.

Identifier-like are words of 5 to 40 characters with at least four digits,
less the punctuation at their ends. Copies of a text add nothing to the graph,
since each value counts once for a pattern.

Defined results: null and empty texts hold nothing; repeated rows are searched
each; an empty table gives an empty result. A column of the input named as the
result is replaced.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dimforge.llm.common import read_table, stored

#: Kinds of personal data with a form of their own, in the order reported.
KINDS = ("email", "ip", "card", "phone")
#: Least score of a pattern whose values are taken for personal.
CONFIDENT = 0.8
#: Doubtful values added to those of every pattern.
DOUBT = 2
ROUNDS = 3
#: Characters on either side of a value that are searched for the words around it.
AROUND = 100

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole, so a long number is passed over once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
PUNCTUATION = string.punctuation + "“”„‘’«»…–—"

#: Kind, start and end.
Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; the local part reaches back to the last match at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        end = at
        if domain := DOMAIN.match(text, at):
            size = 64
            while (local := LOCAL_PART.search(text[max(done, at - size) : at])) and len(local[0]) == size < at - done:
                size *= 2
            if local:
                end = done = domain.end()
                yield "email", at - len(local[0]), end
        at = text.find("@", max(end, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def digits_of(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def personal_spans(text: str) -> list[Span]:
    """Personal data with a form of its own, by kind and start."""
    spans = list(emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := digits_of(m)) <= 19 and passes_luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m)) <= 15]
    return spans


def other_identifiers(text: str, spans: list[Span]) -> list[Span]:
    """Identifier-like words that no span touches."""
    taken, found, i = sorted(s[1:] for s in spans), [], 0
    for m in WITH_DIGIT.finditer(text):
        word = m[0].strip(PUNCTUATION)
        start = m.start() + m[0].find(word)
        end = start + len(word)
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        free = i == len(taken) or taken[i][0] >= end
        if free and 5 <= len(word) <= 40 and sum(c.isdecimal() for c in word) >= 4:
            found.append(("id", start, end))
    return found


def patterns(text: str, start: int, end: int) -> list[int]:
    """Hashes of the two words before a span, and of the words on its sides."""
    tidy = lambda words: [w.strip(PUNCTUATION).lower() for w in words]
    before = tidy(text[max(0, start - AROUND) : start].split()[-2:])
    after = tidy(text[end : end + AROUND].split()[:1])
    named = [("before", *before)] if len(before) == 2 else []
    named += [("sides", before[-1], after[0])] if before and after else []
    return [xxh3_64_intdigest("\0".join(p).encode("utf-8", "replace")) - 2**63 for p in named]


ENTITIES = "array<struct<kind:string,start:long,end:long,value:long,patterns:array<long>>>"


def scan(docs: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by ``entities``: all spans with their value's hash and patterns."""

    def entities(content: str) -> list[dict]:
        if not ("@" in content or re.search("[0-9]", content)):
            return []
        spans = personal_spans(content)
        return [
            {"kind": k, "start": a, "end": b, "value": xxh3_64_intdigest(content[a:b].lower().encode()) - 2**63, "patterns": patterns(content, a, b)}
            for k, a, b in spans + other_identifiers(content, spans)
        ]

    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64()), ("patterns", pa.list_(pa.int64()))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [entities(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.struct(fields)))], names=["row", "entities"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != text.lower()]
    given = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(text).alias("text"))
    return given.mapInArrow(search, f"row {dict(given.dtypes)['row']}, entities {ENTITIES}")


def unseen_values(scanned: DataFrame, rounds: int) -> DataFrame:
    """Values without a form of their own that good patterns surround, as ``value``."""
    found = scanned.select(F.explode("entities").alias("e")).select("e.*")
    edges = stored(
        found.select("value", (F.col("kind") != "id").alias("seed"), F.explode("patterns").alias("pattern"))
        .groupBy("value", "pattern").agg(F.max("seed").alias("seed")),
        "patterns-and-values",
    )
    reached = edges.select("value").limit(0)
    for _ in range(rounds):
        # A value found by one pattern is personal in all others, too.
        known = edges.join(reached.withColumn("reached", F.lit(True)), "value", "left")
        personal = F.count_if(F.col("seed") | F.col("reached").isNotNull())
        good = known.groupBy("pattern").agg((personal / (F.count("*") + DOUBT)).alias("score")).where(F.col("score") >= CONFIDENT)
        reached = stored(edges.where("not seed").join(good, "pattern", "left_semi").select("value").distinct(), "personal-values")
    return reached


def find_personal_data(docs: DataFrame, text: str, rounds: int = ROUNDS) -> DataFrame:
    """Replace ``text`` by ``personal``: spans of kind, start and end.

    Positions count characters. Spans with a form of their own come first, by
    kind and start, then the identifiers that only their surroundings give away.
    """
    scanned = stored(scan(docs, text).withColumn("number", F.monotonically_increasing_id()), "personal-data")
    span = lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end"))
    unseen = (
        scanned.select("number", F.explode(F.filter("entities", lambda e: e["kind"] == "id")).alias("e"))
        .select("number", span(F.col("e")).alias("span"), "e.value")
        .join(unseen_values(scanned, rounds), "value", "left_semi")
        .groupBy("number").agg(F.array_sort(F.collect_list("span")).alias("unseen"))
    )
    formed = F.transform(F.filter("entities", lambda e: e["kind"] != "id"), span)
    personal = F.concat(formed, F.coalesce("unseen", F.filter(formed, lambda _: F.lit(False))))
    result = scanned.join(unseen, "number", "left").select("row.*", personal.alias("_personal"))
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "personal")]
    return result.select(*others, F.col("_personal").alias("personal"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    formed = F.filter("personal", lambda s: s["kind"] != "id")
    number = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(formed), 256).alias("base_sha256"), listed("personal").alias("spans"))
