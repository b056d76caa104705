"""Find credentials in texts and tell widely copied examples from live ones.

Assignments (``token = ...``), access key ids and long hexadecimal runs are
always reported. Further candidates (vendor tokens, signed web tokens,
private keys, passwords in addresses) are reported only if they look live: a
value that several owners hold, or two owners in many repositories, is a
copied example. A value that one owner holds is likely a credential in use,
however many of that owner's repositories repeat it. Owners and repositories
are counted over the whole corpus.

Everything is built from Spark's own column functions.

Defined results: a null or empty text has no spans; a null owner counts as
one owner of its own, a null repository likewise; repeated rows are reported
each, and count once towards ownership.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import keeps_columns, let, read_table, stored

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Always reported, in this order where spans start together.
ALWAYS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Reported if their value looks live.
IF_LIVE = {
    "vendor": r"(?:gh[opsu]_|glpat-|sk_live_|rk_live_|xox[abprs]-|AIza)[A-Za-z0-9_-]{16,}",
    "signed": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    "address": r"://[^\s:/@]{1,64}:[^\s:/@]{1,128}@",
    "key": r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,40}PRIVATE KEY-----",
}
SHORTEST_ASSIGNED = 6
MASK = "[secret]"


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their place in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to every match's start.
    """

    def place(found: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.char_length(pair["gap"])
            end = start + F.char_length(pair["match"])
            span = F.struct(
                start.cast("long").alias("start"),
                F.lit(list(ALWAYS | IF_LIVE).index(kind)).alias("rank"),
                F.lit(kind).alias("kind"),
                end.cast("long").alias("end"),
                F.xxhash64(pair["match"] if kind != "assign" else pair["value"]).alias("value"),
                F.char_length(pair["value"]).alias("length"),
            )
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        gaps = F.split(text, pattern, -1)
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if kind == "assign" else found
        pairs = F.zip_with(
            F.arrays_zip(found.alias("match"), values.alias("value")),
            F.slice(gaps, 1, F.size(found)),
            lambda m, gap: F.struct(gap.alias("gap"), m["match"].alias("match"), m["value"].alias("value")),
        )
        nothing = F.expr(f"cast(array() as array<{SPAN}>)")
        return F.aggregate(
            pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda state: state["spans"]
        )

    nothing = F.expr(f"cast(array() as array<{SPAN}>)")
    found = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda f: F.when(F.size(f) == 0, nothing).otherwise(place(f)),
    )
    return F.filter(found, lambda s: s["length"] >= SHORTEST_ASSIGNED) if kind == "assign" else found


SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,value:bigint,length:int>"


def candidate_spans(text: Column) -> Column:
    """All candidates of a text by start, then kind."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*(matches(text, k, p) for k, p in (ALWAYS | IF_LIVE).items())))


def ownership(spans: DataFrame, owner: str, repository: str) -> DataFrame:
    """Distinct owners and repositories of every candidate value."""
    return (
        spans.select(F.explode("_spans.value").alias("value"), F.struct(owner).alias("o"), F.struct(repository).alias("r"))
        .groupBy("value")
        .agg(F.count_distinct("o").alias("n_owners"), F.count_distinct("r").alias("n_repositories"))
    )


@keeps_columns("_spans", "_copied")
def find_secrets(
    docs: DataFrame, text: str, owner: str, repository: str, keep_text: bool = True,
    example_owners: int = 3, example_repositories: int = 10,
) -> DataFrame:
    """Add ``_spans`` (reported spans) and ``_copied`` to every document.

    A value held by ``example_owners`` or more owners is a copied example, and
    so is one that several owners hold in ``example_repositories`` or more.
    ``_copied`` counts the reported spans whose value is one.
    """
    found = docs.select(
        *(c for c in docs.columns if keep_text or c != text),
        F.monotonically_increasing_id().alias("_row"),
        candidate_spans(F.col(text)).alias("_spans"),
    )
    found = stored(found, "secret-spans")
    having = found.where(F.size("_spans") > 0)
    widely = (F.col("n_owners") > 1) & (F.col("n_repositories") >= example_repositories)
    copied = ownership(having, owner, repository).where((F.col("n_owners") >= example_owners) | widely)
    per_row = (
        having.select("_row", F.explode("_spans.value").alias("value"))
        .join(copied, "value")
        .groupBy("_row")
        .agg(F.collect_set("value").alias("_examples"))
    )
    examples = F.coalesce("_examples", F.expr("cast(array() as array<bigint>)"))
    reported = F.filter(
        "_spans", lambda s: (s["rank"] < len(ALWAYS)) | ~F.array_contains(examples, s["value"])
    )
    return (
        found.join(per_row, "_row", "left")
        .withColumn("_spans", reported)
        .withColumn("_copied", F.size(F.filter("_spans", lambda s: F.array_contains(examples, s["value"]))))
        .drop("_row", "_examples")
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a mark; overlapping spans share one."""

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.when(
            s["start"] >= state["at"],
            F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(gap)).alias("parts")),
        ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    rest = lambda state: F.concat(
        F.array_join(state["parts"], MASK), F.lit(MASK), F.substring(text, (state["at"] + 1).cast("int"), F.lit(2**31 - 1))
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


@keeps_columns()
def mask_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """The documents with every reported secret masked; no document is dropped."""
    found = find_secrets(docs, text, owner, repository)
    return found.withColumn(text, masked(F.col(text), F.col("_spans"))).select(docs.columns)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document.

    ``n_*`` count the kinds that are always reported, ``base_sha256`` digests
    their places, ``spans`` lists all places as kind:start:end, and
    ``n_copied`` counts those whose value several sources hold.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    found = find_secrets(docs, "text", "source", "doc_id", keep_text=False)
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    always = F.filter("_spans", lambda s: s["rank"] < len(ALWAYS))
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ALWAYS),
        F.sha2(listed(always), 256).alias("base_sha256"),
        listed(F.col("_spans")).alias("spans"),
        F.col("_copied").cast("long").alias("n_copied"),
    )
