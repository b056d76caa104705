"""Which columns of a denormalized extract determine which others."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.dimensions import read_internal
from dimforge.session import new_scratch_path
from dimforge.sinks.tables import discard, materialize

PLACE_COLUMNS = (
    "country_id", "country_name", "country_region", "country_subregion", "cust_city", "cust_postal_code", "cust_state_province",
)
#: Percent of the checked rows that may be exceptions.
TOLERATED = 1
#: Sets of columns are first tried on one of so many parts of the rows.
PARTS = 8

#: Columns that may determine another, and that other column.
Candidate = tuple[frozenset[str], str]

RESULT = "determinants string, dependent string, checked_rows bigint, exceptions bigint, determinant_values bigint"


def checked_sets(tuples: DataFrame, candidates: Sequence[Candidate]) -> dict[Candidate, tuple[int, int, int]]:
    """For each set of columns and dependent column: rows checked, exceptions and values.

    All candidates are counted in one pass over the distinct tuples. Those that
    take the same columns together share one count. Within a set's value, rows
    without the most frequent dependent value are exceptions. A candidate
    without checked rows is missing.
    """
    columns = [c for c in tuples.columns if c != "rows"]
    bits = {c: 1 << i for i, c in enumerate(reversed(columns))}
    left_out = lambda used: sum(bits[c] for c in columns if c not in used)
    together = {names | {dependent} for names, dependent in candidates}
    counts = tuples.groupingSets([[F.col(c) for c in columns if c in used] for used in together], *columns).agg(
        F.grouping_id().alias("left_out"), F.sum("rows").alias("rows")
    )
    for c in columns:
        counts = counts.where(F.col(c).isNotNull() | (F.col("left_out").bitwiseAND(F.lit(bits[c])) != 0))
    named = [(left_out(names | {dependent}), i, dependent) for i, (names, dependent) in enumerate(candidates)]
    wanted = tuples.sparkSession.createDataFrame(named, "left_out bigint, candidate int, dependent string")
    # One row per candidate.
    values = counts.join(F.broadcast(wanted), "left_out").select(
        "candidate", "rows", *[F.when(F.col("dependent") != c, F.col(c)).alias(c) for c in columns]
    )
    keys = values.groupBy("candidate", *columns).agg(F.sum("rows").alias("rows"), F.max("rows").alias("most"))
    sums = keys.groupBy("candidate").agg(F.sum("rows"), F.sum(F.col("rows") - F.col("most")), F.count(F.lit(1)))
    return {candidates[i]: tuple(found) for i, *found in sums.collect()}


def largest(candidates: Collection[Candidate]) -> list[Candidate]:
    """Candidates whose set lies in no other one's for the same column."""
    return [(names, c) for names, c in candidates if not any(c == d and names < others for others, d in candidates)]


def column_dependencies(rows: DataFrame, columns: Sequence[str], tolerated: int = TOLERATED) -> DataFrame:
    """The smallest sets of columns that determine another, up to ``tolerated`` percent exceptions.

    Sets are tried by size; one that holds a set already found for a column is
    not tried for it again. The extract is read once, for its distinct tuples.

    More rows or fewer columns never make exceptions fewer. So a set is out once
    a part of the rows has too many exceptions for all of them, or a larger set
    has too many for it. Most sets are ruled out that way; only the others are
    counted over all tuples, and every set returned is.
    """
    spark = rows.sparkSession
    scratch = new_scratch_path(spark, "distinct-tuples")
    tuples = materialize(spark, rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")), scratch)
    nulls = tuples.groupBy(*[F.col(c).isNull().alias(c) for c in columns]).agg(F.sum("rows").alias("rows")).collect()
    checked = {
        used: sum(n["rows"] for n in nulls if not any(n[c] for c in used))
        for size in range(2, len(columns) + 1) for used in map(frozenset, combinations(columns, size))
    }
    # Rows that share a value of the most varied column stay together in a part.
    varied = tuples.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first().asDict()
    part = tuples.where(F.pmod(F.xxhash64(max(columns, key=varied.get)), F.lit(PARTS)) == 0)
    untried = {(used - {c}, c) for used, n in checked.items() if n for c in used}
    found = []

    def count(candidates: list[Candidate]) -> None:
        for source in (part, tuples):
            candidates = [c for c in candidates if c in untried]
            if not candidates:
                return
            for (names, dependent), (_, exceptions, values) in checked_sets(source, candidates).items():
                too_many = lambda used: exceptions * 100 > checked[used] * tolerated
                untried.difference_update([
                    (s, c) for s, c in untried if c == dependent and s <= names and too_many(s | {c})
                ])
                if source is tuples and (names, dependent) in untried:
                    whole[names, dependent] = (exceptions, values)

    whole: dict[Candidate, tuple[int, int]] = {}
    while untried:
        size = min(len(names) for names, _ in untried)
        if size > 2:
            count([c for c in largest(untried) if c not in whole])
        count([c for c in untried if len(c[0]) == size and c not in whole])
        for names, dependent in [c for c in untried if len(c[0]) == size]:
            exceptions, values = whole[names, dependent]
            found.append((",".join(sorted(names)), dependent, checked[names | {dependent}], exceptions, values))
            untried.difference_update([(s, c) for s, c in untried if c == dependent and names <= s])
    discard(spark, scratch)
    return spark.createDataFrame(found, RESULT)


def place_dependency_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Dependencies between the place columns of the internal extract."""
    internal = read_internal(spark, folder)
    return column_dependencies(internal.select(*PLACE_COLUMNS), PLACE_COLUMNS)
