"""Column profiles: value counts, lengths, distinct counts, frequent values.

Profiles read whole tables and return small results. Wide profiles unpivot
the columns into (column, value) rows with one ``explode`` and aggregate
once, so every column is profiled in the same pass and the same shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import trimmed_length


def _unpivot(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value) for every row and listed column; values as strings."""
    names = list(names or columns)
    pairs = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c, n in zip(columns, names)
    ])
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def value_counts(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Rows per column and exact value (NULL being one value of its own)."""
    return (
        _unpivot(df, columns, names)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def length_profile(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Per column: limit, longest trimmed value (code points), longest value in
    UTF-8 bytes (untrimmed) and rows over the limit, in one aggregate."""
    aggs = []
    for col, limit in limits.items():
        n = trimmed_length(F.col(col))
        aggs += [
            F.max(n).cast("int").alias(f"{col}:chars"),
            F.max(F.octet_length(F.col(col))).cast("int").alias(f"{col}:bytes"),
            F.count(F.when(n > limit, 1)).cast("bigint").alias(f"{col}:over"),
        ]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(
            F.lit(col.upper()).alias("column_name"),
            F.lit(limit).cast("int").alias("max_length"),
            F.col(f"`{col}:chars`").alias("max_chars"),
            F.col(f"`{col}:bytes`").alias("max_bytes"),
            F.col(f"`{col}:over`").alias("over_limit"),
        )
        for col, limit in limits.items()
    ])).alias("r")).select("r.*")


def distinct_profile(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per column: approximate distinct non-NULL values and exact NULL count.

    One pass keeps a theta sketch per column; sketches skip empty strings, so
    every value gets a first letter. A sketch is exact up to about
    ``2 ** log_entries`` values and has a standard error of under 1% beyond.
    """
    row = df.agg(*[
        expr
        for c in df.columns
        for expr in (
            F.expr(f"theta_sketch_estimate(theta_sketch_agg(concat('=', cast(`{c}` as string)), {log_entries}))").alias(f"{c}:n"),
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}:nulls"),
        )
    ])
    return row.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.col(f"`{c}:n`"), F.lit(0)).cast("bigint").alias("approx_distinct"),
            F.col(f"`{c}:nulls`").cast("bigint").alias("null_count"),
        )
        for c in df.columns
    ])).alias("r")).select("r.*")


def length_quantiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per text column: approximate 50th, 95th and 99th percentile of the
    length in code points (untrimmed, non-NULL values) and the exact maximum.

    ``percentile_approx`` keeps a small quantile summary per task and merges
    them, so no sort of the data happens; with ``accuracy`` 10000 the rank of
    each answer is within 0.01% of the row count of the exact rank.
    """
    aggs = []
    for c in columns:
        n = F.length(F.col(c))
        aggs += [
            F.percentile_approx(n, [0.5, 0.95, 0.99], accuracy).alias(f"{c}:q"),
            F.max(n).alias(f"{c}:max"),
        ]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}:q`")[0].cast("int").alias("p50"),
            F.col(f"`{c}:q`")[1].cast("int").alias("p95"),
            F.col(f"`{c}:q`")[2].cast("int").alias("p99"),
            F.col(f"`{c}:max`").cast("int").alias("max_len"),
        )
        for c in columns
    ])).alias("r")).select("r.*")


def frequent_values(df: DataFrame, columns: Sequence[str], min_share: float = 0.0075,
                    tracked: int = 20_000) -> DataFrame:
    """Values holding at least ``min_share`` of a column's non-NULL rows.

    One pass over all rows keeps up to ``tracked`` values per column with
    their counts. At most ``1 / min_share`` values can reach the share, and a
    count is off by at most a few rows in ``tracked``.
    """
    most = int(1 / min_share) + 1
    row = df.agg(*[
        expr
        for c in columns
        for expr in (
            F.expr(f"approx_top_k(`{c}`, {most}, {tracked})").alias(f"{c}:top"),
            F.count(c).alias(f"{c}:n"),
        )
    ])

    def found(c: str) -> Column:
        return F.transform(F.col(f"`{c}:top`"), lambda t: F.struct(
            F.lit(c).alias("column_name"), t["item"].alias("value"),
            t["count"].cast("bigint").alias("approx_rows"), F.col(f"`{c}:n`").alias("n"),
        ))

    return row.select(F.explode(F.concat(*map(found, columns))).alias("r")).select("r.*").where(
        F.col("value").isNotNull() & (F.col("approx_rows") >= F.col("n") * F.lit(min_share))
    ).drop("n")
