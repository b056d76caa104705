"""Versions of keyed records: the newest one, and neighbours in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import new_scratch_path
from dimforge.sinks.tables import materialize


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row that tells NULLs in different columns apart."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def newest_row_columns(columns: Sequence[str], time: str | None, name: str) -> tuple[Column, Column]:
    """Aggregates that find a group's newest row, read with :func:`newest_row`.

    Both are greatest values, so partial results combine by taking the greatest
    again. The first holds the newest row with the greatest hash; the bitwise
    complement turns the order around, so the second has the smallest hash.
    """
    when = [F.col(time)] if time else []
    hashed = row_hash(columns)
    return (
        F.max(F.struct(*when, hashed.alias("hash"), *columns)).alias(f"{name}_last"),
        F.max(F.struct(*when, F.bitwise_not(hashed).alias("not"))).alias(f"{name}_first"),
    )


def newest_row(name: str, columns: Sequence[str]) -> tuple[dict[str, Column], Column]:
    """Columns of the newest row found, and whether newest rows differ."""
    last, first = F.col(f"{name}_last"), F.col(f"{name}_first")
    return {c: last[c] for c in columns}, last["hash"] != F.bitwise_not(first["not"])


def newest_rows(df: DataFrame, keys: Sequence[str], columns: Sequence[str], time: str | None = None) -> DataFrame:
    """One row per ``keys``: the ``columns`` of its newest rows, and ``ambiguous``.

    ``ambiguous`` tells that the newest rows (all rows, without ``time``)
    differ in ``columns``; one of them is then returned. Different rows are
    told apart by their 64-bit hashes. Each task first reduces its own rows, so
    a key on very many rows moves one row per task.
    """
    found, ambiguous = newest_row("__row", columns)
    grouped = df.groupBy(*keys).agg(*newest_row_columns(columns, time, "__row"))
    return grouped.select(*keys, *[value.alias(c) for c, value in found.items()], ambiguous.alias("ambiguous"))


def with_neighbour(df: DataFrame, key: str, order: str, columns: Sequence[str], name: str, following: bool = False) -> DataFrame:
    """Add ``name``: the ``columns`` of the key's row before (or following) each row.

    It is a struct, NULL where there is no such row; ``key`` and ``order``
    together must be unique. A window per key would put all rows of a key into
    one task. Here rows are split by ranges of key and order, each range finds
    neighbours among its own rows, and the last row of the range before, one
    row per range, completes the first.
    """
    spark = df.sparkSession
    towards = (lambda c: F.col(c).desc()) if following else (lambda c: F.col(c).asc())
    pick = F.min if following else F.max
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(ranges, towards(key), towards(order)).withColumn("__range", F.spark_partition_id())
    # Written once, so that every later read sees the same ranges.
    ranged = materialize(spark, ranged, new_scratch_path(spark, "ranges"))
    edge = F.struct(F.col(key).alias("key"), F.col(order).alias("order"), F.struct(*columns).alias("row"))
    edges = ranged.groupBy("__range").agg(pick(edge).alias("__edge"))
    before = Window.orderBy("__range")
    edges = edges.select("__range", F.lag("__edge").over(before).alias("__edge"))
    within = Window.partitionBy("__range", key).orderBy(towards(order))
    carried = F.when(F.col("__edge.key") == F.col(key), F.col("__edge.row"))
    return (
        ranged.withColumn("__near", F.lag(F.struct(*columns)).over(within))
        # One row per shuffle partition.
        .join(F.broadcast(edges), "__range")
        .withColumn(name, F.coalesce("__near", carried))
        .drop("__range", "__near", "__edge")
    )
