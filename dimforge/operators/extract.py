"""Extraction of dimensions and value lists from wide staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extract_dimension(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct tuples of ``columns``.

    Values compare exactly (case, blanks and code points count; NULL equals
    NULL), so one id spelled two ways gives two rows and breaks the key
    later, rather than one spelling being picked silently. Spark plans this
    as a partial aggregate before the shuffle and a final one after it, so a
    tuple repeated on millions of rows costs one row per task to move.
    """
    return df.select(*columns).distinct()


def map_columns(df: DataFrame, target_names: Sequence[str]) -> DataFrame:
    """Bind the n-th column to the n-th target name, as ``INSERT INTO t (a, b)
    SELECT x, y`` does; the counts must agree."""
    if len(df.columns) != len(target_names):
        raise ValueError(f"{len(df.columns)} columns for {len(target_names)} target names")
    return df.toDF(*target_names)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values one column really holds; NULL is one value."""
    return df.select(column).distinct()


def number_in_order(df: DataFrame, column: str, position: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in ascending order of ``column``, NULL first.

    A global window would move every row into one task. Instead the rows are
    range-partitioned and sorted within their partitions; each partition's
    row count (one small row per partition) gives the offset of its first
    row, and rows are numbered within their own partition.
    """
    order = F.col(column).asc_nulls_first()
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (
        df.repartitionByRange(n, order)
        .withColumn("__part", F.spark_partition_id())
    )
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    within = Window.partitionBy("__part").orderBy(order)
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(position, (F.col("__offset") + F.row_number().over(within)).cast("int"))
        .drop("__part", "__offset")
    )


def sorted_profile(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Distinct values of ``column`` in binary order, NULL first, numbered from 1.

    Spark orders strings by their UTF-8 bytes, which is the binary order
    wanted here.
    """
    values = distinct_values(df, column)
    return number_in_order(values, column, position).select(position, column)
