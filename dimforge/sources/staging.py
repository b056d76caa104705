"""Staging extracts: whole-table reads and a schema check before any load.

A staging extract is named either by a catalog table name or by a path to
Parquet data. Column names match case-insensitively and extra columns are
ignored, so an extract only has to carry the columns a load needs; Spark
prunes the others at the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def staging_path(folder: str, table: str) -> str:
    """Path of a staging extract stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _is_path(source: str) -> bool:
    return "/" in source or source.endswith(".parquet") or ":" in source


def read_raw(spark: SparkSession, source: str) -> DataFrame:
    if _is_path(source):
        return spark.read.parquet(source)
    return spark.table(source)


def read_source(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a whole staging extract, keeping ``columns`` under lower-case names."""
    df = read_raw(spark, source)
    if columns is None:
        return df.toDF(*[c.lower() for c in df.columns])
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"{source} lacks columns {missing}")
    return df.select(*[F.col(f"`{by_lower[c.lower()]}`").alias(c.lower()) for c in columns])


_INTEGRAL_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def type_fits(source: T.DataType, target: str) -> bool:
    """Whether every value of ``source`` converts to ``target`` without loss."""
    name = source.simpleString()
    if target == "string":
        return isinstance(source, T.AtomicType) and not isinstance(source, T.BinaryType)
    if target == "int":
        return name in ("tinyint", "smallint", "int")
    if target.startswith("decimal("):
        precision, scale = (int(x) for x in target[len("decimal("):-1].split(","))
        if isinstance(source, T.DecimalType):
            return source.scale <= scale and source.precision - source.scale <= precision - scale
        if name in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[name] <= precision - scale
        return False
    return source.simpleString() == target


SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("target_type", T.StringType()),
    T.StructField("fits", T.BooleanType()),
])


def schema_check(
    spark: SparkSession,
    sources: Mapping[str, str],
    required: Mapping[str, Sequence[tuple[str, str]]],
) -> DataFrame:
    """One row per required column: present, its type, and whether it fits.

    Reads only the schemas (Parquet footers), never the rows. ``sources``
    maps a table name to its source; ``required`` maps it to
    ``(column, target_type)`` pairs.
    """
    rows = []
    for table, cols in required.items():
        schema = read_raw(spark, sources[table]).schema
        by_lower = {f.name.lower(): f for f in schema.fields}
        for column, target in cols:
            f = by_lower.get(column.lower())
            if f is None:
                rows.append((table, column.lower(), False, None, target, None))
            else:
                rows.append((table, column.lower(), True, f.dataType.simpleString(),
                             target, type_fits(f.dataType, target)))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)
