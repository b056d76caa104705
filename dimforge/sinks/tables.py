"""Dimension tables on Parquet with all-or-nothing appends.

A table is a folder. Each successful append is one *commit folder*
``commit-<time>-<id>`` holding the appended Parquet files. An append first
writes its files below ``_pending/`` (which readers skip, as Spark skips
every name starting with an underscore) and only then renames the finished
folder into place. A directory rename is atomic on HDFS and local disks, so
readers see all of an append or none of it, and a job that dies mid-write
leaves only an invisible folder under ``_pending/``.

A table has one writer at a time, as scheduled jobs do: two loads into the
same table must not run side by side. A killed load leaves nothing that a
later one has to clear.

A commit folder can carry side tables under ``_meta/<name>`` (for example
the record of batches an incremental load processed). They become visible in
the same rename as the data, so progress and data never disagree.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import os
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimforge.contract import Contract

PENDING = "_pending"
SCHEMA_FILE = "_schema.json"
COMMIT_PREFIX = "commit-"


class TableExistsError(RuntimeError):
    pass


def spark_type(type_name: str) -> T.DataType:
    return T._parse_datatype_string(type_name)


def target_schema(contract: Contract) -> T.StructType:
    """The Spark schema of the target table (lower-case column names)."""
    return T.StructType([
        T.StructField(c.field, spark_type(c.type), True) for c in contract.columns
    ])


# ------------------------------------------------------------ file system
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_commits(spark: SparkSession, path: str) -> list[str]:
    """Commit folders of a table, oldest first."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(COMMIT_PREFIX))


def _write_text(spark: SparkSession, path: str, text: str, overwrite: bool) -> None:
    fs, p = _fs(spark, path)
    stream = fs.create(p, overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _create_exclusive(spark: SparkSession, path: str, text: str) -> None:
    """Create a file only if it does not exist, atomically.

    HDFS makes a create without overwrite atomic. The local file system
    checks and creates in two steps, so there the operating system's
    exclusive create is used instead.
    """
    fs, p = _fs(spark, path)
    if fs.getUri().getScheme() == "file":
        local = p.toUri().getPath()
        fd = os.open(local, os.O_CREAT | os.O_EXCL | os.O_WRONLY, 0o644)
        try:
            os.write(fd, text.encode("utf-8"))
        finally:
            os.close(fd)
        return
    _write_text(spark, path, text, overwrite=False)


# ---------------------------------------------------------------- tables
def create_table(spark: SparkSession, contract: Contract, path: str) -> None:
    """Create an empty table with the contract's schema; fail if it exists."""
    fs, p = _fs(spark, path)
    if fs.exists(_path(spark, f"{path}/{SCHEMA_FILE}")):
        raise TableExistsError(path)
    fs.mkdirs(p)
    schema = {"table": contract.table, "columns": [[c.field, c.type] for c in contract.columns]}
    try:
        _create_exclusive(spark, f"{path}/{SCHEMA_FILE}", json.dumps(schema))
    except Exception as exc:  # the file appeared between the check and the create
        raise TableExistsError(path) from exc


def ensure_table(spark: SparkSession, contract: Contract, path: str) -> None:
    """Create the table unless it exists."""
    if not exists(spark, f"{path}/{SCHEMA_FILE}"):
        with contextlib.suppress(TableExistsError):
            create_table(spark, contract, path)


def read_table(spark: SparkSession, contract: Contract, path: str) -> DataFrame:
    """All committed rows, in the contract's schema."""
    reader = spark.read.schema(target_schema(contract)).option("recursiveFileLookup", "true")
    if not list_commits(spark, path):
        return spark.createDataFrame([], target_schema(contract))
    return reader.parquet(*[f"{path}/{c}" for c in list_commits(spark, path)])


def is_committed(spark: SparkSession, path: str, label: str) -> bool:
    """Whether a commit with this label exists (one listing of the table)."""
    return any(c.endswith(f"-{label}") for c in list_commits(spark, path))


def read_commits(spark: SparkSession, path: str, schema: T.StructType, newest_only: bool = False) -> DataFrame:
    """The committed data files of a folder of commits, in ``schema``."""
    commits = list_commits(spark, path)[-1 if newest_only else 0:]
    if not commits:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .parquet(*[f"{path}/{c}" for c in commits]))


def read_meta(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """The side table ``name`` of every commit, unioned."""
    fs, pattern = _fs(spark, f"{path}/{COMMIT_PREFIX}*/_meta/{name}")
    folders = [s.getPath().toString() for s in fs.globStatus(pattern) or []]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def stage(spark: SparkSession, df: DataFrame, path: str,
          meta: Mapping[str, DataFrame] | None = None) -> str:
    """Write ``df`` (and side tables) below ``_pending/``; return its token.

    Nothing staged is visible to readers until :func:`commit_staged`.
    """
    token = uuid.uuid4().hex
    pending = f"{path}/{PENDING}/{token}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{pending}/data")
    for name, side in (meta or {}).items():
        side.write.mode("errorifexists").option("compression", "zstd").parquet(f"{pending}/data/_meta/{name}")
    return token


def commit_staged(spark: SparkSession, path: str, token: str, label: str | None = None) -> str:
    """Make a staged append visible with one rename; return the commit name.

    The name ends with ``label`` if one is given, so that a repeated attempt
    can tell that the work is done (see :func:`is_committed`).
    """
    pending = f"{path}/{PENDING}/{token}"
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    commit = f"{COMMIT_PREFIX}{stamp}-{label or token}"
    fs, _ = _fs(spark, path)
    if not fs.rename(_path(spark, f"{pending}/data"), _path(spark, f"{path}/{commit}")):
        raise RuntimeError(f"could not commit {pending} into {path}")
    fs.delete(_path(spark, pending), True)
    return commit


def park_staged(spark: SparkSession, path: str, token: str, dest: str) -> str:
    """Move a staged append that must not be committed to ``dest``."""
    pending = f"{path}/{PENDING}/{token}"
    fs, _ = _fs(spark, path)
    fs.mkdirs(_path(spark, dest).getParent())
    if not fs.rename(_path(spark, f"{pending}/data"), _path(spark, dest)):
        raise RuntimeError(f"could not move {pending} to {dest}")
    fs.delete(_path(spark, pending), True)
    return dest


def append_atomic(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    meta: Mapping[str, DataFrame] | None = None,
    label: str | None = None,
) -> str:
    """Append ``df`` (and side tables) as one commit; return the commit name."""
    return commit_staged(spark, path, stage(spark, df, path, meta), label)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a shared folder and read it back.

    Everything downstream (the rule check, the append, the report) then sees
    the very same rows, and the lineage up to here is cut, so a lost executor
    re-reads files instead of recomputing the joins.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def discard(spark: SparkSession, scratch: str) -> None:
    """Remove a scratch folder that the calling job made and needs no more."""
    fs, folder = _fs(spark, scratch)
    fs.delete(folder, True)
