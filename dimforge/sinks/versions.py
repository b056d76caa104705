"""Tables that are replaced, several of them in one step.

A warehouse folder holds the tables' data and one small file per version,
``version-<number>.json``, which names the data folder of every table. A change
first writes new data folders, which no reader looks at, and then renames the
finished version file into place. Readers take the newest version, so they see
all changed tables as they were or all as they are now, and a stop half-way
changes nothing. Tables that a change does not touch keep their data folder.

A warehouse has one writer at a time. Earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimforge.contract import Contract
from dimforge.sinks.tables import PENDING, _fs, _path, _write_text, exists, target_schema

VERSION_PREFIX = "version-"


def newest_version(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the newest version (0: none yet), and each table's data folder."""
    fs, folder = _fs(spark, root)
    if not fs.exists(folder):
        return 0, {}
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().startswith(VERSION_PREFIX))
    if not names:
        return 0, {}
    text = spark.read.text(f"{root}/{names[-1]}", wholetext=True).first()[0]
    return int(names[-1][len(VERSION_PREFIX):-len(".json")]), json.loads(text)


def switch_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> int:
    """Replace ``tables`` together; return the number of the new version.

    The DataFrames may read the current version: its files stay in place.
    """
    number, folders = newest_version(spark, root)
    written = {}
    for name, rows in tables.items():
        written[name] = f"{name}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{root}/{written[name]}")
    fs, _ = _fs(spark, root)
    pending, version = f"{root}/{PENDING}/{uuid.uuid4().hex}.json", f"{root}/{VERSION_PREFIX}{number + 1:012d}.json"
    _write_text(spark, pending, json.dumps(folders | written), overwrite=False)
    if exists(spark, version) or not fs.rename(_path(spark, pending), _path(spark, version)):
        raise RuntimeError(f"another writer changed {root}")
    return number + 1


def read_current(spark: SparkSession, root: str, table: Contract | str, schema: T.StructType | str | None = None) -> DataFrame:
    """A table's rows in the newest version; none if the table is not there yet."""
    name = table if isinstance(table, str) else table.table
    schema = schema if isinstance(table, str) else target_schema(table)
    folder = newest_version(spark, root)[1].get(name)
    return spark.read.schema(schema).parquet(f"{root}/{folder}") if folder else spark.createDataFrame([], schema)
