"""Validated, all-or-nothing loads into a dimension table."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimforge.contract import Contract
from dimforge.operators.conform import conform
from dimforge.operators.validate import VIOLATIONS, flag_violations, is_violating
from dimforge.sinks.tables import (
    commit_staged,
    ensure_table,
    park_staged,
    read_table,
    stage,
    target_schema,
)


@dataclass
class LoadResult:
    """What one load did.

    ``candidate`` reads the candidate rows converted to the target types, as
    written by the load (committed, or kept under ``_rejected/`` when the
    load was refused). ``broken`` reads the offending rows from the same
    files: the report columns as they arrived, and ``rule_names``.
    """

    table: str
    broken: DataFrame
    candidate: DataFrame
    candidate_rows: int
    violating_rows: int
    loaded: bool
    rows_written: int
    commit: str | None
    report_path: str | None = None

    def report(self, *columns: str) -> DataFrame:
        """One row per offending row and broken rule."""
        return self.broken.select(*columns, F.explode("rule_names").alias("rule_name"))


#: Column of the written files with the report of a row, NULL for a valid row.
BROKEN = "_broken"


def validated_append(
    spark: SparkSession,
    candidate: DataFrame,
    contract: Contract,
    path: str,
    *,
    as_of: dt.date,
    parents: Mapping[str, DataFrame] | None = None,
    key_copies: DataFrame | None = None,
    report_columns: tuple[str, ...] | None = None,
) -> LoadResult:
    """Validate ``candidate`` against ``contract`` and append it all-or-nothing.

    Keys are checked against the rows already in the table, so a repeated load
    is refused as a whole. One job flags every row, converts it and writes it
    with the rules it breaks below the table's ``_pending/``
    folder, while Spark's observed metrics count the rows and the violating
    rows of exactly what was written. With no violation the written copy is
    committed by a rename; otherwise it is moved under ``_rejected/``, where
    table reads do not look, together with the violation report
    (``report_columns`` plus ``rule_name``, default the key), which is read
    from the written copy. The data is built and written once either way.
    """
    ensure_table(spark, contract, path)
    existing = read_table(spark, contract, path).select(contract.key.field)
    flagged = flag_violations(
        candidate, contract, as_of=as_of, parents=parents, existing_keys=existing,
        key_copies=key_copies,
    )
    observation = Observation(f"validated-append-{uuid.uuid4().hex}")
    observed = flagged.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_violating(), 1)).alias("violating"),
    )
    cols = report_columns or (contract.key.field,)
    rules = F.struct(*cols, F.col(VIOLATIONS).alias("rule_names"))
    judged = conform(observed, contract, also=[F.when(is_violating(), rules).alias(BROKEN)])
    token = stage(spark, judged, path)
    metrics = observation.get
    n, bad = int(metrics["rows"]), int(metrics["violating"])
    commit = report_path = None
    if bad == 0 and n > 0:
        commit = commit_staged(spark, path, token)
        written = f"{path}/{commit}"
    else:
        rejected = f"{path}/_rejected/{token}"
        written = park_staged(spark, path, token, f"{rejected}/candidate")
        if bad > 0:
            report_path = f"{rejected}/report"
    broken = spark.read.schema(judged.schema).parquet(written).where(F.col(BROKEN).isNotNull()).select(f"{BROKEN}.*")
    result = LoadResult(
        table=contract.table,
        broken=broken,
        candidate=spark.read.schema(target_schema(contract)).parquet(written),
        candidate_rows=n,
        violating_rows=bad,
        loaded=bad == 0,
        rows_written=n if bad == 0 else 0,
        commit=commit,
        report_path=report_path,
    )
    if report_path:
        result.report(*cols).write.parquet(report_path)
    return result
