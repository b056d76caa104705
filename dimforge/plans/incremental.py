"""Incremental customer loads, batch by batch in extract order.

Each extract batch is loaded all-or-nothing: its candidate rows (its
internal rows merged with the whole external extract) are checked against
the v2 rules, where the key must be unique within the batch and must not
have been committed by an earlier batch. A run processes every batch after
the last one recorded as processed, decides which of them commit (see
``dimforge.operators.sequential``), and then writes them range by range: each
atomic commit holds the rows of some batches and the record that these were
processed. A run that stops half-way keeps the ranges it has committed, and
the next one resumes right after the last recorded batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.conform import conform
from dimforge.operators.joins import drop_salts, left_join_on_key
from dimforge.operators.sequential import first_commits
from dimforge.operators.validate import batch_key_flags, flag_violations, is_violating
from dimforge.plans.dimensions import (
    AS_OF,
    CUSTOMER,
    customer_batch_key_copies,
    customer_candidate,
    internal_country_ids,
    read_external,
    read_internal,
)
from dimforge.plans.quality import CUSTOMER_ROW_BROKEN, VALIDATION_CTES
from dimforge.session import new_scratch_path
from dimforge.sinks.tables import (
    append_atomic,
    discard,
    ensure_table,
    materialize,
    read_meta,
    read_table,
)

FK_COUNTRY = "FK_CUSTOMER_COUNTRY"
PROGRESS = "progress"
PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("candidate_rows", T.LongType()),
    T.StructField("violating_rows", T.LongType()),
    T.StructField("committed", T.BooleanType()),
])


def load_progress(spark: SparkSession, target: str) -> DataFrame:
    """The durable record of processed batches (one row per batch)."""
    return read_meta(spark, target, PROGRESS, PROGRESS_SCHEMA)


def _pending(spark: SparkSession, internal: DataFrame, target: str,
             max_batches: int | None) -> DataFrame | None:
    last = load_progress(spark, target).agg(F.max("batch_id")).first()[0]
    pending = internal if last is None else internal.where(F.col("batch_id") > F.lit(last))
    if max_batches is not None:
        upper = (
            pending.select("batch_id").distinct().orderBy("batch_id").limit(max_batches)
            .agg(F.max("batch_id")).first()[0]
        )
        if upper is None:
            return None
        pending = pending.where(F.col("batch_id") <= F.lit(upper))
    return pending


def incremental_customer_run(
    spark: SparkSession,
    internal: DataFrame,
    external: DataFrame,
    target: str,
    *,
    as_of: dt.date | None = None,
    max_batches: int | None = None,
    batches_per_commit: int = 100,
) -> int:
    """Process the batches after the last processed one; return rows committed.

    ``max_batches`` bounds how many batches one run takes (all by default);
    every ``batches_per_commit`` of them are committed together.
    """
    ensure_table(spark, CUSTOMER, target)
    pending = _pending(spark, internal, target, max_batches)
    if pending is None:
        return 0
    committed_keys = read_table(spark, CUSTOMER, target).select("cust_id")
    candidate = customer_candidate(pending, external, keep=["batch_id"], keep_salt=True)
    # Key checks first, on the join's (cust_id, salt) partitioning: keys
    # repeated within a batch (from per-extract counts) and keys that
    # earlier runs committed.
    flagged = batch_key_flags(candidate, "cust_id", "batch_id",
                              customer_batch_key_copies(pending, external), committed_keys)
    flagged = flag_violations(
        flagged, CUSTOMER, as_of=as_of, skip=["primary_key"],
        parents={FK_COUNTRY: internal_country_ids(internal)},
    )
    flagged = flagged.withColumn(
        "static_bad", is_violating() | F.col("dup") | F.col("prior"))
    run = new_scratch_path(spark, "incremental")
    snapshot = materialize(spark, drop_salts(flagged.drop("dup", "prior")),
                           f"{run}/candidate")

    batches = snapshot.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        (F.count(F.when(F.col("static_bad"), 1)) == 0).alias("ok"),
    )
    pairs = snapshot.where(F.col("cust_id").isNotNull()).select(
        F.col("cust_id").alias("group"), "batch_id", F.col("batch_id").alias("value")
    ).distinct()
    decisions = materialize(
        spark, first_commits(pairs, batches.select("batch_id", "ok")), f"{run}/decisions")

    # A row also breaks the key when an earlier batch of this run
    # committed it. Only keys present in two or more batches can be hit.
    multi = pairs.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    commit_of = (
        pairs.join(multi.select("group"), "group", "left_semi")
        .join(decisions.where(F.col("committed")).select("batch_id"), "batch_id", "left_semi")
        .select(F.col("group").alias("cust_id"), F.col("batch_id").alias("commit_batch"))
    )
    judged = left_join_on_key(snapshot, commit_of, "cust_id").withColumn(
        "violating",
        F.col("static_bad")
        | F.coalesce(F.col("commit_batch") < F.col("batch_id"), F.lit(False)),
    )
    progress = (
        judged.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("candidate_rows"),
            F.count(F.when(F.col("violating"), 1)).alias("violating_rows"))
        .join(decisions, "batch_id")
        .select(F.col("batch_id").cast("bigint"), F.col("candidate_rows").cast("bigint"),
                F.col("violating_rows").cast("bigint"), "committed")
    )
    progress = materialize(spark, progress, f"{run}/progress")
    rows = snapshot.join(decisions.where(F.col("committed")).select("batch_id"), "batch_id", "left_semi")
    # Ordered by batch, so each range below reads little more than its own rows.
    rows = materialize(spark, rows.repartitionByRange("batch_id", "cust_id"), f"{run}/rows")
    # One row per extract batch, that is one per day.
    done = progress.select("batch_id", "committed", "candidate_rows").orderBy("batch_id").collect()
    for at in range(0, len(done), batches_per_commit):
        part = done[at : at + batches_per_commit]
        within = F.col("batch_id").between(part[0].batch_id, part[-1].batch_id)
        append_atomic(spark, conform(rows.where(within), CUSTOMER), target, meta={PROGRESS: progress.where(within)})
    discard(spark, run)
    return sum(r.candidate_rows for r in done if r.committed)


def incremental_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load CUSTOMER batch by batch from empty; one row per processed batch."""
    target = f"{new_scratch_path(spark, 'incremental-target')}/CUSTOMER"
    incremental_customer_run(spark, read_internal(spark, folder, extra=["batch_id"]),
                             read_external(spark, folder), target, as_of=AS_OF)
    return load_progress(spark, target)


# Reference SQL of the incremental load from empty: a recursive walk over the
# batches in order, carrying the committed keys that other batches also hold
# (no other key can be hit). A row violates when it breaks a row rule or the
# foreign key (all internal country ids), when its key repeats within its
# batch, or when an earlier batch committed it.
INCREMENTAL_CUSTOMER_LOAD_SQL = VALIDATION_CTES.replace(
    "i.cust_state_province, i.country_id,", "i.cust_state_province, i.country_id, i.batch_id,"
).replace("WITH country AS", "WITH RECURSIVE country AS", 1) + f""", checked AS (
  SELECT batch_id, cust_id,
         {CUSTOMER_ROW_BROKEN}
         OR (country_id IS NOT NULL AND country_id NOT IN
             (SELECT country_id FROM cust_internal WHERE country_id IS NOT NULL))
         OR (cust_id IS NOT NULL AND count(*) OVER (PARTITION BY cust_id, batch_id) > 1) AS bad
  FROM customer
), shared AS (
  SELECT cust_id FROM checked WHERE cust_id IS NOT NULL
  GROUP BY cust_id HAVING count(DISTINCT batch_id) > 1
), per AS (
  SELECT row_number() OVER (ORDER BY batch_id) AS seq, batch_id, n, bad_rows, rows, keys
  FROM (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE bad) AS bad_rows,
               list({{'k': cust_id, 'bad': bad}})
                 FILTER (WHERE cust_id IN (SELECT cust_id FROM shared) AND NOT bad) AS rows,
               list(cust_id) FILTER (WHERE cust_id IN (SELECT cust_id FROM shared)) AS keys
        FROM checked GROUP BY batch_id)
), walk AS (
  SELECT 0::BIGINT AS seq, NULL::BIGINT AS batch_id, 0::BIGINT AS n, 0::BIGINT AS bad,
         []::BIGINT[] AS taken
  UNION ALL
  SELECT p.seq, p.batch_id, p.n,
         p.bad_rows + len(list_filter(coalesce(p.rows, []), lambda r: list_contains(w.taken, r.k))),
         CASE WHEN p.bad_rows
                   + len(list_filter(coalesce(p.rows, []), lambda r: list_contains(w.taken, r.k))) = 0
              THEN list_concat(w.taken, coalesce(p.keys, [])) ELSE w.taken END
  FROM walk w JOIN per p ON p.seq = w.seq + 1
)
SELECT batch_id, n::BIGINT AS candidate_rows, bad::BIGINT AS violating_rows, bad = 0 AS committed
FROM walk WHERE seq > 0
"""
