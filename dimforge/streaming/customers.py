"""Customer loads and monitoring over a stream of internal extract rows.

The internal extract arrives as a stream; the external extract is a static
table each row is merged with. The load decides per micro-batch which rows
to accept, which is exactly what processing the extract batch by batch
(``batch_id`` ascending) would accept: a row is accepted when it breaks no
rule, its key is unique within its extract batch, and no earlier batch
accepted the key. Accepted rows, quarantined rows (with the names of the
rules they break) are written in one atomic commit that is named for the
micro-batch, so a replayed one is recognised and skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.conform import conform
from dimforge.operators.joins import SALT, checked_broadcast, drop_salts, left_join_on_key
from dimforge.operators.validate import (
    ROW_RULE_KINDS,
    VIOLATIONS,
    batch_key_flags,
    flag_violations,
    is_violating,
)
from dimforge.plans.dimensions import (
    AS_OF,
    CUSTOMER,
    CUSTOMER_FIELDS,
    INTERNAL,
    INTERNAL_FIELDS,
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
    is_committed,
    materialize,
    read_commits,
    read_table,
)
from dimforge.sources.staging import staging_path
from dimforge.streaming.sources import foreach_batch_to_end, micro_batch_label, read_stream

FK_COUNTRY = "FK_CUSTOMER_COUNTRY"
PK_CUSTOMER = "PK_CUSTOMER"
QUARANTINE = "quarantine"


def check_customers(
    candidate: DataFrame, parent_keys: DataFrame, prior_keys: DataFrame,
    as_of: dt.date | None = None, batch_copies: DataFrame | None = None,
) -> DataFrame:
    """Flag each candidate row: ``violations`` (row rules and foreign key),
    ``dup`` (key repeated within its batch), ``prior`` (key accepted before,
    in ``prior_keys``) and ``ok`` (none of these).

    ``candidate`` carries ``batch_id``. ``batch_copies`` (``cust_id``,
    ``batch_id``, ``copies``) may supply the candidate rows per key and
    batch; by default they are counted from the candidate.
    """
    if batch_copies is None:
        batch_copies = (
            candidate.where(F.col("cust_id").isNotNull())
            .groupBy("cust_id", "batch_id").agg(F.count(F.lit(1)).alias("copies"))
        )
    flagged = batch_key_flags(candidate, "cust_id", "batch_id", batch_copies, prior_keys)
    flagged = flag_violations(flagged, CUSTOMER, as_of=as_of, skip=["primary_key"],
                              parents={FK_COUNTRY: parent_keys})
    return flagged.withColumn("ok", ~is_violating() & ~F.col("dup") & ~F.col("prior"))


def accept_first(checked: DataFrame) -> DataFrame:
    """Accept, per key, the ``ok`` row of the earliest batch; list rule names.

    The key rule breaks for a row whose key repeats within its batch, was
    accepted before, or is accepted by an earlier batch of ``checked``. The
    earliest batch per key is a grouped minimum, aggregated partially before
    its shuffle, so a key held by a third of all rows moves one row per task.
    Only keys with later rows are looked up; while they are few, ``checked``
    itself is not shuffled.
    """
    batches = checked.groupBy("cust_id").agg(
        F.min(F.when(F.col("ok"), F.col("batch_id"))).alias("accept_batch"), F.max("batch_id").alias("last_batch")
    )
    # Keys with rows after the batch that accepts them. Of any other key, the
    # row that is ``ok`` is the one to accept.
    seen_again = batches.where(F.col("accept_batch") < F.col("last_batch")).drop("last_batch")
    judged = left_join_on_key(checked, checked_broadcast(seen_again), "cust_id")
    key_broken = (
        F.col("dup") | F.col("prior")
        | F.coalesce(F.col("accept_batch") < F.col("batch_id"), F.lit(False))
    )
    return judged.select(
        *[c for c in judged.columns
          if c not in ("ok", "dup", "prior", "accept_batch", VIOLATIONS)
          and not c.startswith(SALT)],
        (F.col("ok") & (F.col("batch_id") == F.coalesce("accept_batch", "batch_id"))).alias("accepted"),
        F.when(key_broken, F.array_union(F.col(VIOLATIONS), F.array(F.lit(PK_CUSTOMER))))
        .otherwise(F.col(VIOLATIONS)).alias("rule_names"),
    )


def load_customer_micro_batch(
    micro: DataFrame, epoch: int, external: DataFrame, parent_keys: DataFrame, target: str,
    as_of: dt.date | None = None,
) -> None:
    """Accept or quarantine the rows of one micro-batch, in one commit."""
    spark = micro.sparkSession
    ensure_table(spark, CUSTOMER, target)
    label = micro_batch_label(spark, epoch)
    if is_committed(spark, target, label):
        return
    prior = read_table(spark, CUSTOMER, target).select("cust_id")
    candidate = customer_candidate(micro, external, keep=["batch_id"], keep_salt=True)
    checked = check_customers(candidate, parent_keys, prior, as_of,
                              customer_batch_key_copies(micro, external))
    scratch = new_scratch_path(spark, "stream-customer")
    snapshot = materialize(spark, drop_salts(checked), scratch)
    judged = accept_first(snapshot)
    accepted = conform(judged.where(F.col("accepted")), CUSTOMER)
    quarantined = judged.where(~F.col("accepted")).select(*CUSTOMER_FIELDS, "batch_id",
                                                          "rule_names")
    append_atomic(spark, accepted, target, meta={QUARANTINE: quarantined}, label=label)
    discard(spark, scratch)


def stream_customer_load(
    spark: SparkSession, internal_path: str, external: DataFrame, parent_keys: DataFrame,
    target: str, checkpoint: str, as_of: dt.date | None = None,
) -> None:
    """Run the streaming customer load over everything available now."""
    stream = read_stream(spark, internal_path, INTERNAL_FIELDS + ["batch_id"])

    def process(micro: DataFrame, epoch: int) -> None:
        load_customer_micro_batch(micro, epoch, external, parent_keys, target, as_of)

    foreach_batch_to_end(stream, process, checkpoint)


def customer_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the internal extract into CUSTOMER; return the accepted rows."""
    run = new_scratch_path(spark, "customer-stream")
    internal = read_internal(spark, folder)
    stream_customer_load(
        spark, staging_path(folder, INTERNAL), read_external(spark, folder),
        internal_country_ids(internal), f"{run}/CUSTOMER", f"{run}/_checkpoint", AS_OF,
    )
    return read_table(spark, CUSTOMER, f"{run}/CUSTOMER")


# ------------------------------------------------------------- monitoring
def row_rule_counts(candidate: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Running counts of candidate rows per broken row rule (streaming-safe)."""
    flagged = flag_violations(candidate, CUSTOMER, as_of=as_of, only=ROW_RULE_KINDS)
    return (
        flagged.select(F.explode(VIOLATIONS).alias("rule_name"))
        .groupBy("rule_name").agg(F.count(F.lit(1)).alias("violations"))
    )


def latest_snapshot(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The result a complete-mode stream committed last (see ``write_snapshots``)."""
    return read_commits(spark, folder, schema, newest_only=True)


def commit_snapshot(micro: DataFrame, epoch: int, out: str) -> bool:
    """Commit one epoch's complete result.

    An epoch replayed after a failure is recognised by the name of its commit
    and not written twice. Returns whether it was written.
    """
    spark = micro.sparkSession
    label = micro_batch_label(spark, epoch)
    if is_committed(spark, out, label):
        return False
    append_atomic(spark, micro, out, label=label)
    return True


def write_snapshots(result: DataFrame, out: str, checkpoint: str) -> None:
    """Run a complete-mode aggregation to the end, committing each result.

    The aggregation state lives in the checkpoint, so the counts survive a
    restart, and the newest committed epoch is the current result.
    """
    def process(micro: DataFrame, epoch: int) -> None:
        commit_snapshot(micro, epoch, out)

    foreach_batch_to_end(result, process, checkpoint, output_mode="complete")


VIOLATION_COUNT_SCHEMA = T.StructType([
    T.StructField("rule_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def stream_rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per row rule, the candidate rows breaking it, counted as rows stream in."""
    run = new_scratch_path(spark, "rule-counts-stream")
    stream = read_stream(spark, staging_path(folder, INTERNAL), INTERNAL_FIELDS + ["batch_id"])
    candidate = customer_candidate(stream, read_external(spark, folder))
    write_snapshots(row_rule_counts(candidate, AS_OF), f"{run}/counts", f"{run}/_checkpoint")
    return latest_snapshot(spark, f"{run}/counts", VIOLATION_COUNT_SCHEMA)


# ------------------------------------------------------------ reference SQL
# The running counts end equal to the row-rule counts of a full validation.
STREAM_RULE_VIOLATION_COUNTS_SQL = VALIDATION_CTES + """
SELECT rule_name, count(*)::BIGINT AS violations FROM customer_report
WHERE rule_name NOT IN ('PK_CUSTOMER', 'FK_CUSTOMER_COUNTRY')
GROUP BY rule_name
"""

# Reference SQL of the stream load into an empty CUSTOMER: a row is accepted
# when it breaks no row rule or the foreign key (all internal country ids),
# its key sits on one row of its batch, and no earlier batch has such a row
# for the key.
CUSTOMER_STREAM_LOAD_SQL = VALIDATION_CTES.replace(
    "i.cust_state_province, i.country_id,", "i.cust_state_province, i.country_id, i.batch_id,"
) + f""", checked AS (
  SELECT *,
         cust_id IS NOT NULL
         AND NOT {CUSTOMER_ROW_BROKEN}
         AND (country_id IS NULL OR country_id IN
              (SELECT country_id FROM cust_internal WHERE country_id IS NOT NULL))
         AND count(*) OVER (PARTITION BY cust_id, batch_id) = 1 AS ok
  FROM customer
), ranked AS (
  SELECT *, min(CASE WHEN ok THEN batch_id END) OVER (PARTITION BY cust_id) AS first_ok
  FROM checked
)
SELECT TRY_CAST(cust_id AS INTEGER) AS cust_id, cust_first_name, cust_last_name, cust_gender,
       cust_main_phone_number, cust_email, cust_street_address, cust_postal_code,
       cust_city, cust_state_province, TRY_CAST(country_id AS INTEGER) AS country_id,
       TRY_CAST(cust_year_of_birth AS INTEGER) AS cust_year_of_birth,
       cust_marital_status, cust_income_level,
       TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) AS cust_credit_limit
FROM ranked WHERE ok AND batch_id = first_ok
"""
