"""Batch-ordered commit decisions, computed set-based.

Loads that process extract batches in order have a chain of dependencies:
batch ``b`` may commit only if no earlier *committed* batch took a key it
needs. Processing the batches one Spark job at a time would cost one job per
batch. Instead, the decisions for a whole range of batches are found as a
fixpoint over (group, batch, value) pairs:

* a batch that fails its own checks never commits;
* a batch whose groups appear in no other batch commits if its checks pass;
* the rest are *contested*. In each round, a contested batch is blocked when
  an earlier committed batch holds one of its groups with another value, and
  commits when no earlier undecided batch holds one of its groups with
  another value. Batches that agree on a group's value never wait on each
  other, so a group every batch carries the same way adds no rounds.

Each round decides at least the earliest undecided batch, so the loop ends;
in practice a round or two suffices, since keys repeat across few batches.
Only pairs of groups present in two or more batches take part in the rounds,
and a window over one group sees at most one row per batch, so a group held
by a third of all rows is still a short window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import checkpoint_root

COMMITTED, BLOCKED, UNDECIDED = "C", "X", "U"


def first_commits(pairs: DataFrame, batches: DataFrame) -> DataFrame:
    """Decide which batches commit, in ``batch_id`` order.

    ``pairs`` holds (``group``, ``batch_id``, ``value``): each group a batch
    touches, once per batch, with the value it would commit (a batch
    conflicts with an earlier commit of the same group only if the values
    differ; give every batch its own value to make any repeat a conflict).
    ``batches`` holds (``batch_id``, ``ok``): whether the batch passes its own
    checks. Returns (``batch_id``, ``committed``).
    """
    checkpoint_root(pairs.sparkSession)
    ok_pairs = pairs.join(batches.where(F.col("ok")).select("batch_id"), "batch_id", "left_semi")
    contested_groups = (
        ok_pairs.groupBy("group").agg(F.count_distinct("value").alias("n"))
        .where(F.col("n") > 1).select("group")
    )
    contested = ok_pairs.join(contested_groups, "group", "left_semi").checkpoint()
    contested_batches = contested.select("batch_id").distinct().withColumn("contested", F.lit(True))
    status = (
        batches.join(contested_batches, "batch_id", "left")
        .select(
            "batch_id",
            F.when(~F.col("ok"), F.lit(BLOCKED))
            .when(F.col("contested"), F.lit(UNDECIDED))
            .otherwise(F.lit(COMMITTED)).alias("status"),
        )
        .checkpoint()
    )
    earlier = Window.partitionBy("group").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    while status.where(F.col("status") == UNDECIDED).limit(1).count():
        def differs(state: str) -> F.Column:
            # Whether an earlier batch in ``state`` holds the group with
            # another value: the smallest or the largest such value differs.
            v = F.when(F.col("status") == state, F.col("value"))
            lo, hi = F.min(v).over(earlier), F.max(v).over(earlier)
            return F.coalesce((lo != F.col("value")) | (hi != F.col("value")), F.lit(False))

        judged = (
            contested.join(status, "batch_id")
            .withColumn("blocked", differs(COMMITTED))
            .withColumn("waiting", differs(UNDECIDED))
            .where(F.col("status") == UNDECIDED)
            .groupBy("batch_id")
            .agg(F.max("blocked").alias("blocked"), F.max("waiting").alias("waiting"))
        )
        status = (
            status.join(judged, "batch_id", "left")
            .select(
                "batch_id",
                F.when(F.col("status") != UNDECIDED, F.col("status"))
                .when(F.col("blocked"), F.lit(BLOCKED))
                .when(~F.col("waiting"), F.lit(COMMITTED))
                .otherwise(F.lit(UNDECIDED)).alias("status"),
            )
            .checkpoint()
        )
    return status.select("batch_id", (F.col("status") == COMMITTED).alias("committed"))
