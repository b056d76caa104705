"""Referential actions on a parent and a child table.

``delete_restrict`` refuses a delete while children still refer to any of
the keys (ON DELETE NO ACTION); ``rekey_cascade`` changes parent keys and
moves the children with them in one step (ON UPDATE CASCADE). The report
functions judge many numbered requests at once with joins and grouped
counts, each request against the unchanged tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A request table with at most this many rows is broadcast to the joins.
BROADCAST_MAX_ROWS = 100_000


class DeleteRestricted(RuntimeError):
    pass


class InvalidKeyMap(RuntimeError):
    pass


def bounded_broadcast(df: DataFrame, rows_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when ``rows_bound`` (a proven upper bound of its rows)
    is small; otherwise leave the join strategy to the planner."""
    return F.broadcast(df) if rows_bound <= max_rows else df


# ------------------------------------------------------------ one request
def delete_restrict(parent: DataFrame, child: DataFrame, key: str, fk: str,
                    keys: DataFrame) -> DataFrame:
    """The parent without ``keys``, or :class:`DeleteRestricted` if any child
    row still refers to one of them. Nothing changes when the delete is refused."""
    wanted = keys.select(F.col(keys.columns[0]).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    blocked = child.select(fk).join(wanted, fk, "left_semi").limit(1).count()
    if blocked:
        raise DeleteRestricted("children still refer to the keys to delete")
    gone = wanted.select(F.col(fk).alias(key))
    return parent.join(gone, key, "left_anti")


def rekey_cascade(parent: DataFrame, child: DataFrame, key: str, fk: str,
                  key_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``key_map`` (``old_id``, ``new_id``) to parent keys and child
    references in a single step, so swaps and chains work.

    The map is checked first: a repeated old id, a NULL new id, or a mapping
    that makes two parent keys equal raises :class:`InvalidKeyMap`, and
    neither table changes.
    """
    m = key_map.select("old_id", "new_id")
    req = m.withColumn("request_id", F.lit(0).cast("bigint"))
    verdict = rekey_report(parent.select(F.col(key).alias("key")),
                           child.groupBy(F.col(fk).alias("key")).agg(F.count(F.lit(1)).alias("rows")),
                           req.select("request_id", F.col("old_id"), F.col("new_id"))).first()
    if verdict is not None and not verdict["valid"]:
        raise InvalidKeyMap(verdict["reason"])
    pm = m.select(F.col("old_id").alias(key), F.col("new_id").alias("__new"))
    new_parent = parent.join(F.broadcast(pm), key, "left").withColumn(
        key, F.coalesce(F.col("__new"), F.col(key))).drop("__new").select(*parent.columns)
    cm = m.select(F.col("old_id").alias(fk), F.col("new_id").alias("__new"))
    new_child = child.join(F.broadcast(cm), fk, "left").withColumn(
        fk, F.coalesce(F.col("__new"), F.col(fk))).drop("__new").select(*child.columns)
    return new_parent, new_child


# ------------------------------------------------------------ many requests
def delete_report(parent_keys: DataFrame, child_counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: ids requested, child rows blocking, blocked, parents deleted.

    ``parent_keys`` (``key``), ``child_counts`` (``key``, ``rows``) and
    ``requests`` (``request_id``, ``key``). A repeated id counts once; NULL
    ids are ignored; an id unknown to the parent removes nothing.
    """
    ids = requests.where(F.col("key").isNotNull()).distinct()
    judged = (
        ids.join(child_counts, "key", "left")
        .join(parent_keys.withColumn("known", F.lit(True)), "key", "left")
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("requested"),
             F.coalesce(F.sum("rows"), F.lit(0)).alias("blocking_rows"),
             F.count(F.when(F.col("known"), 1)).alias("known"))
    )
    every = requests.select("request_id").distinct()
    return every.join(judged, "request_id", "left").select(
        F.col("request_id").cast("bigint"),
        F.coalesce(F.col("requested"), F.lit(0)).cast("bigint").alias("requested"),
        F.coalesce(F.col("blocking_rows"), F.lit(0)).cast("bigint").alias("blocking_rows"),
        (F.coalesce(F.col("blocking_rows"), F.lit(0)) > 0).alias("blocked"),
        F.when(F.coalesce(F.col("blocking_rows"), F.lit(0)) > 0, F.lit(0))
        .otherwise(F.coalesce(F.col("known"), F.lit(0))).cast("bigint").alias("deleted_countries"),
    )


def rekey_report(parent_keys: DataFrame, child_counts: DataFrame, key_map: DataFrame) -> DataFrame:
    """Per request of ``key_map`` (``request_id``, ``old_id``, ``new_id``):
    whether it is valid, why not, and how many parents and children move.

    Reasons, first applicable: ``repeated_old_id``, ``null_new_id``,
    ``collision`` (after mapping, two parent keys are equal). Old ids unknown
    to the parent are ignored. The map applies in one step, so a swap or a
    chain is valid.
    """
    basic = key_map.groupBy("request_id").agg(
        F.count("old_id").alias("n_old"),
        F.count_distinct("old_id").alias("n_distinct_old"),
        F.count(F.when(F.col("new_id").isNull(), 1)).alias("n_null_new"),
    )
    pk = parent_keys.select(F.col("key"))
    known = key_map.join(pk.withColumnRenamed("key", "old_id"), "old_id", "inner")
    moved_away = known.select("request_id", F.col("old_id").alias("new_id"),
                              F.lit(True).alias("vacated")).distinct()
    targets = (
        known.where(F.col("new_id").isNotNull())
        .join(pk.select(F.col("key").alias("new_id"), F.lit(True).alias("taken")), "new_id", "left")
        .join(moved_away, ["request_id", "new_id"], "left")
    )
    collisions = targets.groupBy("request_id").agg(
        (F.count("new_id") - F.count_distinct("new_id")).alias("dup_targets"),
        F.count(F.when(F.col("taken") & F.col("vacated").isNull(), 1)).alias("onto_staying"),
    )
    changed = known.where(F.col("new_id").isNotNull() & (F.col("new_id") != F.col("old_id")))
    moves = (
        changed.join(child_counts.withColumnRenamed("key", "old_id"), "old_id", "left")
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("changed"),
             F.coalesce(F.sum("rows"), F.lit(0)).alias("moved"))
    )
    out = basic.join(collisions, "request_id", "left").join(moves, "request_id", "left")
    reason = (
        F.when(F.col("n_old") > F.col("n_distinct_old"), F.lit("repeated_old_id"))
        .when(F.col("n_null_new") > 0, F.lit("null_new_id"))
        .when((F.coalesce(F.col("dup_targets"), F.lit(0)) > 0)
              | (F.coalesce(F.col("onto_staying"), F.lit(0)) > 0), F.lit("collision"))
    )
    return out.select(
        F.col("request_id").cast("bigint"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.coalesce(F.col("changed"), F.lit(0))).otherwise(0)
        .cast("bigint").alias("countries_changed"),
        F.when(reason.isNull(), F.coalesce(F.col("moved"), F.lit(0))).otherwise(0)
        .cast("bigint").alias("customers_moved"),
    )
