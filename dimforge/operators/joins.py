"""Join helpers that keep hot NULL keys from landing in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NULL-keyed rows are spread over this many salt values. NULL never equals
# anything, so where such a row lands does not change the result; spreading
# them only stops a mass of NULL keys from hashing into one shuffle partition.
NULL_KEY_SPREAD = 4096

# Prefix of salt columns. A salt belongs to the key it was made for (the
# column is named after it); a join output that keeps it stays partitioned by
# (key, salt), so a later join on the same key reuses that partitioning.
SALT = "__salt_"


def salt_column(keys: Sequence[str]) -> str:
    return SALT + "_".join(keys)


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _right_salt(keys: Sequence[str]) -> Column:
    # Always 0 for a key that can match; written as an expression of the key
    # (not a literal) so the optimizer keeps it as a join key.
    return F.when(_any_null(keys), F.lit(-1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def drop_salts(df: DataFrame) -> DataFrame:
    """``df`` without salt columns (before writing it anywhere)."""
    return df.drop(*[c for c in df.columns if c.startswith(SALT)])


def with_null_salt(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Add the salt of ``key`` to ``df`` (0 for non-NULL keys).

    The salt is taken from the row's position, so it must be added right on
    a file scan, where a recomputed task sees its rows in the same order:
    the salt, and the partition a NULL-keyed row is shuffled to, are then the
    same on every attempt. Rows of a stream have no position; a hash of their
    values takes its place.
    """
    position = F.xxhash64(*df.columns) if df.isStreaming else F.monotonically_increasing_id()
    keys = [key] if isinstance(key, str) else list(key)
    return df.withColumn(
        salt_column(keys),
        F.when(_any_null(keys), F.pmod(position, F.lit(NULL_KEY_SPREAD)) + 1)
        .otherwise(F.lit(0).cast("bigint")),
    )


def left_join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    keep_salt: bool = False,
) -> DataFrame:
    """Left outer equi-join where a NULL key never matches.

    Rows whose key is NULL are given distinct salt values, so the shuffle of
    the join does not send all of them to one task. The right side gets salt
    0 for every non-NULL key, so matches are exactly those of ``key = key``.
    If ``left`` already carries the salt of the same key it is reused.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salt = salt_column(keys)
    salted_left = left if salt in left.columns else with_null_salt(left, keys)
    salted_right = right.withColumn(salt, _right_salt(keys))
    joined = salted_left.join(salted_right, keys + [salt], "left")
    return joined if keep_salt else joined.drop(salt)


def keyed_flag(left: DataFrame, keys: DataFrame, key: str, flag: str,
               also: Sequence[str] = ()) -> DataFrame:
    """Add boolean ``flag``: whether the row's non-NULL ``key`` (together with
    the columns ``also``) is in ``keys``.

    ``keys`` must hold each key at most once (callers pass an aggregate). A
    salt of ``key`` on ``left`` is reused and kept: the join is then on the
    key, its salt and ``also``, which the partitioning of ``left`` by (key,
    salt) already satisfies, so several flags on one key shuffle only the
    small key sets, never ``left`` again.
    """
    on = [key, *also]
    marked = keys.select(*on).withColumn(flag, F.lit(True))
    salt = salt_column([key])
    if salt in left.columns:
        marked = marked.withColumn(salt, _right_salt([key]))
        joined = left.join(marked, on + [salt], "left")
    else:
        joined = left_join_on_key(left, marked, on)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# Key sets up to this many rows are broadcast to a join: at 8 to 16 bytes a
# key, a few tens of megabytes on every executor at most.
BROADCAST_MAX_KEYS = 2_000_000


def checked_broadcast(keys: DataFrame, max_rows: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """``keys`` written once to the shared scratch folder, broadcast when small.

    The row count is read from the written files' footers, so the size check
    costs no second pass; above ``max_rows`` the join strategy is left to the
    planner. Use it for sets bounded by nature (the ids of a small dimension),
    so a join with a large table does not shuffle the large side.
    """
    from dimforge.session import new_scratch_path
    from dimforge.sinks.tables import materialize

    spark = keys.sparkSession
    written = materialize(spark, keys, new_scratch_path(spark, "keys"))
    return F.broadcast(written) if written.count() <= max_rows else written
