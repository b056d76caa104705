"""Merging a base extract with attributes from a second source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.joins import left_join_on_key


def enrich(
    base: DataFrame,
    extra: DataFrame,
    key: str,
    take: Sequence[str],
    prefer_extra: Mapping[str, tuple[str, str]] | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Left outer join of ``base`` with ``extra`` on equal non-NULL ``key``.

    Every base row is kept (repeats too); an unmatched base row gets NULL for
    the ``take`` columns of ``extra``; extra rows without a base row are
    dropped, and a key repeated in ``extra`` multiplies its base rows.
    ``prefer_extra`` maps an output column to ``(extra_column, base_column)``:
    the extra value wins when it is not NULL (an empty string is a value),
    otherwise the base value is used.

    Both sides are shuffled on the key (or the smaller one broadcast, when
    adaptive execution measures it small); NULL keys are spread instead of
    piling up in one task. With ``keep_salt`` the join's salt column stays
    on the output, so a later check on the same key needs no new shuffle.
    """
    prefer_extra = dict(prefer_extra or {})
    right = extra.select(F.col(key), *[F.col(c) for c in take])
    joined = left_join_on_key(base, right, key, keep_salt=keep_salt)
    for out, (from_extra, from_base) in prefer_extra.items():
        joined = joined.withColumn(out, F.coalesce(F.col(from_extra), F.col(from_base)))
    return joined


def unmatched(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` of equal non-NULL key.

    A NULL key never matches, so such rows are always returned. The anti
    join keeps them (it only drops rows with a match).
    """
    keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    return left.join(keys, on=key, how="left_anti")


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-NULL key value (a partial-then-final aggregate)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
    )
