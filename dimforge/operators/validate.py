"""Set-based enforcement of a contract over a candidate DataFrame.

A candidate carries the target columns under their lower-case names, holding
the values *as they arrive* (before conversion). Every rule is judged in one
pass that adds a ``violations`` column: the array of names of the rules the
row breaks. Row rules are plain column expressions; the key rules need one
aggregation (primary key) and one join per foreign key. Reports explode that
array, so a row breaking three rules gives three report rows and repeated
candidate rows give repeated report rows.

Semantics:

* ``NOT_NULL`` judges the value before conversion.
* ``LENGTH`` counts code points after removing trailing blanks; NULL passes.
* ``TYPE`` breaks when a non-NULL value does not survive conversion.
* checks see the converted value and break only when their predicate is
  false, so NULL passes.
* the primary key breaks for every row whose non-NULL key occurs on two or
  more candidate rows, or is already present in the target.
* a foreign key breaks for a non-NULL value absent from the parent keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.contract import Contract, Rule
from dimforge.functions.conversion import conformed, fits
from dimforge.functions.rules import check_broken
from dimforge.functions.text import trimmed_length
from dimforge.operators.joins import (
    SALT,
    checked_broadcast,
    keyed_flag,
    left_join_on_key,
    salt_column,
)

VIOLATIONS = "violations"
ROW_RULE_KINDS = ("not_null", "length", "type", "check")


def row_rule_expr(contract: Contract, rule: Rule, as_of: dt.date) -> Column:
    """A boolean column: does the row break ``rule``? (row rules only)."""
    if rule.kind == "not_null":
        return F.col(contract.column(rule.column).field).isNull()
    if rule.kind == "length":
        spec = contract.column(rule.column)
        return F.coalesce(trimmed_length(F.col(spec.field)) > F.lit(spec.max_length), F.lit(False))
    if rule.kind == "type":
        return ~fits(contract.column(rule.column))
    if rule.kind == "check":
        ck = contract.check(rule.name)
        return check_broken(ck, conformed(contract.column(ck.column)), as_of)
    raise ValueError(f"{rule.name} is not a row rule")


def _selected(contract: Contract, only: Iterable[str] | None, skip: Iterable[str]) -> list[Rule]:
    only_set = set(only) if only is not None else None
    skip_set = set(skip)
    chosen = []
    for r in contract.rules():
        if only_set is not None and r.name not in only_set and r.kind not in only_set:
            continue
        if r.name in skip_set or r.kind in skip_set:
            continue
        chosen.append(r)
    return chosen


def primary_key_duplicates(candidate: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values carried by two or more rows, with their copy count.

    A grouped count: Spark counts partially before the shuffle, so a key held
    by a third of all rows still moves only one row per task.
    """
    return (
        candidate.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def flag_violations(
    candidate: DataFrame,
    contract: Contract,
    *,
    as_of: dt.date,
    parents: Mapping[str, DataFrame] | None = None,
    existing_keys: DataFrame | None = None,
    only: Iterable[str] | None = None,
    skip: Iterable[str] = (),
    key_copies: DataFrame | None = None,
    output: str = VIOLATIONS,
) -> DataFrame:
    """Add the ``violations`` array naming every rule each row breaks.

    ``parents`` maps a foreign-key rule name to a one-column DataFrame of the
    parent key values; a foreign key without a parent is skipped. Parent keys
    are written once and broadcast when their count is small, so the check
    does not shuffle the candidate.
    ``existing_keys`` holds the keys already in the target (one column), so
    an append cannot repeat them. ``only``/``skip`` select rules by name or
    kind. ``key_copies`` (key, ``copies``) may supply the number of rows per
    non-NULL key when it is cheaper to derive than by grouping the candidate
    (for a join result, from the per-key counts of its inputs). ``output``
    names the added column.
    """
    rules = _selected(contract, only, skip)
    parents = dict(parents or {})
    flagged = candidate
    parts: list[Column] = []
    key_field = contract.key.field
    for rule in rules:
        if rule.kind in ROW_RULE_KINDS:
            parts.append(F.when(row_rule_expr(contract, rule, as_of), F.lit(rule.name)))
        elif rule.kind == "primary_key":
            if key_copies is not None:
                dups = key_copies.where(F.col("copies") > 1).select(key_field)
            else:
                dups = primary_key_duplicates(candidate, key_field).select(key_field)
            if existing_keys is not None:
                prior = existing_keys.select(
                    F.col(existing_keys.columns[0]).cast(candidate.schema[key_field].dataType)
                    .alias(key_field)
                )
                dups = dups.unionByName(prior).distinct()
                if salt_column([key_field]) not in candidate.columns:
                    # The candidate would be shuffled for this join alone.
                    dups = checked_broadcast(dups)
            flagged = keyed_flag(flagged, dups, key_field, "__pk_broken")
            parts.append(F.when(F.col("__pk_broken"), F.lit(rule.name)))
        elif rule.kind == "foreign_key":
            parent = parents.get(rule.name)
            if parent is None:
                continue
            fk_field = contract.column(rule.column).field
            flag = f"__fk_ok_{len(parts)}"
            keys = checked_broadcast(parent.select(
                F.col(parent.columns[0]).cast(candidate.schema[fk_field].dataType).alias(fk_field)
            ).where(F.col(fk_field).isNotNull()).distinct())
            flagged = keyed_flag(flagged, keys, fk_field, flag)
            parts.append(
                F.when(F.col(fk_field).isNotNull() & ~F.col(flag), F.lit(rule.name))
            )
    if parts:
        arr = F.array_compact(F.array(*parts))
    else:
        arr = F.array().cast("array<string>")
    out = flagged.withColumn(output, arr)
    helpers = [c for c in out.columns
               if c.startswith("__pk_broken") or c.startswith("__fk_ok_")
               or (c.startswith(SALT) and c not in candidate.columns)]
    return out.drop(*helpers)


def batch_key_flags(
    candidate: DataFrame,
    key: str,
    batch: str,
    batch_copies: DataFrame,
    prior_keys: DataFrame,
) -> DataFrame:
    """Add ``dup`` (the key sits on two or more rows of its batch) and
    ``prior`` (the key is already committed).

    ``batch_copies`` holds (key, batch, ``copies``). Both facts are folded
    into one table with a row per key (the batches where it repeats, at most
    one entry per batch, and whether it is committed) and joined once on the
    key. When ``candidate`` carries the salt of the key, the join reuses its
    partitioning and the candidate is not shuffled again.
    """
    dup_batches = (
        batch_copies.where(F.col("copies") > 1)
        .groupBy(key).agg(F.collect_set(batch).alias("__dup_batches"))
    )
    prior = prior_keys.select(key).where(F.col(key).isNotNull()).distinct() \
        .withColumn("__prior", F.lit(True))
    info = dup_batches.join(prior, key, "full_outer")
    had_salt = salt_column([key]) in candidate.columns
    joined = left_join_on_key(candidate, info, key, keep_salt=had_salt)
    return (
        joined.withColumn("dup", F.coalesce(F.array_contains("__dup_batches", F.col(batch)),
                                            F.lit(False)))
        .withColumn("prior", F.coalesce(F.col("__prior"), F.lit(False)))
        .drop("__dup_batches", "__prior")
    )


def violation_report(flagged: DataFrame, *columns: str) -> DataFrame:
    """One row per row and broken rule: the given columns plus ``rule_name``."""
    return flagged.select(*columns, F.explode(VIOLATIONS).alias("rule_name"))


def violation_counts(flagged: DataFrame) -> DataFrame:
    """Per rule name, the number of rows breaking it."""
    return (
        flagged.select(F.explode(VIOLATIONS).alias("rule_name"))
        .groupBy("rule_name")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def is_violating() -> Column:
    return F.size(F.col(VIOLATIONS)) > 0
