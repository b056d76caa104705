"""Boolean expressions that say whether a named check is broken."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.contract import Check

# Collation that ignores letter case and trailing blanks, as a
# case-insensitive host database would compare.
FOLD_CASE_RTRIM = "UTF8_LCASE_RTRIM"


def current_year(as_of: dt.date | None) -> Column:
    """The year of the pinned as-of date, or of today's date when none is pinned.

    Spark folds ``current_date()`` to one literal per query, so every row of
    a query sees the same year.
    """
    return F.lit(as_of.year) if as_of is not None else F.year(F.current_date())


def check_predicate(check: Check, value: Column, as_of: dt.date | None) -> Column:
    """The check's predicate over the converted value (NULL when the value is)."""
    if check.kind == "one_of":
        if check.fold_case_rtrim:
            return F.collate(value, FOLD_CASE_RTRIM).isin(*check.values)
        return value.isin(*check.values)
    if check.kind == "at_least":
        return value >= F.lit(check.lower)
    if check.kind == "year_between":
        return value.between(F.lit(check.lower), current_year(as_of))
    if check.kind == "contains":
        return value.contains(check.text)
    raise ValueError(f"unknown check kind {check.kind}")


def check_broken(check: Check, value: Column, as_of: dt.date | None) -> Column:
    """True when the check's predicate is false; a NULL value passes."""
    return F.coalesce(~check_predicate(check, value, as_of), F.lit(False))
