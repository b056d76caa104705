"""Conversion of a staging DataFrame to a contract's target types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.contract import ColumnSpec, Contract
from dimforge.functions.conversion import conformed, fits


def conform(df: DataFrame, specs: Sequence[ColumnSpec] | Contract, lost: str | None = None,
            also: Sequence[Column] = ()) -> DataFrame:
    """Convert each column to its target type.

    Integers out of the 32-bit range become NULL, decimals are rounded to the
    target scale with halves away from zero and become NULL when they need
    more integer digits than the type has; text is left as it is. With
    ``lost`` set, a column of that name lists (in column order, lower case)
    the columns whose non-NULL value was lost, empty when nothing was.
    ``also`` holds further columns to select, such as values as they arrived.
    """
    cols = list(specs.columns) if isinstance(specs, Contract) else list(specs)
    present = [c for c in cols if c.field in df.columns]
    out = [conformed(c).alias(c.field) for c in present]
    if lost is not None:
        marks = [F.when(~fits(c), F.lit(c.field)) for c in present if not c.is_text]
        lost_col = F.array_compact(F.array(*marks)) if marks else F.array().cast("array<string>")
        out.append(lost_col.alias(lost))
    return df.select(*out, *also)
