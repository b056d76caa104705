"""Conversion of staging values to the target column types.

Conversion never fails a job and never hides a loss: ``conformed`` gives NULL
for a non-NULL value the target type cannot hold, and ``fits`` tells whether
the value survived. Decimals are rounded to the target scale with halves away
from zero (``-0.005`` gives ``-0.01``, ``-0.004`` gives ``0.00``), which is
what Spark's decimal cast does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.contract import ColumnSpec


def conformed(spec: ColumnSpec, col: Column | None = None) -> Column:
    """The value of ``spec`` converted to its target type, NULL if it does not fit."""
    c = F.col(spec.field) if col is None else col
    if spec.is_text:
        return c.try_cast("string")
    return c.try_cast(spec.type)


def fits(spec: ColumnSpec, col: Column | None = None) -> Column:
    """False exactly when a non-NULL value is lost by the conversion."""
    c = F.col(spec.field) if col is None else col
    return c.isNull() | conformed(spec, c).isNotNull()


def decimal_text(col: Column) -> Column:
    """The value as plain decimal text, never in exponent notation.

    Spark renders integers and decimals without an exponent when cast to
    string, so the cast is enough for the integral and decimal staging types.
    """
    return col.cast("string")
