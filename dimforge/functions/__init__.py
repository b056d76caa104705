"""Column expressions shared by the operators: lengths, conversions, checks.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-in
functions, so rules stay inside whole-stage code generation.
"""

from dimforge.functions.conversion import conformed, decimal_text, fits
from dimforge.functions.rules import check_broken
from dimforge.functions.text import trimmed_length, utf8_length

__all__ = [
    "check_broken",
    "conformed",
    "decimal_text",
    "fits",
    "trimmed_length",
    "utf8_length",
]
