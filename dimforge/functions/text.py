"""Text measures used by length limits and profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_length(col: Column | str) -> Column:
    """Length in Unicode code points after removing trailing U+0020 blanks.

    This is how a VARCHAR(n) limit is judged: trailing blanks would be cut on
    insert, while leading blanks and other white space count. Spark's
    ``rtrim`` removes only the space character and ``length`` counts code
    points, so an en dash counts once although it takes three bytes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c))


def utf8_length(col: Column | str) -> Column:
    """Length of the untrimmed value in UTF-8 bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c)
