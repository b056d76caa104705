"""Dimension tables and the validated, all-or-nothing append."""

from dimforge.sinks.load import LoadResult, validated_append
from dimforge.sinks.tables import (
    append_atomic,
    create_table,
    materialize,
    read_table,
    target_schema,
)

__all__ = [
    "LoadResult",
    "append_atomic",
    "create_table",
    "materialize",
    "read_table",
    "target_schema",
    "validated_append",
]
