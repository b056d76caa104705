"""Reading staging extracts and checking their schemas."""

from dimforge.sources.staging import read_source, schema_check, staging_path

__all__ = ["read_source", "schema_check", "staging_path"]
