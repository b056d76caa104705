"""dimforge: build dimension tables on Spark and keep them correct.

Extract deduplicated dimensions from wide staging extracts, merge sources
with per-column precedence, profile what the columns really hold, and check
every load against a declared contract (types, lengths, required values,
primary and foreign keys, value rules) before anything is written. Key
maintenance (guarded deletes, cascading key changes) and contract evolution
(widening a column, dropping a rule) work on the same contracts.
"""

__version__ = "0.1.0"
