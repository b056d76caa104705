"""Comparison helpers for tests: run reference SQL in DuckDB, compare rows."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

STAGING_TABLES = ["cust_internal", "cust_external", "channel_src", "country_key_map",
                  "country_delete_req"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in STAGING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(spark_df, con, sql: str) -> tuple[bool, list, list]:
    a = rows_of(spark_df.collect())
    b = rows_of(con.execute(sql).fetchall())
    return a == b, a, b
