"""How far coded columns of a batch drift from the batches before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.plans.dimensions import EXTERNAL, INTERNAL, read_external, read_internal

CODED_COLUMNS = {
    INTERNAL: ("cust_gender", "country_id"),
    EXTERNAL: ("cust_gender", "cust_marital_status", "cust_income_level"),
}


def value_drift(rows: DataFrame, columns: Sequence[str], batch: str) -> DataFrame:
    """Per column and batch: its rows, ``drift`` and ``unseen_rows``.

    ``drift`` is half the sum of the differences between the values' shares of
    the batch and of all earlier rows. Only the batch's own values are looked
    at: the shares of the others add up to what is left of 1. After the first
    count, a value has one row per batch, so no window grows with the extract.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = rows.select(F.col(batch), named.alias("v")).groupBy(batch, "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    known = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier("column_name", "value")), F.lit(0)))
    totals = counts.groupBy("column_name", batch).agg(F.sum("n").alias("rows"))
    totals = totals.withColumn("rows_before", F.sum("rows").over(earlier("column_name")))
    # Whole numbers until the last division: sums do not depend on the order of rows.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    share, share_before = whole("n") * whole("rows_before"), whole("before") * whole("rows")
    all_rows = (whole("rows") * whole("rows_before")).cast("double")
    return (
        known.join(totals, ["column_name", batch])
        .groupBy("column_name", batch, "rows", "rows_before")
        .agg(F.sum(F.abs(share - share_before)).alias("apart"), F.sum(share_before).alias("met"), F.sum(F.when(F.col("before") == 0, F.col("n")).otherwise(0)).alias("unseen"))
        .select(
            "column_name", batch, "rows",
            ((F.col("apart") - F.col("met") + whole("rows") * whole("rows_before")).cast("double") / (2 * all_rows)).alias("drift"),
            F.when(F.col("rows_before").isNotNull(), F.col("unseen")).cast("bigint").alias("unseen_rows"),
        )
    )


def batch_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of the coded columns of both customer extracts, batch by batch."""
    tables = [(INTERNAL, read_internal(spark, folder, ["batch_id"])), (EXTERNAL, read_external(spark, folder, ["batch_id"]))]
    internal, external = (
        value_drift(rows, CODED_COLUMNS[name], "batch_id").select(F.lit(name).alias("table_name"), "*") for name, rows in tables
    )
    return internal.union(external)


# Reference SQL: each batch compared with all earlier rows, value by value.
BATCH_VALUE_DRIFT_SQL = """
WITH long AS (
  SELECT 'cust_internal' AS t, 'cust_gender' AS c, batch_id AS b, cust_gender AS v FROM cust_internal
  UNION ALL SELECT 'cust_internal', 'country_id', batch_id, country_id::VARCHAR FROM cust_internal
  UNION ALL SELECT 'cust_external', 'cust_gender', batch_id, cust_gender FROM cust_external
  UNION ALL SELECT 'cust_external', 'cust_marital_status', batch_id, cust_marital_status FROM cust_external
  UNION ALL SELECT 'cust_external', 'cust_income_level', batch_id, cust_income_level FROM cust_external
), counts AS (
  SELECT t, c, b, v, count(*) AS n FROM long GROUP BY ALL
), batches AS (
  SELECT t, c, b, sum(n) AS n FROM counts GROUP BY ALL
), every AS (
  SELECT x.t, x.c, x.b, x.n AS rows, y.v, COALESCE(sum(y.n) FILTER (WHERE y.b = x.b), 0) AS own,
         COALESCE(sum(y.n) FILTER (WHERE y.b < x.b), 0) AS before
  FROM batches x JOIN counts y ON x.t = y.t AND x.c = y.c AND y.b <= x.b GROUP BY ALL
), sums AS (
  SELECT *, sum(before) OVER (PARTITION BY t, c, b) AS all_before FROM every
)
SELECT t AS table_name, c AS column_name, b AS batch_id, rows::BIGINT AS rows,
       CASE WHEN any_value(all_before) > 0 THEN sum(abs(own * all_before - before * rows))::DOUBLE / (2 * (any_value(rows) * any_value(all_before))::DOUBLE) END AS drift,
       CASE WHEN any_value(all_before) > 0 THEN COALESCE(sum(own) FILTER (WHERE before = 0), 0) END::BIGINT AS unseen_rows
FROM sums GROUP BY ALL
"""
