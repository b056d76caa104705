"""Every version of each customer's record, with the time span it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.joins import checked_broadcast
from dimforge.operators.versions import row_hash, with_neighbour
from dimforge.plans.dimensions import INTERNAL_CUSTOMER_FIELDS, read_internal
from dimforge.session import new_scratch_path
from dimforge.sinks.tables import materialize
from dimforge.sinks.versions import read_current, switch_tables

HISTORY = "CUSTOMER_HISTORY"
CONFLICTS = "CUSTOMER_CONFLICTS"
ATTRIBUTES = INTERNAL_CUSTOMER_FIELDS[1:]


def version_spans(records: DataFrame) -> DataFrame:
    """Spans from records that are unique by ``cust_id`` and ``extracted_at``.

    Records with equal attributes have equal ``content``. Neighbours in time
    with equal attributes form one span; attributes that return later start a
    new one. The last span of a customer is open.
    """
    placed = with_neighbour(records, "cust_id", "extracted_at", ["content"], "earlier")
    changed = F.col("earlier").isNull() | (F.col("earlier.content") != F.col("content"))
    starts = placed.where(changed).select("cust_id", F.col("extracted_at").alias("valid_from"))
    spans = with_neighbour(starts, "cust_id", "valid_from", ["valid_from"], "later", following=True)
    return spans.select("cust_id", "valid_from", F.col("later.valid_from").alias("valid_to"))


def load_customer_history(spark: SparkSession, internal: DataFrame, warehouse: str) -> DataFrame:
    """Write the history and, beside it, the records that contradict each other.

    Records of a customer with the same time but different attributes are all
    left out of the history. Returns the history.

    Records are compared by a 64-bit hash of their attributes, so only keys,
    times and hashes are sorted to find the spans. The attributes themselves
    cross the network once, to join the spans found.
    """
    keyed = internal.where(F.col("cust_id").isNotNull()).select("cust_id", "extracted_at", *ATTRIBUTES)
    key = ["cust_id", "extracted_at"]
    contents = keyed.select(*key, row_hash(ATTRIBUTES).alias("content")).groupBy(*key).agg(
        F.min("content").alias("content"), F.max("content").alias("greatest")
    )
    records = materialize(spark, contents, new_scratch_path(spark, "record-hashes"))
    differ = F.col("content") != F.col("greatest")
    conflicts = keyed.join(checked_broadcast(records.where(differ).select(*key)), key, "left_semi").distinct()
    spans = version_spans(records.where(~differ).drop("greatest"))
    # Any record of a key and time will do: those that differ have no span.
    attributes = keyed.dropDuplicates(key).withColumnRenamed("extracted_at", "valid_from")
    history = attributes.join(spans, ["cust_id", "valid_from"]).select("cust_id", "valid_from", "valid_to", *ATTRIBUTES)
    switch_tables(spark, warehouse, {HISTORY: history, CONFLICTS: conflicts})
    return read_current(spark, warehouse, HISTORY, history.schema)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version of each customer's internal record."""
    return load_customer_history(spark, read_internal(spark, folder, ["extracted_at"]), new_scratch_path(spark, "warehouse"))


# Reference SQL: records without contradiction, numbered where attributes change.
CUSTOMER_HISTORY_SQL = """
WITH records AS (
  SELECT cust_id, extracted_at, any_value(a) AS a FROM (
    SELECT DISTINCT cust_id, extracted_at,
           {'fn': cust_first_name, 'ln': cust_last_name, 'g': cust_gender, 'p': cust_main_phone_number,
            'e': cust_email, 's': cust_street_address, 'z': cust_postal_code, 'c': cust_city,
            'st': cust_state_province, 'co': country_id} AS a
    FROM cust_internal WHERE cust_id IS NOT NULL)
  GROUP BY cust_id, extracted_at HAVING count(*) = 1
), starts AS (
  SELECT * FROM (SELECT *, lag(a) OVER w AS before, row_number() OVER w AS n FROM records
                 WINDOW w AS (PARTITION BY cust_id ORDER BY extracted_at))
  WHERE n = 1 OR before IS DISTINCT FROM a
)
SELECT cust_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY cust_id ORDER BY extracted_at) AS valid_to,
       a.fn, a.ln, a.g, a.p, a.e, a.s, a.z, a.c, a.st, a.co
FROM starts
"""
