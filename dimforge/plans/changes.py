"""What each extract batch changes in CUSTOMER, for copies that follow it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.conform import conform
from dimforge.operators.joins import checked_broadcast
from dimforge.operators.validate import flag_violations, is_violating
from dimforge.operators.versions import newest_row, newest_row_columns
from dimforge.plans.dimensions import (
    AS_OF,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_FIELDS,
    EXTERNAL_FIELDS,
    INTERNAL_CUSTOMER_FIELDS,
    read_external,
    read_internal,
)


def country_since(internal: DataFrame, as_of: dt.date | None) -> DataFrame:
    """The first batch with a valid tuple for each country; from then on it is loaded."""
    fields = COUNTRY.fields
    tuples = internal.groupBy(*fields).agg(F.min("batch_id").alias("since"))
    valid = flag_violations(tuples, COUNTRY, as_of=as_of, skip=["primary_key"]).where(~is_violating())
    return valid.groupBy("country_id").agg(F.min("since").alias("since"))


def customer_states(internal: DataFrame, external: DataFrame) -> DataFrame:
    """The newest versions of each customer after every batch that names it.

    Each batch is reduced to its newest rows first; the running maximum over a
    customer's batches then gives the newest rows so far.
    """
    inner, outer = INTERNAL_CUSTOMER_FIELDS[1:], EXTERNAL_FIELDS[1:]
    parts = []
    for rows, columns, name in ((internal, inner, "internal"), (external, outer, "external")):
        keyed = rows.where(F.col("cust_id").isNotNull())
        parts.append(keyed.groupBy("cust_id", "batch_id").agg(*newest_row_columns(columns, "extracted_at", name)))
    marks = [f"{name}_{end}" for name in ("internal", "external") for end in ("last", "first")]
    events = parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy("cust_id", "batch_id").agg(*[F.max(m).alias(m) for m in marks])
    order = Window.partitionBy("cust_id").orderBy("batch_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select("cust_id", "batch_id", F.lead("batch_id").over(order).alias("next_batch"), *[F.max(m).over(so_far).alias(m) for m in marks])
    own, ambiguous = newest_row("internal", inner)
    extra, also_ambiguous = newest_row("external", outer)
    return known.where(F.col("internal_last").isNotNull()).select(
        "cust_id", "batch_id", "next_batch",
        *[own[c].alias(c) for c in inner if c != "cust_gender"],
        F.coalesce(extra["cust_gender"], own["cust_gender"]).alias("cust_gender"),
        *[extra[c].alias(c) for c in outer if c != "cust_gender"],
        (ambiguous | F.coalesce(also_ambiguous, F.lit(False))).alias("ambiguous"),
    )


def customer_changes(internal: DataFrame, external: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Inserts, updates and deletes per batch that lead to the current CUSTOMER.

    A customer changes with a batch that names it, or with the one that brings
    the first valid row of its country.
    """
    states = customer_states(internal, external).join(checked_broadcast(country_since(internal, as_of)), "country_id", "left")
    later = (F.col("since") > F.col("batch_id")) & (F.col("next_batch").isNull() | (F.col("since") < F.col("next_batch")))
    states = states.withColumn("batch_id", F.explode(F.array_compact(F.array("batch_id", F.when(later, F.col("since"))))))
    judged = flag_violations(states, CUSTOMER, as_of=as_of, skip=["primary_key", "foreign_key"])
    loaded = ~is_violating() & ~F.col("ambiguous") & F.coalesce(F.col("since") <= F.col("batch_id"), F.lit(False))
    rows = conform(judged, CUSTOMER, also=[F.col("batch_id"), F.col("cust_id").alias("key"), loaded.alias("loaded")])
    row = F.struct(*CUSTOMER_FIELDS)
    rows = rows.select("key", "batch_id", F.when(F.col("loaded"), row).alias("now"))
    rows = rows.withColumn("before", F.lag("now").over(Window.partitionBy("key").orderBy("batch_id")))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    return rows.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        "batch_id", change.alias("change"), F.coalesce("now.cust_id", "before.cust_id").alias("cust_id"), *[f"now.{c}" for c in CUSTOMER_FIELDS[1:]]
    )


def customer_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of CUSTOMER per extract batch, as the current load makes them."""
    internal, external = (read(spark, folder, ["extracted_at", "batch_id"]) for read in (read_internal, read_external))
    return customer_changes(internal, external, AS_OF)
