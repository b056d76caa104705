"""People whom the internal extract carries under several customer keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.components import connected
from dimforge.plans.dimensions import read_internal


def comparable(column: str) -> Column:
    """A value in lower case without blanks at its ends; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def person_links(internal: DataFrame) -> DataFrame:
    """Pairs ``u`` and ``v`` of customers with equal names and e-mail or phone.

    Customers who share a name and contact are linked to the one with the
    smallest key, so a contact that very many share gives one link each.
    """
    email, phone = comparable("cust_email"), comparable("cust_main_phone_number")
    contacts = F.array(
        F.when(email.contains("@"), F.struct(F.lit("e-mail").alias("kind"), email.alias("value"))),
        F.when(phone.isNotNull(), F.struct(F.lit("phone").alias("kind"), phone.alias("value"))),
    )
    shared = ["first", "last", "contact"]
    keyed = (
        internal.where(F.col("cust_id").isNotNull())
        .select("cust_id", comparable("cust_first_name").alias("first"), comparable("cust_last_name").alias("last"), F.explode(F.array_compact(contacts)).alias("contact"))
        .where("first is not null and last is not null")
        .distinct()
    )
    smallest = keyed.groupBy(*shared).agg(F.min("cust_id").alias("v"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return keyed.join(smallest, shared).select(F.col("cust_id").alias("u"), "v")


def identified_customers(internal: DataFrame) -> DataFrame:
    """Every customer key with the smallest key of the same person."""
    people = connected(person_links(internal)).select(F.col("node").alias("cust_id"), F.col("root").alias("person_id"))
    customers = internal.select("cust_id").where(F.col("cust_id").isNotNull()).distinct()
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_customers"))
    return customers.join(people.join(sizes, "person_id"), "cust_id", "left").select(
        "cust_id",
        F.coalesce("person_id", "cust_id").alias("person_id"),
        F.coalesce("person_customers", F.lit(1)).cast("bigint").alias("person_customers"),
    )


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """One common key for all customer keys of a person."""
    return identified_customers(read_internal(spark, folder))


# Reference SQL: links between all pairs, followed until nothing is added.
CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE keyed AS (
  SELECT DISTINCT cust_id, lower(trim(cust_first_name, ' ')) AS f, lower(trim(cust_last_name, ' ')) AS l,
         CASE WHEN cust_email LIKE '%@%' THEN lower(trim(cust_email, ' ')) END AS e,
         nullif(lower(trim(cust_main_phone_number, ' ')), '') AS p
  FROM cust_internal
  WHERE cust_id IS NOT NULL AND trim(cust_first_name, ' ') <> '' AND trim(cust_last_name, ' ') <> ''
), links AS (
  SELECT a.cust_id AS u, b.cust_id AS v FROM keyed a JOIN keyed b ON a.f = b.f AND a.l = b.l AND a.e = b.e
  UNION SELECT a.cust_id, b.cust_id FROM keyed a JOIN keyed b ON a.f = b.f AND a.l = b.l AND a.p = b.p
), reached AS (
  SELECT DISTINCT cust_id AS u, cust_id AS v FROM cust_internal WHERE cust_id IS NOT NULL
  UNION SELECT r.u, l.v FROM reached r JOIN links l ON r.v = l.u
)
SELECT u AS cust_id, min(v) AS person_id, count(*) AS person_customers FROM reached GROUP BY u
"""
