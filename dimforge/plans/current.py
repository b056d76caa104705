"""Dimensions kept current although extracts repeat keys and arrive late.

COUNTRY takes each country's most frequent valid spelling. CUSTOMER takes each
customer's newest internal and external version. Both live in one warehouse
folder (see :mod:`dimforge.sinks.versions`); a repeated load updates rows
instead of adding them, and what cannot load is kept in a quarantine table with
its reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.conform import conform
from dimforge.operators.validate import VIOLATIONS, flag_violations, is_violating
from dimforge.operators.versions import newest_rows
from dimforge.plans.dimensions import (
    AS_OF,
    COUNTRY,
    COUNTRY_FIELDS,
    CUSTOMER,
    CUSTOMER_FIELDS,
    EXTERNAL_FIELDS,
    INTERNAL_CUSTOMER_FIELDS,
    read_external,
    read_internal,
)
from dimforge.plans.loads import FK_COUNTRY
from dimforge.session import new_scratch_path
from dimforge.sinks.tables import discard, materialize
from dimforge.sinks.versions import read_current, switch_tables

QUARANTINE = "CUSTOMER_QUARANTINE"
AMBIGUOUS = "AMBIGUOUS"


def resolved_countries(internal: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per country id: the valid tuple that most internal rows carry.

    Equal counts go to the tuple that comes first by name, subregion and region.
    """
    tuples = internal.groupBy(*COUNTRY_FIELDS).agg(F.count(F.lit(1)).alias("rows"))
    valid = flag_violations(tuples, COUNTRY, as_of=as_of, skip=["primary_key"]).where(~is_violating())
    best = F.min(F.struct((-F.col("rows")).alias("less"), *COUNTRY_FIELDS[1:])).alias("best")
    chosen = valid.groupBy("country_id").agg(best).select("country_id", *[f"best.{c}" for c in COUNTRY_FIELDS[1:]])
    return conform(chosen, COUNTRY)


def load_current_countries(spark: SparkSession, internal: DataFrame, warehouse: str, as_of: dt.date | None = None) -> DataFrame:
    """Update COUNTRY with the extract's countries; others stay. Returns COUNTRY."""
    new = resolved_countries(internal, as_of)
    kept = read_current(spark, warehouse, COUNTRY).join(new.select("country_id"), "country_id", "left_anti")
    switch_tables(spark, warehouse, {"COUNTRY": new.unionByName(kept)})
    return read_current(spark, warehouse, COUNTRY)


def newest_customers(internal: DataFrame, external: DataFrame) -> DataFrame:
    """The merged newest versions, one row per customer key, with ``ambiguous``.

    Internal rows without a key follow, each as it is.
    """
    inner = INTERNAL_CUSTOMER_FIELDS[1:]
    outer = EXTERNAL_FIELDS[1:]
    keyed = lambda df: df.where(F.col("cust_id").isNotNull())
    base = newest_rows(keyed(internal), ["cust_id"], inner, "extracted_at")
    unkeyed = internal.where(F.col("cust_id").isNull()).select("cust_id", *inner, F.lit(False).alias("ambiguous"))
    extra = newest_rows(keyed(external), ["cust_id"], outer, "extracted_at").select(
        "cust_id", F.col("cust_gender").alias("external_gender"), *outer[1:], F.col("ambiguous").alias("external_ambiguous")
    )
    none = [F.lit(None).cast(extra.schema[c].dataType).alias(c) for c in extra.columns[1:]]
    merged = base.join(extra, "cust_id", "left").unionByName(unkeyed.select("*", *none))
    return merged.withColumns({
        "cust_gender": F.coalesce("external_gender", "cust_gender"),
        "ambiguous": F.col("ambiguous") | F.coalesce("external_ambiguous", F.lit(False)),
    }).select(*CUSTOMER_FIELDS, "ambiguous")


def load_current_customers(
    spark: SparkSession, internal: DataFrame, external: DataFrame, warehouse: str, as_of: dt.date | None = None
) -> DataFrame:
    """Load COUNTRY, then update CUSTOMER with each customer's newest version.

    Customers whose newest version is ambiguous or breaks a rule leave CUSTOMER
    and go to the quarantine table; customers that the extracts do not name
    stay as they are. Returns CUSTOMER.
    """
    countries = load_current_countries(spark, internal, warehouse, as_of)
    flagged = flag_violations(
        newest_customers(internal, external), CUSTOMER, as_of=as_of,
        parents={FK_COUNTRY: countries.select("country_id")}, skip=["primary_key"],
    )
    scratch = new_scratch_path(spark, "newest-customers")
    judged = materialize(spark, flagged, scratch)
    new = conform(judged.where(~is_violating() & ~F.col("ambiguous")), CUSTOMER)
    kept = read_current(spark, warehouse, CUSTOMER).join(
        judged.where(F.col("cust_id").isNotNull()).select(F.expr("try_cast(cust_id as int)").alias("cust_id")), "cust_id", "left_anti")
    # No version of an ambiguous customer is chosen, so only the key is kept.
    attributes = [F.when(~F.col("ambiguous"), F.col(c)).alias(c) for c in CUSTOMER_FIELDS[1:]]
    reasons = F.when(F.col("ambiguous"), F.array(F.lit(AMBIGUOUS))).otherwise(F.col(VIOLATIONS))
    quarantined = judged.where(is_violating() | F.col("ambiguous")).select("cust_id", *attributes, reasons.alias("rule_names"))
    switch_tables(spark, warehouse, {"CUSTOMER": new.unionByName(kept), QUARANTINE: quarantined})
    discard(spark, scratch)
    return read_current(spark, warehouse, CUSTOMER)


def current_warehouse(spark: SparkSession, folder: str) -> str:
    """Load both dimensions from a folder of extracts into a fresh warehouse."""
    warehouse = new_scratch_path(spark, "warehouse")
    internal, external = (read(spark, folder, ["extracted_at"]) for read in (read_internal, read_external))
    load_current_customers(spark, internal, external, warehouse, AS_OF)
    return warehouse


# ---------------------------------------------------------------- queries
def country_resolved_load(spark: SparkSession, folder: str) -> DataFrame:
    """COUNTRY with one row per id, in its most frequent spelling."""
    return load_current_countries(spark, read_internal(spark, folder), new_scratch_path(spark, "warehouse"), AS_OF)


def customer_current_load(spark: SparkSession, folder: str) -> DataFrame:
    """CUSTOMER with each customer's newest version."""
    return read_current(spark, current_warehouse(spark, folder), CUSTOMER)


def customer_region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and credit limits per country, subregion, region and in total."""
    warehouse = current_warehouse(spark, folder)
    return region_rollup(read_current(spark, warehouse, COUNTRY), read_current(spark, warehouse, CUSTOMER))


def region_rollup(countries: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers and sum credit limits along the country hierarchy.

    Customers are summed per country first, so only one row per country is
    grouped further. Countries without customers have a row of their own.
    """
    per_country = customers.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("cust_credit_limit").alias("with_limit"),
        F.sum("cust_credit_limit").alias("limits"),
    )
    rows = countries.join(per_country, "country_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    measures = [
        total("customers").alias("customers"),
        total("with_limit").alias("customers_with_limit"),
        F.sum("limits").cast("decimal(28,2)").alias("credit_limit_sum"),
    ]
    hierarchy = [F.col(c) for c in ("country_region", "country_subregion", "country_id", "country_name")]
    levels = {0: "country", 3: "subregion", 7: "region"}
    sets = [hierarchy, hierarchy[:2], hierarchy[:1]]
    name = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.grouping_id().cast("int"))
    nothing = [F.lit(None).cast(countries.schema[c].dataType).alias(c) for c in ("country_region", "country_subregion", "country_id", "country_name")]
    columns = ["level", "country_region", "country_subregion", "country_id", "country_name", "customers", "customers_with_limit", "credit_limit_sum"]
    return (
        rows.groupingSets(sets, *hierarchy).agg(name.alias("level"), *measures).select(*columns)
        .union(rows.agg(*measures).select(F.lit("all").alias("level"), *nothing, *columns[5:]))
    )


# ---------------------------------------------------------- reference SQL
# The valid country tuples with their number of rows, and each id's most
# frequent one.
RESOLVED_CTE = """
WITH tuples AS (
  SELECT country_id, country_name, country_subregion, country_region, count(*) AS n
  FROM cust_internal
  WHERE TRY_CAST(country_id AS INTEGER) IS NOT NULL AND country_name IS NOT NULL
    AND country_subregion IS NOT NULL AND country_region IS NOT NULL
    AND length(rtrim(country_name, ' ')) <= 100 AND length(rtrim(country_subregion, ' ')) <= 100
    AND length(rtrim(country_region, ' ')) <= 100
  GROUP BY ALL
), country AS (
  SELECT country_id::INTEGER AS country_id, country_name, country_subregion, country_region FROM (
    SELECT *, row_number() OVER (PARTITION BY country_id
      ORDER BY n DESC, country_name, country_subregion, country_region) AS place FROM tuples)
  WHERE place = 1
)
"""

COUNTRY_RESOLVED_LOAD_SQL = RESOLVED_CTE + "SELECT * FROM country"

# Newest versions of both extracts; a customer with two different newest ones,
# or one that breaks a rule, does not load.
CURRENT_CTES = RESOLVED_CTE + """, newest_internal AS (
  SELECT DISTINCT cust_id, cust_first_name, cust_last_name, cust_gender, cust_main_phone_number, cust_email,
         cust_street_address, cust_postal_code, cust_city, cust_state_province, country_id
  FROM cust_internal i
  WHERE extracted_at = (SELECT max(extracted_at) FROM cust_internal j WHERE j.cust_id = i.cust_id)
), newest_external AS (
  SELECT DISTINCT cust_id, cust_gender, cust_year_of_birth, cust_marital_status, cust_income_level, cust_credit_limit
  FROM cust_external i
  WHERE extracted_at = (SELECT max(extracted_at) FROM cust_external j WHERE j.cust_id = i.cust_id)
), current AS (
  SELECT i.cust_id::INTEGER AS cust_id, i.cust_first_name, i.cust_last_name,
         COALESCE(e.cust_gender, i.cust_gender) AS cust_gender, i.cust_main_phone_number, i.cust_email,
         i.cust_street_address, i.cust_postal_code, i.cust_city, i.cust_state_province,
         i.country_id::INTEGER AS country_id, e.cust_year_of_birth::INTEGER AS cust_year_of_birth,
         e.cust_marital_status, e.cust_income_level, e.cust_credit_limit::DECIMAL(18,2) AS cust_credit_limit
  FROM newest_internal i LEFT JOIN newest_external e ON i.cust_id = e.cust_id
  WHERE TRY_CAST(i.cust_id AS INTEGER) IS NOT NULL
    AND i.cust_id NOT IN (SELECT cust_id FROM newest_internal GROUP BY cust_id HAVING count(*) > 1)
    AND i.cust_id NOT IN (SELECT cust_id FROM newest_external GROUP BY cust_id HAVING count(*) > 1)
    AND i.cust_first_name IS NOT NULL AND i.cust_last_name IS NOT NULL
    AND i.country_id IN (SELECT country_id FROM country)
    AND (e.cust_year_of_birth IS NULL OR e.cust_year_of_birth BETWEEN 1900 AND 2025)
    AND COALESCE(e.cust_gender, i.cust_gender, 'U') IN ('M', 'F', 'U')
    AND COALESCE(i.cust_email, '@') LIKE '%@%'
    AND COALESCE(round(e.cust_credit_limit, 2) >= 0, true)
    AND COALESCE(length(rtrim(i.cust_first_name, ' ')) <= 50, true)
    AND COALESCE(length(rtrim(i.cust_last_name, ' ')) <= 50, true)
    AND COALESCE(length(rtrim(i.cust_main_phone_number, ' ')) <= 25, true)
    AND COALESCE(length(rtrim(i.cust_email, ' ')) <= 100, true)
    AND COALESCE(length(rtrim(i.cust_street_address, ' ')) <= 200, true)
    AND COALESCE(length(rtrim(i.cust_postal_code, ' ')) <= 20, true)
    AND COALESCE(length(rtrim(i.cust_city, ' ')) <= 100, true)
    AND COALESCE(length(rtrim(i.cust_state_province, ' ')) <= 100, true)
    AND COALESCE(length(rtrim(e.cust_marital_status, ' ')) <= 20, true)
    AND COALESCE(length(rtrim(e.cust_income_level, ' ')) <= 50, true)
)
"""

CUSTOMER_CURRENT_LOAD_SQL = CURRENT_CTES + "SELECT * FROM current"

CUSTOMER_REGION_ROLLUP_SQL = CURRENT_CTES + """, joined AS (
  SELECT c.*, u.cust_id, u.cust_credit_limit FROM country c LEFT JOIN current u USING (country_id)
)
SELECT CASE grouping(country_region, country_subregion, country_id)
         WHEN 0 THEN 'country' WHEN 1 THEN 'subregion' WHEN 3 THEN 'region' ELSE 'all' END AS level,
       country_region, country_subregion, country_id, country_name, count(cust_id) AS customers,
       count(cust_credit_limit) AS customers_with_limit, sum(cust_credit_limit)::DECIMAL(28,2) AS credit_limit_sum
FROM joined
GROUP BY GROUPING SETS ((country_region, country_subregion, country_id, country_name),
                        (country_region, country_subregion), (country_region), ())
"""
