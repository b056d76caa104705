"""Rule reports over the three load candidates.

Each report finds the candidate rows that would make a load fail, before any
load runs. All of them rest on the one-pass rule engine of
``dimforge.operators.validate``; the per-rule reports simply select one rule
or one family of rules from it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.contract import Check, Contract
from dimforge.functions.conversion import conformed, decimal_text, fits
from dimforge.functions.rules import check_broken
from dimforge.functions.text import trimmed_length
from dimforge.operators.validate import (
    VIOLATIONS,
    flag_violations,
    is_violating,
    primary_key_duplicates,
)
from dimforge.plans.dimensions import (
    AS_OF,
    CHANNELS,
    CHANNELS_V1,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_V1,
    channel_candidate,
    country_candidate,
    customer_candidate,
    customer_key_copies,
    read_channels,
    read_external,
    read_internal,
)

FK_COUNTRY = "FK_CUSTOMER_COUNTRY"


# ------------------------------------------------------------ candidates
def candidates(spark: SparkSession, folder: str, keep_salt: bool = False):
    """The three raw candidates: (country, customer, channel) DataFrames."""
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    return (
        country_candidate(internal),
        customer_candidate(internal, external, keep_salt=keep_salt),
        channel_candidate(read_channels(spark, folder)),
    )


def valid_country_keys(country: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Ids of country tuples that break no country rule.

    The key rule already rejects an id carried by two spellings, so what is
    left holds each id once: the countries a clean COUNTRY load would keep.
    """
    flagged = flag_violations(country, COUNTRY, as_of=as_of)
    return flagged.where(~is_violating()).select("country_id")


def flagged_customer(spark: SparkSession, folder: str, contract: Contract = CUSTOMER,
                     as_of: dt.date = AS_OF, **kw) -> DataFrame:
    """The customer candidate with every rule of ``contract`` flagged."""
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    candidate = customer_candidate(internal, external, keep_salt=True)
    return flag_violations(
        candidate, contract, as_of=as_of,
        parents={FK_COUNTRY: valid_country_keys(country_candidate(internal), as_of)},
        key_copies=customer_key_copies(internal, external),
        **kw,
    )


def flagged_candidates(spark: SparkSession, folder: str, versions=None, as_of: dt.date = AS_OF,
                       **kw) -> dict[str, DataFrame]:
    """All three candidates flagged under the given contract versions."""
    versions = versions or {"COUNTRY": COUNTRY, "CUSTOMER": CUSTOMER, "LL_CHANNELS": CHANNELS}
    country, _, channels = candidates(spark, folder)
    return {
        "COUNTRY": flag_violations(country, versions["COUNTRY"], as_of=as_of, **kw),
        "CUSTOMER": flagged_customer(spark, folder, versions["CUSTOMER"], as_of, **kw),
        "LL_CHANNELS": flag_violations(channels, versions["LL_CHANNELS"], as_of=as_of, **kw),
    }


ROW_KEYS = {"COUNTRY": "country_id", "CUSTOMER": "cust_id", "LL_CHANNELS": "channel_id"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------- families of rules
def rule_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing required value: table, row key, column."""
    parts = []
    for table, flagged in flagged_candidates(spark, folder, only=["not_null"]).items():
        parts.append(flagged.select(
            F.lit(table).alias("table_name"),
            F.col(ROW_KEYS[table]).cast("bigint").alias("row_key"),
            F.explode(VIOLATIONS).alias("rule_name"),
        ))
    return _union(parts).select(
        "table_name", "row_key",
        F.substring_index(F.col("rule_name"), ":", -1).alias("column_name"),
    )


def length_violations(df: DataFrame, contract: Contract, table: str) -> DataFrame:
    """Text values over their limit: table, row key, column, trimmed length."""
    items = []
    for c in contract.columns:
        if c.is_text and c.max_length is not None:
            n = trimmed_length(F.col(c.field))
            items.append(F.when(n > c.max_length, F.struct(
                F.lit(c.name).alias("column_name"), n.cast("int").alias("length"))))
    row_key = contract.key.field
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(row_key).cast("bigint").alias("row_key"),
        F.explode(F.array_compact(F.array(*items))).alias("v"),
    ).select("table_name", "row_key", "v.column_name", "v.length")


def rule_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Every text value longer than its column's v2 limit."""
    country, customer, channels = candidates(spark, folder)
    return _union([
        length_violations(country, COUNTRY, "COUNTRY"),
        length_violations(customer, CUSTOMER, "CUSTOMER"),
        length_violations(channels, CHANNELS, "LL_CHANNELS"),
    ])


def type_violations(df: DataFrame, contract: Contract, table: str) -> DataFrame:
    """Non-NULL values their target type cannot hold: table, column, value."""
    items = [
        F.when(~fits(c), F.struct(F.lit(c.name).alias("column_name"),
                                  decimal_text(F.col(c.field)).alias("raw_value")))
        for c in contract.columns if not c.is_text
    ]
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array_compact(F.array(*items))).alias("v"),
    ).select("table_name", "v.column_name", "v.raw_value")


def rule_type_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL value that does not fit its target column type."""
    country, customer, channels = candidates(spark, folder)
    return _union([
        type_violations(country, COUNTRY, "COUNTRY"),
        type_violations(customer, CUSTOMER, "CUSTOMER"),
        type_violations(channels, CHANNELS, "LL_CHANNELS"),
    ])


def rule_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key values on two or more candidate rows, per table, with copies."""
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    country = country_candidate(internal)
    channels = channel_candidate(read_channels(spark, folder))
    customer = customer_key_copies(internal, external).where(F.col("copies") > 1)
    parts = [
        primary_key_duplicates(country, "country_id").select(
            F.lit("COUNTRY").alias("table_name"), F.col("country_id").alias("key_value"), "copies"),
        customer.select(
            F.lit("CUSTOMER").alias("table_name"), F.col("cust_id").alias("key_value"), "copies"),
        primary_key_duplicates(channels, "channel_id").select(
            F.lit("LL_CHANNELS").alias("table_name"), F.col("channel_id").alias("key_value"), "copies"),
    ]
    return _union(parts).select(
        "table_name", F.col("key_value").cast("bigint"), F.col("copies").cast("bigint"))


def rule_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose country would not be in a clean COUNTRY load."""
    flagged = flagged_customer(spark, folder, only=[FK_COUNTRY])
    return flagged.where(F.array_contains(VIOLATIONS, FK_COUNTRY)).select(
        F.col("cust_id").cast("bigint"), F.col("country_id").cast("bigint"))


# --------------------------------------------------------- single checks
def _check_report(candidate: DataFrame, contract: Contract, check: Check, key: str,
                  value: Column, as_of: dt.date = AS_OF) -> DataFrame:
    spec = contract.column(check.column)
    broken = check_broken(check, conformed(spec), as_of)
    return candidate.where(broken).select(F.col(key).cast("bigint"), value)


def _customer(spark: SparkSession, folder: str) -> DataFrame:
    return customer_candidate(read_internal(spark, folder), read_external(spark, folder))


def rule_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Merged genders outside M, F and U (exact: case and blanks count)."""
    return _check_report(_customer(spark, folder), CUSTOMER, CUSTOMER.check("CK_CUSTOMER_GENDER"),
                         "cust_id", F.col("cust_gender"))


def rule_gender_case_insensitive(spark: SparkSession, folder: str) -> DataFrame:
    """Merged genders outside M, F and U when case and trailing blanks are ignored."""
    ck = CUSTOMER.check("CK_CUSTOMER_GENDER")
    folded = Check(ck.name, ck.column, ck.kind, values=ck.values, fold_case_rtrim=True)
    return _check_report(_customer(spark, folder), CUSTOMER, folded, "cust_id", F.col("cust_gender"))


def rule_marital_status_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Under contract v1: marital statuses outside the declared list."""
    return _check_report(_customer(spark, folder), CUSTOMER_V1,
                         CUSTOMER_V1.check("CK_CUSTOMER_MARITAL"), "cust_id",
                         F.col("cust_marital_status"))


def rule_income_level_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Under contract v1: income levels that are not a letter from A to H."""
    return _check_report(_customer(spark, folder), CUSTOMER_V1,
                         CUSTOMER_V1.check("CK_CUSTOMER_INCOME"), "cust_id",
                         F.col("cust_income_level"))


def rule_credit_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Credit limits negative once rounded to two decimals (the rounded value)."""
    spec = CUSTOMER.column("CUST_CREDIT_LIMIT")
    return _check_report(_customer(spark, folder), CUSTOMER,
                         CUSTOMER.check("CK_CUSTOMER_CREDITLIMIT"), "cust_id",
                         conformed(spec).alias("cust_credit_limit"))


def rule_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Years of birth outside 1900 to the current year (value as given)."""
    return _check_report(_customer(spark, folder), CUSTOMER,
                         CUSTOMER.check("CK_CUSTOMER_YOB"), "cust_id",
                         F.col("cust_year_of_birth").cast("bigint"))


def rule_email(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses without an at sign."""
    return _check_report(_customer(spark, folder), CUSTOMER,
                         CUSTOMER.check("CK_CUSTOMER_EMAIL"), "cust_id", F.col("cust_email"))


def rule_channel_class_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Under contract v1: channel classes other than Direct, Indirect, Other."""
    channels = channel_candidate(read_channels(spark, folder))
    return _check_report(channels, CHANNELS_V1, CHANNELS_V1.check("CK_CHANNEL_CLASS"),
                         "channel_id", F.col("channel_class"))


# ------------------------------------------------------ whole-table checks
def validate_customer_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every (customer row, broken v2 rule) of the customer candidate."""
    flagged = flagged_customer(spark, folder)
    return flagged.select(F.col("cust_id").cast("bigint"), F.explode(VIOLATIONS).alias("rule_name"))


def validate_country_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every (country tuple, broken rule) of the country candidate."""
    country = country_candidate(read_internal(spark, folder))
    flagged = flag_violations(country, COUNTRY, as_of=AS_OF)
    return flagged.select(F.col("country_id").cast("bigint"), "country_name",
                          F.explode(VIOLATIONS).alias("rule_name"))


def validate_channel_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every (channel row, broken v2 rule) of the channel candidate."""
    channels = channel_candidate(read_channels(spark, folder))
    flagged = flag_violations(channels, CHANNELS, as_of=AS_OF)
    return flagged.select(F.col("channel_id").cast("bigint"), "channels_desc",
                          F.explode(VIOLATIONS).alias("rule_name"))


def rule_counts(flagged: DataFrame, table: str) -> DataFrame:
    return (
        flagged.select(F.explode(VIOLATIONS).alias("rule_name"))
        .groupBy("rule_name").agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(table).alias("table_name"), "rule_name", "violations")
    )


def violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each rule, per table, over a full v2 validation run."""
    flagged = flagged_candidates(spark, folder)
    return _union([rule_counts(df, table) for table, df in flagged.items()])


# ------------------------------------------------------------ reference SQL
# Reference SQL (DuckDB dialect) stating what the rule reports return, over
# the staging extracts as views under their table names. VALIDATION_CTES
# builds the three candidates and one report per table: one row per
# candidate row and broken v2 rule.
VALIDATION_CTES = """
WITH country AS (
  SELECT DISTINCT country_id, country_name, country_subregion, country_region
  FROM cust_internal
), customer AS (
  SELECT i.cust_id, i.cust_first_name, i.cust_last_name,
         COALESCE(e.cust_gender, i.cust_gender) AS cust_gender,
         i.cust_main_phone_number, i.cust_email, i.cust_street_address,
         i.cust_postal_code, i.cust_city, i.cust_state_province, i.country_id,
         e.cust_year_of_birth, e.cust_marital_status, e.cust_income_level,
         e.cust_credit_limit
  FROM cust_internal i LEFT JOIN cust_external e ON i.cust_id = e.cust_id
), channel AS (
  SELECT channel_id, channel_desc AS channels_desc, channel_class, channel_total
  FROM channel_src
), country_report AS (
  SELECT country_id, country_name, 'NOT_NULL:COUNTRY_ID' AS rule_name FROM country WHERE country_id IS NULL
  UNION ALL SELECT country_id, country_name, 'NOT_NULL:COUNTRY_NAME' FROM country WHERE country_name IS NULL
  UNION ALL SELECT country_id, country_name, 'NOT_NULL:COUNTRY_SUBREGION' FROM country WHERE country_subregion IS NULL
  UNION ALL SELECT country_id, country_name, 'NOT_NULL:COUNTRY_REGION' FROM country WHERE country_region IS NULL
  UNION ALL SELECT country_id, country_name, 'LENGTH:COUNTRY_NAME' FROM country WHERE length(rtrim(country_name, ' ')) > 100
  UNION ALL SELECT country_id, country_name, 'LENGTH:COUNTRY_SUBREGION' FROM country WHERE length(rtrim(country_subregion, ' ')) > 100
  UNION ALL SELECT country_id, country_name, 'LENGTH:COUNTRY_REGION' FROM country WHERE length(rtrim(country_region, ' ')) > 100
  UNION ALL SELECT country_id, country_name, 'TYPE:COUNTRY_ID' FROM country
            WHERE country_id IS NOT NULL AND TRY_CAST(country_id AS INTEGER) IS NULL
  UNION ALL SELECT country_id, country_name, 'PK_COUNTRY' FROM country
            WHERE country_id IN (SELECT country_id FROM country WHERE country_id IS NOT NULL
                                 GROUP BY country_id HAVING count(*) > 1)
), country_parent AS (
  SELECT country_id FROM country WHERE country_id IS NOT NULL
  EXCEPT
  SELECT country_id FROM country_report WHERE country_id IS NOT NULL
), customer_report AS (
  SELECT cust_id, 'NOT_NULL:CUST_ID' AS rule_name FROM customer WHERE cust_id IS NULL
  UNION ALL SELECT cust_id, 'NOT_NULL:CUST_FIRST_NAME' FROM customer WHERE cust_first_name IS NULL
  UNION ALL SELECT cust_id, 'NOT_NULL:CUST_LAST_NAME' FROM customer WHERE cust_last_name IS NULL
  UNION ALL SELECT cust_id, 'NOT_NULL:COUNTRY_ID' FROM customer WHERE country_id IS NULL
  UNION ALL SELECT cust_id, 'LENGTH:CUST_FIRST_NAME' FROM customer WHERE length(rtrim(cust_first_name, ' ')) > 50
  UNION ALL SELECT cust_id, 'LENGTH:CUST_LAST_NAME' FROM customer WHERE length(rtrim(cust_last_name, ' ')) > 50
  UNION ALL SELECT cust_id, 'LENGTH:CUST_GENDER' FROM customer WHERE length(rtrim(cust_gender, ' ')) > 1
  UNION ALL SELECT cust_id, 'LENGTH:CUST_MAIN_PHONE_NUMBER' FROM customer WHERE length(rtrim(cust_main_phone_number, ' ')) > 25
  UNION ALL SELECT cust_id, 'LENGTH:CUST_EMAIL' FROM customer WHERE length(rtrim(cust_email, ' ')) > 100
  UNION ALL SELECT cust_id, 'LENGTH:CUST_STREET_ADDRESS' FROM customer WHERE length(rtrim(cust_street_address, ' ')) > 200
  UNION ALL SELECT cust_id, 'LENGTH:CUST_POSTAL_CODE' FROM customer WHERE length(rtrim(cust_postal_code, ' ')) > 20
  UNION ALL SELECT cust_id, 'LENGTH:CUST_CITY' FROM customer WHERE length(rtrim(cust_city, ' ')) > 100
  UNION ALL SELECT cust_id, 'LENGTH:CUST_STATE_PROVINCE' FROM customer WHERE length(rtrim(cust_state_province, ' ')) > 100
  UNION ALL SELECT cust_id, 'LENGTH:CUST_MARITAL_STATUS' FROM customer WHERE length(rtrim(cust_marital_status, ' ')) > 20
  UNION ALL SELECT cust_id, 'LENGTH:CUST_INCOME_LEVEL' FROM customer WHERE length(rtrim(cust_income_level, ' ')) > 50
  UNION ALL SELECT cust_id, 'TYPE:CUST_ID' FROM customer
            WHERE cust_id IS NOT NULL AND TRY_CAST(cust_id AS INTEGER) IS NULL
  UNION ALL SELECT cust_id, 'TYPE:COUNTRY_ID' FROM customer
            WHERE country_id IS NOT NULL AND TRY_CAST(country_id AS INTEGER) IS NULL
  UNION ALL SELECT cust_id, 'TYPE:CUST_YEAR_OF_BIRTH' FROM customer
            WHERE cust_year_of_birth IS NOT NULL AND TRY_CAST(cust_year_of_birth AS INTEGER) IS NULL
  UNION ALL SELECT cust_id, 'TYPE:CUST_CREDIT_LIMIT' FROM customer
            WHERE cust_credit_limit IS NOT NULL AND TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) IS NULL
  UNION ALL SELECT cust_id, 'PK_CUSTOMER' FROM customer
            WHERE cust_id IN (SELECT cust_id FROM customer WHERE cust_id IS NOT NULL
                              GROUP BY cust_id HAVING count(*) > 1)
  UNION ALL SELECT cust_id, 'FK_CUSTOMER_COUNTRY' FROM customer
            WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM country_parent)
  UNION ALL SELECT cust_id, 'CK_CUSTOMER_GENDER' FROM customer WHERE cust_gender NOT IN ('M', 'F', 'U')
  UNION ALL SELECT cust_id, 'CK_CUSTOMER_CREDITLIMIT' FROM customer
            WHERE TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) < 0
  UNION ALL SELECT cust_id, 'CK_CUSTOMER_YOB' FROM customer
            WHERE TRY_CAST(cust_year_of_birth AS INTEGER) NOT BETWEEN 1900 AND 2025
  UNION ALL SELECT cust_id, 'CK_CUSTOMER_EMAIL' FROM customer WHERE NOT contains(cust_email, '@')
), channel_report AS (
  SELECT channel_id, channels_desc, 'NOT_NULL:CHANNEL_ID' AS rule_name FROM channel WHERE channel_id IS NULL
  UNION ALL SELECT channel_id, channels_desc, 'NOT_NULL:CHANNELS_DESC' FROM channel WHERE channels_desc IS NULL
  UNION ALL SELECT channel_id, channels_desc, 'NOT_NULL:CHANNEL_CLASS' FROM channel WHERE channel_class IS NULL
  UNION ALL SELECT channel_id, channels_desc, 'LENGTH:CHANNELS_DESC' FROM channel WHERE length(rtrim(channels_desc, ' ')) > 100
  UNION ALL SELECT channel_id, channels_desc, 'LENGTH:CHANNEL_CLASS' FROM channel WHERE length(rtrim(channel_class, ' ')) > 20
  UNION ALL SELECT channel_id, channels_desc, 'LENGTH:CHANNEL_TOTAL' FROM channel WHERE length(rtrim(channel_total, ' ')) > 30
  UNION ALL SELECT channel_id, channels_desc, 'TYPE:CHANNEL_ID' FROM channel
            WHERE channel_id IS NOT NULL AND TRY_CAST(channel_id AS INTEGER) IS NULL
  UNION ALL SELECT channel_id, channels_desc, 'PK_LL_CHANNELS' FROM channel
            WHERE channel_id IN (SELECT channel_id FROM channel WHERE channel_id IS NOT NULL
                                 GROUP BY channel_id HAVING count(*) > 1)
)
"""

VALIDATE_CUSTOMER_BATCH_SQL = VALIDATION_CTES + "SELECT cust_id, rule_name FROM customer_report"

VALIDATE_COUNTRY_BATCH_SQL = VALIDATION_CTES + (
    "SELECT country_id, country_name, rule_name FROM country_report")

VALIDATE_CHANNEL_BATCH_SQL = VALIDATION_CTES + (
    "SELECT channel_id, channels_desc, rule_name FROM channel_report")

VIOLATION_SUMMARY_SQL = VALIDATION_CTES + """
SELECT 'COUNTRY' AS table_name, rule_name, count(*)::BIGINT AS violations FROM country_report GROUP BY rule_name
UNION ALL
SELECT 'CUSTOMER', rule_name, count(*)::BIGINT FROM customer_report GROUP BY rule_name
UNION ALL
SELECT 'LL_CHANNELS', rule_name, count(*)::BIGINT FROM channel_report GROUP BY rule_name
"""

RULE_NOT_NULL_SQL = VALIDATION_CTES + """
SELECT 'COUNTRY' AS table_name, country_id AS row_key, split_part(rule_name, ':', 2) AS column_name
FROM country_report WHERE rule_name LIKE 'NOT_NULL:%'
UNION ALL
SELECT 'CUSTOMER', cust_id, split_part(rule_name, ':', 2) FROM customer_report WHERE rule_name LIKE 'NOT_NULL:%'
UNION ALL
SELECT 'LL_CHANNELS', channel_id, split_part(rule_name, ':', 2) FROM channel_report WHERE rule_name LIKE 'NOT_NULL:%'
"""

RULE_MAX_LENGTH_SQL = VALIDATION_CTES + """, lengths AS (
  SELECT 'COUNTRY' AS table_name, country_id AS row_key, c AS column_name, CAST(n AS INTEGER) AS length FROM (
    SELECT country_id, 'COUNTRY_NAME' AS c, length(rtrim(country_name, ' ')) AS n, 100 AS lim FROM country
    UNION ALL SELECT country_id, 'COUNTRY_SUBREGION', length(rtrim(country_subregion, ' ')), 100 FROM country
    UNION ALL SELECT country_id, 'COUNTRY_REGION', length(rtrim(country_region, ' ')), 100 FROM country
  ) WHERE n > lim
  UNION ALL
  SELECT 'CUSTOMER', cust_id, c, CAST(n AS INTEGER) FROM (
    SELECT cust_id, 'CUST_FIRST_NAME' AS c, length(rtrim(cust_first_name, ' ')) AS n, 50 AS lim FROM customer
    UNION ALL SELECT cust_id, 'CUST_LAST_NAME', length(rtrim(cust_last_name, ' ')), 50 FROM customer
    UNION ALL SELECT cust_id, 'CUST_GENDER', length(rtrim(cust_gender, ' ')), 1 FROM customer
    UNION ALL SELECT cust_id, 'CUST_MAIN_PHONE_NUMBER', length(rtrim(cust_main_phone_number, ' ')), 25 FROM customer
    UNION ALL SELECT cust_id, 'CUST_EMAIL', length(rtrim(cust_email, ' ')), 100 FROM customer
    UNION ALL SELECT cust_id, 'CUST_STREET_ADDRESS', length(rtrim(cust_street_address, ' ')), 200 FROM customer
    UNION ALL SELECT cust_id, 'CUST_POSTAL_CODE', length(rtrim(cust_postal_code, ' ')), 20 FROM customer
    UNION ALL SELECT cust_id, 'CUST_CITY', length(rtrim(cust_city, ' ')), 100 FROM customer
    UNION ALL SELECT cust_id, 'CUST_STATE_PROVINCE', length(rtrim(cust_state_province, ' ')), 100 FROM customer
    UNION ALL SELECT cust_id, 'CUST_MARITAL_STATUS', length(rtrim(cust_marital_status, ' ')), 20 FROM customer
    UNION ALL SELECT cust_id, 'CUST_INCOME_LEVEL', length(rtrim(cust_income_level, ' ')), 50 FROM customer
  ) WHERE n > lim
  UNION ALL
  SELECT 'LL_CHANNELS', channel_id, c, CAST(n AS INTEGER) FROM (
    SELECT channel_id, 'CHANNELS_DESC' AS c, length(rtrim(channels_desc, ' ')) AS n, 100 AS lim FROM channel
    UNION ALL SELECT channel_id, 'CHANNEL_CLASS', length(rtrim(channel_class, ' ')), 20 FROM channel
    UNION ALL SELECT channel_id, 'CHANNEL_TOTAL', length(rtrim(channel_total, ' ')), 30 FROM channel
  ) WHERE n > lim
)
SELECT table_name, row_key, column_name, length FROM lengths
"""

RULE_PRIMARY_KEY_SQL = VALIDATION_CTES + """
SELECT 'COUNTRY' AS table_name, country_id AS key_value, count(*)::BIGINT AS copies
FROM country WHERE country_id IS NOT NULL GROUP BY country_id HAVING count(*) > 1
UNION ALL
SELECT 'CUSTOMER', cust_id, count(*)::BIGINT FROM customer WHERE cust_id IS NOT NULL
GROUP BY cust_id HAVING count(*) > 1
UNION ALL
SELECT 'LL_CHANNELS', channel_id, count(*)::BIGINT FROM channel WHERE channel_id IS NOT NULL
GROUP BY channel_id HAVING count(*) > 1
"""

RULE_FOREIGN_KEY_SQL = VALIDATION_CTES + """
SELECT cust_id, country_id FROM customer
WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM country_parent)
"""

RULE_TYPE_CONVERSION_SQL = VALIDATION_CTES + """
SELECT 'COUNTRY' AS table_name, 'COUNTRY_ID' AS column_name, CAST(country_id AS VARCHAR) AS raw_value
FROM country WHERE country_id IS NOT NULL AND TRY_CAST(country_id AS INTEGER) IS NULL
UNION ALL SELECT 'CUSTOMER', 'CUST_ID', CAST(cust_id AS VARCHAR) FROM customer
  WHERE cust_id IS NOT NULL AND TRY_CAST(cust_id AS INTEGER) IS NULL
UNION ALL SELECT 'CUSTOMER', 'COUNTRY_ID', CAST(country_id AS VARCHAR) FROM customer
  WHERE country_id IS NOT NULL AND TRY_CAST(country_id AS INTEGER) IS NULL
UNION ALL SELECT 'CUSTOMER', 'CUST_YEAR_OF_BIRTH', CAST(cust_year_of_birth AS VARCHAR) FROM customer
  WHERE cust_year_of_birth IS NOT NULL AND TRY_CAST(cust_year_of_birth AS INTEGER) IS NULL
UNION ALL SELECT 'CUSTOMER', 'CUST_CREDIT_LIMIT', CAST(cust_credit_limit AS VARCHAR) FROM customer
  WHERE cust_credit_limit IS NOT NULL AND TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) IS NULL
UNION ALL SELECT 'LL_CHANNELS', 'CHANNEL_ID', CAST(channel_id AS VARCHAR) FROM channel
  WHERE channel_id IS NOT NULL AND TRY_CAST(channel_id AS INTEGER) IS NULL
"""

RULE_GENDER_SQL = VALIDATION_CTES + """
SELECT cust_id, cust_gender FROM customer WHERE cust_gender NOT IN ('M', 'F', 'U')
"""

RULE_GENDER_CASE_INSENSITIVE_SQL = VALIDATION_CTES + """
SELECT cust_id, cust_gender FROM customer
WHERE upper(rtrim(cust_gender, ' ')) NOT IN ('M', 'F', 'U')
"""

RULE_MARITAL_STATUS_V1_SQL = VALIDATION_CTES + """
SELECT cust_id, cust_marital_status FROM customer
WHERE cust_marital_status NOT IN ('single', 'married', 'divorced', 'widow')
"""

RULE_INCOME_LEVEL_V1_SQL = VALIDATION_CTES + """
SELECT cust_id, cust_income_level FROM customer
WHERE cust_income_level NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H')
"""

RULE_CREDIT_LIMIT_SQL = VALIDATION_CTES + """
SELECT cust_id, TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) AS cust_credit_limit FROM customer
WHERE TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) < 0
"""

RULE_BIRTH_YEAR_SQL = VALIDATION_CTES + """
SELECT cust_id, cust_year_of_birth FROM customer
WHERE TRY_CAST(cust_year_of_birth AS INTEGER) NOT BETWEEN 1900 AND 2025
"""

RULE_EMAIL_SQL = VALIDATION_CTES + """
SELECT cust_id, cust_email FROM customer WHERE NOT contains(cust_email, '@')
"""

RULE_CHANNEL_CLASS_V1_SQL = VALIDATION_CTES + """
SELECT channel_id, channel_class FROM channel
WHERE channel_class NOT IN ('Direct', 'Indirect', 'Other')
"""

# Row-level verdicts over the candidates of VALIDATION_CTES: whether a row
# breaks any v2 row rule (required values, lengths, types, checks). Keys are
# judged separately, since their parent differs between jobs.
CUSTOMER_ROW_BROKEN = """(
  cust_id IS NULL OR cust_first_name IS NULL OR cust_last_name IS NULL OR country_id IS NULL
  OR COALESCE(length(rtrim(cust_first_name, ' ')) > 50, false)
  OR COALESCE(length(rtrim(cust_last_name, ' ')) > 50, false)
  OR COALESCE(length(rtrim(cust_gender, ' ')) > 1, false)
  OR COALESCE(length(rtrim(cust_main_phone_number, ' ')) > 25, false)
  OR COALESCE(length(rtrim(cust_email, ' ')) > 100, false)
  OR COALESCE(length(rtrim(cust_street_address, ' ')) > 200, false)
  OR COALESCE(length(rtrim(cust_postal_code, ' ')) > 20, false)
  OR COALESCE(length(rtrim(cust_city, ' ')) > 100, false)
  OR COALESCE(length(rtrim(cust_state_province, ' ')) > 100, false)
  OR COALESCE(length(rtrim(cust_marital_status, ' ')) > 20, false)
  OR COALESCE(length(rtrim(cust_income_level, ' ')) > 50, false)
  OR (cust_id IS NOT NULL AND TRY_CAST(cust_id AS INTEGER) IS NULL)
  OR (country_id IS NOT NULL AND TRY_CAST(country_id AS INTEGER) IS NULL)
  OR (cust_year_of_birth IS NOT NULL AND TRY_CAST(cust_year_of_birth AS INTEGER) IS NULL)
  OR (cust_credit_limit IS NOT NULL AND TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) IS NULL)
  OR COALESCE(cust_gender NOT IN ('M', 'F', 'U'), false)
  OR COALESCE(TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) < 0, false)
  OR COALESCE(TRY_CAST(cust_year_of_birth AS INTEGER) NOT BETWEEN 1900 AND 2025, false)
  OR COALESCE(NOT contains(cust_email, '@'), false)
)"""

CUSTOMER_KEY_REPEATED = """(
  cust_id IN (SELECT cust_id FROM customer WHERE cust_id IS NOT NULL
              GROUP BY cust_id HAVING count(*) > 1)
)"""

# The customer rows a load keeps when the foreign key checks every country
# id the internal extract carries, converted to the target types.
VALID_CUSTOMER_BATCH_SQL = VALIDATION_CTES + f"""
SELECT TRY_CAST(cust_id AS INTEGER) AS cust_id, cust_first_name, cust_last_name, cust_gender,
       cust_main_phone_number, cust_email, cust_street_address, cust_postal_code,
       cust_city, cust_state_province, TRY_CAST(country_id AS INTEGER) AS country_id,
       TRY_CAST(cust_year_of_birth AS INTEGER) AS cust_year_of_birth,
       cust_marital_status, cust_income_level,
       TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) AS cust_credit_limit
FROM customer
WHERE NOT {CUSTOMER_ROW_BROKEN} AND NOT COALESCE({CUSTOMER_KEY_REPEATED}, false)
  AND country_id IN (SELECT country_id FROM cust_internal WHERE country_id IS NOT NULL)
"""
