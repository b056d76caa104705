"""Profiles of the staging extracts and candidates, to size and judge rules.

These reports answer the questions asked before a contract is declared or
relaxed: which values does a column really hold, how long are they, which
keys repeat and why, and how often would each rule break.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.contract import Contract
from dimforge.operators.extract import sorted_profile
from dimforge.operators.profile import (
    distinct_profile,
    frequent_values,
    length_profile,
    length_quantiles,
    value_counts,
)
from dimforge.operators.validate import ROW_RULE_KINDS, row_rule_expr
from dimforge.plans.dimensions import (
    AS_OF,
    CHANNELS,
    COUNTRY,
    COUNTRY_FIELDS,
    CUSTOMER,
    EXTERNAL,
    INTERNAL,
    channel_candidate,
    customer_candidate,
    read_channels,
    read_external,
    read_internal,
)
from dimforge.plans.quality import VALIDATION_CTES, candidates
from dimforge.sources.staging import read_source, staging_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def channel_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The channel class labels the extract holds, in binary order, NULL first."""
    channels = channel_candidate(read_channels(spark, folder))
    return sorted_profile(channels, "channel_class")


# Reference SQL of the channel class profile: distinct labels numbered in
# byte order with NULL first.
CHANNEL_CLASS_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY channel_class ASC NULLS FIRST) AS INTEGER) AS position,
       channel_class
FROM (SELECT DISTINCT channel_class FROM channel_src) d
"""


def customer_domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of the merged gender, marital status, income level and
    channel class: the data behind the declared value lists."""
    customer = customer_candidate(read_internal(spark, folder), read_external(spark, folder))
    channels = read_channels(spark, folder)
    return _union([
        value_counts(customer, ["cust_gender", "cust_marital_status", "cust_income_level"]),
        value_counts(channels, ["channel_class"]),
    ]).select("column_name", "value", F.col("rows").cast("bigint"))


def _limits(contract: Contract) -> dict[str, int]:
    return {c.field: c.max_length for c in contract.columns if c.is_text and c.max_length}


def column_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value of every text column of the three candidates vs its limit."""
    country, customer, channels = candidates(spark, folder)
    parts = []
    for table, df, contract in (("COUNTRY", country, COUNTRY), ("CUSTOMER", customer, CUSTOMER),
                                ("LL_CHANNELS", channels, CHANNELS)):
        parts.append(length_profile(df, _limits(contract)).select(
            F.lit(table).alias("table_name"), "*"))
    return _union(parts)


def country_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Country ids the internal extract spells in two or more ways.

    Two grouped counts: the first collapses the rows to one per exact tuple
    (a country with millions of rows moves one row per task), the second
    counts the tuples per id.
    """
    internal = read_internal(spark, folder)
    tuples = (
        internal.where(F.col("country_id").isNotNull())
        .groupBy(*COUNTRY_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        tuples.groupBy("country_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") > 1)
        .select(F.col("country_id").cast("bigint"), F.col("variants").cast("bigint"),
                F.col("rows").cast("bigint"))
    )


CUSTOMER_VERSION_FIELDS = [
    "cust_id", "cust_first_name", "cust_last_name", "cust_gender",
    "cust_main_phone_number", "cust_email", "cust_street_address",
    "cust_postal_code", "cust_city", "cust_state_province", "country_id",
    "country_name", "country_subregion", "country_region",
]


def customer_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys on two or more internal rows: re-sends vs changed versions."""
    internal = read_internal(spark, folder, extra=["batch_id"])
    versions = (
        internal.where(F.col("cust_id").isNotNull())
        .groupBy(*CUSTOMER_VERSION_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"), F.min("batch_id").alias("b0"),
             F.max("batch_id").alias("b1"))
    )
    return (
        versions.groupBy("cust_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
             F.min("b0").alias("first_batch_id"), F.max("b1").alias("last_batch_id"))
        .where(F.col("rows") > 1)
        .select(F.col("cust_id").cast("bigint"), F.col("rows").cast("bigint"),
                F.col("versions").cast("bigint"), "first_batch_id", "last_batch_id")
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct and exact NULL counts of every internal column."""
    return distinct_profile(read_source(spark, staging_path(folder, INTERNAL)))


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate length percentiles of every text column of both extracts."""
    parts = []
    for table in (INTERNAL, EXTERNAL):
        df = read_source(spark, staging_path(folder, table))
        parts.append(length_quantiles(df, _string_columns(df)).select(
            F.lit(table).alias("table_name"), "*"))
    return _union(parts)


FREQUENT_COLUMNS = ["cust_first_name", "cust_last_name", "cust_city", "country_name"]


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent first names, last names, cities and country names."""
    internal = read_source(spark, staging_path(folder, INTERNAL), FREQUENT_COLUMNS)
    return frequent_values(internal, FREQUENT_COLUMNS)


# Rows to examine when estimating violation shares. An estimate from n
# uniformly sampled rows has a standard error of sqrt(p(1-p)/n); 20,000 rows
# keep the 95% interval inside 0.002 plus 10% of the share for every p. Large
# tables are sampled at 2%, which is more.
RATE_SAMPLE_ROWS = 20_000
MIN_FRACTION = 0.02


def sampled_violation_rates(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Estimated share of customer candidate rows breaking each v2 row rule.

    The sampling fraction is set from the internal row count (a lower bound
    of the candidate size, read from file footers), at least 2%.
    """
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    n = internal.count()
    fraction = min(1.0, max(MIN_FRACTION, RATE_SAMPLE_ROWS / max(n, 1)))
    candidate = customer_candidate(internal, external)
    sample = candidate.sample(False, fraction, seed) if fraction < 1.0 else candidate
    rules = [r for r in CUSTOMER.rules() if r.kind in ROW_RULE_KINDS]
    counts = sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        *[F.count(F.when(row_rule_expr(CUSTOMER, r, AS_OF), 1)).alias(r.name) for r in rules],
    )
    return counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("rule_name"),
                     F.col(f"`{r.name}`").alias("broken"))
            for r in rules
        ])).alias("r"),
        F.col("sampled_rows"),
    ).select(
        "r.rule_name",
        F.when(F.col("sampled_rows") > 0, F.col("r.broken") / F.col("sampled_rows"))
        .otherwise(F.lit(0.0)).cast("double").alias("est_share"),
        F.col("sampled_rows").cast("bigint"),
    )


# ------------------------------------------------------------ reference SQL
CUSTOMER_DOMAIN_PROFILE_SQL = VALIDATION_CTES + """
SELECT 'cust_gender' AS column_name, cust_gender AS value, count(*)::BIGINT AS rows FROM customer GROUP BY cust_gender
UNION ALL SELECT 'cust_marital_status', cust_marital_status, count(*) FROM customer GROUP BY cust_marital_status
UNION ALL SELECT 'cust_income_level', cust_income_level, count(*) FROM customer GROUP BY cust_income_level
UNION ALL SELECT 'channel_class', channel_class, count(*) FROM channel_src GROUP BY channel_class
"""


def _length_profile_sql(table: str, source: str, limits: dict[str, int]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c.upper()}' AS column_name, {n}::INTEGER AS max_length, "
        f"max(length(rtrim({c}, ' ')))::INTEGER AS max_chars, max(strlen({c}))::INTEGER AS max_bytes, "
        f"(count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}))::BIGINT AS over_limit FROM {source}"
        for c, n in limits.items()
    )


COLUMN_LENGTH_PROFILE_SQL = VALIDATION_CTES + "\nUNION ALL\n".join([
    _length_profile_sql("COUNTRY", "country", _limits(COUNTRY)),
    _length_profile_sql("CUSTOMER", "customer", _limits(CUSTOMER)),
    _length_profile_sql("LL_CHANNELS", "channel", _limits(CHANNELS)),
])

COUNTRY_SPELLING_CONFLICTS_SQL = """
SELECT country_id, count(*)::BIGINT AS variants, sum(n)::BIGINT AS rows
FROM (SELECT country_id, country_name, country_subregion, country_region, count(*) AS n
      FROM cust_internal WHERE country_id IS NOT NULL
      GROUP BY country_id, country_name, country_subregion, country_region)
GROUP BY country_id HAVING count(*) > 1
"""

CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT cust_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions,
       min(b0) AS first_batch_id, max(b1) AS last_batch_id
FROM (SELECT cust_id, cust_first_name, cust_last_name, cust_gender, cust_main_phone_number,
             cust_email, cust_street_address, cust_postal_code, cust_city, cust_state_province,
             country_id, country_name, country_subregion, country_region,
             count(*) AS n, min(batch_id) AS b0, max(batch_id) AS b1
      FROM cust_internal WHERE cust_id IS NOT NULL
      GROUP BY ALL)
GROUP BY cust_id HAVING sum(n) > 1
"""


def channel_total_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per channel roll-up label; a constant label gives one row."""
    channels = read_channels(spark, folder)
    return value_counts(channels, ["channel_total"]).select(
        F.col("value").alias("channel_total"), F.col("rows").cast("bigint"))


CHANNEL_TOTAL_PROFILE_SQL = """
SELECT channel_total, count(*)::BIGINT AS rows FROM channel_src GROUP BY channel_total
"""
