"""Loading the three dimensions, all-or-nothing, in dependency order.

Country loads before customer, because the customer foreign key checks the
countries that are actually in COUNTRY; channels are independent. Each load
builds its candidate, validates it against the version-2 contract together
with the rows already in the target, and appends it only if no rule breaks.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.validate import flag_violations, is_violating
from dimforge.plans.dimensions import (
    AS_OF,
    CHANNELS,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_FIELDS,
    channel_candidate,
    country_candidate,
    customer_candidate,
    customer_key_copies,
    internal_country_ids,
    read_channels,
    read_external,
    read_internal,
)
from dimforge.session import new_scratch_path
from dimforge.sinks.load import LoadResult, validated_append
from dimforge.sinks.tables import (
    append_atomic,
    discard,
    ensure_table,
    materialize,
    read_meta,
    read_table,
)
from dimforge.operators.conform import conform
from dimforge.operators.joins import drop_salts
from dimforge.plans.quality import (
    CUSTOMER_KEY_REPEATED,
    CUSTOMER_ROW_BROKEN,
    VALID_CUSTOMER_BATCH_SQL,
    VALIDATION_CTES,
)

FK_COUNTRY = "FK_CUSTOMER_COUNTRY"

# Reference SQL of the customer candidate converted to the target types:
# the left join of the two extracts with the external gender taking
# precedence and values that do not fit their type turned into NULL.
CUSTOMER_CANDIDATE_SQL = """
SELECT TRY_CAST(i.cust_id AS INTEGER) AS cust_id,
       i.cust_first_name, i.cust_last_name,
       COALESCE(e.cust_gender, i.cust_gender) AS cust_gender,
       i.cust_main_phone_number, i.cust_email, i.cust_street_address,
       i.cust_postal_code, i.cust_city, i.cust_state_province,
       TRY_CAST(i.country_id AS INTEGER) AS country_id,
       TRY_CAST(e.cust_year_of_birth AS INTEGER) AS cust_year_of_birth,
       e.cust_marital_status, e.cust_income_level,
       TRY_CAST(e.cust_credit_limit AS DECIMAL(18,2)) AS cust_credit_limit
FROM cust_internal i
LEFT JOIN cust_external e ON i.cust_id = e.cust_id
"""

# Reference SQL of the country candidate: distinct exact tuples.
COUNTRY_CANDIDATE_SQL = """
SELECT DISTINCT TRY_CAST(country_id AS INTEGER) AS country_id,
       country_name, country_subregion, country_region
FROM cust_internal
"""

# Reference SQL of the channel candidate: every row, description renamed.
CHANNEL_CANDIDATE_SQL = """
SELECT TRY_CAST(channel_id AS INTEGER) AS channel_id,
       channel_desc AS channels_desc, channel_class, channel_total
FROM channel_src
"""


# ------------------------------------------------------------------ loads
def load_country(
    spark: SparkSession, internal: DataFrame, target: str, as_of: dt.date | None = None
) -> LoadResult:
    """Extract the country candidate and append it to COUNTRY all-or-nothing."""
    return validated_append(
        spark, country_candidate(internal), COUNTRY, target, as_of=as_of,
        report_columns=("country_id", "country_name"),
    )


def load_customer(
    spark: SparkSession,
    internal: DataFrame,
    external: DataFrame,
    target: str,
    country_keys: DataFrame,
    as_of: dt.date | None = None,
) -> LoadResult:
    """Merge, validate (foreign key against ``country_keys``) and append."""
    candidate = customer_candidate(internal, external, keep_salt=True)
    return validated_append(
        spark, candidate, CUSTOMER, target, as_of=as_of,
        parents={FK_COUNTRY: country_keys},
        key_copies=customer_key_copies(internal, external),
    )


def load_channels(
    spark: SparkSession, channels: DataFrame, target: str, as_of: dt.date | None = None
) -> LoadResult:
    """Copy the channel extract into LL_CHANNELS all-or-nothing."""
    return validated_append(
        spark, channel_candidate(channels), CHANNELS, target, as_of=as_of,
        report_columns=("channel_id", "channels_desc"),
    )


def load_all(spark: SparkSession, folder: str, targets: str, as_of: dt.date | None = None) -> list[LoadResult]:
    """Country, then customer against the loaded countries; channels alongside.

    The channel load depends on neither, so it runs in a second thread while
    the country and customer loads run one after the other; Spark schedules
    the jobs of both side by side.
    """
    as_of = as_of or dt.date.today()
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    with ThreadPoolExecutor(max_workers=1) as side:
        channels = side.submit(load_channels, spark, read_channels(spark, folder),
                               f"{targets}/LL_CHANNELS", as_of)
        country = load_country(spark, internal, f"{targets}/COUNTRY", as_of)
        loaded_countries = read_table(spark, COUNTRY, f"{targets}/COUNTRY").select("country_id")
        customer = load_customer(
            spark, internal, external, f"{targets}/CUSTOMER", loaded_countries, as_of
        )
        return [country, customer, channels.result()]


# --------------------------------------------------------------- queries
def country_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load COUNTRY from the internal extract into a fresh target.

    Returns the candidate rows (converted), whether or not they loaded.
    """
    targets = new_scratch_path(spark, "targets")
    return load_country(spark, read_internal(spark, folder), f"{targets}/COUNTRY", AS_OF).candidate


def customer_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load COUNTRY, then CUSTOMER against it, into fresh targets.

    Returns the 15-column customer candidate, converted to the target types.
    """
    targets = new_scratch_path(spark, "targets")
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    load_country(spark, internal, f"{targets}/COUNTRY", AS_OF)
    loaded = read_table(spark, COUNTRY, f"{targets}/COUNTRY").select("country_id")
    result = load_customer(spark, internal, external, f"{targets}/CUSTOMER", loaded, AS_OF)
    return result.candidate


def channel_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load LL_CHANNELS from the channel extract into a fresh target."""
    targets = new_scratch_path(spark, "targets")
    return load_channels(spark, read_channels(spark, folder), f"{targets}/LL_CHANNELS", AS_OF).candidate


LOAD_SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("candidate_rows", T.LongType()),
    T.StructField("violating_rows", T.LongType()),
    T.StructField("loaded", T.BooleanType()),
    T.StructField("rows_written", T.LongType()),
])


def dimension_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three loads into empty targets; one summary row per table."""
    targets = new_scratch_path(spark, "targets")
    results = load_all(spark, folder, targets, AS_OF)
    rows = [
        (r.table, r.candidate_rows, r.violating_rows, r.loaded, r.rows_written)
        for r in results
    ]
    return spark.createDataFrame(rows, LOAD_SUMMARY_SCHEMA)


def valid_customer_batch(spark: SparkSession, internal: DataFrame, external: DataFrame,
                         as_of: dt.date | None = None) -> DataFrame:
    """Customer candidate rows breaking no v2 rule (values as given).

    Uniqueness counts all candidate rows; the foreign key is checked against
    every country id the internal extract carries.
    """
    candidate = customer_candidate(internal, external, keep_salt=True)
    flagged = flag_violations(
        candidate, CUSTOMER, as_of=as_of,
        parents={FK_COUNTRY: internal_country_ids(internal)},
        key_copies=customer_key_copies(internal, external),
    )
    return flagged.where(~is_violating()).select(*CUSTOMER_FIELDS)


def customer_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load a valid customer batch, then the same load again.

    The second run finds every key already present and is refused as a
    whole, so the table read back holds exactly one copy of the batch.
    """
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    run = new_scratch_path(spark, "rerun")
    batch = materialize(spark, valid_customer_batch(spark, internal, external, AS_OF), f"{run}/batch")
    target = f"{run}/CUSTOMER"
    parents = {FK_COUNTRY: internal_country_ids(internal)}
    first = validated_append(spark, batch, CUSTOMER, target, as_of=AS_OF, parents=parents)
    second = validated_append(spark, batch, CUSTOMER, target, as_of=AS_OF, parents=parents)
    if first.violating_rows or second.loaded and second.candidate_rows:
        raise RuntimeError("a repeated customer load was not refused")
    return read_table(spark, CUSTOMER, target)


QUARANTINE = "quarantine"
# The quarantine table keeps the rows as they arrived plus ``rule_names``;
# summaries read only that column.
QUARANTINE_RULES_SCHEMA = T.StructType([T.StructField("rule_names", T.ArrayType(T.StringType()))])


def load_with_quarantine(
    spark: SparkSession,
    internal: DataFrame,
    external: DataFrame,
    target: str,
    as_of: dt.date | None = None,
) -> tuple[int, int]:
    """Append the valid customer rows; divert the others with their rules.

    A key carried by two or more candidate rows sends all of them to the
    quarantine table (no winner is picked). Returns (appended, quarantined).
    """
    ensure_table(spark, CUSTOMER, target)
    existing = read_table(spark, CUSTOMER, target).select("cust_id")
    candidate = customer_candidate(internal, external, keep_salt=True)
    flagged = flag_violations(
        candidate, CUSTOMER, as_of=as_of,
        parents={FK_COUNTRY: internal_country_ids(internal)},
        existing_keys=existing,
        key_copies=customer_key_copies(internal, external),
    )
    scratch = new_scratch_path(spark, "candidate-customer")
    snapshot = materialize(spark, drop_salts(flagged), scratch)
    good = conform(snapshot.where(~is_violating()), CUSTOMER)
    bad = snapshot.where(is_violating()).select(
        *CUSTOMER_FIELDS, F.col("violations").alias("rule_names")
    )
    counts = snapshot.agg(
        F.sum(F.when(is_violating(), 0).otherwise(1)).alias("good"),
        F.sum(F.when(is_violating(), 1).otherwise(0)).alias("bad"),
    ).first()
    # One commit holds both, so a stop leaves all of the load or none of it.
    append_atomic(spark, good, target, meta={QUARANTINE: bad})
    discard(spark, scratch)
    return int(counts["good"] or 0), int(counts["bad"] or 0)


def customer_load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid customers, quarantine the rest; return the appended rows."""
    run = new_scratch_path(spark, "quarantine-load")
    load_with_quarantine(
        spark, read_internal(spark, folder), read_external(spark, folder),
        f"{run}/CUSTOMER", AS_OF,
    )
    return read_table(spark, CUSTOMER, f"{run}/CUSTOMER")


# Reference SQL of the rerun and quarantine loads: both end with exactly the
# customer rows that break no rule, once each.
CUSTOMER_LOAD_RERUN_SQL = VALID_CUSTOMER_BATCH_SQL
CUSTOMER_LOAD_WITH_QUARANTINE_SQL = VALID_CUSTOMER_BATCH_SQL

# Reference SQL of the three-table load: per table, candidate rows, rows
# breaking a v2 rule, and whether the table loaded. The customer foreign key
# sees COUNTRY as the country load left it: all its ids, or none.
DIMENSION_LOAD_ALL_SQL = VALIDATION_CTES + f""", country_flags AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE country_id IS NULL OR country_name IS NULL
                            OR country_subregion IS NULL OR country_region IS NULL
                            OR COALESCE(length(rtrim(country_name, ' ')) > 100, false)
                            OR COALESCE(length(rtrim(country_subregion, ' ')) > 100, false)
                            OR COALESCE(length(rtrim(country_region, ' ')) > 100, false)
                            OR (country_id IS NOT NULL AND TRY_CAST(country_id AS INTEGER) IS NULL)
                            OR country_id IN (SELECT country_id FROM country WHERE country_id IS NOT NULL
                                              GROUP BY country_id HAVING count(*) > 1)) AS bad
  FROM country
), country_loaded AS (
  SELECT country_id FROM country WHERE (SELECT bad FROM country_flags) = 0
), customer_flags AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE {CUSTOMER_ROW_BROKEN}
                            OR COALESCE({CUSTOMER_KEY_REPEATED}, false)
                            OR (country_id IS NOT NULL
                                AND country_id NOT IN (SELECT country_id FROM country_loaded))) AS bad
  FROM customer
), channel_flags AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE channel_id IS NULL OR channels_desc IS NULL OR channel_class IS NULL
                            OR COALESCE(length(rtrim(channels_desc, ' ')) > 100, false)
                            OR COALESCE(length(rtrim(channel_class, ' ')) > 20, false)
                            OR COALESCE(length(rtrim(channel_total, ' ')) > 30, false)
                            OR (channel_id IS NOT NULL AND TRY_CAST(channel_id AS INTEGER) IS NULL)
                            OR channel_id IN (SELECT channel_id FROM channel WHERE channel_id IS NOT NULL
                                              GROUP BY channel_id HAVING count(*) > 1)) AS bad
  FROM channel
)
SELECT 'COUNTRY' AS table_name, n::BIGINT AS candidate_rows, bad::BIGINT AS violating_rows,
       bad = 0 AS loaded, (CASE WHEN bad = 0 THEN n ELSE 0 END)::BIGINT AS rows_written FROM country_flags
UNION ALL
SELECT 'CUSTOMER', n, bad, bad = 0, CASE WHEN bad = 0 THEN n ELSE 0 END FROM customer_flags
UNION ALL
SELECT 'LL_CHANNELS', n, bad, bad = 0, CASE WHEN bad = 0 THEN n ELSE 0 END FROM channel_flags
"""


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the quarantine load diverted, per broken rule.

    Runs the quarantine load into fresh targets and counts the quarantine
    table's rows per rule name (a row breaking two rules counts for both).
    """
    run = new_scratch_path(spark, "quarantine-summary")
    load_with_quarantine(
        spark, read_internal(spark, folder), read_external(spark, folder),
        f"{run}/CUSTOMER", AS_OF,
    )
    quarantine = read_meta(spark, f"{run}/CUSTOMER", QUARANTINE, QUARANTINE_RULES_SCHEMA)
    return (
        quarantine.select(F.explode("rule_names").alias("rule_name"))
        .groupBy("rule_name").agg(F.count(F.lit(1)).cast("bigint").alias("quarantined_rows"))
    )


# Reference SQL of the quarantine summary: v2 rule counts with the foreign
# key checked against every country id of the internal extract.
QUARANTINE_SUMMARY_SQL = VALIDATION_CTES + """
SELECT rule_name, count(*)::BIGINT AS quarantined_rows FROM (
  SELECT rule_name FROM customer_report WHERE rule_name <> 'FK_CUSTOMER_COUNTRY'
  UNION ALL
  SELECT 'FK_CUSTOMER_COUNTRY' FROM customer
  WHERE country_id IS NOT NULL
    AND country_id NOT IN (SELECT country_id FROM cust_internal WHERE country_id IS NOT NULL)
) GROUP BY rule_name
"""
