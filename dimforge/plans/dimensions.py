"""The three dimensions: their contracts and their load candidates.

COUNTRY is the distinct country tuples of the internal customer extract.
CUSTOMER merges the internal extract with the external one: ten internal
fields and the country key, four attributes that only the external source
has, and the gender, where a non-NULL external value wins. LL_CHANNELS is a
straight copy of the channel extract with one column renamed.

Each table has two contract versions. Version 1 is the table as first
declared. Version 2 is what remained after the declared rules met the real
data: the income level column widened from 20 to 50 characters and the
marital status, income level and channel class value lists dropped. Loads run
against version 2; version 1 is kept to show what the relaxation forgave.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.contract import (
    INT,
    ColumnSpec,
    Contract,
    ForeignKey,
    at_least,
    contains,
    one_of,
    year_between,
)
from dimforge.operators.enrich import enrich, key_counts
from dimforge.operators.joins import salt_column, with_null_salt
from dimforge.operators.extract import extract_dimension, map_columns
from dimforge.sources.staging import read_source, staging_path

# The as-of date that pins "the current year" for the birth-year rule, so
# that results do not change when the calendar does.
AS_OF = dt.date(2025, 12, 31)

INTERNAL = "cust_internal"
EXTERNAL = "cust_external"
CHANNEL_SOURCE = "channel_src"
KEY_MAP = "country_key_map"
DELETE_REQUESTS = "country_delete_req"

DECIMAL_18_2 = "decimal(18,2)"

# ------------------------------------------------------------------ COUNTRY
COUNTRY = Contract(
    table="COUNTRY",
    columns=(
        ColumnSpec("COUNTRY_ID", INT, required=True),
        ColumnSpec("COUNTRY_NAME", max_length=100, required=True),
        ColumnSpec("COUNTRY_SUBREGION", max_length=100, required=True),
        ColumnSpec("COUNTRY_REGION", max_length=100, required=True),
    ),
    key_column="COUNTRY_ID",
    key_name="PK_COUNTRY",
    version=2,
)

# ----------------------------------------------------------------- CUSTOMER
# Allowed values of the declared value-list checks, as declared.
GENDER_CODES = ("M", "F", "U")
MARITAL_STATUSES = ("single", "married", "divorced", "widow")
INCOME_CODES = ("A", "B", "C", "D", "E", "F", "G", "H")
CHANNEL_CLASSES = ("Direct", "Indirect", "Other")

CUSTOMER_V1 = Contract(
    table="CUSTOMER",
    columns=(
        ColumnSpec("CUST_ID", INT, required=True),
        ColumnSpec("CUST_FIRST_NAME", max_length=50, required=True),
        ColumnSpec("CUST_LAST_NAME", max_length=50, required=True),
        ColumnSpec("CUST_GENDER", max_length=1),
        ColumnSpec("CUST_MAIN_PHONE_NUMBER", max_length=25),
        ColumnSpec("CUST_EMAIL", max_length=100),
        ColumnSpec("CUST_STREET_ADDRESS", max_length=200),
        ColumnSpec("CUST_POSTAL_CODE", max_length=20),
        ColumnSpec("CUST_CITY", max_length=100),
        ColumnSpec("CUST_STATE_PROVINCE", max_length=100),
        ColumnSpec("COUNTRY_ID", INT, required=True),
        ColumnSpec("CUST_YEAR_OF_BIRTH", INT),
        ColumnSpec("CUST_MARITAL_STATUS", max_length=20),
        ColumnSpec("CUST_INCOME_LEVEL", max_length=20),
        ColumnSpec("CUST_CREDIT_LIMIT", DECIMAL_18_2),
    ),
    key_column="CUST_ID",
    key_name="PK_CUSTOMER",
    foreign_keys=(ForeignKey("FK_CUSTOMER_COUNTRY", "COUNTRY_ID", "COUNTRY", "COUNTRY_ID"),),
    checks=(
        one_of("CK_CUSTOMER_GENDER", "CUST_GENDER", GENDER_CODES),
        one_of("CK_CUSTOMER_MARITAL", "CUST_MARITAL_STATUS", MARITAL_STATUSES),
        one_of("CK_CUSTOMER_INCOME", "CUST_INCOME_LEVEL", INCOME_CODES),
        at_least("CK_CUSTOMER_CREDITLIMIT", "CUST_CREDIT_LIMIT", 0),
        year_between("CK_CUSTOMER_YOB", "CUST_YEAR_OF_BIRTH", 1900),
        contains("CK_CUSTOMER_EMAIL", "CUST_EMAIL", "@"),
    ),
    version=1,
)

# Version 2: the income labels were longer than declared and not letter
# codes, and marital status had more categories than the declared list.
CUSTOMER = (
    CUSTOMER_V1.widen("CUST_INCOME_LEVEL", 50)
    .drop_rule("CK_CUSTOMER_MARITAL")
    .drop_rule("CK_CUSTOMER_INCOME")
)

# -------------------------------------------------------------- LL_CHANNELS
CHANNELS_V1 = Contract(
    table="LL_CHANNELS",
    columns=(
        ColumnSpec("CHANNEL_ID", INT, required=True),
        ColumnSpec("CHANNELS_DESC", max_length=100, required=True),
        ColumnSpec("CHANNEL_CLASS", max_length=20, required=True),
        ColumnSpec("CHANNEL_TOTAL", max_length=30),
    ),
    key_column="CHANNEL_ID",
    key_name="PK_LL_CHANNELS",
    checks=(one_of("CK_CHANNEL_CLASS", "CHANNEL_CLASS", CHANNEL_CLASSES),),
    version=1,
)

# Version 2: the source uses other class labels than the declared ones.
CHANNELS = CHANNELS_V1.drop_rule("CK_CHANNEL_CLASS")

COUNTRY_V1 = COUNTRY
CONTRACTS_V1 = {"COUNTRY": COUNTRY_V1, "CUSTOMER": CUSTOMER_V1, "LL_CHANNELS": CHANNELS_V1}
CONTRACTS_V2 = {"COUNTRY": COUNTRY, "CUSTOMER": CUSTOMER, "LL_CHANNELS": CHANNELS}

# --------------------------------------------------------- staging columns
COUNTRY_FIELDS = ["country_id", "country_name", "country_subregion", "country_region"]
INTERNAL_CUSTOMER_FIELDS = [
    "cust_id", "cust_first_name", "cust_last_name", "cust_gender",
    "cust_main_phone_number", "cust_email", "cust_street_address",
    "cust_postal_code", "cust_city", "cust_state_province", "country_id",
]
INTERNAL_FIELDS = INTERNAL_CUSTOMER_FIELDS + COUNTRY_FIELDS[1:]
EXTERNAL_FIELDS = [
    "cust_id", "cust_gender", "cust_year_of_birth", "cust_marital_status",
    "cust_income_level", "cust_credit_limit",
]
CHANNEL_FIELDS = ["channel_id", "channel_desc", "channel_class", "channel_total"]
CUSTOMER_FIELDS = CUSTOMER.fields

# What each load needs from each extract, with the target type of the value.
REQUIRED_STAGING = {
    INTERNAL: [(c, "int" if c in ("cust_id", "country_id") else "string") for c in INTERNAL_FIELDS],
    EXTERNAL: [
        (c, "int" if c in ("cust_id", "cust_year_of_birth") else
         DECIMAL_18_2 if c == "cust_credit_limit" else "string")
        for c in EXTERNAL_FIELDS
    ],
    CHANNEL_SOURCE: [(c, "int" if c == "channel_id" else "string") for c in CHANNEL_FIELDS],
}


# ------------------------------------------------------------------ readers
def read_internal(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    return read_source(spark, staging_path(folder, INTERNAL), INTERNAL_FIELDS + list(extra or []))


def read_external(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    return read_source(spark, staging_path(folder, EXTERNAL), EXTERNAL_FIELDS + list(extra or []))


def read_channels(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, staging_path(folder, CHANNEL_SOURCE), CHANNEL_FIELDS)


# --------------------------------------------------------------- candidates
def country_candidate(internal: DataFrame) -> DataFrame:
    """Distinct exact country tuples of the internal extract (values as given)."""
    return extract_dimension(internal, COUNTRY_FIELDS)


def customer_candidate(
    internal: DataFrame,
    external: DataFrame,
    keep: list[str] | tuple[str, ...] = (),
    sources: bool = False,
    keep_salt: bool = False,
) -> DataFrame:
    """The merged customer rows, values as given (before conversion).

    One row per pair of an internal row and an external row with equal
    non-NULL ``cust_id``; an internal row without a match appears once with
    NULL external attributes; external rows without a match are dropped.
    ``keep`` lists further internal columns to carry along (for example
    ``country_name`` or ``batch_id``); with ``sources`` the output also has
    ``internal_gender``, ``external_gender`` and ``matched``. ``keep_salt``
    keeps the join's salt column for a key check that follows.
    """
    base = internal.select(
        *[F.col(c) for c in INTERNAL_CUSTOMER_FIELDS if c != "cust_gender"],
        F.col("cust_gender").alias("internal_gender"),
        *[F.col(c) for c in keep],
    )
    if keep_salt and not internal.isStreaming:
        # Salts of both keys the checks join on, taken on the scan.
        base = with_null_salt(with_null_salt(base, "cust_id"), "country_id")
    extra = external.select(
        F.col("cust_id"),
        F.col("cust_gender").alias("external_gender"),
        *[F.col(c) for c in EXTERNAL_FIELDS[2:]],
        F.lit(True).alias("matched"),
    )
    merged = enrich(
        base, extra, "cust_id",
        take=["external_gender", *EXTERNAL_FIELDS[2:], "matched"],
        prefer_extra={"cust_gender": ("external_gender", "internal_gender")},
        keep_salt=keep_salt,
    )
    cols = [F.col(c) for c in CUSTOMER_FIELDS] + [F.col(c) for c in keep]
    if sources:
        cols += [
            F.col("internal_gender"),
            F.col("external_gender"),
            F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
        ]
    if keep_salt and not internal.isStreaming:
        cols += [F.col(salt_column(["cust_id"])), F.col(salt_column(["country_id"]))]
    return merged.select(*cols)


def customer_key_copies(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Candidate rows per non-NULL ``cust_id`` without building the candidate.

    A key with ``i`` internal and ``e`` external rows gives ``i * max(e, 1)``
    candidate rows. Both counts are grouped counts, aggregated partially
    before their shuffle, so this costs far less than grouping the join.
    """
    n_int = key_counts(internal, "cust_id", "n_internal")
    n_ext = key_counts(external, "cust_id", "n_external")
    return n_int.join(n_ext, "cust_id", "left").select(
        "cust_id",
        (F.col("n_internal") * F.coalesce(F.col("n_external"), F.lit(1))).alias("copies"),
    )


def channel_candidate(channels: DataFrame) -> DataFrame:
    """Every channel row (repeats kept), mapped by position onto the target
    columns, which renames ``channel_desc`` to ``channels_desc``."""
    return map_columns(channels.select(*CHANNEL_FIELDS), CHANNELS.fields)


def internal_country_ids(internal: DataFrame) -> DataFrame:
    """Distinct non-NULL country ids the internal extract carries."""
    return internal.select("country_id").where(F.col("country_id").isNotNull()).distinct()


def customer_batch_key_copies(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Candidate rows per non-NULL ``cust_id`` and extract batch, from the
    per-key counts of both extracts (``batch_id`` of the internal row)."""
    n_int = (
        internal.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id", "batch_id").agg(F.count(F.lit(1)).alias("n_internal"))
    )
    n_ext = key_counts(external, "cust_id", "n_external")
    return n_int.join(n_ext, "cust_id", "left").select(
        "cust_id", "batch_id",
        (F.col("n_internal") * F.coalesce(F.col("n_external"), F.lit(1))).alias("copies"),
    )
