"""Small hand-built staging rows for tests.

Every name, address and e-mail here is made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

INTERNAL_SCHEMA = (
    "cust_id bigint, cust_first_name string, cust_last_name string, cust_gender string, "
    "cust_main_phone_number string, cust_email string, cust_street_address string, "
    "cust_postal_code string, cust_city string, cust_state_province string, "
    "country_id bigint, country_name string, country_subregion string, "
    "country_region string, batch_id bigint"
)
EXTERNAL_SCHEMA = (
    "cust_id bigint, cust_gender string, cust_year_of_birth bigint, "
    "cust_marital_status string, cust_income_level string, cust_credit_limit decimal(18,4), "
    "batch_id bigint"
)
CHANNEL_SCHEMA = "channel_id bigint, channel_desc string, channel_class string, channel_total string"

_INTERNAL_DEFAULTS = dict(
    cust_first_name="Ada", cust_last_name="Lovelace", cust_gender="F",
    cust_main_phone_number="555-0100", cust_email="ada@example.test",
    cust_street_address="1 Test Road", cust_postal_code="00001", cust_city="Testville",
    cust_state_province="Teststate", country_id=1, country_name="Testland",
    country_subregion="North Test", country_region="Test", batch_id=1,
)
_EXTERNAL_DEFAULTS = dict(
    cust_gender=None, cust_year_of_birth=1980, cust_marital_status="single",
    cust_income_level="A", cust_credit_limit=Decimal("100.0000"), batch_id=1,
)

_INTERNAL_COLS = [c.split()[0] for c in INTERNAL_SCHEMA.split(", ")]
_EXTERNAL_COLS = [c.split()[0] for c in EXTERNAL_SCHEMA.split(", ")]


def internal(spark, *rows: dict):
    full = [{**_INTERNAL_DEFAULTS, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in _INTERNAL_COLS) for r in full],
                                 INTERNAL_SCHEMA)


def external(spark, *rows: dict):
    full = [{**_EXTERNAL_DEFAULTS, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in _EXTERNAL_COLS) for r in full],
                                 EXTERNAL_SCHEMA)


def channels(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), CHANNEL_SCHEMA)
