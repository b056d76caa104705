"""Hand-written edge cases of merging, conversion and every rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import channels, external, internal
from dimforge.contract import Check
from dimforge.functions.rules import check_broken
from dimforge.operators.extract import sorted_profile
from dimforge.operators.referential import (
    DeleteRestricted,
    InvalidKeyMap,
    delete_restrict,
    rekey_cascade,
)
from dimforge.operators.validate import flag_violations
from dimforge.plans.dimensions import (
    AS_OF,
    CHANNELS,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_V1,
    channel_candidate,
    country_candidate,
    customer_candidate,
)
from dimforge.session import new_scratch_path
from dimforge.sinks.load import validated_append
from dimforge.sinks.tables import read_table


def merged(spark, int_rows, ext_rows):
    return customer_candidate(internal(spark, *int_rows), external(spark, *ext_rows) if ext_rows
                              else external(spark, {"cust_id": -999}).limit(0))


def violations_by_id(df, contract=CUSTOMER, **kw):
    flagged = flag_violations(df, contract, as_of=AS_OF, **kw)
    key = contract.key.field
    return {r[key]: sorted(r["violations"]) for r in flagged.select(key, "violations").collect()}


# ------------------------------------------------------------------ merging
def test_external_gender_wins(spark):
    df = merged(spark, [{"cust_id": 1, "cust_gender": "M"}], [{"cust_id": 1, "cust_gender": "F"}])
    assert [r.cust_gender for r in df.collect()] == ["F"]


def test_gender_falls_back_to_internal(spark):
    df = merged(spark, [{"cust_id": 1, "cust_gender": "M"}, {"cust_id": 2, "cust_gender": "M"}],
                [{"cust_id": 1, "cust_gender": None}])
    assert sorted((r.cust_id, r.cust_gender) for r in df.collect()) == [(1, "M"), (2, "M")]


def test_empty_external_gender_is_a_value_and_breaks_the_rule(spark):
    df = merged(spark, [{"cust_id": 1, "cust_gender": "M"}], [{"cust_id": 1, "cust_gender": ""}])
    assert [r.cust_gender for r in df.collect()] == [""]
    assert "CK_CUSTOMER_GENDER" in violations_by_id(df)[1]


def test_bad_internal_gender_masked_by_external(spark):
    df = merged(spark, [{"cust_id": 1, "cust_gender": "X"}], [{"cust_id": 1, "cust_gender": "F"}])
    assert violations_by_id(df, only=["CK_CUSTOMER_GENDER"])[1] == []


def test_null_key_never_matches_and_row_survives(spark):
    df = merged(spark, [{"cust_id": None, "cust_gender": "M"}],
                [{"cust_id": None, "cust_gender": "F", "cust_year_of_birth": 1990}])
    rows = df.collect()
    assert len(rows) == 1 and rows[0].cust_gender == "M" and rows[0].cust_year_of_birth is None
    assert "NOT_NULL:CUST_ID" in violations_by_id(df)[None]


def test_repeated_external_key_fans_out_and_breaks_key(spark):
    df = merged(spark, [{"cust_id": 1}], [{"cust_id": 1}, {"cust_id": 1, "cust_gender": "M"}])
    assert df.count() == 2
    flagged = flag_violations(df, CUSTOMER, as_of=AS_OF)
    assert all("PK_CUSTOMER" in r.violations for r in flagged.collect())


# --------------------------------------------------------------- lengths
def test_no_silent_truncation(spark):
    df = merged(spark, [{"cust_id": 1, "cust_gender": "Male"}], [])
    assert [r.cust_gender for r in df.collect()] == ["Male"]
    assert "LENGTH:CUST_GENDER" in violations_by_id(df)[1]


@pytest.mark.parametrize("name,broken", [
    ("x" * 50, False), ("x" * 51, True), ("x" * 50 + "  ", False), (" " + "x" * 50, True),
    ("é" * 50, False), ("é" * 25, False), ("é" * 26, True),
])
def test_length_counts_code_points_ignoring_trailing_blanks(spark, name, broken):
    df = merged(spark, [{"cust_id": 1, "cust_first_name": name}], [])
    assert ("LENGTH:CUST_FIRST_NAME" in violations_by_id(df)[1]) == broken


# ----------------------------------------------------------------- checks
@pytest.mark.parametrize("value,folded,broken", [
    ("m", False, True), ("m", True, False), ("f ", True, False), ("", True, True),
    (" ", True, True), ("Male", True, True), ("W", True, True), (None, False, False),
])
def test_gender_case_handling(spark, value, folded, broken):
    ck = CUSTOMER.check("CK_CUSTOMER_GENDER")
    ck = Check(ck.name, ck.column, ck.kind, values=ck.values, fold_case_rtrim=folded)
    row = spark.createDataFrame([(value,)], "g string").select(
        check_broken(ck, F.col("g"), AS_OF).alias("b")).first()
    assert row.b == broken


@pytest.mark.parametrize("year,broken", [(1899, True), (1900, False), (2025, False),
                                         (2026, True), (None, False), (0, True)])
def test_birth_year_range(spark, year, broken):
    df = merged(spark, [{"cust_id": 1}], [{"cust_id": 1, "cust_year_of_birth": year}])
    assert ("CK_CUSTOMER_YOB" in violations_by_id(df)[1]) == broken


@pytest.mark.parametrize("limit,broken", [
    ("-0.0100", True), ("0", False), (None, False), ("-0.0040", False), ("-0.0050", True),
])
def test_credit_limit_rounded_before_check(spark, limit, broken):
    value = None if limit is None else Decimal(limit)
    df = merged(spark, [{"cust_id": 1}], [{"cust_id": 1, "cust_credit_limit": value}])
    assert ("CK_CUSTOMER_CREDITLIMIT" in violations_by_id(df)[1]) == broken


@pytest.mark.parametrize("email,broken", [("a@b", False), ("@", False), ("ab", True),
                                          ("", True), (None, False)])
def test_email_rule_is_loose(spark, email, broken):
    df = merged(spark, [{"cust_id": 1, "cust_email": email}], [])
    assert ("CK_CUSTOMER_EMAIL" in violations_by_id(df)[1]) == broken


def test_key_out_of_range_is_a_type_violation(spark):
    df = merged(spark, [{"cust_id": 3000000000}], [])
    assert "TYPE:CUST_ID" in violations_by_id(df)[3000000000]


def test_marital_and_income_rules_only_in_v1(spark):
    df = merged(spark, [{"cust_id": 1}], [{"cust_id": 1, "cust_marital_status": "widowed",
                                            "cust_income_level": "J: 200,000 - 249,999"}])
    assert {"CK_CUSTOMER_MARITAL", "CK_CUSTOMER_INCOME"} <= set(
        violations_by_id(df, CUSTOMER_V1)[1])
    assert violations_by_id(df, CUSTOMER)[1] == []


def test_en_dash_label_of_twenty_characters_fits_v1_limit(spark):
    label = "Q: 120,000 – 139,999"
    assert len(label) == 20
    df = merged(spark, [{"cust_id": 1}], [{"cust_id": 1, "cust_income_level": label}])
    assert "LENGTH:CUST_INCOME_LEVEL" not in violations_by_id(df, CUSTOMER_V1)[1]


# -------------------------------------------------------------- dimensions
def test_conflicting_country_spellings_both_survive_and_break_key(spark):
    df = country_candidate(internal(spark, {"cust_id": 1, "country_name": "Testland"},
                                    {"cust_id": 2, "country_name": "Testland "},
                                    {"cust_id": 3, "country_name": "Testland"}))
    assert df.count() == 2
    flagged = flag_violations(df, COUNTRY, as_of=AS_OF).collect()
    assert all(r.violations == ["PK_COUNTRY"] for r in flagged)


def test_repeated_channel_row_breaks_key(spark):
    df = channel_candidate(channels(spark, (1, "Web", "Direct", "T"), (1, "Web", "Direct", "T")))
    flagged = flag_violations(df, CHANNELS, as_of=AS_OF).collect()
    assert [r.violations for r in flagged] == [["PK_LL_CHANNELS"], ["PK_LL_CHANNELS"]]


def test_null_class_profiles_first_and_breaks_not_null(spark):
    df = channel_candidate(channels(spark, (1, "Web", "Direct", "T"), (2, "Shop", None, "T"),
                                    (3, "Fair", "Others", "T"), (4, "Kiosk", "Other", "T")))
    prof = sorted_profile(df, "channel_class").orderBy("position").collect()
    assert [(r.position, r.channel_class) for r in prof] == [
        (1, None), (2, "Direct"), (3, "Other"), (4, "Others")]
    assert violations_by_id(df, CHANNELS)[2] == ["NOT_NULL:CHANNEL_CLASS"]


# ------------------------------------------------------------------ loads
def test_second_load_is_refused_and_target_unchanged(spark):
    target = new_scratch_path(spark, "test-rerun") + "/LL_CHANNELS"
    batch = channel_candidate(channels(spark, (1, "Web", "Direct", "T"), (2, "Shop", "Other", "T")))
    first = validated_append(spark, batch, CHANNELS, target, as_of=AS_OF)
    second = validated_append(spark, batch, CHANNELS, target, as_of=AS_OF)
    assert first.loaded and first.rows_written == 2
    assert not second.loaded and second.violating_rows == 2
    assert read_table(spark, CHANNELS, target).count() == 2


def test_few_taken_keys_do_not_shuffle_the_candidate(spark):
    rows = channels(spark, {"channel_id": 1}, {"channel_id": 2}, {"channel_id": 3}, {"channel_id": 3})
    taken = spark.createDataFrame([(1,)], "channel_id int")
    flagged = flag_violations(channel_candidate(rows), CHANNELS, as_of=AS_OF, existing_keys=taken, only=["primary_key"])
    assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["channel_id"], r["violations"]) for r in flagged.collect()) == [
        (1, ["PK_LL_CHANNELS"]), (2, []), (3, ["PK_LL_CHANNELS"]), (3, ["PK_LL_CHANNELS"])]


def test_rejected_load_writes_nothing(spark):
    target = new_scratch_path(spark, "test-reject") + "/LL_CHANNELS"
    batch = channel_candidate(channels(spark, (1, "Web", "Direct", "T"), (2, "Shop", None, "T")))
    result = validated_append(spark, batch, CHANNELS, target, as_of=AS_OF)
    assert not result.loaded and result.violating_rows == 1
    assert read_table(spark, CHANNELS, target).count() == 0
    assert {r.rule_name for r in result.report("channel_id").collect()} == {"NOT_NULL:CHANNEL_CLASS"}


def test_empty_staging_succeeds_and_appends_nothing(spark):
    target = new_scratch_path(spark, "test-empty") + "/LL_CHANNELS"
    batch = channel_candidate(channels(spark, (1, "Web", "Direct", "T")).limit(0))
    result = validated_append(spark, batch, CHANNELS, target, as_of=AS_OF)
    assert result.loaded and result.rows_written == 0
    assert read_table(spark, CHANNELS, target).count() == 0


# -------------------------------------------------------- key maintenance
def _parent_child(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,), (99,)], "country_id bigint")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, 2), (13, 3)], "cust_id bigint, country_id bigint")
    return parent, child


def test_delete_blocked_as_a_whole(spark):
    parent, child = _parent_child(spark)
    keys = spark.createDataFrame([(3,), (99,)], "country_id bigint")
    with pytest.raises(DeleteRestricted):
        delete_restrict(parent, child, "country_id", "country_id", keys)


def test_unblocked_delete_removes_parents(spark):
    parent, child = _parent_child(spark)
    keys = spark.createDataFrame([(99,), (None,), (99,)], "country_id bigint")
    left = delete_restrict(parent, child, "country_id", "country_id", keys)
    assert sorted(r.country_id for r in left.collect()) == [1, 2, 3]


def _key_map(spark, pairs):
    return spark.createDataFrame(pairs, "old_id bigint, new_id bigint")


def test_swap_moves_children_with_parents(spark):
    parent, child = _parent_child(spark)
    new_parent, new_child = rekey_cascade(parent, child, "country_id", "country_id",
                                          _key_map(spark, [(1, 2), (2, 1)]))
    assert sorted(r.country_id for r in new_parent.collect()) == [1, 2, 3, 99]
    assert sorted((r.cust_id, r.country_id) for r in new_child.collect()) == [
        (10, 2), (11, 1), (12, 1), (13, 3)]


@pytest.mark.parametrize("pairs,reason", [
    ([(1, 2)], "collision"), ([(1, 5), (1, 6)], "repeated_old_id"), ([(1, None)], "null_new_id"),
])
def test_invalid_key_maps_change_nothing(spark, pairs, reason):
    parent, child = _parent_child(spark)
    with pytest.raises(InvalidKeyMap, match=reason):
        rekey_cascade(parent, child, "country_id", "country_id", _key_map(spark, pairs))


def test_chain_is_valid(spark):
    parent, child = _parent_child(spark)
    new_parent, _ = rekey_cascade(parent, child, "country_id", "country_id",
                                  _key_map(spark, [(1, 2), (2, 7)]))
    assert sorted(r.country_id for r in new_parent.collect()) == [2, 3, 7, 99]


# -------------------------------------------------------------- evolution
def test_dropping_unknown_rule_is_an_error():
    with pytest.raises(KeyError):
        CUSTOMER.drop_rule("CK_CUSTOMER_MARITAL")


def test_narrowing_is_refused():
    with pytest.raises(ValueError):
        CUSTOMER.widen("CUST_INCOME_LEVEL", 20)


def test_v2_is_v1_widened_and_relaxed():
    assert CUSTOMER.column("CUST_INCOME_LEVEL").max_length == 50
    assert CUSTOMER_V1.column("CUST_INCOME_LEVEL").max_length == 20
    assert set(CUSTOMER_V1.rule_names()) - set(CUSTOMER.rule_names()) == {
        "CK_CUSTOMER_MARITAL", "CK_CUSTOMER_INCOME"}


def test_as_of_pins_the_current_year():
    assert AS_OF == dt.date(2025, 12, 31)
