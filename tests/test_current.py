"""Current loads, customer history and country maintenance on hand-checked rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import external, internal
from dimforge.operators.versions import newest_rows, with_neighbour
from dimforge.plans import current, history, maintenance
from dimforge.plans.dimensions import COUNTRY, CUSTOMER
from dimforge.sinks import versions
from dimforge.sinks.versions import newest_version, read_current

DAY = lambda n: dt.datetime(2025, 1, n)


def dated(rows, days):
    """``rows`` with the day of January 2025 on which each was extracted."""
    spark = rows.sparkSession
    given = [(*r, DAY(d)) for r, d in zip(rows.collect(), days, strict=True)]
    return spark.createDataFrame(given, rows.schema.add("extracted_at", "timestamp"))


def two_extracts(spark):
    people = dated(internal(
        spark, {"cust_id": 1, "cust_city": "Old"}, {"cust_id": 1, "cust_city": "New"}, {"cust_id": 1, "cust_city": "New"},
        {"cust_id": 2, "cust_last_name": None, "cust_first_name": "Lee"}, {"cust_id": 2, "cust_last_name": "Lee", "cust_first_name": None},
        {"cust_id": 3, "cust_email": "kept@example.test"}, {"cust_id": 3, "cust_email": "no at sign"},
        {"cust_id": None}, {"cust_id": 4, "country_id": 2}, {"cust_id": 5}, {"cust_id": 6, "country_id": 3, "country_name": None}), [1, 5, 5, 2, 2, 1, 2, 1, 1, 1, 1])
    extra = dated(external(spark, {"cust_id": 1, "cust_gender": "M"}, {"cust_id": 1, "cust_gender": "U"}, {"cust_id": 5, "cust_gender": "M"}, {"cust_id": 5}), [4, 3, 1, 1])
    return people, extra


def test_newest_versions_load_and_a_second_run_changes_nothing(spark, tmp_path):
    people, extra = two_extracts(spark)
    found = []
    for _ in range(2):
        rows = current.load_current_customers(spark, people, extra, str(tmp_path), dt.date(2025, 12, 31))
        found.append(sorted((r["cust_id"], r["cust_city"], r["cust_gender"], r["country_id"]) for r in rows.collect()))
    assert found[0] == found[1] == [(1, "New", "M", 1), (4, "Testville", "F", 2)]
    quarantine = read_current(spark, str(tmp_path), current.QUARANTINE, "cust_id long, rule_names array<string>").collect()
    reasons = {r["cust_id"]: r["rule_names"] for r in quarantine}
    assert reasons == {2: ["AMBIGUOUS"], 3: ["CK_CUSTOMER_EMAIL"], 5: ["AMBIGUOUS"], 6: ["FK_CUSTOMER_COUNTRY"], None: ["NOT_NULL:CUST_ID"]}
    # A later extract with two of the customers leaves the others alone.
    more = dated(internal(spark, {"cust_id": 4, "cust_city": "Moved"}, {"cust_id": 1, "cust_gender": "?"}), [9, 9])
    rows = current.load_current_customers(spark, more, extra.limit(0), str(tmp_path), dt.date(2025, 12, 31))
    assert [(r["cust_id"], r["cust_city"], r["country_id"]) for r in rows.collect()] == [(4, "Moved", 1)]
    assert read_current(spark, str(tmp_path), COUNTRY).count() == 2


def test_countries_take_their_most_frequent_spelling(spark):
    spellings = ["Testland"] * 2 + ["testland"] * 2 + ["Zland"] * 3 + [None] * 4 + ["x" * 101] * 5
    places = [*((1, n) for n in spellings), (2, "b"), (2, "B"), (2**40, "c")]
    rows = internal(spark, *({"cust_id": 1, "country_id": i, "country_name": n} for i, n in places))
    for order in (F.col("country_name"), F.col("country_name").desc()):
        found = current.resolved_countries(rows.orderBy(order)).collect()
        assert sorted((r["country_id"], r["country_name"]) for r in found) == [(1, "Zland"), (2, "B")]


def test_late_and_contradicting_records_in_a_history(spark, tmp_path):
    cities = [("a", 1), ("a", 3), ("b", 5), ("a", 7), ("a", 2), ("c", 9), ("d", 9), ("a", 7), ("b", 11)]
    people = dated(internal(spark, *({"cust_id": 1, "cust_city": c} for c, _ in cities), {"cust_id": None}, {"cust_id": 2}), [*(d for _, d in cities), 1, 1])
    spans = history.load_customer_history(spark, people, str(tmp_path)).orderBy("cust_id", "valid_from").collect()
    assert [(r["cust_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["cust_city"]) for r in spans] == [
        (1, 1, 5, "a"), (1, 5, 7, "b"), (1, 7, 11, "a"), (1, 11, None, "b"), (2, 1, None, "Testville")]
    conflicts = read_current(spark, str(tmp_path), history.CONFLICTS, "cust_id long, cust_city string").collect()
    assert sorted(r["cust_city"] for r in conflicts) == ["c", "d"]
    assert history.load_customer_history(spark, people.limit(0), str(tmp_path)).count() == 0


def test_a_history_is_sorted_without_the_attributes(spark, tmp_path, monkeypatch):
    """Names and addresses are much wider than the keys that order them."""
    sorted_columns = []

    def noted(rows, *args, **kwargs):
        sorted_columns.extend(rows.columns)
        return with_neighbour(rows, *args, **kwargs)

    monkeypatch.setattr(history, "with_neighbour", noted)
    history.load_customer_history(spark, dated(internal(spark, {"cust_id": 1}), [1]), str(tmp_path))
    assert sorted_columns and not set(sorted_columns) & set(history.ATTRIBUTES)


def test_neighbours_cross_ranges(spark):
    """One key holds most rows, so its neighbours lie in many ranges."""
    rnd = random.Random(1)
    rows = [(rnd.choice((1, 1, 1, 1, 2, None)) or i + 10, i, None if i % 7 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "key long, at long, value long").repartition(5)
    rows.sort()
    for following in (False, True):
        order = rows[::-1] if following else rows
        want = {(k, a): (p[2],) if p and p[0] == k else None for p, (k, a, _) in zip([None, *order], order, strict=False)}
        found = with_neighbour(df, "key", "at", ["value"], "near", following).collect()
        assert {(r["key"], r["at"]): r["near"] and tuple(r["near"]) for r in found} == want


def test_newest_rows_tell_null_columns_apart(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, "a", None), (2, "a", None), (2, "a", None)], "k long, x string, y string")
    assert {r["k"]: r["ambiguous"] for r in newest_rows(df, ["k"], ["x", "y"]).collect()} == {1: True, 2: False}


@pytest.fixture
def warehouse(spark, tmp_path):
    """Five countries; 1 and 2 have customers."""
    countries = spark.createDataFrame([(i, f"Land {i}", "s", "r") for i in range(1, 6)], versions.target_schema(COUNTRY))
    customers = spark.createDataFrame([(i, c) for i, c in enumerate([1, 1, 2])], "cust_id int, country_id int")
    filled = customers.select(*[F.col(f.name) if f.name in customers.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in versions.target_schema(CUSTOMER)])
    versions.switch_tables(spark, str(tmp_path), {"COUNTRY": countries, "CUSTOMER": filled})
    return str(tmp_path)


def tables(spark, warehouse):
    countries = {r["country_id"]: r["country_name"] for r in read_current(spark, warehouse, COUNTRY).collect()}
    return countries, sorted((r["cust_id"], r["country_id"]) for r in read_current(spark, warehouse, CUSTOMER).collect())


def requests(spark, changes, deletions):
    return (spark.createDataFrame(changes, "request_id long, old_country_id long, new_country_id long"),
            spark.createDataFrame(deletions, "request_id long, country_id long"))


def test_requests_apply_to_what_earlier_ones_left(spark, warehouse):
    changes = [(1, 1, 2), (1, 2, 1), (2, 1, 7), (3, 7, 8), (3, 8, 9), (4, 3, 4), (5, 3, None), (6, 3, 2**31), (7, 3, 10), (7, 3, 10), (8, 77, 4), (9, 4, 4)]
    deletions = [(1, 3), (1, 2), (2, 3), (2, None), (2, 99), (3, 8), (4, 5), (4, 5)]
    refused = maintenance.maintain_countries(spark, warehouse, *requests(spark, changes, deletions))
    assert refused == [1, 3]
    # 1 and 2 swap; what was 2 moves on to 7 and 8.
    assert tables(spark, warehouse) == ({2: "Land 1", 8: "Land 2", 4: "Land 4"}, [(0, 2), (1, 2), (2, 8)])


def test_a_stop_changes_neither_table(spark, warehouse, monkeypatch):
    before = tables(spark, warehouse)

    def stop(*args, **kwargs):
        raise OSError("stopped")

    monkeypatch.setattr(versions, "_write_text", stop)
    with pytest.raises(OSError, match="stopped"):
        maintenance.maintain_countries(spark, warehouse, *requests(spark, [(1, 1, 9)], []))
    assert tables(spark, warehouse) == before and newest_version(spark, warehouse)[0] == 1
    monkeypatch.undo()
    maintenance.maintain_countries(spark, warehouse, *requests(spark, [(1, 1, 9)], [(1, 2)]))
    assert tables(spark, warehouse)[1] == [(0, 9), (1, 9), (2, 2)]


def test_rollup_levels_add_up_and_keep_empty_countries(spark, warehouse):
    rows = current.region_rollup(read_current(spark, warehouse, COUNTRY), read_current(spark, warehouse, CUSTOMER)).collect()
    count = {}
    for r in rows:
        count.setdefault(r["level"], []).append(r["customers"])
    assert {k: sorted(v) for k, v in count.items()} == {"country": [0, 0, 0, 1, 2], "subregion": [3], "region": [3], "all": [3]}
    empty = current.region_rollup(read_current(spark, "none", COUNTRY), read_current(spark, "none", CUSTOMER))
    assert [tuple(r) for r in empty.collect()] == [("all", None, None, None, None, 0, 0, None)]
