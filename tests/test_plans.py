"""Physical plans: built-in expressions only, pruned scans, few shuffles."""

from __future__ import annotations

import pytest

from dimforge.plans import enrichment, evolution, keys, profiling, quality
from dimforge.plans.dimensions import (
    AS_OF,
    CUSTOMER,
    country_candidate,
    customer_candidate,
    customer_key_copies,
    internal_country_ids,
    read_external,
    read_internal,
)
from dimforge.operators.validate import flag_violations

LAZY_QUERIES = [
    quality.validate_customer_batch, quality.violation_summary, quality.rule_foreign_key,
    quality.rule_max_length, quality.rule_type_conversion, profiling.customer_domain_profile,
    profiling.column_length_profile, profiling.country_spelling_conflicts,
    enrichment.customer_enrichment_stats, enrichment.external_key_fanout,
    evolution.contract_version_diff, keys.country_rekey_check, keys.country_rekey_apply,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> list[tuple[str, str]]:
    """(node header, input columns) of every shuffle in the formatted plan."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    out = []
    for block in text.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and lines[0].startswith("(") and "Exchange" in lines[0] \
                and "Broadcast" not in lines[0]:
            inputs = next((ln for ln in lines if ln.startswith("Input")), "")
            out.append((lines[0], inputs))
    return out


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_udf(spark, small, query):
    text = plan_text(query(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_country_scan_reads_only_country_columns(spark, small):
    text = plan_text(country_candidate(read_internal(spark, small)))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert schema.count(":") == 4 and "cust_email" not in schema


def test_key_check_does_not_reshuffle_the_candidate(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        internal = read_internal(spark, small)
        external = read_external(spark, small)
        candidate = customer_candidate(internal, external, keep_salt=True)
        flagged = flag_violations(
            candidate, CUSTOMER, as_of=AS_OF, only=["primary_key"],
            key_copies=customer_key_copies(internal, external),
        )
        # The candidate's columns cross the network once: the internal
        # extract's shuffle into the join. The key check only moves keys.
        wide = [inputs for node, inputs in exchanges(flagged) if "cust_first_name" in inputs]
        assert len(wide) == 1, wide
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_foreign_key_parent_is_an_aggregate_of_ids(spark, small):
    internal = read_internal(spark, small)
    text = plan_text(internal_country_ids(internal))
    assert "HashAggregate" in text and "country_name" not in text


def test_checked_broadcast_respects_its_bound(spark):
    from dimforge.operators.joins import checked_broadcast

    keys = spark.range(10).withColumnRenamed("id", "k")
    small = checked_broadcast(keys, max_rows=10)
    large = checked_broadcast(keys, max_rows=9)
    probe = spark.range(100).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(probe.join(small, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(probe.join(large, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
