"""Approximate profiles within their stated error, and the other reports
that have no single reference SQL."""

from __future__ import annotations

import math

from dimforge.plans import enrichment, evolution, profiling
from dimforge.plans.dimensions import CONTRACTS_V1
from dimforge.plans.quality import candidates
from helpers import duck


def test_approx_distinct_within_bound(spark, odd):
    got = {r.column_name: (r.approx_distinct, r.null_count)
           for r in profiling.approx_distinct_profile(spark, odd).collect()}
    con = duck(odd)
    cols = [c[0] for c in con.execute("DESCRIBE cust_internal").fetchall()]
    assert set(got) == set(cols)
    for c in cols:
        exact, nulls = con.execute(
            f"SELECT count(DISTINCT {c}), count(*) FILTER (WHERE {c} IS NULL) FROM cust_internal"
        ).fetchall()[0]
        approx, null_count = got[c]
        assert null_count == nulls
        if exact < 100:
            assert approx == exact, c
        else:
            assert abs(approx - exact) <= 0.05 * exact, c


def test_length_quantiles_within_rank_bound(spark, odd):
    con = duck(odd)
    for r in profiling.approx_length_quantiles(spark, odd).collect():
        lengths = sorted(x[0] for x in con.execute(
            f"SELECT length({r.column_name}) FROM {r.table_name} "
            f"WHERE {r.column_name} IS NOT NULL").fetchall())
        if not lengths:
            assert r.p50 is None and r.max_len is None
            continue
        n = len(lengths)
        assert r.max_len == lengths[-1]
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = lengths[max(0, int(target - 0.01 * n) - 1)]
            hi = lengths[min(n - 1, int(target + 0.01 * n))]
            assert lo <= v <= hi, (r.table_name, r.column_name, q)


def test_frequent_values_cover_heavy_hitters(spark, odd):
    got = {(r.column_name, r.value): r.approx_rows
           for r in profiling.approx_frequent_values(spark, odd).collect()}
    con = duck(odd)
    for c in profiling.FREQUENT_COLUMNS:
        total = con.execute(f"SELECT count({c}) FROM cust_internal").fetchall()[0][0]
        for value, n in con.execute(
                f"SELECT {c}, count(*) FROM cust_internal WHERE {c} IS NOT NULL GROUP BY 1").fetchall():
            if n >= 0.01 * total:
                assert abs(got[(c, value)] - n) <= 0.005 * total
            if n < 0.005 * total:
                assert (c, value) not in got


def test_sampled_rates_close_to_true_shares(spark, small):
    est = {r.rule_name: (r.est_share, r.sampled_rows)
           for r in profiling.sampled_violation_rates(spark, small).collect()}
    sampled = {v[1] for v in est.values()}
    assert len(sampled) == 1
    from dimforge.plans.quality import VIOLATION_SUMMARY_SQL
    con = duck(small)
    total = con.execute("SELECT count(*) FROM cust_internal i LEFT JOIN cust_external e "
                        "ON i.cust_id = e.cust_id").fetchall()[0][0]
    assert sampled.pop() >= 0.01 * total
    true = {r[1]: r[2] / total for r in con.execute(VIOLATION_SUMMARY_SQL).fetchall()
            if r[0] == "CUSTOMER"}
    for rule, (share, _) in est.items():
        assert abs(share - true.get(rule, 0.0)) <= 0.002 + 0.1 * true.get(rule, 0.0), rule


def test_staging_schema_check(spark, small):
    rows = {(r.table_name, r.column_name): r for r in enrichment.staging_schema_check(spark, small).collect()}
    assert len(rows) == 24
    assert all(r.present for r in rows.values())
    assert rows[("cust_internal", "cust_id")].fits is False
    assert rows[("cust_internal", "cust_id")].source_type == "bigint"
    assert rows[("cust_external", "cust_credit_limit")].fits is False
    assert rows[("cust_external", "cust_credit_limit")].target_type == "decimal(18,2)"
    assert rows[("channel_src", "channel_desc")].fits is True


def test_relaxation_search_reaches_a_fixed_point(spark, odd):
    relaxed = {(r.table_name, r.rule_name): (r.action, r.new_limit)
               for r in evolution.contract_relaxation_search(spark, odd).collect()}
    frames = dict(zip(("COUNTRY", "CUSTOMER", "LL_CHANNELS"), candidates(spark, odd)))
    contracts = dict(CONTRACTS_V1)
    for (table, rule), (action, limit) in relaxed.items():
        c = contracts[table]
        contracts[table] = c.drop_rule(rule) if action == "drop" else c.widen(rule.split(":")[1], limit)
    again, _ = evolution.relaxation_search(frames, contracts)
    assert again == []
    assert relaxed[("CUSTOMER", "CK_CUSTOMER_MARITAL")] == ("drop", None)
    widened = [v for k, v in relaxed.items() if v[0] == "widen"]
    assert all(limit is not None for _, limit in widened)
