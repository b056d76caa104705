"""Batch-ordered loads against a brute-force, one-batch-at-a-time simulation.

The simulation walks the extract batches in order in plain Python over rows
whose per-row rule verdicts come from the reference SQL, so the set-based
Spark decisions are checked against the sequential definition. Stop and
resume runs must give the same result as one uninterrupted run.
"""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from dimforge.plans import incremental
from dimforge.plans.dimensions import AS_OF, COUNTRY, CUSTOMER, internal_country_ids
from dimforge.plans.quality import CUSTOMER_ROW_BROKEN, VALIDATION_CTES
from dimforge.session import new_scratch_path
from dimforge.sinks.tables import read_table
from dimforge.sources.staging import read_source, staging_path
from dimforge.streaming import countries, customers
from helpers import duck, rows_of

# Candidate rows with their batch, whether they break a row rule or the
# foreign key against all internal country ids, and converted values.
CANDIDATE_VERDICTS_SQL = VALIDATION_CTES.replace(
    "i.cust_state_province, i.country_id,", "i.cust_state_province, i.country_id, i.batch_id,"
) + f"""
SELECT batch_id, cust_id,
       ({CUSTOMER_ROW_BROKEN}
        OR (country_id IS NOT NULL AND country_id NOT IN
            (SELECT country_id FROM cust_internal WHERE country_id IS NOT NULL))) AS bad,
       TRY_CAST(cust_id AS INTEGER), cust_first_name, cust_last_name, cust_gender,
       cust_main_phone_number, cust_email, cust_street_address, cust_postal_code, cust_city,
       cust_state_province, TRY_CAST(country_id AS INTEGER), TRY_CAST(cust_year_of_birth AS INTEGER),
       cust_marital_status, cust_income_level, TRY_CAST(cust_credit_limit AS DECIMAL(18,2))
FROM customer
"""


def _by_batch(folder):
    rows = duck(folder).execute(CANDIDATE_VERDICTS_SQL).fetchall()
    out = collections.defaultdict(list)
    for r in rows:
        out[r[0]].append(r)
    return out


def simulate_incremental(folder):
    committed, result = set(), {}
    for b, rows in sorted(_by_batch(folder).items()):
        n = collections.Counter(r[1] for r in rows if r[1] is not None)
        bad = sum(1 for r in rows
                  if r[2] or (r[1] is not None and (n[r[1]] > 1 or r[1] in committed)))
        if bad == 0:
            committed |= {r[1] for r in rows}
        result[b] = (len(rows), bad, bad == 0)
    return result


def simulate_stream(folder):
    accepted_keys, accepted = set(), []
    for _, rows in sorted(_by_batch(folder).items()):
        n = collections.Counter(r[1] for r in rows if r[1] is not None)
        for r in rows:
            if not r[2] and n[r[1]] == 1 and r[1] not in accepted_keys:
                accepted_keys.add(r[1])
                accepted.append(r[3:])
    return rows_of(accepted)


def test_incremental_load_matches_sequential_batches(spark, odd):
    got = {r.batch_id: (r.candidate_rows, r.violating_rows, r.committed)
           for r in incremental.incremental_customer_load(spark, odd).collect()}
    assert got == simulate_incremental(odd)


def test_incremental_load_resumes_after_a_stop(spark, small):
    target = new_scratch_path(spark, "test-incremental") + "/CUSTOMER"
    internal = incremental.read_internal(spark, small, extra=["batch_id"])
    external = incremental.read_external(spark, small)
    for _ in range(10):
        incremental.incremental_customer_run(spark, internal, external, target, as_of=AS_OF, max_batches=40)
    got = {r.batch_id: (r.candidate_rows, r.violating_rows, r.committed)
           for r in incremental.load_progress(spark, target).collect()}
    assert got == simulate_incremental(small)
    keys = [r.cust_id for r in read_table(spark, CUSTOMER, target).collect()]
    assert len(keys) == len(set(keys))
    # A further run finds nothing to do.
    assert incremental.incremental_customer_run(spark, internal, external, target, as_of=AS_OF) == 0


def test_incremental_load_keeps_what_it_committed_before_an_error(spark, small, monkeypatch):
    target = new_scratch_path(spark, "test-incremental") + "/CUSTOMER"
    internal = incremental.read_internal(spark, small, extra=["batch_id"])
    external = incremental.read_external(spark, small)
    run = lambda: incremental.incremental_customer_run(spark, internal, external, target, as_of=AS_OF, batches_per_commit=150)
    append, done = incremental.append_atomic, []

    def fails_later(*args, **kwargs):
        if done:
            raise OSError("made up for the test")
        done.append(append(*args, **kwargs))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "append_atomic", fails_later)
        run()
    assert incremental.load_progress(spark, target).count() == 150
    run()
    got = {r.batch_id: (r.candidate_rows, r.violating_rows, r.committed)
           for r in incremental.load_progress(spark, target).collect()}
    assert got == simulate_incremental(small)


def _split_extract(spark, folder, out, bounds):
    """Write the internal extract as several files, one per batch range."""
    df = read_source(spark, staging_path(folder, "cust_internal"))
    for i, (lo, hi) in enumerate(bounds):
        if lo > hi:
            continue
        part = df.where((F.col("batch_id") >= lo) & (F.col("batch_id") <= hi)).coalesce(1)
        part.write.parquet(os.path.join(out, f"stage-{i}"))
        src = [f for f in os.listdir(os.path.join(out, f"stage-{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, f"stage-{i}", src), os.path.join(out, "landing", f"part-{i}.parquet"))


def test_customer_stream_matches_sequential_batches(spark, odd):
    got = rows_of(customers.customer_stream_load(spark, odd).collect())
    assert got == simulate_stream(odd)


def test_customer_stream_restart_neither_repeats_nor_skips(spark, small, tmp_path):
    os.makedirs(tmp_path / "landing")
    run = new_scratch_path(spark, "test-stream")
    target, ckpt = f"{run}/CUSTOMER", f"{run}/_checkpoint"
    internal = read_source(spark, staging_path(small, "cust_internal"))
    external = customers.read_external(spark, small)
    parents = internal_country_ids(internal)
    _split_extract(spark, small, str(tmp_path), [(1, 120), (121, 240)])
    customers.stream_customer_load(spark, str(tmp_path / "landing"), external, parents, target, ckpt, AS_OF)
    _split_extract(spark, small, str(tmp_path), [(0, -1), (0, -1), (241, 400)])
    customers.stream_customer_load(spark, str(tmp_path / "landing"), external, parents, target, ckpt, AS_OF)
    got = rows_of(read_table(spark, CUSTOMER, target).collect())
    assert got == simulate_stream(small)


def simulate_country_stream(folder):
    con = duck(folder)
    rows = con.execute("""
        SELECT DISTINCT batch_id, country_id, country_name, country_subregion, country_region
        FROM cust_internal""").fetchall()
    by_batch = collections.defaultdict(set)
    for b, *t in rows:
        by_batch[b].add(tuple(t))

    def valid(t):
        return (None not in t and all(len(x.rstrip(" ")) <= 100 for x in t[1:])
                and -2**31 <= t[0] < 2**31)

    loaded: set = set()
    for _, tuples in sorted(by_batch.items()):
        new = tuples - loaded
        ids = [t[0] for t in new]
        taken = {t[0] for t in loaded}
        if all(valid(t) for t in new) and len(ids) == len(set(ids)) and not set(ids) & taken:
            loaded |= new
    return rows_of(loaded)


def test_country_stream_load_matches_sequential_batches(spark, odd):
    got = rows_of(countries.country_stream_load(spark, odd).collect())
    assert got == simulate_country_stream(odd)


def test_replayed_micro_batch_is_skipped(spark, small):
    run = new_scratch_path(spark, "test-replay")
    target = f"{run}/COUNTRY"
    micro = read_source(spark, staging_path(small, "cust_internal"),
                        ["country_id", "country_name", "country_subregion", "country_region",
                         "batch_id"])
    countries.load_country_micro_batch(micro, 0, target)
    before = read_table(spark, COUNTRY, target).count()
    countries.load_country_micro_batch(micro, 0, target)
    assert read_table(spark, COUNTRY, target).count() == before


def test_replayed_snapshot_epoch_is_not_written_twice(spark):
    out = new_scratch_path(spark, "test-snapshots")
    counts = spark.createDataFrame([("CK_A", 3), ("CK_B", 1)], "rule_name string, violations bigint")
    assert customers.commit_snapshot(counts, 0, out)
    assert not customers.commit_snapshot(counts, 0, out)
    latest = customers.latest_snapshot(spark, out, customers.VIOLATION_COUNT_SCHEMA)
    assert sorted(map(tuple, latest.collect())) == [("CK_A", 3), ("CK_B", 1)]


def test_few_keys_seen_again_do_not_shuffle_all_rows(spark):
    rows = [(1, 1, False), (1, 2, True), (1, 3, True), (2, 1, True), (3, 2, False), (None, 1, False)]
    checked = spark.createDataFrame(
        [(k, b, ok, False, False, [] if k else ["NOT_NULL:CUST_ID"]) for k, b, ok in rows],
        "cust_id long, batch_id long, ok boolean, dup boolean, prior boolean, violations array<string>")
    judged = customers.accept_first(checked)
    assert "SortMergeJoin" not in judged._jdf.queryExecution().executedPlan().toString()
    found = {(r["cust_id"], r["batch_id"]): (r["accepted"], r["rule_names"]) for r in judged.collect()}
    assert found == {
        (1, 1): (False, []), (1, 2): (True, []), (1, 3): (False, ["PK_CUSTOMER"]), (2, 1): (True, []), (3, 2): (False, []),
        (None, 1): (False, ["NOT_NULL:CUST_ID"])}
