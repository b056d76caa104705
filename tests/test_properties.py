"""Property tests over small generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import external, internal
from dimforge.operators.extract import extract_dimension, number_in_order
from dimforge.operators.sequential import first_commits
from dimforge.operators.validate import flag_violations
from dimforge.plans.dimensions import AS_OF, CUSTOMER, CUSTOMER_V1, customer_candidate

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
genders = st.sampled_from([None, "M", "F", "U", "m", "", "Male", "X"])
statuses = st.sampled_from([None, "single", "married", "widowed", "Married"])
incomes = st.sampled_from([None, "A", "H", "J: 200,000 - 249,999", "y" * 30, "z" * 60])


@SETTINGS
@given(st.lists(st.tuples(keys, genders), min_size=1, max_size=8),
       st.lists(st.tuples(st.integers(min_value=1, max_value=6), genders, statuses, incomes),
                max_size=8, unique_by=lambda t: t[0]))
def test_unique_external_keys_keep_base_rows(spark, base, extra):
    i = internal(spark, *[{"cust_id": k, "cust_gender": g} for k, g in base])
    e = external(spark, *[{"cust_id": k, "cust_gender": g, "cust_marital_status": m,
                           "cust_income_level": inc} for k, g, m, inc in extra]) if extra \
        else external(spark, {"cust_id": -1}).limit(0)
    assert customer_candidate(i, e).count() == len(base)


@SETTINGS
@given(st.lists(st.tuples(keys, st.sampled_from(["Aland", "aland", "Aland ", None])),
                min_size=1, max_size=10))
def test_extraction_is_idempotent(spark, rows):
    df = internal(spark, *[{"cust_id": 1, "country_id": k, "country_name": n} for k, n in rows])
    cols = ["country_id", "country_name", "country_subregion", "country_region"]
    once = extract_dimension(df, cols)
    twice = extract_dimension(once, cols)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == len({(k, n) for k, n in rows})


@SETTINGS
@given(st.lists(st.tuples(keys, genders, statuses, incomes), min_size=1, max_size=8))
def test_relaxing_the_contract_never_adds_a_violation(spark, rows):
    i = internal(spark, *[{"cust_id": k, "cust_gender": g} for k, g, _, _ in rows])
    e = external(spark, *[{"cust_id": k, "cust_marital_status": m, "cust_income_level": inc}
                          for k, _, m, inc in rows if k is not None]) if any(
        r[0] is not None for r in rows) else external(spark, {"cust_id": -1}).limit(0)
    v1 = flag_violations(customer_candidate(i, e), CUSTOMER_V1, as_of=AS_OF, output="v1")
    for r in flag_violations(v1, CUSTOMER, as_of=AS_OF, output="v2").collect():
        assert set(r.v2) <= set(r.v1)


@SETTINGS
@given(st.lists(st.tuples(keys, genders), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    i = internal(spark, *[{"cust_id": k, "cust_gender": g} for k, g in rows])
    e = external(spark, {"cust_id": 1, "cust_gender": "F"}, {"cust_id": 2}, {"cust_id": 2})

    def report(df):
        flagged = flag_violations(customer_candidate(df, e), CUSTOMER, as_of=AS_OF)
        return sorted((r.cust_id or -1, tuple(sorted(r.violations))) for r in flagged.collect())

    assert report(i.repartition(parts)) == report(i.coalesce(1))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbB é", max_size=3)),
                min_size=1, max_size=30, unique=True),
       st.integers(min_value=1, max_value=5))
def test_numbering_follows_binary_order_nulls_first(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.position, r.v) for r in number_in_order(df, "v", partitions=parts).collect()]
    want = sorted(values, key=lambda v: (v is not None, (v or "").encode("utf-8")))
    assert sorted(got) == list(enumerate(want, start=1))


def _brute_force(pairs, ok):
    committed, taken = {}, {}
    for b in sorted(ok):
        mine = [(g, v) for g, bb, v in pairs if bb == b]
        good = ok[b] and all(taken.get(g, v) == v for g, v in mine)
        committed[b] = good
        if good:
            for g, v in mine:
                taken.setdefault(g, v)
    return committed


@SETTINGS
@given(st.dictionaries(st.integers(min_value=1, max_value=12), st.booleans(), min_size=1,
                       max_size=12),
       st.lists(st.tuples(st.integers(min_value=1, max_value=4),
                          st.integers(min_value=1, max_value=12),
                          st.integers(min_value=0, max_value=2)), max_size=30))
def test_batch_order_decisions_match_sequential_walk(spark, ok, raw_pairs):
    seen, pairs = set(), []
    for g, b, v in raw_pairs:
        if b in ok and (g, b) not in seen:
            seen.add((g, b))
            pairs.append((g, b, v))
    p = spark.createDataFrame(pairs or [(0, 0, 0)], "group int, batch_id int, value int")
    if not pairs:
        p = p.limit(0)
    batches = spark.createDataFrame(list(ok.items()), "batch_id int, ok boolean")
    got = {r.batch_id: r.committed for r in first_commits(p, batches).collect()}
    assert got == _brute_force(pairs, ok)
