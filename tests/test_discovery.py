"""Change feed, customer identities and column dependencies."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from builders import internal
from dimforge.operators.components import connected
from dimforge.plans import changes, current, dependencies, identity
from helpers import duck, rows_of


def test_changes_lead_to_the_current_customers_of_every_batch(spark, odd):
    """Applied up to a batch, they give what a load of all rows up to it gives."""
    feed = sorted((tuple(r) for r in changes.customer_change_feed(spark, odd).collect()), key=lambda r: r[0])
    for last in (1, 122, 365):
        con = duck(odd)
        for table in ("cust_internal", "cust_external"):
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{odd}/{table}.parquet') WHERE batch_id <= {last}")
        customers = {}
        for batch, change, *row in feed:
            if batch <= last:
                assert (row[0] in customers) == (change != "insert")
                if change == "delete":
                    assert not any(v is not None for v in row[1:])
                    del customers[row[0]]
                else:
                    assert customers.get(row[0]) != row
                    customers[row[0]] = row
        assert rows_of(customers.values()) == rows_of(con.execute(current.CUSTOMER_CURRENT_LOAD_SQL).fetchall())


def test_long_chains_are_one_component(spark):
    rnd = random.Random(2)
    nodes = list(range(1, 400))
    rnd.shuffle(nodes)
    links = [*zip(nodes, nodes[1:], strict=False), (1000, 1001), (1001, 1000), (5000, 5000)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**dict.fromkeys(nodes, 1), 1000: 1000, 1001: 1000}


def test_people_with_several_keys(spark):
    rows = internal(
        spark, {"cust_id": 9, "cust_email": " ADA@example.test ", "cust_main_phone_number": "1"}, {"cust_id": 4, "cust_main_phone_number": "2"},
        {"cust_id": 9, "cust_email": "b@example.test", "cust_main_phone_number": None}, {"cust_id": 7, "cust_email": "B@example.test", "cust_main_phone_number": ""},
        {"cust_id": 8, "cust_email": "none", "cust_main_phone_number": " "}, {"cust_id": 6, "cust_email": "none", "cust_main_phone_number": ""},
        {"cust_id": 5, "cust_first_name": None}, {"cust_id": 3, "cust_first_name": None}, {"cust_id": None})
    found = {r["cust_id"]: (r["person_id"], r["person_customers"]) for r in identity.identified_customers(rows).collect()}
    assert found == {4: (4, 3), 7: (4, 3), 9: (4, 3), **{i: (i, 1) for i in (3, 5, 6, 8)}}


def test_dependencies_equal_a_count_of_all_sets(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(400):
        a, b = rnd.randrange(8), rnd.randrange(6)
        rows.append((a, str(a // 2) if rnd.random() > 0.004 else "x", None if rnd.random() < 0.1 else f"{a}{b}", b, str(a % 2 + b % 2)))
    names = ["a", "b", "c", "d", "e"]
    want = []
    for size in range(1, 5):
        for chosen in combinations(names, size):
            for dependent in set(names) - set(chosen):
                if any(d == dependent and set(s.split(",")) < set(chosen) for s, d, *_ in want):
                    continue
                values = defaultdict(Counter)
                for row in (dict(zip(names, r, strict=True)) for r in rows):
                    key = tuple(row[c] for c in chosen)
                    if None not in key and row[dependent] is not None:
                        values[key][row[dependent]] += 1
                checked = sum(sum(v.values()) for v in values.values())
                exceptions = checked - sum(max(v.values()) for v in values.values())
                if checked and 100 * exceptions <= checked:
                    want.append((",".join(chosen), dependent, checked, exceptions, len(values)))
    df = spark.createDataFrame(rows, "a int, b string, c string, d int, e string")
    assert sorted(map(tuple, dependencies.column_dependencies(df, names).collect())) == sorted(want)
    assert dependencies.column_dependencies(df.limit(0), names).count() == 0


def test_most_sets_are_ruled_out_before_all_rows_are_counted(spark, monkeypatch):
    """No set determines a value of its own in every row, which a part of the rows shows."""
    counted = []
    count = dependencies.checked_sets

    def noted(tuples, candidates):
        counted.append((tuples.count(), candidates))
        return count(tuples, candidates)

    monkeypatch.setattr(dependencies, "checked_sets", noted)
    rows = [(i, i % 7, i % 5, i % 3) for i in range(4000)]
    found = dependencies.column_dependencies(spark.createDataFrame(rows, "own int, a int, b int, c int"), ["own", "a", "b", "c"])
    assert {r["determinants"] for r in found.collect()} == {"own"}
    assert not [c for n, tried in counted if n == 4000 for c in tried if c[1] == "own"]
