"""Key changes, restarts and pinned dates on small hand-checked tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import channels, external, internal
from dimforge.operators.joins import salt_column, with_null_salt
from dimforge.operators.referential import InvalidKeyMap
from dimforge.plans import keys, loads, quality
from dimforge.plans.dimensions import COUNTRY, CUSTOMER, INTERNAL, internal_country_ids, read_external, read_internal
from dimforge.sinks.tables import TableExistsError, create_table, list_commits, read_table
from dimforge.streaming import customers
from dimforge.streaming.sources import foreach_batch_to_end, read_stream


def test_creating_an_existing_table_fails(spark, tmp_path):
    create_table(spark, COUNTRY, f"{tmp_path}/COUNTRY")
    with pytest.raises(TableExistsError):
        create_table(spark, COUNTRY, f"{tmp_path}/COUNTRY")


def test_changed_keys_may_not_meet(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "key long")
    moves = lambda rows: spark.createDataFrame(rows, "request_id long, old_id long, new_id long")
    keys.check_changed_keys(parent, moves([(1, 1, 2), (1, 2, 1), (2, 3, 9)]))
    for clash in ([(1, 1, 2)], [(1, 1, 9), (1, 2, 9)]):
        with pytest.raises(InvalidKeyMap):
            keys.check_changed_keys(parent, moves(clash))


def test_split_extract_streams_to_the_same_rows(spark, small, tmp_path):
    """An extract in four files, each with rows of many batches, loads as one file does."""
    attributes, parents = read_external(spark, small), internal_country_ids(read_internal(spark, small))
    spark.read.parquet(f"{small}/{INTERNAL}.parquet").repartition(4).write.parquet(f"{tmp_path}/split")
    found = []
    for name, source in (("one", f"{small}/{INTERNAL}.parquet"), ("four", f"{tmp_path}/split")):
        customers.stream_customer_load(spark, source, attributes, parents, f"{tmp_path}/{name}", f"{tmp_path}/{name}-state", dt.date(2025, 12, 31))
        found.append(sorted(map(str, read_table(spark, CUSTOMER, f"{tmp_path}/{name}").collect())))
    assert found[0] == found[1] and found[0]
    # A second stream into the table numbers its micro-batches anew and is not taken for done.
    again = spark.read.parquet(f"{small}/{INTERNAL}.parquet").where("cust_id is not null").limit(1)
    again.withColumn("cust_id", F.lit(7).cast("long")).write.parquet(f"{tmp_path}/more")
    customers.stream_customer_load(spark, f"{tmp_path}/more", attributes, parents, f"{tmp_path}/one", f"{tmp_path}/second-state")
    assert len({c.split("-epoch-")[0][-36:] for c in list_commits(spark, f"{tmp_path}/one")}) == 2


def test_quarantined_and_appended_rows_add_up(spark, small, tmp_path):
    extracts = read_internal(spark, small), read_external(spark, small)
    good, bad = loads.load_with_quarantine(spark, *extracts, f"{tmp_path}/CUSTOMER")
    diverted = loads.read_meta(spark, f"{tmp_path}/CUSTOMER", loads.QUARANTINE, loads.QUARANTINE_RULES_SCHEMA)
    assert read_table(spark, CUSTOMER, f"{tmp_path}/CUSTOMER").count() == good and diverted.count() == bad
    assert good and bad


def test_foreign_key_report_of_a_refused_load(spark, tmp_path):
    rows = internal(spark, {"cust_id": 1, "country_id": 1}, {"cust_id": 2, "country_id": 9}, {"cust_id": 3, "country_id": None})
    parents = spark.createDataFrame([(1,), (2,)], "country_id int")
    result = loads.load_customer(spark, rows, external(spark, {"cust_id": 1}), f"{tmp_path}/CUSTOMER", parents)
    assert not result.loaded and (result.candidate_rows, result.violating_rows) == (3, 2)
    expected = [(2, "FK_CUSTOMER_COUNTRY"), (3, "NOT_NULL:COUNTRY_ID")]
    assert sorted(map(tuple, result.report("cust_id").collect())) == expected
    assert sorted(map(tuple, spark.read.parquet(result.report_path).collect())) == expected
    assert read_table(spark, CUSTOMER, f"{tmp_path}/CUSTOMER").count() == 0


def test_customers_born_this_year_load(spark, tmp_path):
    year = dt.date.today().year
    parents = spark.createDataFrame([(1,)], "country_id int")
    for born, loaded in ((year + 1, False), (year, True)):
        rows = internal(spark, {"cust_id": 1}), external(spark, {"cust_id": 1, "cust_year_of_birth": born})
        assert loads.load_customer(spark, *rows, f"{tmp_path}/CUSTOMER", parents).loaded == loaded


def test_first_channel_classes(spark, tmp_path):
    labels = ["Direct", "Indirect", "Other", "Others", "direct", "Other ", None]
    channels(spark, *((i, "made up", c, "Channel total") for i, c in enumerate(labels))).write.parquet(f"{tmp_path}/channel_src.parquet")
    broken = quality.rule_channel_class_v1(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, broken)) == [(3, "Others"), (4, "direct"), (5, "Other ")]


def test_null_keys_of_a_stream_are_spread(spark, tmp_path):
    internal(spark, *({"cust_id": None, "cust_email": f"{i}@example.test"} for i in range(50))).write.parquet(f"{tmp_path}/in")
    stream = with_null_salt(read_stream(spark, f"{tmp_path}/in", ["cust_id", "cust_email"]), "cust_id")
    foreach_batch_to_end(stream, lambda micro, _: micro.write.parquet(f"{tmp_path}/out"), f"{tmp_path}/state")
    assert spark.read.parquet(f"{tmp_path}/out").select(salt_column(["cust_id"])).distinct().count() > 40
