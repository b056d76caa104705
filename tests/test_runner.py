"""The command-line runner and the job registry."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dimforge.__main__ import main
from dimforge.functions.rules import check_broken
from dimforge.jobs import JOBS
from dimforge.plans.dimensions import CUSTOMER


def test_every_job_takes_spark_and_folder():
    assert len(JOBS) == 64
    for name, job in JOBS.items():
        assert job.__code__.co_varnames[:2] == ("spark", "folder"), name


def test_runner_writes_the_result(spark, small, tmp_path):
    out = os.path.join(tmp_path, "profile")
    main(["channel_class_profile", small, "--out", out])
    rows = spark.read.parquet(out).orderBy("position").collect()
    assert rows[0].position == 1 and len(rows) >= 1


def test_unpinned_year_is_this_year(spark):
    ck = CUSTOMER.check("CK_CUSTOMER_YOB")
    this_year = dt.date.today().year
    df = spark.createDataFrame([(this_year,), (this_year + 1,)], "y int")
    got = [r.b for r in df.select(check_broken(ck, F.col("y"), None).alias("b")).collect()]
    assert got == [False, True]
