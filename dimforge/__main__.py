"""Run one job: ``python -m dimforge JOB FOLDER [--out PATH] [--show N]``.

FOLDER holds the staging extracts as ``<table>.parquet``. The result is
written as Parquet to PATH when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dimforge.jobs import JOBS
from dimforge.session import apply_recommended_conf


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dimforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dimforge-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
