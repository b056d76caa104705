"""Streaming reads of staging extracts and helpers to run a stream to the end."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
) -> DataFrame:
    """Stream the Parquet files of a staging extract, keeping ``columns``.

    ``path`` is a folder new files land in, or a single file. The file
    stream source treats a plain file path as its base folder, so a single
    file is named through a one-name glob instead. The schema is taken from
    the files present now and fixed for the life of the stream. A micro-batch
    holds all files that are new, since one extract batch may lie in several.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        source = f"{folder}/{{{name}}}"
    df = spark.readStream.schema(schema).parquet(source)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{by_lower[c.lower()]}`").alias(c.lower()) for c in columns])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process what is there, then stop."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def foreach_batch_to_end(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Run ``process`` over every micro-batch available now, then stop.

    The checkpoint folder records which micro-batches were processed, so a
    restart with the same folder continues where the last run stopped.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def micro_batch_label(spark: SparkSession, epoch: int) -> str:
    """Names the micro-batch being processed, for the commit that it ends in.

    The stream's id is kept in its checkpoint, so a restart gives the same
    name, while a new stream, which numbers its micro-batches from 0 again,
    gives another.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    return f"stream-{stream}-epoch-{epoch}"
