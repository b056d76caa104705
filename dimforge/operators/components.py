"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import new_scratch_path
from dimforge.sinks.tables import discard, materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to.

    ``links`` holds pairs ``u`` and ``v``; a node that is linked to none but
    itself is left out. Every round joins each node's larger neighbours to its
    smallest one, then its smaller ones, so chains shorten fast however long
    they are. A round is written out, which keeps the lineage short, and its
    forerunner is removed.
    """
    spark = links.sparkSession
    written: list[str] = []

    def store(edges: DataFrame) -> DataFrame:
        written.append(new_scratch_path(spark, "links"))
        stored = materialize(spark, edges, written[-1])
        if len(written) > 1:
            discard(spark, written.pop(0))
        return stored

    def fingerprint(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 2**40)).first())

    edges = store(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before, now = None, fingerprint(edges)
    while before != now:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(small.union(least.select("u", "m")).distinct())
        before, now = now, fingerprint(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
