"""Country tracking and loading over a stream of internal extract rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.conform import conform
from dimforge.operators.sequential import first_commits
from dimforge.operators.validate import ROW_RULE_KINDS, flag_violations, is_violating
from dimforge.plans.dimensions import AS_OF, COUNTRY, COUNTRY_FIELDS, EXTERNAL, INTERNAL
from dimforge.session import new_scratch_path
from dimforge.sinks.tables import append_atomic, discard, ensure_table, is_committed, materialize, read_table
from dimforge.sources.staging import staging_path
from dimforge.streaming.customers import latest_snapshot, write_snapshots
from dimforge.streaming.sources import foreach_batch_to_end, micro_batch_label, read_stream

DISCOVERY_SCHEMA = T.StructType([
    T.StructField("country_id", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("country_subregion", T.StringType()),
    T.StructField("country_region", T.StringType()),
    T.StructField("first_batch_id", T.LongType()),
    T.StructField("first_extracted_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
])


def country_discovery(stream: DataFrame) -> DataFrame:
    """Running per-tuple first batch, first extraction time and row count.

    Late rows are not dropped: no watermark, so the state keeps every tuple
    (few, since it is the country dimension) and earlier times still win.
    """
    return stream.groupBy(*COUNTRY_FIELDS).agg(
        F.min("batch_id").alias("first_batch_id"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.count(F.lit(1)).alias("rows"),
    )


def country_stream_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every country tuple seen in the streamed internal extract."""
    run = new_scratch_path(spark, "country-discovery")
    stream = read_stream(spark, staging_path(folder, INTERNAL),
                         COUNTRY_FIELDS + ["batch_id", "extracted_at"])
    write_snapshots(country_discovery(stream), f"{run}/tuples", f"{run}/_checkpoint")
    return latest_snapshot(spark, f"{run}/tuples", DISCOVERY_SCHEMA)


LATE_AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("earliest_extracted_at", T.TimestampType()),
])

# Extract batch b stands for day b of 2025: batch 1 is 2025-01-01 (UTC).
BATCH_DAY_ONE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SECONDS_PER_DAY = 86400


def batch_day_start(batch_id: F.Column) -> F.Column:
    """00:00 UTC of the day a batch stands for, whatever the session time zone."""
    first = int(BATCH_DAY_ONE.timestamp())
    return F.timestamp_seconds(F.lit(first) + (batch_id - 1) * F.lit(SECONDS_PER_DAY))


def late_row_audit(stream: DataFrame) -> DataFrame:
    """Per table and batch: rows, rows extracted before their batch's day,
    and the earliest extraction time."""
    late = F.col("extracted_at") < batch_day_start(F.col("batch_id"))
    return stream.groupBy("table_name", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.min("extracted_at").alias("earliest_extracted_at"),
    )


def stream_late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows per batch of both customer extracts, read as streams."""
    run = new_scratch_path(spark, "late-audit")
    streams = [
        read_stream(spark, staging_path(folder, t), ["batch_id", "extracted_at"])
        .withColumn("table_name", F.lit(t))
        for t in (INTERNAL, EXTERNAL)
    ]
    both = streams[0].unionByName(streams[1])
    write_snapshots(late_row_audit(both), f"{run}/audit", f"{run}/_checkpoint")
    return latest_snapshot(spark, f"{run}/audit", LATE_AUDIT_SCHEMA)


# ---------------------------------------------------------------- loading
def load_country_micro_batch(micro: DataFrame, epoch: int, target: str,
                             as_of: dt.date | None = None) -> None:
    """Append each extract batch's new country tuples, all-or-nothing per batch.

    A batch's new tuples are those not yet in COUNTRY. They are appended only
    if none breaks a country rule, where the key also counts the ids already
    in COUNTRY. The batches of a micro-batch are decided in ``batch_id``
    order by :func:`dimforge.operators.sequential.first_commits`.
    """
    spark = micro.sparkSession
    ensure_table(spark, COUNTRY, target)
    label = micro_batch_label(spark, epoch)
    if is_committed(spark, target, label):
        return
    loaded = read_table(spark, COUNTRY, target).select(
        F.col("country_id").cast("bigint").alias("country_id"), *COUNTRY_FIELDS[1:])
    tuples = micro.select("batch_id", *COUNTRY_FIELDS).distinct()
    fresh = tuples.join(loaded, COUNTRY_FIELDS, "left_anti")
    flagged = flag_violations(fresh, COUNTRY, as_of=as_of, only=ROW_RULE_KINDS)
    same_batch = (
        fresh.where(F.col("country_id").isNotNull())
        .groupBy("batch_id", "country_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select("batch_id", "country_id", F.lit(True).alias("dup"))
    )
    taken = loaded.select("country_id").distinct().withColumn("taken", F.lit(True))
    judged = (
        flagged.join(same_batch, ["batch_id", "country_id"], "left")
        .join(taken, "country_id", "left")
        .withColumn("bad", is_violating() | F.coalesce(F.col("dup"), F.lit(False))
                    | F.coalesce(F.col("taken"), F.lit(False)))
    )
    run = new_scratch_path(spark, "stream-country")
    judged = materialize(spark, judged, f"{run}/tuples")
    batches = (
        micro.select("batch_id").distinct()
        .join(judged.groupBy("batch_id").agg(F.max("bad").alias("any_bad")), "batch_id", "left")
        .select("batch_id", (~F.coalesce(F.col("any_bad"), F.lit(False))).alias("ok"))
    )
    pairs = judged.where(F.col("country_id").isNotNull()).select(
        F.col("country_id").alias("group"), "batch_id",
        F.struct(*COUNTRY_FIELDS[1:]).alias("value"))
    decisions = first_commits(pairs, batches)
    new_rows = (
        judged.join(decisions.where(F.col("committed")).select("batch_id"), "batch_id", "left_semi")
        .select(*COUNTRY_FIELDS).distinct()
    )
    append_atomic(spark, conform(new_rows, COUNTRY), target, label=label)
    discard(spark, run)


def stream_country_load(spark: SparkSession, internal_path: str, target: str,
                        checkpoint: str, as_of: dt.date | None = None) -> None:
    stream = read_stream(spark, internal_path, COUNTRY_FIELDS + ["batch_id"])

    def process(micro: DataFrame, epoch: int) -> None:
        load_country_micro_batch(micro, epoch, target, as_of)

    foreach_batch_to_end(stream, process, checkpoint)


def country_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Grow COUNTRY from the streamed internal extract; return it at the end."""
    run = new_scratch_path(spark, "country-stream")
    stream_country_load(spark, staging_path(folder, INTERNAL), f"{run}/COUNTRY",
                        f"{run}/_checkpoint")
    return read_table(spark, COUNTRY, f"{run}/COUNTRY")


# ------------------------------------------------------------ reference SQL
COUNTRY_STREAM_DISCOVERY_SQL = """
SELECT country_id, country_name, country_subregion, country_region,
       min(batch_id) AS first_batch_id,
       timezone('UTC', min(extracted_at)) AS first_extracted_at,
       count(*)::BIGINT AS rows
FROM cust_internal
GROUP BY country_id, country_name, country_subregion, country_region
"""

STREAM_LATE_ROW_AUDIT_SQL = """
SELECT table_name, batch_id, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE extracted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
                                              + to_days(CAST(batch_id - 1 AS INTEGER))))::BIGINT AS late_rows,
       timezone('UTC', min(extracted_at)) AS earliest_extracted_at
FROM (SELECT 'cust_internal' AS table_name, batch_id, extracted_at FROM cust_internal
      UNION ALL
      SELECT 'cust_external', batch_id, extracted_at FROM cust_external)
GROUP BY table_name, batch_id
"""


# Reference SQL of the stream load into an empty COUNTRY: a recursive walk
# over the extract batches in order, carrying the loaded tuples. A batch's new
# tuples (compared exactly, NULL equal to NULL) are appended only when each
# is valid, their ids are unique among them, and no id is already loaded.
COUNTRY_STREAM_LOAD_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT batch_id,
         {'id': country_id, 'name': country_name, 'sub': country_subregion,
          'reg': country_region} AS tup
  FROM cust_internal
), per AS (
  SELECT row_number() OVER (ORDER BY batch_id) AS seq, batch_id,
         list(tup) AS tuples, list(to_json(tup)::VARCHAR) AS codes
  FROM t GROUP BY batch_id
), walk AS (
  SELECT 0::BIGINT AS seq,
         []::STRUCT(id BIGINT, name VARCHAR, sub VARCHAR, reg VARCHAR)[] AS loaded,
         []::VARCHAR[] AS loaded_codes
  UNION ALL
  SELECT p.seq,
         CASE WHEN ok THEN list_concat(w.loaded, fresh) ELSE w.loaded END,
         CASE WHEN ok THEN list_concat(w.loaded_codes, fresh_codes) ELSE w.loaded_codes END
  FROM walk w JOIN per p ON p.seq = w.seq + 1,
  LATERAL (
    SELECT list_filter(p.tuples, lambda x, i: NOT list_contains(w.loaded_codes, p.codes[i])) AS fresh,
           list_filter(p.codes, lambda c: NOT list_contains(w.loaded_codes, c)) AS fresh_codes
  ) f,
  LATERAL (
    SELECT len(list_filter(f.fresh, lambda x:
                 x.id IS NULL OR x.name IS NULL OR x.sub IS NULL OR x.reg IS NULL
                 OR length(rtrim(x.name, ' ')) > 100 OR length(rtrim(x.sub, ' ')) > 100
                 OR length(rtrim(x.reg, ' ')) > 100
                 OR x.id < -2147483648 OR x.id > 2147483647)) = 0
           AND len(f.fresh) = len(list_distinct(list_transform(f.fresh, lambda x: x.id)))
           AND len(list_filter(f.fresh, lambda x:
                 list_contains(list_transform(w.loaded, lambda y: y.id), x.id))) = 0 AS ok
  ) v
)
SELECT CAST(u.id AS INTEGER) AS country_id, u.name AS country_name,
       u.sub AS country_subregion, u.reg AS country_region
FROM (SELECT unnest(loaded) AS u FROM walk WHERE seq = (SELECT max(seq) FROM walk))
"""
