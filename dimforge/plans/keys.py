"""Country key maintenance: guarded deletes and cascading key changes.

Both work on the country ids the internal extract carries (the parent) and
the customer candidate (the child). Requests are numbered; every request is
judged against the unchanged tables, all requests in one set of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.referential import (
    InvalidKeyMap,
    bounded_broadcast,
    delete_report,
    rekey_report,
)
from dimforge.plans.dimensions import (
    DELETE_REQUESTS,
    KEY_MAP,
    customer_candidate,
    internal_country_ids,
    read_external,
    read_internal,
)
from dimforge.session import new_scratch_path
from dimforge.sinks.tables import append_atomic, materialize, read_commits
from dimforge.sources.staging import read_source, staging_path


def _parent_and_child(spark: SparkSession, folder: str, keep=()):
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    parent = internal_country_ids(internal).select(F.col("country_id").alias("key"))
    child = customer_candidate(internal, external, keep=list(keep))
    return parent, child


def _child_counts(child: DataFrame) -> DataFrame:
    """Customer candidate rows per country id (grouped before the shuffle)."""
    return (
        child.where(F.col("country_id").isNotNull())
        .groupBy(F.col("country_id").alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def country_delete_restrict(spark: SparkSession, folder: str) -> DataFrame:
    """Per delete request: blocked by customers, or the countries removed."""
    parent, child = _parent_and_child(spark, folder)
    requests = read_source(spark, staging_path(folder, DELETE_REQUESTS),
                           ["request_id", "country_id"])
    requests = bounded_broadcast(
        requests.select("request_id", F.col("country_id").alias("key")), requests.count())
    new = new_scratch_path(spark, "country-deletes")
    report = materialize(spark, delete_report(parent, _child_counts(child), requests), f"{new}/report")
    allowed = requests.join(report.where(~F.col("blocked")).select("request_id"), "request_id", "left_semi")
    removed = parent.join(allowed, "key").select("request_id", F.col("key").alias("country_id")).distinct()
    # What was removed is counted from what was written.
    counts = (
        materialize(spark, removed, f"{new}/removed")
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("removed"))
    )
    return report.join(counts, "request_id", "left").withColumn(
        "deleted_countries", F.coalesce("removed", F.lit(0)).cast("bigint")).drop("removed")


def _key_map(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    m = read_source(spark, staging_path(folder, KEY_MAP),
                    ["request_id", "old_country_id", "new_country_id"])
    return m.select("request_id", F.col("old_country_id").alias("old_id"),
                    F.col("new_country_id").alias("new_id")), m.count()


def country_rekey_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per key-change request: valid or why not, countries and customers moved."""
    parent, child = _parent_and_child(spark, folder)
    key_map, n = _key_map(spark, folder)
    return rekey_report(parent, _child_counts(child), bounded_broadcast(key_map, n))


def country_rekey_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Move countries and their customers for every valid request.

    Each request is applied alone to the unchanged tables. The changed
    countries and the moved customers are written in one commit, after a
    check that the changed ids leave the country key whole; the moved
    customers are returned from what was written.
    """
    parent, child = _parent_and_child(spark, folder, keep=["country_name"])
    key_map, n = _key_map(spark, folder)
    verdicts = rekey_report(parent, _child_counts(child), bounded_broadcast(key_map, n))
    valid = verdicts.where(F.col("valid")).select("request_id")
    target = new_scratch_path(spark, "country-rekey")
    changed = materialize(
        spark,
        key_map.join(valid, "request_id", "left_semi")
        .join(parent.select(F.col("key").alias("old_id")), "old_id", "left_semi")
        .where(F.col("new_id") != F.col("old_id"))
        .select("request_id", "old_id", "new_id").distinct(),
        f"{target}/changed",
    )
    moves = bounded_broadcast(changed, n)
    check_changed_keys(parent, moves)
    moved = child.join(moves, child["country_id"] == moves["old_id"], "inner").select(
        F.col("request_id").cast("bigint"),
        F.col("cust_id").cast("bigint"),
        F.col("old_id").cast("bigint").alias("old_country_id"),
        F.col("new_id").cast("bigint").alias("new_country_id"),
        F.col("country_name"),
    )
    append_atomic(spark, moved, f"{target}/CUSTOMER", meta={"country": changed})
    return read_commits(spark, f"{target}/CUSTOMER", moved.schema)


def check_changed_keys(parent: DataFrame, changed: DataFrame) -> None:
    """Raise if a request's new ids meet each other or an id that stays."""
    stays = (
        changed.select("request_id", F.col("new_id").alias("key")).join(parent, "key")
        .join(changed.select("request_id", F.col("old_id").alias("key")), ["request_id", "key"], "left_anti")
    )
    twice = changed.groupBy("request_id", "new_id").count().where(F.col("count") > 1)
    if stays.take(1) or twice.take(1):
        raise InvalidKeyMap("two countries would have the same id")


# ------------------------------------------------------------ reference SQL
# Parent ids, the customer candidate's country references, and the requests.
KEY_CTES = """
WITH parent AS (
  SELECT DISTINCT country_id AS id FROM cust_internal WHERE country_id IS NOT NULL
), child AS (
  SELECT i.cust_id, i.country_id, i.country_name
  FROM cust_internal i LEFT JOIN cust_external e ON i.cust_id = e.cust_id
), m AS (
  SELECT request_id, old_country_id AS old_id, new_country_id AS new_id FROM country_key_map
), reqs AS (
  SELECT DISTINCT request_id FROM m
), mapped AS (
  SELECT r.request_id, p.id,
         COALESCE((SELECT min(m.new_id) FROM m WHERE m.request_id = r.request_id AND m.old_id = p.id),
                  p.id) AS nid
  FROM reqs r, parent p
), verdict AS (
  SELECT r.request_id,
         CASE WHEN r.request_id IN (SELECT request_id FROM m GROUP BY request_id
                                    HAVING count(old_id) > count(DISTINCT old_id)) THEN 'repeated_old_id'
              WHEN r.request_id IN (SELECT request_id FROM m WHERE new_id IS NULL) THEN 'null_new_id'
              WHEN r.request_id IN (SELECT request_id FROM mapped GROUP BY request_id
                                    HAVING count(*) > count(DISTINCT nid)) THEN 'collision'
         END AS reason
  FROM reqs r
)
"""

COUNTRY_REKEY_CHECK_SQL = KEY_CTES + """, changed AS (
  SELECT m.request_id, count(*) AS n FROM m JOIN parent p ON p.id = m.old_id
  WHERE m.new_id <> m.old_id GROUP BY m.request_id
), moved AS (
  SELECT m.request_id, count(*) AS n FROM m JOIN child c ON c.country_id = m.old_id
  WHERE m.new_id <> m.old_id GROUP BY m.request_id
)
SELECT v.request_id, v.reason IS NULL AS valid, v.reason,
       (CASE WHEN v.reason IS NULL THEN COALESCE(changed.n, 0) ELSE 0 END)::BIGINT AS countries_changed,
       (CASE WHEN v.reason IS NULL THEN COALESCE(moved.n, 0) ELSE 0 END)::BIGINT AS customers_moved
FROM verdict v LEFT JOIN changed USING (request_id) LEFT JOIN moved USING (request_id)
"""

COUNTRY_REKEY_APPLY_SQL = KEY_CTES + """
SELECT m.request_id, c.cust_id, m.old_id AS old_country_id, m.new_id AS new_country_id, c.country_name
FROM m JOIN verdict v ON v.request_id = m.request_id AND v.reason IS NULL
JOIN child c ON c.country_id = m.old_id
WHERE m.new_id <> m.old_id
"""

COUNTRY_DELETE_RESTRICT_SQL = KEY_CTES + """, req AS (
  SELECT DISTINCT request_id, country_id FROM country_delete_req WHERE country_id IS NOT NULL
), per AS (
  SELECT r.request_id, count(*) AS requested, count(p.id) AS known
  FROM req r LEFT JOIN parent p ON p.id = r.country_id GROUP BY r.request_id
), blk AS (
  SELECT r.request_id, count(*) AS n FROM req r JOIN child c ON c.country_id = r.country_id
  GROUP BY r.request_id
)
SELECT ids.request_id, COALESCE(per.requested, 0)::BIGINT AS requested,
       COALESCE(blk.n, 0)::BIGINT AS blocking_rows, COALESCE(blk.n, 0) > 0 AS blocked,
       (CASE WHEN COALESCE(blk.n, 0) > 0 THEN 0 ELSE COALESCE(per.known, 0) END)::BIGINT AS deleted_countries
FROM (SELECT DISTINCT request_id FROM country_delete_req) ids
LEFT JOIN per USING (request_id) LEFT JOIN blk USING (request_id)
"""


def country_delete_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The country ids left after applying every delete request in order.

    A request is refused as a whole while any customer refers to one of its
    countries; deleting countries never changes which customers refer to
    which country, so each verdict is the same as in
    ``country_delete_restrict`` and the survivors are the parent ids minus
    the ids of unrefused requests.
    """
    parent, child = _parent_and_child(spark, folder)
    raw = read_source(spark, staging_path(folder, DELETE_REQUESTS), ["request_id", "country_id"])
    n = raw.count()
    requests = bounded_broadcast(raw.select("request_id", F.col("country_id").alias("key")), n)
    verdicts = delete_report(parent, _child_counts(child), requests)
    applied = requests.join(verdicts.where(~F.col("blocked")).select("request_id"),
                            "request_id", "left_semi")
    gone = applied.where(F.col("key").isNotNull()).select("key").distinct()
    return parent.join(gone, "key", "left_anti").select(F.col("key").alias("country_id"))


COUNTRY_DELETE_APPLY_SQL = KEY_CTES + """, req AS (
  SELECT DISTINCT request_id, country_id FROM country_delete_req WHERE country_id IS NOT NULL
), blocked AS (
  SELECT DISTINCT r.request_id FROM req r JOIN child c ON c.country_id = r.country_id
)
SELECT id AS country_id FROM parent
WHERE id NOT IN (SELECT country_id FROM req WHERE request_id NOT IN (SELECT request_id FROM blocked))
"""
