"""How the two customer extracts combine, and whether they can be loaded.

The customer dimension is a left join of the internal extract with the
external one. These reports show what that join does to the data: rows that
find no partner, rows it drops, keys it multiplies, where the merged gender
comes from, and whether the extracts' types fit the target at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.conform import conform
from dimforge.operators.enrich import key_counts, unmatched
from dimforge.plans.dimensions import (
    CUSTOMER,
    EXTERNAL_FIELDS,
    REQUIRED_STAGING,
    customer_candidate,
    read_external,
    read_internal,
)
from dimforge.sources.staging import schema_check, staging_path


def conform_external_types(spark: SparkSession, folder: str) -> DataFrame:
    """The external extract in target types, listing the values that were lost."""
    external = read_external(spark, folder)
    specs = [CUSTOMER.column(c) for c in EXTERNAL_FIELDS]
    return conform(external, specs, lost="lost")


# Reference SQL: the external extract converted to the target types.
CONFORM_EXTERNAL_SQL = """
SELECT TRY_CAST(cust_id AS INTEGER) AS cust_id, cust_gender,
       TRY_CAST(cust_year_of_birth AS INTEGER) AS cust_year_of_birth,
       cust_marital_status, cust_income_level,
       TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) AS cust_credit_limit,
       list_filter([
         CASE WHEN cust_id IS NOT NULL AND TRY_CAST(cust_id AS INTEGER) IS NULL THEN 'cust_id' END,
         CASE WHEN cust_year_of_birth IS NOT NULL
                   AND TRY_CAST(cust_year_of_birth AS INTEGER) IS NULL THEN 'cust_year_of_birth' END,
         CASE WHEN cust_credit_limit IS NOT NULL
                   AND TRY_CAST(cust_credit_limit AS DECIMAL(18,2)) IS NULL THEN 'cust_credit_limit' END
       ], lambda x: x IS NOT NULL) AS lost
FROM cust_external
"""


def gender_precedence(spark: SparkSession, folder: str) -> DataFrame:
    """Both source genders, the merged one, and which source supplied it."""
    candidate = customer_candidate(read_internal(spark, folder), read_external(spark, folder),
                                   sources=True)
    return candidate.select(
        F.col("cust_id").cast("bigint"),
        "internal_gender", "external_gender", "cust_gender",
        F.when(F.col("external_gender").isNotNull(), F.lit("external"))
        .when(F.col("internal_gender").isNotNull(), F.lit("internal"))
        .otherwise(F.lit("none")).alias("source"),
    )


# Reference SQL of the gender precedence report.
GENDER_PRECEDENCE_SQL = """
SELECT i.cust_id, i.cust_gender AS internal_gender, e.cust_gender AS external_gender,
       COALESCE(e.cust_gender, i.cust_gender) AS cust_gender,
       CASE WHEN e.cust_gender IS NOT NULL THEN 'external'
            WHEN i.cust_gender IS NOT NULL THEN 'internal' ELSE 'none' END AS source
FROM cust_internal i
LEFT JOIN cust_external e ON i.cust_id = e.cust_id
"""


def unmatched_internal_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Internal rows no external row matches (NULL keys always listed)."""
    internal = read_internal(spark, folder, extra=["batch_id"])
    external = read_external(spark, folder)
    return unmatched(internal, external, "cust_id").select("cust_id", "batch_id")


UNMATCHED_INTERNAL_SQL = """
SELECT i.cust_id, i.batch_id FROM cust_internal i
WHERE NOT EXISTS (SELECT 1 FROM cust_external e WHERE e.cust_id = i.cust_id)
"""


def external_only_customers(spark: SparkSession, folder: str) -> DataFrame:
    """External rows the merge drops: no internal row carries their key."""
    internal = read_internal(spark, folder)
    external = read_external(spark, folder, extra=["batch_id"])
    return unmatched(external, internal, "cust_id").select("cust_id", "batch_id")


EXTERNAL_ONLY_SQL = """
SELECT e.cust_id, e.batch_id FROM cust_external e
WHERE NOT EXISTS (SELECT 1 FROM cust_internal i WHERE i.cust_id = e.cust_id)
"""


def external_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose repeated external rows multiply their internal rows.

    Counts and versions come from grouped aggregates of each extract alone;
    the candidate rows of a key are the product of its two counts, so the
    fan-out is measured without ever producing it.
    """
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    n_int = key_counts(internal, "cust_id", "internal_rows")
    ext = (
        external.where(F.col("cust_id").isNotNull())
        .groupBy(*EXTERNAL_FIELDS).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("cust_id").agg(F.sum("n").alias("external_rows"),
                                F.count(F.lit(1)).alias("versions"))
        .where(F.col("external_rows") > 1)
    )
    return ext.join(n_int, "cust_id", "inner").select(
        F.col("cust_id").cast("bigint"),
        F.col("internal_rows").cast("bigint"),
        F.col("external_rows").cast("bigint"),
        (F.col("internal_rows") * F.col("external_rows")).cast("bigint").alias("candidate_rows"),
        F.col("versions").cast("bigint"),
    )


EXTERNAL_KEY_FANOUT_SQL = """
WITH ext AS (
  SELECT cust_id, count(*) AS external_rows,
         count(DISTINCT (cust_gender, cust_year_of_birth, cust_marital_status,
                         cust_income_level, cust_credit_limit)) AS d
  FROM cust_external WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING count(*) > 1
), v AS (
  SELECT cust_id, count(*) AS versions FROM (
    SELECT DISTINCT cust_id, cust_gender, cust_year_of_birth, cust_marital_status,
           cust_income_level, cust_credit_limit
    FROM cust_external WHERE cust_id IS NOT NULL) GROUP BY cust_id
), i AS (
  SELECT cust_id, count(*) AS internal_rows FROM cust_internal
  WHERE cust_id IS NOT NULL GROUP BY cust_id
)
SELECT ext.cust_id, CAST(i.internal_rows AS BIGINT) AS internal_rows,
       CAST(ext.external_rows AS BIGINT) AS external_rows,
       CAST(i.internal_rows * ext.external_rows AS BIGINT) AS candidate_rows,
       CAST(v.versions AS BIGINT) AS versions
FROM ext JOIN i USING (cust_id) JOIN v USING (cust_id)
"""


def customer_enrichment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarizing how the two extracts combine.

    The candidate-level figures come from one aggregate over the candidate;
    the extract-level ones from per-key counts of each extract, joined once
    on the key (one row per key on each side).
    """
    internal = read_internal(spark, folder)
    external = read_external(spark, folder)
    candidate = customer_candidate(internal, external, sources=True)
    cand = candidate.agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        F.count(F.when(~F.col("matched"), 1)).alias("unmatched_internal_rows"),
        F.count(F.when(F.col("external_gender").isNotNull(), 1)).alias("gender_from_external"),
        F.count(F.when(F.col("external_gender").isNull() & F.col("internal_gender").isNotNull(), 1))
        .alias("gender_from_internal"),
        F.count(F.when(F.col("cust_gender").isNull(), 1)).alias("gender_null"),
        F.sum(F.col("cust_credit_limit").try_cast("decimal(18,2)")).cast("decimal(28,2)")
        .alias("credit_limit_sum"),
    )
    n_int = key_counts(internal, "cust_id", "ni")
    n_ext = key_counts(external, "cust_id", "ne")
    keys = n_int.join(n_ext, "cust_id", "full_outer")
    key_stats = keys.agg(
        F.coalesce(F.sum(F.when(F.col("ni").isNull(), F.col("ne"))), F.lit(0)).alias("ext_unmatched_keyed"),
        F.count(F.when(F.col("ni").isNotNull() & (F.col("ne") > 1), 1)).alias("fanout_keys"),
    )
    totals = internal.agg(F.count(F.lit(1)).alias("internal_rows"))
    ext_totals = external.agg(
        F.count(F.lit(1)).alias("external_rows"),
        F.count(F.when(F.col("cust_id").isNull(), 1)).alias("ext_null_keys"),
    )
    row = _single_row([totals, ext_totals, cand, key_stats])
    return row.select(
        F.col("internal_rows").cast("bigint"),
        F.col("external_rows").cast("bigint"),
        F.col("candidate_rows").cast("bigint"),
        F.col("unmatched_internal_rows").cast("bigint"),
        (F.col("ext_unmatched_keyed") + F.col("ext_null_keys")).cast("bigint").alias("dropped_external_rows"),
        F.col("fanout_keys").cast("bigint"),
        F.col("gender_from_external").cast("bigint"),
        F.col("gender_from_internal").cast("bigint"),
        F.col("gender_null").cast("bigint"),
        F.col("credit_limit_sum").cast("decimal(28,2)"),
    )


def _single_row(aggregates: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates into one row without a cross join.

    Each aggregate is unpivoted to (metric, value) rows, the rows are
    unioned, and one final aggregate pivots them back into columns.
    """
    parts = []
    names: list[str] = []
    for agg in aggregates:
        names += agg.columns
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("decimal(38,2)").alias("value"))
            for c in agg.columns
        ])).alias("m")).select("m.metric", "m.value"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy().agg(*[
        F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names
    ])


CUSTOMER_ENRICHMENT_STATS_SQL = """
WITH c AS (
  SELECT i.cust_gender AS ig, e.cust_gender AS eg, e.cust_id AS ek,
         TRY_CAST(e.cust_credit_limit AS DECIMAL(18,2)) AS cl
  FROM cust_internal i LEFT JOIN cust_external e ON i.cust_id = e.cust_id
)
SELECT
  (SELECT count(*) FROM cust_internal)::BIGINT AS internal_rows,
  (SELECT count(*) FROM cust_external)::BIGINT AS external_rows,
  (SELECT count(*) FROM c)::BIGINT AS candidate_rows,
  (SELECT count(*) FROM c WHERE ek IS NULL)::BIGINT AS unmatched_internal_rows,
  (SELECT count(*) FROM cust_external e WHERE NOT EXISTS
     (SELECT 1 FROM cust_internal i WHERE i.cust_id = e.cust_id))::BIGINT AS dropped_external_rows,
  (SELECT count(*) FROM (SELECT cust_id FROM cust_external WHERE cust_id IS NOT NULL
                         GROUP BY cust_id HAVING count(*) > 1) x
   WHERE x.cust_id IN (SELECT cust_id FROM cust_internal))::BIGINT AS fanout_keys,
  (SELECT count(*) FROM c WHERE eg IS NOT NULL)::BIGINT AS gender_from_external,
  (SELECT count(*) FROM c WHERE eg IS NULL AND ig IS NOT NULL)::BIGINT AS gender_from_internal,
  (SELECT count(*) FROM c WHERE eg IS NULL AND ig IS NULL)::BIGINT AS gender_null,
  (SELECT CAST(sum(cl) AS DECIMAL(28,2)) FROM c) AS credit_limit_sum
"""


def staging_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required staging columns: present, their type, and whether it fits."""
    sources = {t: staging_path(folder, t) for t in REQUIRED_STAGING}
    return schema_check(spark, sources, REQUIRED_STAGING)



def _required_values_sql() -> str:
    return ",\n    ".join(f"('{t}', '{c}', '{target}')"
                          for t, cols in REQUIRED_STAGING.items() for c, target in cols)


# Reference SQL of the schema check, from DuckDB's description of the files.
# Spark's names for the types found in the extracts: VARCHAR is string and a
# time zone aware timestamp is timestamp.
STAGING_SCHEMA_CHECK_SQL = f"""
WITH req(table_name, column_name, target_type) AS (
  VALUES
    {_required_values_sql()}
), cols AS (
  SELECT 'cust_internal' AS table_name, lower(column_name) AS column_name,
         lower(column_type) AS column_type FROM (DESCRIBE cust_internal)
  UNION ALL
  SELECT 'cust_external', lower(column_name), lower(column_type) FROM (DESCRIBE cust_external)
  UNION ALL
  SELECT 'channel_src', lower(column_name), lower(column_type) FROM (DESCRIBE channel_src)
), typed AS (
  SELECT table_name, column_name,
         CASE column_type WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int'
              WHEN 'timestamp with time zone' THEN 'timestamp' ELSE column_type END AS source_type
  FROM cols
)
SELECT r.table_name, r.column_name, t.source_type IS NOT NULL AS present, t.source_type,
       r.target_type,
       CASE WHEN t.source_type IS NULL THEN NULL
            WHEN r.target_type = 'string' THEN true
            WHEN r.target_type = 'int' THEN t.source_type IN ('tinyint', 'smallint', 'int')
            WHEN t.source_type LIKE 'decimal(%' THEN
                 CAST(split_part(split_part(t.source_type, ',', 2), ')', 1) AS INTEGER) <= 2
                 AND CAST(split_part(split_part(t.source_type, '(', 2), ',', 1) AS INTEGER)
                     - CAST(split_part(split_part(t.source_type, ',', 2), ')', 1) AS INTEGER) <= 16
            ELSE t.source_type IN ('tinyint', 'smallint', 'int')
       END AS fits
FROM req r LEFT JOIN typed t USING (table_name, column_name)
"""
