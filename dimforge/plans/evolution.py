"""Contract evolution: what widening a column or dropping a rule changes.

Evolving a contract never rewrites data. These reports run the old and the
new contract over the same candidates and show which violations the change
forgives, so a relaxation is a measured decision rather than a guess.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.contract import Contract
from dimforge.functions.rules import check_broken
from dimforge.functions.conversion import conformed
from dimforge.functions.text import trimmed_length
from dimforge.operators.validate import ROW_RULE_KINDS, row_rule_expr
from dimforge.plans.dimensions import (
    AS_OF,
    CONTRACTS_V1,
    CONTRACTS_V2,
    CUSTOMER,
    CUSTOMER_V1,
    customer_candidate,
    read_external,
    read_internal,
)
from dimforge.plans.quality import VALIDATION_CTES, candidates, flagged_candidates
from dimforge.session import new_scratch_path
from dimforge.sinks.tables import materialize

INCOME = "CUST_INCOME_LEVEL"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def widen_column(spark: SparkSession, folder: str) -> DataFrame:
    """Income-level length violations under the v1 limit (20) and the v2 one (50)."""
    customer = customer_candidate(read_internal(spark, folder), read_external(spark, folder))
    limits = [CUSTOMER_V1.column(INCOME).max_length, CUSTOMER.column(INCOME).max_length]
    n = trimmed_length(F.col(INCOME.lower()))
    counts = customer.agg(*[
        F.count(F.when(n > limit, 1)).alias(f"over_{limit}") for limit in limits
    ])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(limit).cast("int").alias("max_length"),
                 F.col(f"over_{limit}").cast("bigint").alias("violations"))
        for limit in limits
    ])).alias("r")).select("r.*")


def dropped_rules(before: Contract, after: Contract) -> list[str]:
    """Names of rules ``before`` has and ``after`` does not."""
    kept = set(after.rule_names())
    return [name for name in before.rule_names() if name not in kept]


def drop_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Violations each rule retired by v2 had under v1, and has under v2 (none)."""
    country, customer, channels = candidates(spark, folder)
    frames = {"CUSTOMER": customer, "LL_CHANNELS": channels}
    parts = []
    for table, df in frames.items():
        v1, v2 = CONTRACTS_V1[table], CONTRACTS_V2[table]
        for name in dropped_rules(v1, v2):
            ck = v1.check(name)
            before = check_broken(ck, conformed(v1.column(ck.column)), AS_OF)
            after = (
                check_broken(v2.check(name), conformed(v2.column(ck.column)), AS_OF)
                if v2.has_rule(name) else F.lit(False)
            )
            parts.append(df.agg(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("rule_name"),
                F.count(F.when(before, 1)).cast("bigint").alias("violations_before"),
                F.count(F.when(after, 1)).cast("bigint").alias("violations_after"),
            ))
    return _union(parts)


RULE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("in_v1", T.BooleanType()),
    T.StructField("in_v2", T.BooleanType()),
])


def contract_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and rule: violations under v1 and v2 (NULL where a version lacks it).

    One flag pass per table: the v1 flags come with the key rules, and the
    v2 row rules are judged in the same projection; key rules are the same
    in both versions, so v2 reuses their result. Both versions' broken rules
    are exploded together and counted in one aggregate.
    """
    flagged = flagged_candidates(spark, folder, versions=CONTRACTS_V1, output="v1")
    counts = []
    for table, df in flagged.items():
        v1, v2 = CONTRACTS_V1[table], CONTRACTS_V2[table]
        key_rules = [r.name for r in v2.rules() if r.kind not in ROW_RULE_KINDS]
        v2_rows = F.array_compact(F.array(*[
            F.when(row_rule_expr(v2, r, AS_OF), F.lit(r.name))
            for r in v2.rules() if r.kind in ROW_RULE_KINDS
        ]))
        v2_keys = F.filter(F.col("v1"), lambda x: x.isin(*key_rules))
        tagged = F.concat(
            F.transform(F.col("v1"), lambda x: F.struct(F.lit("v1").alias("version"), x.alias("rule"))),
            F.transform(F.concat(v2_rows, v2_keys),
                        lambda x: F.struct(F.lit("v2").alias("version"), x.alias("rule"))),
        )
        counts.append(
            df.select(F.explode(tagged).alias("t"))
            .groupBy("t.version", "t.rule").agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(table).alias("table_name"), F.col("rule").alias("rule_name"),
                    "version", "violations")
        )
    rules = spark.createDataFrame(
        [(t, name, CONTRACTS_V1[t].has_rule(name), CONTRACTS_V2[t].has_rule(name))
         for t in CONTRACTS_V1
         for name in dict.fromkeys(CONTRACTS_V1[t].rule_names() + CONTRACTS_V2[t].rule_names())],
        RULE_SCHEMA,
    )
    pivot = (
        _union(counts).groupBy("table_name", "rule_name")
        .agg(F.sum(F.when(F.col("version") == "v1", F.col("violations"))).alias("c1"),
             F.sum(F.when(F.col("version") == "v2", F.col("violations"))).alias("c2"))
    )
    joined = pivot.join(rules, ["table_name", "rule_name"], "inner")
    return joined.select(
        "table_name", "rule_name",
        F.when(F.col("in_v1"), F.coalesce(F.col("c1"), F.lit(0))).cast("bigint").alias("violations_v1"),
        F.when(F.col("in_v2"), F.coalesce(F.col("c2"), F.lit(0))).cast("bigint").alias("violations_v2"),
    )


RELAXATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("new_limit", T.IntegerType()),
])


def _relaxable_state(df: DataFrame, contract: Contract) -> dict:
    """Violation counts of the value-list and length rules, and longest values."""
    aggs = []
    for r in contract.rules():
        if r.kind == "length" or (r.kind == "check" and contract.check(r.name).is_value_list):
            aggs.append(F.count(F.when(row_rule_expr(contract, r, AS_OF), 1)).alias(r.name))
    for c in contract.columns:
        if c.is_text and c.max_length is not None:
            aggs.append(F.max(trimmed_length(F.col(c.field))).alias(f"max:{c.name}"))
    if not aggs:
        return {}
    return df.agg(*aggs).first().asDict()


def relaxation_search(
    frames: dict[str, DataFrame], contracts: dict[str, Contract]
) -> tuple[list[tuple], dict[str, Contract]]:
    """Validate, relax, repeat until no value-list or length rule breaks.

    Broken value lists are dropped; broken length limits are raised to the
    longest value of the column. Required values, types, keys and the other
    checks are never relaxed. Returns the relaxations and the final contracts.
    """
    contracts = dict(contracts)
    relaxed: list[tuple] = []
    while True:
        changed = False
        for table, df in frames.items():
            contract = contracts[table]
            state = _relaxable_state(df, contract)
            for r in contract.rules():
                if not state.get(r.name):
                    continue
                if r.kind == "length":
                    new_limit = int(state[f"max:{r.column}"])
                    contract = contract.widen(r.column, new_limit)
                    relaxed.append((table, r.name, "widen", new_limit))
                else:
                    contract = contract.drop_rule(r.name)
                    relaxed.append((table, r.name, "drop", None))
                changed = True
            contracts[table] = contract
        if not changed:
            return relaxed, contracts


def contract_relaxation_search(spark: SparkSession, folder: str) -> DataFrame:
    """Relax contract v1 until the candidates break no value-list or length rule.

    The candidates are written once to the shared scratch folder, so each
    round of the search reads them instead of repeating the joins.
    """
    run = new_scratch_path(spark, "relaxation")
    country, customer, channels = candidates(spark, folder)
    frames = {
        "COUNTRY": materialize(spark, country, f"{run}/country"),
        "CUSTOMER": materialize(spark, customer, f"{run}/customer"),
        "LL_CHANNELS": materialize(spark, channels, f"{run}/channels"),
    }
    relaxed, _ = relaxation_search(frames, CONTRACTS_V1)
    # A length limit widened twice keeps only its last, largest value.
    final: dict[tuple[str, str], tuple] = {}
    for row in relaxed:
        final[(row[0], row[1])] = row
    return spark.createDataFrame(list(final.values()), RELAXATION_SCHEMA)



# ------------------------------------------------------------ reference SQL
WIDEN_COLUMN_SQL = VALIDATION_CTES + """
SELECT 20::INTEGER AS max_length,
       (count(*) FILTER (WHERE length(rtrim(cust_income_level, ' ')) > 20))::BIGINT AS violations
FROM customer
UNION ALL
SELECT 50::INTEGER, (count(*) FILTER (WHERE length(rtrim(cust_income_level, ' ')) > 50))::BIGINT
FROM customer
"""

DROP_RULE_SQL = VALIDATION_CTES + """
SELECT 'CUSTOMER' AS table_name, 'CK_CUSTOMER_MARITAL' AS rule_name,
       (count(*) FILTER (WHERE cust_marital_status NOT IN ('single', 'married', 'divorced', 'widow')))::BIGINT
         AS violations_before, 0::BIGINT AS violations_after
FROM customer
UNION ALL
SELECT 'CUSTOMER', 'CK_CUSTOMER_INCOME',
       (count(*) FILTER (WHERE cust_income_level NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H')))::BIGINT, 0
FROM customer
UNION ALL
SELECT 'LL_CHANNELS', 'CK_CHANNEL_CLASS',
       (count(*) FILTER (WHERE channel_class NOT IN ('Direct', 'Indirect', 'Other')))::BIGINT, 0
FROM channel
"""

CONTRACT_VERSION_DIFF_SQL = VALIDATION_CTES + """, v1 AS (
  SELECT 'COUNTRY' AS t, rule_name FROM country_report
  UNION ALL SELECT 'CUSTOMER', rule_name FROM customer_report WHERE rule_name <> 'LENGTH:CUST_INCOME_LEVEL'
  UNION ALL SELECT 'CUSTOMER', 'LENGTH:CUST_INCOME_LEVEL' FROM customer
            WHERE length(rtrim(cust_income_level, ' ')) > 20
  UNION ALL SELECT 'CUSTOMER', 'CK_CUSTOMER_MARITAL' FROM customer
            WHERE cust_marital_status NOT IN ('single', 'married', 'divorced', 'widow')
  UNION ALL SELECT 'CUSTOMER', 'CK_CUSTOMER_INCOME' FROM customer
            WHERE cust_income_level NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H')
  UNION ALL SELECT 'LL_CHANNELS', rule_name FROM channel_report
  UNION ALL SELECT 'LL_CHANNELS', 'CK_CHANNEL_CLASS' FROM channel
            WHERE channel_class NOT IN ('Direct', 'Indirect', 'Other')
), v2 AS (
  SELECT 'COUNTRY' AS t, rule_name FROM country_report
  UNION ALL SELECT 'CUSTOMER', rule_name FROM customer_report
  UNION ALL SELECT 'LL_CHANNELS', rule_name FROM channel_report
), a AS (SELECT t, rule_name, count(*) AS n FROM v1 GROUP BY t, rule_name),
   b AS (SELECT t, rule_name, count(*) AS n FROM v2 GROUP BY t, rule_name)
SELECT COALESCE(a.t, b.t) AS table_name, COALESCE(a.rule_name, b.rule_name) AS rule_name,
       COALESCE(a.n, 0)::BIGINT AS violations_v1,
       (CASE WHEN COALESCE(a.rule_name, b.rule_name) IN
                  ('CK_CUSTOMER_MARITAL', 'CK_CUSTOMER_INCOME', 'CK_CHANNEL_CLASS') THEN NULL
             ELSE COALESCE(b.n, 0) END)::BIGINT AS violations_v2
FROM a FULL OUTER JOIN b ON a.t = b.t AND a.rule_name = b.rule_name
"""


# Reference SQL of the relaxation search. One round always reaches the fixed
# point: a dropped value list cannot break again, and a limit raised to the
# longest value cannot either. So the result is every value-list or length
# rule that breaks under v1, dropped or widened to its column's longest value.
def _widen_sql(table: str, source: str, column: str, limit: int) -> str:
    n = f"length(rtrim({column.lower()}, ' '))"
    return (f"SELECT '{table}' AS table_name, 'LENGTH:{column}' AS rule_name, 'widen' AS action, "
            f"max({n})::INTEGER AS new_limit FROM {source} HAVING max({n}) > {limit}")


def _drop_sql(table: str, source: str, rule: str, column: str, values: tuple) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (f"SELECT '{table}', '{rule}', 'drop', NULL::INTEGER FROM {source} "
            f"HAVING count(*) FILTER (WHERE {column.lower()} NOT IN ({listed})) > 0")


CONTRACT_RELAXATION_SEARCH_SQL = VALIDATION_CTES + "\nUNION ALL\n".join(
    [_widen_sql(t, src, c.name, c.max_length)
     for t, src in (("COUNTRY", "country"), ("CUSTOMER", "customer"), ("LL_CHANNELS", "channel"))
     for c in CONTRACTS_V1[t].columns if c.is_text and c.max_length is not None]
    + [_drop_sql(t, src, ck.name, ck.column, ck.values)
       for t, src in (("CUSTOMER", "customer"), ("LL_CHANNELS", "channel"))
       for ck in CONTRACTS_V1[t].checks if ck.is_value_list]
)
