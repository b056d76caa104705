"""Each query returns exactly what its reference SQL (run in DuckDB) returns.

Run on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys), so the NULL and duplicate semantics are exercised.
"""

from __future__ import annotations

import pytest

from dimforge.plans import current, drift, enrichment, evolution, history, identity, incremental, keys, loads, profiling, quality
from dimforge.streaming import countries, customers
from helpers import duck, same_rows

CASES = [
    (loads.country_dimension_load, loads.COUNTRY_CANDIDATE_SQL),
    (loads.customer_dimension_load, loads.CUSTOMER_CANDIDATE_SQL),
    (loads.channel_dimension_load, loads.CHANNEL_CANDIDATE_SQL),
    (loads.dimension_load_all, loads.DIMENSION_LOAD_ALL_SQL),
    (loads.customer_load_rerun, loads.CUSTOMER_LOAD_RERUN_SQL),
    (loads.customer_load_with_quarantine, loads.CUSTOMER_LOAD_WITH_QUARANTINE_SQL),
    (profiling.channel_class_profile, profiling.CHANNEL_CLASS_PROFILE_SQL),
    (profiling.customer_domain_profile, profiling.CUSTOMER_DOMAIN_PROFILE_SQL),
    (profiling.column_length_profile, profiling.COLUMN_LENGTH_PROFILE_SQL),
    (profiling.country_spelling_conflicts, profiling.COUNTRY_SPELLING_CONFLICTS_SQL),
    (profiling.customer_key_conflicts, profiling.CUSTOMER_KEY_CONFLICTS_SQL),
    (enrichment.conform_external_types, enrichment.CONFORM_EXTERNAL_SQL),
    (enrichment.gender_precedence, enrichment.GENDER_PRECEDENCE_SQL),
    (enrichment.unmatched_internal_customers, enrichment.UNMATCHED_INTERNAL_SQL),
    (enrichment.external_only_customers, enrichment.EXTERNAL_ONLY_SQL),
    (enrichment.external_key_fanout, enrichment.EXTERNAL_KEY_FANOUT_SQL),
    (enrichment.customer_enrichment_stats, enrichment.CUSTOMER_ENRICHMENT_STATS_SQL),
    (quality.validate_customer_batch, quality.VALIDATE_CUSTOMER_BATCH_SQL),
    (quality.validate_country_batch, quality.VALIDATE_COUNTRY_BATCH_SQL),
    (quality.validate_channel_batch, quality.VALIDATE_CHANNEL_BATCH_SQL),
    (quality.violation_summary, quality.VIOLATION_SUMMARY_SQL),
    (quality.rule_not_null, quality.RULE_NOT_NULL_SQL),
    (quality.rule_max_length, quality.RULE_MAX_LENGTH_SQL),
    (quality.rule_primary_key, quality.RULE_PRIMARY_KEY_SQL),
    (quality.rule_foreign_key, quality.RULE_FOREIGN_KEY_SQL),
    (quality.rule_type_conversion, quality.RULE_TYPE_CONVERSION_SQL),
    (quality.rule_gender, quality.RULE_GENDER_SQL),
    (quality.rule_gender_case_insensitive, quality.RULE_GENDER_CASE_INSENSITIVE_SQL),
    (quality.rule_marital_status_v1, quality.RULE_MARITAL_STATUS_V1_SQL),
    (quality.rule_income_level_v1, quality.RULE_INCOME_LEVEL_V1_SQL),
    (quality.rule_credit_limit, quality.RULE_CREDIT_LIMIT_SQL),
    (quality.rule_birth_year, quality.RULE_BIRTH_YEAR_SQL),
    (quality.rule_email, quality.RULE_EMAIL_SQL),
    (quality.rule_channel_class_v1, quality.RULE_CHANNEL_CLASS_V1_SQL),
    (evolution.widen_column, evolution.WIDEN_COLUMN_SQL),
    (evolution.drop_rule, evolution.DROP_RULE_SQL),
    (evolution.contract_version_diff, evolution.CONTRACT_VERSION_DIFF_SQL),
    (evolution.contract_relaxation_search, evolution.CONTRACT_RELAXATION_SEARCH_SQL),
    (enrichment.staging_schema_check, enrichment.STAGING_SCHEMA_CHECK_SQL),
    (keys.country_delete_restrict, keys.COUNTRY_DELETE_RESTRICT_SQL),
    (keys.country_rekey_check, keys.COUNTRY_REKEY_CHECK_SQL),
    (keys.country_rekey_apply, keys.COUNTRY_REKEY_APPLY_SQL),
    (customers.customer_stream_load, customers.CUSTOMER_STREAM_LOAD_SQL),
    (incremental.incremental_customer_load, incremental.INCREMENTAL_CUSTOMER_LOAD_SQL),
    (customers.stream_rule_violation_counts, customers.STREAM_RULE_VIOLATION_COUNTS_SQL),
    (countries.country_stream_discovery, countries.COUNTRY_STREAM_DISCOVERY_SQL),
    (countries.country_stream_load, countries.COUNTRY_STREAM_LOAD_SQL),
    (countries.stream_late_row_audit, countries.STREAM_LATE_ROW_AUDIT_SQL),
    (loads.quarantine_summary, loads.QUARANTINE_SUMMARY_SQL),
    (keys.country_delete_apply, keys.COUNTRY_DELETE_APPLY_SQL),
    (profiling.channel_total_profile, profiling.CHANNEL_TOTAL_PROFILE_SQL),
    (current.country_resolved_load, current.COUNTRY_RESOLVED_LOAD_SQL),
    (current.customer_current_load, current.CUSTOMER_CURRENT_LOAD_SQL),
    (current.customer_region_rollup, current.CUSTOMER_REGION_ROLLUP_SQL),
    (history.customer_history, history.CUSTOMER_HISTORY_SQL),
    (identity.customer_identity_resolution, identity.CUSTOMER_IDENTITY_RESOLUTION_SQL),
    (drift.batch_value_drift, drift.BATCH_VALUE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    ok, got, want = same_rows(query(spark, folder), duck(folder), sql)
    assert ok, (len(got), len(want), [r for r in got if r not in want][:3],
                [r for r in want if r not in got][:3])
