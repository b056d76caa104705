"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import (
    changes,
    current,
    dependencies,
    drift,
    enrichment,
    evolution,
    history,
    identity,
    incremental,
    keys,
    loads,
    maintenance,
    profiling,
    quality,
)
from dimforge.streaming import countries, customers

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        loads.country_dimension_load, loads.customer_dimension_load,
        loads.channel_dimension_load, loads.dimension_load_all, loads.customer_load_rerun,
        loads.customer_load_with_quarantine, loads.quarantine_summary,
        incremental.incremental_customer_load, current.country_resolved_load,
        current.customer_current_load, current.customer_region_rollup,
        history.customer_history, maintenance.country_maintenance_run,
        changes.customer_change_feed, identity.customer_identity_resolution,
        drift.batch_value_drift, dependencies.place_dependency_discovery,
        quality.rule_not_null, quality.rule_max_length, quality.rule_type_conversion,
        quality.rule_primary_key, quality.rule_foreign_key, quality.rule_gender,
        quality.rule_gender_case_insensitive, quality.rule_marital_status_v1,
        quality.rule_income_level_v1, quality.rule_credit_limit, quality.rule_birth_year,
        quality.rule_email, quality.rule_channel_class_v1, quality.validate_country_batch,
        quality.validate_customer_batch, quality.validate_channel_batch,
        quality.violation_summary,
        enrichment.staging_schema_check, enrichment.conform_external_types,
        enrichment.gender_precedence, enrichment.customer_enrichment_stats,
        enrichment.unmatched_internal_customers, enrichment.external_only_customers,
        enrichment.external_key_fanout,
        profiling.channel_class_profile, profiling.channel_total_profile,
        profiling.customer_domain_profile, profiling.column_length_profile,
        profiling.country_spelling_conflicts, profiling.customer_key_conflicts,
        profiling.approx_distinct_profile, profiling.approx_length_quantiles,
        profiling.approx_frequent_values, profiling.sampled_violation_rates,
        evolution.widen_column, evolution.drop_rule, evolution.contract_version_diff,
        evolution.contract_relaxation_search,
        keys.country_delete_restrict, keys.country_delete_apply, keys.country_rekey_check,
        keys.country_rekey_apply,
        customers.customer_stream_load, customers.stream_rule_violation_counts,
        countries.country_stream_discovery, countries.country_stream_load,
        countries.stream_late_row_audit,
    )
}
