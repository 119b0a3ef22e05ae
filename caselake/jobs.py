"""Registry of jobs by name. Each job takes a SparkSession and a tables directory and returns a DataFrame."""

from caselake.control import ledger, manifests, readiness
from caselake.identity import duplicates, linkage
from caselake.learning import agent_effects, forecast, predictions, segments
from caselake.models import dimensions, enriched, fact, staging
from caselake.plans import extract, transform, upkeep
from caselake.quality import (
    consistency,
    deliveries,
    profiles,
    source_audit,
    suites,
    time_audit,
    violations,
)
from caselake.reports import agents, customers, journeys, resolution, staffing, volume

JOBS = {
    job.__name__: job
    for job in (
        # Sources and extracts
        extract.extract_webforms,
        extract.extract_agents,
        extract.extract_dry_run,
        # Loads and load tracking
        readiness.freshness_check,
        ledger.changed_files,
        manifests.manifest_build,
        manifests.verify_manifest_urls,
        ledger.ledger_upsert,
        ledger.ledger_reconciliation,
        ledger.load_row_counts,
        manifests.expired_manifests,
        readiness.source_readiness,
        # Warehouse models and maintenance
        transform.transform_warehouse,
        staging.stg_customers,
        staging.stg_agents,
        staging.stg_call_logs,
        staging.stg_webforms,
        staging.stg_social_media,
        dimensions.dim_customers,
        dimensions.dim_agents,
        fact.fact_complaints,
        fact.fact_complaints_incremental,
        dimensions.dim_agents_by_max,
        fact.merge_change_feed,
        fact.fact_complaints_current,
        upkeep.fact_backfill_by_week,
        dimensions.dim_customers_incremental,
        dimensions.dim_customers_history,
        enriched.complaints_customer_as_of,
        enriched.complaints_enriched,
        upkeep.raw_compaction,
        # Data quality
        suites.quality_suite,
        suites.quality_suite_strict,
        time_audit.parse_partner_times,
        source_audit.header_drift_report,
        source_audit.call_log_time_rejects,
        deliveries.high_water_missed_files,
        violations.check_not_null,
        violations.check_unique,
        violations.check_accepted_values,
        violations.check_relationships,
        violations.fact_publish_with_quarantine,
        profiles.raw_column_profile,
        deliveries.feed_delivery_gaps,
        deliveries.arrival_lag_report,
        deliveries.late_arriving_customers,
        profiles.heavy_hitter_customers,
        consistency.fact_merge_drift,
        consistency.conflicting_versions,
        consistency.damaged_key_repairs,
        # Customer identity
        duplicates.customer_near_duplicates,
        duplicates.customer_identity_clusters,
        linkage.customer_record_linkage,
        # Reports
        volume.complaint_volume_daily,
        volume.complaint_cube,
        resolution.resolution_time_percentiles,
        agents.agent_scorecard,
        customers.customer_complaint_summary,
        resolution.backlog_daily,
        resolution.backlog_aging,
        agents.top_categories_by_state,
        customers.complaint_rate_by_age_gender,
        customers.signup_cohort_complaints,
        journeys.repeat_complaints,
        journeys.complaint_episodes,
        journeys.channel_switches,
        resolution.status_transitions,
        staffing.peak_concurrent_calls,
        volume.volume_spikes,
        volume.social_network_report,
        volume.approx_distinct_complainers,
        resolution.approx_resolution_quantiles,
        agents.call_review_sample,
        # Statistical and ML models
        agent_effects.agent_adjusted_call_time,
        predictions.predict_unresolved_calls,
        predictions.predict_resolution_time,
        forecast.forecast_daily_volume,
        segments.customer_segments,
    )
}
