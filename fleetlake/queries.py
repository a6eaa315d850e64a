"""All ready-made queries. Each takes a session and the folder of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models import arrivals, corridors, forecast, styles, trucks, unusual_days
from fleetlake.plans import (
    assets,
    dashboards,
    drill,
    driver_feeds,
    driver_history,
    erasure,
    estimates,
    event_store,
    networks,
    payroll_run,
    privacy,
    quality,
    repair,
    resync,
    safety,
    timesheets,
    unassigned,
    violations,
)
from fleetlake.streaming import (
    activity,
    alerts,
    boards,
    feed,
    handover,
    live,
    profiles,
    relay,
)
from fleetlake.streaming import drill as stream_drill

Query = Callable[[SparkSession, str], DataFrame]

_REGISTERED_QUERIES = (
    arrivals.trip_arrival_model,
    corridors.route_corridor_deviations,
    forecast.violation_rate_forecast,
    styles.driver_style_clusters,
    trucks.breakdown_risk_model,
    trucks.fuel_economy_model,
    unusual_days.unusual_driver_days,
    assets.truck_clock_faults,
    assets.truck_register_changes,
    assets.truck_utilization,
    dashboards.multi_truck_incidents,
    dashboards.violation_dashboard_totals,
    dashboards.violation_hotspots,
    dashboards.violations_by_hour_of_week,
    drill.driver_load_restart,
    driver_feeds.driver_delta_extract,
    driver_history.driver_change_audit,
    driver_history.driver_text_export,
    driver_history.driver_validity_periods,
    driver_history.violations_with_driver_version,
    estimates.approx_active_drivers,
    estimates.approx_delivery_delay,
    estimates.approx_frequent_offenders,
    estimates.violation_audit_sample,
    networks.driver_truck_pools,
    networks.duplicate_driver_identities,
    networks.fastest_travel_times,
    networks.stop_sites,
    payroll_run.source_payroll_job,
    privacy.address_hash_collisions,
    privacy.digest_ages,
    privacy.mask_emails,
    privacy.mask_phone_suffix,
    privacy.normalize_phones,
    privacy.sql_masked_view,
    quality.batch_stream_reconciliation,
    quality.daily_event_quality,
    quality.load_stage_counts,
    quality.orphan_ids,
    quality.preview_events,
    erasure.inactive_driver_erasure,
    event_store.event_store_retention,
    repair.late_event_backfill,
    repair.violation_index_rebuild,
    resync.driver_dimension_resync,
    safety.certification_safety_comparison,
    safety.driver_safety_scorecard,
    safety.event_type_transitions,
    safety.rolling_violation_rate,
    safety.top_offenders_per_route,
    safety.violations_by_hours_worked,
    timesheets.driver_totals,
    timesheets.payroll_overpayment,
    timesheets.timesheet_telemetry_check,
    timesheets.weekly_hours_breaches,
    timesheets.weekly_payroll,
    unassigned.unassigned_driving_review,
    violations.stored_violation_counts,
    activity.stream_driver_shifts,
    activity.stream_silent_trucks,
    alerts.stream_overspeed_follow_ups,
    alerts.stream_violation_bursts,
    boards.stream_driver_scoreboard,
    boards.stream_route_windows,
    boards.stream_truck_positions,
    stream_drill.stream_restart_recovery,
    feed.stream_distinct_violations,
    feed.stream_feed_health,
    feed.stream_parse_messages,
    handover.nightly_live_handover,
    live.live_violation_job,
    live.stream_violation_counts,
    live.stream_violation_details,
    live.stream_violation_locations,
    profiles.stream_lookup_refresh,
    profiles.stream_masked_driver_upserts,
    relay.stream_file_relay,
)

QUERIES: dict[str, Query] = dict(
    sorted((query.__name__, query) for query in _REGISTERED_QUERIES)
)

__all__ = list(QUERIES)


def __getattr__(name: str) -> Query:
    """Offer each query as an attribute of this module."""
    if name not in QUERIES:
        raise AttributeError(f"there is no query named {name}")
    return QUERIES[name]
