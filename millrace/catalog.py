"""Registry of the jobs and queries that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from millrace.jobs import (
    alerts,
    archive,
    evolving,
    fault_risk,
    history,
    joins,
    loads,
    maintenance,
    metrics,
    quarantine,
    relays,
    replication,
    retention,
    upserts,
)
from millrace.queries import changes, configured, devices, quality, topics
from millrace.queries import joins as join_queries
from millrace.queries import loads as load_queries

_JOBS = (
    relays.relay_topic,
    relays.split_batches_to_topic,
    relays.route_mixed_topic,
    relays.compact_change_topic,
    loads.load_registrations,
    loads.load_readings,
    loads.load_status_reports,
    loads.append_after_images,
    loads.throttled_catch_up,
    loads.load_despite_lost_offsets,
    loads.load_with_progress_log,
    upserts.upsert_registrations,
    upserts.upsert_latest_readings,
    upserts.drop_resent_messages,
    upserts.device_current_state,
    replication.replicate_changes,
    replication.merge_changes_into_snapshot,
    replication.replicate_changes_soft_delete,
    replication.fleet_rollup,
    history.device_version_history,
    history.daily_device_snapshots,
    history.publish_net_changes,
    joins.join_status_to_table,
    joins.join_status_to_topic,
    joins.fan_out_joined_status,
    joins.join_status_side_by_side,
    joins.join_status_within,
    joins.enrich_status_from_snapshot,
    quarantine.load_registrations_validated,
    quarantine.load_status_validated,
    quarantine.recover_dead_letters,
    quarantine.dead_letter_messages,
    maintenance.backfill_status_from_archive,
    maintenance.load_status_by_day,
    maintenance.reload_one_day,
    maintenance.compact_table,
    archive.maintain_raw_archive,
    retention.load_readings_by_day,
    retention.expire_old_readings,
    evolving.evolve_target_schema,
    evolving.sync_captured_tables,
    metrics.topic_throughput_hourly,
    metrics.daily_reporting_devices,
    metrics.status_counts_by_location,
    metrics.voltage_sliding_windows,
    alerts.late_status_reports,
    alerts.low_voltage_alerts,
    alerts.silent_device_alerts,
    alerts.announcements_without_status,
    fault_risk.predict_next_day_fault,
)

JOBS: dict[str, Callable] = {job.__name__: job for job in _JOBS}

QUERIES: dict[str, Callable] = {
    name: query
    for module in (
        topics,
        load_queries,
        configured,
        changes,
        join_queries,
        quality,
        devices,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
