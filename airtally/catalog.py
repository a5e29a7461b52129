"""Registry of the queries that run against a dataset directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.models.anomalies import unusual_user_scores
from airtally.models.breach import quota_breach_prediction
from airtally.models.forecast import antenna_load_forecast
from airtally.models.segments import user_segments
from airtally.plans.antennas.load import (
    antenna_busy_hour,
    antenna_p95_load,
    antenna_traffic_spikes,
    top_users_per_antenna,
)
from airtally.plans.antennas.mobility import (
    antenna_handovers,
    antenna_importance,
    antenna_zones,
)
from airtally.plans.antennas.status import antenna_silences, devices_by_location_hourly
from airtally.plans.audits.alarms import false_quota_alarms
from airtally.plans.audits.clocks import device_clock_faults
from airtally.plans.audits.lake import (
    lake_hour_profile,
    repeated_user_inflation,
    unmatched_traffic,
)
from airtally.plans.audits.lateness import (
    lateness_loss_sweep,
    speed_batch_reconciliation,
)
from airtally.plans.audits.registry import antenna_registry_faults
from airtally.plans.audits.topic import (
    parse_messages,
    payload_field_drift,
    topic_offset_gaps,
)
from airtally.plans.hourly.backfill import (
    hourly_backfill,
    late_hours_recompute,
    over_quota_report,
    topic_to_hourly_job,
)
from airtally.plans.hourly.compaction import lake_upkeep_job
from airtally.plans.hourly.export import enriched_history_export
from airtally.plans.hourly.job import (
    growing_lake_hour_job,
    hourly_batch_job,
    hourly_history_job,
)
from airtally.plans.hourly.rollups import metric_rollups
from airtally.plans.hourly.serving import usage_serving_job
from airtally.plans.hourly.validated import validated_hourly_job
from airtally.plans.quota.billing import monthly_user_statement
from airtally.plans.quota.breaches import (
    quota_as_of_report,
    quota_breach_apps,
    quota_breach_streaks,
)
from airtally.plans.quota.moments import quota_crossing_moment, rolling_hour_quota
from airtally.plans.quota.sizing import quota_right_sizing
from airtally.plans.quota.utilisation import quota_plan_utilisation
from airtally.plans.traffic.dashboards import app_daily_trend, usage_cube
from airtally.plans.traffic.estimates import (
    approx_active_users,
    approx_bytes_quantiles,
    approx_heavy_users,
)
from airtally.plans.traffic.retention import user_retention
from airtally.plans.traffic.sessions import usage_sessions
from airtally.plans.users.accounts import linked_accounts
from airtally.plans.users.erasure import user_erasure_job
from airtally.plans.users.history import user_quota_history
from airtally.plans.users.loading import provision_users, user_upsert
from airtally.streaming.antennas import (
    stream_bytes_per_device,
    stream_devices_by_location,
    stream_sliding_antenna_load,
)
from airtally.streaming.console import stream_console_preview
from airtally.streaming.intake import (
    quarantine_messages,
    quarantine_replay_job,
    stream_dedup_events,
)
from airtally.streaming.usage import (
    live_totals_rebuild,
    stream_antenna_job,
    stream_archive_job,
    stream_late_rows,
    stream_restart_job,
    stream_usage_job,
)
from airtally.streaming.users import (
    stream_quota_alerts,
    stream_user_refresh,
    stream_user_state,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES: tuple[Query, ...] = (
    antenna_busy_hour,
    antenna_handovers,
    antenna_importance,
    antenna_load_forecast,
    antenna_p95_load,
    antenna_registry_faults,
    antenna_silences,
    antenna_traffic_spikes,
    antenna_zones,
    app_daily_trend,
    approx_active_users,
    approx_bytes_quantiles,
    approx_heavy_users,
    device_clock_faults,
    devices_by_location_hourly,
    enriched_history_export,
    false_quota_alarms,
    growing_lake_hour_job,
    hourly_backfill,
    hourly_batch_job,
    hourly_history_job,
    lake_hour_profile,
    lake_upkeep_job,
    late_hours_recompute,
    lateness_loss_sweep,
    linked_accounts,
    live_totals_rebuild,
    metric_rollups,
    monthly_user_statement,
    over_quota_report,
    parse_messages,
    payload_field_drift,
    provision_users,
    quarantine_messages,
    quarantine_replay_job,
    quota_as_of_report,
    quota_breach_apps,
    quota_breach_prediction,
    quota_breach_streaks,
    quota_crossing_moment,
    quota_plan_utilisation,
    quota_right_sizing,
    repeated_user_inflation,
    rolling_hour_quota,
    speed_batch_reconciliation,
    stream_antenna_job,
    stream_archive_job,
    stream_bytes_per_device,
    stream_console_preview,
    stream_dedup_events,
    stream_devices_by_location,
    stream_late_rows,
    stream_quota_alerts,
    stream_restart_job,
    stream_sliding_antenna_load,
    stream_usage_job,
    stream_user_refresh,
    stream_user_state,
    top_users_per_antenna,
    topic_offset_gaps,
    topic_to_hourly_job,
    unmatched_traffic,
    unusual_user_scores,
    usage_cube,
    usage_serving_job,
    usage_sessions,
    user_erasure_job,
    user_quota_history,
    user_retention,
    user_segments,
    user_upsert,
    validated_hourly_job,
)

QUERIES = {query.__name__: query for query in _QUERIES}
