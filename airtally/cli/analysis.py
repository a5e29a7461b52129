"""CLI commands that run reports and models."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from airtally.catalog import QUERIES
from airtally.cli import options
from airtally.cli.options import CommandRegistry, JobContext, option
from airtally.models import anomalies, breach, forecast, segments
from airtally.plans.antennas import load, mobility
from airtally.plans.audits import alarms, lake
from airtally.plans.quota import breaches, moments, sizing, utilisation
from airtally.plans.traffic import dashboards, estimates, retention, sessions
from airtally.streaming.usage import live_totals
from airtally.tables.parquet import publish_version

COMMANDS = CommandRegistry()

# These reports depend only on events, or on events and users, so they can run directly against a live lake.
_EVENT_REPORT_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "antenna_busy_hour": load.busy_hours,
    "antenna_handovers": mobility.handover_counts,
    "antenna_importance": mobility.importance,
    "antenna_p95_load": load.p95_loads,
    "antenna_traffic_spikes": load.traffic_spikes,
    "antenna_zones": mobility.zones,
    "app_daily_trend": dashboards.app_trend,
    "approx_bytes_quantiles": estimates.bytes_quantiles,
    "approx_heavy_users": estimates.heavy_users,
    "lake_hour_profile": lake.hour_profile,
    "top_users_per_antenna": load.top_users,
    "usage_sessions": sessions.sessions,
    "user_retention": retention.retention,
}
_USER_REPORT_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "false_quota_alarms": alarms.false_alarms,
    "live_totals_rebuild": live_totals,
    "quota_breach_apps": breaches.breach_apps,
    "quota_breach_streaks": breaches.breach_streaks,
    "quota_crossing_moment": moments.crossing_moments,
    "quota_plan_utilisation": utilisation.plan_utilisation,
    "quota_right_sizing": sizing.right_sizes,
    "repeated_user_inflation": lake.inflation,
    "rolling_hour_quota": moments.rolling_peaks,
}

_OUTPUT_OPTION = option(
    "--output",
    help="folder that gets the result as a new version; without it, some rows are printed",
)


def _publish_or_show(job: JobContext, result_df: DataFrame) -> None:
    if job.arguments.output:
        publish_version(result_df, job.arguments.output)
    else:
        result_df.show(truncate=40)


@COMMANDS.add(
    "report",
    option("name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"),
    option(
        "--data",
        required=True,
        help="folder with the input tables, each as <table>.parquet",
    ),
    _OUTPUT_OPTION,
)
def _report(job: JobContext) -> None:
    """Run a report, audit, model or job against a dataset directory."""
    _publish_or_show(job, QUERIES[job.arguments.name](job.spark, job.arguments.data))


@COMMANDS.add(
    "lake-report",
    option(
        "name",
        choices=sorted(_EVENT_REPORT_BUILDERS | _USER_REPORT_BUILDERS),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    options.lake_span,
    options.user_table,
    _OUTPUT_OPTION,
)
def _lake_report(job: JobContext) -> None:
    """Run a report against the event lake and the user table."""
    report_name = job.arguments.name
    if report_name in _EVENT_REPORT_BUILDERS:
        _publish_or_show(job, _EVENT_REPORT_BUILDERS[report_name](job.events()))
    else:
        _publish_or_show(
            job,
            _USER_REPORT_BUILDERS[report_name](events=job.events(), users=job.users()),
        )


@COMMANDS.add("segments", options.lake_span, options.output)
def _segments(job: JobContext) -> None:
    """Cluster users by app usage mix; save the model and each user's segment."""
    output_dir = job.arguments.output
    publish_version(
        segments.fit_segments(job.events(), output_dir), f"{output_dir}/members"
    )


@COMMANDS.add(
    "forecast",
    options.readings,
    option(
        "--day",
        type=options.day,
        required=True,
        help="the UTC date to forecast from the readings before it",
    ),
    options.output,
)
def _forecast(job: JobContext) -> None:
    """Forecast each antenna's hourly device count for a day; save the model, forecast and error metrics."""
    forecast.run_forecast(
        job.readings().read(), job.arguments.day, job.arguments.output
    )


@COMMANDS.add(
    "predict-breaches",
    options.lake_span,
    options.user_table,
    option(
        "--day",
        type=options.day,
        required=True,
        help="the first UTC date to predict; earlier ones train",
    ),
    options.output,
)
def _predict_breaches(job: JobContext) -> None:
    """Predict at minute 20 which users will exceed their hourly quota; save the model, predictions and metrics."""
    breach.run_breach_prediction(
        job.events(), job.users(), job.arguments.day, job.arguments.output
    )


@COMMANDS.add("score-users", options.lake_span, options.user_table, options.output)
def _score_users(job: JobContext) -> None:
    """Compute daily anomaly scores per user; save the baseline model and the scores."""
    output_dir = job.arguments.output
    publish_version(
        anomalies.run_scoring(job.events(), job.users(), output_dir),
        f"{output_dir}/scores",
    )
