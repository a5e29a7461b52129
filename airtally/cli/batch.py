"""CLI commands for the batch layer. Each is a thin wrapper that passes its arguments to a job."""

import logging

from airtally import schemas
from airtally.cli import options
from airtally.cli.options import CommandRegistry, JobContext, option
from airtally.plans.hourly import backfill, compaction
from airtally.plans.hourly.export import export_enriched
from airtally.plans.hourly.job import run_hour
from airtally.plans.hourly.rollups import store_rollups
from airtally.plans.hourly.serving import refresh_serving_table
from airtally.plans.hourly.validated import run_validated
from airtally.plans.quota import billing
from airtally.plans.users import loading
from airtally.plans.users.erasure import erase_users
from airtally.plans.users.history import build_quota_history
from airtally.tables.parquet import publish_version

log = logging.getLogger(__name__)

COMMANDS = CommandRegistry()

_HOURLY_OPTIONS = (options.storage, options.user_table, options.report_tables)
_FULL_LAKE_OPTIONS = (options.storage, options.user_table, options.output)
_HOUR_HELP = "an ISO time with offset, meaning the UTC hour that holds it"
_HOUR_OPTION = option("--hour", type=options.hour, required=True, help=_HOUR_HELP)


@COMMANDS.add(
    "hourly",
    _HOUR_OPTION,
    *_HOURLY_OPTIONS,
    option(
        "--history",
        action="store_true",
        help="also copy the raw hour to the historical folder",
    ),
)
def _hourly(job: JobContext) -> None:
    """Write totals per antenna, email and app, and the over-quota users, for one hourly partition."""
    args = job.arguments
    run_hour(args.hour, args.storage, job.users(), job.report_tables(), args.history)


@COMMANDS.add("hourly-validated", _HOUR_OPTION, *_HOURLY_OPTIONS)
def _hourly_validated(job: JobContext) -> None:
    """Write the reports for one hourly partition after validating and deduplicating events and users."""
    args = job.arguments
    run_validated(
        job.lake().read([args.hour]),
        job.users(),
        job.report_tables(),
        args.storage,
        args.hour,
    )


@COMMANDS.add("backfill", *_HOURLY_OPTIONS)
def _backfill(job: JobContext) -> None:
    """Backfill reports for all hourly partitions that are unreported or have received new events."""
    backfill.backfill(job.lake(), job.users(), job.report_tables())


@COMMANDS.add(
    "recompute",
    *_HOURLY_OPTIONS,
    option(
        "--hour",
        type=options.hour,
        action="append",
        default=[],
        help=f"{_HOUR_HELP}; may be repeated",
    ),
    option(
        "--arrived-since",
        type=options.hour,
        help="also all hours that got new files since this hour began",
    ),
)
def _recompute(job: JobContext) -> None:
    """Recompute and overwrite the reports for selected hours, e.g. after late-arriving messages."""
    args, lake = job.arguments, job.lake()
    updated_hours = (
        lake.hours_written_since(args.arrived_since) if args.arrived_since else set()
    )
    backfill.recompute(
        updated_hours.union(args.hour), lake, job.users(), job.report_tables()
    )


@COMMANDS.add("compact", options.lake_span)
def _compact(job: JobContext) -> None:
    """Compact the small files in each hourly partition of the lake."""
    compaction.compact(job.lake(), job.hours())


@COMMANDS.add(
    "upkeep",
    options.lake_span,
    option(
        "--retire-before",
        type=options.hour,
        required=True,
        help="earlier hours move to the cold folder",
    ),
)
def _upkeep(job: JobContext) -> None:
    """Move old hourly partitions to cold storage and compact small files in the others."""
    compaction.run_maintenance(
        job.spark, job.arguments.storage, job.arguments.retire_before, job.hours()
    )


@COMMANDS.add(
    "serve",
    options.user_table,
    options.metric_table,
    options.output,
    option("--hourly-table", required=True, help="name of the hourly metric table"),
    option(
        "--boundary",
        type=options.hour,
        required=True,
        help="the first hour that comes from the live layer",
    ),
    option(
        "--since", type=options.hour, help="refresh only the days from this hour's on"
    ),
)
def _serve(job: JobContext) -> None:
    """Refresh the serving table, using hourly totals before the boundary and streaming totals from then on."""
    args, warehouse = job.arguments, job.warehouse()
    hourly_df = warehouse.hourly(args.hourly_table, schemas.METRIC).read()
    live_df = warehouse.windows(args.metric_table, schemas.METRIC).read()
    refresh_serving_table(
        hourly_df, live_df, job.users(), args.boundary, args.output, args.since
    )


@COMMANDS.add(
    "erase-users",
    *_HOURLY_OPTIONS,
    option("--requests", required=True, help="Parquet file or folder with a column id"),
)
def _erase_users(job: JobContext) -> None:
    """Erase users from the lake, the user table and the hourly reports."""
    erase_users(
        job.spark.read.parquet(job.arguments.requests),
        job.lake(),
        job.user_table(),
        job.report_tables(),
    )


@COMMANDS.add("provision", options.loads, options.user_table)
def _provision(job: JobContext) -> None:
    """Insert staged users that do not exist yet, creating the user table if needed."""
    log.info("added %d users", loading.insert_new_users(job.loads(), job.user_table()))


@COMMANDS.add("upsert-users", options.loads, options.user_table, options.storage)
def _upsert_users(job: JobContext) -> None:
    """Upsert new and changed users into the user table."""
    loading.upsert(job.loads(), job.user_table(), job.arguments.storage)


@COMMANDS.add("quota-history", options.loads, options.user_table, options.output)
def _quota_history(job: JobContext) -> None:
    """Write each user's quota history as validity intervals."""
    publish_version(build_quota_history(job.users(), job.loads()), job.arguments.output)


@COMMANDS.add("export", *_FULL_LAKE_OPTIONS)
def _export(job: JobContext) -> None:
    """Export lake events enriched with user name, email and quota, overwriting any previous export."""
    export_enriched(job.lake().read(), job.users(), job.arguments.output)


@COMMANDS.add("rollups", *_FULL_LAKE_OPTIONS)
def _rollups(job: JobContext) -> None:
    """Write daily and monthly byte totals per antenna, user and app."""
    store_rollups(job.lake().read(), job.users(), job.arguments.output)


@COMMANDS.add(
    "statements",
    *_FULL_LAKE_OPTIONS,
    option(
        "--zone",
        default=billing.BILLING_ZONE,
        help="time zone of the billing calendar (default %(default)s)",
    ),
)
def _statements(job: JobContext) -> None:
    """Write each user's monthly statement of usage and overage."""
    billing.store_statements(
        job.lake().read(), job.users(), job.arguments.output, job.arguments.zone
    )
