"""CLI commands for the streaming layer. Each is a thin wrapper that passes its arguments to a job."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from airtally import schemas
from airtally.cli import options
from airtally.cli.options import CommandRegistry, JobContext, option
from airtally.operators.parse import parse_events
from airtally.operators.totals import ALL_METRICS, ANTENNA_BYTES
from airtally.sources.dataset import ParquetInput
from airtally.streaming import antennas, console, intake, runner, usage, users

COMMANDS = CommandRegistry()

_STREAM_OPTIONS = (options.source, options.storage, options.pace)
_HOUR_RANGE_OPTION = options.hour_range_option(required=True)
_WINDOW_OPTIONS = (options.tables, options.metric_table)


def _run_usage_stream(job: JobContext, metrics: Collection[str]) -> None:
    metric_table = job.warehouse().windows(job.arguments.metric_table, schemas.METRIC)
    usage.run_usage_stream(
        job.source(),
        job.user_table(),
        metric_table,
        job.arguments.storage,
        job.pace(),
        metrics,
    )


def _run_window_stream(job: JobContext, windowed_df: DataFrame) -> None:
    antennas.run_window_sink(
        windowed_df,
        job.warehouse(),
        job.arguments.metric_table,
        job.arguments.storage,
        job.pace(),
    )


@COMMANDS.add("stream", *_STREAM_OPTIONS, options.user_table, options.metric_table)
def _stream(job: JobContext) -> None:
    """Archive messages and write five-minute byte totals per antenna, user and app."""
    _run_usage_stream(job, ALL_METRICS)


@COMMANDS.add(
    "stream-antennas", *_STREAM_OPTIONS, options.user_table, options.metric_table
)
def _stream_antennas(job: JobContext) -> None:
    """Archive messages and write five-minute byte totals per antenna only."""
    _run_usage_stream(job, [ANTENNA_BYTES])


@COMMANDS.add(
    "repair-live",
    options.storage,
    _HOUR_RANGE_OPTION,
    options.user_table,
    options.metric_table,
)
def _repair_live(job: JobContext) -> None:
    """Rebuild the five-minute totals for a range of hours from the lake, e.g. after an outage."""
    metric_table = job.warehouse().windows(job.arguments.metric_table, schemas.METRIC)
    usage.repair_live_totals(job.hours(), job.lake(), job.users(), metric_table)


@COMMANDS.add("archive", *_STREAM_OPTIONS)
def _archive(job: JobContext) -> None:
    """Stream messages into the lake without aggregating them."""
    usage.run_archive(job.source(), job.arguments.storage, job.pace())


@COMMANDS.add(
    "preview",
    *_STREAM_OPTIONS,
    options.user_table,
    option(
        "--raw",
        action="store_true",
        help="print each batch as it is, instead of the newest window's top",
    ),
)
def _preview(job: JobContext) -> None:
    """Print the latest five-minute totals to the console."""
    run_fn = console.run_console if job.arguments.raw else console.run_preview
    run_fn(job.source(), job.user_table(), job.arguments.storage, job.pace())


@COMMANDS.add("quarantine", *_STREAM_OPTIONS)
def _quarantine(job: JobContext) -> None:
    """Forward valid events and quarantine invalid messages with a rejection reason."""
    intake.run_quarantine(job.source(), job.arguments.storage, job.pace())


@COMMANDS.add("replay-quarantine", options.storage)
def _replay_quarantine(job: JobContext) -> None:
    """Replay quarantined messages whose known formatting errors can be repaired."""
    intake.replay_quarantine(job.spark, job.arguments.storage)


@COMMANDS.add("dedup", *_STREAM_OPTIONS)
def _dedup(job: JobContext) -> None:
    """Stream deduplicated events into a lake."""
    intake.run_dedup(job.source(), job.arguments.storage, job.pace())


@COMMANDS.add("enrich", *_STREAM_OPTIONS, options.user_table)
def _enrich(job: JobContext) -> None:
    """Write each message enriched with its user's current name, email and quota."""
    writer = users.enrichment_writer(
        job.source(), job.user_table(), job.arguments.storage
    )
    runner.run(job.spark, job.pace(), writer)


@COMMANDS.add("quota-alerts", *_STREAM_OPTIONS, options.user_table)
def _quota_alerts(job: JobContext) -> None:
    """Maintain a live table of users who have exceeded their hourly quota."""
    users.run_quota_alerts(
        job.source(), job.user_table(), job.arguments.storage, job.pace()
    )


@COMMANDS.add("user-state", *_STREAM_OPTIONS)
def _user_state(job: JobContext) -> None:
    """Maintain a live table of each user's latest antenna, latest app and cumulative usage."""
    users.run_user_state(job.source(), job.arguments.storage, job.pace())


@COMMANDS.add("antenna-load", *_STREAM_OPTIONS, *_WINDOW_OPTIONS)
def _antenna_load(job: JobContext) -> None:
    """Write each antenna's throughput over a 15-minute window that slides every five minutes."""
    _run_window_stream(
        job, antennas.sliding_antenna_load(parse_events(job.source().read_stream()))
    )


@COMMANDS.add("bytes-per-device", *_STREAM_OPTIONS, *_WINDOW_OPTIONS, options.readings)
def _bytes_per_device(job: JobContext) -> None:
    """Write bytes per connected device for each antenna and 15-minute window."""
    events_df = parse_events(job.source().read_stream())
    _run_window_stream(
        job, antennas.bytes_per_device(events_df, job.readings().read_stream())
    )


@COMMANDS.add(
    "devices-by-location",
    options.readings,
    option(
        "--antennas",
        required=True,
        help="Parquet file or folder of the antennas' locations",
    ),
    options.storage,
    options.pace,
    *_WINDOW_OPTIONS,
)
def _devices_by_location(job: JobContext) -> None:
    """Write five-minute device count statistics per location."""
    args, warehouse = job.arguments, job.warehouse()
    locations = ParquetInput(job.spark, args.antennas, schemas.ANTENNA)
    antennas.run_devices_by_location(
        job.readings(),
        locations,
        warehouse,
        args.metric_table,
        args.storage,
        job.pace(),
    )
