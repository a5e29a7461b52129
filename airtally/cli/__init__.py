"""Command-line entry point: run with ``python -m airtally COMMAND`` or through ``spark-submit``."""

import logging
from collections.abc import Sequence

from airtally.cli import analysis, batch, live
from airtally.cli.options import JobContext, parse_arguments
from airtally.session import get_or_create_session
from airtally.tables.scratch import removing_intermediates

log = logging.getLogger(__name__)

COMMANDS = live.COMMANDS | batch.COMMANDS | analysis.COMMANDS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command, exiting before Spark starts if arguments are invalid or missing."""
    args = parse_arguments(COMMANDS, argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    job = JobContext(
        get_or_create_session(f"airtally {args.command}", args.spark_ui), args
    )
    log.info("running %s", job.describe())
    with removing_intermediates(job.spark):
        COMMANDS[args.command].run(job)
