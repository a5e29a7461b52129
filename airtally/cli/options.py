"""Shared CLI options, and the job context that resolves them to sources and tables."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally import schemas
from airtally.functions.hours import Hour, hour_range
from airtally.plans.hourly.reports import ReportTables
from airtally.sources.dataset import ParquetInput
from airtally.sources.lake import EventLake
from airtally.sources.topic import KafkaTopic, StreamSource
from airtally.streaming.runner import StreamOptions
from airtally.tables.jdbc import JdbcConfig
from airtally.tables.roles import UserTable
from airtally.tables.scratch import materialize
from airtally.tables.warehouse import FolderWarehouse, SqlWarehouse, Warehouse

# Read from the environment because CLI arguments are visible in process lists and in Spark's event log.
PASSWORD_ENV_VAR = "AIRTALLY_DB_PASSWORD"

OptionGroup = Callable[[ArgumentParser], object]


@dataclass(frozen=True, repr=False)
class JobContext:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    arguments: Namespace

    def describe(self) -> dict[str, str]:
        """Return the arguments for logging, redacting the JDBC URL because it may contain a password."""
        args = {
            name: str(value)
            for name, value in vars(self.arguments).items()
            if value is not None
        }
        return args | {"tables": "a database"} if self._uses_database else args

    def source(self) -> StreamSource:
        """Return the device message source: a Kafka topic or a Parquet directory."""
        args = self.arguments
        if args.messages:
            return ParquetInput(
                self.spark, args.messages, schemas.MESSAGE, args.batch_limit
            )
        return KafkaTopic(
            self.spark,
            args.kafka_servers,
            args.topic,
            args.starting_offsets,
            args.batch_limit,
        )

    def pace(self) -> StreamOptions:
        """Return the trigger and partitioning options for a streaming job."""
        trigger_interval = (
            None if self.arguments.once else timedelta(seconds=self.arguments.interval)
        )
        return StreamOptions(
            trigger_interval,
            self.arguments.state_partitions,
            self.arguments.files_per_hour,
        )

    def lake(self) -> EventLake:
        """Return the event lake under the storage directory."""
        return EventLake(self.spark, self.arguments.storage)

    def events(self) -> DataFrame:
        """Read events from the lake, limited to the ``--hours`` range if one was given."""
        return self.lake().read(self.hours())

    def hours(self) -> list[Hour] | None:
        """Return the hours in the ``--hours`` range, or None if it was not given."""
        return self.arguments.hours and hour_range(*self.arguments.hours)

    def readings(self) -> ParquetInput:
        """Return the source of antenna status readings."""
        return ParquetInput(
            self.spark, self.arguments.readings, schemas.ANTENNA_READING
        )

    def loads(self) -> DataFrame:
        """Read the user records staged for loading."""
        return ParquetInput(self.spark, self.arguments.loads, schemas.USER_LOAD).read()

    def warehouse(self) -> Warehouse:
        """Return the warehouse, backed by either a JDBC database or a Parquet directory."""
        args = self.arguments
        if not self._uses_database:
            return FolderWarehouse(self.spark, args.tables)
        jdbc_config = JdbcConfig(
            self.spark,
            url=args.tables,
            user=args.db_user,
            password=os.environ.get(PASSWORD_ENV_VAR),
            jdbc_class=args.jdbc_class,
            connections=args.db_connections,
            text_type=args.db_text_type,
        )
        return SqlWarehouse(jdbc_config)

    def user_table(self) -> UserTable:
        """Return the user table."""
        return self.warehouse().users(self.arguments.user_table)

    def users(self) -> DataFrame:
        """Read the users for a batch run. Database reads are materialized so all reports see the same snapshot."""
        users_df = self.user_table().read()
        return materialize(users_df, "users") if self._uses_database else users_df

    def report_tables(self) -> ReportTables:
        """Return the hourly metric table and the over-quota table."""
        return ReportTables.named(
            self.warehouse(), self.arguments.hourly_table, self.arguments.quota_table
        )

    @property
    def _uses_database(self) -> bool:
        return getattr(self.arguments, "tables", "").startswith("jdbc:")


CommandHandler = Callable[[JobContext], None]


@dataclass(frozen=True)
class Command:
    """A command's handler and options. The docstring of ``run`` is used as the help text."""

    run: CommandHandler
    options: Sequence[OptionGroup]


class CommandRegistry(dict[str, Command]):
    """Registry of commands, keyed by name."""

    def add(
        self, name: str, *option_groups: OptionGroup
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Return a decorator that registers a function as a command with the given name and options."""

        def register(handler: CommandHandler) -> CommandHandler:
            self[name] = Command(handler, option_groups)
            return handler

        return register


def parse_arguments(
    commands: Mapping[str, Command], argv: Sequence[str] | None
) -> Namespace:
    """Parse and validate the command line, with one subcommand per entry in ``commands``."""
    parser = ArgumentParser(
        prog="airtally", description="Live and hourly metering of mobile data usage."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for add_options in command.options:
            add_options(subparser)
        subparser.add_argument(
            "--spark-ui",
            action="store_true",
            help="serve Spark's web page while the job runs",
        )
    args = parser.parse_args(argv)
    if getattr(args, "topic", None) and not args.kafka_servers:
        parser.error("--topic needs --kafka-servers")
    if getattr(args, "hours", None) and args.hours != sorted(args.hours):
        parser.error("--hours needs the earlier hour first")
    return args


def option(*flags: str, **kwargs: object) -> OptionGroup:
    """Declare a single option, taking the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def hour(text: str) -> Hour:
    """Parse an ISO 8601 timestamp into its UTC hour, for use as an argparse ``type``."""
    try:
        return Hour.parse(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def day(text: str) -> datetime:
    """Parse an ISO 8601 date into midnight UTC, for use as an argparse ``type``."""
    return datetime.combine(date.fromisoformat(text), time(), UTC)


def storage(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--storage",
        required=True,
        help="folder of the lake, the checkpoints and side outputs",
    )


def hour_range_option(required: bool = False) -> OptionGroup:
    return option(
        "--hours",
        type=hour,
        nargs=2,
        metavar=("FIRST", "LAST"),
        required=required,
        help="only these hours",
    )


def lake_span(parser: ArgumentParser) -> None:
    storage(parser)
    hour_range_option()(parser)


def output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the results")


def loads(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--loads", required=True, help="Parquet file or folder of waiting user rows"
    )


def readings(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--readings",
        required=True,
        help="folder that receives antenna readings as Parquet files",
    )


def source(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topic", help="Kafka topic of device messages")
    source_group.add_argument(
        "--messages", help="folder that receives device messages as Parquet files"
    )
    parser.add_argument("--kafka-servers", help="bootstrap servers of the topic")
    parser.add_argument(
        "--starting-offsets",
        default="latest",
        help="where a first start begins in the topic",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most records (topic) or files (folder) in one batch",
    )


def pace(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=float,
        default=60,
        help="seconds between batches (default 60)",
    )
    parser.add_argument(
        "--once", action="store_true", help="take what is waiting, then end"
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of the state; fixed at the first start",
    )
    parser.add_argument(
        "--files-per-hour",
        type=int,
        help="most files that one batch adds to an hour of the lake",
    )


def tables(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        required=True,
        help="JDBC URL of a database, or a folder for Parquet tables",
    )
    parser.add_argument(
        "--db-user", help=f"database user; the password is read from {PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--jdbc-class",
        help="JDBC class of the database, if Spark cannot tell it from the URL",
    )
    parser.add_argument(
        "--db-connections", type=int, default=4, help="parallel connections (default 4)"
    )
    parser.add_argument(
        "--db-text-type", help="type to cast text to, if its columns cannot be compared"
    )


def user_table(parser: ArgumentParser) -> None:
    tables(parser)
    parser.add_argument(
        "--user-table",
        required=True,
        help="name of the user table, usually user_metadata",
    )


def metric_table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--metric-table", required=True, help="name of the table for closed windows"
    )


def report_tables(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--hourly-table",
        required=True,
        help="name of the metric table, usually bytes_hourly",
    )
    parser.add_argument(
        "--quota-table", required=True, help="name of the over-quota table"
    )
