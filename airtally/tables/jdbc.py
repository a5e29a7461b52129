"""SQL database tables accessed over JDBC.

Spark's JDBC writer commits per task, so a failed job leaves partial results and a retried task writes
duplicates. Here, executors load a staging table in parallel, and a single transaction publishes it.
"""

from collections.abc import Callable, Collection, Hashable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from airtally.functions.clock import HOUR, time_bucket, time_bucket_start
from airtally.functions.hours import Hour, report_partition_hour, in_hours
from airtally.tables.parquet import empty_dataframe
from airtally.tables.roles import SourceCounts

# For a report row derived from an event in the wrong hour partition, the hour whose run wrote the row.
_PERIOD_COLUMN = "filed_under"


@dataclass(frozen=True)
class JdbcConfig:
    """Connection settings for a standard SQL database, such as PostgreSQL.

    The URL and password are excluded from ``repr``, since either may contain a secret. For databases that
    cannot compare text columns, such as Derby, ``text_type`` is the SQL type to cast them to.
    """

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 4
    text_type: str | None = None

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table. Every action and every micro-batch queries the database again.

        With ``partition_column``, each connection fetches one range of that text column. The ranges cover all
        values and are balanced for UUIDs.
        """
        predicates = None
        if partition_column is not None and self.connections > 1:
            column = self._comparable_text(partition_column)
            bounds = [
                f"'{0x10000 * i // self.connections:04x}'"
                for i in range(1, self.connections)
            ]
            predicates = [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                *(
                    f"{column} >= {low} AND {column} < {high}"
                    for low, high in pairwise(bounds)
                ),
                f"{column} >= {bounds[-1]}",
            ]
        properties = self._login() | {
            "fetchsize": "10000",
            "pushDownPredicate": str(self.text_type is None),
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Write directly with Spark's JDBC writer, which creates the table if it does not exist."""
        df.write.jdbc(self.url, table, mode, self._login() | {"batchsize": "10000"})

    def transact(self, *statements: str) -> None:
        """Run the statements as one serializable transaction."""
        java = self.spark._jvm.java
        with closing(
            java.sql.DriverManager.getConnection(self.url, self.user, self.password)
        ) as connection:
            connection.setTransactionIsolation(
                java.sql.Connection.TRANSACTION_SERIALIZABLE
            )
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table, yield a subquery that selects its rows, and drop the table on exit.

        Row numbers are deterministic across task retries, so ``DISTINCT`` removes duplicates caused by retries
        while preserving identical rows in the input.
        """
        staging_table = f"airtally_stage_{uuid4().hex}"
        numbered_df = (
            df.repartition(self.connections, *df.columns)
            .sortWithinPartitions(*df.columns)
            .withColumn("row_no", F.monotonically_increasing_id())
        )
        columns = ", ".join(
            (
                f'{self._comparable_text(name)} AS "{name}"'
                if dtype == "string"
                else f'"{name}"'
            )
            for name, dtype in numbered_df.dtypes
        )
        self.write(
            empty_dataframe(self.spark, numbered_df.schema),
            staging_table,
            "errorifexists",
        )
        try:
            self.write(numbered_df, staging_table, "append")
            yield f"(SELECT DISTINCT {columns} FROM {staging_table}) staged"
        finally:
            self.transact(f"DROP TABLE {staging_table}")

    def _comparable_text(self, column: str) -> str:
        return (
            f'CAST("{column}" AS {self.text_type})' if self.text_type else f'"{column}"'
        )

    def _login(self) -> dict[str, str]:
        properties = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {name: value for name, value in properties.items() if value is not None}


@dataclass(frozen=True)
class JdbcTable:
    """A database table that implements ``UserTable``, ``HourlyTable`` and ``WindowTable``.

    For the latter two, a metadata table ``<name>_periods`` tracks the stored hours or windows. It is updated
    in the same transaction as the data, and is initialized with the periods already in the table.
    If a run for one hour produces rows for another hour, a ``filed_under`` column is added to distinguish them.
    """

    database: JdbcConfig
    name: str
    schema: StructType
    time_column: str = "timestamp"

    def read(self) -> DataFrame:
        partition_column = "id" if "id" in self.schema.names else None
        df = self.database.read(self.name, partition_column)
        return df.select(
            *(
                F.col(f.name).cast(f.dataType).alias(f.name, metadata={})
                for f in self.schema
            )
        )

    def revision(self) -> Hashable:
        """Return a version token that changes when the row count crosses a power of two.

        Reads always return current data, so queries only need replanning when the table doubles or halves in size.
        """
        (count,) = self.database.read(
            f'(SELECT COUNT(*) AS "size" FROM {self.name}) counted'
        ).first()
        return int(count).bit_length()

    def create(self) -> None:
        self.database.write(
            empty_dataframe(self.database.spark, self.schema), self.name, "ignore"
        )

    def append(self, df: DataFrame) -> None:
        with self.database.staged(df.select(*self.schema.names)) as staged_query:
            self.database.transact(self._insert(staged_query))

    def replace(self, df: DataFrame) -> None:
        self.create()
        with self.database.staged(df.select(*self.schema.names)) as staged_query:
            self.database.transact(
                f"DELETE FROM {self.name}", self._insert(staged_query)
            )

    def erase(self, filter_rows: Callable[[DataFrame], DataFrame]) -> None:
        self.replace(filter_rows(self.read()))

    def bases(self, hours: Collection[Hour]) -> dict[Hour, SourceCounts]:
        self._create_with_periods()
        counts_df = (
            self.database.read(self._periods)
            .select(time_bucket("period", HOUR), *SourceCounts._fields)
            .dropna()
        )
        counts_by_hour = {
            Hour(hour_number): SourceCounts(*counts)
            for hour_number, *counts in counts_df.collect()
        }
        return {hour: counts_by_hour[hour] for hour in hours if hour in counts_by_hour}

    def replace_hours(
        self, df: DataFrame, source_counts: Mapping[Hour, SourceCounts]
    ) -> None:
        if not source_counts:
            return
        self._create_with_periods()
        report_df = df.select(
            *self.schema.names,
            F.nullif(report_partition_hour(source_counts), F.col("timestamp")).alias(
                _PERIOD_COLUMN
            ),
        )
        with self.database.staged(report_df) as staged_query, self.database.staged(
            self._basis_rows(source_counts)
        ) as periods_query:
            extra_columns = (
                [_PERIOD_COLUMN] if self._has_filing_column(staged_query) else []
            )
            period_expr = (
                f'COALESCE("{_PERIOD_COLUMN}", "timestamp")'
                if extra_columns
                else '"timestamp"'
            )
            self.database.transact(
                f'DELETE FROM {self.name} WHERE {period_expr} IN (SELECT "period" FROM {periods_query})',
                f'DELETE FROM {self._periods} WHERE "period" IN (SELECT "period" FROM {periods_query})',
                self._insert(staged_query, *extra_columns),
                f'INSERT INTO {self._periods} SELECT "period", "events", "misfiled" FROM {periods_query}',
            )

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        self._create_with_periods()
        return df.writeStream.foreachBatch(self._append_windows).option(
            "checkpointLocation", checkpoint
        )

    def replace_windows(self, df: DataFrame, hours: Collection[Hour]) -> None:
        self._create_with_periods()
        stale_periods_df = (
            self.database.read(self._periods)
            .select("period")
            .filter(in_hours("period", hours))
        )
        with self._staged_windows(df) as staged_query, self.database.staged(
            stale_periods_df
        ) as periods_query:
            self.database.transact(
                f'DELETE FROM {self.name} WHERE "{self.time_column}" IN (SELECT "period" FROM {periods_query})',
                f'DELETE FROM {self._periods} WHERE "period" IN (SELECT "period" FROM {periods_query})',
                *self._insert_new_windows(staged_query),
            )

    def _append_windows(self, batch_df: DataFrame, _batch_id: int) -> None:
        with self._staged_windows(batch_df) as staged_query:
            self.database.transact(*self._insert_new_windows(staged_query))

    def _staged_windows(self, df: DataFrame) -> AbstractContextManager[str]:
        return self.database.staged(
            df.select(*self.schema.names, F.col(self.time_column).alias("period"))
        )

    def _basis_rows(self, source_counts: Mapping[Hour, SourceCounts]) -> DataFrame:
        values = ", ".join(
            f"({hour.number}, {counts.events}L, {counts.misfiled}L)"
            for hour, counts in source_counts.items()
        )
        counts_df = self.database.spark.sql(f"VALUES {values}").toDF(
            "number", *SourceCounts._fields
        )
        return counts_df.select(
            time_bucket_start(F.col("number"), HOUR).alias("period"),
            *SourceCounts._fields,
        )

    def _has_filing_column(self, staged_query: str) -> bool:
        """Add the ``filed_under`` column if any staged row needs it, and return whether the table has it."""
        if _PERIOD_COLUMN in self.database.read(self.name).columns:
            return True
        if self.database.read(
            f'(SELECT "row_no" FROM {staged_query} WHERE "{_PERIOD_COLUMN}" IS NOT NULL) strays'
        ).isEmpty():
            return False
        self.database.transact(
            f'ALTER TABLE {self.name} ADD COLUMN "{_PERIOD_COLUMN}" TIMESTAMP'
        )
        return True

    @property
    def _periods(self) -> str:
        return f"{self.name}_periods"

    def _create_with_periods(self) -> None:
        self.create()
        periods_df = (
            self.read()
            .select(F.col(self.time_column).alias("period"))
            .dropna()
            .distinct()
        )
        null_counts = dict.fromkeys(SourceCounts._fields, F.lit(None).cast("long"))
        self.database.write(
            periods_df.withColumns(null_counts), self._periods, "ignore"
        )

    def _insert(self, staged_query: str, *extra_columns: str) -> str:
        columns = ", ".join(
            f'"{name}"' for name in [*self.schema.names, *extra_columns]
        )
        return (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staged_query}"
        )

    def _insert_new_windows(self, staged_query: str) -> list[str]:
        is_new = f'NOT EXISTS (SELECT 1 FROM {self._periods} known WHERE known."period" = staged."period")'
        return [
            f"{self._insert(staged_query)} WHERE {is_new}",
            f'INSERT INTO {self._periods} ("period") SELECT DISTINCT "period" FROM {staged_query} WHERE {is_new}',
        ]
