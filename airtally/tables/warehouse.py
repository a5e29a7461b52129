"""Access to tables by name, backed by either a directory or a database."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType, TimestampType

from airtally import schemas
from airtally.tables.jdbc import JdbcConfig, JdbcTable
from airtally.tables.parquet import VersionedTable
from airtally.tables.periods import ParquetHourlyTable, ParquetWindowTable
from airtally.tables.roles import HourlyTable, UserTable, WindowTable

# Default table names.
USER_TABLE = "user_metadata"
LIVE_TABLE = "bytes"
HOURLY_TABLE = "bytes_hourly"
OVER_QUOTA_TABLE = "user_quota_limit"


def _get_window_start_column(schema: StructType) -> str:
    return next(
        column.name for column in schema if isinstance(column.dataType, TimestampType)
    )


@dataclass(frozen=True)
class FolderWarehouse:
    """A warehouse that stores each table as a Parquet directory under ``root``."""

    spark: SparkSession
    root: str

    def users(self, name: str = USER_TABLE) -> UserTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", schemas.USER)

    def hourly(self, name: str, schema: StructType) -> HourlyTable:
        return ParquetHourlyTable(self.spark, f"{self.root}/{name}", schema)

    def windows(self, name: str, schema: StructType) -> WindowTable:
        return ParquetWindowTable(
            self.spark, f"{self.root}/{name}", schema, _get_window_start_column(schema)
        )


@dataclass(frozen=True)
class SqlWarehouse:
    """A warehouse that stores its tables in a JDBC database."""

    database: JdbcConfig

    def users(self, name: str = USER_TABLE) -> UserTable:
        return JdbcTable(self.database, name, schemas.USER)

    def hourly(self, name: str, schema: StructType) -> HourlyTable:
        return JdbcTable(self.database, name, schema)

    def windows(self, name: str, schema: StructType) -> WindowTable:
        return JdbcTable(self.database, name, schema, _get_window_start_column(schema))


Warehouse = FolderWarehouse | SqlWarehouse
