"""Parquet inputs and the dataset directory layout that reports read from."""

from collections.abc import Hashable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.tables import files


@dataclass(frozen=True)
class ParquetInput:
    """A Parquet file or directory with an explicit schema. Usable as a ``StreamSource`` or a ``Dimension``."""

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the existing files as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_stream(self) -> DataFrame:
        """Read the existing files, and any added later, as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not files.is_file(self.spark, self.path):
            return reader.parquet(self.path)
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = self.path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")

    def size(self) -> int:
        """Return the total file size in bytes."""
        return files.size(self.spark, self.path)

    def revision(self) -> Hashable:
        return self.size()


class Dataset:
    """A directory of the network's tables, each stored as ``<name>.parquet``. Only tables in use need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        def make_input(name: str, schema: StructType) -> ParquetInput:
            return ParquetInput(
                spark, f"{str(data_dir).rstrip('/')}/{name}.parquet", schema
            )

        self.usage_events = make_input("usage_events", schemas.LAKE_EVENT)
        self.device_messages = make_input("device_messages", schemas.MESSAGE)
        self.drift_messages = make_input("drift_messages", schemas.MESSAGE)
        self.user_metadata = make_input("user_metadata", schemas.USER)
        self.user_loads = make_input("user_loads", schemas.USER_LOAD)
        self.antenna_readings = make_input("antenna_readings", schemas.ANTENNA_READING)
        self.antenna_metadata = make_input("antenna_metadata", schemas.ANTENNA)
