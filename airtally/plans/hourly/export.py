"""Export lake events enriched with user metadata, for consumers without access to the user table."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.users import enrich_events
from airtally.schemas import HOUR_COLUMNS
from airtally.sources.dataset import Dataset
from airtally.tables.parquet import PartitionedTable
from airtally.tables.scratch import new_scratch_dir


def export_enriched(events: DataFrame, users: DataFrame, path: str) -> DataFrame:
    """Write the enriched events partitioned by hour, overwriting any previous export, and read them back."""
    enriched = enrich_events(events, users)
    table = PartitionedTable(events.sparkSession, path, enriched.schema, HOUR_COLUMNS)
    table.replace(enriched)
    return table.read()


def enriched_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export known users' events, joined to their user rows and partitioned by hour, and return the export."""
    dataset = Dataset(spark, data_dir)
    return export_enriched(
        dataset.usage_events.read(),
        dataset.user_metadata.read(),
        new_scratch_dir(spark, "export"),
    )
