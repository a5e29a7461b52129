"""Replay of recorded messages in arrival order, to observe how a streaming job behaves over time."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import timestamp_literal
from airtally.sources.dataset import ParquetInput
from airtally.tables import files
from airtally.tables.scratch import new_scratch_dir


class ReplaySource:
    """A ``StreamSource`` that replays recorded messages in batches, split at the given ``received_at`` cutoffs.

    A message received exactly at a cutoff belongs to the later batch.
    """

    def __init__(self, recording: ParquetInput, cutoffs: Sequence[datetime]) -> None:
        self.spark = recording.spark
        self._recording = recording
        self._cuts = cutoffs
        self._folder = new_scratch_dir(recording.spark, "replay")

    def read_stream(self) -> DataFrame:
        return replace(
            self._recording, path=f"{self._folder}/delivered-*"
        ).read_stream()

    def deliveries(self) -> Iterator[int]:
        """Publish each batch to the stream in turn and yield its number, starting from 1."""
        spark = self.spark
        staging_dir = f"{self._folder}/waiting"
        batch_number_col = sum(
            (
                (F.col("received_at") >= timestamp_literal(cutoff)).cast("int")
                for cutoff in self._cuts
            ),
            F.lit(1),
        )
        self._recording.read().withColumn(
            "delivery", batch_number_col
        ).write.partitionBy("delivery").parquet(staging_dir)
        for batch_number in range(1, len(self._cuts) + 2):
            if files.exists(spark, f"{staging_dir}/delivery={batch_number}"):
                files.rename(
                    spark,
                    f"{staging_dir}/delivery={batch_number}",
                    f"{self._folder}/delivered-{batch_number}",
                )
            yield batch_number
