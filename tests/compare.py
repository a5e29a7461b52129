"""Helpers for comparing results regardless of row order, with timestamps normalized to naive UTC."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from airtally.statements import get_statement


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows deterministically, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        list(
            zip(
                *(column.to_pylist() for column in _normalize_types(table).columns),
                strict=True,
            )
        )
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _arrow_to_rows((df.select(*columns) if columns else df).toArrow())


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, name: str, data_dir: Path | str) -> int:
    """Assert that the schema and rows match the output of the named SQL statement, and return the row count."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(get_statement(name)).to_arrow_table()
    assert _normalize_types(actual).schema == _normalize_types(expected).schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _arrow_to_rows(actual), _arrow_to_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    return actual.num_rows


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    context, counts = spark.sparkContext, []

    def get_metric_by_stage() -> dict[int, int]:
        context._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = context._gateway.new_array(context._jvm.double, 0)
        stages = (
            context._jsc.sc()
            .statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .toVector()
        )
        return {
            stage.stageId(): getattr(stage, metric)()
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_metric_by_stage(), default=-1)
    yield counts
    counts.extend(
        count
        for stage_id, count in get_metric_by_stage().items()
        if stage_id > last_stage_id
    )


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track how many rows each stage in the block reads from files or caches. The list is populated on exit."""
    return _track_stage_metric(spark, "inputRecords")


def track_rows_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track how many rows each stage in the block writes to a shuffle. The list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteRecords")
