"""Tests that table writes are idempotent and that failed writes leave the data unchanged."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.functions.hours import Hour
from airtally.session import session_settings
from airtally.tables.growing import AppendableTable
from airtally.tables.jdbc import JdbcConfig, JdbcTable
from airtally.tables.parquet import (
    UpsertTable,
    PartitionedTable,
    VersionStore,
    write_concurrently,
)
from airtally.tables.roles import SourceCounts
from airtally.tables.scratch import materialize, removing_intermediates
from tests.compare import sort_rows, collect_rows
from tests.samples import at, event, make_df, user

TEN, ELEVEN, NOON = (Hour.of(2024, 3, 5, hour) for hour in (10, 11, 12))


def metric_row(time, key, value):
    return (at(time), key, value, "email_total_bytes")


def inject_failure(df):
    return df.withColumn(
        "id", F.raise_error(F.lit("the job was interrupted")).cast("string")
    )


def bases(*hours, events=1):
    return dict.fromkeys(hours, SourceCounts(events))


def test_replace_hours_is_idempotent_and_preserves_duplicates_and_nulls(
    spark, warehouse
):
    table = warehouse.hourly("totals", schemas.METRIC)
    rows = [
        metric_row("10:00", None, None),
        metric_row("10:00", "a", 1),
        metric_row("10:00", "a", 1),
        metric_row("11:00", "b", 3),
    ]
    table.replace_hours(make_df(spark, schemas.METRIC, *rows[:3]), bases(TEN))
    table.replace_hours(make_df(spark, schemas.METRIC, *rows), bases(TEN, ELEVEN, NOON))
    assert collect_rows(table.read()) == rows
    assert table.bases([NOON, Hour.of(2024, 3, 6, 10), Hour(0)]) == bases(NOON)


def test_replace_hours_preserves_other_hours_and_can_clear_an_hour(spark, warehouse):
    table = warehouse.hourly("totals", schemas.METRIC)
    rows = [
        metric_row("10:00", "a", 1),
        metric_row("11:00", "a", 2),
        metric_row("12:00", "a", 3),
    ]
    table.replace_hours(make_df(spark, schemas.METRIC, *rows), bases(TEN, ELEVEN, NOON))
    table.replace_hours(
        make_df(spark, schemas.METRIC, metric_row("11:00", "b", 9)),
        bases(ELEVEN, NOON, events=2**40),
    )
    assert collect_rows(table.read()) == [rows[0], metric_row("11:00", "b", 9)]
    assert table.bases([TEN, ELEVEN, NOON]) == bases(TEN) | bases(
        ELEVEN, NOON, events=2**40
    )


def test_out_of_range_row_is_replaced_with_the_hour_it_was_written_for(
    spark, warehouse
):
    table = warehouse.hourly("totals", schemas.METRIC)
    out_of_range_row = metric_row("11:00", "a", 1)
    in_range_row = metric_row("11:00", "a", 50)
    for _ in range(2):
        table.replace_hours(
            make_df(spark, schemas.METRIC, out_of_range_row), bases(TEN)
        )
    assert table.bases([ELEVEN]) == {}
    table.replace_hours(make_df(spark, schemas.METRIC, in_range_row), bases(ELEVEN))
    assert collect_rows(table.read()) == [out_of_range_row, in_range_row]


def test_failed_write_leaves_rows_unchanged_and_hours_pending(spark, warehouse):
    table = warehouse.hourly("totals", schemas.METRIC)
    df = make_df(spark, schemas.METRIC, metric_row("10:00", "a", 1))
    table.replace_hours(df, bases(TEN))
    with pytest.raises(Exception, match="interrupted"):
        table.replace_hours(inject_failure(df), bases(TEN, ELEVEN, events=2))
    assert collect_rows(table.read()) == collect_rows(df)
    assert SourceCounts(2) not in table.bases([TEN, ELEVEN]).values()


def test_user_table_replace_is_atomic(spark, warehouse):
    table = warehouse.users()
    table.create()
    assert table.read().schema == schemas.USER
    table.append(make_df(spark, schemas.USER, user("u1"), user(None, None, None)))
    table.create()
    with pytest.raises(Exception, match="interrupted"):
        table.replace(inject_failure(table.read()))
    assert collect_rows(table.read(), "id", "quota") == [(None, None), ("u1", 100)]
    table.replace(table.read().withColumn("quota", F.lit(5).cast("long")))
    assert collect_rows(table.read(), "id", "quota") == [(None, 5), ("u1", 5)]


def test_reading_missing_user_table_raises(warehouse):
    with pytest.raises(Exception, match="(?i)misspelt"):
        warehouse.users("misspelt").read()


def test_jdbc_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_write = JdbcConfig.write

    def write_twice(self, df, table, mode):
        for _ in range(2 if mode == "append" else 1):
            original_write(self, df, table, mode)

    monkeypatch.setattr(JdbcConfig, "write", write_twice)
    table = JdbcTable(database, "users", schemas.USER)
    rows = [user(f"u{n // 2}") for n in range(20)]
    table.replace(make_df(spark, schemas.USER, *rows))
    assert collect_rows(table.read()) == rows
    assert collect_rows(
        database.read("sys.systables").filter("tabletype = 'T'"), "tablename"
    ) == [("USERS",)]


def test_jdbc_replace_hours_does_not_duplicate_existing_rows(spark, database):
    df = make_df(spark, schemas.METRIC, metric_row("10:00", "a", 1))
    database.write(df, "totals", "append")
    table = JdbcTable(database, "totals", schemas.METRIC)
    table.replace_hours(df, bases(TEN))
    assert collect_rows(database.read("totals")) == collect_rows(df)


@pytest.mark.parametrize("connections", [1, 2, 7])
def test_partitioned_jdbc_read_returns_every_id_once(spark, database, connections):
    rows = [
        user(user_id)
        for user_id in (
            None,
            "",
            " ",
            "0",
            "7fff",
            "8000",
            "8000-1",
            "C0",
            "ffff",
            "zz",
            "é",
        )
    ]
    database.write(make_df(spark, schemas.USER, *rows), "users", "append")
    result_df = JdbcTable(
        replace(database, connections=connections), "users", schemas.USER
    ).read()
    assert result_df.rdd.getNumPartitions() == connections
    assert collect_rows(result_df) == sort_rows(rows)


def test_partitioned_table_replace_removes_old_rows_and_preserves_unrelated_files(
    spark, storage
):
    table = PartitionedTable(spark, storage, schemas.LAKE_EVENT, schemas.HOUR_COLUMNS)
    table.replace(
        make_df(spark, schemas.LAKE_EVENT, event("10:00"), event("11:00"), event(None))
    )
    Path(storage, "_notes.txt").write_text("not the table's")
    table.replace(make_df(spark, schemas.LAKE_EVENT, event("11:30")))
    assert collect_rows(table.read()) == [event("11:30")]
    assert Path(storage, "_notes.txt").exists()


def test_upsert_table_applies_upserts_and_replayed_batches(spark, storage):
    table = UpsertTable(
        spark,
        storage,
        StructType.fromDDL("key string, value long"),
        ["key"],
        fold_every=3,
    )
    batches = [
        {"a": 1, "b": 1},
        {"a": 2, "c": 1},
        {"b": None},
        {"c": None, "d": 1},
        {},
        {"b": 7},
        {"a": 3},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        for _attempt in range(2 if batch_id in (2, 3) else 1):
            table.upsert(
                spark.createDataFrame(list(batch.items()), "key string, value long"),
                batch_id,
            )
        expected |= batch
        assert collect_rows(table.read()) == sorted(expected.items())


def test_upsert_table_accepts_replay_but_rejects_older_batch_id(spark, storage):
    table = UpsertTable(spark, storage, schemas.USER, ["id"])
    for batch_id in (0, 1, 1):
        table.upsert(make_df(spark, schemas.USER, user(f"u{batch_id}")), batch_id)
    with pytest.raises(ValueError, match="ahead of its stream"):
        table.upsert(make_df(spark, schemas.USER, user("other")), 0)
    assert table.read().count() == 2


def test_upsert_table_finds_latest_batch_without_listing_all_versions(
    spark, storage, monkeypatch
):
    table = UpsertTable(spark, storage, schemas.USER, ["id"])
    for batch_id in range(3):
        table.upsert(make_df(spark, schemas.USER, user(f"u{batch_id}")), batch_id)
    with monkeypatch.context() as patched:
        patched.delattr(VersionStore, "complete")
        assert table.read().count() == 3
        # Simulate a job that wrote its batch but stopped before updating the latest-batch pointer.
        VersionStore(spark, storage).write(make_df(spark, schemas.USER, user("u3")), 3)
        assert table.read().count() == 4
    table.upsert(make_df(spark, schemas.USER, user("u3")), 3)
    with pytest.raises(Exception, match="interrupted"):
        table.upsert(inject_failure(make_df(spark, schemas.USER, user("u3"))), 3)
    assert {"u0", "u1", "u2"} <= {row.id for row in table.read().collect()}


def test_append_once_is_idempotent_per_writer_and_batch_id(spark, storage):
    table = AppendableTable(spark, storage, schemas.LAKE_EVENT, schemas.HOUR_COLUMNS)
    for writer_id, batch_id in (("one", 0), ("one", 1), ("other", 1), ("one", 1)):
        table.append_once(
            make_df(spark, schemas.LAKE_EVENT, event("10:00")), writer_id, batch_id
        )
    assert table.read().count() == 3
    Path(storage, "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="hide new files"):
        table.append_once(make_df(spark, schemas.LAKE_EVENT), "one", 2)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]


def test_materialize_partitioning_is_stable_with_nondeterministic_columns(spark):
    def get_ids_per_file(seed: int) -> set[frozenset[int]]:
        df = spark.range(600, numPartitions=6).select(
            F.rand(seed).alias("unstable"), "id"
        )
        materialized_df = materialize(df, "attempt", sized_like=spark.range(10**7))
        return {
            frozenset(ids)
            for _, ids in materialized_df.groupBy("_metadata.file_name")
            .agg(F.collect_list("id"))
            .collect()
        }

    first_attempt = get_ids_per_file(1)
    assert len(first_attempt) == 3 and first_attempt == get_ids_per_file(2)


def test_cleanup_removes_only_intermediates_from_current_run(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with removing_intermediates(spark):
        assert materialize(existing_df, "own").count() == 3
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("airtally/own-*"))
    assert existing_df.count() == 3


def test_write_concurrently_raises_after_other_writes_finish(spark, storage):
    df = make_df(spark, schemas.USER, user("u1"))
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="interrupted"):
        write_concurrently(
            spark, inject_failure(df).collect, lambda: df.write.parquet(storage)
        )
    assert collect_rows(spark.read.parquet(storage)) == [user("u1")]
    assert spark.conf.getAll == original_conf


def test_session_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
