"""Tests for event lake archiving, maintenance and user erasure."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from itertools import count
from os import utime
from pathlib import Path
from secrets import token_hex

import pytest

from airtally import schemas
from airtally.functions.hours import Hour
from airtally.plans.hourly.backfill import backfill
from airtally.plans.hourly.compaction import (
    compact,
    compact_and_report,
    move_to_cold_tier,
    run_maintenance,
)
from airtally.plans.hourly.reports import ReportTables
from airtally.plans.users.erasure import ErasureCounts, erase_users
from airtally.session import session_settings
from airtally.sources.lake import EventLake
from airtally.streaming.runner import StreamOptions
from airtally.streaming.usage import run_archive
from airtally.tables import files
from airtally.tables.growing import AppendableTable
from airtally.tables.parquet import VersionedTable
from airtally.tables.roles import SourceCounts
from airtally.tables.warehouse import FolderWarehouse
from tests.compare import sort_rows, collect_rows, track_rows_read, track_rows_shuffled
from tests.samples import at, event, make_df, payload, user

TEN = Hour.of(2024, 3, 5, 10)
ELEVEN = Hour.of(2024, 3, 5, 11)
ROWS = [event("10:00"), event("10:30", used=None), event(None, used=7)]


def data_files(directory):
    return sorted(Path(directory).glob("**/hour=*/*.parquet"))


def read_parquet_rows(spark, path):
    return collect_rows(spark.read.parquet(path))


@contextmanager
def interrupted_at(owner, name, call=1):
    """Simulate a job crash by patching ``owner.name`` to raise on call number ``call``, and expect that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise InterruptedError("made-up crash")
        return original(*args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="made-up crash"
    ):
        monkeypatch.setattr(owner, name, fail_on_nth_call)
        yield


@pytest.fixture
def cluttered(spark, storage):
    lake = EventLake(spark, f"{storage} with spaces")
    for extra_rows in ([], [], [event("11:00", used=None)]):
        lake.append(make_df(spark, schemas.LAKE_EVENT, *ROWS, *extra_rows))
    return lake


def test_archive_writes_each_message_once_to_unpadded_utc_partitions(
    spark, inbox, storage
):
    inbox.send(payload("02:10"), payload("02:10"), b"made-up junk")
    run_archive(inbox.source, storage, StreamOptions())
    files_before = data_files(storage)
    run_archive(inbox.source, storage, StreamOptions())
    assert data_files(storage) == files_before
    assert Path(storage, "data/year=2024/month=3/day=5/hour=2").is_dir()
    assert Path(storage, "checkpoint/commits/0").is_file()
    assert collect_rows(EventLake(spark, storage).read()) == [
        (None,) * 9,
        event("02:10"),
        event("02:10"),
    ]


def test_files_per_hour_limits_output_files_per_batch(spark, inbox, storage):
    for minute in range(4):
        inbox.send(payload(f"10:0{minute}"), payload(f"11:0{minute}"))
    run_archive(
        replace(inbox.source, files_per_batch=None),
        storage,
        StreamOptions(files_per_hour=1),
    )
    assert (len(data_files(storage)), EventLake(spark, storage).read().count()) == (
        2,
        8,
    )


def test_archive_recovers_from_crash_during_batch_commit(spark, inbox, storage):
    inbox.send(payload("10:00"), payload("11:00"))
    run_archive(inbox.source, storage, StreamOptions())
    inbox.send(payload("10:01"), payload("11:01"))
    with interrupted_at(files, "rename", call=2):
        run_archive(inbox.source, storage, StreamOptions())
    run_archive(inbox.source, storage, StreamOptions())
    assert read_parquet_rows(spark, f"{storage}/data") == list(
        map(event, ["10:00", "10:01", "11:00", "11:01"])
    )


def test_lake_supports_mixed_streaming_and_batch_appends(spark, inbox, cluttered):
    inbox.send(payload("11:00"))
    run_archive(
        inbox.source, cluttered.data.path.removesuffix("/data"), StreamOptions()
    )
    assert collect_rows(cluttered.read([ELEVEN])) == [
        event("11:00", used=None),
        event("11:00"),
    ]


def test_reading_one_hour_prunes_other_partitions_of_stream_written_lake(
    spark, inbox, storage
):
    inbox.send(*(payload(f"{hour}:00") for hour in range(10, 20)))
    run_archive(inbox.source, storage, StreamOptions())
    for path in data_files(storage):
        if path.parent.name != "hour=11":
            path.write_text("made-up damage")
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    lake = EventLake(spark, storage)
    assert collect_rows(lake.read([ELEVEN, Hour(0)])) == [event("11:00")]
    assert files_discovered.getCount() == count_before + 1
    assert collect_rows(lake.read([Hour(0)])) == []


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(
    spark, cluttered, tmp_path
):
    rows_before = collect_rows(cluttered.read())
    assert collect_rows(compact_and_report(cluttered)) == [
        (None, None, None, None, 3, 21, None, None, 3, 1),
        (2024, 3, 5, 10, 6, 3, at("10:00"), at("10:30"), 3, 1),
        (2024, 3, 5, 11, 1, None, at("11:00"), at("11:00"), 1, 1),
    ]
    assert read_parquet_rows(spark, cluttered.data.path) == rows_before
    compacted_files = data_files(tmp_path)
    compact(cluttered)
    assert len(compacted_files) == 3 and data_files(tmp_path) == compacted_files


def test_compaction_scans_events_only_to_merge_publish_and_report(spark, storage):
    lake = EventLake(spark, storage)
    events = [event("10:00", used=bytes_used) for bytes_used in range(100)]
    for _ in range(2):
        lake.append(make_df(spark, schemas.LAKE_EVENT, *events))
    with track_rows_read(spark) as read_counts:
        compact_and_report(lake).collect()
    assert [row_count for row_count in read_counts if row_count >= len(events)] == 3 * [
        2 * len(events)
    ]


def test_compaction_report_handles_empty_lake_and_irregular_partitions(spark, storage):
    lake = EventLake(spark, storage)
    assert collect_rows(compact_and_report(lake)) == []
    partitions = [(None,) * 4, (-1, 0, 99, 24), (2024, None, 5, 10), (2024, 3, 5, None)]
    for _ in range(2):
        lake.append(
            make_df(
                spark,
                schemas.LAKE_EVENT,
                *((None,) * 5 + partition for partition in 2 * partitions),
            )
        )
    zero_padded_path = f"{lake.data.path}/year=2024/month=03/day=05/hour=09"
    make_df(spark, schemas.EVENT, event("09:00", "")[:5]).coalesce(1).write.parquet(
        zero_padded_path
    )
    assert collect_rows(compact_and_report(lake)) == [
        *((*partition, 4, None, None, None, 2, 1) for partition in partitions),
        (2024, 3, 5, 9, 1, 1, at("09:00"), at("09:00"), 1, 1),
    ]


def test_count_uses_parquet_footers_and_fails_on_corrupt_file(spark, cluttered):
    table = cluttered.data
    table.rewrite([ELEVEN.folder], lambda df: df.limit(0), -1)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert [table.count([hour.folder]) for hour in (TEN, ELEVEN, Hour(0))] == [
            6,
            0,
            0,
        ]
    Path(table.path, TEN.folder, "part-0.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.count([TEN.folder])


def test_compacting_many_partitions_does_not_shuffle_events(spark, storage):
    lake = EventLake(spark, storage)
    times = [
        None,
        *(f"2024-03-0{day} {hour:02}:00" for day in (1, 2, 3) for hour in range(22)),
    ]
    events = [
        event(time, used=bytes_used) for time in times for bytes_used in range(10)
    ]
    events_df = make_df(spark, schemas.LAKE_EVENT, *events)
    events_df.write.option("maxRecordsPerFile", 5).partitionBy(
        *schemas.HOUR_COLUMNS
    ).parquet(lake.data.path)
    file_count_before = len(data_files(storage))
    with track_rows_shuffled(spark) as shuffle_counts:
        compact(lake)
    assert max(shuffle_counts) <= file_count_before < len(events)
    assert len(data_files(storage)) == len(times)
    assert collect_rows(lake.read()) == sort_rows(events)


def test_large_partition_is_compacted_into_multiple_files(spark, storage):
    lake = EventLake(spark, storage)
    events_df = make_df(
        spark,
        schemas.LAKE_EVENT,
        *(event("10:00", app=token_hex(2000)) for _ in range(200)),
    )
    events_df.write.option("maxRecordsPerFile", 5).partitionBy(
        *schemas.HOUR_COLUMNS
    ).parquet(lake.data.path)
    compact(lake, target_file_bytes=300_000)
    assert 1 < len(data_files(storage)) <= 5
    assert collect_rows(lake.read()) == collect_rows(events_df)


@pytest.mark.parametrize(
    "crash",
    [(files, "rename", 1), (AppendableTable, "replace", 1), (files, "rename", 2)],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, cluttered, tmp_path, crash
):
    rows_before = collect_rows(cluttered.read())
    with interrupted_at(*crash):
        compact(cluttered)
    assert read_parquet_rows(spark, cluttered.data.path) == rows_before
    if "replace" in crash:
        data_files(cluttered.data.path)[0].write_text(
            "made-up damage from a half-done overwrite"
        )
    cluttered.append(make_df(spark, schemas.LAKE_EVENT, event("10:59")))
    compact(cluttered)
    assert read_parquet_rows(spark, cluttered.data.path) == sort_rows(
        [*rows_before, event("10:59")]
    )
    assert len(data_files(tmp_path)) == 3


def test_rewrite_keeps_original_files_on_row_count_mismatch_or_concurrent_append(
    spark, cluttered
):
    def append_during_rewrite(df):
        cluttered.append(make_df(spark, schemas.LAKE_EVENT, event("10:59")))
        return df

    with pytest.raises(RuntimeError, match="row count"):
        cluttered.data.rewrite([TEN.folder], lambda df: df.filter("bytes IS NOT NULL"))
    with pytest.raises(RuntimeError, match="files arrived"):
        cluttered.data.rewrite([TEN.folder], append_during_rewrite)
    assert (cluttered.read().count(), len(data_files(cluttered.data.path))) == (11, 8)


def test_precomputed_count_does_not_mask_data_loss_or_reject_valid_rewrite(cluttered):
    rows_before = collect_rows(cluttered.read())
    with pytest.raises(RuntimeError, match="row count"):
        cluttered.data.rewrite(
            [TEN.folder], lambda df: df.filter("bytes IS NOT NULL"), counted=6
        )
    cluttered.data.rewrite([TEN.folder], lambda df: df, counted=4)
    assert collect_rows(cluttered.read()) == rows_before


def test_append_and_rewrite_of_same_partition_are_mutually_exclusive(spark, cluttered):
    table, same_hour_df, other_hour_df = cluttered.data, *(
        make_df(spark, schemas.LAKE_EVENT, event(time)) for time in ("10:59", "12:00")
    )
    with interrupted_at(AppendableTable, "replace"):
        compact(cluttered)
    table.append_once(other_hour_df, "stream", 1)
    with pytest.raises(RuntimeError, match="being rewritten"):
        table.append_once(same_hour_df, "stream", 2)
    with pytest.raises(RuntimeError, match="files arrived"):
        table.rewrite([TEN.folder], lambda df: df)
    table.append_once(same_hour_df, "stream", 2)
    assert cluttered.read().count() == 12


def test_archive_resumes_after_interrupted_and_retried_maintenance(
    spark, inbox, storage
):
    times = ["1999-01-01 00:00", "09:00", "10:00", "11:00"]
    for _ in range(2):
        inbox.send(*map(payload, times), None)
    run_archive(inbox.source, storage, StreamOptions())
    unaffected_files = data_files(storage)[4:6]
    with interrupted_at(files, "rename", call=2):
        run_maintenance(spark, storage, TEN, [TEN])
    for _ in range(2):
        run_maintenance(spark, storage, TEN, [TEN])
    assert (
        data_files(f"{storage}/data")[1:3] == unaffected_files
        and unaffected_files[0].parent.name == "hour=11"
    )

    inbox.send(*map(payload, times))
    run_archive(inbox.source, storage, StreamOptions())
    assert read_parquet_rows(spark, f"{storage}/cold") == sort_rows(
        2 * list(map(event, times[:2]))
    )
    assert read_parquet_rows(spark, f"{storage}/data") == sort_rows(
        [*map(event, times + 2 * times[2:]), *2 * [(None,) * 9]]
    )
    assert EventLake(spark, storage).read([Hour.of(2024, 3, 5, 9)]).count() == 3


@pytest.mark.parametrize(
    "crash",
    [
        (VersionedTable, "erase"),
        (AppendableTable, "rewrite"),
        (AppendableTable, "replace"),
    ],
)
def test_interrupted_erasure_completes_on_retry_and_preserves_other_users(
    spark, storage, crash
):
    lake = EventLake(spark, storage)
    warehouse = FolderWarehouse(spark, storage)
    users = warehouse.users()
    tables = ReportTables.named(warehouse)
    retained_events = [
        event("10:00", None),
        event("10:00", "u2", 500),
        event("11:00", "u2", 7),
        event("11:00", "ü1"),
    ]
    events_to_erase = [
        event("09:00", "u1", 500),
        event("10:00", " U1"),
        event("10:30", "u1", 200),
        event(None, "u1"),
    ]
    lake.append(make_df(spark, schemas.LAKE_EVENT, *retained_events, *events_to_erase))
    users.replace(
        make_df(
            spark, schemas.USER, user("u1", email="shared"), user("u2", email="shared")
        )
    )
    backfill(lake, users.read(), tables)
    move_to_cold_tier(lake, TEN)
    unaffected_files = [
        path for path in data_files(storage) if path.parent.name == "hour=11"
    ]

    requests = spark.createDataFrame([("U1 ",), ("u1",), ("Ü1",), (None,)], "id string")
    with interrupted_at(*crash):
        erase_users(requests, lake, users, tables)
    assert erase_users(requests, lake, users, tables) == ErasureCounts(
        erased=1 if "replace" in crash else 4, kept=4
    )
    assert erase_users(requests, lake, users, tables) == ErasureCounts(erased=0, kept=4)
    assert collect_rows(lake.read()) == retained_events
    assert collect_rows(spark.read.parquet(f"{storage}/user_metadata"), "id") == [
        ("u2",)
    ]
    assert collect_rows(tables.read(), "value") == [(7,)] * 3 + [(500,)] * 4
    assert [
        path for path in data_files(storage) if path.parent.name == "hour=11"
    ] == unaffected_files


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erasure_handles_null_duplicate_and_mispartitioned_events(
    spark, storage, broadcast_limit
):
    lake = EventLake(spark, storage)
    warehouse = FolderWarehouse(spark, storage)
    users = warehouse.users()
    tables = ReportTables.named(warehouse, over_quota=None)
    mispartitioned_event = (*event("11:30", "u2", 70)[:5], *TEN.fields)
    retained_events = [
        (None,) * 9,
        event("10:00", None),
        event("10:00", ""),
        *2 * [event("10:00", "u2", 3)],
        mispartitioned_event,
    ]
    retained_events.append(event("11:00", "u2", 5))
    lake.append(
        make_df(
            spark,
            schemas.LAKE_EVENT,
            *retained_events,
            *2 * [event("10:00", "u1", 500)],
            event(None, "U1 "),
        )
    )
    users.replace(
        make_df(spark, schemas.USER, user("u1"), user("u2"), user("u2"), user(None))
    )
    requests = spark.createDataFrame([("u1",), ("u1",), (None,)], "id string")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert erase_users(requests, lake, users, tables) == ErasureCounts(
            erased=3, kept=7
        )
    assert collect_rows(lake.read()) == sort_rows(retained_events)
    assert (
        collect_rows(tables.totals.read(), "timestamp", "value")
        == [(at("10:00"), 12)] * 3 + [(at("11:00"), 150)] * 3
    )
    assert tables.bases([TEN, ELEVEN]) == {
        TEN: SourceCounts(5, misfiled=1),
        ELEVEN: SourceCounts(1, misfiled=1),
    }


def test_hours_written_since_returns_hours_with_new_files(spark, cluttered):
    for path in data_files(cluttered.data.path):
        utime(path, (0, 0))
    current_hour = Hour.parse(datetime.now(UTC).isoformat())
    cluttered.append(make_df(spark, schemas.LAKE_EVENT, event("11:59")))
    assert cluttered.hours_written_since(current_hour) == {ELEVEN}
