"""Tests for the streaming jobs across micro-batches, restarts and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.functions.hours import Hour
from airtally.operators.parse import parse_events
from airtally.operators.totals import ANTENNA_BYTES, USER_BYTES
from airtally.session import DEFAULT_SETTINGS, session_settings
from airtally.sources.dataset import Dataset, ParquetInput
from airtally.sources.lake import EventLake
from airtally.sources.topic import KafkaTopic, as_messages
from airtally.streaming.antennas import (
    bytes_per_device,
    run_window_sink,
    sliding_antenna_load,
)
from airtally.streaming.console import run_console, run_preview
from airtally.streaming.intake import replay_quarantine, run_dedup, run_quarantine
from airtally.streaming.runner import StreamOptions, run, run_with_dimension, running
from airtally.streaming.usage import (
    live_totals,
    repair_live_totals,
    run_usage_stream,
    build_streaming_totals,
)
from airtally.streaming.users import run_quota_alerts, run_user_state
from airtally.tables.growing import AppendableTable
from airtally.tables.warehouse import FolderWarehouse, SqlWarehouse
from tests.compare import assert_matches_sql, collect_rows, track_rows_read
from tests.samples import at, event, make_df, payload, user, write_dataset

RUN_ONCE = StreamOptions(state_partitions=2)


@pytest.fixture
def users(spark, tmp_path):
    return Dataset(
        spark,
        write_dataset(tmp_path / "given", user_metadata=[user("u1"), user("u2", 20)]),
    ).user_metadata


def crash_before_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_open_windows_survive_restarts_and_batch_replay_is_idempotent(
    spark, inbox, storage, users, warehouse
):
    table = warehouse.windows("bytes", schemas.METRIC)
    inbox.send(
        payload("19:00:10", "u1", 10), payload("19:04:59", "u2", 20), b"made-up junk"
    )
    inbox.send(
        payload("19:05:00", "u1", 100),
        payload("19:05:59", "u1", 0),
        payload("23:00", "stranger"),
    )
    run_usage_stream(inbox.source, users, table, storage, RUN_ONCE)
    assert collect_rows(table.read()) == []

    inbox.send(payload("19:04:00", "u1", 1), payload("19:06:00", "u2", 7))
    first_window = [
        (at("19:00"), "A", 31, "antenna_bytes_total"),
        (at("19:00"), "CHAT", 31, "app_bytes_total"),
        (at("19:00"), "u1", 11, "user_bytes_total"),
        (at("19:00"), "u2", 20, "user_bytes_total"),
    ]
    run_usage_stream(inbox.source, users, table, storage, RUN_ONCE)
    assert collect_rows(table.read()) == first_window

    crash_before_last_commit(f"{storage}/totals_checkpoint")
    crash_before_last_commit(f"{storage}/checkpoint")
    inbox.send(payload("19:03:00", "u1", 1000), payload("19:11:30", "u2", 3))
    run_usage_stream(inbox.source, users, table, storage, RUN_ONCE)
    assert collect_rows(table.read())[:4] == first_window
    assert [row[1:3] for row in collect_rows(table.read())[4:]] == [
        ("A", 107),
        ("CHAT", 107),
        ("u1", 100),
        ("u2", 7),
    ]
    assert EventLake(spark, storage).read().count() == 10


def test_late_event_is_counted_until_its_window_is_written(
    spark, inbox, storage, users
):
    table = FolderWarehouse(spark, storage).windows("bytes", schemas.METRIC)
    for time_and_bytes in (("19:00", 1), ("19:06", 0), ("19:03", 10), ("19:03", 100)):
        inbox.send(payload(time_and_bytes[0], "u1", time_and_bytes[1]))
    with session_settings(spark, DEFAULT_SETTINGS):
        run_usage_stream(inbox.source, users, table, storage, RUN_ONCE, [ANTENNA_BYTES])
    assert collect_rows(table.read()) == [(at("19:00"), "A", 11, ANTENNA_BYTES)]


def test_pre_epoch_backlog_is_not_dropped_as_late(spark, inbox, storage, users):
    warehouse = FolderWarehouse(spark, storage)
    table = warehouse.windows("bytes", schemas.METRIC)
    window_starts = ["1900-01-01 00:55", "1969-12-31 23:55", "1970-01-01 00:55"]
    inbox.send(*(payload(f"{start}:30.5") for start in window_starts), payload("10:00"))
    run_usage_stream(
        inbox.source, users, table, storage, RUN_ONCE, [USER_BYTES], archive=False
    )
    assert collect_rows(table.read(), "timestamp", "value") == [
        (at(start), 1) for start in window_starts
    ]
    load_df = sliding_antenna_load(parse_events(inbox.source.read_stream()))
    assert collect_rows(
        run_window_sink(load_df, warehouse, "load", storage, RUN_ONCE),
        "window_start",
        "events",
    ) == [
        (at(start) - timedelta(minutes=offset), 1)
        for start in window_starts
        for offset in (10, 5, 0)
    ]


def test_running_job_picks_up_new_users(spark, inbox, storage, warehouse):
    users = warehouse.users()
    table = warehouse.windows("bytes", schemas.METRIC)
    users.replace(make_df(spark, schemas.USER, user("u1")))
    options = StreamOptions(timedelta(milliseconds=200), 1)
    minute_offsets = iter(range(10, 1000, 10))

    def send_and_check_user(user_id):
        event_time = str(at("00:00") + timedelta(minutes=next(minute_offsets)))
        inbox.send(payload(event_time, "u1"), payload(event_time, "new"))
        time.sleep(1)
        return (user_id,) in collect_rows(table.read(), "id")

    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            run_usage_stream,
            inbox.source,
            users,
            table,
            storage,
            options,
            [USER_BYTES],
            False,
        )
        try:
            wait_for(lambda: spark.streams.active and send_and_check_user("u1"))
            assert ("new",) not in collect_rows(table.read(), "id")
            users.append(make_df(spark, schemas.USER, user("new")))
            wait_for(lambda: send_and_check_user("new"))
        finally:
            while not job.done():
                for query in spark.streams.active:
                    query.stop()
        job.result()
    assert set(
        collect_rows(table.read().groupBy("timestamp", "id").sum("value"), "sum(value)")
    ) == {(1,)}


@pytest.mark.usefixtures("large_input_plans")
def test_running_job_is_replanned_for_each_new_hot_key(spark, inbox, storage, users):
    hot_keys_per_plan = []

    def build_writers(hot_keys):
        hot_keys_per_plan.append(hot_keys)
        if len(hot_keys_per_plan) == 3:
            raise InterruptedError
        inbox.send(*[payload("10:00", f"u{len(hot_keys_per_plan)}")] * 100)
        totals_df = build_streaming_totals(inbox.source, users, hot_keys=hot_keys)
        return [
            totals_df.writeStream.format("noop").option("checkpointLocation", storage)
        ]

    with pytest.raises(InterruptedError):
        run_with_dimension(
            spark, StreamOptions(timedelta(seconds=1), 2), users, build_writers
        )
    assert [keys and len(keys) for keys in hot_keys_per_plan] == [None, 1, 2]
    assert spark.streams.active == []


def test_small_jdbc_table_is_broadcast_without_salting(
    spark, inbox, storage, database, capsys
):
    users = SqlWarehouse(database).users()
    users.replace(make_df(spark, schemas.USER, user("u1")))
    inbox.send(payload("10:00"))
    writer = (
        build_streaming_totals(inbox.source, users)
        .writeStream.format("noop")
        .option("checkpointLocation", storage)
    )
    with running(spark, RUN_ONCE, writer) as (query,):
        query.awaitTermination()
        query.explain(extended=True)
    plan = capsys.readouterr().out
    assert "strategy=broadcast" in plan and "salt" not in plan

    revision = users.revision()
    users.append(make_df(spark, schemas.USER, user("u2")))
    assert users.revision() != revision


def test_repair_backfills_late_events_and_skips_open_windows(
    spark, inbox, storage, users, warehouse
):
    table = warehouse.windows("bytes", schemas.METRIC)
    hours = [Hour.of(2024, 3, 5, 10)]
    inbox.send(
        payload("09:00"),
        payload("10:00", used=2),
        payload("10:20", used=3),
        payload("10:30", used=4),
    )
    run_usage_stream(inbox.source, users, table, storage, RUN_ONCE, [USER_BYTES])
    inbox.send(
        payload("09:01", used=500), payload("10:01", used=10), payload("10:10", used=20)
    )
    run_usage_stream(inbox.source, users, table, storage, RUN_ONCE, [USER_BYTES])
    for _ in range(2):
        repair_live_totals(hours, EventLake(spark, storage), users.read(), table)
    inbox.send(payload("11:00"))
    run_usage_stream(inbox.source, users, table, storage, RUN_ONCE, [USER_BYTES])
    actual = collect_rows(table.read().filter("id = 'u1'"), "timestamp", "value")
    assert actual == [
        (at("09:00"), 1),
        (at("10:00"), 12),
        (at("10:10"), 20),
        (at("10:20"), 3),
        (at("10:30"), 4),
    ]


def test_query_failure_stops_other_queries(spark, inbox, storage):
    inbox.send(payload("10:00"))
    events_df = parse_events(inbox.source.read_stream())
    lake_writer = EventLake(spark, storage).writer(events_df)
    failing_writer = events_df.selectExpr(
        "raise_error('the table is gone')"
    ).writeStream.format("noop")
    with pytest.raises(StreamingQueryException, match="the table is gone"):
        run(
            spark,
            StreamOptions(timedelta(seconds=1)),
            lake_writer,
            failing_writer.option("checkpointLocation", f"{storage}/broken"),
        )
    assert spark.streams.active == []


def count_state_rows(spark, stream_df, checkpoint_dir):
    writer = stream_df.writeStream.format("noop").option(
        "checkpointLocation", checkpoint_dir
    )
    with running(spark, RUN_ONCE, writer) as (query,):
        query.awaitTermination()
        return sum(
            operator["numRowsTotal"]
            for operator in query.lastProgress["stateOperators"]
        )


def test_closed_windows_are_evicted_from_state(spark, inbox, storage, users):
    inbox.send(*(payload(f"10:{minute:02}") for minute in range(33)))
    assert (
        count_state_rows(
            spark,
            live_totals(parse_events(inbox.source.read_stream()), users.read()),
            storage,
        )
        == 3
    )


def test_windows_over_two_streams_wait_for_slower_watermark(
    spark, inbox, storage, tmp_path
):
    inbox.send(*(payload(f"10:{minute}") for minute in ("00", "15", "30", "50")))
    device_counts = [(at(time), "A", "devices_count", 4) for time in ("10:00", "10:31")]
    readings = Dataset(
        spark, write_dataset(tmp_path, antenna_readings=device_counts)
    ).antenna_readings
    windowed_df = bytes_per_device(
        parse_events(inbox.source.read_stream()), readings.read_stream()
    )
    assert count_state_rows(spark, windowed_df, storage) == 2


def test_sliding_windows_are_written_exactly_once_across_restarts(
    inbox, storage, warehouse
):
    windowed_df = sliding_antenna_load(parse_events(inbox.source.read_stream()))
    for time_and_bytes in (("10:00", 900), ("10:06", 1800), ("10:16", 1)):
        inbox.send(payload(time_and_bytes[0], "stranger", time_and_bytes[1]))
        result_df = run_window_sink(
            windowed_df, warehouse, "antenna_load", storage, RUN_ONCE
        )
    assert collect_rows(result_df, "window_start", "bytes_per_second") == [
        (at("09:50"), 1.0),
        (at("09:55"), 3.0),
        (at("10:00"), 3.0),
    ]


def test_every_message_is_accepted_or_quarantined_exactly_once(spark, inbox, storage):
    invalid_payloads = [b"", b"\xff made-up junk", b"{}", payload("10:00", None)]
    inbox.send(payload("10:00", ""), *invalid_payloads)
    run_quarantine(inbox.source, storage, RUN_ONCE)
    crash_before_last_commit(f"{storage}/quarantine_checkpoint")
    quarantine_df = run_quarantine(inbox.source, storage, RUN_ONCE)
    reasons = ["empty", "not_object", "no_timestamp", "no_id"]
    assert collect_rows(quarantine_df, "offset_no", "value", "reason") == list(
        zip(range(1, 5), invalid_payloads, reasons, strict=True)
    )
    assert collect_rows(EventLake(spark, f"{storage}/accepted").read()) == [
        event("10:00", "")
    ]


def test_quarantine_replay_releases_repairable_messages_once_across_retries(
    spark, inbox, storage, monkeypatch
):
    # Synthetic malformed timestamps; only the first three are repairable.
    timestamps = [
        '"1709632800"',
        "1709632800250",
        '"01709632800500"',
        "253402300800000",
        '"-5"',
        '"1.5"',
    ]
    payloads = [f'{{"timestamp":{time},"id":"u1"}}'.encode() for time in timestamps]
    payloads[2] = b" [" + payloads[2] + b"]"
    unrepairable = [
        *payloads[3:],
        b"[" + payloads[0] + b"," + payloads[0] + b"]",
        b"[" + payloads[2] + b"]",
        None,
    ]
    inbox.send(payload("09:00"), *payloads[:3], *unrepairable)
    run_quarantine(inbox.source, storage, RUN_ONCE)
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(AppendableTable, "rewrite", None)
        replay_quarantine(spark, storage)
    inbox.send(payloads[0])
    run_quarantine(inbox.source, storage, RUN_ONCE)
    assert [
        replay_quarantine(spark, storage).filter("released").count() for _ in range(2)
    ] == [1, 0]

    accepted = collect_rows(EventLake(spark, f"{storage}/accepted").read(), "timestamp")
    assert accepted == [
        (at(time),) for time in ("09:00", "10:00", "10:00", "10:00:00.25", "10:00:00.5")
    ]
    assert [
        row[1]
        for row in collect_rows(
            spark.read.parquet(f"{storage}/quarantine"), "offset_no", "value"
        )
    ] == unrepairable


@pytest.mark.parametrize("remembered_for", [timedelta(0), timedelta(hours=1)])
def test_deduplicates_across_batches_and_restarts_regardless_of_lateness(
    inbox, storage, remembered_for
):
    reformatted_duplicate = b'{"app":"CHAT","antenna_id":"A","id":"u1","timestamp":"2024-03-05T11:00:00+01:00","fw":4}'
    inbox.send(payload("10:00", used=None), payload("10:00", used=None))
    run_dedup(inbox.source, storage, RUN_ONCE, remembered_for)
    time.sleep(2)
    inbox.send(payload("9000-06-01 00:00"), reformatted_duplicate)
    run_dedup(inbox.source, storage, RUN_ONCE, remembered_for)
    crash_before_last_commit(f"{storage}/distinct/checkpoint")
    inbox.send(reformatted_duplicate, payload("10:00", used=2))
    deduped_df = run_dedup(inbox.source, storage, RUN_ONCE, remembered_for)
    assert collect_rows(deduped_df, "timestamp", "bytes") == [
        (at("10:00"), None),
        (at("10:00"), 2),
        (at("9000-06-01"), 1),
    ]


def test_deduplication_does_not_rescan_recent_events(spark, inbox, storage):
    inbox.send(*(payload("10:00", used=num_bytes) for num_bytes in range(2000)))
    run_dedup(inbox.source, storage, RUN_ONCE)
    inbox.send(payload("10:00", used=5), payload("10:00", used=-5))
    with track_rows_read(spark) as rows_read:
        deduped_df = run_dedup(inbox.source, storage, RUN_ONCE)
    assert 0 < sum(rows_read) < 50 and deduped_df.count() == 2001


def test_alerts_read_only_hours_affected_by_batch(spark, inbox, storage, users):
    inbox.send(
        *(payload(f"0{n % 9}:00", f"u{n}", 101) for n in range(2000)),
        payload("10:00", used=100),
    )
    run_quota_alerts(inbox.source, users, storage, RUN_ONCE)
    inbox.send(payload("10:30"))
    with track_rows_read(spark) as rows_read:
        alerts_df = run_quota_alerts(inbox.source, users, storage, RUN_ONCE)
    assert 0 < sum(rows_read) < 50
    assert collect_rows(alerts_df, "hour_start", "usage") == [
        (at(hour), 101) for hour in ("01:00", "02:00", "10:00")
    ]


def test_alerts_are_raised_updated_and_cleared(inbox, storage, users):
    for num_bytes, expected in [
        (100, []),
        (1, [(101,)]),
        (9, [(110,)]),
        (-10, []),
        (5, [(105,)]),
    ]:
        inbox.send(
            payload("10:30", "u1", num_bytes), payload("2030-01-01", "stranger", 1000)
        )
        assert (
            collect_rows(
                run_quota_alerts(inbox.source, users, storage, RUN_ONCE), "usage"
            )
            == expected
        )
        if num_bytes == 1:
            crash_before_last_commit(f"{storage}/quota_alerts_checkpoint")


def test_streaming_user_tables_do_not_depend_on_batch_boundaries(
    spark, odd_data, storage, tmp_path
):
    messages = pq.read_table(f"{odd_data}/device_messages.parquet")
    for start in range(0, len(messages), 200):
        pq.write_table(messages.slice(start, 200), tmp_path / f"{start}.parquet")
    source = ParquetInput(
        spark, f"{tmp_path}/*.parquet", schemas.MESSAGE, files_per_batch=1
    )
    alerts_df = run_quota_alerts(
        source, Dataset(spark, odd_data).user_metadata, storage, RUN_ONCE
    )
    assert_matches_sql(alerts_df, "stream_quota_alerts", odd_data)
    run_user_state(source, storage, RUN_ONCE)
    crash_before_last_commit(f"{storage}/user_state_checkpoint")
    assert_matches_sql(
        run_user_state(source, storage, RUN_ONCE), "stream_user_state", odd_data
    )


def test_preview_prints_latest_closed_window(inbox, storage, users, capsys):
    inbox.send(
        payload("10:00", used=111),
        payload("10:05", used=222),
        payload("10:11", used=333),
    )
    run_preview(inbox.source, users, storage, RUN_ONCE)
    output = capsys.readouterr().out
    assert (output.count("111"), output.count("222"), output.count("333")) == (0, 3, 0)


def test_console_sink_commits_every_batch(inbox, storage, users):
    inbox.send(payload("10:00"), payload("10:11"))
    run_console(inbox.source, users, storage, RUN_ONCE)
    assert sorted(
        path.name for path in Path(storage, "console_checkpoint/commits").glob("[0-9]*")
    ) == ["0", "1"]


def test_kafka_options_disable_fail_on_data_loss(spark):
    options = KafkaTopic(
        spark, "broker.example.com:9092", "devices", records_per_batch=5
    ).options()
    assert options.items() >= {
        ("kafka.bootstrap.servers", "broker.example.com:9092"),
        ("subscribe", "devices"),
        ("failOnDataLoss", "false"),
        ("maxOffsetsPerTrigger", "5"),
    }


def test_kafka_records_map_to_message_schema(spark):
    kafka_ddl = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = as_messages(
        make_df(
            spark,
            StructType.fromDDL(kafka_ddl),
            (None, b"{}", "devices", 3, 7, at("10:00")),
        )
    )
    assert messages_df.schema == schemas.MESSAGE
    assert collect_rows(messages_df) == [(7, 3, at("10:00"), b"{}")]
