"""Tests for shuffle volume when the user table is too large to broadcast. All users are synthetic."""

from hashlib import sha256

import pytest

from airtally import schemas
from airtally.catalog import QUERIES
from airtally.functions.hours import Hour
from airtally.operators.totals import compute_hourly_sums, compute_hourly_totals
from airtally.plans.hourly.compaction import compact
from airtally.plans.hourly.reports import ReportTables
from airtally.plans.hourly.validated import ValidationCounts, run_validated
from airtally.session import session_settings
from airtally.sources.dataset import Dataset
from airtally.sources.lake import EventLake
from airtally.tables.roles import SourceCounts
from airtally.tables.scratch import materialize
from airtally.tables.warehouse import FolderWarehouse
from tests.compare import (
    assert_matches_sql,
    collect_rows,
    track_rows_read,
    track_rows_shuffled,
)
from tests.samples import at, event, payload, user, write_dataset

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
IDS = [sha256(str(number).encode()).hexdigest() for number in range(1000)]
UNKNOWN, REPEATED, FORGOTTEN = IDS[:3]
EVENTS = [
    event(time, user_id, app, f"antenna-{number % 5}", f"app-{app}")
    for time in ("10:00", "11:00")
    for number, user_id in enumerate([*IDS[:200], None])
    for app in range(60)
]


@pytest.fixture(scope="module")
def busy_data(tmp_path_factory):
    erasure_request = {"load_id": 1, "id": FORGOTTEN}
    return write_dataset(
        tmp_path_factory.mktemp("busy"),
        usage_events=EVENTS,
        user_metadata=map(user, [*IDS[1:], REPEATED]),
        user_loads=[tuple(map(erasure_request.get, schemas.USER_LOAD.names))],
        antenna_metadata=[
            (f"antenna-{number}", f"place-{number % 2}") for number in range(4)
        ],
        device_messages=[(0, 0, at("12:00"), payload("11:30", REPEATED))],
    )


def filter_large_stages(counts):
    return [row_count for row_count in counts if row_count > len(EVENTS) / 4]


@pytest.fixture
def large_shuffles(spark, busy_data):
    """Return a function that runs and verifies a query, then returns the row counts of its event-scale shuffles."""

    def run(name):
        with session_settings(
            spark, {BROADCAST_THRESHOLD_CONF: "8k"}
        ), track_rows_shuffled(spark) as counts:
            assert (
                assert_matches_sql(QUERIES[name](spark, busy_data), name, busy_data) > 0
            )
        return filter_large_stages(counts)

    return run


def test_lake_write_and_user_erasure_shuffle_no_events(large_shuffles):
    assert large_shuffles("user_erasure_job") == []


def count_full_passes(counts):
    return round(sum(filter_large_stages(counts)) / len(EVENTS))


def test_erasure_counts_lake_rows_once(spark, busy_data):
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: "8k"}), track_rows_read(
        spark
    ) as counts:
        QUERIES["user_erasure_job"](spark, busy_data)
    write_scans = 2
    backfill_scans = 3
    count_scans = 1
    correction_scans = 2
    rewrite_scans = 2
    assert (
        count_full_passes(counts)
        == write_scans + backfill_scans + count_scans + correction_scans + rewrite_scans
    )


@pytest.mark.parametrize(("limit", "scans"), [("1m", 1), ("8k", 2), ("16", 3)])
def test_hourly_sums_handle_edge_cases_with_minimal_scans(
    spark, tmp_path, limit, scans
):
    edge_cases = [
        event("10:00", user_id, None, None, None)
        for user_id in (UNKNOWN, REPEATED, FORGOTTEN, "", None)
    ]
    edge_cases += [
        event("12:00", UNKNOWN),
        event("13:00", REPEATED, -5),
        event(None, REPEATED),
    ]
    users = map(user, [*IDS[1:], REPEATED, None, None])
    data_dir = write_dataset(
        tmp_path, usage_events=[*EVENTS, *edge_cases, *edge_cases], user_metadata=users
    )
    events = Dataset(spark, data_dir).usage_events.read()
    users = Dataset(spark, data_dir).user_metadata.read()
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: limit}), track_rows_read(
        spark
    ) as counts:
        totals = materialize(
            compute_hourly_totals(compute_hourly_sums(events, users), users), "totals"
        )
    assert assert_matches_sql(totals, "hourly_backfill", data_dir) > 0
    event_count = events.count()
    assert sum(row_count // event_count for row_count in counts) == scans


def test_recomputing_late_hours_shuffles_no_events(large_shuffles):
    assert large_shuffles("late_hours_recompute") == []


def test_email_join_shuffles_only_per_user_sums(spark, busy_data):
    data = Dataset(spark, busy_data)
    users = data.user_metadata.read()
    sums = compute_hourly_sums(data.usage_events.read(), users)
    expected = collect_rows(compute_hourly_totals(sums, users))
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: "-1"}), track_rows_shuffled(
        spark
    ) as shuffle_counts, track_rows_read(spark) as read_counts:
        assert collect_rows(compute_hourly_totals(sums, users)) == expected
    user_hours = 2 * 199
    assert (shuffle_counts.count(len(expected)), shuffle_counts.count(user_hours)) == (
        1,
        1,
    )
    assert read_counts.count(len(EVENTS)) == 1


def test_backfill_shuffles_no_events(large_shuffles):
    assert large_shuffles("hourly_backfill") == []


def test_backfill_writes_each_hour_sorted_by_key(spark, busy_data):
    paths = QUERIES["hourly_backfill"](spark, busy_data).inputFiles()
    assert len(paths) == 2
    for path in paths:
        ids = [row.id for row in spark.read.parquet(path).collect()]
        assert ids == sorted(ids)


def test_hourly_sums_are_exact_despite_id_hash_collisions(spark, busy_data):
    data = Dataset(spark, busy_data)
    events = data.usage_events.read()
    users = data.user_metadata.read()
    expected = collect_rows(compute_hourly_sums(events, users))
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: "16"}):
        assert collect_rows(compute_hourly_sums(events, users)) == expected


def test_rollups_shuffle_no_events(large_shuffles):
    assert large_shuffles("metric_rollups") == []


def test_rollups_are_written_without_an_extra_shuffle(spark, busy_data):
    with track_rows_shuffled(spark) as counts:
        rollups = QUERIES["metric_rollups"](spark, busy_data)
    key_count = 199 + 5 + 60
    assert assert_matches_sql(rollups, "metric_rollups", busy_data) == 2 * key_count
    assert counts.count(key_count) == 1


def test_append_and_compaction_avoid_large_shuffles(spark, busy_data, storage):
    events = Dataset(spark, busy_data).usage_events.read()
    lake = EventLake(spark, storage)
    with track_rows_shuffled(spark) as counts:
        lake.append(events)
        lake.append(events)
        compact(lake)
    # An append only shuffles its rows if it would otherwise write small files.
    assert filter_large_stages(counts) == []
    assert len(lake.read().inputFiles()) == 2
    assert collect_rows(lake.read()) == collect_rows(events.union(events))


def test_cube_does_not_shuffle_a_row_per_user_and_grouping_set(large_shuffles):
    assert sum(large_shuffles("usage_cube")) <= len(EVENTS)


def test_validation_shuffles_the_events_once(large_shuffles):
    assert large_shuffles("validated_hourly_job") == [len(EVENTS)]


def test_validation_counts_events_and_lists_ids_in_the_same_scan(spark, busy_data):
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: "8k"}), track_rows_read(
        spark
    ) as counts:
        QUERIES["validated_hourly_job"](spark, busy_data)
    assert count_full_passes(counts) == 4


@pytest.mark.parametrize("limit", ["1m", "8k", "16"])
def test_validation_counts_duplicate_and_invalid_rows_at_any_broadcast_threshold(
    spark, tmp_path, storage, limit
):
    valid_rows = [*3 * [event("10:00", REPEATED, 60)], event("10:01", IDS[5], 30)]
    invalid_rows = 2 * [
        (None,) * 9,
        event(None, IDS[5]),
        event("10:00", None),
        event("10:00", ""),
        event("11:00", UNKNOWN),
    ]
    users = map(user, [*IDS[1:], REPEATED, None])
    data_dir = write_dataset(
        tmp_path, usage_events=[*valid_rows, *invalid_rows], user_metadata=users
    )
    events = Dataset(spark, data_dir).usage_events.read()
    users = Dataset(spark, data_dir).user_metadata.read()
    tables = ReportTables.named(FolderWarehouse(spark, storage))
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: limit}):
        assert run_validated(
            events.limit(0), users, tables, storage
        ) == ValidationCounts(0, 0, 0)
        assert run_validated(events, users, tables, storage) == ValidationCounts(
            accepted=2, repeated=2, rejected=10
        )
    assert assert_matches_sql(tables.read(), "validated_hourly_job", data_dir) == 4
    source_counts = {
        Hour.of(2024, 3, 5, 10): SourceCounts(8),
        Hour.of(2024, 3, 5, 11): SourceCounts(2),
    }
    assert tables.bases(source_counts) == source_counts


def test_unmatched_traffic_is_aggregated_before_the_join(large_shuffles):
    assert large_shuffles("unmatched_traffic") == []
