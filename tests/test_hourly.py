"""Tests for batch job output, idempotency and failure recovery."""

from pathlib import Path

import pytest

from airtally import schemas
from airtally.functions.hours import Hour
from airtally.plans.hourly.backfill import backfill, recompute
from airtally.plans.hourly.export import export_enriched
from airtally.plans.hourly.job import history, run_hour
from airtally.plans.hourly.reports import ReportTables
from airtally.plans.hourly.rollups import store_rollups
from airtally.plans.hourly.serving import refresh_serving_table
from airtally.plans.hourly.validated import ValidationCounts, run_validated
from airtally.plans.quota.billing import store_statements
from airtally.sources.lake import EventLake, TimestampedEventSource
from airtally.tables.warehouse import FolderWarehouse
from tests.compare import collect_rows
from tests.samples import at, event, make_df, user

TEN, ELEVEN, NOON = (Hour.of(2024, 3, 5, hour) for hour in (10, 11, 12))
EVENTS = [
    event("10:10", "u1", 150, None),
    event("11:10", "u1", 20),
    event("11:20", "stranger"),
    event("12:00"),
]


@pytest.fixture
def users(spark):
    return make_df(spark, schemas.USER, user("u1"), user("u2"), user("u2"))


@pytest.fixture
def events(spark):
    return make_df(spark, schemas.LAKE_EVENT, *EVENTS)


@pytest.fixture
def lake(spark, storage, events):
    event_lake = EventLake(spark, storage)
    event_lake.append(events)
    return event_lake


@pytest.fixture
def tables(spark, storage):
    return ReportTables.named(FolderWarehouse(spark, storage))


def stored_files(storage, hour):
    return sorted(Path(storage, "bytes_hourly", hour.folder).glob("*.parquet"))


def email_totals(tables):
    return collect_rows(
        tables.totals.read().filter("type = 'email_total_bytes'"), "timestamp", "value"
    )


def test_run_hour_is_idempotent(spark, storage, lake, users, warehouse, caplog):
    tables = ReportTables.named(warehouse)
    for _ in range(2):
        run_hour(TEN, storage, users, tables)
        assert collect_rows(tables.totals.read()) == [
            (at("10:00"), None, 150, "antenna_bytes_total"),
            (at("10:00"), "CHAT", 150, "app_bytes_total"),
            (at("10:00"), "u1@example.com", 150, "email_total_bytes"),
        ]
        assert collect_rows(tables.over_quota.read()) == [
            ("u1@example.com", 150, 100, at("10:00"))
        ]
    assert "1 user ids are stored more than once" in caplog.text
    assert collect_rows(
        spark.read.parquet(f"{storage}/repeated_users"), "id", "copies"
    ) == [("u2", 2)]


def test_rerun_completes_run_interrupted_between_table_writes(
    storage, lake, users, tables
):
    run_hour(TEN, storage, users, ReportTables(totals=tables.totals))
    files_before = stored_files(storage, TEN)
    run_hour(TEN, storage, users, tables)
    assert stored_files(storage, TEN) == files_before
    assert tables.read().count() == 4


def test_history_overwrites_only_processed_hour(spark, storage, lake, users, tables):
    for hour in (TEN, ELEVEN):
        run_hour(hour, storage, users, tables, keep_history=True)
    lake.append(make_df(spark, schemas.LAKE_EVENT, event("10:50"), event("11:50")))
    run_hour(TEN, storage, users, tables, keep_history=True)
    assert collect_rows(history(spark, storage).read()) == [
        EVENTS[0],
        event("10:50"),
        *EVENTS[1:3],
    ]


def test_interrupted_backfill_resumes_and_skips_completed_hours(
    storage, events, users, tables
):
    class FailingEventSource(TimestampedEventSource):
        def read(self, hours=None):
            if hours and NOON in hours:
                raise InterruptedError
            return super().read(hours)

    with pytest.raises(InterruptedError):
        backfill(FailingEventSource(events), users, tables, events_per_step=2)
    assert tables.bases([TEN, ELEVEN, NOON]).keys() == {TEN, ELEVEN}
    files_before = stored_files(storage, TEN)
    for _ in range(2):
        backfill(TimestampedEventSource(events), users, tables)
        assert stored_files(storage, TEN) == files_before
        assert email_totals(tables) == [
            (at("10:00"), 150),
            (at("11:00"), 20),
            (at("12:00"), 1),
        ]
        assert tables.read().count() == 10


def test_recompute_corrects_totals_and_removes_stale_breach(
    spark, lake, users, warehouse
):
    tables = ReportTables.named(warehouse)
    backfill(lake, users, tables)
    lake.append(
        make_df(
            spark,
            schemas.LAKE_EVENT,
            event("10:20", "u1", -100),
            event("11:20", "u1", 5),
        )
    )
    for _ in range(2):
        recompute([TEN], lake, users, tables)
        assert email_totals(tables) == [
            (at("10:00"), 50),
            (at("11:00"), 20),
            (at("12:00"), 1),
        ]
        assert collect_rows(tables.over_quota.read()) == []


def misfiled(time, bytes_used, partition_values):
    return (*event(time, used=bytes_used)[:5], *partition_values)


@pytest.mark.parametrize("by_backfill", [False, True])
def test_rerun_overwrites_hour_when_late_events_arrive(
    spark, storage, users, warehouse, by_backfill
):
    lake = EventLake(spark, storage)
    tables = ReportTables.named(warehouse)
    for new_event_bytes, expected_total in (
        ([], None),
        ([5], 5),
        ([1000, 500], 1505),
        ([], 1505),
    ):
        lake.append(
            make_df(
                spark,
                schemas.LAKE_EVENT,
                *(event("10:30", used=bytes_used) for bytes_used in new_event_bytes),
            )
        )
        (
            backfill(lake, users, tables)
            if by_backfill
            else run_hour(TEN, storage, users, tables)
        )
        assert email_totals(tables) == (
            [(at("10:00"), expected_total)] if expected_total else []
        )
    assert collect_rows(tables.over_quota.read(), "usage") == [(1505,)]


def test_totals_are_preserved_when_source_events_are_missing(
    spark, storage, users, tables, caplog
):
    backfill(
        TimestampedEventSource(
            make_df(spark, schemas.LAKE_EVENT, event("10:00", used=5), event("10:01"))
        ),
        users,
        tables,
    )
    partial_source = TimestampedEventSource(
        make_df(spark, schemas.LAKE_EVENT, event("10:01"))
    )
    backfill(partial_source, users, tables)
    run_hour(TEN, storage, users, tables, lake=partial_source)
    assert email_totals(tables) == [(at("10:00"), 6)]
    assert caplog.text.count("has 1 of the 2 events") == 2


@pytest.mark.parametrize("events_per_step", [1, 100])
def test_backfill_aggregates_mispartitioned_events_by_event_time(
    spark, storage, users, tables, events_per_step
):
    lake = EventLake(spark, storage)
    mispartitioned_events = [
        misfiled("11:30", 700, NOON.fields),
        misfiled("10:30", 9, [None] * 4),
    ]
    lake.append(
        make_df(
            spark,
            schemas.LAKE_EVENT,
            event("10:00"),
            event("11:00", used=5),
            *mispartitioned_events,
        )
    )
    backfill(lake, users, tables, events_per_step)
    assert email_totals(tables) == [(at("10:00"), 10), (at("11:00"), 705)]


def test_mispartitioned_event_is_counted_once_regardless_of_job_order(
    spark, storage, users, warehouse
):
    lake = EventLake(spark, storage)
    tables = ReportTables.named(warehouse)
    lake.append(
        make_df(
            spark,
            schemas.LAKE_EVENT,
            event("11:00", used=5),
            misfiled("11:30", 700, TEN.fields),
        )
    )
    for hour in (TEN, ELEVEN):
        run_hour(hour, storage, users, tables)
    assert email_totals(tables) == [(at("11:00"), 5), (at("11:00"), 700)]
    for _ in range(2):
        recompute([TEN], lake, users, tables)
        assert email_totals(tables) == [(at("11:00"), 705)]
    lake.append(make_df(spark, schemas.LAKE_EVENT, event("10:00"), event("11:00")))
    run_hour(TEN, storage, users, tables)
    assert email_totals(tables) == [(at("10:00"), 1), (at("11:00"), 706)]


def test_validated_run_with_mispartitioned_event_does_not_mark_other_hour_complete(
    spark, storage, users, tables
):
    lake = EventLake(spark, storage)
    lake.append(
        make_df(
            spark,
            schemas.LAKE_EVENT,
            event("11:00", used=1000),
            misfiled("11:30", 1, TEN.fields),
        )
    )
    for hour in (TEN, ELEVEN, TEN):
        run_validated(lake.read([hour]), users, tables, storage, hour)
    assert email_totals(tables) == [(at("11:00"), 1), (at("11:00"), 1000)]
    assert collect_rows(tables.over_quota.read(), "usage") == [(1000,)]


def test_serving_table_switches_hours_from_live_to_batch_layer(spark, storage):
    users = make_df(
        spark,
        schemas.USER,
        user("u1", email="a"),
        user("u1", email="b"),
        user("u2", email="a"),
    )
    hourly_rows = [
        (at("2024-03-04"), "a", 7),
        (at("10:00"), "a", 1),
        (at("11:00"), "a", 50),
    ]
    live_rows = [
        (at("10:55"), "u2", 999),
        (at("11:00"), "u1", 20),
        (at("11:05"), "u2", 3),
        (at("11:10"), "u2", None),
    ]
    hourly_df = make_df(
        spark, schemas.METRIC, *((*row, "email_total_bytes") for row in hourly_rows)
    )
    live_df = make_df(
        spark, schemas.METRIC, *((*row, "user_bytes_total") for row in live_rows)
    )

    def refresh_and_collect(boundary, since=None):
        serving_df = refresh_serving_table(
            hourly_df, live_df, users, boundary, storage, since
        )
        return collect_rows(serving_df, "id", "value", "layer", "day_value")

    earlier_batch_rows = [("a", 1, "batch", 1), ("a", 7, "batch", 7)]
    assert (
        refresh_and_collect(ELEVEN)
        == refresh_and_collect(ELEVEN)
        == [*earlier_batch_rows, ("a", 13, "live", 14), ("b", 10, "live", 10)]
    )
    assert refresh_and_collect(NOON, since=ELEVEN) == [
        *earlier_batch_rows,
        ("a", 50, "batch", 51),
    ]


def test_validation_accounts_for_every_row(spark, storage, users, tables):
    valid_events = [event("10:00", "u2", 60)] * 3 + [event("10:01", "u2", 30)]
    invalid_events = [
        event(None),
        event("10:00", None),
        event("10:00", antenna=None),
        event("10:00", used=None),
    ]
    invalid_events += [
        event("10:00", app=None),
        event("10:00", used=-1),
        event("10:00", "U2"),
        event("10:00", "U2"),
    ]
    counts = run_validated(
        make_df(spark, schemas.LAKE_EVENT, *valid_events, *invalid_events),
        users,
        tables,
        storage,
    )
    assert counts == ValidationCounts(accepted=2, repeated=2, rejected=8)
    assert collect_rows(tables.read(), "value") == [(90,)] * 3
    assert dict(
        collect_rows(
            spark.read.parquet(f"{storage}/rejected_events"), "reason", "occurrences"
        )
    ) == {
        **{f"no_{name}": 1 for name in schemas.EVENT.names},
        "negative_bytes": 1,
        "unknown_user": 2,
    }


@pytest.mark.parametrize("store", [export_enriched, store_rollups, store_statements])
def test_rerun_overwrites_previous_output(spark, tmp_path, events, users, store):
    extended_events = events.union(
        make_df(spark, schemas.LAKE_EVENT, event("2023-07-01 12:00"), event("10:11"))
    )
    store(extended_events, users, str(tmp_path / "twice"))
    assert collect_rows(store(events, users, str(tmp_path / "twice"))) == collect_rows(
        store(events, users, str(tmp_path / "once"))
    )
