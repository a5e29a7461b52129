"""Tests for the scans and shuffles in Spark's physical plans."""

import re

import pytest

from airtally.catalog import QUERIES
from airtally.functions.hours import Hour
from airtally.operators.totals import compute_hourly_sums
from airtally.session import session_settings
from airtally.sources.dataset import Dataset
from airtally.sources.lake import PartitionedEventSource, TimestampedEventSource
from tests.compare import track_rows_read

EVENING_HOUR = Hour.of(2024, 2, 29, 19)


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, odd_data)


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("source", "pushed"),
    [
        (PartitionedEventSource, "EqualTo(hour,19)"),
        (TimestampedEventSource, "GreaterThanOrEqual(timestamp,"),
    ],
)
def test_hour_filter_is_pushed_down_to_the_scan(data, plan_of, source, pushed):
    assert pushed in plan_of(source(data.usage_events.read()).read([EVENING_HOUR]))


def test_hourly_sums_share_one_scan_and_shuffle_only_partial_aggregates(data, plan_of):
    plan = plan_of(
        compute_hourly_sums(data.usage_events.read(), data.user_metadata.read())
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "timestamp:timestamp,id:string,antenna_id:string,bytes:bigint,app:string",
        "id:string",
    ]
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2
    assert all("partial_" in node for node in shuffle_inputs)


@pytest.mark.usefixtures("large_input_plans")
def test_events_are_aggregated_and_salted_before_joining_a_large_user_table(
    data, plan_of
):
    plan = plan_of(
        compute_hourly_sums(data.usage_events.read(), data.user_metadata.read())
    )
    assert "Broadcast" not in plan
    assert re.search(r"Join \[id#\d+, salt#.*airtally/facts-", plan, re.DOTALL)


@pytest.mark.usefixtures("large_input_plans")
@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("hourly_backfill", "usage_events", 2),
        ("validated_hourly_job", "usage_events", 1),
        ("lateness_loss_sweep", "device_messages", 1),
        ("speed_batch_reconciliation", "device_messages", 1),
    ],
)
def test_large_user_table_adds_no_extra_scan(spark, odd_data, data, name, table, scans):
    row_count = getattr(data, table).read().count()
    with track_rows_read(spark) as counts:
        QUERIES[name](spark, odd_data).collect()
    assert counts.count(row_count) == scans


def test_top_users_applies_a_partial_window_group_limit(spark, odd_data, plan_of):
    assert re.search(
        r"WindowGroupLimit.*5, Partial",
        plan_of(QUERIES["top_users_per_antenna"](spark, odd_data)),
    )


def test_unmatched_traffic_aggregates_directly_after_the_scan(spark, odd_data, plan_of):
    assert re.search(
        r"partial_min\(timestamp.*\n.*FileScan",
        plan_of(QUERIES["unmatched_traffic"](spark, odd_data)),
    )
