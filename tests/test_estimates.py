"""Tests that compare approximate aggregates with exact results."""

import pytest
from pyspark.sql import functions as F

from airtally.plans.traffic.estimates import (
    QUANTILES,
    estimate_active_users,
    approx_active_users,
    approx_bytes_quantiles,
    bytes_quantiles,
    build_user_sketches,
)
from airtally.statements import get_statement
from tests.compare import sort_rows, collect_rows, connect_duckdb

METERED_EVENTS_SQL = f"({get_statement('metered_events')})"


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_data, data_root):
    return odd_data if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_active_users_within_tolerance_at_every_cube_level(spark, data_dir):
    exact_result = connect_duckdb(data_dir).execute(
        f"""SELECT antenna_id, usage_date, count(*), count(DISTINCT id) FROM {METERED_EVENTS_SQL}
            WHERE id IS NOT NULL AND antenna_id IS NOT NULL GROUP BY CUBE (antenna_id, usage_date)"""
    )
    for actual, expected in zip(
        collect_rows(approx_active_users(spark, data_dir)),
        sort_rows(exact_result.fetchall()),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05)


def test_approx_quantiles_within_rank_error_bound(spark, data_dir):
    exact_result = connect_duckdb(data_dir).execute(
        f"SELECT app, usage_date, list(bytes ORDER BY bytes) FROM ({get_statement('utc_events')}), "
        "(SELECT timestamp::DATE AS usage_date) WHERE usage_date IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL"
    )
    approx_rows = collect_rows(approx_bytes_quantiles(spark, data_dir))
    for actual, (app, date, values) in zip(
        approx_rows, sort_rows(exact_result.fetchall()), strict=True
    ):
        assert (*actual[:4], actual[-1]) == (
            app,
            date,
            len(values),
            values[0],
            values[-1],
        )
        for estimate, quantile in zip(actual[4:7], QUANTILES.values(), strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.005 * len(values) + 1
            )


def test_sketches_stay_small_and_accurate_for_large_group(spark):
    events = spark.range(0, 400_000, numPartitions=40).selectExpr(
        "timestamp_seconds(0) AS timestamp",
        "string(id) AS id",
        "'A' AS antenna_id",
        "id AS bytes",
        "'CHAT' AS app",
    )
    sketches = build_user_sketches(events)
    assert sketches.select(F.length("sketch")).first()[0] < 10_000
    assert (
        collect_rows(estimate_active_users(sketches), "users")
        == [(pytest.approx(400_000, rel=0.04),)] * 4
    )
    (quantiles,) = collect_rows(bytes_quantiles(events), *QUANTILES)
    assert quantiles == pytest.approx((200_000, 380_000, 396_000), abs=2_000)
