"""Tests that compare each query's result with its reference SQL."""

import pytest

from airtally.catalog import QUERIES
from airtally.statements import has_statement
from tests.compare import assert_matches_sql
from tests.samples import at, payload, user, write_dataset

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", ["lateness_loss_sweep", "speed_batch_reconciliation"])
def test_lateness_carries_over_from_earlier_days(spark, tmp_path, name):
    event_times = {
        "2024-03-01 23:59": "2024-03-01 23:58",
        "2024-03-02 00:00": "2024-03-01 23:50",
        "10:00": "2024-03-01 23:40",
    }
    messages = [
        (offset, 0, at(received_at), payload(event_time))
        for offset, (received_at, event_time) in enumerate(event_times.items())
    ]
    data_dir = write_dataset(
        tmp_path, device_messages=messages, user_metadata=[user("u1")]
    )
    assert assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir) > 0
