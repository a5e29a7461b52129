"""Tests that compare report output with manually calculated results."""

from datetime import date

import pytest

from airtally.catalog import QUERIES
from tests.compare import collect_rows
from tests.samples import at, event, payload, user, write_dataset


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, **tables: collect_rows(
        QUERIES[name](spark, write_dataset(tmp_path, **tables))
    )


def test_retention_ignores_reset_clocks_and_unknown_ids(result_of):
    events = [
        event("2000-01-01", "u1", 9),
        event("2024-03-01", "u1", 1),
        event("2024-03-03", "u1", 2),
    ]
    events += [
        event("2024-03-01 23:59", "u2", 4),
        event("2024-03-02", "u3", None),
        event("2024-03-01", "U1", 50),
    ]
    assert result_of(
        "user_retention",
        usage_events=events,
        user_metadata=map(user, ["u1", "u1", "u2", "u3"]),
    ) == [
        (date(2024, 3, 1), 0, 2, 5, 1.0),
        (date(2024, 3, 1), 2, 1, 2, 0.5),
        (date(2024, 3, 2), 0, 1, 0, 1.0),
    ]


def test_clock_faults_apply_drift_tolerance_and_limit(result_of):
    def make_messages_received_at_ten(*payload_args):
        return [
            (offset, 0, at("10:00"), payload(*args))
            for offset, args in enumerate(payload_args)
        ]

    device_messages = make_messages_received_at_ten(
        ("10:00:05", "fine", 1), ("10:01", "fast", 2), ("2000-01-01", "reset", 4)
    )
    drift_messages = make_messages_received_at_ten(
        ("10:01:00.001", "far", 8), ("10:00:06", "far", 16), ("09:00", "far", 32)
    )
    assert result_of(
        "device_clock_faults",
        device_messages=device_messages,
        drift_messages=drift_messages,
    ) == [
        ("far", 3, 2, 24, 60.001, True, 0, 0),
        ("fast", 1, 1, 2, 60.0, False, 0, 0),
        ("reset", 1, 0, 0, None, False, 1, 4),
    ]


def test_rebuilt_totals_count_event_once_per_matching_user_row(result_of):
    events = [
        event("10:04:59", "u1", 3),
        event("10:00", "u2", 10, "B"),
        event("10:05", "u2", None),
    ]
    events.append(event("10:00", "stranger"))
    assert result_of(
        "live_totals_rebuild",
        usage_events=events,
        user_metadata=map(user, ["u1", "u1", "u2"]),
    ) == [
        (at("10:00"), "A", 6, "antenna_bytes_total"),
        (at("10:00"), "B", 10, "antenna_bytes_total"),
        (at("10:00"), "CHAT", 16, "app_bytes_total"),
        (at("10:00"), "u1", 6, "user_bytes_total"),
        (at("10:00"), "u2", 10, "user_bytes_total"),
        (at("10:05"), "A", None, "antenna_bytes_total"),
        (at("10:05"), "CHAT", None, "app_bytes_total"),
        (at("10:05"), "u2", None, "user_bytes_total"),
    ]


def test_false_quota_alarms_report_cause(result_of):
    events = [
        event("10:00", "twice", 60),
        *2 * [event("10:00", "resent", 100)],
        *2 * [event("10:00", "over", 101)],
    ]
    users = [
        user(user_id, email=None) for user_id in ("twice", "twice", "resent", "over")
    ]
    assert result_of(
        "false_quota_alarms", usage_events=events, user_metadata=users
    ) == [
        ("resent", at("10:00"), None, 100, 200, 100, "repeated_events"),
        ("twice", at("10:00"), None, 100, 120, 60, "repeated_user"),
    ]


def test_antenna_registry_faults_are_classified(result_of):
    antennas = [
        ("ok", "P"),
        ("idle", "P"),
        ("lost", None),
        ("two", "P"),
        ("two", "Q"),
        ("copy", "P"),
        ("copy", "P"),
    ]
    events = [
        event("10:00", antenna="ok"),
        event("10:00", used=7, antenna="new"),
        event("10:00", antenna=None),
    ]
    tables = {
        "antenna_metadata": antennas,
        "usage_events": events,
        "antenna_readings": [(at("10:00"), "copy", "m", 1)],
    }
    assert result_of("antenna_registry_faults", **tables) == [
        ("copy", "repeated", 2, 1, 0, 0, 1),
        ("idle", "unused", 1, 1, 0, 0, 0),
        ("lost", "no_location", 1, 0, 0, 0, 0),
        ("new", "unregistered", 0, 0, 1, 7, 0),
        ("two", "several_locations", 2, 2, 0, 0, 0),
    ]


def test_plan_utilisation_counts_idle_users_and_only_strict_breaches(result_of):
    events = [
        event("10:00", "u1", 70),
        event("10:59", "u1", 60),
        event("11:00", "u1", 100),
        event("10:00", "big", 200),
    ]
    users = [
        user("u1"),
        user("idle"),
        user("big"),
        user("big", 500),
        user("free", None),
    ]
    assert result_of(
        "quota_plan_utilisation", usage_events=events, user_metadata=users
    ) == [
        (100, 2, 1, 1, 2, 1, 230, 30),
        (500, 1, 1, 0, 1, 0, 200, 0),
    ]
