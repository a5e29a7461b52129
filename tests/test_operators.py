"""Tests that compare the shared operators with plain Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.clock import hour_start
from airtally.operators.graph import page_rank, with_component
from airtally.operators.sequence import with_position_and_next_value, with_previous_row
from airtally.operators.skew import HOT_KEY_ROWS_CONF
from airtally.operators.totals import (
    compute_hourly_sums,
    compute_hourly_totals,
    compute_hourly_user_sums,
    over_quota,
)
from airtally.plans.antennas.mobility import antenna_importance
from airtally.session import session_settings
from airtally.sources.dataset import Dataset
from airtally.statements import get_statement
from airtally.streaming.usage import live_totals
from tests.compare import sort_rows, collect_rows, connect_duckdb
from tests.samples import at, event, make_df, user


@pytest.mark.parametrize("piece_length", [None, 1, 7, 1000])
def test_lag_and_lead_are_independent_of_bucket_size(spark, piece_length):
    values = {
        "many": sorted(random.Random(1).sample(range(-100, 100), 60)),
        "one": [5],
        "far": [0, 900],
    }
    df = spark.createDataFrame(
        [(key, n) for key, ns in values.items() for n in ns], "key string, n long"
    )
    bucket = F.floor(F.col("n") / piece_length) if piece_length else None
    assert collect_rows(
        with_previous_row(df, "key", ["n"], bucket).selectExpr(
            "key", "n", "previous.n AS m"
        )
    ) == sort_rows(
        [
            (key, n, previous)
            for key, ns in values.items()
            for previous, n in zip([None, *ns], ns, strict=False)
        ]
    )
    assert collect_rows(
        with_position_and_next_value(df, "key", "n", bucket)
    ) == sort_rows(
        [
            (key, n, i + 1, [*ns, None][i + 1])
            for key, ns in values.items()
            for i, n in enumerate(ns)
        ]
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled = rng.sample(range(100, 300), 200)
    edges = [(n, n + 1) for n in range(99)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(399, n) for n in range(300, 400)] + [(0, 1), (1, 0)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    labels = list(range(510))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components = with_component(
        spark.range(510), "id", spark.createDataFrame(edges, "source long, target long")
    )
    assert collect_rows(components) == list(enumerate(labels))


def reference_page_rank(nodes, edges, iterations):
    out_degree, scores = Counter(source for source, _ in edges), dict.fromkeys(
        nodes, 1 / len(nodes)
    )
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if n not in out_degree) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {n: 0.15 / len(nodes) + 0.85 * contributions[n] for n in nodes}
    return scores


@pytest.mark.parametrize(
    "edges", [[], [(0, 1), (0, 1), (0, 2), (1, 0), (2, 3), (4, 3), (5, 6), (6, 5)]]
)
def test_page_rank_with_dangling_and_isolated_nodes(spark, edges):
    edge_counts = [(*edge, count) for edge, count in Counter(edges).items()]
    weighted_edges = spark.createDataFrame(
        edge_counts, "source long, target long, weight long"
    )
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "2"}):
        scores = dict(
            collect_rows(page_rank(spark.range(8), "id", weighted_edges, steps=6))
        )
    assert scores == pytest.approx(reference_page_rank(range(8), edges, 6), rel=1e-12)


def test_antenna_importance_is_the_page_rank_of_handovers(spark, data_root):
    conn = connect_duckdb(data_root / "sf0.01")
    antennas = [
        row[0] for row in conn.execute(get_statement("antenna_zones")).fetchall()
    ]
    handovers = [
        row[1:3] for row in conn.execute(get_statement("user_handovers")).fetchall()
    ]
    scores = dict(collect_rows(antenna_importance(spark, str(data_root / "sf0.01"))))
    assert scores == pytest.approx(
        reference_page_rank(antennas, handovers, 20), rel=1e-10
    )


def test_hourly_reports_handle_shared_emails_duplicate_users_and_nulls(spark):
    shared_email = "family@example.com"
    users = make_df(
        spark,
        schemas.USER,
        *(
            user("at", 100, shared_email),
            user("over", 99, shared_email),
            user("free", None),
        ),
        *(user("twice"), user("twice"), user("void", -1)),
    )
    events = make_df(
        spark,
        schemas.LAKE_EVENT,
        *(
            event("10:00", "at", 100),
            event("10:59:59.999999", "over", 100),
            event("10:30", "free", 900),
        ),
        *(event("10:30", "twice", 60), event("10:30", "void", None, None, None)),
        *(event("10:30", "unknown", 5), event("10:30", None, 5), event(None, "at", 5)),
    )
    sums = compute_hourly_sums(events, users)
    assert collect_rows(compute_hourly_totals(sums, users), "type", "id", "value") == [
        ("antenna_bytes_total", None, None),
        ("antenna_bytes_total", "A", 1220),
        ("app_bytes_total", None, None),
        ("app_bytes_total", "CHAT", 1220),
        ("email_total_bytes", shared_email, 100),
        ("email_total_bytes", shared_email, 100),
        ("email_total_bytes", "free@example.com", 900),
        ("email_total_bytes", "twice@example.com", 120),
        ("email_total_bytes", "void@example.com", None),
    ]
    assert collect_rows(over_quota(sums, users)) == [
        (shared_email, 100, 99, at("10:00")),
        ("twice@example.com", 120, 100, at("10:00")),
    ]
    assert collect_rows(
        over_quota(compute_hourly_user_sums(events), users)
    ) == collect_rows(over_quota(sums, users))


def test_speed_and_batch_metrics_sum_to_the_same_hourly_total(spark, odd_data):
    data = Dataset(spark, odd_data)
    events = data.usage_events.read()
    users = data.user_metadata.read()
    layers = [
        live_totals(events, users),
        compute_hourly_totals(compute_hourly_sums(events, users), users),
    ]
    totals_by_type = [
        layer.groupBy(hour_start("timestamp"), "type").sum("value").drop("type")
        for layer in layers
    ]
    assert set(
        Counter(
            row for totals in totals_by_type for row in collect_rows(totals)
        ).values()
    ) == {6}
