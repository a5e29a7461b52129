"""Tests for the models: accuracy on held-out data, absence of data leakage, and degenerate input."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.clock import timestamp_literal
from airtally.models.anomalies import unusual_user_scores
from airtally.models.breach import (
    predict_breaches,
    run_breach_prediction,
    build_breach_dataset,
)
from airtally.models.forecast import fit_daily_curves, run_forecast
from airtally.models.segments import build_app_profiles, assign_segments, fit_segments
from airtally.sources.dataset import Dataset
from airtally.statements import get_statement
from tests.compare import sort_rows, collect_rows, connect_duckdb
from tests.samples import at, event, make_df, user, write_dataset

MARCH_3, MARCH_4 = (datetime(2024, 3, day, tzinfo=UTC) for day in (3, 4))


@pytest.fixture
def sample(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.01"))


def check_segments(events, result):
    """Verify segments against recomputed profiles, centroids and distances; return the unexplained variance ratio."""
    counts = Counter(
        row for row in collect_rows(events, "id", "app") if None not in row
    )
    totals = Counter(user_id for user_id, _ in counts.elements())
    ids, event_counts, labels, distances = map(
        np.array, zip(*collect_rows(result), strict=True)
    )
    assert dict(zip(ids, event_counts, strict=True)) == {
        user_id: total for user_id, total in totals.items() if total >= 10
    }
    assert set(labels) == set(range(6))
    apps = {app for _, app in counts}
    profiles = np.array(
        [[counts[user_id, app] / totals[user_id] for app in apps] for user_id in ids]
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), labels], abs=1e-7
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-7) >= 0.95
    return np.sum(distances**2) / np.sum((profiles - profiles.mean(axis=0)) ** 2)


def test_segments_explain_variance_and_saved_model_reproduces_assignments(
    spark, sample, storage
):
    events = sample.usage_events.read()
    result = fit_segments(events, storage)
    assert check_segments(events, result) <= 0.8
    assigned = assign_segments(
        build_app_profiles(events), spark.read.parquet(f"{storage}/model")
    )
    matches = set(collect_rows(assigned, "id", "segment")) & set(
        collect_rows(result, "id", "segment")
    )
    assert len(matches) >= 0.99 * result.count()


def test_segments_are_exact_on_edge_case_data(spark, odd_data, storage):
    events = Dataset(spark, odd_data).usage_events.read()
    assert check_segments(events, fit_segments(events, storage)) <= 0.8


@pytest.mark.parametrize("events_each", [30, 60])
def test_segments_recover_six_clusters_from_many_apps(spark, storage, events_each):
    apps = np.random.default_rng(events_each).integers(100, size=(600, events_each))
    rows = [
        event(None, f"{n % 6}-{n}", app=f"{n % 6}-{app}")
        for n, user_apps in enumerate(apps)
        for app in user_apps
    ]
    events = make_df(spark, schemas.LAKE_EVENT, *rows)
    result = fit_segments(events, storage)
    assert check_segments(events, result) <= 0.8
    assert (
        len(
            {
                (user_id[0], segment)
                for user_id, segment in collect_rows(result, "id", "segment")
            }
        )
        == 6
    )


def test_fewer_profiles_than_segments(spark, storage):
    rows = [
        event(None, user_id, app=app)
        for user_id, app in (("u1", "CHAT"), ("u2", "CHAT"), ("u3", ""))
    ] * 10
    result = collect_rows(
        fit_segments(
            make_df(spark, schemas.LAKE_EVENT, *rows, event(None, "rare")), storage
        )
    )
    assert [(row[0], row[3]) for row in result] == [
        ("u1", 0.0),
        ("u2", 0.0),
        ("u3", 0.0),
    ]
    assert result[0][2] == result[1][2] != result[2][2]


def test_forecast_beats_the_baseline_and_reports_both_errors(spark, sample, storage):
    forecast = collect_rows(
        run_forecast(sample.antenna_readings.read(), MARCH_4, storage)
    )
    assert set(Counter(row[0] for row in forecast).values()) == {24}
    predicted, actual, baseline = np.array(
        [row[2:] for row in forecast if row[3] is not None]
    ).T
    errors = np.abs(predicted - actual).mean(), np.abs(baseline - actual).mean()
    assert errors[0] <= 0.7 * errors[1]
    reported = collect_rows(
        spark.read.parquet(f"{storage}/quality"), "predicted_error", "baseline_error"
    )
    assert reported == [pytest.approx(errors)]


def test_forecast_does_not_leak_target_day_readings(sample):
    readings = sample.antenna_readings.read()
    modified = readings.withColumn(
        "value",
        F.when(
            F.col("timestamp") < timestamp_literal(MARCH_4), F.col("value")
        ).otherwise(9),
    )
    curves = [
        collect_rows(fit_daily_curves(df, MARCH_4)) for df in (readings, modified)
    ]
    assert [row[2] for row in curves[0]] == pytest.approx(
        [row[2] for row in curves[1]], rel=1e-12
    )


def test_forecast_from_a_single_valid_reading(spark, storage):
    before = at("2024-03-03 23:59:59")
    during = at("2024-03-04 00:00")
    counts = [
        (before, "A", 6),
        (before, "A", -1),
        (before, "A", None),
        (before, None, 9),
        (None, "A", 9),
    ]
    counts += [
        (during, "A", 1),
        (during, "A", 2),
        (during, "new", 5),
        (before, "idle", 0),
    ]
    readings = make_df(
        spark,
        schemas.ANTENNA_READING,
        *((t, antenna_id, "devices_count", n) for t, antenna_id, n in counts),
    )
    assert collect_rows(run_forecast(readings, MARCH_4, storage)) == [
        (
            antenna_id,
            during + timedelta(hours=hour),
            level,
            1.5 if (antenna_id, hour) == ("A", 0) else None,
            level,
        )
        for antenna_id, level in (("A", 6.0), ("idle", 0.0))
        for hour in range(24)
    ]


def test_breach_model_meets_holdout_auc_without_leakage(
    spark, sample, data_root, storage
):
    events = sample.usage_events.read()
    users = sample.user_metadata.read()
    predictions = collect_rows(run_breach_prediction(events, users, MARCH_3, storage))
    expected = connect_duckdb(data_root / "sf0.01").execute(
        f"""SELECT id, hour_start, quota, sum(bytes) FILTER (minute("timestamp") < 20) AS early, sum(bytes) > quota
            FROM ({get_statement("metered_events")}) JOIN ({get_statement("largest_quotas")}) USING (id)
            WHERE hour_start >= '2024-03-03' GROUP BY id, hour_start, quota HAVING early <= quota"""
    )
    assert [row[:5] for row in predictions] == sort_rows(expected.fetchall())
    breached, probability = (
        np.array([row[column] for row in predictions]) for column in (4, 5)
    )
    auc = (np.sign(probability[breached, None] - probability[~breached]).mean() + 1) / 2
    assert auc >= 0.7
    assert spark.read.parquet(
        f"{storage}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)

    model = LogisticRegressionModel.load(f"{storage}/model/version=1")
    early_events = [event("09:40", used=30), event("10:19:59", used=50)]
    probabilities = [
        collect_rows(
            predict_breaches(
                model,
                build_breach_dataset(df, make_df(spark, schemas.USER, user("u1"))),
            ),
            "probability",
        )
        for df in (
            make_df(spark, schemas.LAKE_EVENT, *early_events, *later_events)
            for later_events in ([], [event("10:20", used=999)])
        )
    ]
    assert len(probabilities[0]) == 1
    assert probabilities[0] == probabilities[1]


@pytest.mark.parametrize(
    "split", ["1990-01-01", "2024-02-29 23:00"], ids=["no history", "odd history"]
)
def test_breach_probabilities_are_always_defined(spark, odd_data, storage, split):
    data = Dataset(spark, odd_data)
    start = at(split).replace(tzinfo=UTC)
    predictions = run_breach_prediction(
        data.usage_events.read(), data.user_metadata.read(), start, storage
    )
    probabilities = collect_rows(predictions, "probability")
    assert probabilities
    assert all(0 <= probability <= 1 for (probability,) in probabilities)


def test_injected_anomalies_are_flagged_with_the_correct_reason(spark, tmp_path):
    normal = [
        event(f"1{n % 3}:{n:02}", f"u{i}", 900 + 10 * i)
        for i in range(100)
        for n in range(5 + i % 4)
    ]
    anomalies = {
        "hog": [event("10:00", "hog", 10**9)],
        "clone": [
            event(f"1{n % 8}:00", "clone", 100, f"antenna {n}") for n in range(24)
        ],
        "stuck": [event("10:00", "stuck", 1)] * 500,
    }
    edge_cases = [
        event(None),
        event("10:00", None),
        event("10:00", "void", None, None, None),
        event("10:00", "u0", -9999),
    ]
    rows = [*normal, *edge_cases, *(row for rows in anomalies.values() for row in rows)]
    data_dir = write_dataset(
        tmp_path,
        usage_events=rows,
        user_metadata=[user("u1", 0), user("u2"), user("u3", None)],
    )
    scores = unusual_user_scores(spark, data_dir)
    assert scores.filter("score >= 0").count() == 104
    expected = [("clone", "antennas"), ("hog", "volume"), ("stuck", "event_rate")]
    assert collect_rows(scores.filter("unusual"), "id", "reason") == expected
