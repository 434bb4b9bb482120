"""Evaluate the models on held-out data and check for leakage of future data."""

import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from eventmill.models import queries, segments, sql
from eventmill.monitoring.series import CONSUMER_LAG
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    event,
    run_sql,
    collect_tuples,
    write_dataset,
)


def log_loss(pairs):
    return -np.mean([math.log(prob if label else 1 - prob) for prob, label in pairs])


def test_propensity_log_loss_is_no_worse_than_conversion_rate_baseline(spark, data_dir):
    labelled = run_sql(data_dir, sql.LABELLED_REQUESTS).to_pylist()
    requests = [tuple(row.values()) for row in labelled]
    result = collect_tuples(queries.purchase_propensity_model(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result], [row[:2] for row in requests if row[3]]
    )
    probs = {request_id: prob for request_id, _, prob in result}
    assert all(0 < prob < 1 for prob in probs.values())

    train_labels = defaultdict(lambda: [0, 1])
    held_out = []
    for request_id, event_type, label, is_scored in requests:
        if label is not None and is_scored:
            held_out.append((request_id, event_type, label))
        elif label is not None:
            train_labels[event_type].append(label)
    if len(held_out) >= 500:
        baseline = log_loss(
            (np.mean(train_labels[kind]), label) for _, kind, label in held_out
        )
        assert log_loss((probs[key], label) for key, _, label in held_out) <= baseline


def test_propensity_ignores_held_out_labels_and_future_events(spark, tmp_path_factory):
    def compute_scores(label, future_events):
        train_rows = [(i, "u", at(minutes=i), i % 3 % 2) for i in range(30)]
        requests = [*train_rows, (99, "u", at(days=5), label)]
        events = [
            event("e", "u", "click"),
            event("f", "u", "view", at(days=5)),
            *future_events,
        ]
        folder = tmp_path_factory.mktemp("requests")
        data_dir = write_dataset(
            folder, feature_requests=requests, silver_events=events
        )
        return collect_tuples(queries.purchase_propensity_model(spark, data_dir))

    assert_same_rows(
        compute_scores(0, []),
        compute_scores(1, [event("g", "u", "purchase", at(days=5, seconds=1))]),
    )


def test_user_segments_have_low_within_cluster_variance(spark, data_dir):
    result = queries.user_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), data_dir, sql.USER_SEGMENT_FEATURES)
    rows = np.array(collect_tuples(result.drop("user_id"))).reshape(-1, 4)
    assert len(np.unique(rows, axis=0)) == len(np.unique(rows[:, :3], axis=0))
    if len(np.unique(rows, axis=0)) >= 100:
        log_features = np.log1p(rows[:, :3])
        labels = rows[:, 3]
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
        assert distances[np.arange(len(rows)), labels].sum() <= (points**2).sum() / 2


def test_saved_segmentation_model_handles_identical_features(spark, tmp_path):
    features = spark.range(3).select(
        "id", *(F.lit(4).alias(name) for name in segments.SEGMENT_FEATURES)
    )
    segments.fit_segments(features).save(str(tmp_path / "model"))
    predictions = segments.assign_segments(
        features, PipelineModel.load(str(tmp_path / "model"))
    )
    assert collect_tuples(predictions, "segment") == [(0,)] * 3


@pytest.fixture(scope="module")
def lag_history():
    """Generate ten hours of lag samples for three consumer groups, with random multi-minute spikes."""
    rng, rows = random.Random(3), []
    for group in ("a", "b", "c"):
        backlog, growth_rate = 0, 0
        for step in range(2_400):
            if growth_rate == 0 and rng.random() < 0.01:
                growth_rate = rng.randint(2_600, 5_000)
            backlog, growth_rate = (
                (backlog + growth_rate, growth_rate) if backlog < 90_000 else (0, 0)
            )
            value = float(backlog + rng.randrange(300))
            labels = {"consumergroup": group}
            rows.append((CONSUMER_LAG, group, labels, at(seconds=15 * step), value))
    return rows
