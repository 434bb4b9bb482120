"""Example-based tests for counter rates, alerts, run history analysis and their settings."""

import math
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eventmill.functions.times import MINUTE
from eventmill.monitoring import alerts, series
from eventmill.monitoring.service_levels import build_metric_snapshots
from eventmill.sources.datasets import load
from eventmill.validation import history
from tests.support import assert_same_rows, at, create_df, collect_tuples


@pytest.fixture
def samples(spark):
    """Return a factory that builds samples at 15-second intervals from per-series value lists."""

    def create_samples(metric, **values_by_series):
        rows = [
            (
                metric,
                series_id,
                {"consumergroup": "g"},
                at(seconds=15 * step),
                float(value),
            )
            for series_id, values in values_by_series.items()
            for step, value in enumerate(values)
        ]
        return create_df(spark, "metric_samples", rows)

    return create_samples


def test_counter_reset_uses_new_value_as_increase(samples):
    counter = series.select_samples(samples(series.MESSAGES_IN, a=[100, 130, 15]))
    rates = collect_tuples(
        series.counter_rates(counter, {"rate": MINUTE}), "tick", "rate"
    )
    assert rates == [
        (at(seconds=15 * n), rate) for n, rate in enumerate([2, 1.5, 1.5, 1.5, 1], 1)
    ]


def test_lag_alert_fires_on_ninth_tick_above_threshold(samples):
    lag = samples(series.CONSUMER_LAG, a=[50_000, *[50_001] * 8, math.nan, 0])
    states = [
        state
        for _, state in collect_tuples(
            alerts.HIGH_LAG.states(lag), "tick", "alert_state"
        )
    ]
    assert states == ["pending"] * 8 + ["firing"]


def test_alert_rule_settings_can_be_overridden(samples):
    hold = timedelta(seconds=20)
    rule = replace(
        alerts.HIGH_LAG, name="Q", metric="jobs", threshold=5, hold=hold, severity="low"
    )
    incidents = alerts.incidents(samples("jobs", a=[6, 6, 0, 6, 6, 6, 0]), [rule])
    assert collect_tuples(incidents) == [
        ("Q", "g", at(seconds=45), at(seconds=75), at(seconds=90), "low")
    ]


@pytest.mark.parametrize("rule", alerts.ALERT_RULES, ids=lambda rule: rule.name)
def test_breaches_are_independent_of_block_size(spark, rough_data_dir, rule):
    df = load(spark, rough_data_dir, "metric_samples")
    small_block_rule = replace(rule, grid=series.TimeGrid(block=timedelta(seconds=307)))
    assert_same_rows(
        collect_tuples(small_block_rule.breaches(df)), collect_tuples(rule.breaches(df))
    )


def test_snapshot_defaults_to_first_series_and_supports_sum(samples):
    lag = samples(series.CONSUMER_LAG, b=[5], a=[2])
    assert set(collect_tuples(build_metric_snapshots(lag), "kafka_lag")) == {(2.0,)}
    assert set(
        collect_tuples(build_metric_snapshots(lag, across_series=F.sum), "kafka_lag")
    ) == {(7.0,)}


def test_regression_baselines_span_block_boundaries(spark, rough_data_dir):
    runs = load(spark, rough_data_dir, "run_history")
    assert collect_tuples(
        history.detect_regressions(runs, runs_per_block=11)
    ) == collect_tuples(history.detect_regressions(runs))


def test_capacity_estimate_requires_two_distinct_lags_and_positive_slope(spark):
    points = {
        "rising": [(0.0, 1.0), (100.0, 1.5)],
        "falling": [(0.0, 1.5), (100.0, 1.0)],
        "one_lag": [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)],
    }
    rows = [
        (name, "", 1.0, latency, lag, "SUCCESS")
        for name in points
        for lag, latency in points[name]
    ]
    assert_same_rows(
        collect_tuples(
            history.fit_capacity_model(create_df(spark, "run_history", rows))
        ),
        [
            ("rising", 2, 1.0, 0.005, 200.0),
            ("falling", 2, 1.5, -0.005, None),
            ("one_lag", 3, None, None, None),
        ],
    )
