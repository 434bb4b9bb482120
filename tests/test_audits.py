"""Test the traffic, sender and deployment audit reports against hand-computed results."""

import math

import pytest

from eventmill.features.audits import event_type_drift
from eventmill.ingest import queries as ingest
from eventmill.quality.queries import sender_clock_audit
from eventmill.validation.queries import deployment_error_budget
from tests.support import (
    START,
    at,
    event,
    create_df,
    to_epoch_millis,
    payload,
    collect_tuples,
    write_dataset,
)


def test_imbalance_equals_partition_count_for_single_hot_partition(spark, tmp_path):
    balanced_messages = [(partition, 0, at(), None) for partition in range(8)]
    skewed_messages = [(3, offset, at(hours=1), None) for offset in range(1, 6)]
    data_dir = write_dataset(
        tmp_path, topic_messages=balanced_messages + skewed_messages
    )
    balance_df = ingest.partition_load_balance(spark, data_dir)
    assert collect_tuples(
        balance_df, "hour_start", "partitions", "busiest_partition", "imbalance"
    ) == [
        (at(), 8, 0, 1.0),
        (at(hours=1), 8, 3, 8.0),
    ]


def compute_daily_drift(spark, *daily_counts):
    """Return ``(drift, drifted)`` for each day, given its ``(views, clicks)`` counts."""
    rows = [
        event("e", event_type=event_type, time=at(days=day))
        for day, (views, clicks) in enumerate(daily_counts)
        for event_type in ["view"] * views + ["click"] * clicks
    ]
    drift_df = event_type_drift(create_df(spark, "silver_events", rows))
    return [
        row[1:] for row in collect_tuples(drift_df, "ingest_date", "drift", "drifted")
    ]


def test_unchanged_distribution_has_no_drift_at_any_volume(spark):
    assert compute_daily_drift(spark, (10, 0), (10, 0), (10, 0)) == [
        (None, False),
        (0, False),
        (0, False),
    ]
    assert compute_daily_drift(spark, (300, 100), (3, 1), (600, 200))[1:] == [
        (0, False),
        (0, False),
    ]


def test_drift_is_flagged_only_with_sufficient_sample_size(spark):
    expected_drift = pytest.approx(math.log(3))
    assert compute_daily_drift(spark, (300, 100), (100, 300))[1] == (
        expected_drift,
        True,
    )
    assert compute_daily_drift(spark, (300, 100), (1, 3))[1] == (expected_drift, False)


def test_invalid_event_is_reported_with_first_valid_retry(spark, tmp_path):
    payloads = [
        payload("e", None),
        payload("e"),
        payload("e"),
        payload("f"),
        payload("g", None),
    ]
    messages = [
        (0, offset, at(seconds=offset), body) for offset, body in enumerate(payloads)
    ]
    recovery_df = ingest.broken_event_recovery(
        spark, write_dataset(tmp_path, topic_messages=messages)
    )
    actual = collect_tuples(recovery_df, "event_id", "deliveries", "repaired_at")
    assert actual == [("e", 3, at(seconds=1)), ("g", 1, None)]


def test_rejection_trend_reports_hourly_count_and_rate_per_reason(spark, tmp_path):
    payloads = [payload("e"), payload("f", None), payload("g", None, "signup"), b"cut"]
    messages = [
        (0, offset, at(seconds=offset), body) for offset, body in enumerate(payloads)
    ]
    trend_df = ingest.message_rejection_trend(
        spark, write_dataset(tmp_path, topic_messages=messages)
    )
    assert collect_tuples(trend_df, "reason", "messages", "share") == [
        ("invalid_event_type", 1, 0.25),
        ("missing_user_id", 2, 0.5),
        ("unreadable", 1, 0.25),
    ]


def test_clock_audit_classifies_invalid_timestamps(spark, tmp_path):
    timestamps = [
        to_epoch_millis(START),
        to_epoch_millis(START) // 1000,
        to_epoch_millis(START) // 1000,
        None,
        5,
    ]
    events = [
        ("e", "u", "view", timestamp, None, START, None) for timestamp in timestamps
    ]
    audit_df = sender_clock_audit(spark, write_dataset(tmp_path, silver_events=events))
    fault_counts = collect_tuples(audit_df, "fault", "row_count")
    assert fault_counts == [("implausible", 1), ("missing", 1), ("seconds", 2)]


def test_one_failure_in_twenty_runs_exhausts_seven_day_error_budget(spark, tmp_path):
    statuses_by_day = {
        1: ["FAILED"] + ["SUCCESS"] * 9,
        7: ["SUCCESS"] * 10,
        8: ["SUCCESS"],
    }
    history = [
        ("site", f"2025-01-0{day}T12:00:00", 1.0, 1.0, 1.0, status)
        for day, statuses in statuses_by_day.items()
        for status in statuses
    ]
    budget_df = deployment_error_budget(
        spark, write_dataset(tmp_path, run_history=history)
    )
    assert [
        used for _, used in collect_tuples(budget_df, "run_date", "budget_used")
    ] == [2.0, 1.0, 0.0]
