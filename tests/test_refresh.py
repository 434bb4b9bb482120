"""Tests for the quality gates, the hourly refresh and its underlying incremental jobs."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from eventmill.features.snapshot import CHECKPOINT_PROPERTY, materialize
from eventmill.features.view import USER_ACTIVITY
from eventmill.functions.times import time_literal
from eventmill.gold.counts import backfill_minute_counts
from eventmill.gold.users import apply_load, incremental_table, user_metrics
from eventmill.ingest.bronze import append_to_bronze, rebuild_silver
from eventmill.ingest.contract import enforce_contract
from eventmill.ingest.decode import decode_json
from eventmill.plans.lakehouse import Lakehouse
from eventmill.plans.refresh import hourly_refresh, refresh
from eventmill.quality import gate
from eventmill.sources.datasets import load
from eventmill.sources.tables import Batch
from tests.support import START, at, event, create_df, payload, collect_tuples


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, tmp_path)


@pytest.fixture
def silver(spark):
    return lambda *rows: create_df(spark, "silver_events", rows)


@pytest.mark.parametrize(
    ("rows", "status", "failure"),
    [
        ([], "passed", None),
        ([event("e", user_id="", event_type=None)], "passed", None),
        ([event("e", event_type="View")], "warned", "invalid_event_type"),
        ([event("e", user_id=None, event_type="signup")], "blocked", "null_user_id"),
    ],
)
def test_quality_gate_and_acceptance_check_results(
    spark, lake, silver, rows, status, failure
):
    lake.silver.append(silver(*rows))
    try:
        result = gate.run_gate(spark, lake.silver.folder.root)
        assert status != "blocked"
    except gate.GateBlockedError as error:
        result = error.result
    assert result.status == status
    assert (
        gate.acceptance_check(spark, lake.silver.folder.root).first().failure == failure
    )


def test_missing_table_is_skipped_but_fails_acceptance_check(spark, lake):
    path = lake.silver.folder.root
    assert gate.run_gate(spark, path).status == "skipped"
    assert hourly_refresh(spark, path, lake.serving, START).status == "skipped"
    assert collect_tuples(gate.acceptance_check(spark, path)) == [
        (*[None] * 4, "unreadable", "FAILED")
    ]


def test_corrupt_table_raises_and_fails_acceptance_check(spark, lake, silver, tmp_path):
    lake.silver.append(silver(event("e")))
    for path in tmp_path.glob("silver/data/*/*.parquet"):
        path.write_bytes(b"deliberately corrupted for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        gate.run_gate(spark, lake.silver.folder.root)
    assert (
        gate.acceptance_check(spark, lake.silver.folder.root).first().failure
        == "unreadable"
    )


def test_gate_enforces_custom_rule(silver):
    rules = [
        *gate.GATE_RULES,
        gate.QualityRule("no_time", "critical", "event_time IS NULL"),
    ]
    with pytest.raises(gate.GateBlockedError, match="'no_time': 1"):
        gate.enforce_gate(silver(event("e", time=None)), rules)


@pytest.mark.parametrize(
    ("count", "age", "verdicts"),
    [
        (100, timedelta(minutes=10), (False, True)),
        (101, timedelta(minutes=10, microseconds=1), (True, False)),
        (101, timedelta(microseconds=-1), (True, False)),
    ],
)
def test_volume_and_freshness_thresholds(silver, count, age, verdicts):
    checks = gate.volume_and_freshness(
        silver(*[event("e")] * count), time_literal(START + age)
    )
    assert collect_tuples(checks, "volume_ok", "fresh_ok") == [verdicts] * 2


def test_blocked_refresh_writes_nothing(lake, silver, tmp_path):
    with pytest.raises(gate.GateBlockedError):
        refresh(silver(event("e"), event("f", user_id=None)), lake.serving, START)
    assert not list(tmp_path.iterdir())


def test_refresh_can_be_retried_after_failed_step(lake, silver, monkeypatch):
    events = silver(
        event("e", "a", "purchase"), event("f", "b", time=at(days=-1, microseconds=-1))
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(lake.serving.features, "publish", None)
        refresh(events, lake.serving, START)
    for _ in range(2):
        refresh(events, lake.serving, START)
        serving_rows = collect_tuples(lake.serving.read().drop("last_active"))
        assert serving_rows == [("a", 1, 1, "purchase", START), ("b", 1, 0, None, None)]


def test_materialize_resumes_from_checkpoint(lake, silver):
    snapshot = lake.serving.features
    materialize(silver(event("e", "early")), snapshot, end=at(hours=1))
    later_events = silver(
        event("f", "missed", time=at(minutes=59)),
        event("g", "on_the_start", time=at(hours=1)),
        event("h", "too_new", time=at(hours=2, microseconds=1)),
    )
    materialize(later_events, snapshot, end=at(hours=2))
    assert collect_tuples(snapshot.read(), "user_id") == [("early",), ("on_the_start",)]
    materialize(later_events, snapshot, end=at(hours=1), lookback=timedelta(hours=2))
    assert collect_tuples(snapshot.read(), "user_id") == [
        ("early",),
        ("missed",),
        ("on_the_start",),
    ]
    assert snapshot.version().noted_time(CHECKPOINT_PROPERTY) == at(hours=2)


def test_materialize_keeps_existing_row_on_tie(lake, silver):
    for event_type in ("click", "view"):
        materialize(
            silver(event("e", event_type=event_type)), lake.serving.features, START
        )
    assert collect_tuples(lake.serving.features.read(), "event_type") == [("click",)]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"features": ("colour",)}, "lacks"),
        ({"event_time": "timestamp_ms"}, "not timestamp"),
    ],
)
def test_feature_view_validates_source_schema(silver, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(USER_ACTIVITY, **change).latest(silver())


def test_incremental_loads_match_full_rebuild(spark, tmp_path, rough_data_dir):
    events = load(spark, rough_data_dir, "silver_events")
    gold = incremental_table(spark, tmp_path)
    in_first_load = F.col("ingestion_timestamp") < START
    with pytest.raises(ValueError, match="load 1 must be applied"):
        apply_load(events.filter(~in_first_load), gold, 2)
    for load_number in (1, 2, 1, 2):
        apply_load(
            events.filter(in_first_load if load_number == 1 else ~in_first_load),
            gold,
            load_number,
        )
    assert collect_tuples(gold.read().drop("last_load")) == collect_tuples(
        user_metrics(events)
    )


def test_backfill_overwrites_only_affected_minutes(lake, silver):
    gold = lake.minute_counts
    backfill_minute_counts(silver(event("e"), event("f", time=at(minutes=1))), gold)
    backfill_minute_counts(silver(*[event("f", "u", "click", at(minutes=1))] * 2), gold)
    counts = collect_tuples(gold.read().drop("window_end"))
    assert counts == [(at(), "view", 1), (at(minutes=1), "click", 2)]


def test_batch_load_is_idempotent(spark, lake):
    payloads = [
        payload("e"),
        payload("e", "retry"),
        payload("f", None),
        payload(None),
        b"{",
    ]
    messages = create_df(
        spark, "topic_messages", [(0, n, START, p) for n, p in enumerate(payloads)]
    )
    for _ in range(2):
        assert lake.load(messages, Batch("test", 1)).status == "passed"
    assert lake.bronze.read().count() == 5
    assert collect_tuples(lake.silver.read(), "event_id", "user_id") == [
        ("e", "u"),
        ("f", None),
    ]
    assert collect_tuples(lake.anonymous_events.read(), "event_id") == [("f",)]
    rejected_rows = collect_tuples(
        lake.refused_messages.read(), "msg_offset", "payload", "reason"
    )
    assert rejected_rows == [
        (3, payload(None), "missing_event_id"),
        (4, b"{", "unreadable"),
    ]


def test_rebuild_reads_only_requested_dates_and_prefers_valid_retry(spark, lake):
    payloads = [
        payload("old"),
        payload("e", None),
        payload("e", "fixed"),
        payload("new"),
    ]
    rows = [(0, day, at(days=day), body) for day, body in enumerate(payloads)]
    append_to_bronze(create_df(spark, "topic_messages", rows), lake.bronze)
    dates = date(2025, 3, 10), date(2025, 3, 11)
    rebuild_silver(lake.bronze, lake.silver, lake.invalid_messages, *dates)
    assert collect_tuples(lake.silver.read(), "event_id", "user_id", "deliveries") == [
        ("e", "fixed", 2)
    ]
    invalid_rows = collect_tuples(lake.invalid_messages.read(), "msg_offset", "reasons")
    assert invalid_rows == [(1, ["missing_user_id"])]


def test_accepted_and_quarantined_counts_sum_to_input_count(
    spark, lake, rough_data_dir
):
    messages = load(spark, rough_data_dir, "topic_messages")
    enforce_contract(decode_json(messages), lake.silver, lake.invalid_messages)
    assert (
        lake.silver.read().count() + lake.invalid_messages.read().count()
        == messages.count()
    )
    assert lake.silver.read().filter("metadata IS NULL").isEmpty()
