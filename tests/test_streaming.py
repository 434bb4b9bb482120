"""Tests for streaming queries: watermarks, restarts, batch retries and failures."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from eventmill.events import ARRIVAL_ORDER
from eventmill.functions.times import EPOCH
from eventmill.ingest.decode import decode_json
from eventmill.monitoring.alerts import HIGH_LAG
from eventmill.monitoring.series import CONSUMER_LAG
from eventmill.sources.datasets import load
from eventmill.sources.replay import Replay
from eventmill.sources.tables import Batch, Table
from eventmill.streaming import queries, runner, sql, watch
from eventmill.streaming.alerts import AlertNotifier
from eventmill.streaming.job import IngestJob
from eventmill.streaming.sessions import SessionTracker
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    at,
    create_df,
    payload,
    run_sql,
    get_query_sql_params,
    collect_tuples,
    write_dataset,
)


@pytest.fixture
def crashing_writes(monkeypatch):
    """Fail once per table after it commits the second batch, and restart the query each time."""
    original_publish = Table.publish
    crashed_tables = set()

    def publish_then_crash(table, staged, retired, schema, batch=None, *args, **kwargs):
        original_publish(table, staged, retired, schema, batch, *args, **kwargs)
        if (
            batch is not None
            and batch.number == 1
            and table.folder.root not in crashed_tables
        ):
            crashed_tables.add(table.folder.root)
            raise OSError("planned crash")

    def drain_with_restarts(*args, **kwargs):
        while True:
            try:
                return runner.drain(*args, **kwargs)
            except StreamingQueryException as error:
                if "planned crash" not in str(error):
                    raise

    monkeypatch.setattr(Table, "publish", publish_then_crash)
    monkeypatch.setattr(queries, "drain", drain_with_restarts)
    yield
    assert crashed_tables


def assert_counts_within(bounds_sql, result, data_dir, count_col="event_count"):
    rows = collect_tuples(result, "window_start", "event_type", count_col)
    actual_counts = {
        (window_start, event_type): count for window_start, event_type, count in rows
    }
    assert len(actual_counts) == len(rows)
    for bounds in run_sql(data_dir, bounds_sql).to_pylist():
        key = (bounds["window_start"], bounds["event_type"])
        assert bounds["at_least"] <= actual_counts.pop(key, 0) <= bounds["at_most"], key
    assert not actual_counts


@pytest.mark.usefixtures("crashing_writes")
@pytest.mark.parametrize(("query", "statement"), get_query_sql_params((queries, sql)))
def test_crashes_between_writes_do_not_affect_results(
    spark, rough_data_dir, query, statement
):
    assert_matches_sql(query(spark, rough_data_dir), rough_data_dir, statement)


@pytest.mark.usefixtures("crashing_writes")
def test_retried_batch_of_closed_windows_preserves_state(spark, rough_data_dir):
    result = queries.stream_gold_minute_counts(spark, rough_data_dir)
    assert_counts_within(sql.MINUTE_COUNT_BOUNDS, result, rough_data_dir)


def test_minute_counts_drop_only_late_messages(spark, data_dir):
    result = queries.stream_gold_minute_counts(spark, data_dir)
    assert_counts_within(sql.MINUTE_COUNT_BOUNDS, result, data_dir)


def test_deduplicated_counts_include_on_time_events_exactly_once(spark, data_dir):
    result = queries.stream_gold_dedup_counts(spark, data_dir)
    assert_counts_within(sql.DEDUPLICATED_COUNT_BOUNDS, result, data_dir)


def test_job_restart_does_not_lose_or_duplicate_events(spark, data_dir):
    result = queries.stream_silver_gold_restart(spark, data_dir)
    silver_counts = result.filter("silver_count > 0")
    gold_counts = result.filter("gold_count > 0")
    assert_matches_sql(
        silver_counts.drop("gold_count"), data_dir, sql.SILVER_ROWS_PER_MINUTE
    )
    assert_counts_within(sql.MINUTE_COUNT_BOUNDS, gold_counts, data_dir, "gold_count")


def test_job_resumes_after_stopping_mid_batch(spark, workspace, rough_data_dir):
    messages = load(spark, rough_data_dir, "topic_messages")
    topic = Replay(messages, workspace.path("topic"), batches=6).release()
    tables = [workspace.table(name) for name in ("silver", "gold", "quarantine")]
    job = IngestJob(
        *tables, workspace.path("checkpoints"), interval=None, wall_clock=True
    )
    for query in job.start(topic.stream()).values():
        runner.await_first_batch([query])
        query.stop()
    assert job.silver.version().number < 6
    job.run(topic.stream())
    decoded_df = decode_json(messages)
    expected_ids = decoded_df.select("event_id").dropna().distinct()
    assert collect_tuples(job.silver.read(), "event_id") == collect_tuples(expected_ids)
    last_arrival = max(collect_tuples(messages, "broker_time"))
    assert min(collect_tuples(job.silver.read(), "ingestion_timestamp")) > last_arrival
    assert (
        job.quarantine.read().count() == decoded_df.filter("event_id IS NULL").count()
    )
    assert_counts_within(sql.MINUTE_COUNT_BOUNDS, job.gold.read(), rough_data_dir)


def test_job_stops_all_queries_when_one_sink_fails(spark, workspace):
    messages = create_df(spark, "topic_messages", [(0, 0, at(), payload("e"))])
    silver = workspace.store(
        "silver", spark.sql("SELECT 'x' AS event_id, 1 AS user_id")
    )
    gold = workspace.table("gold")
    quarantine = workspace.table("quarantine")
    job = IngestJob(silver, gold, quarantine, workspace.path("checkpoints"))
    with pytest.raises(StreamingQueryException, match="SchemaChangeError"):
        job.run(Replay(messages, workspace.path("topic")).release().stream())
    assert not spark.streams.active


def test_replay_preserves_arrival_order_and_respects_max_rows(
    spark, workspace, rough_data_dir
):
    messages = load(spark, rough_data_dir, "topic_messages")
    batches = []
    replay = Replay(messages, workspace.path("topic"), max_rows=60).release()
    runner.drain(
        replay.stream(),
        lambda batch_df, _: batches.append(
            sorted(collect_tuples(batch_df, *ARRIVAL_ORDER))
        ),
        workspace.path("checkpoint"),
        interval=timedelta(milliseconds=10),
    )
    assert max(map(len, batches)) <= 60
    assert sum(batches, []) == sorted(collect_tuples(messages, *ARRIVAL_ORDER))


def write_message_file(input_dir, name, *positions):
    """Write a Parquet file of messages from (partition, offset, arrival second) tuples."""
    input_dir.mkdir(exist_ok=True)
    rows = [
        (partition, offset, at(seconds=second), b"{}")
        for partition, offset, second in positions
    ]
    pq.write_table(
        create_arrow_table("topic_messages", rows), input_dir / f"{name}.parquet"
    )


def test_first_message_at_unix_epoch_is_counted(spark, tmp_path):
    payloads = [payload("first", time=EPOCH), payload("second")]
    messages = [
        (0, offset, at(seconds=offset), body) for offset, body in enumerate(payloads)
    ]
    data_dir = write_dataset(tmp_path, topic_messages=messages)
    counts = queries.stream_gold_dedup_counts(spark, data_dir)
    assert collect_tuples(counts) == [(EPOCH, "view", 1)]


def test_partition_stall_is_recorded_while_ongoing_and_closed_on_resume(
    spark, workspace
):
    stalls = watch.get_stall_table(spark, workspace.path("stalls"))
    sink = watch.stall_sink(stalls, workspace.table("heads"))

    def process_batch(batch_id, *arrivals):
        rows = [
            (partition, minute, at(minutes=minute), None)
            for partition, minute in arrivals
        ]
        sink(create_df(spark, "topic_messages", rows), Batch("test", batch_id))
        return collect_tuples(stalls.read(), "partition_id", "stalled_at", "resumed_at")

    assert process_batch(0, (0, 0), (1, 9)) == []
    assert process_batch(1, (1, 10)) == [(0, at(minutes=10), None)]
    assert process_batch(2, (0, 12)) == [(0, at(minutes=10), at(minutes=12))]


def test_sessions_match_reference_sql_across_many_micro_batches(
    spark, workspace, rough_data_dir
):
    tracker = SessionTracker.under(spark, workspace.root)
    topic = Replay(
        load(spark, rough_data_dir, "topic_messages"), workspace.path("in"), batches=7
    )
    runner.drain(
        decode_json(topic.release().stream()),
        tracker.write,
        workspace.path("checkpoint"),
    )
    assert_matches_sql(tracker.sessions(), rough_data_dir, sql.STREAM_USER_SESSIONS)


def test_late_event_merges_sessions_and_closed_sessions_are_evicted(spark, workspace):
    tracker = SessionTracker.under(spark, workspace.root)
    for batch_id, (event_minute, arrival_minute) in enumerate(
        [(0, 0), (35, 35), (29, 39), (75, 75)]
    ):
        body = payload(f"e{batch_id}", time=at(minutes=event_minute))
        arrival_time = at(minutes=arrival_minute)
        messages = create_df(
            spark, "topic_messages", [(0, batch_id, arrival_time, body)]
        )
        tracker.write(decode_json(messages), Batch("test", batch_id))
    assert collect_tuples(tracker.closed.read()) == [("u", at(), at(minutes=35), 3, 0)]
    assert collect_tuples(tracker.waiting_events.read(), "event_id") == [("e3",)]


def test_continuously_active_user_does_not_block_eviction_or_force_state_rewrite(
    spark, workspace
):
    tracker = SessionTracker.under(spark, workspace.root)

    def write_hourly_batch(hour, *other_users):
        visits = [("busy", minute) for minute in (0, 20, 40, 59)] + [
            (u, 1) for u in other_users
        ]
        times = [(user, at(hours=hour, minutes=minute)) for user, minute in visits]
        rows = [
            (0, 0, time, payload(f"{user}{time}", user, time=time))
            for user, time in times
        ]
        tracker.write(
            decode_json(create_df(spark, "topic_messages", rows)), Batch("test", hour)
        )

    write_hourly_batch(0)
    first_hour_folders = tracker.waiting_events.version().folders
    write_hourly_batch(1, "guest")
    write_hourly_batch(2, "guest")
    assert set(first_hour_folders) < set(tracker.waiting_events.version().folders)
    assert collect_tuples(tracker.waiting_events.read().groupBy("user_id").count()) == [
        ("busy", 12)
    ]
    counts = collect_tuples(tracker.sessions(), "user_id", "event_count")
    assert counts == [("busy", 12), ("guest", 1), ("guest", 1)]


def test_samples_with_same_timestamp_can_span_batches(spark, workspace):
    notifier = AlertNotifier.under(spark, workspace.root, HIGH_LAG)

    def make_sample(series_id, seconds, value):
        return (
            CONSUMER_LAG,
            series_id,
            {"consumergroup": "g"},
            at(seconds=seconds),
            value,
        )

    batches = [
        [
            make_sample("a", 0, 30_000.0),
            make_sample("b", 0, 30_000.0),
            make_sample("a", 120, 0.0),
        ],
        [make_sample("b", 120, 70_000.0), make_sample("b", 135, 5.0)],
    ]
    for batch_id, samples in enumerate(batches):
        notifier.write(
            create_df(spark, "metric_samples", samples), Batch("test", batch_id)
        )
    for _ in range(2):
        notifier.finish()
    assert collect_tuples(notifier.notifications.read()) == [
        (HIGH_LAG.name, "g", at(seconds=120), "firing", at(), 70_000.0),
        (HIGH_LAG.name, "g", at(seconds=135), "resolved", at(), 5.0),
    ]
