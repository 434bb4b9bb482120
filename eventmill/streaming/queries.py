"""Streaming jobs that run to completion over a replay of a dataset's recorded input.

Every job limits its micro-batches to ``max_messages`` rows.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmill.events import metadata_size, metadata_text, source
from eventmill.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    earliest_time,
    floor_time,
    time_literal,
)
from eventmill.gold.counts import add_minute_counts, minute_counts
from eventmill.gold.users import add_user_metrics, user_metrics
from eventmill.ingest.bronze import bronze_table
from eventmill.ingest.decode import decode_avro, decode_json
from eventmill.monitoring.alerts import ALERT_RULES, HIGH_LAG, AlertRule, active_alerts
from eventmill.monitoring.service_levels import ingest_health
from eventmill.sources.datasets import load, load_topics, table_path
from eventmill.sources.keyed import KeyedTable, hash_buckets, time_buckets
from eventmill.sources.replay import REPLAY_BATCH_ROWS, Replay
from eventmill.sources.workspace import Workspace
from eventmill.streaming import gold, watch
from eventmill.streaming.alerts import AlertNotifier
from eventmill.streaming.job import IngestJob
from eventmill.streaming.runner import await_first_batch, drain, fan_out, supervise
from eventmill.streaming.sessions import SessionTracker
from eventmill.streaming.topic_monitor import TopicMonitor

Transform = Callable[[DataFrame], DataFrame]


def stream_gold_minute_counts(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Stream append-only counts per minute and event type with a ten-minute watermark."""
    return _run_closed_minute_counts(spark, data_dir, max_messages, count_retries=True)


def stream_gold_dedup_counts(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Stream append-only minute counts, deduplicating retried events."""
    return _run_closed_minute_counts(
        spark, data_dir, max_messages, count_retries=False
    ).drop("window_end")


def stream_silver_gold_restart(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Restart the ingest job halfway through the topic and return silver and gold counts.

    A catch-up run only processes the messages available when it starts, so the first run does
    not read the second half, which is released while it is running.
    """
    workspace = Workspace(spark, "ingest-job")
    messages = load(spark, data_dir, "topic_messages")
    topic = Replay(messages, workspace.path("topic"), batches=4, max_rows=max_messages)
    job = _build_ingest_job(workspace)
    first_run = job.start(
        topic.release((topic.waiting_batches + 1) // 2).stream()
    ).values()
    await_first_batch(first_run)
    topic.release()
    supervise(first_run, draining=True)
    job.run(topic.stream())
    group_keys = ["window_start", "event_type"]
    silver_counts = (
        job.silver.read()
        .withColumn("window_start", floor_time("event_time", MINUTE))
        .select(
            *group_keys, F.lit(1).alias("silver_count"), F.lit(0).alias("gold_count")
        )
    )
    gold_counts = job.gold.read().select(*group_keys, F.lit(0), "event_count")
    sums = (F.sum(name).alias(name) for name in ("silver_count", "gold_count"))
    return silver_counts.union(gold_counts).groupBy(*group_keys).agg(*sums)


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Run the ingest job and record throughput, batch duration, lag and late-row metrics."""
    workspace = Workspace(spark, "ingest-progress")
    messages = load(spark, data_dir, "topic_messages")
    samples = workspace.table("samples")
    topic = Replay(messages, workspace.path("topic"), max_rows=max_messages).release()
    _build_ingest_job(workspace, samples=samples).run(
        topic.stream(), lambda: topic.size
    )
    return samples.read().drop("series_labels")


def stream_gold_late_corrections(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Keep minute counts exactly equal to silver, correcting old windows as late events arrive."""
    date_bucket = time_buckets("window_start", DAY)
    return _run_exact_totals(
        spark, data_dir, max_messages, minute_counts, add_minute_counts, date_bucket
    )


def stream_user_metrics(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Incrementally update the per-user gold metrics from the message stream."""
    user_bucket = hash_buckets(spark, "user_id")
    return _run_exact_totals(
        spark, data_dir, max_messages, user_metrics, add_user_metrics, user_bucket
    )


def stream_online_features(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Upsert each user's latest event from the stream into a copy of the serving snapshot."""
    workspace = Workspace(spark, "stream-features")
    snapshot = gold.feature_snapshot(spark, workspace.path("snapshot"))
    snapshot.replace(load(spark, data_dir, "online_features"))
    decoded = decode_json(_replay_topic(workspace, data_dir, max_messages))
    drain(decoded, gold.feature_sink(snapshot), workspace.path("checkpoint"))
    return snapshot.read()


def stream_late_event_log(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Log messages that arrive after their one-minute window has closed to a side table."""
    workspace = Workspace(spark, "stream-late")
    late_events = workspace.table("late")
    decoded = decode_json(_replay_topic(workspace, data_dir, max_messages))
    drain(decoded, watch.late_event_sink(late_events), workspace.path("checkpoint"))
    return late_events.read().drop("broker_time", "payload")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Apply the quality gate's rules to the stream in sliding five-minute windows."""
    workspace = Workspace(spark, "stream-quality")
    windows = watch.get_quality_windows_table(spark, workspace.path("windows"))
    decoded = decode_json(_replay_topic(workspace, data_dir, max_messages))
    drain(decoded, watch.quality_sink(windows), workspace.path("checkpoint"))
    return windows.read()


def stream_partition_stalls(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Report partitions that receive no messages for at least ten minutes."""
    workspace = Workspace(spark, "stream-stalls")
    stalls = watch.get_stall_table(spark, workspace.path("stalls"))
    sink = watch.stall_sink(stalls, workspace.state("heads"))
    messages = _replay_topic(workspace, data_dir, max_messages).drop("payload")
    drain(messages, sink, workspace.path("checkpoint"))
    return stalls.read()


def stream_user_sessions(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Build user sessions from the stream, including those still open when it ends."""
    workspace = Workspace(spark, "stream-sessions")
    tracker = SessionTracker.under(spark, workspace.root)
    decoded = decode_json(_replay_topic(workspace, data_dir, max_messages))
    drain(decoded, tracker.write, workspace.path("checkpoint"))
    return tracker.sessions()


def stream_lag_alert(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Evaluate the consumer lag alert on streaming samples; list when it fired and resolved."""
    column_renames = {"subject": "consumer_group", "value": "total_lag"}
    notifications = _run_alert_streams(spark, data_dir, max_messages, [HIGH_LAG])
    return notifications.drop("alert_name").withColumnsRenamed(column_renames)


def stream_alert_notifications(
    spark: SparkSession, data_dir: str, max_messages: int = REPLAY_BATCH_ROWS
) -> DataFrame:
    """Evaluate every alert rule on streaming samples; list when each fired and resolved."""
    return _run_alert_streams(spark, data_dir, max_messages, ALERT_RULES)


def _run_alert_streams(
    spark: SparkSession, data_dir: str, max_rows: int, rules: Sequence[AlertRule]
) -> DataFrame:
    workspace = Workspace(spark, "stream-alerts")
    samples = load(spark, data_dir, "metric_samples")
    replay = Replay(
        samples, workspace.path("feed"), ["sample_time"], max_rows=max_rows
    ).release()
    notifiers = [
        AlertNotifier.under(spark, workspace.path(rule.name), rule) for rule in rules
    ]
    sink = fan_out([notifier.write for notifier in notifiers])
    rule_samples = replay.stream().filter(
        F.col("metric").isin([rule.metric for rule in rules])
    )
    drain(rule_samples, sink, workspace.path("checkpoint"))
    for notifier in notifiers:
        notifier.finish()
    return reduce(
        DataFrame.unionByName, (notifier.notifications.read() for notifier in notifiers)
    )


def _replay_topic(
    workspace: Workspace,
    data_dir: str,
    max_messages: int,
    table: str = "topic_messages",
) -> DataFrame:
    messages = load(workspace.spark, data_dir, table)
    return (
        Replay(messages, workspace.path("topic"), max_rows=max_messages)
        .release()
        .stream()
    )


def _build_ingest_job(workspace: Workspace, **options) -> IngestJob:
    return IngestJob(
        silver=workspace.table("silver"),
        gold=workspace.table("gold"),
        quarantine=workspace.table("quarantine"),
        checkpoints=workspace.path("checkpoints"),
        interval=None,
        state_stores=workspace.spark.sparkContext.defaultParallelism,
        **options,
    )


def _run_closed_minute_counts(
    spark: SparkSession, data_dir: str, max_messages: int, count_retries: bool
) -> DataFrame:
    workspace = Workspace(spark, "stream-counts")
    table = workspace.table("gold")
    decoded = decode_json(_replay_topic(workspace, data_dir, max_messages))
    counts = gold.closed_minute_counts(decoded, count_retries=count_retries)
    parallelism = spark.sparkContext.defaultParallelism
    drain(
        counts,
        gold.closed_window_sink(table),
        workspace.path("checkpoint"),
        state_stores=parallelism,
    )
    return table.read()


def _run_exact_totals(
    spark: SparkSession,
    data_dir: str,
    max_messages: int,
    summarise: Transform,
    combine: Transform,
    bucket: str,
) -> DataFrame:
    workspace = Workspace(spark, "stream-totals")
    table = KeyedTable(spark, workspace.path("gold"), combine, bucket)
    silver = workspace.table("silver")
    quarantine = workspace.table("quarantine")
    sink = gold.exact_totals_sink(silver, quarantine, table, summarise)
    decoded = decode_json(_replay_topic(workspace, data_dir, max_messages))
    drain(decoded, sink, workspace.path("checkpoint"))
    return table.read()
