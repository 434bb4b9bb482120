"""Sinks that monitor the message stream for late events, invalid data and stalled partitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import ARRIVAL_ORDER, MESSAGE_COLUMNS
from eventmill.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    max_timestamp,
    latest_time,
    shift,
)
from eventmill.ingest.lateness import late_messages
from eventmill.operators.gaps import find_gaps
from eventmill.operators.pick import last_by
from eventmill.quality.gate import INVALID_TYPE, NULL_USER, verdict
from eventmill.sources.keyed import KeyedTable, time_buckets
from eventmill.sources.tables import Batch, Table
from eventmill.sources.workspace import cached
from eventmill.streaming.gold import WATERMARK_DELAY
from eventmill.streaming.runner import Sink

QUALITY_COUNTS = ("messages", "unreadable", "null_users", "invalid_types")
STALL_THRESHOLD = timedelta(minutes=10)


def late_event_sink(side_table: Table, delay: timedelta = WATERMARK_DELAY) -> Sink:
    """Return a sink that logs messages, with payloads, that arrive after their window has closed.

    The maximum event time seen so far is committed with each batch, so the result does not depend
    on micro-batch boundaries.
    """

    def write_batch(decoded: DataFrame, batch: Batch) -> None:
        previous_high_watermark = side_table.version().noted_time("high_mark")
        messages = decoded.select(
            *MESSAGE_COLUMNS, "event_id", "event_type", "event_time"
        )
        with cached(messages) as batch_df:
            high_watermark = max_timestamp(
                previous_high_watermark, latest_time(batch_df, "event_time")
            )
            late_events = late_messages(batch_df, delay, previous_high_watermark).hint(
                "rebalance"
            )
            side_table.append(late_events, batch, notes={"high_mark": high_watermark})

    return write_batch


def get_quality_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ``quality_sink`` table, with ``QUALITY_COUNTS`` and a verdict per window."""

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        sums = partial_counts.groupBy("window_start").agg(
            *(F.sum(c).alias(c) for c in QUALITY_COUNTS)
        )
        warnings = F.col("invalid_types") + F.col("unreadable")
        return sums.withColumn("verdict", verdict(F.col("null_users"), warnings))

    return KeyedTable(spark, path, merge_counts, time_buckets("window_start", DAY))


def quality_sink(windows: KeyedTable, window_minutes: int = 5) -> Sink:
    """Return a sink that applies the quality rules over arrival-time windows sliding every minute.

    Messages are pre-aggregated per minute, so only those counts are expanded into the windows.
    """

    def write_batch(decoded: DataFrame, batch: Batch) -> None:
        is_readable = F.col("fault").isNull()
        minute_counts = decoded.groupBy(
            floor_time("broker_time", MINUTE).alias("minute")
        ).agg(
            F.count("*").alias("messages"),
            F.count_if(~is_readable).alias("unreadable"),
            F.count_if(is_readable & F.expr(NULL_USER.condition)).alias("null_users"),
            INVALID_TYPE.violations().alias("invalid_types"),
        )
        window = F.window("minute", f"{window_minutes} minutes", "1 minute")
        updates = minute_counts.select(
            window["start"].alias("window_start"), *QUALITY_COUNTS
        )
        windows.upsert(updates, batch)

    return write_batch


def get_stall_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ``stall_sink`` table, in which a resolved stall replaces its open record."""

    def get_latest_records(stalls: DataFrame) -> DataFrame:
        return last_by(stalls, ["partition_id", "last_seen"], ["resumed_at"])

    return KeyedTable(spark, path, get_latest_records, time_buckets("last_seen", DAY))


def stall_sink(
    stalls: KeyedTable, last_messages: Table, threshold: timedelta = STALL_THRESHOLD
) -> Sink:
    """Return a sink that records partitions with no messages for at least ``threshold``.

    A stall is opened once broker time on other partitions shows the threshold has elapsed, and
    closed when the partition resumes. ``last_messages`` stores each partition's latest message.
    """

    def write_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(
            last_messages.with_stored(messages.select(*ARRIVAL_ORDER))
        ) as arrivals:
            # Update the state last so that a retried batch starts from the same state.
            stalls.upsert(_detect_stalls(arrivals, threshold), batch)
            last_messages.replace(
                last_by(arrivals, ["partition_id"], ARRIVAL_ORDER), batch
            )

    return write_batch


def _detect_stalls(arrivals: DataFrame, threshold: timedelta) -> DataFrame:
    max_broker_time = arrivals.agg(F.max("broker_time")).scalar()
    return find_gaps(
        arrivals,
        ["partition_id"],
        "broker_time",
        threshold,
        max_broker_time,
        ["msg_offset"],
    ).select(
        "partition_id",
        "last_seen",
        F.col("msg_offset").alias("last_offset"),
        shift("last_seen", threshold).alias("stalled_at"),
        "resumed_at",
    )
