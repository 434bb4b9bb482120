"""Incrementally update gold tables and the feature snapshot from a stream of decoded events.

There are two aggregation strategies. ``closed_minute_counts`` uses a watermark: its output is final
and append-only, but very late events are dropped. The upsert sinks keep late events and update
existing rows instead.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.features.view import USER_ACTIVITY, FeatureView
from eventmill.functions.times import MINUTE, micros, period_end, shift
from eventmill.ingest.merge import insert_new_events
from eventmill.sources.keyed import KeyedTable, hash_buckets
from eventmill.sources.tables import Batch, Table
from eventmill.streaming.runner import Sink

WATERMARK_DELAY = timedelta(minutes=10)
RETRY_SALTS = 1_024
# Spark's initial watermark is the epoch, so event times are shifted forward by this much in state.
CLOCK_OFFSET = MINUTE
# Name of an observed metric: a histogram of a batch's messages by window end, in epoch seconds
# including CLOCK_OFFSET. It is exact for batches with at most MAX_OBSERVED_MINUTES distinct windows.
WINDOW_ENDS = "window_ends"
MAX_OBSERVED_MINUTES = 100_000


def closed_minute_counts(
    decoded_df: DataFrame,
    delay: timedelta = WATERMARK_DELAY,
    count_retries: bool = True,
    observed: bool = False,
) -> DataFrame:
    """Count events per minute and event type, emitting each window once, ``delay`` after it ends.

    If ``count_retries`` is false, messages without an event ID are dropped and the rest are
    deduplicated by ID within about ``delay``. ``observed`` adds ``WINDOW_ENDS`` to the progress
    reports so that late messages can be counted.
    """
    required_cols = ["event_time"] if count_retries else ["event_time", "event_id"]
    events_df = (
        decoded_df.dropna(subset=required_cols)
        .select(
            *required_cols,
            "event_type",
            (F.col("msg_offset") % RETRY_SALTS).alias("salt"),
        )
        .withColumn("event_time", shift("event_time", CLOCK_OFFSET))
        .withWatermark("event_time", f"{micros(delay)} microseconds")
    )
    if not count_retries:
        # Deduplication has no partial aggregation, so a salted pass limits skew from retry storms.
        events_df = events_df.dropDuplicatesWithinWatermark(["event_id", "salt"])
        events_df = events_df.dropDuplicatesWithinWatermark(["event_id"])
    if observed:
        window_end = F.unix_seconds(period_end("event_time", MINUTE))
        histogram = F.histogram_numeric(window_end, F.lit(MAX_OBSERVED_MINUTES))
        events_df = events_df.observe(WINDOW_ENDS, histogram.alias("histogram"))
    counts_df = events_df.groupBy(
        F.window("event_time", "1 minute"), "event_type"
    ).count()
    return counts_df.select(
        shift("window.start", -CLOCK_OFFSET).alias("window_start"),
        shift("window.end", -CLOCK_OFFSET).alias("window_end"),
        "event_type",
        F.col("count").alias("event_count"),
    )


def closed_window_sink(gold: Table) -> Sink:
    """Return a sink that appends the output of a stateful stream to ``gold``."""

    def write_batch(windows_df: DataFrame, batch: Batch) -> None:
        if gold.version().includes(batch):
            # A replayed batch must still be computed, or Spark would not commit its state.
            windows_df.write.format("noop").mode("append").save()
        else:
            gold.append(windows_df.hint("rebalance"), batch)

    return write_batch


def exact_totals_sink(
    silver: Table,
    quarantine: Table,
    gold: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
) -> Sink:
    """Return a sink that inserts new events into ``silver`` and upserts aggregates into ``gold``.

    ``aggregate`` runs on the rows that the batch committed to silver, so duplicates are never
    counted and replaying the batch recovers from a failure between the two writes.
    """

    def write_batch(decoded_df: DataFrame, batch: Batch) -> None:
        insert_new_events(decoded_df, silver, quarantine, batch)
        gold.upsert(aggregate(silver.read_batch(batch)), batch)

    return write_batch


def feature_snapshot(
    spark: SparkSession, path: str, view: FeatureView = USER_ACTIVITY
) -> KeyedTable:
    """Return a serving snapshot for ``feature_sink`` that keeps the latest row per entity.

    Ties are broken using only stored columns, so the result is independent of batch boundaries.
    """
    select_latest = replace(view, tie_breakers=()).latest
    return KeyedTable(spark, path, select_latest, hash_buckets(spark, view.key))


def feature_sink(snapshot: KeyedTable, view: FeatureView = USER_ACTIVITY) -> Sink:
    """Return a sink that upserts into ``snapshot``. A late event never overwrites a newer one."""
    return lambda decoded_df, batch: snapshot.upsert(
        decoded_df.select(*view.columns), batch
    )
