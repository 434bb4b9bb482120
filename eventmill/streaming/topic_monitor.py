"""Sample a topic's offsets, traffic and consumer lag at each scrape tick, in broker time.

The topic's state at any past tick can be reconstructed from arrival times. A job that catches up
after an outage therefore backfills the samples for its downtime, so alerts can be evaluated on them.
"""

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.containers import map_of
from eventmill.functions.times import (
    MICROSECOND,
    max_timestamp,
    latest_time,
    micros,
    period_end,
    shift,
    time_literal,
)
from eventmill.monitoring import series
from eventmill.sources.tables import Batch, Table
from eventmill.sources.topics import DEFAULT_TOPIC
from eventmill.sources.workspace import cached
from eventmill.streaming.runner import Sink

PARTITION_AGGREGATIONS = {"offset": F.max, "arrived": F.sum, "held_up": F.sum}


@dataclass(frozen=True)
class TopicMonitor:
    """Appends topic metrics to ``samples`` and persists per-partition totals in ``tallies``.

    Messages that arrive in ``[stopped_at, resumed_at)`` count as lag until ``resumed_at``.
    """

    samples: Table
    tallies: Table
    stopped_at: datetime | None = None
    resumed_at: datetime | None = None
    topic: str = DEFAULT_TOPIC
    consumer_group: str = "silver-writer"
    grid: series.TimeGrid = series.SCRAPE_GRID

    def around(self, sink: Sink) -> Sink:
        """Wrap ``sink`` to record its duration and sample the ticks that each batch completes."""

        def write_batch(messages: DataFrame, batch: Batch) -> None:
            start_time = time.monotonic()
            sink(messages, batch)
            duration_seconds = time.monotonic() - start_time
            previous_max_time = self.tallies.version().noted_time("clock")
            max_broker_time = max_timestamp(
                previous_max_time, latest_time(messages, "broker_time")
            )
            with cached(self._per_tick(messages)) as tick_totals:
                # Defer a tick at exactly max_broker_time: later messages may share that timestamp.
                samples = self._readings(
                    tick_totals, shift(time_literal(max_broker_time), -MICROSECOND)
                )
                if max_broker_time != previous_max_time:
                    samples = samples.union(
                        self._batch_time(max_broker_time, duration_seconds)
                    )
                self.samples.append(samples, batch)
                carryover = tick_totals.withColumn(
                    "tick", self._tick_from(time_literal(max_broker_time))
                )
                self.tallies.replace(
                    _aggregate_partition_totals(carryover),
                    batch,
                    notes={"clock": max_broker_time},
                )

        return write_batch

    def finish(self) -> None:
        """At end of input, flush any deferred tick at exactly the last message's timestamp."""
        version = self.tallies.version()
        samples = self._readings(
            self.tallies.read(), time_literal(version.noted_time("clock"))
        )
        self.samples.append(samples, Batch("finish", version.number))

    def _tick_from(self, timestamp: Column | str) -> Column:
        """Return the first tick at or after ``timestamp``, in epoch microseconds."""
        return F.unix_micros(period_end(shift(timestamp, -MICROSECOND), self.grid.step))

    def _per_tick(self, messages: DataFrame) -> DataFrame:
        broker_time = F.col("broker_time")
        stopped_at = time_literal(self.stopped_at)
        resumed_at = time_literal(self.resumed_at)
        during_outage = (broker_time >= stopped_at) & (broker_time < resumed_at)
        increments = messages.select(
            "partition_id",
            self._tick_from(broker_time).alias("tick"),
            F.col("msg_offset").alias("offset"),
            F.lit(1).alias("arrived"),
            F.when(during_outage, 1).otherwise(0).alias("held_up"),
        )
        return _aggregate_partition_totals(self.tallies.with_stored(increments))

    def _readings(self, tick_totals: DataFrame, end_time: Column) -> DataFrame:
        """Build per-partition metric samples for each tick up to and including ``end_time``.

        The window processes one row per partition and tick, regardless of message volume.
        """
        window = Window.partitionBy("partition_id").orderBy("tick")
        tick = F.col("tick")
        running_totals = {
            name: agg(name).over(window) for name, agg in PARTITION_AGGREGATIONS.items()
        }
        fill_until = F.least(F.lead(tick).over(window) - 1, F.unix_micros(end_time))
        ticks = F.sequence(tick, "until", F.lit(micros(self.grid.step)))
        before_resume = F.col("sample_time") < time_literal(self.resumed_at)
        metric_values = {
            series.PARTITION_OFFSET: F.col("offset"),
            series.MESSAGES_IN: F.col("arrived"),
            series.CONSUMER_LAG: F.when(before_resume, F.col("held_up")).otherwise(0),
        }
        samples = (
            tick_totals.withColumns({**running_totals, "until": fill_until})
            .withColumn("sample_time", F.explode(F.when(tick <= F.col("until"), ticks)))
            .withColumn("sample_time", F.timestamp_micros("sample_time"))
            .select(
                "*", F.explode(map_of(metric_values)).alias("metric", "sample_value")
            )
        )
        partition = F.col("partition_id").cast("string")
        labels = {
            "consumergroup": self.consumer_group,
            "partition": partition,
            "topic": self.topic,
        }
        return series.to_labelled_samples(samples, labels)

    def _batch_time(self, sample_time: datetime, duration_seconds: float) -> DataFrame:
        sample = self.samples.spark.range(1, numPartitions=1).select(
            F.lit(series.BATCH_SECONDS).alias("metric"),
            time_literal(sample_time).alias("sample_time"),
            F.lit(duration_seconds).alias("sample_value"),
        )
        return series.to_labelled_samples(sample, {"instance": self.consumer_group})


def _aggregate_partition_totals(df: DataFrame) -> DataFrame:
    totals = (agg(name).alias(name) for name, agg in PARTITION_AGGREGATIONS.items())
    return df.groupBy("partition_id", "tick").agg(*totals)
