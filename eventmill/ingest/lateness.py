"""Detect messages that arrive after their one-minute window has closed.

Spark advances its watermark once per micro-batch, so what it drops depends on batch boundaries.
This module computes the worst case, where the watermark advances with every message.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.events import ARRIVAL_ORDER
from eventmill.functions.times import (
    MINUTE,
    micros,
    micros_between,
    period_end,
    shift,
    time_literal,
)
from eventmill.operators.ordered import highest, with_running_aggregates
from eventmill.sources.workspace import checkpoint

PROFILED_DELAY_MINUTES = (0, 1, 5, 10, 30, 60)


def high_watermarks(decoded: DataFrame) -> DataFrame:
    """Return the arrival columns, ``window_end`` and ``high_mark`` of messages with an event time.

    The high watermark is the maximum event time of all earlier arrivals, across partitions.
    """
    event_times = decoded.select(*ARRIVAL_ORDER, "event_time").dropna(
        subset="event_time"
    )
    aggs = {"high_mark": highest("event_time")}
    watermarks = with_running_aggregates(
        event_times, [], ARRIVAL_ORDER, aggs, inclusive=False
    )
    return watermarks.withColumn("window_end", period_end("event_time", MINUTE)).drop(
        "event_time"
    )


def late_messages(
    decoded: DataFrame,
    delay: timedelta,
    previous_high_watermark: datetime | None = None,
) -> DataFrame:
    """Return a micro-batch's messages whose window ended at or before their ``watermark_time``.

    ``previous_high_watermark`` is the high watermark carried over from earlier batches.
    """
    high_watermark = F.greatest("high_mark", time_literal(previous_high_watermark))
    late_arrivals = (
        high_watermarks(decoded)
        .withColumn("watermark_time", shift(high_watermark, -delay))
        .filter(F.col("window_end") <= F.col("watermark_time"))
    )
    return decoded.join(late_arrivals.drop("high_mark"), list(ARRIVAL_ORDER))


def lateness_profile(
    decoded: DataFrame, delay_minutes: Sequence[int] = PROFILED_DELAY_MINUTES
) -> DataFrame:
    """Count the late messages and affected windows for each candidate watermark delay."""
    lateness_micros = micros_between("window_end", "high_mark")
    late_counts = [
        F.count_if(lateness_micros >= micros(delay * MINUTE)) for delay in delay_minutes
    ]
    # The high watermark takes several passes, so checkpoint to avoid decoding more than once.
    event_times = checkpoint(decoded.select(*ARRIVAL_ORDER, "event_time"))
    window_counts = (
        high_watermarks(event_times)
        .groupBy("window_end")
        .agg(F.count("*").alias("messages"), F.array(*late_counts).alias("late"))
    )
    delay_stats = (
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
            F.coalesce(F.sum(F.col("late")[index]), F.lit(0)).alias("late_messages"),
            F.count_if(F.col("late")[index] > 0).alias("late_windows"),
        )
        for index, delay in enumerate(delay_minutes)
    )
    profile = window_counts.agg(F.array(*delay_stats).alias("rows")).select(
        F.inline("rows")
    )
    return profile.withColumn("late_share", F.try_divide("late_messages", "messages"))
