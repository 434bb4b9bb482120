"""Ingestion latency metrics, measured from the source timestamp to arrival in silver."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.events import source
from eventmill.functions.times import HOUR, floor_time, utc_date
from eventmill.operators.ranks import percentile, value_counts, with_ranks

# The latency target and the gold stream's watermark delay, in milliseconds.
TARGET_MS = 2_000
WATERMARK_MS = 600_000

TICKS_PER_SECOND = {
    "milliseconds": 1e3,
    "seconds": 1.0,
    "microseconds": 1e6,
    "nanoseconds": 1e9,
}


def hourly_delays(
    events: DataFrame, target_ms: int = TARGET_MS, watermark_ms: int = WATERMARK_MS
) -> DataFrame:
    """Compute exact delay percentiles and on-target and late event counts per ingestion hour.

    Events with a negative delay (source clock skew) are counted in ``ahead_rows`` and excluded
    from the delay metrics.
    """
    delay = F.col("delay_ms")
    is_ahead = F.col("ahead")
    delays = _with_delay(events).select(
        floor_time("ingestion_timestamp", HOUR).alias("hour_start"),
        (delay < 0).alias("ahead"),
        F.when(delay >= 0, delay).alias("delay_ms"),
    )
    group_cols = ["hour_start", "ahead"]
    ranked = with_ranks(
        value_counts(delays, group_cols, ["delay_ms"]), group_cols, ["delay_ms"]
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return ranked.groupBy("hour_start").agg(
        F.sum("copies").alias("row_count"),
        count_where(is_ahead).alias("ahead_rows"),
        count_where(delay < target_ms).alias("within_target"),
        count_where(delay > watermark_ms).alias("beyond_watermark"),
        percentile("delay_ms", 50).alias("p50_ms"),
        percentile("delay_ms", 95).alias("p95_ms"),
        F.max(delay).alias("max_ms"),
    )


def approximate_delay_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate delay percentiles per ingestion date and source, with rank error ``1 / accuracy``.

    Uses a mergeable, bounded-size sketch in a single pass to avoid a sort.
    """
    quantiles = [pct / 100 for pct in percentiles]
    aggregated = (
        _with_delay(events)
        .groupBy(utc_date("ingestion_timestamp").alias("ingest_date"), source())
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("delay_ms", quantiles, accuracy).alias("delays"),
        )
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "delays")
    )
    exploded = aggregated.select("*", percentile_entries.alias("pct", "delay_ms"))
    return exploded.select("ingest_date", "source", "pct", "row_count", "delay_ms")


def detect_clock_faults(
    events: DataFrame, tolerance: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count rows whose timestamp is not within ``tolerance`` of ingestion, by source and fault.

    ``fault`` is the time unit that would make the value plausible, or else ``missing`` or
    ``implausible``. These rows fall into the wrong window, or none, without failing any gate.
    """
    raw_ts = F.col("timestamp_ms")
    ingest_secs = F.unix_seconds("ingestion_timestamp")
    fault = F.when(raw_ts.isNull(), "missing")
    for unit, scale in TICKS_PER_SECOND.items():
        fault = fault.when(
            F.abs(raw_ts / scale - ingest_secs) <= tolerance.total_seconds(), unit
        )
    return (
        events.groupBy(source(), fault.otherwise("implausible").alias("fault"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
        .filter(F.col("fault") != "milliseconds")
    )


def _with_delay(events: DataFrame) -> DataFrame:
    delay = F.unix_millis("ingestion_timestamp") - F.unix_millis("event_time")
    return events.filter(F.col("event_time").isNotNull()).withColumn("delay_ms", delay)
