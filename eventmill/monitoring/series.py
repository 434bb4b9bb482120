"""Resample irregular metric samples onto a common grid of evaluation timestamps (ticks).

A *series* is identified by ``(metric, series_id)``. Each tick has a lookback of only a few minutes,
so series are partitioned into time blocks that overlap by that much. No task holds a whole series.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.containers import map_of
from eventmill.functions.numeric import is_finite
from eventmill.functions.times import floor_time, micros, seconds_between, shift
from eventmill.operators.ordered import overlapping_blocks, with_previous

# Metric names exported by the Kafka broker and the streaming job.
CONSUMER_LAG = "kafka_consumergroup_lag"
PARTITION_OFFSET = "kafka_topic_partition_current_offset"
MESSAGES_IN = "kafka_server_brokertopicmetrics_messagesin_total"
BATCH_SECONDS = "spark_streaming_batch_processing_time_seconds"
PROCESSING_SECONDS = "spark_streaming_processingTime"
COUNTERS = (PARTITION_OFFSET, MESSAGES_IN)

SERIES_KEY_COLUMNS = ("metric", "series_id")


@dataclass(frozen=True)
class TimeGrid:
    """Ticks are multiples of ``step`` since the epoch; a sample stays valid for ``lookback``.

    ``block`` is the time range of one series that a task sorts. It does not affect results.
    """

    step: timedelta = timedelta(seconds=15)
    lookback: timedelta = timedelta(minutes=5)
    block: timedelta = timedelta(hours=1)


SCRAPE_GRID = TimeGrid()


def to_labelled_samples(
    measurements: DataFrame, labels: Mapping[str, Column | str]
) -> DataFrame:
    """Convert ``metric, sample_time, sample_value`` rows to series samples with ``labels``."""
    series_id_format = "{" + ",".join(f'{label}="%s"' for label in labels) + "}"
    return measurements.select(
        "metric",
        F.format_string(series_id_format, *map(F.lit, labels.values())).alias(
            "series_id"
        ),
        map_of(labels).alias("series_labels"),
        "sample_time",
        F.col("sample_value").cast("double"),
    )


def select_samples(samples: DataFrame, *metrics: str, **labels: str) -> DataFrame:
    """Return the deduplicated, finite samples of ``metrics`` (default: all).

    Each ``column=label`` keyword extracts a label into a column, with "" for a missing label.
    """
    if metrics:
        samples = samples.filter(F.col("metric").isin(*metrics))
    label_columns = (
        F.coalesce(F.try_element_at("series_labels", F.lit(label)), F.lit("")).alias(
            name
        )
        for name, label in labels.items()
    )
    finite_df = samples.filter(is_finite("sample_value"))
    return finite_df.select(
        *SERIES_KEY_COLUMNS, "sample_time", "sample_value", *label_columns
    ).distinct()


def instant_values(samples: DataFrame, grid: TimeGrid = SCRAPE_GRID) -> DataFrame:
    """Return the latest sample within the lookback period for each series and ``tick``."""
    time_us = F.unix_micros("sample_time")
    blocks = overlapping_blocks(
        samples, time_us, micros(grid.block), micros(grid.lookback)
    )
    next_time_us = F.lead(time_us).over(
        Window.partitionBy(*SERIES_KEY_COLUMNS, "block").orderBy("sample_time")
    )
    intervals = blocks.withColumn(
        "until", F.least(time_us + micros(grid.lookback), next_time_us - 1)
    )
    resampled_df = _explode_ticks(intervals, time_us, F.col("until"), grid)
    return resampled_df.select(
        *SERIES_KEY_COLUMNS, "tick", *samples.columns[len(SERIES_KEY_COLUMNS) :]
    )


def counter_rates(
    samples: DataFrame, ranges: Mapping[str, timedelta], grid: TimeGrid = SCRAPE_GRID
) -> DataFrame:
    """Compute a per-second rate for each named range, plus ``newest_value``, per series and tick.

    A rate is the increase between the first and last sample in the range divided by the time
    between them, without extrapolation. It is null with fewer than two samples, and ticks where
    every rate is null are omitted. Each pair of consecutive samples is exploded to the ticks whose
    range contains both; that fan-out is aggregated within the task, so it is never shuffled.
    """
    time_us = F.unix_micros("sample_time")
    max_range_us = micros(max(ranges.values()))
    block_window = Window.partitionBy(*SERIES_KEY_COLUMNS, "block").orderBy(
        "sample_time"
    )
    pairs = (
        overlapping_blocks(samples, time_us, micros(grid.block), max_range_us)
        .withColumn("since", F.lag("sample_time").over(block_window))
        .withColumn("rise", _counter_increase(F.lag("sample_value").over(block_window)))
        .filter(F.col("since") < F.col("sample_time"))
    )

    def compute_rate(duration: timedelta) -> Column:
        in_range = shift("since", duration) >= F.col("tick")
        increase, start, end = (
            F.when(in_range, F.col(n)) for n in ("rise", "since", "sample_time")
        )
        return F.try_divide(F.sum(increase), seconds_between(F.min(start), F.max(end)))

    return (
        _explode_ticks(pairs, time_us, F.unix_micros("since") + max_range_us, grid)
        .groupBy(*SERIES_KEY_COLUMNS, "block", "tick")
        .agg(
            *(compute_rate(duration).alias(name) for name, duration in ranges.items()),
            F.max_by("sample_value", "sample_time").alias("newest_value"),
        )
        .drop("block")
    )


def with_counter_increases(
    samples: DataFrame, grid: TimeGrid = SCRAPE_GRID
) -> DataFrame:
    """Add ``rise``, the counter increase since the previous sample of any age (0 for the first)."""
    slices = floor_time("sample_time", grid.block)
    pairs = with_previous(
        samples, SERIES_KEY_COLUMNS, ["sample_time"], ["sample_value"], slices
    )
    increase = F.coalesce(_counter_increase(F.col("previous.sample_value")), F.lit(0.0))
    return pairs.withColumn("rise", increase).drop("previous")


def _counter_increase(previous: Column) -> Column:
    """Return the increase since ``previous``, treating a decrease as a counter reset to zero."""
    value = F.col("sample_value")
    return F.when(value < previous, value).otherwise(value - previous)


def _explode_ticks(
    blocks: DataFrame, start_us: Column, end_us: Column, grid: TimeGrid
) -> DataFrame:
    """Explode each row into its block's ticks from ``start_us`` to ``end_us`` (microseconds)."""
    step_us = F.lit(micros(grid.step))
    lower_bound = F.greatest(start_us, F.col("block"))
    first_tick = lower_bound + F.pmod(-lower_bound, step_us)
    upper_bound = F.least(end_us, F.col("block") + micros(grid.block) - 1)
    ticks = F.when(
        first_tick <= upper_bound, F.sequence(first_tick, upper_bound, step_us)
    )
    exploded_df = blocks.withColumn("tick", F.explode(ticks))
    return exploded_df.withColumn("tick", F.timestamp_micros("tick"))
