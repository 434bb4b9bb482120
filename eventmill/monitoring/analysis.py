"""Historical metric analysis: scrape gaps, downsampling, backlog and anomaly detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.numeric import is_finite
from eventmill.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    micros,
    micros_between,
)
from eventmill.monitoring import series
from eventmill.monitoring.series import SERIES_KEY_COLUMNS
from eventmill.operators.gaps import find_gaps
from eventmill.operators.joins import lookup_join
from eventmill.operators.ranks import median, value_counts, with_ranks
from eventmill.sources.workspace import checkpoint

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_TO_SIGMA = 1.4826
LEVEL_METRICS = (series.CONSUMER_LAG, series.BATCH_SECONDS, series.PROCESSING_SECONDS)


def scrape_gaps(
    samples: DataFrame, grid: series.TimeGrid = series.SCRAPE_GRID
) -> DataFrame:
    """Find gaps in each series that exceed the lookback, during which no alert can fire on it."""
    finite = samples.filter(is_finite("sample_value"))
    as_of = finite.agg(F.max("sample_time")).scalar()
    gaps = find_gaps(
        finite, SERIES_KEY_COLUMNS, "sample_time", grid.lookback + MICROSECOND, as_of
    )
    seconds = F.col("silence_micros") / micros(SECOND)
    return gaps.select(
        *SERIES_KEY_COLUMNS, "last_seen", "resumed_at", seconds.alias("silence_seconds")
    )


def downsample(
    samples: DataFrame,
    interval: timedelta = timedelta(minutes=5),
    counter_metrics: Sequence[str] = series.COUNTERS,
) -> DataFrame:
    """Aggregate samples per series and time bucket.

    A counter's ``increase`` includes increments that cross bucket boundaries.
    """
    is_counter = F.col("metric").isin(*counter_metrics)
    counters = series.with_counter_increases(
        series.select_samples(samples.filter(is_counter))
    )
    gauges = series.select_samples(samples.filter(~is_counter))
    return (
        counters.unionByName(gauges, allowMissingColumns=True)
        .groupBy(
            *SERIES_KEY_COLUMNS,
            floor_time("sample_time", interval).alias("bucket_start"),
        )
        .agg(
            F.count("*").alias("sample_count"),
            F.min("sample_value").alias("min_value"),
            F.max("sample_value").alias("max_value"),
            F.avg("sample_value").alias("mean_value"),
            F.max_by("sample_value", "sample_time").alias("newest_value"),
            F.sum("rise").alias("increase"),
        )
    )


def intake_backlog(
    samples: DataFrame, intake_per_minute: float = 60_000, backlog_limit: float = 50_000
) -> DataFrame:
    """Compute each topic's per-minute backlog under an ingestion rate limit.

    The recurrence ``max(0, backlog + arrivals - intake)`` needs no loop: it equals the cumulative
    surplus minus its running minimum (at most zero). The windows process one row per minute.
    """
    offsets = series.select_samples(samples, series.PARTITION_OFFSET, topic="topic")
    arrivals_per_minute = (
        series.with_counter_increases(offsets)
        .groupBy("topic", floor_time("sample_time", MINUTE).alias("minute_start"))
        .agg(F.sum("rise").alias("arrivals"))
    )
    window = Window.partitionBy("topic").orderBy("minute_start")
    elapsed = micros_between(
        F.min("minute_start").over(window), "minute_start"
    ) / micros(MINUTE)
    surplus = F.sum("arrivals").over(window) - (elapsed + 1) * intake_per_minute
    min_surplus = F.least(F.min("surplus").over(window), F.lit(0.0))
    return (
        arrivals_per_minute.withColumn("surplus", surplus)
        .withColumn("backlog", F.col("surplus") - min_surplus)
        .withColumn("over_limit", F.col("backlog") > backlog_limit)
        .drop("surplus")
    )


def detect_anomalies(
    samples: DataFrame, metrics: Sequence[str] = LEVEL_METRICS, min_score: float = 6
) -> DataFrame:
    """Return the samples whose robust z-score within their series exceeds ``min_score``.

    Uses the exact median and median absolute deviation, which are robust to the anomalies
    themselves. A series with zero MAD produces no rows.
    """
    selected = series.select_samples(samples, *metrics)
    ranked = with_ranks(
        value_counts(selected, SERIES_KEY_COLUMNS, ["sample_value"]),
        SERIES_KEY_COLUMNS,
        ["sample_value"],
    )
    baselines = checkpoint(
        ranked.groupBy(*SERIES_KEY_COLUMNS).agg(
            median("sample_value").alias("baseline")
        )
    )
    deviation = F.col("sample_value") - F.col("baseline")
    abs_deviations = lookup_join(ranked, baselines, SERIES_KEY_COLUMNS).select(
        *SERIES_KEY_COLUMNS, "baseline", "copies", F.abs(deviation).alias("distance")
    )
    series_stats = (
        with_ranks(abs_deviations, SERIES_KEY_COLUMNS, ["distance"])
        .groupBy(*SERIES_KEY_COLUMNS, "baseline")
        .agg(median("distance").alias("spread"))
    )
    scored = lookup_join(
        selected, checkpoint(series_stats), SERIES_KEY_COLUMNS
    ).withColumn("score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("spread")))
    return scored.filter(F.col("score") > min_score)
