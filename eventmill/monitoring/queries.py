"""Monitoring jobs for the metric samples in a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.times import MINUTE
from eventmill.monitoring import alerts, analysis, series, service_levels
from eventmill.sources.datasets import load
from eventmill.sources.workspace import Workspace

ALERT_COLUMNS = ("active_since", "alert_state", "severity", "summary")


def metric_instant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to the 15-second grid, forward-filling for at most five minutes."""
    return series.instant_values(series.select_samples(_load_samples(spark, data_dir)))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second rates of the message and offset counters over one and five minutes."""
    counters = series.select_samples(_load_samples(spark, data_dir), *series.COUNTERS)
    rates = series.counter_rates(counters, {"rate_1m": MINUTE, "rate_5m": 5 * MINUTE})
    return rates.drop("newest_value")


def metric_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag, throughput and latency per tick, using the first series of each metric."""
    return service_levels.build_metric_snapshots(_load_samples(spark, data_dir))


def sla_compliance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly compliance with the latency and lag SLAs."""
    return service_levels.hourly_compliance(_load_samples(spark, data_dir))


def consumer_lag_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks where a consumer group's lag exceeds 50,000 messages; fires after 2 minutes."""
    return alerts.HIGH_LAG.states(_load_samples(spark, data_dir)).select(
        F.col("subject").alias("consumer_group"),
        "tick",
        F.col("value").alias("total_lag"),
        *ALERT_COLUMNS,
    )


def slow_batch_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks where mean micro-batch duration exceeds 30 seconds; fires after 5 minutes."""
    return alerts.SLOW_BATCHES.states(_load_samples(spark, data_dir)).select(
        "tick", "series_count", F.col("value").alias("mean_seconds"), *ALERT_COLUMNS
    )


def stalled_offset_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks where a partition's five-minute offset rate is zero; fires after 10 minutes."""
    return alerts.STALLED_OFFSETS.states(_load_samples(spark, data_dir)).select(
        F.col("subject").alias("series_id"),
        "tick",
        F.col("value").alias("current_offset"),
        *ALERT_COLUMNS,
    )


def alert_rule_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all alert rules and store one incident for each alert that fired."""
    incidents = alerts.incidents(_load_samples(spark, data_dir))
    return Workspace(spark, "alerts").store("incidents", incidents).read()


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series that were long enough to prevent alerts from firing."""
    return analysis.scrape_gaps(_load_samples(spark, data_dir))


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store five-minute summaries of every series for dashboards and long-term storage."""
    summaries = analysis.downsample(_load_samples(spark, data_dir))
    return Workspace(spark, "downsample").store("summaries", summaries).read()


def intake_cap_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-topic backlog under the stream's limit of 10,000 messages per ten seconds."""
    return analysis.intake_backlog(_load_samples(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lag and latency samples that are anomalously high relative to their series' median."""
    return analysis.detect_anomalies(_load_samples(spark, data_dir))


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_samples")
