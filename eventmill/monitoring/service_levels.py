"""Platform SLA thresholds and compliance reporting over the metric history."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.numeric import nan_to_null
from eventmill.functions.times import HOUR, MINUTE, floor_time
from eventmill.monitoring import series
from eventmill.monitoring.alerts import HIGH_LAG, STALLED_OFFSETS

MEASURES = ("kafka_lag", "throughput", "latency")


@dataclass(frozen=True)
class ServiceLevels:
    """Latency and lag must stay strictly below their thresholds. No traffic is only a warning."""

    max_latency_seconds: float = 2.0
    max_lag_messages: float = 1000

    def judge(self, measurements: DataFrame) -> DataFrame:
        """Add an SLA status for each of ``MEASURES``, plus ``slas_passed``. Null and NaN fail."""
        lag, throughput, latency = map(nan_to_null, MEASURES)
        latency_ok = latency < self.max_latency_seconds
        lag_ok = lag < self.max_lag_messages
        has_traffic = throughput > 0
        return measurements.withColumns(
            {
                "latency_sla": F.when(latency_ok, "PASSED").otherwise("FAILED"),
                "kafka_lag_sla": F.when(lag_ok, "PASSED").otherwise("FAILED"),
                "throughput_sla": F.when(has_traffic, "PASSED").otherwise(
                    "WARNING (No Traffic)"
                ),
                "slas_passed": F.coalesce(latency_ok & lag_ok, F.lit(False)),
            }
        )


SERVICE_LEVELS = ServiceLevels()


def ingest_health(
    samples: DataFrame,
    alert_states: DataFrame,
    service_levels: ServiceLevels = SERVICE_LEVELS,
) -> DataFrame:
    """Report one consumer's traffic, lag, lag SLA status and ``active_alerts`` per sampled tick."""

    def sum_metric(metric: str) -> Column:
        return F.sum(F.when(F.col("metric") == metric, F.col("sample_value"))).cast(
            "bigint"
        )

    name = F.col("alert_name")
    state = F.col("alert_state")
    is_stalled = (name == STALLED_OFFSETS.name) & (state == "firing")
    alerts = alert_states.groupBy("tick").agg(
        F.min(F.when(name == HIGH_LAG.name, state)).alias("lag_alert"),
        F.count_if(is_stalled).alias("stalled_partitions"),
    )
    lag_ok = F.col("kafka_lag") < service_levels.max_lag_messages
    return (
        samples.filter(F.col("metric").isin(series.MESSAGES_IN, series.CONSUMER_LAG))
        .groupBy(F.col("sample_time").alias("tick"))
        .agg(
            sum_metric(series.MESSAGES_IN).alias("arrived"),
            sum_metric(series.CONSUMER_LAG).alias("kafka_lag"),
        )
        .withColumn("kafka_lag_sla", F.when(lag_ok, "PASSED").otherwise("FAILED"))
        .join(alerts, "tick", "left")
        .fillna({"lag_alert": "inactive", "stalled_partitions": 0})
    )


def first_series(value: Column) -> Column:
    """Aggregate to the non-null ``value`` with the smallest series id."""
    return F.min_by(value, F.when(value.isNotNull(), F.col("series_id")))


def build_metric_snapshots(
    samples: DataFrame,
    across_series: Callable[[Column], Column] = first_series,
    grid: series.TimeGrid = series.SCRAPE_GRID,
) -> DataFrame:
    """Pivot ``MEASURES`` to one row per tick. Missing ones become 0.0 and set ``metrics_missing``.

    ``across_series`` aggregates a measure's series to one value. ``F.max`` and ``F.sum`` also work.
    """
    gauges = series.select_samples(
        samples, series.CONSUMER_LAG, series.PROCESSING_SECONDS
    )
    gauge_values = series.instant_values(gauges, grid).withColumnRenamed(
        "sample_value", "value"
    )
    counter = series.select_samples(samples, series.MESSAGES_IN)
    rates = series.counter_rates(counter, {"value": MINUTE}, grid)
    metrics = (series.CONSUMER_LAG, series.MESSAGES_IN, series.PROCESSING_SECONDS)
    agg_exprs = (
        across_series(F.when(F.col("metric") == metric, F.col("value"))).alias(name)
        for name, metric in zip(MEASURES, metrics, strict=True)
    )
    wide_df = (
        gauge_values.unionByName(rates, allowMissingColumns=True)
        .groupBy("tick")
        .agg(*agg_exprs)
    )
    has_missing = F.exists(F.array(*MEASURES), lambda value: value.isNull())
    return wide_df.withColumn("metrics_missing", has_missing).fillna(
        0.0, subset=list(MEASURES)
    )


def hourly_compliance(
    samples: DataFrame,
    service_levels: ServiceLevels = SERVICE_LEVELS,
    grid: series.TimeGrid = series.SCRAPE_GRID,
) -> DataFrame:
    """Compute the hourly fraction of ticks within SLA for job latency and consumer group lag."""
    gauges = series.select_samples(
        samples, series.CONSUMER_LAG, series.PROCESSING_SECONDS, group="consumergroup"
    )
    is_lag = F.col("metric") == series.CONSUMER_LAG
    subject = (
        F.when(is_lag, F.col("group")).otherwise(F.col("series_id")).alias("subject")
    )
    tick_values = (
        series.instant_values(gauges, grid)
        .groupBy("metric", subject, "tick")
        .agg(F.sum("sample_value").alias("value"))
    )
    threshold = F.when(is_lag, service_levels.max_lag_messages).otherwise(
        service_levels.max_latency_seconds
    )
    compliant_count = F.count_if(F.col("value") < threshold)
    sla_name = F.when(is_lag, "kafka_lag").otherwise("latency").alias("sla_name")
    return tick_values.groupBy(
        sla_name, "subject", floor_time("tick", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("observed_ticks"),
        compliant_count.alias("compliant_ticks"),
        (compliant_count / F.count("*")).alias("compliance"),
        F.max("value").alias("worst_value"),
    )
