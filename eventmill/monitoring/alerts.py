"""Alert rules, evaluated at every tick of the metric history.

An alert is *pending* from the tick at which its condition becomes true, and *firing* once the
condition has been continuously true for the rule's hold duration. A tick with no value resets it.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.times import shift
from eventmill.monitoring import series
from eventmill.operators.gaps import find_streaks, with_streak_start
from eventmill.operators.pick import last_by
from eventmill.sources.workspace import checkpoint


@dataclass(frozen=True, kw_only=True)
class AlertRule(ABC):
    """An alert condition on one metric. ``summary`` may contain a ``{subject}`` placeholder."""

    name: str
    metric: str
    hold: timedelta
    severity: str
    summary: str
    grid: series.TimeGrid = series.SCRAPE_GRID

    @property
    def time_to_fire(self) -> timedelta:
        """The hold duration, rounded up to a whole number of ticks."""
        return math.ceil(self.hold / self.grid.step) * self.grid.step

    @abstractmethod
    def select(self, samples: DataFrame) -> DataFrame:
        """Select the samples this rule applies to and add a ``subject`` column."""

    @abstractmethod
    def evaluate(self, rule_samples: DataFrame) -> DataFrame:
        """Return ``value`` and a ``breaching`` flag for each ``subject`` and ``tick`` with data."""

    def still_needed(self, rule_samples: DataFrame, now: Column) -> DataFrame:
        """Filter the samples seen up to ``now`` to those that can affect ticks from ``now`` on."""
        unexpired = rule_samples.filter(shift("sample_time", self.grid.lookback) >= now)
        return last_by(unexpired, series.SERIES_KEY_COLUMNS, ["sample_time"])

    def breaches(self, samples: DataFrame) -> DataFrame:
        """Return ``subject``, ``tick`` and ``value`` wherever the condition is true."""
        return self.evaluate(self.select(samples)).filter("breaching").drop("breaching")

    def states(self, samples: DataFrame) -> DataFrame:
        """Return breaches with ``active_since``, ``alert_state``, ``severity`` and ``summary``."""
        # Streak detection takes two passes, so checkpoint the small but expensive breach result.
        breaches = checkpoint(self.breaches(samples))
        active = with_streak_start(breaches, ["subject"], "tick", self.grid.step)
        is_firing = F.col("tick") >= shift("active_since", self.hold)
        return active.withColumnRenamed("streak_start", "active_since").withColumns(
            {
                "alert_state": F.when(is_firing, "firing").otherwise("pending"),
                "severity": F.lit(self.severity),
                "summary": F.replace(
                    F.lit(self.summary), F.lit("{subject}"), "subject"
                ),
            }
        )

    def incidents(self, samples: DataFrame) -> DataFrame:
        """Return one row per streak of consecutive breaches that lasted long enough to fire."""
        streaks = find_streaks(
            self.breaches(samples), ["subject"], "tick", self.grid.step
        )
        fired_at = shift("streak_start", self.time_to_fire)
        return streaks.filter(fired_at <= F.col("streak_end")).select(
            F.lit(self.name).alias("alert_name"),
            "subject",
            F.col("streak_start").alias("active_since"),
            fired_at.alias("fired_at"),
            shift("streak_end", self.grid.step).alias("resolved_at"),
            F.lit(self.severity).alias("severity"),
        )


@dataclass(frozen=True, kw_only=True)
class TotalAbove(AlertRule):
    """Alert when the sum of the series grouped by ``label`` exceeds ``threshold``."""

    label: str
    threshold: float

    def select(self, samples: DataFrame) -> DataFrame:
        return series.select_samples(samples, self.metric, subject=self.label)

    def evaluate(self, rule_samples: DataFrame) -> DataFrame:
        resampled = series.instant_values(rule_samples, self.grid)
        totals = resampled.groupBy("subject", "tick").agg(
            F.sum("sample_value").alias("value")
        )
        return totals.withColumn("breaching", F.col("value") > self.threshold)


@dataclass(frozen=True, kw_only=True)
class MeanAbove(AlertRule):
    """Alert when the mean of all series exceeds ``threshold``. Output includes ``series_count``."""

    threshold: float

    def select(self, samples: DataFrame) -> DataFrame:
        return series.select_samples(samples, self.metric).withColumn(
            "subject", F.lit("")
        )

    def evaluate(self, rule_samples: DataFrame) -> DataFrame:
        resampled = series.instant_values(rule_samples, self.grid)
        means = resampled.groupBy("subject", "tick").agg(
            F.count("*").alias("series_count"), F.avg("sample_value").alias("value")
        )
        return means.withColumn("breaching", F.col("value") > self.threshold)


@dataclass(frozen=True, kw_only=True)
class CounterStalled(AlertRule):
    """Alert when a counter's rate over ``within`` is zero. Series with no samples are ignored."""

    within: timedelta

    def select(self, samples: DataFrame) -> DataFrame:
        return series.select_samples(samples, self.metric).withColumn(
            "subject", F.col("series_id")
        )

    def evaluate(self, rule_samples: DataFrame) -> DataFrame:
        return series.counter_rates(
            rule_samples, {"rate": self.within}, self.grid
        ).select(
            F.col("series_id").alias("subject"),
            "tick",
            F.col("newest_value").alias("value"),
            (F.col("rate") == 0).alias("breaching"),
        )

    def still_needed(self, rule_samples: DataFrame, now: Column) -> DataFrame:
        return rule_samples.filter(shift("sample_time", self.within) >= now).distinct()


# The platform's alert rules.
HIGH_LAG = TotalAbove(
    name="HighKafkaLag",
    metric=series.CONSUMER_LAG,
    label="consumergroup",
    threshold=50_000,
    hold=timedelta(minutes=2),
    severity="critical",
    summary="High Kafka Lag detected in group {subject}",
)
SLOW_BATCHES = MeanAbove(
    name="SparkHighProcessingTime",
    metric=series.BATCH_SECONDS,
    threshold=30,
    hold=timedelta(minutes=5),
    severity="warning",
    summary="High Spark processing time",
)
STALLED_OFFSETS = CounterStalled(
    name="PipelineStalled",
    metric=series.PARTITION_OFFSET,
    within=timedelta(minutes=5),
    hold=timedelta(minutes=10),
    severity="critical",
    summary="Pipeline Stalled",
)
ALERT_RULES = (HIGH_LAG, SLOW_BATCHES, STALLED_OFFSETS)


def incidents(
    samples: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return the union of the incidents from all ``rules``."""
    return reduce(DataFrame.unionByName, (rule.incidents(samples) for rule in rules))


def active_alerts(
    samples: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return ``alert_name, subject, tick, alert_state`` for every pending or firing alert."""
    states = (
        rule.states(samples).select(
            F.lit(rule.name).alias("alert_name"), "subject", "tick", "alert_state"
        )
        for rule in rules
    )
    return reduce(DataFrame.union, states)
