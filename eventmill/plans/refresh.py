"""The hourly refresh: validate silver, rebuild the user metrics, materialise the features."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.features.snapshot import materialize
from eventmill.gold.users import user_metrics
from eventmill.quality.gate import GateResult, enforce_gate, skip_gate
from eventmill.sources.tables import MissingTableError, Table, read_stored


@dataclass(frozen=True)
class ServingTables:
    """The user metrics and feature tables written by a refresh."""

    user_metrics: Table
    features: Table

    def read(self) -> DataFrame:
        """Return user metrics left-joined with the event type and time from the feature table."""
        features = self.features.read().select(
            "user_id",
            F.col("event_type").alias("feature_type"),
            F.col("event_time").alias("feature_time"),
        )
        return self.user_metrics.read().join(features, "user_id", "left")


def refresh(
    events: DataFrame,
    serving: ServingTables,
    end: datetime | None,
    lookback: timedelta = timedelta(0),
) -> GateResult:
    """Validate ``events``, rebuild user metrics and materialise features up to ``end``.

    A blocked gate raises ``GateBlockedError`` before anything is written. Each later step
    overwrites its table atomically, so retrying after a failure is idempotent.
    """
    result = enforce_gate(events)
    serving.user_metrics.replace(user_metrics(events))
    materialize(events, serving.features, end, lookback=lookback)
    return result


def hourly_refresh(
    spark: SparkSession,
    silver_path: str,
    serving: ServingTables,
    end: datetime | None,
    lookback: timedelta = timedelta(0),
    quarantine: Table | None = None,
) -> GateResult:
    """Run ``refresh`` on a snapshot of a stored table, or skip it if the table does not exist.

    If ``quarantine`` is given, rows with a null ``user_id`` go there instead of blocking the gate.
    """
    try:
        events = read_stored(spark, silver_path)
    except MissingTableError:
        return skip_gate(spark, silver_path)
    if quarantine is not None:
        events = set_aside_anonymous(events, quarantine)
    return refresh(events, serving, end, lookback)


def set_aside_anonymous(events: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine rows with a null ``user_id``, which would block the gate, and return the rest.

    The rows remain in silver so that redelivered events are still deduplicated.
    """
    is_anonymous = F.col("user_id").isNull()
    quarantine.replace(events.filter(is_anonymous).hint("rebalance"))
    return events.filter(~is_anonymous)
