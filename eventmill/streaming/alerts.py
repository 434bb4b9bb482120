"""Evaluate an alert rule on streaming samples and notify when it fires and when it resolves.

A stateful function keyed by subject would cause skew, sending all samples of the largest consumer
group to one task. Instead, each micro-batch uses the same distributed evaluation as historical
data, and two small tables hold the state between batches: the latest samples of each series and
the open runs of consecutive breaches for each subject.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmill.functions.times import (
    EPOCH,
    MICROSECOND,
    max_timestamp,
    latest_time,
    shift,
    time_literal,
)
from eventmill.monitoring.alerts import AlertRule
from eventmill.operators.gaps import find_streaks
from eventmill.sources.tables import NO_GRACE, Batch, Table
from eventmill.sources.workspace import cached, checkpoint

RUN_SCHEMA = (
    "subject string, active_since timestamp, ended_at timestamp, firing_value double, "
    "resolved_value double, notified_through timestamp"
)


@dataclass(frozen=True)
class AlertNotifier:
    """Consumes time-ordered metric samples and appends ``firing`` and ``resolved`` notifications.

    A notification is deferred until its subject has reported at or after its tick, so a subject
    that only stopped reporting is not marked as resolved.
    """

    notifications: Table
    open_runs: Table
    recent_samples: Table
    rule: AlertRule

    @classmethod
    def under(cls, spark: SparkSession, root: str, rule: AlertRule) -> "AlertNotifier":
        """Create a notifier for ``rule`` that stores its three tables under ``root``."""
        table_names = ("open_runs", "recent_samples")
        state_tables = (
            Table(spark, f"{root}/{name}", grace=NO_GRACE) for name in table_names
        )
        return cls(Table(spark, f"{root}/notifications"), *state_tables, rule)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Evaluate the ticks completed by this micro-batch. Used as the streaming sink."""
        with cached(
            self.recent_samples.with_stored(self.rule.select(batch_df))
        ) as samples_df:
            max_sample_time = latest_time(samples_df, "sample_time")
            # More samples may arrive with the latest timestamp, so defer any tick at that time.
            self._evaluate(
                samples_df,
                max_sample_time - MICROSECOND if max_sample_time else None,
                batch,
            )
            retained_df = self.rule.still_needed(
                samples_df, time_literal(max_sample_time)
            )
            self.recent_samples.replace(retained_df, batch)

    def finish(self) -> None:
        """Signal end of input, evaluating any tick deferred at the last sample's timestamp."""
        samples_df = self.recent_samples.read()
        max_sample_time = latest_time(samples_df, "sample_time")
        if max_sample_time and not (max_sample_time - EPOCH) % self.rule.grid.step:
            self._evaluate(
                samples_df,
                max_sample_time,
                Batch("finish", (max_sample_time - EPOCH) // MICROSECOND),
            )

    def _evaluate(
        self, samples_df: DataFrame, cutoff: datetime | None, batch: Batch
    ) -> None:
        previous_cutoff = self.open_runs.version().noted_time("through")
        is_new = ~_is_at_or_before(
            "tick", time_literal(previous_cutoff)
        ) & _is_at_or_before("tick", time_literal(cutoff))
        subject_cutoffs_df = samples_df.groupBy("subject").agg(
            F.least(F.max("sample_time"), time_literal(cutoff)).alias("due_through")
        )
        evaluated_df = checkpoint(self.rule.evaluate(samples_df).filter(is_new))
        runs_df = checkpoint(
            self._runs(evaluated_df).join(subject_cutoffs_df, "subject", "left")
        )
        self.notifications.append(self._due(runs_df), batch)
        open_runs_df = (
            runs_df.filter(~_is_at_or_before("ended_at", F.col("due_through")))
            .withColumn(
                "notified_through", F.greatest("notified_through", "due_through")
            )
            .drop("due_through")
        )
        self.open_runs.replace(
            open_runs_df,
            batch,
            notes={"through": max_timestamp(previous_cutoff, cutoff)},
        )

    def _runs(self, evaluated_df: DataFrame) -> DataFrame:
        """Merge new breach streaks with the stored open runs, extending them or starting new ones.

        ``ended_at`` is the tick after a run's last breach, so a streak starting there extends it.
        """
        step = self.rule.grid.step
        new_streaks_df = find_streaks(
            evaluated_df.filter("breaching"), ["subject"], "tick", step
        ).select(
            "subject",
            F.col("streak_start").alias("seam"),
            shift("streak_end", step).alias("ended_at"),
        )
        state_folders = self.open_runs.version().folders
        open_runs_df = self.open_runs.scan(
            state_folders, StructType.fromDDL(RUN_SCHEMA)
        )
        runs_df = (
            open_runs_df.withColumnRenamed("ended_at", "seam")
            .join(new_streaks_df, ["subject", "seam"], "full")
            .withColumns(
                {
                    name: F.coalesce(name, "seam")
                    for name in ("active_since", "ended_at")
                }
            )
            .drop("seam")
        )
        for status, tick in self._notification_ticks().items():
            runs_df = (
                runs_df.withColumn("tick", tick)
                .join(
                    evaluated_df.select("subject", "tick", "value"),
                    ["subject", "tick"],
                    "left",
                )
                .withColumn(f"{status}_value", F.coalesce("value", f"{status}_value"))
                .drop("tick", "value")
            )
        return runs_df

    def _due(self, runs_df: DataFrame) -> DataFrame:
        """Return the due, unsent notifications for runs that lasted long enough to fire."""
        ticks = self._notification_ticks()
        notification_structs = (
            F.struct(
                tick.alias("tick"),
                F.lit(status).alias("notification"),
                F.col(f"{status}_value").alias("value"),
            )
            for status, tick in ticks.items()
        )
        return (
            runs_df.filter(ticks["firing"] < ticks["resolved"])
            .select("*", F.inline(F.array(*notification_structs)))
            .filter(
                _is_at_or_before("tick", F.col("due_through"))
                & ~_is_at_or_before("tick", F.col("notified_through"))
            )
            .withColumn("alert_name", F.lit(self.rule.name))
            .select(
                "alert_name", "subject", "tick", "notification", "active_since", "value"
            )
        )

    def _notification_ticks(self) -> dict[str, Column]:
        fired_at = shift("active_since", self.rule.time_to_fire)
        return {"firing": fired_at, "resolved": F.col("ended_at")}


def _is_at_or_before(time_col: str, cutoff: Column) -> Column:
    """Return a null-safe ``time_col <= cutoff`` condition that is false if either side is null."""
    return (F.col(time_col) <= cutoff).eqNullSafe(True)
