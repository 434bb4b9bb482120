"""Sessionize a stream of out-of-order user events.

Spark's ``session_window`` keeps a user's whole session in one task's state, including the IDs
needed for exact distinct counts. A very active user's session may never close, so this module
tracks open sessions as time spans only. Their events are buffered in hourly partitions and counted
once, when the session closes. Each batch reads and rewrites only the partitions covered by the
sessions it closes.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.times import (
    HOUR,
    latest_time,
    micros,
    micros_between,
    shift,
    time_literal,
)
from eventmill.gold.behaviour import USER_SESSIONS, count_session_events
from eventmill.operators.gaps import Sessions
from eventmill.sources.keyed import time_buckets
from eventmill.sources.tables import NO_GRACE, Batch, Table
from eventmill.sources.workspace import cached

EVENT_COLUMNS = ("user_id", "event_id", "event_type", "event_time")


@dataclass(frozen=True)
class SessionTracker:
    """Sessionizes decoded messages in arrival order and appends expired sessions to ``closed``.

    Only events within ``max_skew`` of their arrival time are used. This bounds the lateness of
    future events, which determines when a session is safe to close.
    """

    closed: Table
    open_spans: Table
    waiting_events: Table
    rule: Sessions = USER_SESSIONS
    max_skew: timedelta = timedelta(minutes=10)

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "SessionTracker":
        """Create a tracker that stores its three tables under ``root``."""
        hour_partition = f"{time_buckets('event_time', HOUR)} AS event_hour"
        return cls(
            Table(spark, f"{root}/closed"),
            Table(spark, f"{root}/open_spans", grace=NO_GRACE),
            Table(spark, f"{root}/waiting_events", hour_partition, grace=NO_GRACE),
        )

    def write(self, decoded: DataFrame, batch: Batch) -> None:
        """Merge one micro-batch into the session state. Used as the streaming sink."""
        within_skew = F.abs(micros_between("event_time", "broker_time")) <= micros(
            self.max_skew
        )
        valid_events = decoded.dropna(subset=["event_id", "user_id"]).filter(
            within_skew
        )
        with cached(valid_events.select(*EVENT_COLUMNS, "broker_time")) as batch_df:
            max_broker_time = time_literal(latest_time(batch_df, "broker_time"))
            is_expired = (
                shift("session_end", self.rule.gap + self.max_skew) <= max_broker_time
            ).eqNullSafe(True)
            events = batch_df.select(*EVENT_COLUMNS)
            spans = self.open_spans.with_stored(self.rule.spans(events))
            with cached(self.rule.merge(spans).drop("session_number")) as sessions:
                # No write reads a table updated earlier in this batch, so retries are safe.
                expired_sessions = sessions.filter(is_expired)
                event_buffer = self.waiting_events
                folders = event_buffer.partition_folders(
                    _collect_session_hours(expired_sessions)
                )
                events = event_buffer.with_stored(events, folders)
                self.closed.append(
                    count_session_events(events, expired_sessions, self.rule), batch
                )
                pending_events = self.rule.assign(
                    events, sessions.filter(~is_expired)
                ).select(*EVENT_COLUMNS)
                event_buffer.replace(pending_events.distinct(), batch, folders=folders)
                self.open_spans.replace(
                    sessions.filter(~is_expired).hint("rebalance"), batch
                )

    def sessions(self) -> DataFrame:
        """Return all closed sessions and the current state of the open sessions."""
        events = self.waiting_events.read()
        spans = self.open_spans.read()
        return self.closed.read().unionByName(
            count_session_events(events, spans, self.rule)
        )


def _collect_session_hours(sessions: DataFrame) -> list[int]:
    start_hour, end_hour = (
        F.expr(time_buckets(name, HOUR)) for name in ("session_start", "session_end")
    )
    hours = sessions.select(F.explode(F.sequence(start_hour, end_hour))).distinct()
    return [hour for (hour,) in hours.collect()]
