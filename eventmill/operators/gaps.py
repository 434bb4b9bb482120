"""Gaps-and-islands operators for sessionization, gap detection and streaks.

Sessionization and gap detection first aggregate each key into time *buckets* no wider than the gap
threshold. No such gap fits inside a bucket, so only its first and last timestamps matter, and the
window function sees one row per bucket regardless of how many events a key has. Streaks are found
as islands within time slices, then merged across slices. Keys and timestamps must not be null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.times import floor_time, micros, micros_between
from eventmill.operators.joins import lookup_join

MAX_SESSION_BUCKET_WIDTH = timedelta(minutes=10)
STEPS_PER_SLICE = 1_440


@dataclass(frozen=True)
class Sessions:
    """Splits each key's rows into sessions separated by at least ``gap`` of inactivity."""

    keys: tuple[str, ...]
    time: str
    gap: timedelta

    def spans(self, df: DataFrame) -> DataFrame:
        """Return a ``session_start`` and ``session_end`` per key and non-empty time bucket."""
        buckets = df.groupBy(*self.keys, self._cell(self.time).alias("_cell"))
        bounds = F.min(self.time).alias("session_start"), F.max(self.time).alias(
            "session_end"
        )
        return buckets.agg(*bounds).drop("_cell")

    def merge(self, spans: DataFrame) -> DataFrame:
        """Merge possibly overlapping spans into sessions, with a 1-based ``session_number`` per key."""
        key_window = Window.partitionBy(*self.keys).orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = micros_between(max_previous_end, "session_start") < micros(
            self.gap
        )
        return (
            spans.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
            .withColumn("session_number", F.sum("_starts").over(key_window))
            .groupBy(*self.keys, "session_number")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
            )
        )

    def assign(self, df: DataFrame, sessions: DataFrame) -> DataFrame:
        """Join each row to its session in ``sessions``, dropping unmatched rows.

        No two sessions of a key share a bucket, so this is a lookup join; hot buckets are salted.
        """
        bucket_width = F.lit(micros(self._cell_width))
        buckets = F.sequence(
            self._cell("session_start"), self._cell("session_end"), bucket_width
        )
        session_buckets = sessions.withColumn("_cell", F.explode(buckets))
        bucketed_df = df.withColumn("_cell", self._cell(self.time))
        joined_df = lookup_join(bucketed_df, session_buckets, [*self.keys, "_cell"])
        return joined_df.dropna(subset="session_start").drop("_cell")

    @property
    def _cell_width(self) -> timedelta:
        return min(self.gap, MAX_SESSION_BUCKET_WIDTH)

    def _cell(self, time_col: str) -> Column:
        return F.unix_micros(floor_time(time_col, self._cell_width))


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    min_gap: timedelta,
    as_of: Column,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Find gaps of at least ``min_gap`` between a key's rows, or from its last row to ``as_of``.

    Returns one row per gap with the keys, ``last_seen``, the greatest ``value_cols`` at that time,
    ``resumed_at`` (null if the gap is ongoing) and ``silence_micros``.
    """
    buckets = df.groupBy(*keys, floor_time(time_col, min_gap).alias("_cell")).agg(
        F.min(time_col).alias("_first"),
        F.max(F.struct(F.col(time_col).alias("last_seen"), *value_cols)).alias("_last"),
    )
    resumed_at = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_cell"))
    return (
        buckets.select(*keys, "_last.*", resumed_at.alias("resumed_at"))
        .withColumn(
            "silence_micros",
            micros_between("last_seen", F.coalesce("resumed_at", as_of)),
        )
        .filter(F.col("silence_micros") >= micros(min_gap))
    )


def find_streaks(
    df: DataFrame, keys: Sequence[str], time_col: str, step: timedelta
) -> DataFrame:
    """Return ``streak_start`` and ``streak_end`` for each run of rows exactly ``step`` apart."""
    islands = _merge_islands(
        _with_island_id(df, keys, time_col, step), keys, time_col, step
    )
    return islands.groupBy(*keys, "streak_start").agg(
        F.max("_last").alias("streak_end")
    )


def with_streak_start(
    df: DataFrame, keys: Sequence[str], time_col: str, step: timedelta
) -> DataFrame:
    """Add to each row the ``streak_start`` of its streak."""
    island_rows = _with_island_id(df, keys, time_col, step)
    streak_starts = _merge_islands(island_rows, keys, time_col, step).drop("_last")
    return island_rows.join(streak_starts, [*keys, "_slice", "_piece"]).drop(
        "_slice", "_piece"
    )


def _with_island_id(
    df: DataFrame, keys: Sequence[str], time_col: str, step: timedelta
) -> DataFrame:
    """Identify each slice's islands by ``time - row_number * step``, constant within an island."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(time_col)
    )
    sliced_df = df.withColumn("_slice", floor_time(time_col, step * STEPS_PER_SLICE))
    return sliced_df.withColumn(
        "_piece", F.unix_micros(time_col) - row_number.cast("bigint") * micros(step)
    )


def _merge_islands(
    island_rows: DataFrame, keys: Sequence[str], time_col: str, step: timedelta
) -> DataFrame:
    """Return one row per island, with its ``_last`` timestamp and the start of its streak."""
    islands = island_rows.groupBy(*keys, "_slice", "_piece").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    key_window = Window.partitionBy(*keys).orderBy("_first")
    is_same_streak = micros_between(
        F.lag("_last").over(key_window), "_first"
    ).eqNullSafe(micros(step))
    return (
        islands.withColumn("streak_start", F.when(~is_same_streak, F.col("_first")))
        .withColumn("streak_start", F.max("streak_start").over(key_window))
        .drop("_first")
    )
