"""Event and active user counts per period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.events import source
from eventmill.functions.times import DAY, HOUR, MINUTE, floor_time, shift, utc_date
from eventmill.sources.tables import Table

# 2^15 registers: at most 32 KiB per sketch and a standard error of about 0.6 percent.
SKETCH_BITS = 15
DAYS_PER_WEEK = 7


def minute_counts(events: DataFrame, *also: Column) -> DataFrame:
    """Count events per event-time minute and event type, with extra aggregates from ``also``."""
    counts = (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(floor_time("event_time", MINUTE).alias("window_start"), "event_type")
        .agg(F.count("*").alias("event_count"), *also)
    )
    window_end = shift("window_start", MINUTE).alias("window_end")
    return counts.select("window_start", window_end, *counts.columns[1:])


def add_minute_counts(parts: DataFrame) -> DataFrame:
    """Merge partial ``minute_counts`` computed over disjoint sets of events."""
    by_window = parts.groupBy("window_start", "window_end", "event_type")
    return by_window.agg(F.sum("event_count").alias("event_count"))


def backfill_minute_counts(events: DataFrame, gold: Table) -> None:
    """Recompute counts for the minutes in ``events``, leaving other stored minutes unchanged."""
    counts = minute_counts(events)
    if gold.exists():
        unchanged = gold.read().join(
            counts.select("window_start"), "window_start", "left_anti"
        )
        counts = counts.unionByName(unchanged, allowMissingColumns=True)
    gold.replace(counts)


def count_rollups(events: DataFrame) -> DataFrame:
    """Count events and exact active users per hour and day, by event type and overall.

    Events are pre-aggregated by hour, type and user before expanding into the four grouping sets.
    """
    activity = (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(floor_time("event_time", HOUR).alias("hour"), "event_type", "user_id")
        .agg(F.count("*").alias("events"))
        .withColumn("day", floor_time("hour", DAY))
    )
    grouping_sets = [["hour", "event_type"], ["hour"], ["day", "event_type"], ["day"]]
    rollups = activity.groupingSets(grouping_sets, "hour", "day", "event_type").agg(
        (F.grouping("event_type") == 1).alias("all_types"),
        F.sum("events").alias("event_count"),
        F.count_distinct("user_id").alias("active_users"),
    )
    return rollups.select(
        F.when(F.col("hour").isNotNull(), "hour").otherwise("day").alias("grain"),
        F.coalesce("hour", "day").alias("period_start"),
        "all_types",
        "event_type",
        "event_count",
        "active_users",
    )


def daily_user_sketches(events: DataFrame, lg_config_k: int = SKETCH_BITS) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of users per event date and source."""
    valid = events.filter(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    # Hash the user ID because the sketch ignores empty strings.
    return valid.groupBy(utc_date("event_time").alias("event_date"), source()).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(F.xxhash64("user_id"), lg_config_k).alias("users"),
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users from ``daily_user_sketches`` alone."""
    event_date = F.col("event_date")
    is_window_end = event_date == F.col("week_end")
    return (
        sketches.withColumn("days_on", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .withColumn("week_end", F.date_add(event_date, F.col("days_on")))
        .groupBy("week_end", "source")
        .agg(
            F.max(F.when(is_window_end, F.col("event_count"))).alias("event_count"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(F.col("event_count").isNotNull())
        .withColumnRenamed("week_end", "event_date")
    )
