"""Queries that build the gold tables from a dataset's silver table."""

from pyspark.sql import DataFrame, SparkSession

from eventmill.gold import behaviour, counts
from eventmill.gold.users import user_metrics
from eventmill.sources.datasets import load
from eventmill.sources.workspace import Workspace


def gold_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of event counts, purchase counts and last activity per user."""
    metrics = user_metrics(load(spark, data_dir, "silver_events"))
    return Workspace(spark, "user-metrics").store("gold", metrics).read()


def minute_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the counts per minute and event type from the full silver history."""
    gold = Workspace(spark, "minute-counts").table("gold")
    counts.backfill_minute_counts(load(spark, data_dir, "silver_events"), gold)
    return gold.read()


def gold_count_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of event and active user counts per hour and day."""
    rollups = counts.count_rollups(load(spark, data_dir, "silver_events"))
    return Workspace(spark, "rollups").store("gold", rollups).read()


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HyperLogLog sketches per day and source, then estimate daily and weekly users."""
    sketches = counts.daily_user_sketches(load(spark, data_dir, "silver_events"))
    return counts.active_users(
        Workspace(spark, "active-users").store("sketches", sketches).read()
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting at inactivity gaps of 30 minutes or more."""
    return behaviour.sessionize(load(spark, data_dir, "silver_events"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who view, click and purchase, in that order, each day."""
    return behaviour.daily_funnel(load(spark, data_dir, "silver_events"))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user retention by first active date."""
    return behaviour.retention_cohorts(load(spark, data_dir, "silver_events"))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per source, the probability that a view or click converts within its session."""
    return behaviour.conversion_probability(load(spark, data_dir, "silver_events"))
