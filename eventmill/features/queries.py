"""Named queries that run the feature jobs against a dataset's tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.features import audits, history, snapshot
from eventmill.features.view import USER_ACTIVITY
from eventmill.functions.times import latest_time
from eventmill.sources.datasets import load
from eventmill.sources.workspace import Workspace


def latest_features_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the serving snapshot from each user's latest event."""
    latest_df = USER_ACTIVITY.latest(load(spark, data_dir, "silver_events"))
    return Workspace(spark, "feature-rebuild").store("snapshot", latest_df).read()


def materialize_features_incremental(
    spark: SparkSession, data_dir: str, since_last_run: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Update a copy of the serving snapshot to silver's latest ingestion time and label changes."""
    events_df = load(spark, data_dir, "silver_events")
    table = Workspace(spark, "features").store(
        "snapshot", load(spark, data_dir, "online_features")
    )
    previous_df = table.read()
    end = latest_time(events_df, "ingestion_timestamp")
    snapshot.materialize(
        events_df, table, end, start=end - since_last_run if end else None
    )
    return snapshot.with_change_type(table.read(), previous_df)


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the serving snapshot, checking the TTL at the latest request time."""
    requests_df = load(spark, data_dir, "feature_requests")
    return snapshot.look_up(
        requests_df.select("request_id", "user_id"),
        load(spark, data_dir, "online_features"),
        as_of=requests_df.agg(F.max("request_time")).scalar(),
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the user's features as of the request time."""
    requests_df = load(spark, data_dir, "feature_requests").drop("converted")
    return history.features_as_of(requests_df, load(spark, data_dir, "silver_events"))


def point_in_time_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's gold metrics from the events available at each request time."""
    requests_df = load(spark, data_dir, "feature_requests")
    return history.user_metrics_as_of(
        requests_df, load(spark, data_dir, "silver_events")
    ).select(
        "request_id",
        "total_events",
        "total_purchases",
        "last_active",
        "events_24h",
        "purchases_24h",
    )


def feature_late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with late events missed by the hourly feature runs, and the lookback required."""
    return audits.late_arrivals(load(spark, data_dir, "silver_events"))


def online_offline_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale, missing and conflicting rows in the serving snapshot."""
    events_df = load(spark, data_dir, "silver_events")
    return audits.online_offline_skew(
        events_df, load(spark, data_dir, "online_features")
    )


def feature_ttl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of requests that each candidate TTL would serve."""
    requests_df = load(spark, data_dir, "feature_requests")
    return audits.ttl_coverage(requests_df, load(spark, data_dir, "silver_events"))


def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a source's event type distribution drifted from the preceding week."""
    return audits.event_type_drift(load(spark, data_dir, "silver_events"))
