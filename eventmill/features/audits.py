"""Feature serving audits: late-arriving events, online/offline skew, TTL coverage and drift."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES, source
from eventmill.features.history import features_as_of
from eventmill.features.view import USER_ACTIVITY, FeatureView
from eventmill.functions.numeric import ceil_div
from eventmill.functions.times import HOUR, micros, micros_between, period_end, utc_date

# The 99.9th percentile of the chi-square distribution for four categories.
CHI_SQUARE_LIMIT = 16.27


def late_arrivals(events_df: DataFrame, view: FeatureView = USER_ACTIVITY) -> DataFrame:
    """Find entities with rows ingested after the hourly run that covered their event time.

    ``lookback_hours`` is the lookback needed to capture all of those rows. ``newest_missed`` is
    true if every row at the entity's latest event time was missed, so its served features are stale.
    """
    event_time = F.col(view.event_time)
    lateness_us = micros_between(period_end(event_time, HOUR), view.created_time)
    latest_event = F.max(F.struct(event_time, (lateness_us <= 0).alias("seen")))
    audit_df = (
        view.rows(events_df)
        .groupBy(view.key)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(lateness_us > 0).alias("missed_rows"),
            ceil_div(F.max(lateness_us), micros(HOUR)).alias("lookback_hours"),
            (~latest_event["seen"]).alias("newest_missed"),
        )
    )
    return audit_df.filter(F.col("missed_rows") > 0)


def online_offline_skew(
    events_df: DataFrame, snapshot_df: DataFrame, view: FeatureView = USER_ACTIVITY
) -> DataFrame:
    """Compare each entity's row in the serving snapshot with its latest row in ``events_df``."""

    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        event_time = F.col(view.event_time).alias(f"{prefix}_time")
        return df.select(
            view.key, event_time, F.struct(*view.features).alias(f"{prefix}_features")
        )

    online_time = F.col("online_time")
    offline_time = F.col("offline_time")
    skew_status = (
        F.when(online_time.isNull(), "offline_only")
        .when(offline_time.isNull(), "online_only")
        .when(online_time < offline_time, "stale")
        .when(online_time > offline_time, "ahead")
        .when(F.col("online_features") == F.col("offline_features"), "match")
        .otherwise("conflict")
    )
    joined_df = select_prefixed(snapshot_df, "online").join(
        select_prefixed(view.latest(events_df), "offline"), view.key, "full"
    )
    return joined_df.select(
        view.key, online_time, offline_time, skew_status.alias("skew")
    )


def ttl_coverage(
    requests_df: DataFrame,
    events_df: DataFrame,
    ttl_hours: Sequence[int] = (1, 6, 24, 72, 168),
    view: FeatureView = USER_ACTIVITY,
) -> DataFrame:
    """Compute the fraction of requests that each candidate TTL would serve, per request date."""
    timestamp_view = replace(
        view, features=(), tie_breakers=(), ttl=max(ttl_hours) * HOUR
    )
    joined_df = features_as_of(
        requests_df.filter(F.col("request_time").isNotNull()), events_df, timestamp_view
    )
    feature_age_us = micros_between(view.event_time, "request_time")
    counts_per_ttl = (
        F.struct(
            F.lit(hours).alias("ttl_hours"),
            F.count("*").alias("requests"),
            F.count_if(feature_age_us <= micros(hours * HOUR)).alias("served"),
        )
        for hours in ttl_hours
    )
    return (
        joined_df.groupBy(utc_date("request_time").alias("request_date"))
        .agg(F.array(*counts_per_ttl).alias("rows"))
        .select("request_date", F.inline("rows"))
        .withColumn("served_share", F.col("served") / F.col("requests"))
    )


def event_type_drift(
    events_df: DataFrame, baseline_days: int = 7, threshold: float = 0.2
) -> DataFrame:
    """Measure drift in the ``event_type`` distribution per source and ingestion date.

    ``drift`` is the population stability index (PSI) against the preceding ``baseline_days``, or
    null if there is no baseline data. Invalid and null types form one category. Current and
    baseline proportions share a floor of 0.5 divided by the smaller sample size, so the PSI stays
    finite for a missing category and is 0 for an unchanged distribution. ``drifted`` is true if
    the PSI exceeds ``threshold`` plus a margin for sampling error.
    """
    type_counts = {
        name: F.count_if(F.col("event_type") == name) for name in EVENT_TYPES
    }
    type_counts["other"] = F.count("*") - sum(type_counts.values())
    daily_df = events_df.groupBy(
        source(), utc_date("ingestion_timestamp").alias("ingest_date")
    ).agg(
        F.count("*").alias("row_count"),
        *(count.alias(name) for name, count in type_counts.items()),
    )
    date_window = Window.partitionBy("source").orderBy(F.unix_date("ingest_date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)

    row_count = F.col("row_count")
    baseline_count = F.col("baseline_rows")
    min_share = 0.5 / F.least(row_count, baseline_count)
    sampling_error = CHI_SQUARE_LIMIT * (1 / row_count + 1 / baseline_count)

    def compute_psi_term(name: str) -> Column:
        current_share = F.greatest(F.col(name) / row_count, min_share)
        baseline_share = F.greatest(
            F.sum(name).over(baseline_window) / baseline_count, min_share
        )
        return (current_share - baseline_share) * F.log(current_share / baseline_share)

    return (
        daily_df.withColumn("baseline_rows", F.sum("row_count").over(baseline_window))
        .withColumn(
            "drift", F.when(baseline_count > 0, sum(map(compute_psi_term, type_counts)))
        )
        .withColumn(
            "drifted", (F.col("drift") > threshold + sampling_error).eqNullSafe(True)
        )
        .drop(*type_counts)
    )
