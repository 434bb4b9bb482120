"""Point-in-time feature retrieval for building training sets without data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.events import is_purchase
from eventmill.features.view import USER_ACTIVITY, FeatureView
from eventmill.functions.times import DAY, MICROSECOND, shift
from eventmill.operators.asof import aggregate_as_of
from eventmill.operators.ordered import highest, total

USER_COUNTS = ("total_events", "total_purchases", "events_24h", "purchases_24h")


def features_as_of(
    requests_df: DataFrame,
    source_df: DataFrame,
    view: FeatureView = USER_ACTIVITY,
    request_time_col: str = "request_time",
) -> DataFrame:
    """Add the features and event time of the entity's latest row as of each request time.

    The added columns are null if no row falls within the TTL window (both bounds inclusive).
    Source rows outside the time range needed by the requests are filtered out during the scan.
    """
    min_event_time = requests_df.agg(shift(F.min(request_time_col), -view.ttl)).scalar()
    max_event_time = requests_df.agg(F.max(request_time_col)).scalar()
    joined_df = aggregate_as_of(
        requests_df,
        view.rows(source_df).filter(
            F.col(view.event_time).between(min_event_time, max_event_time)
        ),
        [view.key],
        probe_at=request_time_col,
        change_at=view.event_time,
        folds={"_newest": highest(F.struct(*view.recency))},
    )
    latest_row = F.col("_newest")
    within_ttl = shift(latest_row[view.event_time], view.ttl) >= F.col(request_time_col)
    feature_cols = (
        F.when(within_ttl, latest_row[name]).alias(name)
        for name in (*view.features, view.event_time)
    )
    return joined_df.select(*requests_df.columns, *feature_cols)


def user_metrics_as_of(
    requests_df: DataFrame, events_df: DataFrame, request_time_col: str = "request_time"
) -> DataFrame:
    """Add ``USER_COUNTS`` and ``last_active`` using only the events available at each request time.

    An event becomes available at the later of its event time and ingestion time. It increments the
    counts at that point and decrements the 24-hour counts when it leaves the window, so every
    count is a running sum of deltas.
    """
    event_flag = F.col("event_id").isNotNull().cast("int")
    purchase_flag = is_purchase().cast("int")
    available_at = F.greatest("event_time", "ingestion_timestamp")
    expires_at = F.greatest(shift("event_time", DAY + MICROSECOND), available_at)

    def build_delta(effective_at: Column, total_sign: int, window_sign: int) -> Column:
        deltas = (
            event_flag * total_sign,
            purchase_flag * total_sign,
            event_flag * window_sign,
            purchase_flag * window_sign,
        )
        delta_cols = (
            delta.alias(name) for name, delta in zip(USER_COUNTS, deltas, strict=True)
        )
        return F.struct(effective_at.alias("at"), *delta_cols)

    deltas_df = events_df.filter(F.col("event_time").isNotNull()).select(
        "user_id",
        "event_time",
        F.inline(
            F.array(build_delta(available_at, 1, 1), build_delta(expires_at, 0, -1))
        ),
    )
    metrics_df = aggregate_as_of(
        requests_df,
        deltas_df,
        ["user_id"],
        probe_at=request_time_col,
        change_at="at",
        folds={
            "last_active": highest("event_time"),
            **{name: total(name) for name in USER_COUNTS},
        },
    )
    return metrics_df.fillna(0, subset=list(USER_COUNTS))
