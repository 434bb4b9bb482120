"""Incremental materialisation and lookups for the serving snapshot (one row per entity)."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.features.view import USER_ACTIVITY, FeatureView
from eventmill.functions.times import max_timestamp, shift, time_literal
from eventmill.operators.joins import lookup_join
from eventmill.operators.pick import last_by
from eventmill.sources.tables import Table

CHECKPOINT_PROPERTY = "materialized_through"


def materialize(
    source_df: DataFrame,
    snapshot_table: Table,
    end: datetime | None,
    start: datetime | None = None,
    lookback: timedelta = timedelta(0),
    view: FeatureView = USER_ACTIVITY,
) -> None:
    """Upsert each entity's latest event from ``start`` to ``end``, inclusive, into the snapshot.

    ``start`` defaults to the previous checkpoint, or to ``end`` minus the TTL on the first run.
    ``lookback`` extends the range backwards to capture late-arriving events; overlapping runs are
    safe. The rows and the checkpoint are committed atomically. If ``end`` is ``None`` (the latest
    timestamp of an empty source), no events are selected.
    """
    previous_end = snapshot_table.version().noted_time(CHECKPOINT_PROPERTY)
    initial_start = shift(time_literal(end), -view.ttl)
    range_start = shift(
        F.coalesce(time_literal(start or previous_end), initial_start), -lookback
    )
    in_range = F.col(view.event_time).between(range_start, time_literal(end))
    latest_df = view.latest(view.rows(source_df).filter(in_range))
    if snapshot_table.exists():
        latest_df = merge_newer(snapshot_table.read(), latest_df, view)
    snapshot_table.replace(
        latest_df, notes={CHECKPOINT_PROPERTY: max_timestamp(previous_end, end)}
    )


def merge_newer(
    existing_df: DataFrame, updates_df: DataFrame, view: FeatureView = USER_ACTIVITY
) -> DataFrame:
    """Upsert ``updates_df``, replacing an existing row only if the update is strictly newer."""
    combined_df = existing_df.withColumn("_stored", F.lit(True)).unionByName(
        updates_df.withColumn("_stored", F.lit(False))
    )
    latest_df = last_by(
        combined_df, [view.key], [view.event_time, view.created_time, "_stored"]
    )
    return latest_df.select(*view.columns)


def with_change_type(
    current_df: DataFrame, previous_df: DataFrame, view: FeatureView = USER_ACTIVITY
) -> DataFrame:
    """Label each row as ``inserted``, ``updated`` or ``kept`` relative to the previous snapshot."""
    row_version = F.struct(view.event_time, view.created_time)
    change_type = (
        F.when(F.col("_earlier").isNull(), "inserted")
        .when(F.col("_earlier") == row_version, "kept")
        .otherwise("updated")
    )
    joined_df = current_df.join(
        previous_df.select(view.key, row_version.alias("_earlier")), view.key, "left"
    )
    return joined_df.select(*current_df.columns, change_type.alias("change_kind"))


def look_up(
    entities_df: DataFrame,
    snapshot_df: DataFrame,
    as_of: Column,
    view: FeatureView = USER_ACTIVITY,
) -> DataFrame:
    """Join the snapshot's features to ``entities_df`` and add a ``lookup_status`` column.

    The status is ``not_found``, ``present`` or ``expired``. A row is expired if it is older than
    the TTL at ``as_of``; its event time is returned, but its features are null.
    """
    features_df = snapshot_df.select(view.key, *view.features, view.event_time)
    status = (
        F.when(F.col(view.event_time).isNull(), "not_found")
        .when(shift(view.event_time, view.ttl) < as_of, "expired")
        .otherwise("present")
    )
    joined_df = lookup_join(entities_df, features_df, [view.key]).withColumn(
        "lookup_status", status
    )
    is_present = F.col("lookup_status") == "present"
    feature_cols = (
        F.when(is_present, F.col(name)).alias(name) for name in view.features
    )
    return joined_df.select(
        *entities_df.columns, "lookup_status", *feature_cols, view.event_time
    )
