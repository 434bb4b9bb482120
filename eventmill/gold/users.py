"""The gold table of event counts, purchase counts and last activity per user."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import is_purchase
from eventmill.sources.keyed import KeyedTable, hash_buckets
from eventmill.sources.tables import Batch

LOAD_WRITER_ID = "incremental-load"


def user_metrics(events: DataFrame, *also: Column) -> DataFrame:
    """Aggregate events per user, with extra aggregates from ``also``. Null users form one row."""
    return events.groupBy("user_id").agg(
        F.count("event_id").alias("total_events"),
        F.count_if(is_purchase()).alias("total_purchases"),
        F.max("event_time").alias("last_active"),
        *also,
    )


def add_user_metrics(parts: DataFrame, *also: Column) -> DataFrame:
    """Merge partial ``user_metrics`` computed over disjoint sets of events."""
    return parts.groupBy("user_id").agg(
        F.sum("total_events").alias("total_events"),
        F.sum("total_purchases").alias("total_purchases"),
        F.max("last_active").alias("last_active"),
        *also,
    )


def incremental_table(
    spark: SparkSession, path: str, num_buckets: int | None = None
) -> KeyedTable:
    """Return the user metrics table that ``apply_load`` updates, with each user's ``last_load``."""
    last_load = F.max("last_load").alias("last_load")
    bucket = hash_buckets(spark, "user_id", num_buckets)
    return KeyedTable(
        spark, path, lambda parts: add_user_metrics(parts, last_load), bucket
    )


def apply_load(events: DataFrame, gold: KeyedTable, load_number: int) -> None:
    """Upsert the metrics of one incremental load into ``gold``, skipping it if already applied.

    Loads are numbered from 1 and must be applied in order, since a missed load cannot be applied
    later.
    """
    if load_number > 1 and not gold.version().includes(
        Batch(LOAD_WRITER_ID, load_number - 1)
    ):
        raise ValueError(
            f"load {load_number - 1} must be applied before load {load_number}"
        )
    updates = user_metrics(events).withColumn("last_load", F.lit(load_number))
    gold.upsert(updates, Batch(LOAD_WRITER_ID, load_number))
