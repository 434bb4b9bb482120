"""Data profiling for silver: rule violations, metadata usage and key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.events import source
from eventmill.functions.times import utc_date
from eventmill.quality.gate import INVALID_TYPE, NULL_USER, verdict


def violations_by_source(events: DataFrame) -> DataFrame:
    """Report null counts, invalid types and the gate verdict per ingestion date and source."""
    counts = events.groupBy(
        utc_date("ingestion_timestamp").alias("ingest_date"), source()
    ).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("event_id")).alias("null_ids"),
        NULL_USER.violations().alias("null_users"),
        F.count_if(F.isnull("event_type")).alias("null_types"),
        F.count_if(F.isnull("event_time")).alias("null_times"),
        INVALID_TYPE.violations().alias("invalid_types"),
    )
    return counts.withColumn(
        "verdict", verdict(F.col("null_users"), F.col("invalid_types"))
    )


def metadata_profile(events: DataFrame) -> DataFrame:
    """Compute frequency, first-seen time and value statistics per source and metadata key.

    Pre-aggregating by value reduces the distinct count and the top value to simple aggregates.
    """
    entries = events.select(
        source(),
        "ingestion_timestamp",
        F.explode("metadata").alias("metadata_key", "value"),
    )
    value_counts = entries.groupBy("source", "metadata_key", "value").agg(
        F.count("*").alias("uses"), F.min("ingestion_timestamp").alias("first_seen")
    )
    value, frequency = F.col("value"), F.col("uses")
    return value_counts.groupBy("source", "metadata_key").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_values"),
        F.count(value).alias("distinct_values"),
        F.min(F.when(value.isNotNull(), F.struct(-frequency, value)))["value"].alias(
            "top_value"
        ),
        F.max(F.length(value)).alias("max_length"),
        F.min("first_seen").alias("first_seen"),
    )


def heavy_hitters(
    events: DataFrame, key: str = "user_id", min_percent: float = 1
) -> DataFrame:
    """Return keys that account for at least ``min_percent`` of the rows with a non-null key.

    The counts are exact: partial aggregation shuffles one small row per key and task.
    """
    non_null_keys = events.select(key).dropna()
    return (
        non_null_keys.groupBy(key)
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", non_null_keys.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent)
    )
