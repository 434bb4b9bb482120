"""Ingestion audits: duplicate deliveries, offset gaps, invalid payloads and partition skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.events import ARRIVAL_ORDER
from eventmill.functions.containers import map_of
from eventmill.functions.json_objects import is_json_object, json_type, stored_type
from eventmill.functions.numeric import floor_div
from eventmill.functions.times import HOUR, MINUTE, floor_time, micros_between
from eventmill.ingest.contract import with_violations
from eventmill.operators.joins import prune_to_incoming_keys
from eventmill.operators.ordered import with_previous
from eventmill.operators.pick import first_by
from eventmill.session import configure
from eventmill.sources.workspace import checkpoint

# The JSON type that the decoder expects for each event field.
EXPECTED_JSON_TYPES = {
    "event_id": "string",
    "user_id": "string",
    "event_type": "string",
    "timestamp": "number",
    "metadata": "object",
}


def reconcile_deliveries(decoded: DataFrame) -> DataFrame:
    """Count first deliveries, retries and messages without an ID per minute and event type.

    This explains why counts taken before deduplication differ from silver. Grouping sets aggregate
    by window and by event ID in one pass, so the payloads are decoded once.
    """
    keys = ["window_start", "event_type"]
    messages = decoded.withColumn(
        "window_start", floor_time("event_time", MINUTE)
    ).select(
        *keys,
        "event_id",
        F.col("event_id").isNull().alias("lacks_id"),
        F.struct(*ARRIVAL_ORDER, *keys).alias("arrival"),
    )
    grouped = messages.groupingSets([keys, ["event_id"]], *keys, "event_id").agg(
        (F.grouping("event_id") == 1).alias("by_window"),
        F.count("*").alias("messages"),
        F.count_if("lacks_id").alias("lacking"),
        F.min("arrival").alias("first"),
    )
    by_window = F.col("by_window")
    key_exprs = [
        F.when(by_window, F.col(k)).otherwise(F.col("first")[k]).alias(k) for k in keys
    ]
    counts = grouped.groupBy(*key_exprs).agg(
        F.sum(F.when(by_window, F.col("messages"))).alias("deliveries"),
        F.count("event_id").alias("first_deliveries"),
        F.sum(F.when(by_window, F.col("lacking"))).alias("without_id"),
    )
    deliveries = F.col("deliveries")
    first_deliveries = F.col("first_deliveries")
    return counts.select(
        *keys,
        deliveries,
        first_deliveries,
        (deliveries - first_deliveries - F.col("without_id")).alias("retries"),
        "without_id",
        (deliveries == first_deliveries).alias("matches"),
    )


def duplicate_deliveries(decoded: DataFrame, silver: DataFrame) -> DataFrame:
    """Find incoming events that are duplicated or already in silver, counting distinct versions."""
    content = F.struct("user_id", "event_type", "timestamp_ms").alias("content")
    messages = checkpoint(
        decoded.dropna(subset="event_id").select(
            "event_id", content, "partition_id", "broker_time"
        )
    )
    spread_micros = micros_between(F.min("broker_time"), F.max("broker_time"))
    delivery_stats = messages.groupBy("event_id").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("partition_id").alias("partition_count"),
        F.min("broker_time").alias("first_arrival"),
        floor_div(spread_micros, 1000).alias("spread_ms"),
    )
    pruned_silver = prune_to_incoming_keys(silver, messages, "event_id")
    combined = messages.select(
        "event_id", "content", F.lit(False).alias("stored")
    ).unionByName(
        pruned_silver.select("event_id", content, F.lit(True).alias("stored"))
    )
    version_stats = combined.groupBy("event_id").agg(
        F.count_if("stored").alias("stored_rows"),
        F.count_distinct("content").alias("versions"),
    )
    return (
        delivery_stats.join(version_stats, "event_id")
        .filter(F.col("deliveries") + F.col("stored_rows") > 1)
        .select(
            "event_id",
            "deliveries",
            "partition_count",
            "stored_rows",
            "versions",
            "first_arrival",
            "spread_ms",
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each topic partition."""
    partition_keys = ["topic", "partition_id"]
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    offsets = messages.select(*partition_keys, "msg_offset", "broker_time")
    offset_pairs = with_previous(
        offsets, partition_keys, ["msg_offset"], ["broker_time"]
    )
    return offset_pairs.filter(offset > previous_offset + 1).select(
        *partition_keys,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        F.col("previous.broker_time").alias("time_before"),
        F.col("broker_time").alias("time_after"),
    )


def field_drift(messages: DataFrame) -> DataFrame:
    """Compare each observed top-level field and JSON type with the expected schema."""
    spark = configure(messages.sparkSession)
    documents = messages.filter(is_json_object(F.col("payload"))).select(
        "broker_time",
        F.try_parse_json(F.col("payload").cast("string")).alias("document"),
    )
    fields = documents.lateralJoin(spark.tvf.variant_explode(F.col("document").outer()))
    variant_type = stored_type(F.col("value")).alias("stored_as")
    field_stats = (
        fields.groupBy(F.col("key").alias("field_name"), variant_type)
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .groupBy("field_name", json_type(F.col("stored_as")).alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    expected_type = F.try_element_at(map_of(EXPECTED_JSON_TYPES), F.col("field_name"))
    drift = (
        F.when(expected_type.isNull(), "unknown_field")
        .when(expected_type == F.col("json_type"), "none")
        .otherwise("wrong_type")
    )
    return field_stats.withColumn("drift", drift)


def rejection_trend(decoded: DataFrame) -> DataFrame:
    """Count messages that violate the event contract per topic, arrival hour and reason.

    A message counts once per reason; ``share`` is relative to all messages in that topic and hour.
    """
    keys = ["topic", "hour_start"]
    reason_counts = (
        with_violations(decoded)
        .groupBy(
            "topic", floor_time("broker_time", HOUR).alias("hour_start"), "reasons"
        )
        .count()
        .withColumn("arrived", F.sum("count").over(Window.partitionBy(*keys)))
    )
    return (
        reason_counts.withColumn("reason", F.explode("reasons"))
        .groupBy(*keys, "reason")
        .agg(
            F.sum("count").alias("messages"),
            (F.sum("count") / F.max("arrived")).alias("share"),
        )
    )


def invalid_first_deliveries(decoded: DataFrame) -> DataFrame:
    """Find events whose first delivery, the one that silver keeps, violates the contract.

    ``repaired_at`` is when the first valid retry arrived, if any. A rebuild from bronze repairs
    exactly those events; the others must be resent.
    """
    validated = with_violations(decoded).select("event_id", "reasons", *ARRIVAL_ORDER)
    is_valid = F.size("reasons") == 0
    first_deliveries = first_by(
        validated.dropna(subset="event_id"),
        ["event_id"],
        ARRIVAL_ORDER,
        F.count("*").alias("deliveries"),
        F.min(F.when(is_valid, F.col("broker_time"))).alias("repaired_at"),
    )
    return first_deliveries.filter(~is_valid).select(
        "event_id",
        F.array_join("reasons", ",").alias("reasons"),
        F.col("broker_time").alias("first_arrival"),
        "deliveries",
        "repaired_at",
    )


def partition_balance(messages: DataFrame) -> DataFrame:
    """Report the busiest partition and its load relative to the mean, per topic and hour.

    The mean is over all ``partitions`` seen up to that hour, including idle ones. A micro-batch
    reads each partition in one task, so the busiest partition determines its duration.
    """
    hour_start = floor_time("broker_time", HOUR).alias("hour_start")
    first_hour = F.min("hour_start").over(Window.partitionBy("topic", "partition_id"))
    message_counts = messages.groupBy("topic", hour_start, "partition_id").count()
    busiest_partition = F.min_by(
        "partition_id", F.struct(-F.col("count"), "partition_id")
    )
    cumulative_window = Window.partitionBy("topic").orderBy("hour_start")
    return (
        message_counts.withColumn("is_new", F.col("hour_start") == first_hour)
        .groupBy("topic", "hour_start")
        .agg(
            F.count_if("is_new").alias("partitions"),
            F.count("*").alias("active_partitions"),
            F.sum("count").alias("messages"),
            busiest_partition.alias("busiest_partition"),
            F.max("count").alias("most"),
        )
        .withColumn("partitions", F.sum("partitions").over(cumulative_window))
        .withColumn(
            "imbalance", F.col("most") * F.col("partitions") / F.col("messages")
        )
        .drop("most")
    )
