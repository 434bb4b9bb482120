"""Message and event schemas, and the column expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmill.functions.containers import map_to_string

# Event types that producers may send. The order matches the Avro enum.
EVENT_TYPES = ("click", "view", "purchase")

MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, broker_time timestamp, payload binary"
)
MESSAGE_COLUMNS = ("partition_id", "msg_offset", "broker_time", "payload")
ARRIVAL_ORDER = ("broker_time", "partition_id", "msg_offset")

SILVER_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "timestamp_ms",
    "metadata",
    "ingestion_timestamp",
    "event_time",
)


def is_purchase() -> Column:
    """Return true for purchases and false otherwise, including for a null event type."""
    return F.col("event_type").eqNullSafe("purchase")


def has_invalid_type() -> Column:
    """Return true if the event type is non-null and not in ``EVENT_TYPES``."""
    return F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES)


def source() -> Column:
    """Return the event's producer from the ``source`` metadata key, or null if it is missing."""
    return F.try_element_at("metadata", F.lit("source")).alias("source")


def metadata_or_empty() -> Column:
    """Return the metadata map, replacing null with the schema default (an empty map)."""
    return F.coalesce("metadata", F.create_map().cast("map<string,string>"))


def metadata_size() -> Column:
    """Return the number of metadata entries."""
    return F.size(metadata_or_empty()).alias("metadata_size")


def metadata_text() -> Column:
    """Format the metadata as a single string, which is empty if there is no metadata."""
    return map_to_string(metadata_or_empty()).alias("metadata_text")
