"""Queries that run the ingest jobs against the tables of a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import metadata_size, metadata_text, source
from eventmill.ingest import audits, lateness
from eventmill.ingest.bronze import bronze_table, append_to_bronze, rebuild_silver
from eventmill.ingest.contract import enforce_contract
from eventmill.ingest.decode import decode_any, decode_avro, decode_json
from eventmill.ingest.merge import cache_for_merge, insert_new_events, load_mixed_topics
from eventmill.ingest.publish import publish_events
from eventmill.sources.datasets import TOPIC_TABLES, load, load_spread, load_topics
from eventmill.sources.workspace import Workspace


def parse_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON message into a flat, typed row; malformed input yields nulls, not errors."""
    return _json_events(spark, data_dir).select(
        "partition_id",
        "msg_offset",
        F.col("fault").isNull().alias("readable"),
        "event_id",
        "user_id",
        "event_type",
        "timestamp_ms",
        "event_time",
        "ingestion_timestamp",
        metadata_text(),
    )


def event_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the event contract on JSON messages and list quarantined rows with all reasons."""
    workspace = Workspace(spark, "event-contract")
    quarantine = workspace.table("quarantine")
    enforce_contract(
        _json_events(spark, data_dir), workspace.table("events"), quarantine
    )
    return quarantine.read().select(
        "partition_id",
        "msg_offset",
        "event_id",
        F.array_join("reasons", ",").alias("reasons"),
        F.size("reasons").alias("reason_count"),
    )


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON messages into a copy of silver twice and flag the inserted rows."""
    workspace = Workspace(spark, "merge")
    silver = workspace.store("silver", load(spark, data_dir, "silver_events"))
    existing_folders = silver.version().folders
    decoded = _json_events(spark, data_dir)
    with cache_for_merge(decoded):
        for _ in range(2):
            insert_new_events(decoded, silver, workspace.table("quarantine"))
    new_folders = [
        name for name in silver.version().folders if name not in existing_folders
    ]
    existing_rows = silver.read(existing_folders).withColumn("is_new", F.lit(False))
    new_rows = silver.read(new_folders).withColumn("is_new", F.lit(True))
    return existing_rows.unionByName(new_rows).select(
        "event_id",
        "user_id",
        "event_type",
        "timestamp_ms",
        "event_time",
        "ingestion_timestamp",
        source(),
        "is_new",
    )


def avro_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Avro messages of both schema versions into one silver table with the wider schema."""
    workspace = Workspace(spark, "avro-evolution")
    silver = workspace.table("silver")
    insert_new_events(
        decode_avro(load_spread(spark, data_dir, "avro_messages")),
        silver,
        workspace.table("quarantine"),
        extra_columns=["schema_id", "app_version"],
    )
    return silver.read().select(
        "event_id",
        F.col("schema_id").cast("int"),
        "user_id",
        "event_type",
        "timestamp_ms",
        metadata_size(),
        "app_version",
    )


def mixed_format_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both topics into one silver table, detecting each payload's format."""
    workspace = Workspace(spark, "mixed-ingest")
    silver = workspace.table("silver")
    quarantine = workspace.table("quarantine")
    messages = load_topics(spark, data_dir, load_spread)
    load_mixed_topics(messages, list(TOPIC_TABLES), silver, quarantine)
    return silver.read().select(
        "event_id",
        "wire_format",
        "user_id",
        "event_type",
        "event_time",
        "ingestion_timestamp",
        "json_deliveries",
        "avro_deliveries",
    )


def bronze_replay_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the JSON messages in bronze and rebuild silver from it with the contract enforced."""
    workspace = Workspace(spark, "bronze-replay")
    bronze = bronze_table(spark, workspace.path("bronze"))
    silver = workspace.table("silver")
    append_to_bronze(load_spread(spark, data_dir, "topic_messages"), bronze)
    rebuild_silver(bronze, silver, workspace.table("quarantine"))
    return silver.read().select(
        "event_id",
        "user_id",
        "event_type",
        "event_time",
        "ingestion_timestamp",
        "partition_id",
        "msg_offset",
        "deliveries",
    )


def publish_avro_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as Avro messages to a folder and list the messages that were sent."""
    workspace = Workspace(spark, "publish")
    messages = workspace.table("messages")
    quarantine = workspace.table("quarantine")
    publish_events(
        load_spread(spark, data_dir, "silver_events"), messages.append, quarantine
    )
    return messages.read().select(
        "event_id",
        F.lower(F.hex("payload")).alias("message_hex"),
        F.length("payload").alias("message_bytes"),
    )


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw message counts with silver event counts per minute and event type."""
    return audits.reconcile_deliveries(_json_events(spark, data_dir))


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that were delivered more than once and whether their duplicates conflict."""
    silver = load(spark, data_dir, "silver_events")
    return audits.duplicate_deliveries(_json_events(spark, data_dir), silver)


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by listing the missing offset ranges per topic and partition."""
    return audits.offset_gaps(load_topics(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: new, renamed or retyped fields that the reader schema drops or nulls."""
    return audits.field_drift(load_spread(spark, data_dir, "topic_messages"))


def watermark_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages the gold stream could drop under different watermark delays."""
    return lateness.lateness_profile(_json_events(spark, data_dir))


def message_rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly decode failures and contract violations by reason for both topics."""
    return audits.rejection_trend(decode_any(load_topics(spark, data_dir, load_spread)))


def broken_event_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events whose first delivery was invalid, and when a valid retry arrived."""
    return audits.invalid_first_deliveries(_json_events(spark, data_dir))


def partition_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly partition skew of each topic."""
    return audits.partition_balance(load_topics(spark, data_dir))


def _json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_json(load_spread(spark, data_dir, "topic_messages"))
