"""Repair a stored event table that blocks the quality gate or contains duplicate events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.quality.gate import GateResult, enforce_gate
from eventmill.session import shuffle_partitions
from eventmill.sources.tables import Table
from eventmill.sources.workspace import cached, checkpoint

# Deduplication order: the row that sorts first is treated as an event's earliest write.
WRITE_ORDER = (
    "ingestion_timestamp",
    "timestamp_ms",
    "user_id",
    "event_type",
    "event_time",
)
# IDs with more rows than this (a few megabytes) are hot keys and are salted across tasks.
HOT_ID_ROWS = 10_000


def repair_silver(silver: Table, quarantine: Table) -> GateResult:
    """Quarantine duplicates and rows with a null event or user ID, keeping the earliest writes.

    Quarantined rows keep all columns and gain a ``reason`` and an ``origin`` (file path and row
    index in silver). The origin distinguishes exact duplicates, salts them across tasks, and lets
    a retry skip rows that are already quarantined. Silver is replaced last and atomically,
    preserving concurrent streaming appends. Returns the gate result for the repaired table.
    """
    folders = silver.version().folders
    events = silver.read(folders)
    needs_repair, hot_ids = _check_violations_and_hot_ids(events)
    if needs_repair:
        with cached(_with_quarantine_reasons(events, hot_ids)) as df:
            flagged_df = _mark_hot_id_duplicates(df, hot_ids) if hot_ids else df
            invalid_df = flagged_df.filter(F.col("reason").isNotNull())
            if quarantine.exists():
                invalid_df = invalid_df.join(quarantine.read(), "origin", "left_anti")
            quarantine.append(invalid_df.hint("rebalance"))
            valid_df = flagged_df.filter(F.col("reason").isNull()).select(
                *events.columns
            )
            silver.replace(valid_df, folders=folders)
    return enforce_gate(silver.read())


def _check_violations_and_hot_ids(events: DataFrame) -> tuple[bool, list[str]]:
    """Return whether repair is needed, and the top hot IDs (at most one per shuffle partition).

    Any hot ID beyond that limit has no more rows than an evenly sized partition.
    """
    event_id = F.col("event_id")
    count = F.col("count")
    valid_id = F.when(F.col("user_id").isNotNull(), event_id).alias("event_id")
    violations = (
        events.groupBy(valid_id).count().filter(event_id.isNull() | (count > 1))
    )
    hot_id_count = F.when(
        event_id.isNotNull() & (count > HOT_ID_ROWS), F.struct(count, event_id)
    )
    sorted_hot_ids = F.sort_array(F.collect_list(hot_id_count), asc=False)["event_id"]
    top_hot_ids = F.slice(sorted_hot_ids, 1, shuffle_partitions(events.sparkSession))
    return tuple(violations.agg(F.count("*") > 0, top_hot_ids).first())


def _with_quarantine_reasons(events: DataFrame, hot_ids: Sequence[str]) -> DataFrame:
    """Add ``origin`` and ``reason`` (null for valid rows). Hot IDs still need deduplication."""
    is_null_id = F.col("event_id").isNull()
    is_null_user = F.col("user_id").isNull()
    is_hot = F.col("event_id").isin(*hot_ids)
    salt = F.when(is_null_id | is_null_user | is_hot, F.xxhash64("origin"))
    window = Window.partitionBy("event_id", is_null_user, salt).orderBy(
        *WRITE_ORDER, "origin"
    )
    reason = (
        F.when(is_null_id, "null_event_id")
        .when(is_null_user, "null_user_id")
        .when(F.row_number().over(window) > 1, "duplicate")
    )
    df = events.withColumn(
        "origin", F.struct("_metadata.file_path", "_metadata.row_index")
    )
    # A file path is about as large as an event, so it is kept only where it is still needed.
    origin = F.when(F.col("reason").isNotNull() | is_hot, F.col("origin"))
    return df.withColumn("reason", reason).withColumn("origin", origin)


def _mark_hot_id_duplicates(df: DataFrame, hot_ids: Sequence[str]) -> DataFrame:
    """Flag duplicates of ``hot_ids``, using partial aggregation to reduce shuffle size."""
    candidates = df.filter(F.col("event_id").isin(*hot_ids) & F.col("reason").isNull())
    first_origin = F.min(F.struct(*WRITE_ORDER, "origin"))["origin"]
    first_writes = checkpoint(
        candidates.groupBy("event_id").agg(first_origin.alias("_first"))
    )
    reason = F.coalesce(
        "reason", F.when(F.col("origin") != F.col("_first"), "duplicate")
    )
    joined = df.join(F.broadcast(first_writes), "event_id", "left")
    return joined.withColumn("reason", reason).select(*df.columns)
