"""Maintenance jobs for the tables in a dataset."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.maintenance import file_log, storage_audit
from eventmill.maintenance.files import RETENTION
from eventmill.maintenance.layout import ZOrder, file_number, sort_into_files
from eventmill.maintenance.rewrite import TARGET_FILE_BYTES, publish_rewrite
from eventmill.sources.datasets import load, table_path
from eventmill.sources.folders import Folder
from eventmill.sources.workspace import Workspace


def cluster_silver_by_user(
    spark: SparkSession, data_dir: str, min_files: int = 32
) -> DataFrame:
    """Copy silver into evenly sized files clustered by user; return rows with their file number."""
    events = load(spark, data_dir, "silver_events")
    target = Workspace(spark, "cluster").table("silver")
    clustered = sort_into_files(
        events, ["user_id"], _target_silver_file_count(spark, data_dir, min_files)
    )
    publish_rewrite(events, clustered, target)
    return target.read().select(
        "event_id",
        "user_id",
        "event_type",
        "timestamp_ms",
        "ingestion_timestamp",
        file_number().alias("file_number"),
    )


def zorder_silver_user_time(
    spark: SparkSession, data_dir: str, min_files: int = 16
) -> DataFrame:
    """Copy silver, Z-ordered by user and event time; return each row's Z-value and file number."""
    events = load(spark, data_dir, "silver_events")
    target = Workspace(spark, "zorder").table("silver")
    z_order = ZOrder(events, ["user_id", "event_time"])
    publish_rewrite(
        events,
        z_order.arrange(events, _target_silver_file_count(spark, data_dir, min_files)),
        target,
    )
    return z_order.locate(target.read()).select(
        "event_id",
        "user_id",
        "event_time",
        F.col("user_id_bucket").alias("user_bucket"),
        F.col("event_time_bucket").alias("time_bucket"),
        F.col("z_value").cast("int"),
        file_number().alias("file_number"),
    )


def vacuum_expired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the list of files retired over 168 hours before the latest commit (dry run)."""
    actions = load(spark, data_dir, "file_actions")
    expired = file_log.vacuum_candidates(
        actions, actions.agg(F.max("committed_at")).scalar()
    )
    return Workspace(spark, "vacuum").store("expired", expired).read()


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's small live files into compaction bins of at most 128 MiB."""
    return file_log.plan_compaction_bins(load(spark, data_dir, "file_actions"))


def user_lookup_file_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live silver files and bytes scanned per requested user after data skipping."""
    silver = load(spark, data_dir, "file_actions").filter(
        F.col("table_root").endswith("/silver")
    )
    return file_log.lookup_costs(load(spark, data_dir, "feature_requests"), silver)


def table_storage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's daily live file count and size in bytes."""
    return file_log.storage_history(load(spark, data_dir, "file_actions"))


def orphan_file_audit(
    spark: SparkSession, data_dir: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Save the list of files not referenced by any commit, as of the latest commit (dry run)."""
    actions, listing = (
        load(spark, data_dir, name) for name in ("file_actions", "storage_listing")
    )
    as_of = actions.agg(F.max("committed_at")).scalar()
    orphans = storage_audit.find_orphan_files(listing, actions, as_of, retention)
    return Workspace(spark, "orphans").store("orphans", orphans).read()


def restorable_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table version can still be restored from the files in storage."""
    actions, listing = (
        load(spark, data_dir, name) for name in ("file_actions", "storage_listing")
    )
    return storage_audit.restorable_versions(actions, listing)


def _target_silver_file_count(
    spark: SparkSession, data_dir: str, min_files: int
) -> int:
    total_bytes = Folder(spark, table_path(data_dir, "silver_events")).size()
    return max(min_files, math.ceil(total_bytes / TARGET_FILE_BYTES))
