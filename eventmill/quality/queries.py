"""Data quality and profiling queries over a dataset's silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.quality import delays, gate, profiles
from eventmill.quality.repair import repair_silver
from eventmill.sources.datasets import load, table_path
from eventmill.sources.workspace import Workspace


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gate on the stored silver table and return its report, even if it is blocked."""
    try:
        return gate.run_gate(spark, table_path(data_dir, "silver_events")).report
    except gate.GateBlockedError as error:
        return error.result.report


def quality_gate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance check, which fails on a null user, invalid type or unreadable table."""
    return gate.acceptance_check(spark, table_path(data_dir, "silver_events"))


def volume_and_freshness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row count and freshness for silver and each source as of the latest ingestion."""
    events = load(spark, data_dir, "silver_events")
    return gate.volume_and_freshness(
        events, events.agg(F.max("ingestion_timestamp")).scalar()
    )


def quality_trend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per day and source."""
    return profiles.violations_by_source(load(spark, data_dir, "silver_events"))


def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the free-form metadata keys and values for each source."""
    return profiles.metadata_profile(load(spark, data_dir, "silver_events"))


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least one percent of all events, who skew joins and file layouts."""
    return profiles.heavy_hitters(load(spark, data_dir, "silver_events"))


def ingest_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingestion delay metrics per hour."""
    return delays.hourly_delays(load(spark, data_dir, "silver_events"))


def approx_ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ingestion delay per source and day."""
    return delays.approximate_delay_percentiles(load(spark, data_dir, "silver_events"))


def sender_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources whose timestamps are missing, in the wrong unit or implausible."""
    return delays.detect_clock_faults(load(spark, data_dir, "silver_events"))


def repair_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of silver and label each row with ``kept`` or its quarantine reason."""
    workspace = Workspace(spark, "repair")
    silver = workspace.store("silver", load(spark, data_dir, "silver_events"))
    quarantine = workspace.table("quarantine")
    repair_silver(silver, quarantine)
    events = silver.read().withColumn("reason", F.lit("kept"))
    if quarantine.exists():
        events = events.unionByName(quarantine.read().drop("origin"))
    return events.select(
        "event_id",
        "user_id",
        "event_type",
        "timestamp_ms",
        "event_time",
        "ingestion_timestamp",
        F.col("reason").alias("disposition"),
    )
