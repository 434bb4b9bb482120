"""Pipeline entry points, run against a copy of a dataset's silver table and recorded messages."""

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.times import SECOND, latest_time
from eventmill.ingest.decode import decode_json
from eventmill.ingest.publish import publish_to_folder
from eventmill.maintenance.audit import SilverAudit
from eventmill.maintenance.files import RETENTION, apply_retention
from eventmill.maintenance.rewrite import cluster, compact
from eventmill.plans.lakehouse import Lakehouse
from eventmill.plans.refresh import refresh, set_aside_anonymous
from eventmill.quality.acceptance import (
    run_acceptance_with_restarts,
    all_passed,
    inspect_table,
)
from eventmill.sources.datasets import load, load_spread, table_path
from eventmill.sources.replay import REPLAY_BATCH_ROWS, Replay
from eventmill.sources.tables import Batch
from eventmill.sources.workspace import Workspace, checkpoint
from eventmill.streaming import runner
from eventmill.streaming.job import IngestJob


def topic_to_gold_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw messages through to the serving tables and report new event counts per user."""
    lake = _create_lakehouse_with_silver(Workspace(spark, "end-to-end"), data_dir)
    batch = Batch("topic-load", 1)
    lake.load(load_spread(spark, data_dir, "topic_messages"), batch)
    counts = (
        lake.silver.read_batch(batch)
        .groupBy("user_id")
        .agg(F.count("*").alias("new_events"))
    )
    users = (
        lake.serving.read().join(counts, "user_id", "left").fillna({"new_events": 0})
    )
    return users.select(
        "user_id",
        "total_events",
        "total_purchases",
        "last_active",
        "new_events",
        "feature_type",
        "feature_time",
    )


def _create_lakehouse_with_silver(workspace: Workspace, data_dir: str) -> Lakehouse:
    lake = Lakehouse(workspace.spark, workspace.path("lake"))
    lake.silver.append(load(workspace.spark, data_dir, "silver_events"))
    return lake


def _build_catch_up_job(lake: Lakehouse, **options) -> IngestJob:
    cores = lake.silver.spark.sparkContext.defaultParallelism
    return lake.ingest_job(interval=None, state_stores=cores, **options)


def _build_concurrent_steps(
    lake: Lakehouse, end: datetime | None
) -> dict[str, Callable[[], object]]:
    silver = lake.silver
    silver_snapshot = set_aside_anonymous(silver.read(), lake.anonymous_events)
    return {
        "compact": lambda: compact(silver),
        "cluster": lambda: cluster(silver, ["user_id"]),
        "refresh": lambda: refresh(silver_snapshot, lake.serving, end),
        "expire": lambda: apply_retention(
            silver, datetime.now(UTC) + RETENTION + SECOND
        ),
    }
