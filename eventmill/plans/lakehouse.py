"""The standard lakehouse tables under one root path, and the pipelines that span them."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventmill.functions.times import latest_time
from eventmill.ingest.bronze import bronze_table, append_to_bronze
from eventmill.ingest.decode import DECODERS
from eventmill.ingest.id_filter import IdIndex
from eventmill.ingest.merge import insert_new_events
from eventmill.maintenance.files import (
    RETENTION,
    RetentionReport,
    abandoned_files,
    expired_files,
)
from eventmill.maintenance.rewrite import TARGET_FILE_BYTES, compact
from eventmill.plans.refresh import ServingTables, refresh, set_aside_anonymous
from eventmill.plans.upkeep import daily_maintenance
from eventmill.quality.gate import GateResult
from eventmill.sources.tables import Batch, Table
from eventmill.streaming.job import IngestJob


class Lakehouse:
    """Defines the tables shared by the entry points. The tables do not need to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        root = str(root).rstrip("/")
        self.checkpoints = f"{root}/checkpoints"
        self.bronze = bronze_table(spark, f"{root}/bronze")
        self.silver = Table(spark, f"{root}/silver")
        self.silver_ids = IdIndex(self.silver)
        self.minute_counts = Table(spark, f"{root}/gold/minute_counts")
        self.serving = ServingTables(
            user_metrics=Table(spark, f"{root}/gold/user_metrics"),
            features=Table(spark, f"{root}/features/user_activity"),
        )
        self.refused_messages = Table(spark, f"{root}/quarantine/messages")
        self.invalid_messages = Table(spark, f"{root}/quarantine/invalid_messages")
        self.anonymous_events = Table(spark, f"{root}/quarantine/anonymous_events")
        self.samples = Table(spark, f"{root}/monitoring/samples")
        self.unneeded_files = Table(spark, f"{root}/maintenance/unneeded_files")

    def load(
        self, messages: DataFrame, batch: Batch, wire_format: str = "json"
    ) -> GateResult:
        """Load raw messages through bronze, silver and the quality gate into the serving tables.

        Features are materialised up to the latest ``broker_time``. Idempotent per ``batch``.
        """
        append_to_bronze(messages, self.bronze, batch)
        decoded_df = DECODERS[wire_format](messages)
        insert_new_events(decoded_df, self.silver, self.refused_messages, batch)
        events = set_aside_anonymous(self.silver.read(), self.anonymous_events)
        return refresh(events, self.serving, end=latest_time(messages, "broker_time"))

    def ingest_job(self, **options) -> IngestJob:
        """Create the streaming job for this lakehouse, forwarding ``options`` to ``IngestJob``."""
        tables = self.silver, self.minute_counts, self.refused_messages
        return IngestJob(*tables, self.checkpoints, **options)

    def maintain(
        self,
        cluster_by: Sequence[str] = ("user_id",),
        retention: timedelta = RETENTION,
        target_bytes: int = TARGET_FILE_BYTES,
        now: datetime | None = None,
    ) -> dict[str, RetentionReport]:
        """Run daily maintenance, rebuild the id index and compact the other append-only tables.

        Also overwrites ``unneeded_files`` with a list of every table's expired and orphan files.
        """
        reports = daily_maintenance(
            self.silver, self.minute_counts, now, cluster_by, target_bytes, retention
        )
        self.silver_ids.rebuild()
        for table in (self.bronze, self.refused_messages, self.samples):
            compact(table, target_bytes, now)
        now = now or datetime.now(UTC)
        file_listings = (
            list_files(table, now, retention).select("path", "length")
            for table in self._tables()
            for list_files in (expired_files, abandoned_files)
        )
        self.unneeded_files.replace(
            reduce(DataFrame.union, file_listings).hint("rebalance")
        )
        return reports

    def _tables(self) -> list[Table]:
        members = (
            *vars(self).values(),
            *vars(self.serving).values(),
            self.silver_ids.table,
        )
        return [member for member in members if isinstance(member, Table)]
