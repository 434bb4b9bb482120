"""Store raw messages in the bronze table and rebuild silver from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import ARRIVAL_ORDER, MESSAGE_COLUMNS, SILVER_COLUMNS
from eventmill.functions.times import utc_date
from eventmill.ingest.contract import filter_valid_events, rejected, with_violations
from eventmill.ingest.decode import DECODERS
from eventmill.operators.pick import first_by
from eventmill.sources.tables import Batch, Table
from eventmill.sources.workspace import cached


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the bronze table at ``path``, partitioned by ingest date."""
    return Table(spark, path, partition_by="ingest_date")


def append_to_bronze(
    messages: DataFrame, bronze: Table, batch: Batch | None = None
) -> None:
    """Append messages to bronze with their payloads unmodified."""
    bronze.append(messages.withColumn("ingest_date", utc_date("broker_time")), batch)


def rebuild_silver(
    bronze: Table,
    silver: Table,
    quarantine: Table,
    start_date: date | None = None,
    end_date: date | None = None,
    wire_format: str = "json",
) -> None:
    """Overwrite ``silver`` with each event's first *valid* delivery in the ingest date range.

    The live stream keeps the first delivery even if it is invalid; here a valid retry replaces it.
    The whole inclusive range is deduplicated together, so the rebuild is order-independent and
    idempotent. Each row keeps its message's position and the event's number of ``deliveries``.
    """
    messages = bronze.read()
    if start_date is not None:
        messages = messages.filter(F.col("ingest_date") >= start_date)
    if end_date is not None:
        messages = messages.filter(F.col("ingest_date") <= end_date)
    dedup_order = [F.size("reasons") > 0, *ARRIVAL_ORDER]
    with cached(with_violations(DECODERS[wire_format](messages))) as validated:
        quarantine.replace(
            rejected(validated).select(*MESSAGE_COLUMNS, "event_id", "reasons")
        )
        events_with_id = validated.dropna(subset="event_id")
        events = events_with_id.select(*SILVER_COLUMNS, *ARRIVAL_ORDER, "reasons")
        deduplicated = first_by(
            events, ["event_id"], dedup_order, F.count("*").alias("deliveries")
        )
        silver.replace(filter_valid_events(deduplicated).drop("reasons", "broker_time"))
