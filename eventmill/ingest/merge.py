"""Insert-only merge that deduplicates silver by event id, keeping the first arrival."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.events import ARRIVAL_ORDER, MESSAGE_COLUMNS, SILVER_COLUMNS
from eventmill.ingest.decode import decode_any
from eventmill.ingest.id_filter import IdIndex
from eventmill.operators.joins import keys_to_exclude
from eventmill.operators.pick import first_by
from eventmill.sources.tables import Batch, Table
from eventmill.sources.workspace import cached


def without_id(decoded: DataFrame) -> DataFrame:
    """Return quarantine rows (position, payload and ``reason``) for messages with no event id.

    They cannot be merged: a null key never matches, so every replay would insert them again.
    """
    columns = [name for name in ("topic", *MESSAGE_COLUMNS) if name in decoded.columns]
    reason = F.coalesce("fault", F.lit("missing_event_id")).alias("reason")
    return decoded.filter(F.col("event_id").isNull()).select(*columns, reason)


def new_events(decoded: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return the first arrival of each event id that is not in ``existing``.

    Existing ids are checked across all dates, because a retry may have a different event time.
    """
    first_arrivals = first_by(
        decoded.dropna(subset="event_id"), ["event_id"], ARRIVAL_ORDER
    )
    if existing is None:
        return first_arrivals
    return first_arrivals.join(
        keys_to_exclude(existing, decoded, "event_id"), "event_id", "left_anti"
    )


def cache_for_merge(decoded: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the parts of ``decoded`` that a merge needs until the outermost ``with`` block exits.

    All merges of ``decoded`` within the block share the cache, so it is read and decoded once.
    """
    messages = _drop_unneeded_payloads(decoded)
    return (
        cached(messages)
        if messages.storageLevel == StorageLevel.NONE
        else nullcontext(messages)
    )


def insert_new_events(
    decoded: DataFrame,
    silver: Table,
    quarantine: Table,
    batch: Batch | None = None,
    extra_columns: Sequence[str] = (),
    index: IdIndex | None = None,
) -> None:
    """Merge decoded messages into ``silver``, creating it if needed. Rows are never updated.

    The merge is idempotent for both tables. Only one job may insert into a table at a time;
    maintenance can run concurrently and updates the ``IdIndex`` that avoids most of the scan.
    A job may pass its own ``index`` of ``silver``, such as one that is aware of its backlog.
    """
    columns = [*SILVER_COLUMNS, *extra_columns]
    with cache_for_merge(decoded) as messages:
        rejected = without_id(messages)
        if batch is None and quarantine.exists():
            rejected = rejected.join(
                quarantine.read(), list(ARRIVAL_ORDER), "left_anti"
            )
        quarantine.append(rejected.hint("rebalance"), batch)
        existing_ids = (
            (index or IdIndex(silver)).stored_ids(messages) if silver.exists() else None
        )
        new_rows = new_events(messages.select(*columns, *ARRIVAL_ORDER), existing_ids)
        silver.append(new_rows.select(*columns), batch)


def load_mixed_topics(
    messages: DataFrame, topics: Sequence[str], silver: Table, quarantine: Table
) -> None:
    """Build ``silver`` from JSON and Avro messages of several topics, deduplicated across them.

    ``messages`` has a ``topic`` column; ties in arrival time are broken by the order of ``topics``.
    Each row also records its wire format and its delivery count per format.
    """
    precedence = F.array_position(F.lit(list(topics)), F.col("topic"))
    order = ["broker_time", precedence, "partition_id", "msg_offset"]
    delivery_counts = [
        F.count_if(F.col("wire_format") == name).alias(f"{name}_deliveries")
        for name in ("json", "avro")
    ]
    with cached(_drop_unneeded_payloads(decode_any(messages))) as decoded:
        quarantine.replace(without_id(decoded).hint("rebalance"))
        events = decoded.select(*SILVER_COLUMNS, "wire_format", "topic", *ARRIVAL_ORDER)
        deduped = first_by(
            events.dropna(subset="event_id"), ["event_id"], order, *delivery_counts
        )
        silver.replace(deduped.drop("topic", *ARRIVAL_ORDER))


def _drop_unneeded_payloads(decoded: DataFrame) -> DataFrame:
    """Null out payloads of rows with an event id; only quarantined payloads need to be cached."""
    return decoded.withColumn(
        "payload", F.when(F.col("event_id").isNull(), F.col("payload"))
    )
