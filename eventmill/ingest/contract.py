"""The producer data contract: rules an event must satisfy to be written with the Avro schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.events import (
    MESSAGE_COLUMNS,
    SILVER_COLUMNS,
    has_invalid_type,
    metadata_or_empty,
)
from eventmill.sources.tables import Table
from eventmill.sources.workspace import cached


def with_violations(events: DataFrame) -> DataFrame:
    """Add ``reasons``, an array of all the event's contract violations.

    A message that could not be decoded has its ``fault`` as the only reason.
    """
    violations = {
        "missing_event_id": F.col("event_id").isNull(),
        "missing_user_id": F.col("user_id").isNull(),
        "missing_event_type": F.col("event_type").isNull(),
        "missing_timestamp": F.col("timestamp_ms").isNull(),
        "invalid_event_type": has_invalid_type(),
        "null_metadata_value": F.exists(
            F.map_values("metadata"), lambda value: value.isNull()
        ),
    }
    reasons = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in violations.items()))
    )
    if "fault" in events.columns:
        reasons = F.when(F.col("fault").isNull(), reasons).otherwise(F.array("fault"))
    return events.withColumn("reasons", reasons)


def filter_valid_events(validated: DataFrame) -> DataFrame:
    """Return the valid ``with_violations`` rows, replacing null metadata with an empty map."""
    return validated.filter(F.size("reasons") == 0).withColumn(
        "metadata", metadata_or_empty()
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid ``with_violations`` rows, rebalanced to avoid writing small files."""
    return validated.filter(F.size("reasons") > 0).hint("rebalance")


def enforce_contract(decoded: DataFrame, target: Table, quarantine: Table) -> None:
    """Append valid events to ``target`` and all other messages to ``quarantine``."""
    with cached(with_violations(decoded)) as validated:
        target.append(filter_valid_events(validated).select(*SILVER_COLUMNS))
        quarantine.append(
            rejected(validated).select(*MESSAGE_COLUMNS, "event_id", "reasons")
        )
