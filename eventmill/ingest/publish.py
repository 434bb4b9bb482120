"""Publish an event table as schema-tagged Avro messages."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from eventmill.functions.avro import encode_event
from eventmill.ingest.contract import filter_valid_events, rejected, with_violations
from eventmill.operators.counting import write_counted
from eventmill.sources.tables import Table
from eventmill.sources.topics import FolderTopic

log = logging.getLogger(__name__)

# Stored events are sent in the order in which they were first ingested.
PUBLISH_ORDER = ("ingestion_timestamp", "timestamp_ms", "user_id", "event_type")


class PublishReport(NamedTuple):
    """Counts of sent and rejected rows, which sum to the input row count."""

    sent: int
    rejected: int


def publish_events(
    events: DataFrame,
    send: Callable[[DataFrame], int | None],
    quarantine: Table,
    extra_columns: Sequence[str] = (),
) -> PublishReport:
    """Publish the events that satisfy the contract and quarantine the rest with their reasons.

    ``send``, for example ``Table.append`` or ``KafkaTopic.send``, receives ``event_id``, the
    ``extra_columns`` and the encoded ``payload``. The id is for tracing only; messages have no key.
    If ``send`` returns the number of messages sent, an extra count of ``events`` is avoided.
    """
    validated = with_violations(events)
    num_rejected = write_counted(rejected(validated), quarantine.append)
    num_sent = send(
        filter_valid_events(validated).select(
            "event_id", *extra_columns, encode_event().alias("payload")
        )
    )
    report = PublishReport(
        events.count() - num_rejected if num_sent is None else num_sent, num_rejected
    )
    log.info("published %d events and rejected %d", *report)
    return report


def publish_to_folder(
    events: DataFrame, topic: FolderTopic, quarantine: Table
) -> PublishReport:
    """Publish to a folder the ingest job can read, using first ingestion time as arrival time."""
    # Pass all message fields to the topic so that it can sort the rows before encoding them.
    send = partial(topic.send, order=PUBLISH_ORDER, payload=encode_event())
    return publish_events(events, send, quarantine, (*PUBLISH_ORDER, "metadata"))
