"""Start and supervise streaming queries that write through a ``foreachBatch`` sink."""

import time
from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmill.session import state_partitions
from eventmill.sources.tables import Batch
from eventmill.sources.workspace import cached

Sink = Callable[[DataFrame, Batch], None]

POLL_SECONDS = 5


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval: timedelta | None = None,
    state_stores: int | None = None,
) -> StreamingQuery:
    """Start a query that writes to ``sink`` every ``interval``, or with ``availableNow`` if None.

    Spark may retry an uncommitted batch, so the sink passes the ``Batch`` to its writes to make
    them idempotent. Batch IDs are scoped by the query ID stored in the checkpoint: a restart keeps
    it, while a new checkpoint, whose batch IDs start from zero again, gets a new one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, Batch(query_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(checkpoint)
    )
    if interval is None:
        writer.trigger(availableNow=True)
    else:
        writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )
    with state_partitions(stream.sparkSession, state_stores):
        return writer.start()


def drain(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval: timedelta | None = None,
    state_stores: int | None = None,
) -> None:
    """Process all available input since the checkpoint, then stop."""
    query = start(stream, sink, checkpoint, interval, state_stores)
    try:
        if interval is None:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        query.stop()


def fan_out(sinks: Collection[Sink]) -> Sink:
    """Return a sink that writes to all ``sinks``, caching each micro-batch to read it only once."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            for sink in sinks:
                sink(batch_df, batch)

    return write_batch


def await_first_batch(queries: Collection[StreamingQuery]) -> None:
    """Wait until every query has completed a micro-batch or terminated."""
    while any(query.isActive and query.lastProgress is None for query in queries):
        time.sleep(0.05)


def supervise(
    queries: Collection[StreamingQuery],
    draining: bool = False,
    on_poll: Callable[[], None] = lambda: None,
) -> None:
    """Wait for any query to terminate, stop the others, and propagate any query failure.

    When ``draining``, a query that terminates without an error does not stop the others.
    ``on_poll`` is called every few seconds and once more at the end.
    """
    try:
        while active := [query for query in queries if query.isActive]:
            any_terminated = len(active) < len(queries)
            if (any_terminated and not draining) or any(
                query.exception() for query in queries
            ):
                break
            if not active[0].awaitTermination(POLL_SECONDS):
                on_poll()
    finally:
        for query in queries:
            query.stop()
    on_poll()
    for query in queries:
        query.awaitTermination()
