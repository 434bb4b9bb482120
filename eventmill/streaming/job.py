"""The streaming entry point: one decoded stream feeds silver and the gold minute counts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmill.ingest.decode import DECODERS
from eventmill.sources.tables import Table
from eventmill.sources.topics import FolderIntake, FolderTopic
from eventmill.streaming import runner
from eventmill.streaming.gold import (
    WATERMARK_DELAY,
    closed_minute_counts,
    closed_window_sink,
)
from eventmill.streaming.landing import bronze_sink, silver_sink
from eventmill.streaming.progress import record_progress

TRIGGER_INTERVAL = timedelta(seconds=10)


@dataclass(frozen=True)
class IngestJob:
    """A streaming ingestion job. Each output runs as a separate query with its own checkpoint.

    The source, starting offsets and rate limit are configured on the input stream; see
    ``sources.topics``. If ``interval`` is ``None``, the job stops once it has caught up.
    ``wall_clock`` uses the micro-batch time instead of arrival time as the ingestion timestamp.
    ``state_stores`` is the number of gold state partitions (default: the shuffle partition count).
    ``bronze`` optionally stores the raw messages. ``samples`` optionally stores the job's own
    metrics, in the schema that the alert rules read and labelled with ``instance``.
    """

    silver: Table
    gold: Table
    quarantine: Table
    checkpoints: str
    interval: timedelta | None = TRIGGER_INTERVAL
    wire_format: str = "json"
    watermark_delay: timedelta = WATERMARK_DELAY
    count_retries: bool = True
    wall_clock: bool = False
    state_stores: int | None = None
    bronze: Table | None = None
    samples: Table | None = None
    instance: str = "ingest"

    def start(self, messages_df: DataFrame) -> dict[str, StreamingQuery]:
        """Start or resume one query per output and return the queries by name."""
        decoded_df = DECODERS[self.wire_format](messages_df)
        if self.wall_clock:
            decoded_df = decoded_df.withColumn(
                "ingestion_timestamp", F.current_timestamp()
            )
        counts_df = closed_minute_counts(
            decoded_df,
            self.watermark_delay,
            self.count_retries,
            observed=self.samples is not None,
        )
        outputs = {
            "silver": (decoded_df, silver_sink(self.silver, self.quarantine), None),
            "gold": (counts_df, closed_window_sink(self.gold), self.state_stores),
        }
        if self.bronze is not None:
            outputs["bronze"] = (messages_df, bronze_sink(self.bronze), None)
        queries = {}
        try:
            for name, (stream_df, sink, state_partitions) in outputs.items():
                checkpoint_path = f"{self.checkpoints}/{name}"
                queries[name] = runner.start(
                    stream_df, sink, checkpoint_path, self.interval, state_partitions
                )
        except Exception:
            for query in queries.values():
                query.stop()
            raise
        return queries

    def run(
        self,
        messages_df: DataFrame,
        get_topic_size: Callable[[], int | None] = lambda: None,
        upstream_queries: Sequence[StreamingQuery] = (),
    ) -> None:
        """Run until any output or upstream query terminates or fails, then stop the others.

        ``get_topic_size`` returns the number of messages received, for sources that report no lag.
        """
        queries = self.start(messages_df)

        def report_progress() -> None:
            if self.samples is not None:
                for name, query in queries.items():
                    record_progress(
                        name, query, self.samples, self.instance, get_topic_size()
                    )

        supervised_queries = [*queries.values(), *upstream_queries]
        runner.supervise(
            supervised_queries, draining=self.interval is None, on_poll=report_progress
        )

    def run_on_folder(self, topic: FolderTopic) -> None:
        """Run on a folder of message files, splitting them to fit the topic's batch size limit."""
        intake = FolderIntake(self.silver.spark, topic, self.checkpoints)
        checkpoint_path = f"{self.checkpoints}/relay"
        relay_query = runner.start(
            intake.arrivals(), intake.relay, checkpoint_path, self.interval
        )
        try:
            if self.interval is None:
                relay_query.awaitTermination()
            self.run(intake.messages(), intake.size, [relay_query])
        finally:
            relay_query.stop()
