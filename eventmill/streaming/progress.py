"""Convert streaming query progress into metric samples for alerts and service-level monitoring."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmill.monitoring import series
from eventmill.sources.tables import Batch, Table
from eventmill.streaming.gold import WINDOW_ENDS

ROWS_PER_SECOND = "spark_streaming_processed_rows_per_second"
DROPPED_LATE_ROWS = "spark_streaming_dropped_late_rows_total"
# Spark's stateful aggregation operator. It receives partial aggregates, so it undercounts late rows.
AGGREGATE_OPERATOR = "stateStoreSave"


class ProgressTotals(NamedTuple):
    """A query's cumulative consumed and dropped counts, and its last watermark in epoch seconds."""

    consumed: int = 0
    dropped: int = 0
    watermark: float = 0.0


def record_progress(
    query_name: str,
    query: StreamingQuery,
    samples_table: Table,
    instance: str,
    topic_size: int | None = None,
) -> None:
    """Append samples for the micro-batches of ``query`` not yet recorded in ``samples_table``.

    The cumulative counters are committed with the samples, so they persist across restarts.
    """
    version = samples_table.version()
    writer_id = str(query.id)
    reports = [
        json.loads(report.json)
        for report in query.recentProgress
        if "addBatch" in report.durationMs
        and not version.includes(Batch(writer_id, report.batchId))
    ]
    if reports:
        previous_totals = ProgressTotals(*version.notes.get(writer_id, ()))
        samples_df, totals = progress_samples(
            samples_table.spark,
            reports,
            instance,
            query_name,
            previous_totals,
            topic_size,
        )
        samples_table.append(
            samples_df,
            Batch(writer_id, reports[-1]["batchId"]),
            notes={writer_id: totals},
        )


def progress_samples(
    spark: SparkSession,
    reports: Sequence[Mapping],
    instance: str,
    query_name: str,
    totals: ProgressTotals = ProgressTotals(),
    topic_size: int | None = None,
) -> tuple[DataFrame, ProgressTotals]:
    """Return metric samples and updated totals for a query's consecutive progress reports.

    For Kafka, consumer lag comes from the reported offsets. For other sources, it is
    ``topic_size`` minus the messages consumed so far.
    """
    metric_records = []
    for report in reports:
        watermark = report.get("eventTime", {}).get("watermark")
        totals = ProgressTotals(
            totals.consumed + report["numInputRows"],
            totals.dropped + _count_late_messages(report, totals.watermark),
            (
                datetime.fromisoformat(watermark).timestamp()
                if watermark
                else totals.watermark
            ),
        )
        batch_seconds = max(report["durationMs"]["triggerExecution"], 1) / 1000
        metrics = {
            series.BATCH_SECONDS: batch_seconds,
            series.PROCESSING_SECONDS: batch_seconds,
            ROWS_PER_SECOND: report["numInputRows"] / batch_seconds,
            series.MESSAGES_IN: totals.consumed,
            series.CONSUMER_LAG: _consumer_lag(report, totals.consumed, topic_size),
            DROPPED_LATE_ROWS: totals.dropped,
        }
        finished_at = datetime.fromisoformat(report["timestamp"]) + timedelta(
            seconds=batch_seconds
        )
        metric_records.append(
            {"sample_time": finished_at.isoformat(), "values": metrics}
        )
    schema = "array<struct<sample_time: timestamp, values: map<string, double>>>"
    samples_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.from_json(F.lit(json.dumps(metric_records)), schema)))
        .select("sample_time", F.explode("values").alias("metric", "sample_value"))
        .dropna()
    )
    labels = {
        "consumergroup": f"{instance}-{query_name}",
        "instance": instance,
        "query": query_name,
    }
    return series.to_labelled_samples(samples_df, labels), totals


def _count_late_messages(report: Mapping, previous_watermark: float) -> int:
    """Count messages dropped as late. Spark filters each batch by the previous batch's watermark."""
    histogram = (
        report.get("observedMetrics", {}).get(WINDOW_ENDS, {}).get("histogram") or []
    )
    operators = (
        op
        for op in report["stateOperators"]
        if op["operatorName"] != AGGREGATE_OPERATOR
    )
    rows_in_closed_windows = sum(
        round(bucket["y"]) for bucket in histogram if bucket["x"] <= previous_watermark
    )
    return rows_in_closed_windows + sum(
        op["numRowsDroppedByWatermark"] for op in operators
    )


def _consumer_lag(
    report: Mapping, consumed_count: int, topic_size: int | None
) -> int | None:
    if topic_size is not None:
        return max(topic_size - consumed_count, 0)
    (source,) = report["sources"]
    if not source["description"].startswith("Kafka"):
        return None
    latest_offset_sum, end_offset_sum = (
        sum(
            offset
            for partition_offsets in source[offset_key].values()
            for offset in partition_offsets.values()
        )
        for offset_key in ("latestOffset", "endOffset")
    )
    return latest_offset_sum - end_offset_sum
