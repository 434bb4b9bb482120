"""Tests for the ingest job's streaming progress metrics."""

import pytest

from eventmill.monitoring import alerts, series
from eventmill.plans.lakehouse import Lakehouse
from eventmill.sources.replay import Replay
from eventmill.streaming import progress
from eventmill.streaming.queries import stream_progress_metrics
from tests.support import (
    at,
    create_df,
    payload,
    collect_records,
    stored,
    collect_tuples,
)


def make_kafka_progress(batch_id):
    """Build a synthetic progress report in the format of Spark's Kafka source."""
    source = {
        "description": "KafkaV2[Subscribe[events]]",
        "endOffset": {"events": {"0": 100, "1": 50}},
        "latestOffset": {"events": {"0": 40_100, "1": 20_050}},
    }
    return {
        "batchId": batch_id,
        "timestamp": at(seconds=30 * batch_id - 2).isoformat(),
        "numInputRows": 1_000,
        "durationMs": {"triggerExecution": 2_000},
        "stateOperators": [{"operatorName": "dedupe", "numRowsDroppedByWatermark": 3}],
        "sources": [source],
    }


def test_kafka_progress_triggers_lag_alert(spark):
    reports = [make_kafka_progress(batch_id) for batch_id in range(2)]
    samples, _ = progress.progress_samples(spark, reports, "site", "silver")
    assert dict(collect_tuples(samples.groupBy("metric").max("sample_value"))) == {
        series.BATCH_SECONDS: 2,
        series.PROCESSING_SECONDS: 2,
        series.MESSAGES_IN: 2_000,
        series.CONSUMER_LAG: 60_000,
        progress.ROWS_PER_SECOND: 500,
        progress.DROPPED_LATE_ROWS: 6,
    }
    incidents = collect_tuples(
        alerts.HIGH_LAG.incidents(samples), "subject", "fired_at"
    )
    assert incidents == [("site-silver", at(minutes=2))]


def test_replay_counts_all_messages_and_ends_with_zero_lag(spark, typical_data):
    samples = collect_records(
        stream_progress_metrics(spark, typical_data).orderBy("sample_time")
    )

    def get_metric_values(metric, query):
        query_samples = [sample for sample in samples if query in sample["series_id"]]
        return [
            sample["sample_value"]
            for sample in query_samples
            if sample["metric"] == metric
        ]

    for query in ("silver", "gold"):
        lag = get_metric_values(series.CONSUMER_LAG, query)
        assert lag == sorted(lag, reverse=True)
        assert lag[0] > 0 == lag[-1]
        assert get_metric_values(series.MESSAGES_IN, query)[-1] == len(
            stored(typical_data, "topic_messages")
        )
        assert min(get_metric_values(series.BATCH_SECONDS, query)) > 0
    assert get_metric_values(progress.DROPPED_LATE_ROWS, "gold")[-1] > 0
    assert get_metric_values(progress.DROPPED_LATE_ROWS, "silver")[-1] == 0


@pytest.mark.parametrize("count_retries", [True, False])
def test_late_row_counter_matches_rows_dropped_from_gold_across_restarts(
    spark, workspace, count_retries
):
    lake, sent_count = Lakehouse(spark, workspace.root), 0
    options = {
        "samples": lake.samples,
        "count_retries": count_retries,
        "state_stores": 1,
    }
    # Event times in minutes, one list per run. The last message closes all earlier windows.
    for minutes in ([0, 60], [1, 1, 1, 2, 55, 61], [1, 1, 300]):
        payloads = [
            payload(f"e{sent_count + n}", time=at(minutes=m))
            for n, m in enumerate(minutes)
        ]
        rows = [
            (0, sent_count + n, at(seconds=sent_count), body)
            for n, body in enumerate(payloads)
        ]
        topic = Replay(
            create_df(spark, "topic_messages", rows), workspace.path("topic"), batches=1
        )
        lake.ingest_job(interval=None, **options).run(topic.release().stream())
        sent_count += len(rows)
    gold_samples = lake.samples.read().filter("series_labels['query'] = 'gold'")
    totals = dict(collect_tuples(gold_samples.groupBy("metric").max("sample_value")))
    gold_count = sum(
        count for (count,) in collect_tuples(lake.minute_counts.read(), "event_count")
    )
    assert totals[series.MESSAGES_IN] == sent_count
    assert totals[progress.DROPPED_LATE_ROWS] == sent_count - 1 - gold_count == 6
