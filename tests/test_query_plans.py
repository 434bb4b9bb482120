"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from eventmill.features.history import features_as_of
from eventmill.gold.users import user_metrics
from eventmill.ingest.audits import reconcile_deliveries
from eventmill.ingest.decode import decode_any, decode_json
from eventmill.ingest.merge import new_events
from eventmill.monitoring import series
from eventmill.monitoring.queries import counter_rates
from eventmill.operators.asof import aggregate_as_of
from eventmill.operators.ordered import total
from eventmill.quality.gate import gate_report
from eventmill.sources.datasets import load

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def table(spark, rough_data_dir):
    return lambda name: load(spark, rough_data_dir, name)


def steps(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}", plan_text, re.MULTILINE))


def test_user_metrics_reads_four_columns_and_shuffles_partial_aggregates(plan, table):
    plan_text = plan(user_metrics(table("silver_events")))
    assert (
        "struct<event_id:string,user_id:string,event_type:string,event_time:timestamp>"
        in plan_text
    )
    assert "partial_count" in plan_text
    assert steps(plan_text, "Exchange") == 1


def test_gate_rules_share_one_column_pruned_scan(plan, table):
    plan_text = plan(gate_report(table("silver_events")))
    assert steps(plan_text, "Scan") == 1
    assert "ReadSchema: struct<user_id:string,event_type:string>" in plan_text


def test_filters_on_decoded_fields_do_not_repeat_decoding(plan, table):
    decoded_df = decode_any(table("topic_messages"))
    filtered_plan = plan(
        decoded_df.filter("event_id IS NOT NULL AND event_time > '2025-01-01'")
    )
    assert filtered_plan.count("from_json") == plan(decoded_df).count("from_json")
    assert (steps(filtered_plan, "Scan"), steps(filtered_plan, "ArrowEvalPython")) == (
        1,
        1,
    )


def test_reconciliation_scans_topic_once(plan, table):
    assert (
        steps(plan(reconcile_deliveries(decode_json(table("topic_messages")))), "Scan")
        == 1
    )


def test_small_batch_uses_broadcast_joins_to_avoid_shuffling_silver(plan, table):
    plan_text = plan(
        new_events(decode_json(table("topic_messages")), table("silver_events"))
    )
    assert "ReadSchema: struct<event_id:string>" in plan_text
    assert (
        steps(plan_text, "BroadcastHashJoin"),
        steps(plan_text, "SortMergeJoin"),
    ) == (2, 0)


def test_counter_rates_pushes_down_metric_filter_and_does_not_shuffle_exploded_rows(
    spark, plan, rough_data_dir
):
    plan_text = plan(counter_rates(spark, rough_data_dir))
    assert re.search(
        rf"PushedFilters: .*In\(metric, .*{series.PARTITION_OFFSET}", plan_text
    )
    assert steps(plan_text, "Exchange") == 2
    assert not re.search(r"hashpartitioning\(.*tick", plan_text)


def test_as_of_join_shuffles_full_rows_once_without_checkpoint(plan, table):
    plan_text = plan(features_as_of(table("feature_requests"), table("silver_events")))
    # The other two exchanges shuffle only one pre-aggregated row per slice of a hot key.
    assert plan_text.count("hashpartitioning") == 3
    assert "partial_max" in plan_text
    assert (
        steps(plan_text, "BroadcastHashJoin"),
        steps(plan_text, "SortMergeJoin"),
    ) == (1, 0)
    assert not re.search("ExistingRDD|rangepartitioning", plan_text)


def test_requests_with_same_user_and_timestamp_are_spread_across_partitions(spark):
    skewed_df = spark.range(8_000).withColumns({"user": F.lit("hot"), "at": F.lit(1)})
    aggregates = {"seen": total("at")}
    result = aggregate_as_of(
        skewed_df, skewed_df, ["user"], probe_at="at", change_at="at", folds=aggregates
    )
    partition_counts = result.groupBy(F.spark_partition_id(), "seen").count().collect()
    assert {row.seen for row in partition_counts} == {8_000}
    assert max(row["count"] for row in partition_counts) < 4_000
