"""Check the daily purchase funnel against hand-computed results, with clicks skewed to one user."""

import pytest
from pyspark.sql import functions as F

from eventmill.gold.behaviour import daily_funnel
from eventmill.operators.joins import BROADCAST_BYTES
from tests.support import collect_tuples

FUNNEL_SCENARIOS = {
    "buys": [("view", 1), ("click", 2), ("purchase", 3)],
    "buys_too_early": [("view", 1), ("purchase", 2), ("click", 3)],
    "buys_with_the_click": [("view", 1), ("click", 2), ("purchase", 2)],
    "clicks_with_the_view": [("click", 1), ("view", 1), ("purchase", 2)],
    "never_views": [("click", 1), ("purchase", 2)],
    "bursts": [("view", 19_997), ("purchase", 19_999)],
}


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_funnel_steps_require_strictly_increasing_event_times(spark, broadcast_bytes):
    rows = [
        (user, *event) for user, events in FUNNEL_SCENARIOS.items() for event in events
    ]
    events = spark.createDataFrame(
        rows, "user_id string, event_type string, micros bigint"
    )
    skewed_clicks = spark.range(20_000).select(F.lit("bursts"), F.lit("click"), "id")
    events = events.union(skewed_clicks).withColumn(
        "event_time", F.timestamp_micros("micros")
    )
    assert collect_tuples(daily_funnel(events, broadcast_bytes).drop("event_date")) == [
        (5, 4, 2, 0.4)
    ]
