"""Sliced operators must return the same results as the equivalent plain windows and joins."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmill.functions.times import SECOND
from eventmill.operators import gaps, joins, ordered, ranks
from eventmill.operators.asof import aggregate_as_of
from eventmill.operators.pick import first_by, last_by
from tests.support import assert_same_rows, at, collect_tuples

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def rows(spark):
    """Return a DataFrame with unique positions, one hot key, a null key and null values."""
    rng = random.Random(1)
    keys = ["hot"] * 4 + ["a", "b", None]
    values = [None, *range(-3, 9)]
    data = [
        (rng.choice(keys), n, rng.choice(values))
        for n in rng.sample(range(-200, 800), 400)
    ]
    return spark.createDataFrame(data, "key string, position long, value long")


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("width", [None, 1, 37, 5_000])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_plain_window(rows, width, inclusive):
    aggregates = {
        f.__name__: f("value") for f in (ordered.total, ordered.lowest, ordered.highest)
    }
    result = ordered.with_running_aggregates(
        rows,
        ["key"],
        ["position"],
        aggregates,
        slices=width and F.floor(F.col("position") / width),
        inclusive=inclusive,
        overall={"everything": ordered.total("value")},
    )
    key_window = Window.partitionBy("key")
    frame_end = 0 if inclusive else -1
    running_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    expected_cols = [
        agg.result().over(running_window).alias(name)
        for name, agg in aggregates.items()
    ]
    assert collect_tuples(result) == collect_tuples(
        rows.select("*", *expected_cols, F.sum("value").over(key_window))
    )


def test_with_previous_matches_lag_across_empty_slices(rows):
    result = ordered.with_previous(
        rows, ["key"], ["position"], ["value"], F.col("position")
    )
    expected_col = F.lag(F.struct("position", "value")).over(
        Window.partitionBy("key").orderBy("position")
    )
    assert collect_tuples(result) == collect_tuples(
        rows.withColumn("previous", expected_col)
    )


def test_running_aggregates_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("key", F.lit("hot"))
    slices = F.floor(F.col("id") / 100)
    result = ordered.with_running_aggregates(
        skewed_df, ["key"], ["id"], {"sum": ordered.total("id")}, slices=slices
    )
    assert largest_partition_share(result.filter("sum >= 0")) < 0.25


def test_overlapping_blocks_rejects_overlap_greater_than_width(rows):
    with pytest.raises(ValueError, match="overlap"):
        ordered.overlapping_blocks(rows, F.col("position"), width=5, overlap=6)


def test_first_by_and_last_by_return_whole_rows_and_sort_nulls_first(spark):
    data = [
        ("k", None, "first"),
        ("k", 2, None),
        ("k", 1, "middle"),
        (None, 1, "keyless"),
    ]
    df = spark.createDataFrame(data, "key string, rank int, label string")
    first_df = first_by(df, ["key"], ["rank"])
    assert collect_tuples(first_df) == [(None, 1, "keyless"), ("k", None, "first")]
    assert collect_tuples(last_by(df, ["key"], ["rank"])) == [
        (None, 1, "keyless"),
        ("k", 2, None),
    ]


def test_aggregate_as_of_matches_range_join(spark, rows):
    probe_rows = [
        (key, n)
        for key in ("hot", "a", "new", None)
        for n in (None, *range(-250, 850, 25))
    ]
    probes = spark.createDataFrame(probe_rows * 2, "key string, asked long")
    aggregates = {"balance": ordered.total("value")}
    result = aggregate_as_of(
        probes, rows, ["key"], probe_at="asked", change_at="position", folds=aggregates
    )
    changes = rows.dropna().collect()

    def expected_balance(key, position):
        key_changes = [
            change for change in changes if change.key == key and position is not None
        ]
        values = [change.value for change in key_changes if change.position <= position]
        return sum(values) if values else None

    assert_same_rows(
        collect_tuples(result),
        [(*probe, expected_balance(*probe)) for probe in probe_rows * 2],
    )


def test_ranks_give_exact_medians_and_percentiles(rows):
    non_null_df = rows.dropna(subset="value")
    ranked_df = ranks.with_ranks(
        ranks.value_counts(non_null_df, ["key"], ["value"]), ["key"], ["value"]
    )
    result = ranked_df.groupBy("key").agg(
        ranks.median("value"), ranks.percentile("value", 75)
    )
    upper_quartile = F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY value)")
    assert collect_tuples(result) == collect_tuples(
        non_null_df.groupBy("key").agg(F.median("value"), upper_quartile)
    )


def test_assign_row_numbers_expands_duplicates_in_chunks(rows):
    result = ranks.assign_row_numbers(rows, ["key"], ["value"], "number", chunk=4)
    expected_col = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    assert collect_tuples(result) == collect_tuples(
        rows.select("key", "value", expected_col)
    )


def test_streak_spans_multiple_slices(spark):
    seconds = [
        n
        for n in range(4 * gaps.STEPS_PER_SLICE)
        if n not in (7, gaps.STEPS_PER_SLICE - 1)
    ]
    ticks = spark.createDataFrame([(at(seconds=n),) for n in seconds], "tick timestamp")
    streaks = gaps.with_streak_start(ticks, [], "tick", SECOND).groupBy("streak_start")
    assert collect_tuples(
        gaps.find_streaks(ticks, [], "tick", SECOND)
    ) == collect_tuples(streaks.agg(F.max("tick")))
    assert collect_tuples(streaks.count()) == [
        (at(), 7),
        (at(seconds=8), gaps.STEPS_PER_SLICE - 9),
        (at(seconds=gaps.STEPS_PER_SLICE), 3 * gaps.STEPS_PER_SLICE),
    ]


def test_inactivity_equal_to_session_gap_starts_new_session(spark):
    times = [at(), at(minutes=3, microseconds=-1), at(minutes=6, microseconds=-1)]
    events = spark.createDataFrame(
        [("u", time) for time in times], "user string, time timestamp"
    )
    sessionizer = gaps.Sessions(("user",), "time", timedelta(minutes=3))
    sessions = sessionizer.assign(events, sessionizer.merge(sessionizer.spans(events)))
    assert collect_tuples(sessions, "time", "session_number") == list(
        zip(times, [1, 1, 2], strict=True)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_lookup_join_matches_left_join_with_and_without_broadcast(
    spark, rows, broadcast_bytes
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), (None, 3)], "key string, found int"
    )
    result = joins.lookup_join(rows, lookup_df, ["key"], broadcast_bytes)
    assert collect_tuples(result) == collect_tuples(rows.join(lookup_df, "key", "left"))


def test_lookup_join_salts_hot_and_null_keys_above_broadcast_threshold(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    lookup_df = spark.range(9_000).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    joined_df = joins.lookup_join(
        spark.range(9_000).withColumn("key", key), lookup_df, ["key"], 0
    )
    assert largest_partition_share(joined_df) < 0.3


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_existing_keys_are_excluded_with_and_without_broadcast(
    spark, rows, broadcast_bytes
):
    incoming_df = spark.createDataFrame(
        [("hot",), ("hot",), ("new",), (None,)], "key string"
    )
    existing_keys = joins.keys_to_exclude(rows, incoming_df, "key", broadcast_bytes)
    assert collect_tuples(incoming_df.join(existing_keys, "key", "left_anti")) == [
        (None,),
        ("new",),
    ]


def test_fits_broadcast_measures_bytes_not_rows(spark):
    wide_row_df = spark.range(1).select(F.repeat(F.lit("x"), 5_000).alias("text"))
    assert not joins.fits_broadcast(wide_row_df, limit=5_000)
    assert joins.fits_broadcast(wide_row_df, limit=6_000)
