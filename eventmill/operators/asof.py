"""As-of joins that compute point-in-time aggregates per key without a range join."""

import json
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.containers import row_hash
from eventmill.operators.ordered import MergeableAggregate
from eventmill.session import shuffle_partitions

# Split a key every SAMPLES_PER_SLICE sampled rows, so a slice is about a quarter of a partition.
SAMPLES_PER_SLICE = 10
SLICES_PER_PARTITION = 4


def aggregate_as_of(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    probe_at: str,
    change_at: str,
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add to each probe row the aggregates ``folds`` over its key's changes at or before it.

    ``highest(struct(time, ...))`` gives the classic as-of join and ``total(...)`` a running
    balance. The aggregates are null if no change matches, or if the probe's key or position is
    null. The position columns ``probe_at`` and ``change_at`` hold timestamps, integers or strings.

    Both sides are unioned into one timeline, shuffled once and aggregated in one pass. A bounded
    sample detects hot keys and splits them into slices; one summary row per slice carries their
    aggregates across slice boundaries.
    """
    is_joinable = _all_not_null(*keys, probe_at)
    change_rows = changes.filter(_all_not_null(*keys, change_at)).select(
        *keys,
        _place(changes, keys, change_at, F.lit(-1).cast("bigint")),
        *(_to_column(agg.value).alias(name) for name, agg in folds.items()),
    )
    probe_rows = probes.filter(is_joinable).select(
        "*", _place(probes, keys, probe_at, F.shiftrightunsigned(row_hash(probes), 1))
    )
    timeline = _with_slices(
        probe_rows.unionByName(change_rows, allowMissingColumns=True)
    )
    is_probe = F.col("_place.tie") >= 0
    slice_id = F.col("_slice")

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(slice_id)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_summary = (
        timeline.filter(slice_id >= 0)
        .groupBy(*keys, "_slice")
        .agg(*(agg.aggregate(name).alias(name) for name, agg in folds.items()))
        .withColumns(
            {
                f"_carried_{n}": agg.aggregate(n).over(preceding_window)
                for n, agg in folds.items()
            }
        )
        .drop(*folds)
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        "_place.at", "_place.tie"
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result_df = (
        # Changes exactly on a boundary share no slice with a probe, so skip them to avoid skew.
        timeline.filter(is_probe | (slice_id % 2 == 0))
        .withColumns(
            {
                name: agg.aggregate(name).over(running_window)
                for name, agg in folds.items()
            }
        )
        .filter(is_probe)
        .join(F.broadcast(slice_summary), [*keys, "_slice"], "left")
        .withColumns(
            {n: agg.merge(F.col(f"_carried_{n}"), F.col(n)) for n, agg in folds.items()}
        )
        .select(*probes.columns, *folds)
    )
    return result_df.unionByName(probes.filter(~is_joinable), allowMissingColumns=True)


def _place(
    df: DataFrame, keys: Sequence[str], position_col: str, tiebreaker: Column
) -> Column:
    """Build a row's timeline sort key. At equal positions, changes sort before probes."""
    position = (
        F.unix_micros(position_col)
        if dict(df.dtypes)[position_col] == "timestamp"
        else F.col(position_col)
    )
    key_hash = F.xxhash64(F.lit(0), *(F.col(name).cast("string") for name in keys))
    return F.struct(
        key_hash.alias("key"), position.alias("at"), tiebreaker.alias("tie")
    ).alias("_place")


def _with_slices(timeline: DataFrame) -> DataFrame:
    """Add a ``_slice`` id that splits hot keys at sampled range boundaries.

    For hot keys the id is twice the number of preceding boundaries, plus one if the row is exactly
    on a boundary. For all other keys it is -2.
    """
    sample_size = (
        SAMPLES_PER_SLICE
        * SLICES_PER_PARTITION
        * shuffle_partitions(timeline.sparkSession)
    )
    fraction = min(1.0, sample_size / max(timeline.count(), 1))
    sample = sorted(timeline.select("_place.*").sample(fraction, seed=0).collect())
    candidates = sample[::SAMPLES_PER_SLICE]
    boundaries = sorted(
        {curr for prev, curr in pairwise(candidates) if prev.key == curr.key}
    )
    sort_key = F.col("_place")
    sort_key_type = dict(timeline.dtypes)["_place"]
    boundary_array = F.from_json(
        F.lit(json.dumps([row.asDict() for row in boundaries])),
        f"array<{sort_key_type}>",
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) < sort_key, index + stride
        ).otherwise(index)

    def to_slice_id(index: Column) -> Column:
        return 2 * index + F.get(boundary_array, index).eqNullSafe(sort_key).cast("int")

    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length() or 1))]
    )
    is_hot_key = sort_key["key"].isin({row.key for row in boundaries})
    slice_id = F.when(
        is_hot_key, F.aggregate(strides, F.lit(0), binary_search_step, to_slice_id)
    ).otherwise(-2)
    return timeline.withColumn("_slice", slice_id)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _all_not_null(first_col: str, *other_cols: str) -> Column:
    condition = F.col(first_col).isNotNull()
    for name in other_cols:
        condition &= F.col(name).isNotNull()
    return condition
