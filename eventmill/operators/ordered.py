"""Skew-tolerant window computations that spread a key's rows across tasks.

``Window.partitionBy(key)`` sorts a key's rows on one core, which fails when one user or series
holds a third of a table. Here each key is split into contiguous ranges of its sort order, called
*slices*. The window runs within each slice, and a summary with one row per slice carries partial
aggregates across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.sources.workspace import checkpoint

_SLICE = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def result(self) -> Column:
        """Return the aggregate expression."""
        return self.aggregate(self.value)


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of ``value``, which is null for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def highest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum of ``value``."""
    return MergeableAggregate(value, F.max, F.greatest)


def lowest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum of ``value``."""
    return MergeableAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, MergeableAggregate],
    *,
    slices: Column | None = None,
    inclusive: bool = True,
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add a column per aggregate, computed over the key's rows up to the current row in ``order``.

    ``slices`` must be non-decreasing in ``order``; the hour of a timestamp is typical. Without it
    Spark range partitions the rows by sampling, which suits any data but requires a checkpoint.
    ``inclusive=False`` excludes the current row. ``overall`` aggregates cover all rows of the key.
    """
    if slices is None:
        # Sampled range boundaries vary between evaluations, so checkpoint to keep them stable.
        partitioned_df = df.repartitionByRange(*keys, *order)
        df = checkpoint(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))
        slices = F.col(_SLICE)
    sliced_df = _with_slice(df, keys, slices)
    frame_end = Window.currentRow if inclusive else -1
    slice_window = Window.partitionBy(_SLICE).orderBy(*order)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, frame_end)
    local_cols = {
        f"_local_{name}": agg.result().over(running_window)
        for name, agg in aggregates.items()
    }
    preceding_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    merged_cols = {
        name: agg.merge(F.col(f"_carried_{name}"), F.col(f"_local_{name}"))
        for name, agg in aggregates.items()
    }
    slice_summary = _aggregate_across_slices(
        sliced_df, keys, preceding_aggs, overall or {}
    )
    if not overall:
        # Most keys fit in one slice and have no preceding aggregates, so this keeps the join small.
        slice_summary = slice_summary.dropna("all", subset=list(preceding_aggs))
    joined_df = sliced_df.withColumns(local_cols).join(slice_summary, _SLICE, "left")
    passthrough_cols = (
        name for name in df.columns if name not in (_SLICE, *aggregates)
    )
    return joined_df.withColumns(merged_cols).select(
        *passthrough_cols, *aggregates, *(overall or {})
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    slices: Column,
) -> DataFrame:
    """Add a column per aggregate, computed over all rows of the key. ``slices`` limits join skew."""
    sliced_df = _with_slice(df, keys, slices)
    return sliced_df.join(
        _aggregate_across_slices(sliced_df, keys, {}, aggregates), _SLICE
    ).drop(_SLICE)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    slices: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``order`` and ``value_cols`` of the key's preceding row.

    The struct is null for a key's first row. ``order`` must be ascending and unique within a key.
    """
    aggregates = {"previous": highest(F.struct(*order, *value_cols))}
    return with_running_aggregates(
        df, keys, order, aggregates, slices=slices, inclusive=False
    )


def overlapping_blocks(
    df: DataFrame, position: Column, width: int, overlap: int
) -> DataFrame:
    """Assign rows to overlapping blocks for a window with a lookback of at most ``overlap``.

    Adds ``block``, the start of the row's range of ``width`` positions. Rows within ``overlap`` of
    the next block are replicated into it, so a window by key and block has its full lookback. The
    caller must keep only the results whose position lies inside their block.
    """
    if overlap > width:
        raise ValueError(f"an overlap of {overlap} does not fit into blocks of {width}")
    block_start = position - F.pmod(position, F.lit(width))
    blocks = F.when(
        position + overlap >= block_start + width,
        F.array(block_start, block_start + width),
    )
    return df.withColumn("block", F.explode(blocks.otherwise(F.array(block_start))))


def _with_slice(df: DataFrame, keys: Sequence[str], slices: Column) -> DataFrame:
    # A single struct key makes the join null-safe and lets it reuse the window's shuffle.
    return df.withColumn(_SLICE, F.struct(*keys, slices.alias("_position")))


def _aggregate_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    preceding: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Return one row per slice, with aggregates over the key's preceding slices and all slices."""
    aggregates = {**preceding, **overall}
    slice_summary = sliced_df.groupBy(_SLICE).agg(
        *(agg.result().alias(name) for name, agg in aggregates.items())
    )
    key_window = Window.partitionBy(*(F.col(_SLICE)[key] for key in keys))
    ordered_window = key_window.orderBy(F.col(_SLICE)["_position"])
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return slice_summary.select(
        _SLICE,
        *(
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in preceding.items()
        ),
        *(
            agg.aggregate(name).over(key_window).alias(name)
            for name, agg in overall.items()
        ),
    )
