"""Exact ranks, percentiles and row numbers that scale to groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.numeric import floor_div, ceil_div
from eventmill.operators.ordered import with_running_aggregates, total
from eventmill.session import shuffle_partitions

COPIES_PER_CHUNK = 10_000


def value_counts(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``order`` per key, with their row count in ``copies``."""
    return df.groupBy(*keys, *order).agg(F.count("*").alias("copies"))


def with_ranks(
    counts: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``last_rank`` and ``group_size`` to rows weighted by their count in ``copies``.

    ``last_rank`` is the 1-based position of the value's last occurrence in ascending ``order``.
    """
    count_sum = total("copies")
    return with_running_aggregates(
        counts, keys, order, {"last_rank": count_sum}, overall={"group_size": count_sum}
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``with_ranks`` rows to the nearest-rank percentile ``percent`` of ``value_col``."""
    return _value_at_rank(value_col, ceil_div(F.col("group_size") * percent, 100))


def median(value_col: str) -> Column:
    """Aggregate ``with_ranks`` rows to the median, averaging the middle two for an even count."""
    size = F.col("group_size")
    return (
        _value_at_rank(value_col, ceil_div(size, 2)) / 2
        + _value_at_rank(value_col, floor_div(size, 2) + 1) / 2
    )


def assign_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Return each row's ``keys`` and ``order``, with a 1-based row number per key in ``output_col``.

    Duplicates are collapsed for ranking, then exploded again across tasks, ``chunk`` rows at a time.
    """
    ranked_df = with_ranks(value_counts(df, keys, order), keys, order)
    last_rank = F.col("last_rank")
    chunk_starts = F.sequence(last_rank - F.col("copies") + 1, last_rank, F.lit(chunk))
    chunks = ranked_df.withColumn("_from", F.explode(chunk_starts))
    partitioned_df = chunks.repartition(
        shuffle_partitions(df.sparkSession), *keys, "_from"
    )
    row_numbers = F.sequence("_from", F.least(F.col("_from") + chunk - 1, last_rank))
    return partitioned_df.select(
        *keys, *order, F.explode(row_numbers).alias(output_col)
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(F.when(F.col("last_rank") >= rank, F.col(value_col)))
