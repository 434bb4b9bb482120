"""Cluster rows into files so that min/max statistics enable data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.numeric import floor_div
from eventmill.operators.asof import aggregate_as_of
from eventmill.operators.ordered import total
from eventmill.operators.ranks import value_counts, with_ranks
from eventmill.sources.workspace import checkpoint

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS


def row_position_hash() -> Column:
    """Hash a row's Parquet file path and row index.

    Unlike a random number, this is deterministic across task retries. Unlike a hash of the
    row's values, it distinguishes duplicate rows.
    """
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def sort_into_files(df: DataFrame, order: Sequence[str], num_files: int) -> DataFrame:
    """Sort rows read from Parquet by ``order`` into ``num_files`` evenly sized range partitions.

    A tiebreaker handles skew: a value in a third of the rows spans a third of the files, not one.
    """
    ranges = df.withColumn("_tie", row_position_hash()).repartitionByRange(
        num_files, *order, "_tie"
    )
    return ranges.sortWithinPartitions(*order).select(*df.columns)


class ZOrder:
    """A Z-order curve over the given columns of a table.

    Each column is first mapped to one of 256 buckets by its exact rank, so that skew, outliers
    and common string prefixes cannot make one column dominate the curve.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        if not 1 <= len(columns) * BUCKET_BITS < 64:
            raise ValueError(
                f"a Z-order takes one to seven columns, not {len(columns)}"
            )
        self._buckets = {f"{name}_bucket": _rank_bucket(df, name) for name in columns}

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_bucket`` and ``z_value``, with the first column most significant."""
        z_value = F.lit(0).cast("bigint")
        for bit_offset, name in enumerate(reversed(self._buckets)):
            for bit in range(BUCKET_BITS):
                weight = 2 ** (bit * len(self._buckets) + bit_offset)
                z_value += F.bit_get(name, F.lit(bit)).cast("bigint") * weight
        return df.withColumns(self._buckets).withColumn("z_value", z_value)

    def arrange(self, df: DataFrame, num_files: int) -> DataFrame:
        """Sort rows by Z-value into ``num_files`` partitions, preserving the input schema."""
        return sort_into_files(self.locate(df), ["z_value"], num_files).select(
            *df.columns
        )


def cluster_rows(df: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """Cluster rows using a linear sort for one column or Z-order for multiple columns."""
    if len(columns) == 1:
        return sort_into_files(df, columns, num_files)
    return ZOrder(df, columns).arrange(df, num_files)


def file_number() -> Column:
    """Return the 1-based part file number for rows read back from a single write."""
    return F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int") + 1


def count_overlapping_file_pairs(df: DataFrame, column: str) -> Column:
    """Count the pairs of source Parquet files whose min/max ranges for ``column`` overlap.

    Uses a single sweep to count pairs where one file's max is at most the other's min, and
    subtracts them from all pairs. Two files containing only the same single value match in both
    directions, so the count is corrected for them.
    """
    by_file = df.dropna(subset=column).groupBy("_metadata.file_path")
    bounds = checkpoint(
        by_file.agg(F.min(column).alias("low"), F.max(column).alias("high"))
    )
    ended_counts = aggregate_as_of(
        bounds,
        bounds,
        [],
        probe_at="low",
        change_at="high",
        folds={"ended": total(F.lit(1))},
    )
    n_single = F.count_if(F.col("low") == F.col("high"))
    counts_by_min = ended_counts.groupBy("low").agg(
        F.count("*").alias("files"),
        (
            F.zeroifnull(F.sum("ended")) - F.shiftright(n_single * (n_single + 1), 1)
        ).alias("apart"),
    )
    overlap_count = F.shiftright(F.sum("files") * (F.sum("files") - 1), 1) - F.sum(
        "apart"
    )
    return counts_by_min.agg(F.zeroifnull(overlap_count)).scalar()


def _rank_bucket(df: DataFrame, column: str) -> Column:
    """Return the rank bucket: ``BUCKETS`` times the fraction of smaller values, rounded down."""
    value = (
        F.unix_micros(column)
        if dict(df.dtypes)[column] == "timestamp"
        else F.col(column)
    )
    counts = value_counts(df.select(value.alias("value")), [], ["value"])
    ranked = with_ranks(counts, [], ["value"])
    bucket = floor_div(
        (F.col("last_rank") - F.col("copies")) * BUCKETS, F.col("group_size")
    )
    min_by_bucket = dict(ranked.groupBy(bucket).agg(F.min("value")).collect())
    # thresholds[i] is the smallest value above bucket i, so a value's bucket is the number of
    # thresholds less than or equal to it.
    thresholds = []
    for bucket_id, min_value in sorted(min_by_bucket.items()):
        thresholds += [min_value] * (bucket_id - len(thresholds))

    def bisect_step(acc: Column, stride: Column) -> Column:
        meets_threshold = F.get(F.lit(thresholds), acc + stride - 1) <= value
        return F.when(meets_threshold, acc + stride).otherwise(acc)

    strides = [2**bit for bit in reversed(range(BUCKET_BITS))]
    return F.aggregate(F.lit(strides), F.lit(0), bisect_step)
