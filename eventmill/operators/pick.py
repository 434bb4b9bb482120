"""Deduplicate to one row per key. Partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls sort first), plus ``extra_aggs``."""
    return _select_row_per_key(F.min_by, df, keys, order, extra_aggs)


def last_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), plus ``extra_aggs``."""
    return _select_row_per_key(F.max_by, df, keys, order, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("_picked"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "_picked.*", *aggregated_df.columns[len(keys) + 1 :]
    )
