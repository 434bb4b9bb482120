"""Helpers for expressions over arrays, maps and whole rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating it once even if referenced repeatedly."""
    return F.transform(F.array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` in a generator so that it is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that it pushes down. A filter
    on a generator's output cannot be pushed below that generator.
    """
    return F.explode_outer(F.array(expr))


def row_hash(df: DataFrame) -> Column:
    """Hash each row's non-map columns to distribute rows deterministically across task retries."""
    return F.xxhash64(*(name for name, dtype in df.dtypes if "map<" not in dtype))


def has_duplicates(array_col: Column) -> Column:
    """Return true if the array contains duplicate elements."""
    return F.size(F.array_distinct(array_col)) < F.size(array_col)


def map_of(entries: Mapping[str, Column | str]) -> Column:
    """Build a map column with literal keys. Non-column values are treated as literals."""
    return F.map_from_arrays(
        F.lit(list(entries)), F.array(*map(F.lit, entries.values()))
    )


def map_from_arrays_last_wins(keys: Column, values: Column) -> Column:
    """Build a map from two arrays, deduplicating by sorting and keeping each key's last value."""
    entries = F.transform(
        F.zip_with(keys, values, lambda key, value: F.struct(key.alias("key"), value)),
        lambda entry, position: F.struct(
            entry["key"].alias("key"), position, entry.alias("entry")
        ),
    )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~F.get(sorted_entries, i + 1)["key"].eqNullSafe(
                entry["key"]
            ),
        )

    return F.map_from_entries(bind(F.sort_array(entries), keep_last_per_key)["entry"])


def map_to_string(map_col: Column) -> Column:
    """Format a map as ``key=value;key=value``, sorted by key. A null value emits only its key."""
    entries = F.sort_array(F.map_entries(map_col))
    pairs = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return F.array_join(pairs, ";")
