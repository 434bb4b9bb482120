"""Joins that broadcast a side only after measuring it, and have another way if it is large."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.functions.containers import row_hash
from eventmill.session import shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
# What a hash table spends on a row and on each of its fields, besides the values.
ROW_OVERHEAD_BYTES = 48
FIELD_OVERHEAD_BYTES = 8
# Salts are hashed to partitions, so it takes several for each to even out the collisions.
SALTS_PER_PARTITION = 8


def fits_broadcast(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Measure ``rows`` now and tell whether they take at most ``limit`` bytes."""
    size = F.lit(ROW_OVERHEAD_BYTES + FIELD_OVERHEAD_BYTES * len(rows.columns)).cast(
        "bigint"
    )
    for name in rows.columns:
        size += F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    return (rows.agg(F.sum(size)).first()[0] or 0) <= limit


def prune_to_incoming_keys(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``stored`` without the keys that ``incoming`` lacks if that needs no shuffle, else whole."""
    incoming_keys = incoming.select(key).dropna()
    if fits_broadcast(incoming_keys, broadcast_bytes):
        return stored.join(F.broadcast(incoming_keys), key, "left_semi")
    return stored


def keys_to_exclude(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """The right side of an anti join that removes from ``incoming`` the keys ``stored`` holds.

    An anti join can broadcast only its right side, so a small batch would shuffle the whole stored
    table. Instead the batch's keys are broadcast to filter the stored ones where they lie; what
    is left is no larger than the batch. A large batch gets the ordinary shuffle join.
    """
    stored_keys = stored.select(key).dropna()
    incoming_keys = incoming.select(key).dropna()
    if not fits_broadcast(incoming_keys, broadcast_bytes):
        return stored_keys.distinct()
    return F.broadcast(
        stored_keys.join(F.broadcast(incoming_keys), key, "left_semi").distinct()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``rows``, in which some keys may be hot, to a ``lookup`` with one row per key.

    A small lookup is broadcast. Otherwise each key that would overfill a shuffle partition is
    salted in proportion to its rows. Fewer keys than there are partitions can be that frequent, so
    the list of them is always small.
    """
    keys = list(keys)
    if fits_broadcast(lookup, broadcast_bytes):
        return rows.join(F.broadcast(lookup), keys, "left")
    partitions = shuffle_partitions(rows.sparkSession)
    filled = F.col("count") * partitions / rows.agg(F.count("*")).scalar()
    hot_keys = F.broadcast(
        rows.groupBy(*keys)
        .count()
        .filter(filled > 1)
        .select(*keys, F.ceil(filled * SALTS_PER_PARTITION).alias("_salts"))
    )
    salts = F.coalesce("_salts", F.lit(1))
    # A row with a null key matches nothing, so it may go anywhere.
    keyless = F.array_contains(F.array(*(F.col(key).isNull() for key in keys)), True)
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt",
        F.when(keyless, row_hash(rows)).otherwise(F.pmod(row_hash(rows), salts)),
    )
    repeated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), salts - 1))
    )
    joined = salted.drop("_salts").join(
        repeated.drop("_salts"), [*keys, "_salt"], "left"
    )
    return joined.drop("_salt")
