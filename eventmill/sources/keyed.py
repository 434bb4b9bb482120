"""Scalable upserts into a table that stores exactly one row per key, with no merge on read."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventmill.sources.tables import Batch, Table
from eventmill.sources.workspace import cached

# How long a replaced bucket is retained for queries that started before the upsert.
READER_GRACE_PERIOD = timedelta(hours=1)


def hash_buckets(
    spark: SparkSession, key_col: str, num_buckets: int | None = None
) -> str:
    """Return SQL that hashes ``key_col`` into ``num_buckets`` buckets (default: one per core)."""
    return f"pmod(xxhash64({key_col}), {num_buckets or spark.sparkContext.defaultParallelism})"


def time_buckets(time_col: str, width: timedelta) -> str:
    """Return SQL that buckets ``time_col`` by period, so upserts skip unaffected older periods."""
    return f"floor(unix_seconds({time_col}) / {int(width.total_seconds())})"


class KeyedTable(Table):
    """A table partitioned by ``bucket_expr``, an integer SQL expression derived from the key.

    ``combine`` aggregates to one row per key. It must be associative and commutative, such as
    a sum, a maximum or selecting the latest row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame],
        bucket_expr: str,
        grace: timedelta = READER_GRACE_PERIOD,
    ):
        super().__init__(
            spark, root, partition_by=f"{bucket_expr} AS key_bucket", grace=grace
        )
        self.combine = combine

    def upsert(self, updates_df: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``updates_df`` into the table, rewriting only the affected buckets."""
        with cached(self.combine(updates_df)) as combined_df:
            affected_buckets = (
                combined_df.selectExpr(self.version().partition_by).distinct().collect()
            )
            folders = self.partition_folders(bucket for (bucket,) in affected_buckets)
            self.replace(
                self.combine(self.with_stored(combined_df, folders)),
                batch,
                folders=folders,
            )
