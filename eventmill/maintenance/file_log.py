"""Plan maintenance and compute metrics across tables from their log of add and remove actions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.numeric import floor_div, ceil_div
from eventmill.functions.times import utc_date
from eventmill.maintenance.files import RETENTION, is_expired
from eventmill.maintenance.rewrite import TARGET_FILE_BYTES
from eventmill.operators.asof import aggregate_as_of
from eventmill.operators.ordered import (
    with_running_aggregates,
    total,
    with_group_aggregates,
)
from eventmill.operators.pick import last_by
from eventmill.session import shuffle_partitions

# Matches paths that may escape the table root: absolute paths, URIs and ".." traversal.
OUTSIDE_ROOT_PATTERN = r"\A/|://|(\A|/)\.\.(/|\z)"


def files_in_state(actions: DataFrame, action_kind: str, *columns: str) -> DataFrame:
    """Return files whose latest action is ``action_kind``, with that action's ``columns``."""
    file_key = ["table_root", "file_path"]
    projected = actions.select(*file_key, "commit_version", "action_kind", *columns)
    latest = last_by(projected, file_key, ["commit_version"])
    return latest.filter(F.col("action_kind") == action_kind).select(
        *file_key, *columns
    )


def vacuum_candidates(
    actions: DataFrame, as_of: Column, retention: timedelta = RETENTION
) -> DataFrame:
    """Return removed files past ``retention``, marked ``deletable`` unless outside the table root."""
    removed_files = files_in_state(actions, "remove", "committed_at", "size_bytes")
    return (
        removed_files.withColumnRenamed("committed_at", "retired_at")
        .filter(is_expired("retired_at", as_of, retention))
        .withColumn("deletable", ~F.col("file_path").rlike(OUTSIDE_ROOT_PATTERN))
    )


def plan_compaction_bins(
    actions: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Group each table's small live files into compaction bins of at most ``target_bytes``.

    Greedy bin packing is sequential; this needs only a running sum. Files are sorted by descending
    size, padded by the factor ``target / (target - size)``, and assigned to the ``target``-sized
    bin containing their start offset. The padding reserves space for the one file that crosses a
    bin boundary. It is negligible for tiny files, so their bins are almost full. On average, bins
    are at least half full.
    """
    size = F.col("size_bytes")
    padded_size = ceil_div(
        size.cast("decimal(20, 0)") * target_bytes, target_bytes - size
    )
    small_files = (
        files_in_state(actions, "add", "size_bytes")
        .filter(size < target_bytes)
        .withColumn(
            "padded", F.greatest(F.least(padded_size, F.lit(target_bytes)), F.lit(0))
        )
    )
    with_offsets = with_running_aggregates(
        small_files,
        ["table_root"],
        [size.desc(), "file_path"],
        {"end": total("padded")},
    )
    bin_number = floor_div(F.col("end") - F.col("padded"), target_bytes) + 1
    binned = with_offsets.select(
        "table_root", "file_path", size, bin_number.alias("bin_number")
    )
    salt = F.pmod(
        F.xxhash64("file_path"), F.lit(shuffle_partitions(actions.sparkSession))
    )
    return with_group_aggregates(
        binned, ["table_root", "bin_number"], {"bin_bytes": total(size)}, salt
    )


def lookup_costs(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Count the live files and bytes each distinct user's lookup reads after min/max data skipping.

    A sweep line avoids comparing every user with every file. Each file emits a positive delta at
    the start of its user ID range and a negative delta just after the end. A user's cost is the
    running total at that user's ID.
    """
    min_id = F.col("min_user_id")
    max_id = F.col("max_user_id")
    size = F.col("size_bytes")
    live_files = files_in_state(
        actions, "add", "size_bytes", "min_user_id", "max_user_id"
    )
    has_bounds = min_id.isNotNull() & max_id.isNotNull()

    def make_delta(position: Column, sign: int) -> Column:
        return F.struct(
            position.alias("at"),
            F.lit(sign).alias("files"),
            (size * sign).alias("bytes"),
        )

    start_delta = make_delta(F.when(has_bounds, min_id).otherwise(""), 1)
    end_delta = make_delta(F.when(has_bounds, F.concat(max_id, F.lit("\0"))), -1)
    costs = aggregate_as_of(
        users.select("user_id").dropna().distinct(),
        live_files.filter(~has_bounds | (min_id <= max_id)).select(
            F.inline(F.array(start_delta, end_delta))
        ),
        [],
        probe_at="user_id",
        change_at="at",
        folds={"files_read": total("files"), "bytes_read": total("bytes")},
    ).fillna(0)
    return costs.withColumn(
        "files_skipped", live_files.agg(F.count("*")).scalar() - F.col("files_read")
    )


def storage_history(actions: DataFrame) -> DataFrame:
    """Summarize files and bytes added, removed and live at end of day, per table and commit date."""
    is_add, is_remove = (F.col("action_kind") == kind for kind in ("add", "remove"))
    daily_stats = actions.groupBy(
        "table_root", utc_date("committed_at").alias("commit_date")
    ).agg(
        F.count_distinct("commit_version").alias("commits"),
        F.count_if(is_add).alias("files_added"),
        F.sum(F.when(is_add, F.col("size_bytes")).otherwise(0)).alias("bytes_added"),
        F.count_if(is_remove).alias("files_removed"),
        F.sum(F.when(is_remove, F.col("size_bytes")).otherwise(0)).alias(
            "bytes_removed"
        ),
    )
    running_window = Window.partitionBy("table_root").orderBy("commit_date")
    return daily_stats.withColumns(
        {
            f"live_{unit}": F.sum(
                F.col(f"{unit}_added") - F.col(f"{unit}_removed")
            ).over(running_window)
            for unit in ("files", "bytes")
        }
    )
