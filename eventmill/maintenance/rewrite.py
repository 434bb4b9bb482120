"""Rewrite a table's files without changing its rows.

A rewrite operates on a snapshot of the live folders. It is committed only if the row counts
match, and it does not affect concurrent streaming appends.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.functions.containers import map_of
from eventmill.functions.numeric import ceil_div
from eventmill.maintenance.files import live_files
from eventmill.maintenance.layout import cluster_rows, row_position_hash
from eventmill.sources.tables import Table, folders_to_ranges

TARGET_FILE_BYTES = 128 * 2**20


class RowCountError(RuntimeError):
    """Raised when a rewrite is not committed because of a row count mismatch."""


def publish_rewrite(
    source_df: DataFrame,
    rewritten_df: DataFrame,
    table: Table,
    retired_folders: Sequence[str] = (),
    now: datetime | None = None,
    clustered_by: Sequence[str] = (),
) -> None:
    """Stage ``rewritten_df`` and commit it in place of ``retired_folders``.

    Raises ``RowCountError`` if the row counts per partition differ from ``source_df``.
    """
    staged = table.stage(rewritten_df)
    partition_cols = [
        name for name in rewritten_df.columns if name == table.partition_column
    ]
    before = source_df.select(*partition_cols, F.lit(1).alias("balance"))
    after = table.scan(staged, rewritten_df.schema).select(
        *partition_cols, F.lit(-1).alias("balance")
    )
    diffs = (
        before.unionByName(after)
        .groupBy(*partition_cols)
        .agg(F.sum("balance").alias("balance"))
    )
    if not diffs.filter(F.col("balance") != 0).isEmpty():
        raise RowCountError(table.folder.root)
    layout = {"layout": [list(clustered_by), folders_to_ranges(staged)]}
    table.publish(staged, retired_folders, rewritten_df.schema, notes=layout, now=now)


def cluster(
    table: Table,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    now: datetime | None = None,
) -> None:
    """Cluster the whole table by ``columns``, into files of about ``target_bytes``.

    New rows span the full value range, so existing rows are rewritten with them to keep file ranges
    from overlapping across runs. This is a no-op if the table is unchanged since it was last
    clustered by the same columns.
    """
    version = table.version()
    if version.notes.get("layout") == [list(columns), version.live]:
        return
    folders = version.folders
    total_bytes = live_files(table, folders).agg(F.sum("length")).first()[0]
    if total_bytes:
        df = table.read(folders)
        clustered = cluster_rows(df, columns, math.ceil(total_bytes / target_bytes))
        publish_rewrite(df, clustered, table, folders, now, columns)


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, now: datetime | None = None
) -> None:
    """Compact each partition's small files into files of about ``target_bytes``, in one Spark job.

    Folders whose average file size is at least half the target are skipped. Each output file has
    its own task, so skewed partitions get tasks in proportion to their size.
    """
    parent_folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    partition = parent_folder if table.partition_column else F.lit("")
    plan = (
        live_files(table)
        .withColumn("partition", partition)
        .groupBy("partition", "folder")
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .filter(F.col("bytes") * 2 < F.col("files") * target_bytes)
        .groupBy("partition")
        .agg(
            F.collect_list("folder").alias("folders"),
            F.sum("files").alias("files"),
            ceil_div(F.sum("bytes"), target_bytes).alias("wanted"),
        )
        .filter(F.col("wanted") < F.col("files"))
        .collect()
    )
    if not plan:
        return
    folders, task_ranges, num_tasks = [], {}, 0
    for entry in plan:
        folders += entry.folders
        task_ranges[entry.partition] = F.lit([num_tasks, entry.wanted])
        num_tasks += entry.wanted
    first_task, task_count = (
        map_of(task_ranges)[partition][index] for index in range(2)
    )
    task_id = (first_task + F.pmod(row_position_hash(), task_count)).cast("int")
    df = table.read(folders)
    compacted = (
        df.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .select(*df.columns)
    )
    publish_rewrite(df, compacted, table, folders, now)
