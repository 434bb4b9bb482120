"""List a table's live and retired data files and apply the retention policy."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.times import shift, time_literal
from eventmill.sources.tables import Table

# How long a retired file stays readable for queries that started before it was replaced.
RETENTION = timedelta(hours=168)


class RetentionReport(NamedTuple):
    """Counts and sizes of the expired files that were deleted or left in storage."""

    files_deleted: int = 0
    bytes_freed: int = 0
    files_left: int = 0
    bytes_left: int = 0


def live_files(table: Table, folders: Sequence[str] | None = None) -> DataFrame:
    """List the table's live files, or the files in ``folders`` if given.

    The result has the columns ``folder``, ``path``, ``length`` and ``modified_at``.
    """
    return _list_files(table, table.version().folders if folders is None else folders)


def retired_files(table: Table) -> DataFrame:
    """List replaced files still in storage, with the ``live_files`` columns plus ``retired_at``."""
    reader = table.spark.read.schema("retired_at timestamp, folders array<string>")
    log_paths = [table.folder.path("retired")] if table.folder.exists("retired") else []
    retired_folders = (
        reader.json(log_paths, pathGlobFilter="*.json")
        .select(F.explode("folders").alias("folder"), "retired_at")
        .groupBy("folder")
        .agg(F.max("retired_at").alias("retired_at"))
    )
    # Exclude live files: a retirement is logged just before its commit, which may have failed.
    return _non_live_files(table).join(retired_folders, "folder")


def stored_files(table: Table) -> DataFrame:
    """List all of the table's data files in storage, with the same schema as ``live_files``."""
    return _list_files(table, ["data"] if table.folder.exists("data") else [])


def is_expired(retired_at: Column | str, as_of: Column, retention: timedelta) -> Column:
    """Return whether a file was retired strictly more than ``retention`` before ``as_of``."""
    return shift(retired_at, retention) < as_of


def expired_files(
    table: Table, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """List the ``retired_files`` that are past the retention period."""
    return retired_files(table).filter(
        is_expired("retired_at", time_literal(now), retention)
    )


def abandoned_files(
    table: Table, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """List files from uncommitted writes that are too old to still be in progress."""
    stale = _non_live_files(table).filter(
        is_expired("modified_at", time_literal(now), retention)
    )
    return stale.join(retired_files(table), "path", "left_anti")


def apply_retention(
    table: Table, now: datetime, retention: timedelta = RETENTION
) -> RetentionReport:
    """Delete expired files written by this ``table`` instance; report deleted and remaining totals.

    Files from earlier runs are never deleted here. They remain in ``expired_files``, which is
    safe to pass to an external storage cleanup job.
    """
    own_writes = _names_to_df(table, table.folder.reserved, "write").withColumn(
        "own", F.lit(True)
    )
    folder_stats = (
        expired_files(table, now, retention)
        .withColumn("write", F.substring_index("folder", "/", 2))
        .join(own_writes, "write", "left")
        .groupBy(
            F.when(F.col("own"), F.col("folder")).otherwise("").alias("own_folder")
        )
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .collect()
    )
    deleted_folders = set(table.discard([row.own_folder for row in folder_stats]))
    deleted = [row for row in folder_stats if row.own_folder in deleted_folders]
    remaining = [row for row in folder_stats if row.own_folder not in deleted_folders]
    return RetentionReport(
        *(
            sum(r[col] for r in rows)
            for rows in (deleted, remaining)
            for col in ("files", "bytes")
        )
    )


def _non_live_files(table: Table) -> DataFrame:
    stored = stored_files(table)
    return stored.join(
        _names_to_df(table, table.version().folders, "folder"), "folder", "left_anti"
    )


def _names_to_df(table: Table, names: Iterable[str], column: str) -> DataFrame:
    return table.spark.createDataFrame(
        pa.table({column: pa.array(list(names), pa.string())})
    )


def _list_files(table: Table, folders: Sequence[str]) -> DataFrame:
    """List data files in parallel with Spark. Omitting ``content`` avoids opening the files."""
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    folder = F.regexp_extract("path", r".*/(data/write=.*)/[^/]+$", 1).alias("folder")
    files = reader.load([table.folder.path(name) for name in folders])
    return files.select(
        folder, "path", "length", F.col("modificationTime").alias("modified_at")
    )
