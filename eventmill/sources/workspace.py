"""Scratch space on shared storage, plus caching and checkpointing that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventmill.sources.tables import NO_GRACE, Table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = _local_scratch_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving its partitions."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Workspace:
    """A unique folder under the shared folder for the tables and checkpoints of one run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of ``name`` in this workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return the table ``name`` in this workspace. The table need not exist yet."""
        return Table(self.spark, self.path(name))

    def state(self, name: str) -> Table:
        """Return a streaming state table, whose replaced data is deleted on the next write."""
        return Table(self.spark, self.path(name), grace=NO_GRACE)

    def store(self, name: str, rows: DataFrame) -> Table:
        """Create or replace the table ``name`` with ``rows`` and return it."""
        table = self.table(name)
        table.replace(rows)
        return table


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for this process's local sessions, removed on exit."""
    return tempfile.TemporaryDirectory(prefix="eventmill-", ignore_cleanup_errors=True)
