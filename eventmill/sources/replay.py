"""Feed rows to a file stream in order and in micro-batches of bounded size.

Spark's file source limits batches by file count, not row count, so rows are first split into files
of bounded length. This supports both live folders with files of any size and table backfills.
"""

import math
import re
import time
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventmill.events import ARRIVAL_ORDER
from eventmill.session import configure
from eventmill.sources.folders import Folder

DEFAULT_BATCHES = 3
# Backfills prioritise throughput, so their batches are far larger than those of a live job.
REPLAY_BATCH_ROWS = 10_000_000
MIN_ROWS_PER_FILE = 5_000
MAX_ROWS_PER_FILE = 2_000_000
# Range partition boundaries are sampled, so files target this fraction of their row limit.
FILL_FACTOR = 0.8


class Spool:
    """A staging folder that releases files to a stream, with at most ``max_rows`` per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        max_rows: int,
        files_per_batch: int,
    ):
        if max_rows < 1:
            raise ValueError("a batch must be allowed at least one row")
        self._spark = configure(spark)
        self._folder = Folder(spark, path)
        self._schema = schema
        self._clock = 0
        self.max_rows = max_rows
        self.files_per_batch = files_per_batch

    def cut(
        self, df: DataFrame, row_count: int, order: Sequence[str], batches: int = 1
    ) -> list[str]:
        """Stage ``df`` as at least ``batches`` batches and return the file paths in order."""
        batches = max(batches, math.ceil(row_count / (self.max_rows * FILL_FACTOR)))
        partitioned_df = df.repartitionByRange(batches * self.files_per_batch, *order)
        writer = partitioned_df.sortWithinPartitions(*order).write
        writer = writer.option(
            "maxRecordsPerFile", self.max_rows // self.files_per_batch
        )
        staging_dir = f"waiting/{uuid4().hex}"
        writer.parquet(self._folder.path(staging_dir))
        file_names = sorted(
            self._folder.names(f"{staging_dir}/part-*"), key=_part_file_sort_key
        )
        return [f"{staging_dir}/{name}" for name in file_names]

    def release(self, files: Sequence[str], name: str) -> None:
        """Publish ``files`` atomically, so the stream cannot discover them out of order."""
        staging_dir = f"waiting/{uuid4().hex}"
        for file in files:
            # The file source processes files in order of modification time.
            self._clock = max(self._clock + 1, time.time_ns() // 10**6)
            self._folder.set_modified(file, self._clock)
            self._folder.move(file, f"{staging_dir}/{file.rpartition('/')[2]}")
        if files:
            self._folder.move(staging_dir, f"released/{name}")

    def last_release(self) -> str | None:
        """Return the release name that sorts last, if any."""
        return self._folder.last_name("released/*")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over current and future releases."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self._folder.path("released/*"))

    def released_rows(self) -> DataFrame:
        """Return the rows released so far as a batch DataFrame."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder.path("released/*")
        )


class Replay:
    """Replays every row of a table, unchanged, as a stream sorted by ``order``.

    Produces about ``batches`` micro-batches, or more if needed to keep each within ``max_rows``.
    A batch can span several files so that it is written and read in parallel.
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        order: Sequence[str] = ARRIVAL_ORDER,
        batches: int = DEFAULT_BATCHES,
        max_rows: int = REPLAY_BATCH_ROWS,
    ):
        spark, self.size = df.sparkSession, df.count()
        rows_per_batch = min(max_rows, self.size // batches + 1)
        files_per_batch = files_for(
            rows_per_batch, spark.sparkContext.defaultParallelism
        )
        self._spool = Spool(spark, path, df.schema.toDDL(), max_rows, files_per_batch)
        self._waiting = self._spool.cut(df, self.size, order, batches)

    @property
    def waiting_batches(self) -> int:
        """The number of batches not yet released."""
        return math.ceil(len(self._waiting) / self._spool.files_per_batch)

    def release(self, batches: int | None = None) -> "Replay":
        """Release the next ``batches`` batches to the stream (default: all remaining)."""
        num_files = (
            len(self._waiting)
            if batches is None
            else batches * self._spool.files_per_batch
        )
        self._spool.release(self._waiting[:num_files], uuid4().hex)
        self._waiting = self._waiting[num_files:]
        return self

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over current and future releases."""
        return self._spool.stream()

    def released_rows(self) -> DataFrame:
        """Return the rows released so far as a batch DataFrame."""
        return self._spool.released_rows()


def files_for(rows_per_batch: int, parallelism: int) -> int:
    """Return the number of files per batch: ``parallelism``, subject to rows-per-file limits."""
    min_files = math.ceil(rows_per_batch / MAX_ROWS_PER_FILE)
    return max(min_files, min(parallelism, rows_per_batch // MIN_ROWS_PER_FILE))


def _part_file_sort_key(file_name: str) -> tuple[int, int]:
    """Parse the partition ID and per-partition file index from a Spark part file name."""
    partition_id, file_index = re.match(r"part-(\d+)-.*-c(\d+)\.", file_name).groups()
    return int(partition_id), int(file_index)
