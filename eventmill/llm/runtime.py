"""Spark utilities for the corpus operators: Arrow UDFs, scratch tables and bounded sampling."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.operators.joins import fits_broadcast
from eventmill.sources.folders import Folder
from eventmill.sources.workspace import Workspace

# Document lengths vary by a factor of 1000, so limit Arrow batches by bytes rather than rows.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts = WeakSet()


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name."""
    folder = Folder(spark, Workspace(spark, "files").root)
    name = f"{uuid4().hex}{suffix}"
    folder.create(name, content)
    context = spark.sparkContext
    (context.addPyFile if suffix == ".zip" else context.addFile)(folder.path(name))
    return name


def prepare_session(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit and ship this package to its executors."""
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    distribute_file(spark, archive.getvalue(), ".zip")
    _prepared_contexts.add(spark.sparkContext)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def with_struct_fields(
    rows: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given fields of ``struct_col`` as columns, replacing any with the same name."""
    return rows.withColumns({name: struct_col[name] for name in field_names})


def make_arrow_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``function`` to one size-limited batch at a time."""
    prepare_session(spark)

    def apply(values: pa.Array) -> pa.Array:
        return _call_and_release_memory(function, values)

    return F.arrow_udf(apply, return_type)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Transform each size-limited Arrow batch of ``rows`` with ``function``."""
    prepare_session(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (
            _call_and_release_memory(function, batch) for batch in batches
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function(batch, groups)`` to batches of complete groups.

    The caller must keep groups small. Unlike ``applyInArrow``, this makes one call per batch
    rather than one per group, which reduces overhead for tiny groups.
    """
    prepare_session(rows.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            keys = batch[key].to_numpy()
            starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            if len(starts) > 1:
                yield function(
                    batch[: starts[-1]], list(map(slice, starts, starts[1:]))
                )
            pending_group = batch[starts[-1] :]
        if pending_group is not None:
            yield function(pending_group, [slice(0, len(pending_group))])

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def build_bigint_batch(
    chunks: list[tuple[np.ndarray, ...]], *column_names: str
) -> pa.RecordBatch:
    """Concatenate chunks, each holding one array per column, into a batch of bigint columns."""
    empty_chunk = (np.empty(0, np.int64),) * len(column_names)
    columns = [
        np.concatenate(column) for column in zip(empty_chunk, *chunks, strict=True)
    ]
    return pa.record_batch(columns, names=column_names)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows, selected and ordered by a hash of their values.

    Rows are filtered within their partitions first, so only about ``limit`` rows are shuffled.
    """
    sample_key = uniform(*(rows[name] for name in rows.columns))
    return (
        rows.filter(sample_key < 1.25 * limit / max(rows.count(), 1))
        .orderBy(sample_key)
        .limit(limit)
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join with single-column ``keys``, broadcast only if its measured size allows."""
    (join_key,) = keys.columns
    keys = keys.select(F.col(join_key).alias("key"))
    keys = F.broadcast(keys) if fits_broadcast(keys) else keys
    return rows.join(keys, rows[join_key] == keys["key"], how)


class ScratchStorage:
    """Temporary Parquet tables in shared storage that truncate lineage and survive executor loss."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = Folder(spark, Workspace(spark, label).root)
        self._tables: dict[str, DataFrame] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in a new table and return a DataFrame that reads from it."""
        name = self._folder.reserve("table-")
        rows.write.parquet(self._folder.path(name))
        self._tables[name] = self._spark.read.schema(rows.schema).parquet(
            self._folder.path(name)
        )
        return self._tables[name]

    def release(self, *tables: DataFrame) -> None:
        """Delete any of ``tables`` stored by this instance. They must not be read again."""
        for name, stored in list(self._tables.items()):
            if any(stored is table for table in tables):
                self._folder.delete(name)
                del self._tables[name]

    def clear(self) -> None:
        """Delete all tables stored by this instance. They must not be read again."""
        self.release(*self._tables.values())


def _call_and_release_memory(
    function: Callable, batch: pa.Array | pa.RecordBatch
) -> pa.Array | pa.RecordBatch:
    """Call ``function`` on ``batch``, then release unused Arrow memory.

    Arrow and NumPy each retain freed memory, so a reused worker would otherwise hold the sum of
    their peak allocations.
    """
    result = function(batch)
    pa.default_memory_pool().release_unused()
    return result
