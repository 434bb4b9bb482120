"""Versioned tables: stage data in a new folder with Spark, then commit it atomically.

Spark's ``overwrite`` and ``append`` on plain files are neither atomic nor idempotent. Here every
write goes to the next numbered folder and becomes visible once a pointer file references it::

    <root>/data/write=<number>/[<partition column>=<value>/]part-*.parquet
    <root>/versions/0000000007.json    the live writes, as ranges of write numbers
    <root>/retired/*.json              which folders were replaced, and when

As a result, a failed job leaves the table unchanged, readers never see old and new copies of a row
together, and replayed batches are detected. Nothing is overwritten: replaced folders are marked as
*retired* and remain readable until their retention period expires.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from itertools import count
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventmill.session import configure
from eventmill.sources.folders import Folder

WRITE_PREFIX = "data/write="
# For state read only by its own writer: replaced data can be deleted on the next write.
NO_GRACE = timedelta(0)


class MissingTableError(FileNotFoundError):
    """No table exists at the given location."""


class SchemaChangeError(ValueError):
    """A write would change the data type of an existing column."""


class ConcurrentRewriteError(RuntimeError):
    """Another job rewrote the same folders first. The table is intact and it is safe to retry."""


class Batch(NamedTuple):
    """An idempotency key for a write: a writer ID and a monotonically increasing batch number."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """The metadata in one pointer file. Version 0 is the table before its first write."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    live: list[list] = field(default_factory=list)
    last_batches: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """The names of the live folders."""
        return ranges_to_folders(self.live)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        last_batch = self.last_batches.get(batch.writer) if batch else None
        return last_batch is not None and batch.number <= last_batch["number"]

    def noted_time(self, key: str) -> datetime | None:
        """Parse ``notes[key]`` as a timestamp, or return ``None`` if it is unset."""
        iso_timestamp = self.notes.get(key)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


class Table:
    """A versioned table with atomic append and replace operations.

    Writes take an optional ``batch``, which makes them idempotent, and optional ``notes``: small
    metadata values, such as a job's high-water mark, committed atomically with the rows.

    ``partition_by`` is a column or ``<SQL expression> AS <name>``, fixed by the first write. If
    ``grace`` is set, each write first deletes the folders that this instance wrote and then
    replaced at least that long ago.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        grace: timedelta | None = None,
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, root)
        self.file_format = file_format
        self._known = Version(partition_by=partition_by)
        self._grace = grace
        self._deletable_from: dict[str, datetime] = {}

    def version(self) -> Version:
        """Return the latest committed version."""
        cached_version = self._known
        # Only the first lookup needs a directory listing; later ones probe successive numbers.
        version_number = cached_version.number or self._newest_listed()
        while self.folder.exists(_version_pointer_path(version_number + 1)):
            version_number += 1
        if version_number != cached_version.number:
            cached_version = self._known = Version(
                **json.loads(
                    self.folder.read_text(_version_pointer_path(version_number))
                )
            )
        return cached_version

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self.version().number > 0

    @property
    def partition_column(self) -> str | None:
        """The partition column name, or ``None`` if the table is unpartitioned."""
        partition_by = self.version().partition_by
        return partition_by and partition_by.split()[-1]

    def partition_folders(self, values: Iterable[int]) -> list[str]:
        """Return the live folders for the given partition values."""
        partition_values = set(map(str, values))
        return [
            name
            for name in self.version().folders
            if name.rpartition("=")[2] in partition_values
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only ``folders``. Later writes do not affect the result."""
        version = self.version()
        if version.schema is None:
            raise MissingTableError(self.folder.root)
        selected_folders = version.folders if folders is None else folders
        return self.scan(selected_folders, StructType.fromJson(version.schema))

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read any of the table's folders, committed or not, with the given schema."""
        reader = self.spark.read.format(self.file_format).schema(schema)
        if folders:
            reader = reader.option("basePath", self.folder.path("data"))
        return reader.load([self.folder.path(name) for name in folders]).select(
            *schema.names
        )

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by ``batch``, which must be its writer's most recent batch."""
        last_batch = self.version().last_batches.get(batch.writer)
        if last_batch is None or last_batch["number"] != batch.number:
            raise ValueError(
                f"{batch} is not the last batch written to {self.folder.root}"
            )
        return self.read(last_batch["folders"])

    def with_stored(
        self, df: DataFrame, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Union ``df`` with any existing rows, optionally limited to those in ``folders``."""
        return df.unionByName(self.read(folders)) if self.exists() else df

    def append(
        self, df: DataFrame, batch: Batch | None = None, notes: Mapping | None = None
    ) -> None:
        """Append ``df``, creating the table if needed. New columns read as null in older rows."""
        self.replace(df, batch, notes, folders=[])

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping | None = None,
        folders: Sequence[str] | None = None,
    ) -> None:
        """Replace the table, or only ``folders``, with ``df``, which may read from this table."""
        version = self.version()
        if version.includes(batch):
            return
        now = datetime.now(UTC)
        self.discard(
            [
                name
                for name, expires_at in self._deletable_from.items()
                if expires_at <= now
            ]
        )
        retired_folders = version.folders if folders is None else folders
        schema = _evolve_schema(version, set(retired_folders), df.schema)
        self.publish(self.stage(df), retired_folders, schema, batch, notes)
        if self._grace is not None:
            owned_folders = filter(self.folder.owns, retired_folders)
            self._deletable_from |= dict.fromkeys(
                owned_folders, datetime.now(UTC) + self._grace
            )

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new, uncommitted folders and return their names."""
        version = self.version()
        partition_col = self.partition_column
        next_write_number = version.notes.get("last_write", 0) + 1
        write_dir = self.folder.claim(
            f"{WRITE_PREFIX}{number}" for number in count(next_write_number)
        )
        if partition_col not in (None, *df.columns):
            df = df.selectExpr("*", version.partition_by).hint(
                "rebalance", partition_col
            )
        writer = df.write.format(self.file_format).mode("append")
        writer.save(self.folder.path(write_dir), partitionBy=partition_col)
        if partition_col is None:
            return [write_dir]
        partitions = self.folder.names(f"{write_dir}/*=*")
        if not partitions:
            self.folder.delete(write_dir)
        return [f"{write_dir}/{partition}" for partition in partitions]

    def publish(
        self,
        staged_folders: Sequence[str],
        retired_folders: Sequence[str],
        schema: StructType,
        batch: Batch | None = None,
        notes: Mapping | None = None,
        now: datetime | None = None,
    ) -> None:
        """Commit ``staged_folders`` in place of ``retired_folders``, keeping concurrent appends."""
        retired_set = set(retired_folders)
        if retired_set:
            tombstone = {
                "retired_at": now or datetime.now(UTC),
                "folders": list(retired_folders),
            }
            self.folder.create(f"retired/{uuid4().hex}.json", _json(tombstone))
        while not (current_version := self.version()).includes(batch):
            if not retired_set.issubset(current_version.folders):
                raise ConcurrentRewriteError(self.folder.root)
            live_ranges = folders_to_ranges(
                {*current_version.folders, *staged_folders} - retired_set
            )
            last_write = max(
                [
                    current_version.notes.get("last_write", 0),
                    *(last for *_, last in live_ranges),
                ]
            )
            batch_entry = (
                {batch.writer: {"number": batch.number, "folders": staged_folders}}
                if batch
                else {}
            )
            next_version = Version(
                number=current_version.number + 1,
                schema=_evolve_schema(current_version, retired_set, schema).jsonValue(),
                partition_by=current_version.partition_by,
                live=live_ranges,
                last_batches={**current_version.last_batches, **batch_entry},
                notes={
                    **current_version.notes,
                    **(notes or {}),
                    "last_write": last_write,
                },
            )
            if self.folder.create(
                _version_pointer_path(next_version.number), _json(asdict(next_version))
            ):
                return

    def discard(self, expired_folders: Collection[str]) -> list[str]:
        """Delete the ``expired_folders`` written by this instance and return their names.

        Live folders and those from an earlier run or another writer are never deleted.
        """
        owned_folders = set(filter(self.folder.owns, expired_folders))
        folders_to_delete = (
            sorted(owned_folders.difference(self.version().folders))
            if owned_folders
            else []
        )
        for name in folders_to_delete:
            self.folder.delete(name)
            self._deletable_from.pop(name, None)
        for write_dir in {name.rpartition("/")[0] for name in folders_to_delete}:
            if self.folder.owns(write_dir) and not self.folder.exists(
                f"{write_dir}/*=*"
            ):
                self.folder.delete(write_dir)
        return folders_to_delete

    def _newest_listed(self) -> int:
        file_name = self.folder.last_name("versions/*.json")
        return int(file_name.removesuffix(".json")) if file_name else 0


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``Table``, or plain Parquet (a file, a folder or a glob), with its stored schema."""
    table = Table(spark, path)
    if table.folder.exists("versions") or table.folder.exists(f"{WRITE_PREFIX}*"):
        return table.read()
    if not table.folder.exists():
        raise MissingTableError(path)
    return spark.read.parquet(path)


def folders_to_ranges(folders: Iterable[str]) -> list[list]:
    """Encode folders as ``[partition, first write, last write]`` ranges.

    Consecutive appends extend a range instead of adding entries.
    """
    parts = (name.removeprefix(WRITE_PREFIX).partition("/") for name in folders)
    ranges = []
    for partition, number in sorted(
        (sep + subdir, int(write_number)) for write_number, sep, subdir in parts
    ):
        if ranges and (ranges[-1][0], ranges[-1][2]) == (partition, number - 1):
            ranges[-1][2] = number
        else:
            ranges.append([partition, number, number])
    return ranges


def ranges_to_folders(ranges: Iterable[Sequence]) -> list[str]:
    """Expand the output of ``folders_to_ranges`` back into folder names."""
    return [
        f"{WRITE_PREFIX}{number}{partition}"
        for partition, first, last in ranges
        for number in range(first, last + 1)
    ]


def _version_pointer_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"


def _json(payload: Mapping) -> bytes:
    return json.dumps(payload, default=datetime.isoformat).encode()


def _evolve_schema(
    current_version: Version, retired_folders: set[str], incoming_schema: StructType
) -> StructType:
    """Append new columns to the stored schema. A full overwrite accepts any schema."""
    if current_version.schema is None or retired_folders.issuperset(
        current_version.folders
    ):
        return incoming_schema
    merged_columns = {
        column.name.lower(): column
        for column in StructType.fromJson(current_version.schema)
    }
    for column in incoming_schema:
        stored_column = merged_columns.setdefault(column.name.lower(), column)
        old_type = stored_column.dataType.simpleString()
        new_type = column.dataType.simpleString()
        if old_type != new_type:
            raise SchemaChangeError(
                f"column {column.name} is {old_type} and cannot become {new_type}"
            )
    return StructType(list(merged_columns.values()))
