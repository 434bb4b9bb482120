"""Reconcile the file logs of multiple tables against a storage listing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.maintenance.file_log import OUTSIDE_ROOT_PATTERN
from eventmill.maintenance.files import RETENTION, is_expired
from eventmill.operators.joins import lookup_join
from eventmill.operators.ordered import with_running_aggregates, total, with_previous

FILE_KEY_COLUMNS = ["table_root", "file_path"]
# Matches paths with a segment that starts with an underscore or a dot: logs, checksums and markers.
HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"
# Each window partition over a table's history covers 2 ** VERSION_SLICE_BITS versions.
VERSION_SLICE_BITS = 12


def find_orphan_files(
    listing: DataFrame,
    actions: DataFrame,
    as_of: Column,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Find data files that no commit references, e.g. from failed writes, and add a ``verdict``.

    Only ``expired`` files are safe to delete. ``recent`` files may belong to an in-progress write,
    and files marked ``unknown_age`` or ``unknown_table`` cannot be assessed.
    """
    data_files = listing.filter(~F.col("file_path").rlike(HIDDEN_PATH_PATTERN))
    data_files = data_files.select(
        *FILE_KEY_COLUMNS, "size_bytes", "modified_at"
    ).distinct()
    orphans = data_files.join(
        actions.select(*FILE_KEY_COLUMNS).distinct(), FILE_KEY_COLUMNS, "left_anti"
    )
    known_tables = actions.select("table_root", F.lit(True).alias("logged")).distinct()
    verdict = (
        F.when(F.col("logged").isNull(), "unknown_table")
        .when(F.col("modified_at").isNull(), "unknown_age")
        .when(is_expired("modified_at", as_of, retention), "expired")
        .otherwise("recent")
    )
    joined = lookup_join(orphans, known_tables, ["table_root"])
    return joined.select(*orphans.columns, verdict.alias("verdict"))


def restorable_versions(actions: DataFrame, listing: DataFrame) -> DataFrame:
    """Return live file statistics for each table version and whether it can be restored.

    To avoid exploding versions into their files, each action contributes a delta against the
    previous action on the same file. A running sum of the deltas gives each version's totals.
    """
    stored = listing.select(
        *FILE_KEY_COLUMNS, F.col("size_bytes").alias("stored_bytes")
    ).distinct()
    is_external = F.col("file_path").rlike(OUTSIDE_ROOT_PATTERN)
    measures = {
        "live_files": F.lit(1),
        "live_bytes": F.col("size_bytes"),
        "external_files": is_external,
        "missing_files": ~is_external & F.col("stored_bytes").isNull(),
        "damaged_files": ~is_external & (F.col("stored_bytes") != F.col("size_bytes")),
    }
    is_add = F.col("action_kind") == "add"
    file_states = actions.join(stored, FILE_KEY_COLUMNS, "left").select(
        *FILE_KEY_COLUMNS,
        "commit_version",
        "committed_at",
        *(
            F.zeroifnull(F.when(is_add, m.cast("bigint"))).alias(n)
            for n, m in measures.items()
        ),
    )
    slices = F.shiftright("commit_version", VERSION_SLICE_BITS)
    deltas = (
        F.sum(F.col(n) - F.zeroifnull(F.col("previous")[n])).alias(n) for n in measures
    )
    commits = (
        with_previous(
            file_states, FILE_KEY_COLUMNS, ["commit_version"], list(measures), slices
        )
        .groupBy("table_root", "commit_version")
        .agg(F.max("committed_at").alias("committed_at"), *deltas)
    )
    sums = {name: total(name) for name in measures}
    versions = with_running_aggregates(
        commits, ["table_root"], ["commit_version"], sums, slices=slices
    )
    return versions.withColumn(
        "restorable", F.col("missing_files") + F.col("damaged_files") == 0
    )
