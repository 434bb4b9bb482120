"""Tests for stored tables: snapshot isolation, idempotent and atomic writes, and file cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from eventmill.maintenance.files import live_files, stored_files
from eventmill.maintenance.rewrite import compact
from eventmill.sources.keyed import KeyedTable, hash_buckets
from eventmill.sources.tables import (
    NO_GRACE,
    Batch,
    ConcurrentRewriteError,
    MissingTableError,
    SchemaChangeError,
    Table,
    read_stored,
)
from eventmill.sources.workspace import SHARED_FOLDER_SETTING, Workspace, shared_folder
from tests.support import START, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


def ids(rows):
    return [row_id for (row_id,) in collect_tuples(rows, "id")]


def test_table_does_not_exist_until_first_write_is_published(spark, table):
    table.stage(spark.range(3))
    assert not table.exists()
    with pytest.raises(MissingTableError):
        read_stored(spark, table.folder.root)


def test_reads_have_snapshot_isolation(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(2, 3))
    table.replace(table.read().filter("id > 0"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [1, 2])


def test_failed_write_leaves_data_and_properties_unchanged(spark, table):
    table.replace(spark.range(2), notes={"through": START})
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df, notes={"through": None})
    assert ids(table.read()) == [0, 1]
    assert table.version().noted_time("through") == START


def test_batch_append_is_idempotent_per_writer(spark, table):
    for writer, batch_id in [("a", 0), ("a", 1), ("a", 1), ("a", 0), ("b", 0)]:
        table.append(spark.range(batch_id, batch_id + 1), Batch(writer, batch_id))
    assert ids(table.read()) == [0, 0, 1]
    assert ids(table.read_batch(Batch("a", 1))) == [1]
    with pytest.raises(ValueError, match="last batch"):
        table.read_batch(Batch("a", 0))


def test_schema_evolution_adds_column_without_rewrite_and_rejects_type_change(
    spark, table
):
    table.append(spark.range(1))
    old_files = set(table.read().inputFiles())
    table.append(spark.range(1, 2).withColumn("extra", F.lit("x")))
    with pytest.raises(SchemaChangeError, match="bigint"):
        table.append(spark.range(1).select(F.col("id").cast("string").alias("ID")))
    assert collect_tuples(table.read()) == [(0, None), (1, "x")]
    assert old_files < set(table.read().inputFiles())


def test_rewrite_preserves_concurrent_appends_but_conflicts_with_another_rewrite(
    spark, table
):
    table.append(spark.range(2))
    folders = table.version().folders
    df = table.read()
    first_staged = table.stage(df)
    second_staged = table.stage(df)
    table.append(spark.range(2, 3))
    table.publish(first_staged, folders, df.schema)
    with pytest.raises(ConcurrentRewriteError):
        table.publish(second_staged, folders, df.schema)
    assert ids(table.read()) == [0, 1, 2]


def test_discard_deletes_only_obsolete_folders_written_by_same_instance(
    spark, table, tmp_path
):
    Table(spark, table.folder.root).append(spark.range(1))
    unowned_folders = table.version().folders
    table.replace(spark.range(2))
    owned_folders = table.version().folders
    table.replace(spark.range(3))
    assert (
        table.discard(
            [
                *unowned_folders,
                *owned_folders,
                *table.version().folders,
                "..",
                "versions",
            ]
        )
        == owned_folders
    )
    assert [
        (tmp_path / "table" / name).exists() for name in unowned_folders + owned_folders
    ] == [True, False]
    for name in (*unowned_folders, f"{owned_folders[0]}/.."):
        with pytest.raises(PermissionError):
            table.folder.delete(name)
    assert ids(table.read()) == [0, 1, 2]


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by="part")
    for _ in range(2):
        table.append(spark.range(4).withColumn("part", F.col("id") % 2))
    for path in tmp_path.glob("data/*/part=0/*.parquet"):
        path.write_bytes(b"deliberately corrupted for the test")
    assert ids(table.read().filter("part = 1")) == [1, 1, 3, 3]


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def create_ones_df(spark, num_rows):
    return spark.range(num_rows).withColumn("n", F.lit(1))


@pytest.mark.parametrize("buckets", [1, 20])
def test_readers_see_one_row_per_key_before_and_after_compaction(
    spark, tmp_path, buckets
):
    def get_value_counts():
        return collect_tuples(read_stored(spark, tmp_path).groupBy("n").count())

    table = KeyedTable(spark, tmp_path, add_up, hash_buckets(spark, "id", buckets))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 12_000 // buckets)
    try:
        for batch_id, num_rows in [(1, 20_000), (2, 2), (2, 2), (3, 1)]:
            table.upsert(create_ones_df(spark, num_rows), Batch("loader", batch_id))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert get_value_counts() == [(1, 19_998), (2, 1), (3, 1)]
    compact(Table(spark, tmp_path))
    assert live_files(table).count() == buckets
    assert get_value_counts() == [(1, 19_998), (2, 1), (3, 1)]
    old_folders = set(table.version().folders)
    table.upsert(create_ones_df(spark, 1))
    assert len(old_folders - set(table.version().folders)) == 1
    assert get_value_counts() == [(1, 19_998), (2, 1), (4, 1)]


def test_bucket_count_is_fixed_by_first_write(spark, tmp_path):
    for num_buckets in (3, 7):
        table = KeyedTable(
            spark, tmp_path, add_up, hash_buckets(spark, "id", num_buckets)
        )
        table.upsert(create_ones_df(spark, 50))
    assert collect_tuples(table.read().groupBy("n").count()) == [(2, 50)]
    assert len(table.version().folders) == 3


def test_version_file_does_not_grow_with_appends(spark, table):
    schema = spark.range(0).schema
    for batch_id in range(1, 1_001):
        table.publish([f"data/write={batch_id}"], [], schema, Batch("stream", batch_id))
    first_size, last_size = (
        table.folder.size(f"versions/{version:010d}.json") for version in (1, 1_000)
    )
    assert len(table.version().folders) == 1_000
    assert last_size < first_size + 20


def test_state_table_vacuums_only_its_own_obsolete_folders(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(1, numPartitions=1))
    state = Table(spark, tmp_path, grace=NO_GRACE)
    for _ in range(5):
        state.replace(state.read().selectExpr("id + 1 AS id"))
    assert ids(state.read()) == [5]
    assert collect_tuples(stored_files(state), "folder") == [
        (f"data/write={n}",) for n in (1, 5, 6)
    ]


def test_reads_plain_parquet_from_folder_or_glob(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    for path in ("plain", "plain/*.parquet"):
        assert ids(read_stored(spark, str(tmp_path / path))) == [0, 1, 2]


def test_workspaces_get_unique_roots_under_shared_folder(spark):
    first = Workspace(spark, "job")
    second = Workspace(spark, "job")
    assert first.root != second.root
    assert Path(first.root).parent == Path(shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
