"""Tests for row preservation and file layout after rewrites, and for safe retention cleanup."""

from bisect import bisect_left
from collections import defaultdict
from datetime import UTC, datetime
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventmill.functions.times import DAY, MICROSECOND
from eventmill.maintenance import files, layout, queries, rewrite
from eventmill.maintenance.file_log import plan_compaction_bins
from eventmill.maintenance.sql import SMALL_LIVE_FILES
from eventmill.plans.lakehouse import Lakehouse
from eventmill.plans.refresh import refresh
from eventmill.plans.upkeep import daily_maintenance
from eventmill.sources.datasets import load
from eventmill.sources.tables import Table
from tests.support import (
    START,
    assert_matches_sql,
    event,
    create_df,
    collect_records,
    collect_tuples,
)

TARGET_FILE_BYTES = rewrite.TARGET_FILE_BYTES
NOTHING_EXPIRED = dict.fromkeys(["silver", "gold"], (0, 0, 0, 0))


def nulls_first(value):
    return (value is not None, value)


def assert_files_cover_consecutive_ranges(rows, column):
    by_file = defaultdict(list)
    for row in rows:
        by_file[row["file_number"]].append(nulls_first(row[column]))
    file_values = [by_file[file_number] for file_number in range(1, len(by_file) + 1)]
    assert all(
        max(previous) <= min(current) for previous, current in pairwise(file_values)
    )
    return [len(values) for values in file_values]


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a factory that creates a table with 1,000 rows across five files."""

    def create_table(name):
        table = Table(spark, tmp_path / name)
        table.append(
            spark.range(1_000, numPartitions=5).withColumn("user_id", F.col("id") % 7)
        )
        return table

    return create_table


def test_clustering_writes_balanced_files_with_non_overlapping_user_ranges(
    spark, data_dir
):
    result = queries.cluster_silver_by_user(spark, data_dir)
    columns = result.columns[:-1]
    assert collect_tuples(result, *columns) == collect_tuples(
        load(spark, data_dir, "silver_events"), *columns
    )
    sizes = assert_files_cover_consecutive_ranges(collect_records(result), "user_id")
    if sizes:
        assert len(sizes) >= 32
        assert max(sizes) <= 2 * sum(sizes) / len(sizes)


def test_z_order_interleaves_exact_rank_buckets(spark, data_dir):
    result = queries.zorder_silver_user_time(spark, data_dir)
    columns = result.columns[:3]
    rows = collect_records(result)
    assert collect_tuples(result, *columns) == collect_tuples(
        load(spark, data_dir, "silver_events"), *columns
    )
    for column, bucket in (("user_id", "user_bucket"), ("event_time", "time_bucket")):
        values = sorted(nulls_first(row[column]) for row in rows)
        for row in rows:
            assert row[bucket] == 256 * bisect_left(
                values, nulls_first(row[column])
            ) // len(rows)
    for row in rows:
        bits = zip(
            f"{row['user_bucket']:08b}", f"{row['time_bucket']:08b}", strict=True
        )
        assert row["z_value"] == int("".join(user + time for user, time in bits), 2)
    sizes = assert_files_cover_consecutive_ranges(rows, "z_value")
    assert len(sizes) >= 16 or not rows


def test_z_order_narrows_min_max_statistics_for_both_columns(spark, tmp_path):
    table = Table(spark, tmp_path)
    time = F.timestamp_seconds(F.floor(F.col("id") / 200)).alias("time")
    table.append(spark.range(40_000).select((F.col("id") % 200).alias("user"), time))
    rewrite.cluster(
        table, ["user", "time"], target_bytes=table.folder.size("data") // 32
    )
    range_widths = defaultdict(list)
    for path in (tmp_path / table.version().folders[0]).glob("*.parquet"):
        user, time = (
            pq.read_metadata(path).row_group(0).column(i).statistics for i in range(2)
        )
        range_widths["user"].append(user.max - user.min)
        range_widths["time"].append((time.max - time.min).total_seconds())
    assert table.read().columns == ["user", "time"]
    assert [sum(widths) / len(widths) < 100 for widths in range_widths.values()] == [
        True,
        True,
    ]


def test_separate_daily_runs_preserve_clustering_and_report_expired_files(
    spark, tmp_path
):
    retired_bytes = []
    for day in range(3):
        silver, gold = (Table(spark, tmp_path / name) for name in ("silver", "gold"))
        silver.append(
            spark.range(1_000, numPartitions=2).withColumn("user_id", F.col("id") % 97)
        )
        retired_bytes.append(
            [size for (size,) in collect_tuples(files.live_files(silver), "length")]
        )
        options = {"target_bytes": 3_000, "retention": DAY / 2}
        report = daily_maintenance(silver, gold, START + day * DAY, **options)["silver"]
        expired_sizes = sum(retired_bytes[:day], [])
        assert report == (0, 0, len(expired_sizes), sum(expired_sizes))
    rows = collect_records(
        silver.read().select("user_id", layout.file_number().alias("file_number"))
    )
    assert len(silver.version().folders) == 1
    assert len(assert_files_cover_consecutive_ranges(rows, "user_id")) > 2
    assert len(rows) == 3_000


def test_overlapping_file_pair_count_matches_brute_force(spark, tmp_path):
    ranges = ["ac", "bd", "cc", "cc", "ce", "az", "zz", "ac"]
    for file_number, users in enumerate([*ranges, [None]]):
        column = pa.array(list(users), pa.string())
        pq.write_table(
            pa.table({"user_id": column}), tmp_path / f"{file_number}.parquet"
        )
    pair_count = layout.count_overlapping_file_pairs(
        spark.read.parquet(str(tmp_path)), "user_id"
    )
    expected = sum(a[0] < b[1] and b[0] < a[1] for a, b in combinations(ranges, 2))
    assert collect_tuples(spark.range(1).select(pair_count)) == [(expected,)]


def test_maintenance_is_noop_for_missing_tables(workspace):
    reports = daily_maintenance(
        workspace.table("silver"), workspace.table("gold"), START
    )
    assert reports == NOTHING_EXPIRED


def test_compaction_scales_file_count_with_partition_size(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by="part")
    partition_col = F.when(F.col("id") % 100 > 1, "hot: 50%").when(
        F.col("id") % 100 == 1, "cold"
    )
    for _ in range(3):
        text_col = F.md5(F.col("id").cast("string")).alias("text")
        df = spark.range(10_000, numPartitions=4).select(
            text_col, partition_col.alias("part")
        )
        table.append(df)
    table.append(spark.createDataFrame([("x", "settled")], "text string, part string"))
    original_rows = collect_tuples(table.read())
    compact_folder = table.version().folders[-1]
    rewrite.compact(table, target_bytes=300_000, now=START)
    counts = (
        files.live_files(table).groupBy(F.substring_index("folder", "=", -1)).count()
    )
    assert sorted(count for _, count in counts.collect()) == [1, 1, 1, 4]
    assert collect_tuples(table.read()) == original_rows
    assert compact_folder in table.version().folders
    assert collect_tuples(files.retired_files(table).groupBy("retired_at").count()) == [
        (START, 36)
    ]


def test_compaction_is_noop_for_compacted_table(fragmented):
    table = fragmented("gold")
    rewrite.compact(table)
    version = table.version()
    rewrite.compact(table)
    assert (table.version(), files.live_files(table).count()) == (version, 1)


def test_rewrite_with_row_count_mismatch_is_not_committed(fragmented):
    table = fragmented("silver")
    version = table.version()
    with pytest.raises(rewrite.RowCountError):
        rewrite.publish_rewrite(
            table.read(), table.read().filter("id > 0"), table, version.folders
        )
    assert table.version() == version


def test_retired_files_are_deleted_strictly_after_retention_period(fragmented):
    silver = fragmented("silver")
    gold = fragmented("gold")
    assert daily_maintenance(silver, gold, START) == NOTHING_EXPIRED
    assert files.apply_retention(silver, START + files.RETENTION) == (0, 0, 0, 0)
    after_retention = START + files.RETENTION + MICROSECOND
    reports = daily_maintenance(silver, gold, after_retention).values()
    assert [(report.files_deleted, report.files_left) for report in reports] == [
        (5, 0),
        (5, 0),
    ]
    assert files.retired_files(silver).isEmpty()
    assert silver.read().count() == gold.read().count() == 1_000


def test_expired_files_from_previous_run_are_listed_but_not_deleted(spark, fragmented):
    table = Table(spark, fragmented("silver").folder.root)
    rewrite.compact(table, now=START)
    after_retention = START + 2 * files.RETENTION
    assert files.apply_retention(table, after_retention)[:3] == (0, 0, 5)
    assert files.expired_files(table, after_retention).count() == 5


def test_uncommitted_write_is_abandoned_only_after_retention_period(fragmented):
    table = fragmented("silver")
    rewrite.compact(table)
    staged = table.stage(table.read())
    now = datetime.now(UTC)
    assert files.abandoned_files(table, now).isEmpty()
    assert collect_tuples(
        files.abandoned_files(table, now + 2 * files.RETENTION), "folder"
    ) == [(*staged,)]


def test_maintenance_stops_at_first_failed_step(fragmented):
    silver = fragmented("silver")
    gold = fragmented("gold")
    with pytest.raises(Exception, match="no_such_column"):
        daily_maintenance(silver, gold, START, cluster_by=["no_such_column"])
    assert silver.version().number == gold.version().number == 1


def test_compaction_plan_bounds_bin_size_and_count(spark, data_dir):
    result = queries.compaction_plan(spark, data_dir)
    assert_matches_sql(
        result.drop("bin_number", "bin_bytes"), data_dir, SMALL_LIVE_FILES
    )
    plan = collect_tuples(result)
    bins = defaultdict(lambda: defaultdict(int))
    for root, _, size, bin_number, _ in plan:
        bins[root][bin_number] += size
    assert all(
        bin_bytes == bins[root][bin_number] <= TARGET_FILE_BYTES
        for root, _, _, bin_number, bin_bytes in plan
    )
    for sizes in bins.values():
        assert sorted(sizes) == list(range(1, len(sizes) + 1))
        assert len(sizes) <= 2 * sum(sizes.values()) / TARGET_FILE_BYTES + 1


def test_compaction_plan_packs_small_files_into_nearly_full_bins(spark):
    rows = [("t", 1, START, "add", f"f{n}", 10, None, None, None) for n in range(980)]
    plan = plan_compaction_bins(
        create_df(spark, "file_actions", rows), target_bytes=1_000
    )
    assert plan.agg(F.max("bin_number")).first()[0] <= 11


def test_refresh_reads_consistent_snapshot_when_silver_changes(spark, tmp_path):
    lake = Lakehouse(spark, tmp_path)
    for event_id in "ab":
        lake.silver.append(create_df(spark, "silver_events", [event(event_id)]))
    events = lake.silver.read()
    lake.silver.append(create_df(spark, "silver_events", [event("c", user_id=None)]))
    daily_maintenance(lake.silver, lake.minute_counts)
    assert refresh(events, lake.serving, START).status == "passed"
    assert collect_tuples(lake.serving.read(), "user_id", "total_events") == [("u", 2)]
