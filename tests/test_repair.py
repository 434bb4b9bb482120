"""Tests that repair keeps each event's first write and avoids partition skew on hot IDs."""

import pytest
from pyspark.sql import functions as F

from eventmill.events import SILVER_COLUMNS
from eventmill.quality import repair
from tests.support import at, event, create_df, sort_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def held(monkeypatch):
    """Record the DataFrames cached during repairs."""
    cached_dfs, original_cached = [], repair.cached

    def record_and_cache(df):
        cached_dfs.append(df)
        return original_cached(df)

    monkeypatch.setattr(repair, "cached", record_and_cache)
    return cached_dfs


def test_repair_classifies_rows_with_one_scan_and_one_shuffle(
    spark, workspace, held, capsys
):
    df = create_df(spark, "silver_events", [event("a"), event("a"), event("b")])
    repair.repair_silver(workspace.store("silver", df), workspace.table("quarantine"))
    (classified_df,) = held
    classified_df.select("*").explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert collect_tuples(classified_df.filter("origin IS NOT NULL"), "reason") == [
        ("duplicate",)
    ]


@pytest.mark.parametrize(
    "rows", [[], [event("a"), event("A"), event("", "", None, None)]]
)
def test_repair_does_not_cache_or_rewrite_valid_table(spark, workspace, held, rows):
    silver = workspace.store("silver", create_df(spark, "silver_events", rows))
    quarantine = workspace.table("quarantine")
    assert repair.repair_silver(silver, quarantine).status == "passed"
    assert (silver.version().number, quarantine.exists(), held) == (1, False, [])


@pytest.mark.parametrize("hot_id_rows", [1, 2, 100])
def test_retried_repair_handles_edge_cases_regardless_of_hot_id_threshold(
    spark, workspace, monkeypatch, hot_id_rows
):
    monkeypatch.setattr(repair, "HOT_ID_ROWS", hot_id_rows)
    duplicates = [event(f"c{i}") for i in range(12)]
    valid_rows = [
        event("e", "z", time=None),
        event("", ""),
        event("E"),
        event("f"),
        *duplicates,
    ]
    rejected_by_reason = {
        "duplicate": [
            event("e", "a"),
            event("e", ingested=at(hours=1)),
            event("", ""),
            *duplicates,
        ],
        "null_user_id": [
            event("e", None, time=None),
            event("f", None),
            event("g", None),
        ],
        "null_event_id": [
            event(None),
            event(None),
            event(None, None, metadata={"k": None}),
        ],
    }
    df = create_df(
        spark, "silver_events", sum(rejected_by_reason.values(), []) + valid_rows
    )
    silver = workspace.store("silver", df)
    quarantine = workspace.table("quarantine")

    def crash(*args):
        raise OSError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned crash"):
        patch.setattr(silver, "publish", crash)
        repair.repair_silver(silver, quarantine)
    repair.repair_silver(silver, quarantine)
    assert collect_tuples(silver.read()) == sort_rows(valid_rows)
    assert quarantine.read().columns == [*SILVER_COLUMNS, "origin", "reason"]
    assert collect_tuples(quarantine.read().drop("origin")) == sort_rows(
        (*row, reason) for reason, rows in rejected_by_reason.items() for row in rows
    )


@pytest.mark.parametrize("row", [event("hot"), event(None), event("anonymous", None)])
def test_repair_spreads_duplicate_rows_across_partitions(spark, workspace, held, row):
    duplicates = spark.range(24_000).crossJoin(
        F.broadcast(create_df(spark, "silver_events", [row]))
    )
    silver = workspace.store("silver", duplicates.drop("id"))
    quarantine = workspace.table("quarantine")
    repair.repair_silver(silver, quarantine)
    assert collect_tuples(silver.read()) == ([row] if row == event("hot") else [])
    assert silver.read().count() + quarantine.read().count() == 24_000
    assert max(held[0].select("*").rdd.glom().map(len).collect()) < 4_000
