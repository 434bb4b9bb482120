"""Silver's ID index enforces one row per event ID, and repair restores uniqueness if violated."""

import pytest
from pyspark.sql import functions as F
from eventmill.maintenance.rewrite import compact
from eventmill.quality.repair import repair_silver
from eventmill.sources.tables import Table
from tests.support import at, event, create_df, payload, collect_tuples


def ids(spark, start, end):
    return spark.range(start, end).select(
        F.format_string("e%d", "id").alias("event_id")
    )


def test_repair_is_retryable_and_idempotent(spark, workspace, monkeypatch):
    later_duplicate = event("e", "b", ingested=at(hours=1))
    rows = [event("e"), event("e"), later_duplicate, event("f", None), event(None)]
    silver = workspace.store("silver", create_df(spark, "silver_events", rows))
    quarantine = workspace.table("quarantine")

    def crash(*args):
        raise OSError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned crash"):
        patch.setattr(silver, "publish", crash)
        repair_silver(silver, quarantine)
    assert silver.read().count() == 5
    for _ in range(2):
        assert (
            repair_silver(Table(spark, silver.folder.root), quarantine).status
            == "passed"
        )
    assert (silver.version().number, collect_tuples(silver.read())) == (2, [event("e")])
    assert collect_tuples(quarantine.read(), "reason", "user_id") == [
        ("duplicate", "b"),
        ("duplicate", "u"),
        ("null_event_id", "u"),
        ("null_user_id", None),
    ]
