"""Check that repeated merges of a batch are idempotent and decode it only once."""

from pyspark import StorageLevel
from pyspark.sql import functions as F

from eventmill.ingest import queries
from eventmill.ingest.decode import decode_json
from eventmill.ingest.merge import cache_for_merge, insert_new_events
from tests.support import (
    at,
    event,
    create_df,
    payload,
    count_evaluations,
    collect_tuples,
    write_dataset,
)

EXISTING_EVENTS = [event("a"), event("a"), event(None)]
# Synthetic payloads: retries, an empty ID, a missing ID, a truncated body and a null body.
PAYLOADS = [
    payload("a", "x"),
    payload("b"),
    payload("b", "x"),
    payload(""),
    b"{}",
    b"{",
    None,
]
MESSAGES = [
    (0, offset, at(seconds=offset), body) for offset, body in enumerate(PAYLOADS)
]


def test_repeated_merge_decodes_batch_once(spark, tmp_path, monkeypatch):
    event_id, call_count = count_evaluations(spark, F.col("event_id"), "string")
    monkeypatch.setattr(
        queries,
        "decode_json",
        lambda df: decode_json(df).withColumn("event_id", event_id),
    )
    data_dir = write_dataset(
        tmp_path, silver_events=EXISTING_EVENTS, topic_messages=MESSAGES
    )
    assert collect_tuples(
        queries.merge_new_events(spark, data_dir), "event_id", "user_id", "is_new"
    ) == [
        (None, "u", False),
        ("", "u", True),
        ("a", "u", False),
        ("a", "u", False),
        ("b", "u", True),
    ]
    assert call_count.value == len(MESSAGES)


def test_cached_batch_merges_against_latest_tables_and_is_unpersisted(spark, workspace):
    silver = workspace.store(
        "silver", create_df(spark, "silver_events", EXISTING_EVENTS)
    )
    quarantine = workspace.table("quarantine")
    decoded_df = decode_json(create_df(spark, "topic_messages", MESSAGES))
    with cache_for_merge(decoded_df) as cached_df:
        insert_new_events(decoded_df, silver, quarantine)
        silver.replace(silver.read().filter("event_id != 'a'"))
        insert_new_events(decoded_df, silver, quarantine)
        assert cached_df.storageLevel != StorageLevel.NONE
    assert cached_df.storageLevel == StorageLevel.NONE
    assert collect_tuples(silver.read(), "event_id", "user_id") == [
        ("", "u"),
        ("a", "x"),
        ("b", "u"),
    ]
    assert collect_tuples(quarantine.read(), "msg_offset") == [(4,), (5,), (6,)]
