"""Tests for the JSON and Avro decoders and the Avro encoder. All payloads are synthetic."""

import json
import time
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmill.ingest import queries
from eventmill.ingest.audits import field_drift
from eventmill.ingest.decode import decode_avro, decode_json
from eventmill.ingest.publish import publish_events
from eventmill.sources.datasets import TOPIC_TABLES
from eventmill.validation.responses import parse_metric_responses
from tests.plain_codecs import (
    EVENT_TYPES,
    avro_block,
    avro_long,
    event_time,
    read_payload,
    read_avro,
    read_json,
    reasons,
    write_avro,
)
from tests.support import (
    START,
    assert_same_rows,
    event,
    create_df,
    collect_records,
    stored,
    collect_tuples,
)

EDGE_CASE_JSON = [
    None,
    b"",
    b"   ",
    b"null",
    b"42",
    b"{}",
    b' \n{"event_id" : "a"}\t',
    b'[{"event_id":"a"}]',
    b'{"event_id":"a"} x',
    b'{"event_id":"a"}]}',
    b'{"event_id":"a"},{"event_id":"b"}',
    b'{"event_id":"a"}{"event_id":"b"}',
    b'{}],"items":[{},{"event_id":"a"}',
    b'{"event_id":"a",}',
    b'{"event_id":"a","user',
    b'{"event_id":"a","x":[1',
    b'{"event_id":"a","metadata":{"k":tru},"user_id":"u"}',
    b"{'event_id':'a'}",
    b'{"event_id":NaN}',
    b'{"event_id":"a","x":01}',
    b'{"event_id":"line\nbreak"}',
    b'{"event_id":"\xff"}',
    b'\xef\xbb\xbf{"event_id":"a"}',
    b'{"event_id":"a","_seal":"mine","_misfit":1}',
    b'{"EVENT_ID":"a","user_id":7,"event_type":true}',
    b'{"event_id":{"b": [1, 2.5], "a": null},"timestamp":"late"}',
    b'{"event_id":"a","event_id":"b","user_id":"u","user_id":null}',
    b'{"timestamp":1,"timestamp":"1"}',
    b'{"timestamp":"x","timestamp":5}',
    b'{"timestamp":1.0,"event_id":"a"}',
    b'{"timestamp":1e3,"event_id":"a"}',
    b'{"timestamp":{"event_id":"inner"},"user_id":"u"}',
    b'{"timestamp":9223372036854775807}',
    b'{"timestamp":-9223372036854775808,"metadata":1}',
    b'{"timestamp":9223372036854775808,"user_id":"u"}',
    b'{"timestamp":253402300799999}',
    b'{"timestamp":253402300800000}',
    b'{"timestamp":0}',
    b'{"metadata":{"a":"1","b":null,"a":"2","c":{"x": 1}}}',
    b'{"metadata":{"a":"1","a":"2"},"timestamp":""}',
    b'{"metadata":{"a":"1"},"metadata":5}',
    b'{"metadata":"{\\"a\\":\\"1\\"}","event_id":"a"}',
    b'{"metadata":[1,{"user_id":"inner"}],"event_id":"a"}',
    b'{"event_id":12345678.5,"user_id":0.0001,"event_type":"x:1.5","timestamp":7}',
    b'{"event_id":"a\\":1.5,","metadata":{"k":-0.0001,"j":[12345678.5,{"i":0.0001},"2.50"]}}',
    b'{"event_id":"a","timestamp":5,"unknown":' + b"9" * 1_100 + b"}",
    b'{"event_id":' + b"9" * 1_100 + b"}",
    b'{"event_id":"a","x":1.5,2.5:1}',
    b'{"event_id":"a","x":01.5}',
    b'{"event_id":"a","x":1.}',
]

HEADER = b"\x00\x00\x00\x00\x01"
EDGE_CASE_AVRO = [
    None,
    b"",
    HEADER[:4],
    HEADER,
    b"\x01" + write_avro("e", "u", 0, 1)[1:],
    b"\x00\xff\xff\xff\xff" + write_avro("e", "u", 0, 1)[5:],
    HEADER + avro_long(-1),
    HEADER + avro_long(2**62),
    HEADER + b"\xff" * 30,
    write_avro("", "", 2, -(2**63)),
    write_avro("e" * 20_000, "u", 1, 2**63 - 1),
    write_avro("e", "u", 3, 1),
    write_avro("e", "u", -1, 1),
    write_avro("e", "u", 2**32, 1),
    write_avro(b"\xc3", b"\xa9", 0, 1),
    write_avro("e", "u", 0, 1) + b"\x00",
    write_avro("e", "u", 0, 1)[:-1],
    write_avro("e", "u", 0, 1, [avro_long(2**60)]),
    write_avro("e", "u", 0, 1, [avro_long(-(2**63)) + avro_long(0)]),
    write_avro("e", "u", 0, 1, [avro_block([("k", b"\xed\xa0\x80")])]),
    write_avro(
        "e", "u", 0, 1, [avro_block([("k", "1")], sized=True), avro_block([("j", "")])]
    ),
    write_avro("e", "u", 0, 1, [avro_block([("k", "1"), ("j", ""), ("k", "2")])]),
    write_avro("e", "u", 0, 1, app_version=""),
    write_avro("e", "u", 0, 1, app_version=b"\xff"),
    write_avro("e", "u", 0, 1, app_version="2.1")[:-1],
]

texts = st.text(max_size=6)
longs = st.integers(-(2**63), 2**63 - 1)
json_values = st.one_of(st.none(), st.booleans(), st.integers(), texts)
json_events = st.fixed_dictionaries(
    {},
    optional={
        **dict.fromkeys(
            ["event_id", "user_id", "event_type", "timestamp"], json_values
        ),
        "metadata": json_values | st.dictionaries(texts, json_values, max_size=3),
    },
).map(lambda fields: json.dumps(fields, ensure_ascii=False).encode())
avro_blocks = st.builds(
    avro_block, st.lists(st.tuples(texts, texts), min_size=1), st.booleans()
)
avro_events = st.builds(
    write_avro,
    texts,
    texts,
    st.integers(0, 2),
    longs,
    st.lists(avro_blocks),
    st.none() | texts,
)


def maybe_corrupted(payloads):
    def splice(payload, position, noise):
        return payload[:position] + noise + payload[position + 1 :]

    return payloads | st.builds(
        splice, payloads, st.integers(0, 40), st.binary(max_size=2)
    )


def assert_decode_matches_reference(spark, decode, reference_decode, payloads):
    messages = create_df(
        spark, "topic_messages", [(0, n, START, p) for n, p in enumerate(payloads)]
    )
    decoded = collect_records(decode(messages.coalesce(2)))
    assert len(decoded) == len(payloads)
    for row in decoded:
        expected = reference_decode(row["payload"])
        expected["event_time"] = event_time(expected["timestamp_ms"])
        assert {name: row[name] for name in expected} == expected, row["payload"]


def test_edge_case_json_payloads(spark):
    assert_decode_matches_reference(spark, decode_json, read_json, EDGE_CASE_JSON)


def test_edge_case_avro_payloads(spark):
    assert_decode_matches_reference(spark, decode_avro, read_avro, EDGE_CASE_AVRO)


def test_pathological_json_does_not_crash_parsers(spark):
    values = [
        "[" * 50_000,
        "[" * 900 + "]" * 900,
        "1e999999999",
        "1e-999999999",
        "9" * 5_000,
    ]
    values += ['"\\ud800"', '"\\u0000"', '"$1\\\\"', '{"a":' * 900 + "1" + "}" * 900]
    fields = ("event_id", "timestamp", "metadata", "data")
    bodies = [
        f'{{"{field}":{value},"user_id":7}}' for field in fields for value in values
    ]
    messages = create_df(
        spark, "topic_messages", [(0, 0, START, body.encode()) for body in bodies]
    )
    responses = [(i, "latency", START, 200, body) for i, body in enumerate(bodies)]
    assert len(collect_records(decode_json(messages))) == len(bodies)
    assert len(
        collect_records(
            parse_metric_responses(create_df(spark, "metric_responses", responses))
        )
    ) == len(bodies)
    assert ("user_id", "wrong_type") in collect_tuples(
        field_drift(messages), "field_name", "drift"
    )


def test_avro_batch_with_no_record_bodies(spark):
    assert_decode_matches_reference(
        spark, decode_avro, read_avro, [None, b"{}", HEADER]
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(maybe_corrupted(json_events), min_size=25, max_size=40))
def test_random_json_payloads(spark, payloads):
    assert_decode_matches_reference(spark, decode_json, read_json, payloads)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(maybe_corrupted(avro_events), min_size=10, max_size=25))
def test_random_avro_payloads(spark, payloads):
    assert_decode_matches_reference(spark, decode_avro, read_avro, payloads)


def test_decode_avro_rejects_unsupported_schema(spark):
    with pytest.raises(ValueError, match="schemas"):
        decode_avro(create_df(spark, "avro_messages", []), schemas=[1, 3])


def test_publish_encodes_valid_rows_and_quarantines_invalid_rows(spark, workspace):
    rows = [
        ("e1", "u", "purchase", 1000, {"k": "v"}, START, None),
        event(None, None, "signup", metadata={"k": None}),
    ]
    messages = workspace.table("messages")
    quarantine = workspace.table("quarantine")
    report = publish_events(
        create_df(spark, "silver_events", rows), messages.append, quarantine
    )
    assert (report.sent, report.rejected) == (1, 1)
    assert (
        messages.read().first().payload.hex()
        == "0000000001046531027504d00f02026b027600"
    )
    assert quarantine.read().first().reasons == [
        "missing_event_id",
        "missing_user_id",
        "invalid_event_type",
        "null_metadata_value",
    ]


def test_published_events_round_trip(spark, workspace):
    timestamps = [0, -1, 63, 64, -65, 2**31, 2**63 - 1, -(2**63)]
    large_map = {f"k{i}": "é" * i * 3 for i in range(70)}
    rows = [
        ("", "\U0001f600" * n, "view", ms, large_map, START, None)
        for n, ms in enumerate(timestamps)
    ]
    events = create_df(spark, "silver_events", rows)
    messages = workspace.table("messages")
    publish_events(events, messages.append, workspace.table("quarantine"))
    decoded = decode_avro(messages.read().selectExpr("payload", "now() AS broker_time"))
    fields = ("event_id", "user_id", "event_type", "timestamp_ms", "metadata")
    assert collect_tuples(decoded, *fields) == collect_tuples(events, *fields)


def test_publish_avro_events(spark, data_dir):
    expected = []
    for row in stored(data_dir, "silver_events"):
        entries = sorted((row["metadata"] or {}).items())
        required = [
            row["event_id"],
            row["user_id"],
            row["timestamp_ms"],
            *dict(entries).values(),
        ]
        if None not in required and row["event_type"] in EVENT_TYPES:
            blocks = [avro_block(entries)] if entries else []
            enum_index = EVENT_TYPES.index(row["event_type"])
            event_id, user_id, timestamp_ms = required[:3]
            message = write_avro(event_id, user_id, enum_index, timestamp_ms, blocks)
            expected.append((row["event_id"], message.hex(), len(message)))
    assert_same_rows(
        collect_tuples(queries.publish_avro_events(spark, data_dir)), expected
    )


def read_in_arrival_order(data_dir, *tables):
    messages = [
        (rank, row)
        for rank, name in enumerate(tables)
        for row in stored(data_dir, name)
    ]
    messages.sort(
        key=lambda pair: (pair[0], pair[1]["partition_id"], pair[1]["msg_offset"])
    )
    messages.sort(key=lambda pair: pair[1]["broker_time"])
    return [row for _, row in messages]


def test_avro_schema_evolution(spark, data_dir):
    first_by_id = {}
    for message in read_in_arrival_order(data_dir, "avro_messages"):
        record = read_avro(message["payload"])
        if record["fault"] is None:
            row = (
                record["event_id"],
                message["payload"][4],
                record["user_id"],
                record["event_type"],
            )
            extra_fields = (
                record["timestamp_ms"],
                len(record["metadata"]),
                record["app_version"],
            )
            first_by_id.setdefault(record["event_id"], row + extra_fields)
    assert_same_rows(
        collect_tuples(queries.avro_schema_evolution(spark, data_dir)),
        first_by_id.values(),
    )


def test_mixed_format_ingest(spark, data_dir):
    first_by_id, formats = {}, {}
    for message in read_in_arrival_order(data_dir, "topic_messages", "avro_messages"):
        record = read_payload(message["payload"])
        wire_format = record["wire_format"]
        if record["event_id"] is not None:
            row = (
                record["event_id"],
                wire_format,
                record["user_id"],
                record["event_type"],
            )
            times = (event_time(record["timestamp_ms"]), message["broker_time"])
            first_by_id.setdefault(record["event_id"], row + times)
            formats.setdefault(record["event_id"], []).append(wire_format)
    expected = [
        (*row, *map(formats[key].count, ("json", "avro")))
        for key, row in first_by_id.items()
    ]
    assert_same_rows(
        collect_tuples(queries.mixed_format_ingest(spark, data_dir)), expected
    )


def test_message_rejection_trend(spark, data_dir):
    message_counts = Counter()
    rejection_counts = Counter()
    for topic, table in TOPIC_TABLES.items():
        for message in stored(data_dir, table):
            topic_hour = (
                topic,
                message["broker_time"].replace(minute=0, second=0, microsecond=0),
            )
            message_counts[topic_hour] += 1
            rejection_counts.update(
                (*topic_hour, reason)
                for reason in reasons(read_payload(message["payload"]))
            )
    expected = [
        (*key, count, count / message_counts[key[:2]])
        for key, count in rejection_counts.items()
    ]
    assert_same_rows(
        collect_tuples(queries.message_rejection_trend(spark, data_dir)), expected
    )


def decode_one(spark, decode, payload):
    (row,) = collect_records(
        decode(create_df(spark, "topic_messages", [(0, 0, START, payload)]))
    )
    return row


def test_decode_json_preserves_number_formatting(spark):
    row = decode_one(
        spark, decode_json, b'{"event_id": 1e400, "user_id": [1.50, 2E-3]}'
    )
    assert (row["event_id"], row["user_id"]) == ("1e400", "[1.50,2E-3]")


def test_large_map_with_duplicate_key_decodes_within_time_limit(spark):
    entries = [*((f"key{i}", "old") for i in range(50_000)), ("key7", "new")]
    json_entries = ",".join(f'"{key}":"{value}"' for key, value in entries)
    payloads = {
        decode_json: ('{"metadata":{' + json_entries + "}}").encode(),
        decode_avro: write_avro("e", "u", 0, 1, [avro_block(entries)]),
    }
    for decode, payload in payloads.items():
        start_time = time.monotonic()
        assert decode_one(spark, decode, payload)["metadata"] == dict(entries)
        assert time.monotonic() - start_time < 15
