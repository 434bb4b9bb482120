"""Generate a small random dataset from low-cardinality boundary values, so edge cases occur often.

All data, including the corrupted payloads and responses, is synthetic test data.
"""

import json
import math
import random
from datetime import timedelta

from eventmill.monitoring import series
from tests.plain_codecs import avro_block, write_avro
from tests.support import at, event, to_epoch_millis

USERS = ["hot"] * 5 + ["a", "A", " a", "", "é", "é", "～", "\U0001f600", None]
EVENT_TYPES = ["view", "click", "purchase"] * 3 + ["Purchase", "", None]
METADATA = [
    None,
    {},
    {"source": "web"},
    {"source": "web", "é": "x;y", "B": None},
    {"source": "app", "note": "\U0001f600\n"},
    {"source": None},
    {"region": "EU"},
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, 0.0]
CHECKS = ["load_test", "e2e_test", "dq_test", "chaos_test"]
MEBIBYTE = 2**20


def tables(seed):
    """Generate rows for every input table, keyed by table name."""
    dice = random.Random(seed)
    return {
        "topic_messages": _generate_messages(dice, _generate_json_payload, 400),
        "avro_messages": _generate_messages(dice, _generate_avro_payload, 150),
        "silver_events": _with_duplicates(dice, [_event(dice) for _ in range(1_000)]),
        "online_features": [
            _generate_served_event(dice, user_id)
            for user_id in ("hot", "a", "", "é", "gone")
        ],
        "feature_requests": [
            (
                request_id,
                dice.choice(USERS),
                _maybe_null(dice, _random_timestamp(dice)),
                dice.choice([0, 1, None]),
            )
            for request_id in range(200)
        ],
        "metric_samples": _with_duplicates(dice, _generate_samples(dice)),
        "validation_runs": [
            (run_id, dice.choice("xxy"), _random_timestamp(dice))
            for run_id in range(60)
        ],
        "check_results": _with_duplicates(dice, _generate_checks(dice)),
        "metric_responses": _with_duplicates(dice, _generate_responses(dice)),
        "run_history": _with_duplicates(
            dice, [_generate_history_entry(dice) for _ in range(300)]
        ),
        "file_actions": _generate_file_actions(dice),
        "storage_listing": _with_duplicates(dice, _generate_file_listing(dice)),
    }


def _maybe_null(dice, value):
    return value if dice.random() < 0.93 else None


def _with_duplicates(dice, rows):
    rows = rows + dice.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    dice.shuffle(rows)
    return rows


def _random_timestamp(dice):
    """Pick a timestamp from a coarse ten-day grid, with up to one microsecond of jitter."""
    return at(
        days=dice.choice([-8, -2, -1, 0, 0, 1]),
        minutes=dice.choice([0, 5, 10, 30, 60, 90, 360, 1139, 1140]),
        microseconds=dice.choice([0, 0, 0, 1, -1]),
    )


def _event(dice):
    event_time = _random_timestamp(dice)
    delay = timedelta(
        seconds=dice.choice([-5, 0, 1.999, 2, 600, 600.001, 3600, 86_400, 90_000])
    )
    event_id = _maybe_null(dice, f"e{dice.randrange(150, 900)}")
    user_id = dice.choice(USERS + [f"u{dice.randrange(40)}"] * 5)
    event_type = dice.choice(EVENT_TYPES)
    return event(
        event_id,
        user_id,
        event_type,
        _maybe_null(dice, event_time),
        event_time + delay,
        dice.choice(METADATA),
    )


def _generate_served_event(dice, user_id):
    event_time = dice.choice(
        [_random_timestamp(dice), at(days=1, minutes=1140, microseconds=1)]
    )
    return (
        user_id,
        dice.choice(EVENT_TYPES),
        to_epoch_millis(event_time),
        event_time,
        event_time,
    )


def _generate_messages(dice, make_payload, count):
    rows, offsets, seconds = [], [32_760, 0, 7], 0
    for _ in range(count):
        seconds += dice.choice([0, 0, 0, 30, 60, 60, 300])
        partition = dice.choice([0, 0, 0, 1, 1, 2])
        offsets[partition] += dice.choice([1] * 12 + [2, 70_000])
        event_time = at(
            seconds=seconds - dice.choice([0, 0, 30, 60, 600, 660, 3600, -30])
        )
        payload_factory = dice.choice(
            [make_payload] * 15 + [_generate_json_payload, _generate_avro_payload]
        )
        payload = payload_factory(
            dice, f"e{dice.randrange(300)}", to_epoch_millis(event_time)
        )
        corrupt_payloads = [None, b"", payload[:-1], payload + b"\x00", payload[:3]]
        payload = dice.choice([payload] * 40 + corrupt_payloads)
        rows.append((partition, offsets[partition], at(seconds=seconds), payload))
    dice.shuffle(rows)
    return rows


def _generate_json_payload(dice, event_id, stamp):
    fields = {
        "event_id": _maybe_null(dice, event_id),
        "user_id": dice.choice([*USERS, 7]),
        "event_type": dice.choice(EVENT_TYPES),
        "timestamp": dice.choice(
            [stamp] * 25 + [None, str(stamp), 1.5, -1, stamp * 1000, 2**63]
        ),
        "metadata": dice.choice([*METADATA, "text", {"retry": 2, "cached": True}]),
        dice.choice(["sdk", "EVENT_ID"]): dice.choice(
            ["x", 1, None, [1], {"a": 1}, False]
        ),
    }
    included_fields = {
        name: value for name, value in fields.items() if dice.random() < 0.97
    }
    return json.dumps(included_fields, ensure_ascii=dice.random() < 0.5).encode()


def _generate_avro_payload(dice, event_id, stamp):
    entries = [("source", "web"), ("é", ""), ("B", "\U0001f600")]
    blocks = dice.choice([[], [entries], [entries[:1], entries[1:]]])
    return write_avro(
        event_id,
        dice.choice(["hot", "a", "", "é"] * 5 + [b"\xff"]),
        dice.choice([0, 1, 2] * 8 + [3, -1]),
        dice.choice([stamp] * 10 + [-1, 2**62]),
        [avro_block(block, sized=dice.random() < 0.3) for block in blocks],
        dice.choice([None, None, "1.0", ""]),
    )


def _generate_samples(dice):
    lag_levels = [10.0, 1000.0, 25_000.0, 25_001.0, 60_000.0]
    counter_increments = [0, 0, 20, 30_000]
    series_specs = [
        (series.CONSUMER_LAG, {"consumergroup": "writer"}, lag_levels),
        (series.CONSUMER_LAG, {"consumergroup": "writer"}, lag_levels),
        (series.CONSUMER_LAG, {"consumergroup": "Writer"}, lag_levels),
        (series.CONSUMER_LAG, {}, [60_000.0, 50_000.0]),
        (series.BATCH_SECONDS, {}, [29.0, 31.0, 45.0]),
        (series.BATCH_SECONDS, {}, [29.0, 31.0, 45.0]),
        (series.PROCESSING_SECONDS, {}, [0.5, 0.75, 1.0, 2.0, 16.0]),
        (series.PROCESSING_SECONDS, {}, [1.0]),
        (series.PARTITION_OFFSET, {"topic": "events"}, counter_increments),
        (series.PARTITION_OFFSET, {"topic": "events"}, counter_increments),
        (series.PARTITION_OFFSET, {}, [0]),
        (series.MESSAGES_IN, {}, counter_increments),
        (series.MESSAGES_IN, {}, counter_increments),
    ]
    rows = []
    for series_index, (metric, labels, levels) in enumerate(series_specs):
        seconds = dice.choice([0, 900])
        value = 0.0
        level = dice.choice(levels)
        for _ in range(dice.choice([150, 350])):
            seconds += dice.choice([15] * 60 + [5, 10, 60, 300, 315])
            level = dice.choice(levels) if dice.random() < 0.04 else level
            should_accumulate = metric in series.COUNTERS and dice.random() < 0.98
            value = value + level if should_accumulate else float(level)
            sample_time = at(
                seconds=seconds, microseconds=dice.choice([0, 0, 0, 1, -1])
            )
            sample_value = dice.choice([value] * 60 + [math.nan, math.inf])
            rows.append((metric, f"s{series_index}", labels, sample_time, sample_value))
    return rows


def _generate_checks(dice):
    return [
        (
            run_id,
            attempt,
            check_name,
            dice.choice(["PASSED"] * 20 + ["FAILED", "passed", None]),
            at(),
        )
        for run_id in range(3, 63)
        for attempt in range(1, dice.randint(2, 4))
        for check_name in [*CHECKS, "extra_test"]
        if dice.random() < 0.95
    ]


def _generate_responses(dice):
    def build_body(result):
        return json.dumps({"status": "success", "data": {"result": result}})

    values = ["1", "0.5", 1, 0.25, "0"] * 4
    values += ["2.0", "1e3", " +.5 ", "-inf", "NaN", "n/a", "1d", None]
    bodies = [
        build_body([{"value": [1, value]}, {"value": [1, "9"]}]) for value in values
    ]
    bodies += [
        build_body([]),
        build_body(None),
        build_body([1, "2"]),
        build_body([{"value": [1]}]),
        "{}",
    ]
    bodies += [None, "<html>", "[]", bodies[0][:-1], bodies[0] + "x"]
    return [
        (
            run_id,
            metric_name,
            at(),
            dice.choice([200] * 20 + [399, 400, None]),
            dice.choice(bodies),
        )
        for run_id in range(2, 62)
        for metric_name in ("kafka_lag", "throughput", "latency", "other")
        if dice.random() < 0.97
    ]


def _generate_history_entry(dice):
    timestamp = at(
        minutes=20 * dice.randrange(200), microseconds=dice.choice([0, 0, 250])
    )
    invalid_timestamps = ["never", "2025-02-30T00:00:00"]
    recorded_at = dice.choice(
        [timestamp.replace(tzinfo=None).isoformat()] * 40 + invalid_timestamps
    )
    return (
        dice.choice("xxxy"),
        recorded_at,
        dice.choice([50.0, 100.0, 200.0, 49.0] * 4 + EDGE_CASE_NUMBERS),
        dice.choice([0.5, 1.0, 2.0, 2.5] * 4 + EDGE_CASE_NUMBERS),
        dice.choice([10.0, 999.0, 1000.0] * 4 + EDGE_CASE_NUMBERS),
        dice.choice(["SUCCESS", "SUCCESS", "FAILED", "success"]),
    )


def _generate_file_actions(dice):
    paths = [f"f{i}" for i in range(90)]
    paths += ["../a", "/b", "s3://c", "d/..", "e..f", "g/../h"]
    sizes = [
        0,
        1,
        900,
        MEBIBYTE,
        40 * MEBIBYTE,
        64 * MEBIBYTE,
        128 * MEBIBYTE - 1,
        128 * MEBIBYTE,
    ]
    return [
        (
            root,
            version,
            at(hours=12 * version),
            dice.choice(["add", "add", "remove"]),
            path,
        )
        + (dice.choice(sizes), None, dice.choice(USERS), dice.choice(USERS))
        for root in ("x/silver", "y/silver", "x/gold")
        for version in range(25)
        for path in dice.sample(paths, 6)
    ]


def _generate_file_listing(dice):
    paths = [f"f{i}" for i in range(100)]
    paths += ["F1", " f2", "é", "_log/0", "d/.crc", "d/_x/y", "d/e_f", "e..f", "g/../h"]
    # The last commit is at hour 288, so hour 120 falls exactly on the retention cutoff.
    modified_times = [None, at(hours=119), at(hours=120), at(hours=300)]
    return [
        (root, path, dice.choice([0, 1, 900]), dice.choice(modified_times))
        for root in ("x/silver", "x/gold", "z/silver")
        for path in dice.sample(paths, 100)
    ]
