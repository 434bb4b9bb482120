"""Check sketch and filter error bounds, and compare the Markov chain with an iterative solution."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from eventmill.gold.queries import approx_active_users, purchase_reach_probability
from eventmill.quality.queries import approx_ingest_delay_percentiles
from tests.support import (
    assert_same_rows,
    at,
    event,
    to_epoch_millis,
    stored,
    collect_tuples,
    write_dataset,
)

STEPS = ("view", "click", "purchase")


def read_timestamped_events(data_dir):
    """Return silver rows with a non-null event time, adding ``source`` from their metadata."""
    rows = [
        row
        for row in stored(data_dir, "silver_events")
        if row["event_time"] is not None
    ]
    return [{**row, "source": (row["metadata"] or {}).get("source")} for row in rows]


def assert_active_users_are_close(spark, data_dir):
    users = defaultdict(list)
    for row in read_timestamped_events(data_dir):
        if row["user_id"] is not None:
            users[row["event_time"].date(), row["source"]].append(row["user_id"])
    result = collect_tuples(approx_active_users(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(ids)) for key, ids in users.items()]
    )
    for date, source, _, *estimates in result:
        for days, estimate in zip((1, 7), estimates, strict=True):
            daily_users = [
                users.get((date - timedelta(days=i), source), []) for i in range(days)
            ]
            exact_count = len(set().union(*daily_users))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_active_users(spark, data_dir):
    assert_active_users_are_close(spark, data_dir)


def test_active_users_at_high_cardinality(spark, tmp_path):
    rows = [
        event("e", f"u{i + 9_000 * day}", time=at(days=day))
        for day in (0, 6, 7)
        for i in range(30_000)
    ]
    assert_active_users_are_close(spark, write_dataset(tmp_path, silver_events=rows))


def test_delay_percentile_rank_error_is_within_half_percent(spark, data_dir):
    delays = defaultdict(list)
    for row in read_timestamped_events(data_dir):
        delay = to_epoch_millis(row["ingestion_timestamp"]) - to_epoch_millis(
            row["event_time"]
        )
        delays[row["ingestion_timestamp"].date(), row["source"]].append(delay)
    result = collect_tuples(approx_ingest_delay_percentiles(spark, data_dir))
    expected = [
        (*key, pct, len(group)) for key, group in delays.items() for pct in (50, 95, 99)
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for date, source, pct, size, delay in result:
        group = sorted(delays[date, source])
        assert delay in group
        assert bisect_left(group, delay) <= size * (pct + 0.5) / 100 + 1
        assert bisect_right(group, delay) >= size * (pct - 0.5) / 100 - 1


def test_purchase_reach_probability_matches_fixed_point_iteration(spark, data_dir):
    user_steps = defaultdict(set)
    transitions = defaultdict(Counter)
    for row in read_timestamped_events(data_dir):
        if row["user_id"] is not None and row["event_type"] in STEPS:
            step = STEPS.index(row["event_type"])
            user_steps[row["source"], row["user_id"]].add((row["event_time"], step))
    for (source, _), steps in user_steps.items():
        steps = sorted(steps)
        for (time, step), next_event in zip(steps, [*steps[1:], None], strict=True):
            same_session = next_event is not None and next_event[0] - time < timedelta(
                minutes=30
            )
            transitions[source, STEPS[step]][
                STEPS[next_event[1]] if same_session else "exit"
            ] += 1
    reach_prob = Counter()
    for _ in range(5_000):
        for (source, step), counts in transitions.items():
            indirect = sum(
                counts[state] * reach_prob[source, state] for state in ("view", "click")
            )
            reach_prob[source, step] = (counts["purchase"] + indirect) / counts.total()
    expected = [
        (*key, counts.total(), counts["purchase"] / counts.total(), reach_prob[key])
        for key, counts in transitions.items()
        if key[1] != "purchase"
    ]
    assert_same_rows(
        collect_tuples(purchase_reach_probability(spark, data_dir)), expected
    )
