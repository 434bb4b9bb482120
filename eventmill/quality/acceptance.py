"""Volume, freshness and quality acceptance checks for a live table, with ingest restarts."""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventmill.functions.times import shift, time_literal
from eventmill.quality.gate import (
    GATE_RULES,
    MAX_EVENT_AGE,
    MIN_ROWS,
    compute_table_metrics,
)

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3


class Finding(NamedTuple):
    """A rule's observed row count (``None`` if the table is unreadable) and whether it passed."""

    rule_name: str
    observed: int | None
    passed: bool


def inspect_table(
    spark: SparkSession,
    path: str,
    as_of: datetime | None,
    min_rows: int = MIN_ROWS,
    max_age: timedelta = MAX_EVENT_AGE,
) -> list[Finding]:
    """Evaluate all rules in a single scan. A missing or unreadable table fails every rule.

    To pass, the table needs more than ``min_rows`` rows, an event in the ``max_age`` window ending
    at ``as_of``, and no quality gate violations.
    """
    now = time_literal(as_of)
    fresh_count = F.count_if(F.col("event_time").between(shift(now, -max_age), now))
    rules = {
        "min_volume": (F.count("*"), lambda count: count > min_rows),
        "freshness": (fresh_count, lambda count: count > 0),
        **{
            rule.name: (rule.violations(), lambda count: count == 0)
            for rule in GATE_RULES
        },
    }
    counts = compute_table_metrics(
        spark, path, [agg_expr for agg_expr, _ in rules.values()]
    )
    return [
        Finding(name, count, count is not None and predicate(count))
        for (name, (_, predicate)), count in zip(rules.items(), counts, strict=True)
    ]


def run_acceptance_with_restarts(
    run_checks: Callable[[], list[Finding]],
    restart: Callable[[], None],
    max_attempts: int = MAX_ATTEMPTS,
) -> list[list[Finding]]:
    """Retry failing checks, calling ``restart`` before each retry. Return results per attempt."""
    history = [run_checks()]
    while not all_passed(history[-1]) and len(history) < max_attempts:
        log.warning(
            "attempt %d failed, so ingest is restarted: %s", len(history), history[-1]
        )
        restart()
        history.append(run_checks())
    return history


def all_passed(results: list[Finding]) -> bool:
    """Return whether every rule passed."""
    return all(result.passed for result in results)
