"""The data quality gate that validates silver before downstream tables are built."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES, source
from eventmill.functions.times import shift
from eventmill.sources.tables import MissingTableError, read_stored
from eventmill.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# End-to-end thresholds: more than MIN_ROWS rows and an event no older than MAX_EVENT_AGE.
MIN_ROWS = 100
MAX_EVENT_AGE = timedelta(minutes=10)

REPORT_SCHEMA = (
    "rule_name string, severity string, violations bigint, total_rows bigint, verdict string, "
    "gate_open boolean"
)

GateStatus = Literal["passed", "warned", "blocked", "skipped"]


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate matching invalid rows. Critical rules block the gate; others only warn."""

    name: str
    severity: Literal["critical", "warning"]
    condition: str

    @property
    def blocks(self) -> bool:
        """Whether any violation of this rule blocks the gate."""
        return self.severity == "critical"

    def violations(self) -> Column:
        """Return an aggregate expression that counts the rows violating this rule."""
        return F.count_if(F.expr(self.condition))


NULL_USER = QualityRule("null_user_id", "critical", "user_id IS NULL")
INVALID_TYPE = QualityRule(
    "invalid_event_type", "warning", f"event_type NOT IN {EVENT_TYPES}"
)
GATE_RULES = (NULL_USER, INVALID_TYPE)


@dataclass(frozen=True)
class GateResult:
    """The gate status and the ``gate_report`` it was derived from."""

    status: GateStatus
    report: DataFrame


class GateBlockedError(RuntimeError):
    """Raised when a critical rule is violated and downstream steps must not run."""

    def __init__(self, violations: Mapping[str, int], report: DataFrame):
        super().__init__(f"the quality gate is blocked: {violations}")
        self.result = GateResult("blocked", report)


def verdict(critical_count: Column, warning_count: Column) -> Column:
    """Return ``block``, ``warn`` or ``pass`` based on the violation count for each severity."""
    return (
        F.when(critical_count > 0, "block")
        .when(warning_count > 0, "warn")
        .otherwise("pass")
    )


def gate_report(
    events: DataFrame, rules: Sequence[QualityRule] = GATE_RULES
) -> DataFrame:
    """Return one row per rule with its violation count and verdict, using a single scan."""

    def build_result(rule: QualityRule) -> Column:
        outcome = F.when(rule.violations() > 0, "block" if rule.blocks else "warn")
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.severity).alias("severity"),
            rule.violations().alias("violations"),
            F.count("*").alias("total_rows"),
            outcome.otherwise("pass").alias("verdict"),
        )

    results = events.agg(F.array(*map(build_result, rules)).alias("findings"))
    gate_open = ~F.array_contains("findings.verdict", "block")
    return results.select(F.inline("findings"), gate_open.alias("gate_open"))


def enforce_gate(
    events: DataFrame, rules: Sequence[QualityRule] = GATE_RULES
) -> GateResult:
    """Validate ``events`` eagerly, raising ``GateBlockedError`` if a critical rule is violated."""
    report = checkpoint(gate_report(events, rules))
    violations = dict(report.select("rule_name", "violations").collect())
    if any(violations[rule.name] for rule in rules if rule.blocks):
        raise GateBlockedError(violations, report)
    if any(violations.values()):
        log.warning("the quality gate is open despite %s", violations)
        return GateResult("warned", report)
    return GateResult("passed", report)


def skip_gate(
    spark: SparkSession, path: str, rules: Sequence[QualityRule] = GATE_RULES
) -> GateResult:
    """Return a ``skipped`` result for a table that does not exist yet."""
    log.warning("there is no table at %s yet, so the quality gate is skipped", path)
    results = [
        (rule.name, rule.severity, None, None, "skipped", None) for rule in rules
    ]
    return GateResult("skipped", spark.createDataFrame(results, REPORT_SCHEMA))


def run_gate(
    spark: SparkSession, path: str, rules: Sequence[QualityRule] = GATE_RULES
) -> GateResult:
    """Run ``enforce_gate`` on a stored table. Skip a missing table; raise other read errors."""
    try:
        events = read_stored(spark, path)
    except MissingTableError:
        return skip_gate(spark, path, rules)
    return enforce_gate(events, rules)


def compute_table_metrics(
    spark: SparkSession, path: str, agg_exprs: Sequence[Column]
) -> list[int | None]:
    """Eagerly aggregate a stored table. All values are ``None`` if it is missing or corrupt."""
    try:
        return list(read_stored(spark, path).agg(*agg_exprs).first())
    except (MissingTableError, ValueError, PySparkException, Py4JJavaError) as error:
        log.error("cannot read %s: %s", path, error)
        return [None] * len(agg_exprs)


def acceptance_check(spark: SparkSession, path: str) -> DataFrame:
    """Return a one-row strict gate result that fails on any violation or an unreadable table."""
    is_invalid = F.expr(NULL_USER.condition) | F.expr(INVALID_TYPE.condition)
    metrics = {
        "total_rows": F.count("*"),
        "null_users": NULL_USER.violations(),
        "invalid_types": INVALID_TYPE.violations(),
        "bad_rows": F.count_if(is_invalid),
    }
    counts = compute_table_metrics(spark, path, list(metrics.values()))
    failure = (
        F.when(F.col("total_rows").isNull(), "unreadable")
        .when(F.col("null_users") > 0, NULL_USER.name)
        .when(F.col("invalid_types") > 0, INVALID_TYPE.name)
    )
    metric_cols = (
        F.lit(count).cast("bigint").alias(name)
        for name, count in zip(metrics, counts, strict=True)
    )
    outcome = F.when(failure.isNull(), "PASSED").otherwise("FAILED")
    return (
        spark.range(1)
        .select(*metric_cols)
        .withColumns({"failure": failure, "outcome": outcome})
    )


def volume_and_freshness(
    events: DataFrame,
    as_of: Column,
    min_rows: int = MIN_ROWS,
    max_age: timedelta = MAX_EVENT_AGE,
) -> DataFrame:
    """Check row count and freshness at ``as_of``, for the whole table and for each source.

    Freshness ignores events after ``as_of``, so that clock skew cannot mask stale data.
    """
    event_time = F.col("event_time")
    source_stats = events.groupBy(source()).agg(
        F.count("*").alias("row_count"),
        F.max(F.when(event_time <= as_of, event_time)).alias("newest_event"),
    )
    table_stats = source_stats.agg(
        F.lit(None).cast("string").alias("source"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.max("newest_event").alias("newest_event"),
    )
    all_stats = table_stats.select(
        F.lit("table").alias("check_scope"), "*"
    ).unionByName(source_stats.withColumn("check_scope", F.lit("source")))
    volume_ok = F.col("row_count") > min_rows
    fresh_ok = F.coalesce(shift("newest_event", max_age) >= as_of, F.lit(False))
    return all_stats.withColumns(
        {"volume_ok": volume_ok, "fresh_ok": fresh_ok, "passed": volume_ok & fresh_ok}
    )
