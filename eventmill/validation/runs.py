"""Evaluate validation runs against their checks and SLAs, then record and report the results."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.containers import map_of
from eventmill.functions.numeric import is_finite
from eventmill.functions.times import format_iso
from eventmill.monitoring.service_levels import MEASURES, SERVICE_LEVELS, ServiceLevels
from eventmill.sources.tables import Batch, Table
from eventmill.sources.workspace import checkpoint
from eventmill.validation.responses import parse_metric_responses

log = logging.getLogger(__name__)

# The checks that every attempt must pass, and the SLA result columns included in a report.
REQUIRED_CHECKS = ("load_test", "e2e_test", "dq_test", "chaos_test")
SLA_VERDICTS = ("latency_sla", "kafka_lag_sla", "throughput_sla")


@dataclass(frozen=True)
class CycleResult:
    """The ``evaluate_runs`` output for a validation cycle and the number of failed runs."""

    verdicts: DataFrame
    failed_runs: int

    @property
    def passed(self) -> bool:
        """Whether every run succeeded."""
        return self.failed_runs == 0


def evaluate_runs(
    runs: DataFrame,
    checks: DataFrame,
    responses: DataFrame,
    service_levels: ServiceLevels = SERVICE_LEVELS,
) -> DataFrame:
    """Return each run with its metrics, SLA results and ``status``.

    A run succeeds if all required checks passed in its last attempt and the mandatory SLAs are
    met. A metric that could not be fetched defaults to 0.0, which passes, so ``metrics_missing``
    flags runs that may have succeeded only because of a monitoring outage.
    """
    runs_with_metrics = runs.join(
        _collect_run_metrics(responses), "run_id", "left"
    ).select(
        *runs.columns,
        *(
            F.when(F.isnull(m), 0.0).otherwise(F.col(m)["value"]).alias(m)
            for m in MEASURES
        ),
        F.exists(F.array(*MEASURES), lambda metric: metric.isNull()).alias(
            "metrics_missing"
        ),
    )
    succeeded = F.col("slas_passed") & F.col("checks_passed")
    return (
        service_levels.judge(runs_with_metrics)
        .join(_evaluate_last_attempts(checks), "run_id", "left")
        .fillna({"checks_passed": False})
        .withColumn("status", F.when(succeeded, "SUCCESS").otherwise("FAILED"))
    )


def run_validation_cycle(
    runs: DataFrame,
    checks: DataFrame,
    responses: DataFrame,
    history: Table,
    service_levels: ServiceLevels = SERVICE_LEVELS,
    batch: Batch | None = None,
) -> CycleResult:
    """Evaluate the runs and append them to ``history``, creating the table if needed.

    The history table has no key, so pass a ``batch`` to make retries idempotent.
    """
    evaluated_runs = checkpoint(evaluate_runs(runs, checks, responses, service_levels))
    history.append(_to_history_entries(evaluated_runs), batch)
    return _build_cycle_result(evaluated_runs)


def validate_and_report(
    runs: DataFrame,
    checks: DataFrame,
    responses: DataFrame,
    history: Table,
    reports: Table,
) -> CycleResult:
    """Evaluate the runs and append the unreported ones to ``history``, then to ``reports``.

    This is idempotent: a scheduler can retry with the same runs after a failure at any point and
    get the same result without writing duplicates.
    """
    unreported_runs = evaluated_runs = checkpoint(
        evaluate_runs(runs, checks, responses)
    )
    if reports.exists():
        unreported_runs = evaluated_runs.join(reports.read(), "run_id", "left_anti")
    batch = Batch(reports.folder.root, reports.version().number)
    history.append(_to_history_entries(unreported_runs), batch)
    reports.append(build_run_reports(unreported_runs, checks), batch)
    return _build_cycle_result(evaluated_runs)


def build_run_reports(evaluated_runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Build one nested report per ``evaluate_runs`` row.

    Runs that finish in the same second share a ``report_id``; use ``run_id`` to distinguish them.
    """
    outcomes = (
        checks.filter(F.col("outcome").isNotNull())
        .groupBy("run_id", "check_name")
        .agg(F.max_by("outcome", "attempt").alias("outcome"))
        .groupBy("run_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("check_name", "outcome"))).alias(
                "outcomes"
            )
        )
    )
    timestamp = format_iso("finished_at")
    functional_tests = F.coalesce(F.map_from_entries("outcomes"), F.create_map())
    return evaluated_runs.join(outcomes, "run_id", "left").select(
        "run_id",
        F.translate(F.substring_index(timestamp, ".", 1), "-T:", "").alias("report_id"),
        timestamp.alias("timestamp"),
        F.when(F.col("status") == "SUCCESS", "PASSED")
        .otherwise("FAILED")
        .alias("overall_status"),
        map_of({name: F.col(name) for name in MEASURES}).alias("metrics"),
        F.struct(
            functional_tests.alias("functional_tests"),
            map_of({name: F.col(name) for name in SLA_VERDICTS}).alias(
                "sla_validation"
            ),
        ).alias("test_results"),
    )


def compute_flakiness(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute first-attempt failures and the retry recovery rate per deployment and check."""
    passed = F.col("outcome").eqNullSafe("PASSED").alias("passed")
    results = checks.select("run_id", "check_name", "attempt", passed).distinct()
    per_run = results.groupBy("run_id", "check_name").agg(
        F.count("*").alias("executions"),
        F.min_by("passed", "attempt").alias("first"),
        F.max_by("passed", "attempt").alias("last"),
    )
    first_passed = F.col("first")
    last_passed = F.col("last")
    counts = (
        per_run.join(runs, "run_id")
        .groupBy("deployment", "check_name")
        .agg(
            F.count("*").alias("runs"),
            F.sum("executions").alias("executions"),
            F.count_if(~first_passed).alias("first_failures"),
            F.count_if(~first_passed & last_passed).alias("healed"),
            F.count_if(first_passed & ~last_passed).alias("relapsed"),
        )
    )
    return counts.withColumn("heal_rate", F.try_divide("healed", "first_failures"))


def _to_history_entries(evaluated_runs: DataFrame) -> DataFrame:
    recorded_at = F.regexp_replace(format_iso("finished_at"), r"\.000000\z", "").alias(
        "recorded_at"
    )
    return evaluated_runs.select(
        "deployment", recorded_at, "throughput", "latency", "kafka_lag", "status"
    )


def _build_cycle_result(evaluated_runs: DataFrame) -> CycleResult:
    result = CycleResult(
        evaluated_runs, evaluated_runs.filter(F.col("status") == "FAILED").count()
    )
    if not result.passed:
        log.warning("%d validation runs failed", result.failed_runs)
    return result


def _collect_run_metrics(responses: DataFrame) -> DataFrame:
    """Pivot each run's fetched metrics into one struct each, with a null value if non-finite."""
    finite_value = F.when(is_finite("metric_value"), F.col("metric_value"))

    def aggregate_metric(name: str) -> Column:
        is_metric = F.col("metric_name") == name
        return F.when(
            F.bool_or(is_metric),
            F.struct(F.max(F.when(is_metric, finite_value)).alias("value")),
        )

    fetched_metrics = parse_metric_responses(responses).filter(
        F.col("reading").isin("ok", "not_finite")
    )
    return fetched_metrics.groupBy("run_id").agg(
        *(aggregate_metric(name).alias(name) for name in MEASURES)
    )


def _evaluate_last_attempts(checks: DataFrame) -> DataFrame:
    """Flag whether each run passed every required check in its final attempt."""
    all_passed = F.lit(True)
    for name in REQUIRED_CHECKS:
        passed = (F.col("check_name") == name) & (F.col("outcome") == "PASSED")
        all_passed &= F.max(F.when(passed, F.col("attempt"))).eqNullSafe(
            F.max("attempt")
        )
    return checks.groupBy("run_id").agg(all_passed.alias("checks_passed"))
