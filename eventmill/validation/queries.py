"""Validation jobs that run over a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.containers import map_to_string
from eventmill.sources.datasets import load, load_run_tables, load_spread
from eventmill.sources.tables import Table
from eventmill.sources.workspace import Workspace
from eventmill.validation import history
from eventmill.validation.responses import parse_metric_responses
from eventmill.validation.runs import (
    SLA_VERDICTS,
    compute_flakiness,
    evaluate_runs,
    build_run_reports,
    run_validation_cycle,
)


def extract_metric_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored monitoring response's metric value, or a fallback and failure reason."""
    return parse_metric_responses(load_spread(spark, data_dir, "metric_responses"))


def validation_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every validation run and append the results to a copy of the run history."""
    runs, checks, responses = load_run_tables(spark, data_dir)
    history_table = Workspace(spark, "validation").store(
        "history", load(spark, data_dir, "run_history")
    )
    return run_validation_cycle(runs, checks, responses, history_table).verdicts.drop(
        *SLA_VERDICTS
    )


def validation_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested report per run as JSON Lines and return a flattened summary."""
    runs, checks, responses = load_run_tables(spark, data_dir)
    reports = Table(
        spark, Workspace(spark, "validation").path("reports"), file_format="json"
    )
    reports.replace(build_run_reports(evaluate_runs(runs, checks, responses), checks))
    return reports.read().select(
        "run_id",
        "report_id",
        F.col("timestamp").alias("report_time"),
        "overall_status",
        map_to_string(F.col("test_results.functional_tests")).alias("functional_tests"),
        *(
            F.col("test_results.sla_validation")[name].alias(name)
            for name in SLA_VERDICTS
        ),
    )


def check_flakiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each deployment's checks fail initially and how often they pass on retry."""
    runs = load(spark, data_dir, "validation_runs")
    return compute_flakiness(runs, load(spark, data_dir, "check_results"))


def sla_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every recorded run against the latency, lag and throughput SLAs."""
    sla_results = history.evaluate_history_slas(load(spark, data_dir, "run_history"))
    result_columns = [*SLA_VERDICTS, "slas_passed", "metrics_missing"]
    return sla_results.select("deployment", "recorded_at", *result_columns)


def run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's throughput and latency in time order, labelled for trend charts."""
    return history.build_run_trend(load(spark, data_dir, "run_history"))


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's outages with their peak latency, peak lag and recovery time."""
    return history.detect_outages(load(spark, data_dir, "run_history"))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the median of the deployment's previous ten runs."""
    return history.detect_regressions(load(spark, data_dir, "run_history"))


def latency_capacity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model latency against lag per deployment and estimate the lag at the latency limit."""
    return history.fit_capacity_model(load(spark, data_dir, "run_history"))


def deployment_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's usage of its 5% error budget over a rolling seven-day window."""
    return history.compute_error_budget(load(spark, data_dir, "run_history"))
