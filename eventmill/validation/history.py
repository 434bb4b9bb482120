"""Per-deployment analysis of run history: trends, outages, regressions and capacity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.numeric import is_finite, nan_to_null
from eventmill.functions.times import parse_iso, seconds_between, utc_date
from eventmill.monitoring.service_levels import MEASURES, SERVICE_LEVELS, ServiceLevels
from eventmill.operators.ordered import (
    overlapping_blocks,
    with_running_aggregates,
    total,
)
from eventmill.operators.ranks import assign_row_numbers

BASELINE_RUNS = 10
RUNS_PER_BLOCK = 1_000
SLOPE_EPSILON = 1e-9


def evaluate_history_slas(
    history: DataFrame, levels: ServiceLevels = SERVICE_LEVELS
) -> DataFrame:
    """Add SLA results and a ``metrics_missing`` flag for runs whose metrics all defaulted to 0."""
    all_zero = F.forall(F.array(*MEASURES), lambda value: value.eqNullSafe(0.0))
    return levels.judge(history).withColumn("metrics_missing", all_zero)


def build_run_trend(history: DataFrame) -> DataFrame:
    """Number each deployment's runs in time order and add an ``HH:MM:SS`` label for charts."""
    runs = assign_row_numbers(
        history, ["deployment"], ["recorded_at", "throughput", "latency"], "run_number"
    )
    separator_pos = F.instr("recorded_at", "T")
    label = F.when(
        separator_pos > 0, F.substring("recorded_at", separator_pos + 1, 8)
    ).alias("time_label")
    return runs.select(
        "deployment", "run_number", "recorded_at", label, "throughput", "latency"
    )


def detect_outages(history: DataFrame) -> DataFrame:
    """Return one row per streak of failures, with its peak latency, peak lag and recovery time.

    This is a gaps-and-islands query: consecutive failures and the success that ends them have the
    same number of prior successes, so that running count serves as the grouping key.
    """
    observations = (
        history.withColumn("time", parse_iso(F.col("recorded_at")))
        .filter(F.col("time").isNotNull())
        .groupBy("deployment", "time")
        .agg(
            F.bool_and(F.col("status").eqNullSafe("SUCCESS")).alias("good"),
            F.max(nan_to_null("latency")).alias("latency"),
            F.max(nan_to_null("kafka_lag")).alias("kafka_lag"),
        )
    )
    is_success = F.col("good")
    running_aggs = {"successes": total(is_success.cast("int"))}
    with_counts = with_running_aggregates(
        observations, ["deployment"], ["time"], running_aggs
    )
    started_at, recovered_at = (
        F.min(F.when(cond, F.col("time"))) for cond in (~is_success, is_success)
    )
    streak_id = (F.col("successes") - is_success.cast("int")).alias("streak")
    streaks = with_counts.groupBy("deployment", streak_id).agg(
        started_at.alias("started_at"),
        F.count_if(~is_success).alias("failed_observations"),
        recovered_at.alias("recovered_at"),
        seconds_between(started_at, recovered_at).alias("recovery_seconds"),
        F.max(F.when(~is_success, F.col("latency"))).alias("peak_latency"),
        F.max(F.when(~is_success, F.col("kafka_lag"))).alias("peak_lag"),
    )
    return streaks.filter(F.col("failed_observations") > 0).drop("streak")


def detect_regressions(
    history: DataFrame,
    baseline_runs: int = BASELINE_RUNS,
    factor: float = 2,
    runs_per_block: int = RUNS_PER_BLOCK,
) -> DataFrame:
    """Flag runs with throughput or latency over ``factor`` times worse than the trailing median."""
    runs = (
        history.filter(_is_positive("throughput") & _is_positive("latency"))
        .groupBy("deployment", "recorded_at")
        .agg(F.min("throughput").alias("throughput"), F.max("latency").alias("latency"))
    )
    run_number = F.col("number")
    numbered_runs = with_running_aggregates(
        runs, ["deployment"], ["recorded_at"], {"number": total(F.lit(1))}
    )
    block_window = Window.partitionBy("deployment", "block").orderBy(run_number)
    baseline_window = block_window.rowsBetween(-baseline_runs, -1)

    def trailing_median(name: str) -> Column:
        values = F.sort_array(F.collect_list(name).over(baseline_window))
        return (
            F.get(values, (baseline_runs - 1) // 2) + F.get(values, baseline_runs // 2)
        ) / 2

    throughput_regressed = F.col("throughput") < F.col("base_throughput") / factor
    latency_regressed = F.col("latency") > F.col("base_latency") * factor
    return (
        overlapping_blocks(numbered_runs, run_number, runs_per_block, baseline_runs)
        .withColumns(
            {
                f"base_{name}": trailing_median(name)
                for name in ("throughput", "latency")
            }
        )
        .filter((run_number >= F.col("block")) & (run_number > baseline_runs))
        .withColumn("regressed", throughput_regressed | latency_regressed)
        .drop("number", "block")
    )


def fit_capacity_model(
    history: DataFrame, levels: ServiceLevels = SERVICE_LEVELS
) -> DataFrame:
    """Fit a linear regression of latency on lag per deployment; find the lag at the SLA limit."""
    latency = F.col("latency")
    lag = F.col("kafka_lag")
    lag_varies = F.min(lag) < F.max(lag)
    coefficients = (
        history.filter(is_finite(lag) & _is_positive("latency"))
        .groupBy("deployment")
        .agg(
            F.count("*").alias("runs"),
            F.when(lag_varies, F.regr_intercept(latency, lag)).alias("intercept"),
            F.when(lag_varies, F.regr_slope(latency, lag)).alias("slope"),
        )
    )
    headroom = levels.max_latency_seconds - F.col("intercept")
    slope = F.col("slope")
    return coefficients.withColumn(
        "lag_at_limit", F.when(slope > SLOPE_EPSILON, headroom / slope)
    )


def compute_error_budget(
    history: DataFrame, allowed_percent: float = 5, days: int = 7
) -> DataFrame:
    """Compute error budget usage per deployment and date over a rolling window of ``days`` days.

    A ``budget_used`` above 1 means that more than ``allowed_percent`` of the window's runs failed.
    """
    daily_counts = (
        history.withColumn("run_date", utc_date(parse_iso(F.col("recorded_at"))))
        .groupBy("deployment", "run_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status") != "SUCCESS").alias("failures"),
        )
        .dropna(subset="run_date")
    )
    date_window = Window.partitionBy("deployment").orderBy(F.unix_date("run_date"))
    rolling_window = date_window.rangeBetween(1 - days, 0)
    runs = F.sum("runs").over(rolling_window)
    failures = F.sum("failures").over(rolling_window)
    return daily_counts.withColumn(
        "budget_used", failures * 100 / (runs * allowed_percent)
    )


def _is_positive(name: str) -> Column:
    return is_finite(name) & (F.col(name) > 0)
