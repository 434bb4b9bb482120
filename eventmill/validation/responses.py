"""Parse metric values from stored monitoring server responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.functions.containers import evaluate_once
from eventmill.functions.json_objects import is_json_object

# JSON paths to the result series and the first series' value, and the accepted numeric formats.
RESULTS_PATH = "$.data.result"
METRIC_VALUE_PATH = "$.data.result[0].value[1]"
DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
NON_FINITE_VALUES = ("nan", "inf", "+inf", "-inf")
MIN_HTTP_ERROR_STATUS = 400


def parse_metric_responses(responses: DataFrame) -> DataFrame:
    """Return a parse status (``reading``) and ``metric_value`` per run and metric.

    The value is the parsed number for ``ok`` and null for ``not_finite``. It falls back to 0.0 for
    ``request_failed``, ``bad_body``, ``no_series`` and ``no_number``. A malformed response body
    never fails the job.
    """
    body = F.col("body")
    raw_value = F.col("number_text")
    parse_status = F.col("reading")
    no_results = F.coalesce(F.get_json_object(body, RESULTS_PATH), F.lit("[]")) == "[]"
    status_expr = (
        F.when(
            ~(F.col("http_status") < MIN_HTTP_ERROR_STATUS).eqNullSafe(True),
            "request_failed",
        )
        .when(~is_json_object(body), "bad_body")
        .when(raw_value.rlike(DECIMAL_PATTERN), "ok")
        .when(F.lower(raw_value).isin(*NON_FINITE_VALUES), "not_finite")
        .when(no_results, "no_series")
        .otherwise("no_number")
    )
    value = F.when(parse_status == "ok", raw_value.try_cast("double")).when(
        parse_status != "not_finite", 0.0
    )
    return (
        responses.withColumn("number_text", F.get_json_object(body, METRIC_VALUE_PATH))
        .withColumn("reading", evaluate_once(status_expr))
        .select("run_id", "metric_name", parse_status, value.alias("metric_value"))
        .distinct()
    )
