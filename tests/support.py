"""Helpers for building small tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

START = datetime(2025, 3, 9, 5, 0, tzinfo=UTC)

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", tz="UTC")
LABELS = pa.map_(pa.string(), pa.string())
MESSAGE_SCHEMA = {
    "partition_id": LONG,
    "msg_offset": LONG,
    "broker_time": TIME,
    "payload": pa.binary(),
}
SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "avro_messages": MESSAGE_SCHEMA,
    "silver_events": {
        "event_id": TEXT,
        "user_id": TEXT,
        "event_type": TEXT,
        "timestamp_ms": LONG,
        "metadata": LABELS,
        "ingestion_timestamp": TIME,
        "event_time": TIME,
    },
    "online_features": {
        "user_id": TEXT,
        "event_type": TEXT,
        "timestamp_ms": LONG,
        "event_time": TIME,
        "ingestion_timestamp": TIME,
    },
    "feature_requests": {
        "request_id": LONG,
        "user_id": TEXT,
        "request_time": TIME,
        "converted": INT,
    },
    "metric_samples": {
        "metric": TEXT,
        "series_id": TEXT,
        "series_labels": LABELS,
        "sample_time": TIME,
        "sample_value": DOUBLE,
    },
    "validation_runs": {"run_id": LONG, "deployment": TEXT, "finished_at": TIME},
    "check_results": {
        "run_id": LONG,
        "attempt": INT,
        "check_name": TEXT,
        "outcome": TEXT,
        "checked_at": TIME,
    },
    "metric_responses": {
        "run_id": LONG,
        "metric_name": TEXT,
        "fetched_at": TIME,
        "http_status": INT,
        "body": TEXT,
    },
    "run_history": {
        "deployment": TEXT,
        "recorded_at": TEXT,
        "throughput": DOUBLE,
        "latency": DOUBLE,
        "kafka_lag": DOUBLE,
        "status": TEXT,
    },
    "file_actions": {
        "table_root": TEXT,
        "commit_version": LONG,
        "committed_at": TIME,
        "action_kind": TEXT,
        "file_path": TEXT,
        "size_bytes": LONG,
        "record_count": LONG,
        "min_user_id": TEXT,
        "max_user_id": TEXT,
    },
    "storage_listing": {
        "table_root": TEXT,
        "file_path": TEXT,
        "size_bytes": LONG,
        "modified_at": TIME,
    },
}


def at(**offset):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def to_epoch_millis(timestamp):
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def create_arrow_table(table_name, rows):
    """Build an Arrow table from tuples in the column order of the input table ``table_name``."""
    schema = SCHEMAS[table_name]
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(schema))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_dataset(folder, **tables):
    """Write the given rows as a Parquet dataset; unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def event(
    event_id, user_id="u", event_type="view", time=START, ingested=None, metadata=None
):
    """Build a ``silver_events`` row."""
    timestamp_ms = None if time is None else to_epoch_millis(time)
    return (
        event_id,
        user_id,
        event_type,
        timestamp_ms,
        metadata,
        ingested or time or START,
        time,
    )


def payload(event_id, user_id="u", event_type="view", time=START):
    """Build a JSON-encoded message payload."""
    fields = {"event_id": event_id, "user_id": user_id, "event_type": event_type}
    return json.dumps({**fields, "timestamp": to_epoch_millis(time)}).encode()


def count_evaluations(spark, column, return_type):
    """Return ``column`` wrapped in an identity UDF, and an accumulator that counts its evaluations."""
    call_count = spark.sparkContext.accumulator(0)

    def count_and_return(value):
        call_count.add(1)
        return value

    return F.udf(count_and_return, return_type)(column), call_count


def stored(data_dir, table_name):
    """Read an input table from Parquet as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def collect_records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_tuples(df, *columns):
    """Collect the given DataFrame columns (all by default) as a sorted list of tuples."""
    return sort_rows(
        tuple(row.values()) for row in collect_records(df.select(*columns or "*"))
    )


def sort_rows(rows):
    def to_sort_key(value):
        return f"{value:.9g}" if isinstance(value, float) else str(value)

    return sorted(
        rows, key=lambda row: [(value is not None, to_sort_key(value)) for value in row]
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples match within floating-point tolerance, ignoring row order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == tuple(_with_tolerance(value) for value in expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def get_query_sql_params(*module_pairs):
    """Return a ``(query, sql)`` pytest parameter for each query with a matching uppercase SQL constant."""
    return [
        pytest.param(
            getattr(query_module, name.lower()),
            getattr(sql_module, name),
            id=name.lower(),
        )
        for query_module, sql_module in module_pairs
        for name in dir(sql_module)
        if name.isupper() and callable(getattr(query_module, name.lower(), None))
    ]


def _with_tolerance(value):
    if isinstance(value, float) and not math.isinf(value):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value
