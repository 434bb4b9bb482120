"""End-to-end CLI tests that invoke commands as a scheduler would."""

import pyarrow.parquet as pq
import pytest

from eventmill.cli import main
from eventmill.maintenance.files import live_files
from eventmill.plans.lakehouse import Lakehouse
from eventmill.sources.tables import Table, read_stored
from tests.plain_codecs import write_avro
from tests.support import (
    START,
    create_arrow_table,
    at,
    event,
    to_epoch_millis,
    payload,
    collect_tuples,
    write_dataset,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_lakehouse_pipeline_end_to_end(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    root = tmp_path / "lake"
    lake = Lakehouse(spark, root)
    input_dir.mkdir()

    def ingest(offset, *payloads):
        rows = [(n, offset, at(hours=offset), body) for n, body in enumerate(payloads)]
        pq.write_table(
            create_arrow_table("topic_messages", rows), input_dir / f"{offset}.parquet"
        )
        options = [
            "--start",
            "earliest",
            "--format",
            "any",
            "--catch-up",
            "--drop-retries",
        ]
        assert run("ingest", "--lake", root, "--folder", input_dir, *options) == 0

    assert run("refresh", "--lake", root) == 0
    ingest(
        0,
        payload("e", "a"),
        payload("e", "a"),
        write_avro("f", "b", 2, to_epoch_millis(START)),
    )
    assert run("refresh", "--lake", root, "--end", "2025-03-09T06:00:00") == 0
    expected = [("a", 1, "view"), ("b", 1, "purchase")]
    assert (
        collect_tuples(lake.serving.read(), "user_id", "total_events", "feature_type")
        == expected
    )

    assert run("maintain", "--lake", root, "--retention", "0") == 0
    unneeded_df = lake.unneeded_files.read()
    assert unneeded_df.count() > 0
    assert unneeded_df.join(live_files(lake.silver), "path").isEmpty()
    ingest(1, payload("e", "a"), payload("g", None, time=at(hours=1)))
    assert collect_tuples(lake.silver.read(), "event_id") == [("e",), ("f",), ("g",)]
    counts = collect_tuples(lake.minute_counts.read(), "event_type", "event_count")
    assert counts == [("purchase", 1), ("view", 1)]
    assert run("refresh", "--lake", root) == 1
    assert run("refresh", "--lake", root, "--set-aside-anonymous") == 0

    assert (
        run(
            "alerts",
            "--samples",
            lake.samples.folder.root,
            "--output",
            tmp_path / "fired",
        )
        == 0
    )
    lag = lake.samples.read().filter("metric = 'kafka_consumergroup_lag'")
    assert set(collect_tuples(lag, "sample_value")) == {(0,)}

    assert run("rebuild", "--lake", root, "--into", tmp_path / "rebuilt") == 0
    rebuilt_df = Lakehouse(spark, tmp_path / "rebuilt").silver.read()
    assert collect_tuples(rebuilt_df, "event_id", "deliveries") == [("e", 3), ("f", 1)]


def test_published_events_can_be_ingested_accepted_and_served(spark, tmp_path):
    events = [
        event("e", "a"),
        event("e", "a"),
        event("f", "a", "purchase"),
        event("g", None),
    ]
    table = f"{write_dataset(tmp_path, silver_events=events)}/silver_events.parquet"
    topic_args = ["--folder", tmp_path / "topic"]
    lake_args = ["--lake", tmp_path / "lake"]
    for _ in range(2):
        assert (
            run(
                "publish",
                "--table",
                table,
                *topic_args,
                "--quarantine",
                tmp_path / "unsent",
            )
            == 0
        )
    offsets = collect_tuples(
        read_stored(spark, str(tmp_path / "topic")), "partition_id", "msg_offset"
    )
    assert len(set(offsets)) == 6
    quality_args = ["--min-rows", 1, "--as-of", START.isoformat()]
    assert (
        run("accept", *lake_args, *topic_args, "--format", "avro", *quality_args) == 0
    )
    assert run("ingest", *lake_args, *topic_args, "--format", "avro", "--catch-up") == 0
    assert run("refresh", *lake_args, "--end", START.isoformat()) == 0
    serving_df = Lakehouse(spark, tmp_path / "lake").serving.read()
    assert collect_tuples(serving_df, "user_id", "total_events", "feature_type") == [
        ("a", 2, "purchase")
    ]


def test_live_gate_fails_on_either_volume_or_freshness(tmp_path):
    table = (
        f"{write_dataset(tmp_path, silver_events=[event('e')])}/silver_events.parquet"
    )

    def run_gate(path, min_rows, age_seconds):
        as_of = at(seconds=age_seconds).isoformat()
        return run(
            "gate", "--table", path, "--live", "--min-rows", min_rows, "--as-of", as_of
        )

    assert run_gate(table, 0, 600) == 0
    assert [
        run_gate(table, 1, 600),
        run_gate(table, 0, 601),
        run_gate(tmp_path / "absent", 0, 0),
    ] == [1, 1, 1]


def test_gate_fails_on_warning_only_in_strict_mode(tmp_path):
    write_dataset(tmp_path, silver_events=[event("e", event_type="signup")])
    table = tmp_path / "silver_events.parquet"
    assert (
        run("gate", "--table", table),
        run("gate", "--table", table, "--strict"),
    ) == (0, 1)


def test_validate_creates_and_appends_history_idempotently(spark, tmp_path):
    output_args = ["--history", tmp_path / "history", "--reports", tmp_path / "reports"]
    check_names = ("load_test", "e2e_test", "dq_test", "chaos_test")
    passed_checks = [(1, 1, name, "PASSED", START) for name in check_names]
    for run_id, exit_code in [(1, 0), (2, 1)]:
        runs = [(run_id, "site", at(microseconds=250 * exit_code))]
        write_dataset(tmp_path, validation_runs=runs, check_results=passed_checks)
        assert [
            run("validate", "--data", tmp_path, *output_args) for _ in range(2)
        ] == [exit_code] * 2
    assert collect_tuples(read_stored(spark, tmp_path / "history")) == [
        ("site", "2025-03-09T05:00:00", 0.0, 0.0, 0.0, "SUCCESS"),
        ("site", "2025-03-09T05:00:00.000250", 0.0, 0.0, 0.0, "FAILED"),
    ]
    reports = Table(spark, tmp_path / "reports", file_format="json").read()
    statuses = collect_tuples(reports, "run_id", "report_id", "overall_status")
    assert statuses == [
        (1, "20250309050000", "PASSED"),
        (2, "20250309050000", "FAILED"),
    ]


def test_publish_alerts_and_query_commands_write_outputs(
    spark, tmp_path, rough_data_dir
):
    events, samples = (
        f"{rough_data_dir}/{n}.parquet" for n in ("silver_events", "metric_samples")
    )
    topic_dir, quarantine_dir, alerts_dir, sla_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    assert (
        run(
            "publish",
            "--table",
            events,
            "--folder",
            topic_dir,
            "--quarantine",
            quarantine_dir,
        )
        == 0
    )
    assert run("alerts", "--samples", samples, "--output", alerts_dir) == 0
    assert (
        run("query", "sla_verdicts", "--data", rough_data_dir, "--output", sla_dir) == 0
    )
    assert all(
        read_stored(spark, path).count() > 0
        for path in (topic_dir, quarantine_dir, alerts_dir, sla_dir)
    )
