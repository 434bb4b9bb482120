"""Command-line interface with one subcommand per scheduled job. Exits with 1 if a check fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from eventmill.functions.times import HOUR, SECOND
from eventmill.ingest.bronze import rebuild_silver
from eventmill.ingest.decode import DECODERS
from eventmill.ingest.publish import publish_events, publish_to_folder
from eventmill.maintenance.files import RETENTION
from eventmill.maintenance.rewrite import TARGET_FILE_BYTES
from eventmill.monitoring.alerts import incidents
from eventmill.plans.lakehouse import Lakehouse
from eventmill.plans.refresh import hourly_refresh
from eventmill.quality.acceptance import (
    Finding,
    run_acceptance_with_restarts,
    all_passed,
    inspect_table,
)
from eventmill.quality.gate import (
    MAX_EVENT_AGE,
    MIN_ROWS,
    GateBlockedError,
    acceptance_check,
    run_gate,
)
from eventmill.session import build_session
from eventmill.sources import topics
from eventmill.sources.datasets import load_run_tables
from eventmill.sources.tables import Table, read_stored
from eventmill.streaming.job import TRIGGER_INTERVAL
from eventmill.validation.runs import validate_and_report

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "features",
    "gold",
    "ingest",
    "maintenance",
    "models",
    "monitoring",
    "plans",
    "quality",
    "streaming",
    "validation",
)


def ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stream a topic into bronze, silver and the gold minute counts."""
    lakehouse = Lakehouse(spark, args.lake)
    job = lakehouse.ingest_job(
        interval=None if args.catch_up else args.interval,
        wire_format=args.format,
        count_retries=not args.drop_retries,
        wall_clock=args.wall_clock,
        bronze=lakehouse.bronze,
        samples=lakehouse.samples,
    )
    if args.kafka:
        topic = topics.KafkaTopic(args.kafka, args.topic, args.start, args.max_messages)
        job.run(topic.stream(spark))
    else:
        job.run_on_folder(
            topics.FolderTopic(args.folder, args.start, args.max_messages)
        )
    return True


def accept(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check silver's volume, freshness and quality; on failure, ingest the backlog and retry."""
    silver_path = Lakehouse(spark, args.lake).silver.folder.root
    attempts = run_acceptance_with_restarts(
        lambda: _inspect(spark, silver_path, args), lambda: ingest(spark, args)
    )
    return all_passed(attempts[-1])


def gate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check an event table against the quality rules."""
    if args.live:
        return all_passed(_inspect(spark, args.table, args))
    if args.strict:
        result = acceptance_check(spark, args.table).first()
        log.info("strict gate: %s", result.asDict())
        return result.outcome == "PASSED"
    log.info("gate: %s", run_gate(spark, args.table).status)
    return True


def refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Hourly: validate silver, rebuild the user metrics and materialise the features."""
    lakehouse = Lakehouse(spark, args.lake)
    quarantine = lakehouse.anonymous_events if args.set_aside_anonymous else None
    result = hourly_refresh(
        spark,
        lakehouse.silver.folder.root,
        lakehouse.serving,
        args.end,
        args.lookback,
        quarantine,
    )
    log.info("refresh: %s", result.status)
    return True


def maintain(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Daily: cluster silver, compact the other tables and list obsolete files."""
    lakehouse = Lakehouse(spark, args.lake)
    lakehouse.maintain(args.cluster_by, args.retention, args.file_bytes, args.now)
    return True


def rebuild(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild silver from bronze in a new lakehouse, with the event contract enforced."""
    target = Lakehouse(spark, args.into)
    bronze = Lakehouse(spark, args.lake).bronze
    date_range = (args.first_date, args.last_date)
    rebuild_silver(
        bronze, target.silver, target.invalid_messages, *date_range, wire_format="any"
    )
    return True


def publish(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish an event table as Avro messages."""
    events_df = read_stored(spark, args.table)
    quarantine = Table(spark, args.quarantine)
    if args.kafka:
        publish_events(
            events_df, topics.KafkaTopic(args.kafka, args.topic).send, quarantine
        )
    else:
        publish_to_folder(events_df, topics.FolderTopic(args.folder), quarantine)
    return True


def alerts(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Evaluate the alert rules over metric samples and store the incidents."""
    Table(spark, args.output).replace(incidents(read_stored(spark, args.samples)))
    return True


def validate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Evaluate validation runs, append them to the run history and write their reports."""
    history = Table(spark, args.history)
    reports = Table(spark, args.reports, file_format="json")
    return validate_and_report(
        *load_run_tables(spark, args.data), history, reports
    ).passed


def query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a named query over a dataset, then write the result or show its first rows."""
    result_df = named_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
    return True


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each query package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"eventmill.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="eventmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(job: Callable, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in path_options:
            subparser.add_argument(f"--{name}", required=True, metavar="PATH")
        return subparser

    command = _with_source_options(add_command(ingest, "lake"), start="latest")
    command.add_argument(
        "--interval", type=_seconds, default=TRIGGER_INTERVAL, metavar="SECONDS"
    )
    command.add_argument(
        "--catch-up", action="store_true", help="end when no input is left"
    )

    command = _with_expectations(add_command(gate, "table"))
    command.add_argument("--strict", action="store_true", help="fail on any finding")
    command.add_argument(
        "--live", action="store_true", help="also on low volume or stale events"
    )

    command = _with_expectations(
        _with_source_options(add_command(accept, "lake"), start="earliest")
    )
    command.set_defaults(catch_up=True)

    command = add_command(refresh, "lake")
    command.add_argument(
        "--end", type=_utc_time, default=datetime.now(UTC), metavar="ISO_TIME"
    )
    command.add_argument(
        "--lookback", type=_hours, default=timedelta(0), metavar="HOURS"
    )
    command.add_argument(
        "--set-aside-anonymous",
        action="store_true",
        help="quarantine rows without a user first",
    )

    command = add_command(maintain, "lake")
    command.add_argument(
        "--cluster-by", nargs="+", default=["user_id"], metavar="COLUMN"
    )
    command.add_argument("--retention", type=_hours, default=RETENTION, metavar="HOURS")
    command.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    command.add_argument("--now", type=_utc_time, metavar="ISO_TIME")

    command = add_command(rebuild, "lake", "into")
    command.add_argument("--first-date", type=date.fromisoformat)
    command.add_argument("--last-date", type=date.fromisoformat)

    _with_topic(add_command(publish, "table", "quarantine"))
    add_command(alerts, "samples", "output")
    add_command(validate, "data", "history", "reports")

    command = add_command(query, "data")
    command.add_argument("name", choices=sorted(named_queries()))
    command.add_argument(
        "--output", metavar="PATH", help="a new folder for Parquet files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventmill").setLevel(logging.INFO)
    try:
        return (
            0 if args.job(build_session(f"eventmill-{args.job.__name__}"), args) else 1
        )
    except GateBlockedError as exc:
        log.error("%s", exc)
        return 1


def _inspect(spark: SparkSession, path: str, args: argparse.Namespace) -> list[Finding]:
    as_of = args.as_of or datetime.now(UTC)
    rule_results = inspect_table(spark, path, as_of, args.min_rows, args.max_age)
    log.info("acceptance: %s", rule_results)
    return rule_results


def _with_expectations(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--min-rows", type=int, default=MIN_ROWS)
    parser.add_argument(
        "--max-age", type=_seconds, default=MAX_EVENT_AGE, metavar="SECONDS"
    )
    parser.add_argument("--as-of", type=_utc_time, metavar="ISO_TIME")
    return parser


def _with_source_options(
    parser: argparse.ArgumentParser, start: str
) -> argparse.ArgumentParser:
    parser.add_argument("--start", choices=("earliest", "latest"), default=start)
    parser.add_argument("--format", choices=DECODERS, default="json")
    parser.add_argument(
        "--max-messages", type=int, default=topics.MAX_MESSAGES_PER_BATCH
    )
    parser.add_argument(
        "--drop-retries", action="store_true", help="count an event once in gold"
    )
    parser.add_argument(
        "--wall-clock", action="store_true", help="stamp events when stored"
    )
    return _with_topic(parser)


def _with_topic(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--folder", metavar="PATH", help="a folder of Parquet message files"
    )
    parser.add_argument("--topic", default=topics.DEFAULT_TOPIC)
    return parser


def _seconds(text: str) -> timedelta:
    return float(text) * SECOND


def _hours(text: str) -> timedelta:
    return float(text) * HOUR


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
