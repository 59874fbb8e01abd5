"""CLI command handlers. The first line of each handler's docstring is its help text."""

import signal
from argparse import Namespace
from collections.abc import Sequence
from threading import Event

from pyspark.sql import DataFrame

from chainloom import jobs
from chainloom.cli.settings import Settings
from chainloom.plans import backfill as repairs
from chainloom.plans import raw_table
from chainloom.plans.models import (
    DECLARED_CHECKS,
    PROJECT,
    STAGED,
    build_models_and_checks,
    declared_column_checks,
    read_models,
    stage_transactions,
)
from chainloom.plans.staging import with_stored_staging
from chainloom.sources.node import http_node
from chainloom.streaming.job import StreamJob, run_until
from chainloom.streaming.load import RawLoad

STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=70)


def _run_streams(streams: Sequence[StreamJob], args: Namespace) -> None:
    """Run the streams concurrently until a stop signal, or drain them in order with `--once`."""
    if args.once:
        for stream in streams:
            stream.drain()
        return
    stop_event = Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in STOP_SIGNALS
    }
    try:
        run_until(stop_event, streams, args.interval)
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def produce(settings: Settings, args: Namespace) -> None:
    """Follow new chain heads and publish one message per transaction."""
    _run_streams([settings.producer], args)


def load(settings: Settings, args: Namespace) -> None:
    """Parse and validate topic messages and append them to the raw table."""
    source, sink = settings.topics, settings.raw_sink
    job = RawLoad(settings.warehouse, source, sink, args.start, args.fail_on_data_loss)
    _run_streams([job], args)


def flow(settings: Settings, args: Namespace) -> None:
    """Run all stages: publish messages, load them and expose them through the `staged` view."""
    stage_transactions(settings.spark, settings.raw.as_input(), settings.warehouse)
    topics = settings.kafka or settings.topic_sink.as_source()
    job = RawLoad(settings.warehouse, topics, settings.raw, start="earliest")
    _run_streams([settings.producer, job], args)


def live(settings: Settings, args: Namespace) -> None:
    """Keep live tables up to date from the topics or the node feeds."""
    job_args = (settings.warehouse, settings.topics, settings.data)
    _run_streams([jobs.LIVE_TABLES[name](*job_args) for name in args.tables], args)


def models(settings: Settings, args: Namespace) -> int:
    """Build the SQL models and run their checks. Exits with 1 if a check fails."""
    project = [*PROJECT, *read_models(args.folder)] if args.folder else PROJECT
    results_df = build_models_and_checks(
        settings.spark, settings.data, settings.warehouse, project
    )
    failed = False
    for result in sorted(results_df.collect()):
        check = f"{result.relation_name}.{result.check_name}"
        failure_status = "tolerated" if check in args.tolerate else "FAILED"
        status = "passed" if result.passed else failure_status
        print(
            f"{status:<10}{check}: {result.failures} failures in {result.row_count} rows"
        )
        failed |= status == "FAILED"
    return int(failed)


def checks(settings: Settings, args: Namespace) -> int:
    """Check source and model columns for duplicates or nulls. Exits with 1 if a check fails."""
    custom_checks: dict[str, dict[str, list[str]]] = {}
    for target, check in args.check:
        relation, _, column = target.partition(".")
        custom_checks.setdefault(relation, {}).setdefault(column, []).append(check)
    project = [STAGED, *read_models(args.folder)] if args.folder else [STAGED]
    job_args = settings.spark, settings.data, settings.warehouse
    results = declared_column_checks(
        *job_args, custom_checks or DECLARED_CHECKS, project
    ).collect()
    for relation, column, check, failures, row_count, passed in sorted(results):
        status = "passed" if passed else "FAILED"
        print(
            f"{status:<10}{relation}.{column} {check}: {failures} failures in {row_count} rows"
        )
    return int(not all(result.passed for result in results))


def marts(settings: Settings, args: Namespace) -> None:
    """Rebuild all dashboard tables, staging the raw table at most once."""
    data = with_stored_staging(settings.warehouse, settings.data)
    for rebuild in jobs.MARTS.values():
        rebuild(settings.spark, data, settings.warehouse)


def run(settings: Settings, args: Namespace) -> None:
    """Run one report, or rebuild one table or view."""
    if args.job in jobs.BUILDS:
        _write_or_show(
            jobs.BUILDS[args.job](settings.spark, settings.data, settings.warehouse),
            args,
        )
    else:
        _write_or_show(jobs.REPORTS[args.job](settings.spark, settings.data), args)


def import_history(settings: Settings, args: Namespace) -> None:
    """Populate a new raw table from the raw_transactions input."""
    if not settings.raw.is_new():
        raise SystemExit(f"{settings.raw.name} has rows already")
    raw_table.import_history(settings.raw, settings.data)


def replay(settings: Settings, args: Namespace) -> None:
    """Append all retained topic messages to the raw table."""
    _write_or_show(
        raw_table.replay(settings.warehouse, settings.raw, settings.topics, args.name),
        args,
    )


def fetch(settings: Settings, args: Namespace) -> None:
    """Fetch blocks missing from the raw table and store the node responses."""
    urls = dict(args.node)
    node = http_node(urls)
    gaps = repairs.fetchable_gaps(settings.raw.transactions(), node, urls)
    responses = repairs.responses_table(settings.warehouse)
    _write_or_show(
        repairs.fetch_gaps(gaps, node, responses, args.tasks, args.connections), args
    )


def backfill(settings: Settings, args: Namespace) -> None:
    """Append missing blocks to the raw table from the block_responses input."""
    _write_or_show(repairs.backfill(settings.raw, settings.data), args)


def compact(settings: Settings, args: Namespace) -> None:
    """Compact the raw table's files per chain and day, dropping exact duplicate rows."""
    _write_or_show(
        raw_table.compact(settings.raw, [day.isoformat() for day in args.day] or None),
        args,
    )


def superseded(settings: Settings, args: Namespace) -> None:
    """List folders replaced by rebuilds. They can be deleted once their readers have finished."""
    for folder in settings.warehouse.superseded_folders():
        print(folder)
