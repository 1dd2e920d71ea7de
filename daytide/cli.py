"""Command-line interface: ``python -m daytide COMMAND --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, ManualClock, utc, utc_now
from daytide.operators import (
    anomalies,
    backlog,
    batches,
    capacity,
    coverage,
    drift,
    folders,
    history,
    lateness,
    loads,
    reach,
    redelivery,
    replay,
    sketches,
    volume,
)
from daytide.plans import feeds
from daytide.plans.templates import DATE_TOKENS
from daytide.plans.windows import DEFAULT_DAYS, DEFAULT_TIME_ZONE
from daytide.sinks.dated import DatedFolderSink
from daytide.sinks.tables import BatchTables, DayTable
from daytide.sinks.writers import CORRUPT, LEDGER, FolderSink, TableSink
from daytide.sources.files import FileSource, dated_files
from daytide.streaming import bursts, flow_join, sessions
from daytide.streaming.fleet import FeedIngest
from daytide.streaming.ingest import IngestJob
from daytide.streaming.ledger import LedgerIngest, committed_ingest
from daytide.streaming.metrics import BatchMetrics

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        feeds.validate_feeds,
        feeds.window_calendar,
        volume.file_manifest,
        backlog.pending_files,
        backlog.missed_files,
        backlog.retention_candidates,
        batches.ingest_metrics,
        batches.unfinished_batches,
        batches.repeated_ingests,
        batches.rewritten_after_ingest,
        batches.orphan_sink_files,
        coverage.feed_coverage,
        coverage.feed_freshness,
        coverage.outage_skipped_days,
        coverage.window_size_advice,
        drift.path_date_drift,
        drift.schema_drift,
        redelivery.duplicate_files,
        redelivery.redelivery_groups,
        reach.host_reach,
        history.asset_history,
        sketches.approx_daily_accounts,
        sketches.approx_landing_delay,
        sketches.approx_top_destinations,
        capacity.backlog_rows_model,
        capacity.landing_forecast,
        lateness.late_file_model,
        anomalies.unusual_files,
        bursts.stream_failure_bursts,
        sessions.stream_sessions,
        flow_join.stream_signin_flow_join,
    )
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daytide").setLevel(logging.INFO)
    try:
        args.command(args)
    except ValueError as error:
        parser.error(str(error))


def _get_spark_session() -> SparkSession:
    """Get or create the Spark session. The master and remaining settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("daytide")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _build_clock(args: argparse.Namespace) -> Clock:
    return ManualClock(args.at) if args.at else utc_now


def _source(args: argparse.Namespace) -> FileSource:
    return dated_files(
        args.template,
        args.format,
        args.schema,
        args.days,
        args.time_zone,
        options=dict(args.option),
        file_columns=not args.no_file_columns,
    )


def _build_source_with_inventory(args: argparse.Namespace) -> FileSource:
    return replace(
        _source(args),
        inventory=args.inventory
        and (lambda: _get_spark_session().read.parquet(args.inventory)),
    )


def _emit(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=80)


def _create_stop_event() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _ingest(args: argparse.Namespace) -> None:
    source = _build_source_with_inventory(args)
    if args.ledger:
        sink = TableSink(args.output, ledger=True)
    else:
        sink_cls = (
            DatedFolderSink
            if any(token in args.output for token in DATE_TOKENS)
            else FolderSink
        )
        sink = sink_cls(args.output, args.output_format, args.partition_by)
    metrics = args.metrics and BatchMetrics(args.metrics, dict(args.figure))
    job = IngestJob(
        _get_spark_session(),
        source,
        sink,
        args.checkpoint,
        clock=_build_clock(args),
        metrics=metrics,
    )
    if args.pending:
        job.pending().show(truncate=False)
    elif args.backfill is not None:
        job.backfill(args.backfill)
    elif args.follow:
        with job.follow(args.follow) as follower:
            follower.run_until(_create_stop_event())
    else:
        job.run()


def _ingest_committed(args: argparse.Namespace) -> None:
    source = _source(args)
    _run_ledger_job(
        committed_ingest(
            _get_spark_session(),
            source,
            TableSink(args.output),
            clock=_build_clock(args),
        ),
        args,
    )


def _ingest_by_ledger(args: argparse.Namespace) -> None:
    source = _build_source_with_inventory(args)
    job = LedgerIngest(
        _get_spark_session(),
        source,
        TableSink(args.output),
        clock=_build_clock(args),
        quarantine=args.quarantine,
    )
    if args.adopt:
        job.adopt(args.adopt)
    _run_ledger_job(job, args)


def _run_ledger_job(job: LedgerIngest, args: argparse.Namespace) -> None:
    if args.follow:
        job.follow(_create_stop_event(), args.follow)
    else:
        log.info("Took %d files.", job.run())


def _reload(args: argparse.Namespace) -> None:
    source = _source(args)
    spark = _get_spark_session()
    loads.reload_window(
        spark, source, DayTable(spark, args.output), _build_clock(args)()
    )


def _compact(args: argparse.Namespace) -> None:
    source = _source(args)
    spark = _get_spark_session()
    compacted_days = loads.compact_closed_days(
        spark, source, DayTable(spark, args.output), _build_clock(args)(), args.lookback
    )
    log.info("%d closed days are compacted.", len(compacted_days))


def _replay(args: argparse.Namespace) -> None:
    source = _source(args)
    if args.checkpoint:
        result = replay.replay_checkpoint(
            _get_spark_session(),
            source,
            args.checkpoint,
            args.output,
            args.after,
            args.through,
        )
    else:
        tables = BatchTables(_get_spark_session(), args.tables)
        end_batch_id = tables.next_batch_id() if args.through is None else args.through
        result = replay.replay_batches(
            source, tables.read(LEDGER), args.output, args.after, end_batch_id
        )
    result.gone.show(truncate=False)


def _repair(args: argparse.Namespace) -> None:
    source = _source(args)
    sink = TableSink(args.output, ledger=True)
    if LEDGER not in (tables := sink.tables(_get_spark_session())):
        raise ValueError(f"{args.output} is not the output of an ingest with a ledger.")
    if args.checkpoint:
        job = IngestJob(
            _get_spark_session(),
            source,
            sink,
            args.checkpoint,
            clock=_build_clock(args),
        )
    else:
        job = LedgerIngest(
            _get_spark_session(),
            source,
            sink,
            clock=_build_clock(args),
            quarantine=CORRUPT in tables,
        )
    log.info(
        "Repaired %d batches.", len(replay.repair_batches(job, args.first, args.last))
    )


def _scan(args: argparse.Namespace) -> None:
    source = _source(args)
    spark = _get_spark_session()
    as_of = _build_clock(args)()
    if args.folders:
        _emit(folders.folder_totals(spark, source, as_of), args.output)
    else:
        _emit(
            source.files(spark, as_of) if args.files else source.read(spark, as_of),
            args.output,
        )


def _feeds(args: argparse.Namespace) -> None:
    options_by_format: dict[str, dict[str, str]] = {}
    for key, value in args.option:
        file_format, _, name = key.partition(".")
        options_by_format.setdefault(file_format.lower(), {})[name] = value
    spark = _get_spark_session()
    job = FeedIngest(
        spark,
        spark.read.parquet(args.feeds),
        args.root,
        args.output,
        options_by_format,
        _build_clock(args),
    )
    started_at = job.clock()
    (job.step if args.capped else job.run)()
    job.skipped().show(truncate=80)
    job.damaged().filter(F.col("run_at") >= F.lit(started_at)).show(truncate=80)
    if job.failed():
        raise SystemExit("Some usable feeds could not be read.")


def _report(args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    now = _build_clock(args)()
    time_params = {
        "at": now,
        "end": now.date(),
        "day": now.date(),
        "first_scored_day": now.date() - timedelta(days=2),
    }
    report_kwargs = {
        name: value
        for name, value in time_params.items()
        if name in inspect.signature(report).parameters
    }
    if args.at and not report_kwargs:
        raise ValueError(f"{args.name} covers all of the catalog and takes no time.")
    if args.since:
        if "since" not in inspect.signature(report).parameters:
            raise ValueError(f"{args.name} takes no --since.")
        report_kwargs["since"] = args.since
    _emit(report(_get_spark_session(), args.catalog, **report_kwargs), args.output)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    time_options = argparse.ArgumentParser(add_help=False)
    time_options.add_argument(
        "--at", type=utc, help="act as if it were this ISO 8601 time"
    )

    window_options = argparse.ArgumentParser(add_help=False, parents=[time_options])
    window_options.add_argument(
        "template", help="such as s3a://bucket/logs/{YYYY}/{MM}/{DD}"
    )
    window_options.add_argument(
        "--format", required=True, help="json, parquet, csv, orc, text, xml, ..."
    )
    window_options.add_argument(
        "--schema", help="DDL such as 'id long, action string'; a stream needs one"
    )
    window_options.add_argument(
        "--days", type=int, default=DEFAULT_DAYS, help="the window's length"
    )
    window_options.add_argument(
        "--time-zone",
        default=DEFAULT_TIME_ZONE,
        help="the zone in which folders are dated",
    )
    window_options.add_argument(
        "--option",
        type=_pair,
        action="append",
        default=[],
        help="a Spark reader option, name=value",
    )
    window_options.add_argument(
        "--no-file-columns",
        action="store_true",
        help="leave out path, path_date and the like",
    )

    parser = argparse.ArgumentParser(
        prog="daytide", description="Read the last few days of dated folders."
    )
    subparsers = parser.add_subparsers(required=True)

    inventory_options = argparse.ArgumentParser(add_help=False)
    inventory_options.add_argument(
        "--inventory",
        metavar="TABLE",
        help="Parquet with the path of more files, below the template's plain folders",
    )

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[window_options, inventory_options],
        help="write each new file's rows once",
    )
    ingest_parser.add_argument(
        "--output", required=True, help="a folder, or a template for a new one each day"
    )
    ingest_parser.add_argument("--checkpoint", required=True)
    ingest_parser.add_argument("--output-format", default="parquet")
    ingest_parser.add_argument(
        "--partition-by", nargs="+", default=[], metavar="COLUMN"
    )
    ingest_parser.add_argument(
        "--ledger",
        action="store_true",
        help="write Parquet tables of the rows and of the files",
    )
    ingest_parser.add_argument(
        "--metrics", metavar="FOLDER", help="keep a table of figures about each batch"
    )
    ingest_parser.add_argument(
        "--figure",
        type=_pair,
        action="append",
        default=[],
        help="one more of them: name=SQL",
    )
    ingest_mode_group = ingest_parser.add_mutually_exclusive_group()
    ingest_mode_group.add_argument(
        "--pending",
        action="store_true",
        help="only show the files that a run would take",
    )
    ingest_mode_group.add_argument(
        "--follow", metavar="INTERVAL", help="keep running, such as every '1 second'"
    )
    ingest_mode_group.add_argument(
        "--backfill", type=int, metavar="DAYS", help="run once over a wider window"
    )
    ingest_parser.set_defaults(command=_ingest)

    table_options = argparse.ArgumentParser(add_help=False, parents=[window_options])
    table_options.add_argument(
        "--output", required=True, help="the folder for the tables of rows and of files"
    )
    table_options.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="keep running, with this pause between polls",
    )

    ledger_parser = subparsers.add_parser(
        "ledger",
        parents=[table_options, inventory_options],
        help="ingest by batch jobs and a ledger",
    )
    ledger_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set damaged files aside instead of failing",
    )
    ledger_parser.add_argument(
        "--adopt",
        metavar="CHECKPOINT",
        help="pass over what this stopped stream has finished",
    )
    ledger_parser.set_defaults(command=_ingest_by_ledger)

    committed_parser = subparsers.add_parser(
        "committed",
        parents=[table_options],
        help="ingest only what a streaming sink has committed",
    )
    committed_parser.set_defaults(command=_ingest_committed)

    reload_parser = subparsers.add_parser(
        "reload", parents=[window_options], help="replace the window's days in a table"
    )
    reload_parser.add_argument("--output", required=True)
    reload_parser.set_defaults(command=_reload)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[window_options],
        help="copy the days before the window into large files",
    )
    compact_parser.add_argument("--output", required=True)
    compact_parser.add_argument(
        "--lookback",
        type=int,
        metavar="DAYS",
        help="consider only this many closed days",
    )
    compact_parser.set_defaults(command=_compact)

    replay_parser = subparsers.add_parser(
        "replay",
        parents=[window_options],
        help="read past batches again; show what is gone",
    )
    replay_source_group = replay_parser.add_mutually_exclusive_group(required=True)
    replay_source_group.add_argument(
        "--tables", help="the output of an ingest with a ledger"
    )
    replay_source_group.add_argument(
        "--checkpoint", help="the checkpoint of any ingest"
    )
    replay_parser.add_argument(
        "--after",
        type=int,
        metavar="BATCH",
        help="start after this batch; default from the first",
    )
    replay_parser.add_argument(
        "--through",
        type=int,
        metavar="BATCH",
        help="end with this batch; default the last",
    )
    replay_parser.add_argument("--output", required=True, help="a new folder")
    replay_parser.set_defaults(command=_replay)

    repair_parser = subparsers.add_parser(
        "repair",
        parents=[window_options],
        help="rewrite past batches from their files, in place",
    )
    repair_parser.add_argument(
        "--output",
        required=True,
        help="the tables that `ingest --ledger` or `ledger` wrote",
    )
    repair_parser.add_argument(
        "--checkpoint", help="the checkpoint, if they are those of `ingest`"
    )
    repair_parser.add_argument("--first", type=int, required=True, metavar="BATCH")
    repair_parser.add_argument("--last", type=int, required=True, metavar="BATCH")
    repair_parser.set_defaults(command=_repair)

    scan_parser = subparsers.add_parser(
        "scan", parents=[window_options], help="show or copy what a window holds now"
    )
    scan_mode_group = scan_parser.add_mutually_exclusive_group()
    scan_mode_group.add_argument(
        "--files", action="store_true", help="list the files instead of reading them"
    )
    scan_mode_group.add_argument(
        "--folders",
        action="store_true",
        help="count the files in and below each folder",
    )
    scan_parser.add_argument(
        "--output", help="a new Parquet folder; without it, the first rows are shown"
    )
    scan_parser.set_defaults(command=_scan)

    feeds_parser = subparsers.add_parser(
        "feeds", parents=[time_options], help="ingest every feed of a settings table"
    )
    feeds_parser.add_argument("feeds", help="a Parquet table of feeds")
    feeds_parser.add_argument(
        "--capped",
        action="store_true",
        help="take only each feed's max_files oldest files",
    )
    feeds_parser.add_argument(
        "--root", required=True, help="the folder that the feeds' templates start from"
    )
    feeds_parser.add_argument("--output", required=True)
    feeds_parser.add_argument(
        "--option",
        type=_pair,
        action="append",
        default=[],
        help="such as csv.header=true",
    )
    feeds_parser.set_defaults(command=_feeds)

    report_parser = subparsers.add_parser(
        "report", parents=[time_options], help="run a report on the store's catalog"
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_parser.add_argument("catalog", help="the folder of catalog tables")
    report_parser.add_argument(
        "--output", help="a new Parquet folder; without it, the first rows are shown"
    )
    report_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first day that missed_files looks at",
    )
    report_parser.set_defaults(command=_report)
    return parser
