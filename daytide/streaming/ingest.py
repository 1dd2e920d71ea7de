"""Stream a rolling window of folders and write each file's rows exactly once.

The stream always reads through Spark's built-in file source. Usually a :class:`Relay` selects the files, so the file
limit, age limit and sink commit logs apply across all folders, and the window can advance while the query runs.

When a one-off run has few files and needs no filtering, the source lists a glob of the window directly, which saves
a few small jobs. The checkpoint tracks files by path, so the glob can change between runs. A relay takes over such a
checkpoint as soon as one is needed.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import cached_property
from itertools import takewhile, zip_longest

from pyspark import InheritableThread
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daytide.clock import Clock, utc, utc_now
from daytide.session import settings, stream_defaults
from daytide.sinks.dated import DatedFolderSink
from daytide.sinks.writers import LEDGER, ROWS, FolderSink, TableSink
from daytide.sources.files import UNCOMMITTED_FILES_ERROR, FileSource
from daytide.sources.listing import SLOW_LISTING_MS
from daytide.sources.logs import Checkpoint
from daytide.sources.options import NO_AGE_LIMIT
from daytide.streaming.admission import Admission
from daytide.streaming.metrics import BatchMetrics, MetricsRecorder
from daytide.streaming.relay import Relay, should_pack

_SINGLE_WRITER_CONF = {"spark.sql.streaming.stopActiveRunOnRestart": "false"}
_AT_ONCE = "0 seconds"
_NO_SECOND_TRIGGER = "36500 days"
_STATUS_SECONDS = 0.02
# Spark retains only the last 100 progress updates per query, so poll before any are evicted.
_REPORT_SECONDS = 2.0

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchProgress:
    batch_id: int
    n_rows: int
    listing_ms: int

    def log(self) -> None:
        level = logging.WARNING if self.listing_ms > SLOW_LISTING_MS else logging.INFO
        log.log(
            level,
            "Batch %d read %d rows after listing for %d ms.",
            self.batch_id,
            self.n_rows,
            self.listing_ms,
        )


@dataclass
class IngestJob:
    """Stream one or more sources through ``transform`` into a sink, exactly once.

    ``transform`` receives one DataFrame per source. Sources with file columns also get ``run_at``,
    the ingestion time according to ``clock``. All progress is stored in the checkpoint, so a new job
    instance in a new process resumes where the last one stopped. It may use a wider schema and a
    different file or age limit. ``metrics`` is a table for per-batch metrics.

    Spark's file source log grows without bound. Once it exceeds ``max_log_bytes``, it is
    archived to a table at the next start or rollover, at the cost of one empty batch.
    """

    spark: SparkSession
    source: FileSource | Sequence[FileSource]
    sink: FolderSink | TableSink
    checkpoint: str
    transform: Callable[..., DataFrame] | None = None
    clock: Clock = utc_now
    metrics: BatchMetrics | None = None
    max_log_bytes: int = 64 << 20
    sources: tuple[FileSource, ...] = field(init=False, repr=False)
    _prepared: bool = field(default=False, init=False, repr=False)

    def __post_init__(self) -> None:
        self.sources = (
            (self.source,)
            if isinstance(self.source, FileSource)
            else tuple(self.source)
        )
        for source in self.sources:
            source.declared_schema()
        if len(self.sources) > 1 and self.transform is None:
            raise ValueError("Several sources need a transform that combines them.")
        if (
            len(self.sources) > 1
            and isinstance(self.sink, TableSink)
            and self.sink.ledger
        ):
            raise ValueError("A ledger can only be kept for a single source.")
        if self.metrics and isinstance(self.sink, (TableSink, DatedFolderSink)):
            raise ValueError(
                "Metrics need a FolderSink with one folder. A TableSink's split can write such figures."
            )

    def run(self, window_at: datetime | None = None) -> list[BatchProgress]:
        """Ingest all new files in the current window (or the window at ``window_at``), then stop.

        No batch is created if there are no new files. An uncommitted batch from an earlier run is
        replayed first with the same files, even if their dates have left the window.
        """
        relays = self.relays(window_at := window_at or self.clock())
        trigger = {"processingTime": _AT_ONCE} if relays else {"availableNow": True}
        with RunningQuery(self, relays, window_at, trigger) as running:
            batches = running.deliver(window_at) if relays else running.await_end()
        return batches + running.report()

    def step(self) -> list[BatchProgress]:
        """Like :meth:`run`, but stop after one batch, so that the file limit bounds the whole run."""
        relays = self.relays(now := self.clock())
        with RunningQuery(
            self,
            relays,
            now,
            {"processingTime": _AT_ONCE if relays else _NO_SECOND_TRIGGER},
        ) as running:
            batches = (
                running.deliver(now, single=True) if relays else running.await_pause()
            )
        return batches + running.report()

    def backfill(self, days: int) -> list[BatchProgress]:
        """Run once over a wider window to recover the days missed during an outage.

        The age limit is disabled because it would exclude those days. The job tracks every path it has
        already ingested from them, so no file is ingested twice.
        """
        sources = [
            source.with_window(days=days).with_options(maxFileAge=NO_AGE_LIMIT)
            for source in self.sources
        ]
        return replace(self, source=sources).run()

    def follow(
        self,
        interval: str | None = "1 second",
        drain: bool = True,
        on_rollover: Callable[[datetime, datetime], None] | None = None,
    ) -> Follower:
        """Return a context manager that runs continuously, polling every ``interval`` (or on demand if ``None``)."""
        return Follower(self, interval, drain, on_rollover)

    def output(self, name: str = ROWS) -> DataFrame:
        """Read the sink's output. For a :class:`TableSink`, ``name`` selects the table."""
        if isinstance(self.sink, FolderSink):
            return self.sink.read(self.spark, self._shape().schema)
        if name not in self.sink.tables(self.spark):
            self.declare_tables()
        return self.sink.read(self.spark, name)

    def ledger(self) -> DataFrame:
        return self.output(LEDGER)

    @cached_property
    def recorded(self) -> Checkpoint:
        """The checkpoint metadata for the first source's files."""
        return Checkpoint(self.spark, self.checkpoint, self.sources[0])

    def past_files(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return ``batch_id, path, modified_at`` and the scheme's columns for a range of batches of any age."""
        return self.recorded.entries(first, last).withColumns(
            self.sources[0].scheme.columns(F.col("path"))
        )

    def pending(self) -> DataFrame:
        """Return ``path, modified_at, size_bytes`` for the first source's files that a run would ingest now."""
        relay_dir = Relay.home(self.spark, self.checkpoint, 0)
        files = Admission(self.spark, self.sources[0], relay_dir.uri).pending(
            self.clock()
        )
        if relay_dir.exists():
            return files
        return files.join(
            self.recorded.files([], self.recorded.committed_position()),
            "path",
            "left_anti",
        )

    def relays(self, window_at: datetime, following: bool = False) -> dict[int, Relay]:
        """Return the relays for the next run, keyed by source index. Once a source uses a relay, it always does.

        All sources need a relay when following, since a sink may start writing to their folders at any time, and
        when the source log is oversized, since it can only be truncated if the files are tracked elsewhere. They also
        need one when any window has very many files: Spark would collect its listing on the driver several times per
        run, and repeatedly list the other windows while those files are being packed.
        """
        needs_packing = [
            should_pack(self.spark, source, self.checkpoint, window_at)
            for source in self.sources
        ]
        relays = {}
        relay_all = following or any(needs_packing) or self.has_long_log()
        for index, source in enumerate(self.sources):
            options = source.options
            has_relay = Relay.home(self.spark, self.checkpoint, index).exists()
            selects_files = (
                options.selects_files
                or options.age_limit
                or source.inventory
                or source.scheme.is_table
            )
            if options.needs_own_lookup:
                if has_relay or source.inventory:
                    raise ValueError(
                        "With cleanSource or basePath, a stream must list for itself from its start."
                    )
            elif (
                has_relay
                or relay_all
                or selects_files
                or source.sink_logs(self.spark, window_at)
            ):
                relays[index] = Relay(
                    self.spark,
                    source,
                    self.checkpoint,
                    index,
                    self.clock,
                    needs_packing[index],
                )
        return relays

    def has_long_log(self) -> bool:
        return self.recorded.log_bytes() > self.max_log_bytes

    def shaped(self, dfs: Sequence[DataFrame], run_at: Column) -> DataFrame:
        """Build the sink's input: add ``run_at`` to sources with file columns, then apply the transform, if any."""
        pairs = zip(self.sources, dfs)
        dfs = [
            df.withColumn("run_at", run_at) if source.file_columns else df
            for source, df in pairs
        ]
        return self.transform(*dfs) if self.transform else dfs[0]

    def _shape(self) -> DataFrame:
        return self.shaped(
            [source.read_files(self.spark, []) for source in self.sources],
            F.current_timestamp(),
        )

    def writer(self, rows: DataFrame, clock: Clock) -> DataStreamWriter:
        sink = self.sink
        writer = rows.writeStream.option("checkpointLocation", self.checkpoint)
        if isinstance(sink, TableSink):
            return writer.outputMode(sink.output_mode).foreachBatch(
                self._batch_writer(rows, clock)
            )
        sink = sink.for_run(
            self.spark,
            self.checkpoint,
            self.recorded.last_committed_batch() + 1,
            clock(),
        )
        writer = (
            writer.format(sink.format)
            .options(**sink.all_options())
            .option("path", sink.path)
        )
        return writer.partitionBy(*sink.partition_by) if sink.partition_by else writer

    def declare_tables(self, rows: DataFrame | None = None) -> None:
        """Register the table schemas that this job writes to its :class:`TableSink`."""
        if not self._prepared:
            rows = self._shape() if rows is None else rows
            self.sink.prepare(
                self.spark,
                rows.schema,
                self._batch_files(None).schema if self.sink.ledger else None,
            )
            self._prepared = True

    def _batch_writer(
        self, stream: DataFrame, clock: Clock
    ) -> Callable[[DataFrame, int], None]:
        if (
            self.sink.tables(self.spark).next_batch_id()
            > self.recorded.last_begun_batch() + 1
        ):
            raise ValueError(
                f"{self.sink.root} holds batches of another checkpoint, which this one would replace."
            )
        self.declare_tables(stream)

        def write_batch(rows: DataFrame, batch_id: int) -> None:
            at = clock()
            rows = (
                rows.withColumn("run_at", F.lit(at))
                if "run_at" in rows.columns
                else rows
            )
            self.sink.write(
                batch_id,
                at,
                rows,
                self._batch_files(batch_id) if self.sink.ledger else None,
            )

        return write_batch

    def _batch_files(self, batch_id: int | None) -> DataFrame:
        files = (
            self.recorded.files([], [])
            if batch_id is None
            else self.recorded.batch_files(batch_id)
        )
        return files.withColumns(self.sources[0].scheme.columns(F.col("path")))


class RunningQuery:
    """Start a job's query and stop it when the ``with`` block exits. Fails if the checkpoint already has a writer.

    Sources without a relay list the window at ``window_at``. A follower passes ``stop_event`` and sets it to
    stop between batches. Without it, all rows get the same ``run_at``.
    """

    def __init__(
        self,
        job: IngestJob,
        relays: dict[int, Relay],
        window_at: datetime,
        trigger: dict[str, object],
        stop_event: threading.Event | None = None,
    ) -> None:
        self._job = job
        self._relays = list(relays.values())
        self._ending = stop_event or threading.Event()
        self.lists_itself = [
            source for index, source in enumerate(job.sources) if index not in relays
        ]
        start_time = job.clock()
        run_at = (
            F.current_timestamp() + F.lit(start_time - utc_now())
            if stop_event
            else F.lit(start_time)
        )
        self._recorder = job.metrics and MetricsRecorder(
            job.spark, job.metrics, job.sink, start_time
        )
        with ExitStack() as cleanup:
            for relay in self._relays:
                cleanup.callback(relay.close)
            dfs = [
                (
                    relays[index].open()
                    if index in relays
                    else source.stream(job.spark, window_at)
                )
                for index, source in enumerate(job.sources)
            ]
            rows = job.shaped(dfs, run_at)
            if self._recorder:
                rows = self._recorder.observe(rows, job.recorded)
                job.spark.streams.addListener(self._recorder)
                cleanup.callback(job.spark.streams.removeListener, self._recorder)
            self._tidy_checkpoint()
            self._has_own_work = (
                bool(relays)
                and job.recorded.committed_position()
                != job.recorded.recorded_position()
            )
            writer = job.writer(
                rows, job.clock if stop_event else lambda: start_time
            ).trigger(**trigger)
            with settings(
                job.spark, stream_defaults(job.spark), required=_SINGLE_WRITER_CONF
            ):
                self.query: StreamingQuery = writer.start()
            cleanup.callback(self._keep_records)
            cleanup.callback(self.query.stop)
            self._undo = cleanup.pop_all()
        self._last_report, self._has_settled = None, False
        # An availableNow query lists files once before its first trigger, and Spark does not report that time.
        self._listed_since = utc_now() if "availableNow" in trigger else None

    def _tidy_checkpoint(self) -> None:
        job, checkpoint = self._job, self._job.recorded
        checkpoint.index_batches()
        if self.lists_itself or any(
            relay.admission.has_open_batch for relay in self._relays
        ):
            return
        if (
            job.has_long_log()
            and checkpoint.committed_position() == checkpoint.recorded_position()
        ):
            if not checkpoint.has_active_query():
                checkpoint.shorten_logs()

    def __enter__(self) -> RunningQuery:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def stop(self) -> None:
        self._undo.close()

    def deliver(self, window_at: datetime, single: bool = False) -> list[BatchProgress]:
        """Poll the relays and process all admitted files, or only one batch if ``single`` is set."""
        queues = {relay: relay.batches(window_at, single) for relay in self._relays}
        progress = []
        if self._recorder:
            self._recorder.polled_at = self._job.clock()
        # Finish in-flight work first, such as a batch that predates the relay, to keep it out of the next batch.
        if self._relays and not self._has_settled and self._has_own_work:
            self.settle()
        while not self._ending.is_set():
            ready = {
                relay: batch
                for relay, queue in queues.items()
                if (batch := next(queue, None))
            }
            # Build all entries before publishing any, so that the sources usually land in the same micro-batch.
            if not (
                ready
                and self._write(
                    {relay: relay.entries(batch) for relay, batch in ready.items()}
                )
            ):
                break
            progress += self.report(sum(relay.listing_ms for relay in ready))
            for relay, batch in ready.items():
                relay.finish(batch)
        # Surface query startup errors even when there are no new files.
        if self._relays and not self._has_settled:
            self.settle()
        return progress

    def _write(self, entries: dict[Relay, list[str]]) -> bool:
        """Publish the next files to the query and return whether it committed them before being stopped."""
        checkpoint = self._job.recorded
        prev_offsets = checkpoint.recorded_position()
        for relay, relay_entries in entries.items():
            relay.show(relay_entries)
        if not self.settle():
            return False
        # Spark treats a manifest it cannot open as empty. Republished files are already in its source log.
        n_advanced = sum(
            old < new
            for old, new in zip_longest(
                prev_offsets, checkpoint.recorded_position(), fillvalue=-1
            )
        )
        if n_advanced < len(entries) and not all(
            checkpoint.ends_with(relay_entries[0]) for relay_entries in entries.values()
        ):
            raise RuntimeError(
                "The query has not taken the files that it was shown. They stay pending."
            )
        return True

    def settle(self) -> bool:
        """Block until all currently available data is written. Return False if the query was stopped instead."""
        # The first call may return after a trigger that was already in progress; the second cannot.
        self.query.processAllAvailable()
        self.query.processAllAvailable()
        self._has_settled = True
        return self.query.isActive

    def await_end(self) -> list[BatchProgress]:
        progress = []
        while not self.query.awaitTermination(_REPORT_SECONDS):
            progress += self.report()
        return progress

    def await_pause(self) -> list[BatchProgress]:
        while not (
            self.query.status["message"].startswith("Waiting")
            or self.query.awaitTermination(_STATUS_SECONDS)
        ):
            continue
        return self.report()

    def report(self, relay_listing_ms: int = 0) -> list[BatchProgress]:
        """Log and return the batches completed since the last call, and warn about slow listings on idle triggers."""
        batches = []
        for trigger in self._new_triggers():
            listing_ms = trigger["durationMs"].get("latestOffset", 0)
            if self._listed_since:
                elapsed, self._listed_since = (
                    utc(trigger["timestamp"]) - self._listed_since,
                    None,
                )
                listing_ms += max(elapsed // timedelta(milliseconds=1), 0)
            if "addBatch" in trigger["durationMs"]:
                batches.append(
                    BatchProgress(
                        trigger["batchId"],
                        trigger["numInputRows"],
                        listing_ms + relay_listing_ms,
                    )
                )
                batches[-1].log()
            elif listing_ms > SLOW_LISTING_MS:
                log.warning("Found no new file after listing for %d ms.", listing_ms)
        if batches and self.query.isActive:
            self._keep_records()
        return batches

    def _new_triggers(self) -> list[dict]:
        # Fetching a progress update as JSON takes one JVM call, versus about a hundred field by field.
        updates = self.query._jsq.recentProgress()
        newest_first = (
            updates[index].json() for index in reversed(range(len(updates)))
        )
        new_updates = list(
            takewhile(lambda text: text != self._last_report, newest_first)
        )
        self._last_report = new_updates[0] if new_updates else self._last_report
        return [json.loads(text) for text in reversed(new_updates)]

    def _keep_records(self) -> None:
        self._job.recorded.index_batches()
        if self._recorder:
            self._recorder.complete(self._job.recorded)


class Follower:
    """Run an :class:`IngestJob`, polling in a background thread and advancing the window when the date changes.

    With ``drain``, any files left in the old window are ingested before its oldest day is dropped.
    ``on_rollover`` is then called with a timestamp in the old window and one in the new window.
    """

    def __init__(
        self,
        job: IngestJob,
        interval: str | None,
        drain: bool,
        on_rollover: Callable[[datetime, datetime], None] | None,
    ) -> None:
        self._job = job
        self._interval = interval
        self._drain = drain
        self._on_rollover = on_rollover
        trigger_class = getattr(
            job.spark._jvm, "org.apache.spark.sql.streaming.Trigger"
        )
        self._seconds = (
            interval and trigger_class.ProcessingTime(interval).intervalMs() / 1000
        )
        self._polling = threading.RLock()

    @property
    def query(self) -> StreamingQuery:
        return self._running.query

    def __enter__(self) -> Follower:
        self._ending, self._failure = threading.Event(), None
        self._window_at = self._job.clock()
        self._positions = self._positions_at(self._window_at)
        self._open(self._window_at)
        self._poller = InheritableThread(
            target=self._keep_polling, session=self._job.spark, daemon=True
        )
        self._poller.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._ending.set()
        self.query.stop()
        self._poller.join()
        self._close()

    def _open(self, at: datetime) -> None:
        job = self._job
        relays = self._job.relays(at, following=True)
        interval = (
            _AT_ONCE if len(relays) == len(job.sources) else self._interval or _AT_ONCE
        )
        self._running = RunningQuery(
            job, relays, at, {"processingTime": interval}, self._ending
        )
        self._opened_at = at

    def _positions_at(self, at: datetime) -> list[object]:
        return [source.scheme.position(at) for source in self._job.sources]

    def _close(self) -> None:
        self._running.stop()
        self._running.report()

    def _keep_polling(self) -> None:
        delay = 0.0
        while self._interval and not self._ending.wait(delay):
            next_poll_at = time.monotonic() + self._seconds
            with self._polling:
                try:
                    self.roll()
                except Exception as error:
                    log.error("The follower has stopped: %s", error)
                    self._failure = error
                    self.query.stop()
                if not self.query.isActive:
                    return
            # Wait briefly even after a slow poll, so that other threads can acquire the lock.
            delay = max(next_poll_at - time.monotonic(), _STATUS_SECONDS)

    def _raise_failure(self) -> None:
        if failure := self._failure or self.query.exception():
            raise failure

    def roll(self) -> bool:
        """Advance the window if due, poll, and return whether the window advanced. Raises if the job has failed."""
        with self._polling:
            self._raise_failure()
            job, now = self._job, self._job.clock()
            if (
                window_changed := (positions := self._positions_at(now))
                != self._positions
            ):
                self._move(now)
                self._window_at, self._positions = now, positions
            sink = job.sink
            has_new_folder = isinstance(sink, FolderSink) and sink.position(
                now
            ) != sink.position(self._opened_at)
            if has_new_folder or (window_changed and job.has_long_log()):
                self._close()
                self._open(now)
            if any(
                source.sink_logs(job.spark, now)
                for source in self._running.lists_itself
            ):
                raise ValueError(UNCOMMITTED_FILES_ERROR)
            self._running.deliver(now)
            self._running.report()
            return window_changed

    def _move(self, now: datetime) -> None:
        """Roll the window over. The query only restarts if a source has no relay, because its glob is fixed."""
        if needs_restart := bool(self._running.lists_itself):
            self._close()
        if self._drain:
            (self._job.run if needs_restart else self._running.deliver)(self._window_at)
        if self._on_rollover:
            self._on_rollover(self._window_at, now)
        if needs_restart:
            self._open(now)

    def catch_up(self) -> None:
        """Block until all currently available files have been ingested."""
        with self._polling:
            self.roll()
            if self._running.lists_itself:
                self._running.settle()

    def run_until(
        self,
        stop: threading.Event,
        check_seconds: float = 1.0,
        grace_seconds: float = 60.0,
    ) -> None:
        """Block until ``stop`` is set or the job fails, then give the current batch a grace period to finish."""
        while self._poller.is_alive() and not (
            stop.wait(check_seconds) or self.query.exception()
        ):
            continue
        self._ending.set()
        deadline = time.monotonic() + grace_seconds
        self._poller.join(grace_seconds)
        while (
            self._running.lists_itself
            and self.query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(_STATUS_SECONDS)
        self._raise_failure()
