"""Incremental ingestion as a series of batch jobs, without a streaming query.

An :class:`Admission` selects and records the files in each batch. Their rows and ledger entries are committed
atomically. No single node holds all paths, and state is bounded by the window, so a job can run indefinitely.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.session import empty_frame
from daytide.sinks.tables import ConcurrentWriterError
from daytide.sinks.writers import CORRUPT, LEDGER, ROWS, TableSink
from daytide.sources.files import SINK_CLEANUP_ERROR, FileSource
from daytide.sources.listing import ListingStats
from daytide.sources.logs import Checkpoint, sink_log_paths
from daytide.sources.storage import Folder
from daytide.streaming.admission import Admission, AdmittedBatch, CommitLog
from daytide.streaming.picked import GONE, SelectedFilesWriter

_ENTRY_SCHEMA = "path string, modified_at timestamp, size_bytes long"


@dataclass
class LedgerIngest:
    """Ingests files with the same rate limit, ordering, ``maxFileAge`` and ``fileNameOnly``, regardless of name.

    In a folder with a streaming sink's commit log, only committed files are ingested. If set,
    ``commit_log`` returns the paths committed as of a given time and applies to all folders instead.
    With ``quarantine``, a corrupt file is recorded in the ``damaged`` table and does not affect other
    files; otherwise it fails the job. A file deleted before it is read is marked ``gone`` in the
    ledger, unless ``ignoreMissingFiles`` is false. ``on_listing`` is called for every listing, even
    one with no new files, and ``on_commit`` is called after every batch.
    """

    spark: SparkSession
    source: FileSource
    sink: TableSink
    commit_log: CommitLog | None = None
    clock: Clock = utc_now
    quarantine: bool = False
    on_listing: Callable[[ListingStats], None] | None = None
    on_commit: Callable[[], None] | None = None

    def __post_init__(self) -> None:
        self.source.declared_schema()
        if self.source.options.cleanup != "off":
            raise ValueError(
                SINK_CLEANUP_ERROR
                if self.commit_log
                else "cleanSource only works in an IngestJob."
            )
        self.sink, state_uri = (
            replace(self.sink, ledger=True),
            f"{Folder(self.spark, self.sink.root).uri}/_admission",
        )
        entry_schema = self._entries(empty_frame(self.spark, _ENTRY_SCHEMA)).schema
        self._writer = SelectedFilesWriter(
            self.spark, self.source, self.sink, entry_schema, quarantine=self.quarantine
        )
        self._tables = self.sink.tables(self.spark)
        self._admission = Admission(
            self.spark,
            self.source,
            state_uri,
            self.clock,
            self.commit_log,
            self.on_listing,
        )
        # If another type of job created the tables, resume from their ledger.
        if self._admission.is_new and (next_batch_id := self._tables.next_batch_id()):
            self._admission.adopt(LEDGER, self.ledger(), next_batch_id)

    def record(self) -> AdmittedBatch | None:
        """Plan the next batch without reading it. The next step or run, in any process, starts with this batch."""
        return next(self._admission.batches(self.clock(), single=True), None)

    def step(self) -> int:
        """Ingest one batch and return its file count. No batch is created if there are no new files."""
        return sum(map(self._take, self._admission.batches(self.clock(), single=True)))

    def run(self, window_at: datetime | None = None) -> int:
        """Ingest all new files in the current window (or the window at ``window_at``) and return the file count.

        With a rate limit and ``latestFirst``, the window is listed before each batch to prioritize new arrivals.
        """
        return sum(map(self._take, self._admission.batches(window_at or self.clock())))

    def follow(
        self, stop_event: threading.Event, poll_seconds: float = 1.0, drain: bool = True
    ) -> None:
        """Poll until ``stop_event`` is set. With ``drain``, poll the previous window one last time on rollover."""
        scheme = self.source.scheme
        last_poll_at = self.clock()
        while True:
            if (
                scheme.position(now := self.clock()) != scheme.position(last_poll_at)
                and drain
            ):
                self.run(last_poll_at)
            self.run(last_poll_at := now)
            if stop_event.wait(poll_seconds):
                return

    def adopt(self, checkpoint: str) -> None:
        """Migrate from a stopped file stream, skipping the files it already committed.

        The checkpoint is read once and never modified. The stream may have listed any folders under the source root.
        """
        if not self._admission.has_adopted(
            checkpoint_uri := Folder(self.spark, checkpoint).uri
        ):
            stream_checkpoint = Checkpoint(self.spark, checkpoint, self.source)
            stream_checkpoint.require()
            self._admission.adopt(
                checkpoint_uri,
                stream_checkpoint.files([], stream_checkpoint.committed_position()),
            )

    def output(self, name: str = ROWS) -> DataFrame:
        return self._tables.read(name)

    def ledger(self) -> DataFrame:
        return self.output(LEDGER)

    def pending(self) -> DataFrame:
        """Return ``path, modified_at, size_bytes`` for the files a run would ingest now."""
        return self._admission.pending(self.clock())

    def remembered(self) -> DataFrame:
        """Return the files a restart would treat as seen. Unlike the ledger, this set is bounded by the window."""
        return self._admission.remembered()

    def outcomes(self) -> DataFrame:
        """Return the ledger with each file's ``status``: ingested, gone or, if quarantined, damaged with ``error``."""
        outcomes = self.ledger()
        status = F.when(F.col(GONE), "gone")
        if CORRUPT in self._tables:
            errors = self.output(CORRUPT).select("batch_id", "path", "error")
            outcomes = outcomes.join(errors, ["batch_id", "path"], "left")
            status = status.when(F.col("error").isNotNull(), "damaged")
        return outcomes.withColumn("status", status.otherwise("ingested"))

    def past_files(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        """Return the files recorded for an inclusive range of batches, with their ``batch_id``."""
        files = self.ledger().filter(
            F.col("batch_id").between(first_batch_id, last_batch_id)
        )
        return self._entries(
            files.select("batch_id", "path", "modified_at", "size_bytes")
        )

    def _entries(self, files: DataFrame) -> DataFrame:
        return files.withColumns(self.source.scheme.columns(F.col("path")))

    def _take(self, batch: AdmittedBatch) -> int:
        """Ingest a batch idempotently. The job may have committed it and stopped before marking it finished."""
        if batch.id >= self._tables.next_batch_id():
            self._writer.write(
                batch.id, self._entries(batch.files), batch.at, batch.n_files
            )
        elif not batch.files.join(
            self.past_files(batch.id, batch.id), "path", "left_anti"
        ).isEmpty():
            raise ConcurrentWriterError(
                f"Another job has committed other files as batch {batch.id}."
            )
        self._admission.finish(batch)
        if self.on_commit:
            self.on_commit()
        return batch.n_files


def commit_log_from_table(commits: DataFrame) -> CommitLog:
    """Create a commit log backed by a table of ``path, committed_at``."""
    return lambda as_of: commits.filter(F.col("committed_at") <= F.lit(as_of)).select(
        "path"
    )


def committed_ingest(
    spark: SparkSession,
    source: FileSource,
    sink: TableSink,
    commit_log: CommitLog | None = None,
    clock: Clock = utc_now,
) -> LedgerIngest:
    """Create a job that ingests only committed files from day folders written by another streaming job.

    By default, each folder's own sink log is used, and a folder is skipped until it has one.
    Filtering out uncommitted rows after reading would lose data, because a stream never reprocesses
    a file that it saw before the file was committed.
    """
    return LedgerIngest(
        spark,
        source,
        sink,
        commit_log or (lambda as_of: sink_log_paths(spark, source, as_of)),
        clock,
    )
