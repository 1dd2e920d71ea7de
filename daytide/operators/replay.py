"""Replay past batches from their logged source files, or repair their output in place."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import utc_now
from daytide.functions.paths import is_hidden
from daytide.session import materialize
from daytide.sinks.tables import BatchTables, TableWriter
from daytide.sinks.writers import ERROR, LEDGER, Batch, TableSink
from daytide.sources.files import FileSource
from daytide.sources.listing import filter_existing_paths
from daytide.sources.logs import Checkpoint
from daytide.sources.storage import Folder, Scratch
from daytide.streaming.ingest import IngestJob
from daytide.streaming.ledger import LedgerIngest
from daytide.streaming.picked import GONE, SelectedFiles, SelectedFilesWriter

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayResult:
    rows: DataFrame
    """The current rows of each entry's file, tagged with the entry's ``batch_id`` and ``feed_id``."""
    gone: DataFrame
    """The entries whose file no longer exists, or has a hidden name that Spark will not open."""


def replay_batches(
    source: FileSource, entries: DataFrame, output: str, start: int | None, end: int
) -> ReplayResult:
    """Replay the batches after ``start`` (``None``: from the first) up to and including ``end``.

    ``entries`` is a ledger or source log with ``batch_id``, ``path`` and optionally ``feed_id``. It is not
    modified. Each file is scanned once, even if several entries reference it. ``output`` must be new or empty.
    """
    if start is not None and start > end:
        raise ValueError(
            f"The range starts after batch {start} but ends with batch {end}."
        )
    spark, run_at = entries.sparkSession, utc_now()
    if Folder(spark, output).names():
        raise ValueError(f"{output} is not empty; a replay needs a folder of its own.")
    in_range = (
        F.col("batch_id") <= end
        if start is None
        else F.col("batch_id").between(start + 1, end)
    )
    tag_cols = [*({"feed_id"} & set(entries.columns)), "logged_batch_id"]
    requested = (
        entries.filter(in_range)
        .withColumnRenamed("batch_id", "logged_batch_id")
        .select(*tag_cols, "path")
        .distinct()
    )
    existing = filter_existing_paths(
        requested.filter(~is_hidden("path")).select("path").distinct(),
        Folder(spark, source.root).uri,
    )
    requested = materialize(
        requested.join(existing.withColumn("stored", F.lit(True)), "path", "left")
    )

    present, missing = (
        requested.filter(cond).drop("stored")
        for cond in (F.col("stored"), F.col("stored").isNull())
    )
    if n_missing := missing.count():
        log.warning("%d logged files are gone and cannot be replayed.", n_missing)
    sink = TableSink(output)
    writer = SelectedFilesWriter(spark, source, sink, present.schema, tag_cols)
    writer.write(0, present, run_at)
    replayed = sink.read(spark).drop("batch_id", "run_at")
    return ReplayResult(
        *(
            df.withColumnRenamed("logged_batch_id", "batch_id")
            for df in (replayed, missing)
        )
    )


def replay_checkpoint(
    spark: SparkSession,
    source: FileSource,
    checkpoint: str,
    output: str,
    start: int | None = None,
    end: int | None = None,
) -> ReplayResult:
    """Run :func:`replay_batches` for any ``IngestJob`` using only its checkpoint. Defaults to all batches.

    ``source`` may have a wider schema than the job had. The checkpoint is not modified.
    """
    source_log = Checkpoint(spark, checkpoint, source)
    source_log.require()
    end = max(source_log.last_begun_batch(), start or 0) if end is None else end
    return replay_batches(
        source,
        source_log.entries(0 if start is None else start + 1, end),
        output,
        start,
        end,
    )


def repair_batches(job: IngestJob | LedgerIngest, first_id: int, last_id: int) -> range:
    """Overwrite batches ``first_id`` through ``last_id`` with the current contents of their source files.

    Batches keep their IDs regardless of age, and no other files are read. The whole range is committed
    atomically, so an interrupted repair changes nothing and is safe to retry. The job may keep running during
    the repair, and its schema may have been widened. A file that can no longer be read fails the repair,
    unless the ledger shows that it produced no rows. Returns the batch IDs in the range that exist.
    """
    if first_id > last_id:
        raise ValueError(
            f"The range starts with batch {first_id} but ends with batch {last_id}."
        )
    is_stream = isinstance(job, IngestJob)
    if (
        not isinstance(job.sink, TableSink)
        or job.sink.merge
        or not isinstance(job.source, FileSource)
    ):
        raise ValueError(
            "Only a job that appends one source to a TableSink can be repaired in place."
        )
    if is_stream and Folder(job.spark, job.checkpoint).exists("state"):
        raise ValueError(
            "A stateful query's batches depend on each other; replay them into a new table instead."
        )
    if is_stream:
        job.declare_tables()
    tables = job.sink.tables(job.spark)
    run_at = job.clock()
    reader = SelectedFiles(
        job.source.with_options(ignoreMissingFiles=True),
        quarantine=not is_stream and job.quarantine,
    )
    last_committed_id = (
        job.recorded.last_committed_batch() if is_stream else tables.next_batch_id() - 1
    )
    if not (batch_ids := range(max(first_id, 0), min(last_id, last_committed_id) + 1)):
        return batch_ids

    def rewrite_batch(
        batch_id: int, writer: TableWriter, df: DataFrame, files: DataFrame
    ) -> None:
        if not (
            unreadable := files.filter(
                F.isnotnull(ERROR) if ERROR in files.columns else F.col(GONE)
            )
        ).isEmpty():
            _check_no_data_loss(unreadable, tables, batch_id)
        df = (
            job.shaped([df], F.lit(run_at))
            if is_stream
            else df.withColumn("run_at", F.lit(run_at))
        )
        job.sink.fill(
            writer,
            Batch(batch_id, run_at, df, tables),
            files.drop(GONE) if is_stream else files,
        )

    with Scratch(job.spark) as scratch, tables.repair(
        batch_ids[0], batch_ids[-1]
    ) as get_writer:
        entries = scratch.keep(
            job.past_files(batch_ids[0], batch_ids[-1]).orderBy("batch_id")
        )
        counts = dict(entries.groupBy("batch_id").count().collect())
        for batch_id in batch_ids:
            batch_entries = entries.filter(F.col("batch_id") == batch_id).drop(
                "batch_id"
            )
            reader.feed(
                partial(rewrite_batch, batch_id, get_writer(batch_id)),
                batch_entries,
                counts.get(batch_id, 0),
            )
    return batch_ids


def _check_no_data_loss(
    unreadable: DataFrame, tables: BatchTables, batch_id: int
) -> None:
    """Raise if an unreadable file may have produced rows, since the output could be their only copy."""
    if LEDGER in tables:
        zero_row_files = tables.read(LEDGER).filter(
            (F.col("batch_id") == batch_id) & (F.col("n_rows") == 0)
        )
        unreadable = unreadable.join(zero_row_files, "path", "left_anti")
    if entry := unreadable.select("path").first():
        raise ValueError(
            f"A repair of batch {batch_id} would lose the rows of {entry.path}, which cannot be read."
        )
