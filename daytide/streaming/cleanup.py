"""Delete or archive source files once their batch is committed.

Spark's ``cleanSource`` option lags by one batch, so a stopped job always leaves files behind.
This cleanup completes before the job ends, and runs in the executor JVMs on any store that the session can
access. Because it is destructive, it only operates on a :class:`WorkingCopy`: files that this process created.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.plans import templates
from daytide.session import materialize, never_broadcast
from daytide.sinks.writers import with_row_counts
from daytide.sources import listing
from daytide.sources.files import SINK_CLEANUP_ERROR
from daytide.sources.hadoop import store_address, get_store_calls
from daytide.sources.storage import Folder, Scratch
from daytide.streaming.ingest import IngestJob

_PROGRESS = "cleaned"


class WorkingCopy:
    """A private copy of a store, in a new folder under ``inside`` (the shared folder by default).

    ``paths`` lists the files that were copied.
    """

    def __init__(
        self, spark: SparkSession, store: str, inside: str | None = None
    ) -> None:
        src_uri = Folder(spark, store).uri
        self.root = Scratch(spark, inside).uri
        files = listing.with_uri(
            listing.repartition_for_io(
                listing.list_all_files(spark, src_uri).select("path")
            ),
            src_uri,
        )
        is_copied = get_store_calls(spark, src_uri).copied_to(
            get_store_calls(spark, self.root)
        )
        self.paths: DataFrame = materialize(
            _with_target(files, self.root).filter(is_copied).select("path")
        )


@dataclass
class CleaningIngest:
    """An :class:`IngestJob` on a working copy, whose files are deleted or archived after ingestion.

    Archived files keep their full relative path under ``archive_root``, which must be on the same file
    system. A file modified after it was listed is left in place, since its new content was not ingested.
    """

    copy: WorkingCopy
    job: IngestJob
    mode: str = "delete"
    archive_root: str | None = None

    def __post_init__(self) -> None:
        spark = self.job.spark
        if self.mode not in ("delete", "archive"):
            raise ValueError(
                f"The cleanup mode is delete or archive, not {self.mode!r}."
            )
        if [Folder(spark, source.root).uri for source in self.job.sources] != [
            self.copy.root
        ]:
            raise ValueError(
                "Only a job whose one source is the working copy can be cleaned up after."
            )
        if self.mode == "archive" and not self.archive_root:
            raise ValueError("Archiving needs an archive root.")
        self.archive_root = (
            Folder(spark, self.archive_root).uri if self.mode == "archive" else None
        )
        if self.archive_root and store_address(self.archive_root) != store_address(
            self.copy.root
        ):
            raise ValueError(
                "The archive root must be on the same file system as the working copy."
            )
        if self.archive_root and self._source_reaches(self.archive_root):
            raise ValueError(
                "The source's template matches the archive root; archived files would be read again."
            )

    def _source_reaches(self, folder: str) -> bool:
        if not f"{folder}/".startswith(f"{self.copy.root}/"):
            return False
        scheme = self.job.sources[0].scheme
        segments = folder[len(self.copy.root) :].split("/")[1:]
        patterns = (
            [scheme.template]
            if hasattr(scheme, "template")
            else scheme.patterns(self.job.clock())
        )
        return any(
            all(
                re.fullmatch(templates.to_regex(glob), segment)
                for glob, segment in zip(expanded.split("/"), segments)
            )
            for pattern in patterns
            for expanded in templates.expand_braces(pattern)
        )

    def run(self) -> None:
        """Ingest new files, then clean up the files of all committed batches, including those of earlier runs."""
        spark = self.job.spark
        source = self.job.sources[0]
        if source.sink_logs(spark, self.job.clock()) or Folder(
            spark, self.copy.root
        ).exists(listing.SINK_LOG):
            raise ValueError(SINK_CLEANUP_ERROR)
        try:
            self.job.run()
        finally:
            self.clean()

    def clean(self) -> int:
        """Clean up the files of committed batches and return how many were cleaned. This is idempotent.

        Raises ``OSError`` if a file cannot be deleted or archived; the next call retries the same batches.
        """
        checkpoint = Folder(self.job.spark, self.job.checkpoint)
        file_log = self.job.recorded
        cleaned_position = (checkpoint.latest(_PROGRESS) or {"position": []})[
            "position"
        ]
        committed_position = file_log.committed_position()
        if committed_position == cleaned_position:
            return 0
        removals = self._removals(file_log.files(cleaned_position, committed_position))
        n_cleaned, failed_path = removals.selectExpr(
            "count_if(is_gone)", "min(path) FILTER (WHERE NOT is_gone)"
        ).first()
        if failed_path is not None:
            raise OSError(
                f"Could not {self.mode} some files of {self.copy.root}, such as {failed_path}."
            )
        checkpoint.publish(_PROGRESS, {"position": committed_position})
        return n_cleaned

    def _removals(self, ingested: DataFrame) -> DataFrame:
        """Remove the copy's unchanged files when evaluated. ``is_gone`` is null if the archived file differs."""
        fs_ops = get_store_calls(self.job.spark, self.copy.root)
        copied_files = ingested.join(
            never_broadcast(self.copy.paths), "path", "left_semi"
        )
        files = listing.repartition_for_io(
            copied_files.select("path", F.unix_millis("modified_at").alias("logged_ms"))
        )
        files = listing.with_uri(files, self.copy.root).withColumn(
            "found", F.when(fs_ops.exists, fs_ops.entries)
        )
        unchanged = files.filter(
            "exists(found, entry -> entry.uri = uri AND entry.modified_ms = logged_ms)"
        )
        # Another attempt of the same task may have removed the file first.
        is_removed = fs_ops.deleted | ~fs_ops.exists
        if self.archive_root:
            unchanged = _with_target(unchanged, self.archive_root)
            # Object stores move by copying and then deleting, so a task that failed in between leaves both files.
            is_removed = F.when(
                ~fs_ops.target_exists, fs_ops.moved | ~fs_ops.exists
            ).when(fs_ops.equals_target, is_removed)
        return unchanged.select("path", is_removed.alias("is_gone"))

    def places(self) -> DataFrame:
        """Return the current location of each copied file: ``place`` is source, archive or deleted."""
        existing = listing.filter_existing_paths(
            self.copy.paths, self.copy.root
        ).withColumn("place", F.lit("source"))
        if self.archive_root:
            archived = listing.filter_existing_paths(self.copy.paths, self.archive_root)
            existing = existing.unionAll(archived.withColumn("place", F.lit("archive")))
        return materialize(
            self.copy.paths.join(never_broadcast(existing), "path", "left").fillna(
                "deleted", "place"
            )
        )

    def row_counts(self) -> DataFrame:
        """Return :meth:`places` with each file's output row count, ``n_rows``, to verify that all were ingested."""
        return with_row_counts(self.places(), self.job.output())

    def line_counts(self) -> DataFrame:
        """Return ``path, place, n_lines`` for the remaining text files, to verify that no data was lost."""
        locations = self.places()
        roots = {
            "source": self.copy.root,
            "archive": self.archive_root or self.copy.root,
        }
        source_counts, archive_counts = (
            listing.count_lines(
                locations.filter(F.col("place") == location), root
            ).withColumn("place", F.lit(location))
            for location, root in roots.items()
        )
        return source_counts.unionAll(archive_counts).select("path", "place", "n_lines")


def _with_target(files: DataFrame, root: str) -> DataFrame:
    return files.withColumn("target", F.concat(F.lit(f"{root}/"), "path"))
