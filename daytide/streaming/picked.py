"""Read and write rows from files selected by a join, when the selection cannot be expressed as a glob.

Spark plans a scan from an in-memory path list, so paths are passed in bounded slices, with large ones written out by
executor tasks. All slices of a batch are committed atomically, and the slice size never affects the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytide.operators.ordering import with_global_rank
from daytide.plans.templates import escape
from daytide.session import empty_frame, never_broadcast
from daytide.sinks.writers import ERROR, TableSink
from daytide.sources.damage import FILE_NOT_FOUND_MESSAGE, find_corrupt_files
from daytide.sources.files import FileSource
from daytide.sources.listing import filter_existing_paths, text_frame
from daytide.sources.storage import Folder, Scratch, new_attempt_id

FILES_PER_SLICE = 100_000
GONE = "gone"

Consumer = Callable[[DataFrame, DataFrame], None]

log = logging.getLogger(__name__)


def iter_slices(
    entries: DataFrame, scratch: Scratch | None = None
) -> Iterator[DataFrame]:
    """Yield the entries in slices. Entries with the same path share a slice, so each file is read only once."""
    spark = entries.sparkSession
    scratch, attempt_id = scratch or Scratch(spark), new_attempt_id()
    sliced = with_global_rank(entries, ["path"], scratch.keep).withColumn(
        "slice", F.expr(f"place div {FILES_PER_SLICE}")
    )
    sliced.write.partitionBy("slice").parquet(f"{scratch.uri}/{attempt_id}")
    for partition in (
        name for name in scratch.names(attempt_id) if name.startswith("slice=")
    ):
        yield spark.read.schema(entries.schema).parquet(
            escape(f"{scratch.uri}/{attempt_id}/{partition}")
        )


class SelectedFiles:
    """Reads each file in a table of entries once, and emits its rows for each entry with that entry's ``tags``.

    A missing file produces no rows and is marked ``gone``, unless ``ignoreMissingFiles`` is false. With
    ``quarantine``, corrupt files are skipped too, and both missing and corrupt files get an ``error``.
    """

    def __init__(
        self, source: FileSource, tags: Sequence[str] = (), quarantine: bool = False
    ) -> None:
        self._tags, self._quarantine = tags, quarantine
        self._may_vanish = quarantine or source.options.flag("ignoreMissingFiles", True)
        # Otherwise Spark would skip missing files without reporting which ones.
        self._source = source.with_options(ignoreMissingFiles=False)

    def shapes(self, entries: DataFrame) -> tuple[StructType, StructType]:
        """Return the schemas of the rows and files DataFrames passed to a consumer."""
        rows = self._source.read_files(entries.sparkSession, [])
        return tuple(df.schema for df in self._tagged(entries, rows, {}))

    def feed(self, consumer: Consumer, entries: DataFrame, n_entries: int) -> None:
        """Call ``consumer(rows, files)``, retrying without any files that fail. ``consumer`` must be idempotent."""
        if n_entries <= FILES_PER_SLICE:
            return self._despite_faults(consumer, entries, n_entries)
        spark, staged_uris = entries.sparkSession, []
        with Scratch(spark) as scratch:

            def stage_slice(rows: DataFrame, files: DataFrame) -> None:
                # Use a separate folder per attempt, since a failed attempt may leave partial output.
                attempt_uri = f"{scratch.uri}/{new_attempt_id()}"
                rows.write.parquet(f"{attempt_uri}/rows")
                files.write.parquet(f"{attempt_uri}/files")
                staged_uris.append(escape(attempt_uri))

            def read_staged(name: str, schema: StructType) -> DataFrame:
                return spark.read.schema(schema).parquet(
                    *(f"{attempt_uri}/{name}" for attempt_uri in staged_uris)
                )

            for slice_df in iter_slices(entries, scratch):
                self._despite_faults(stage_slice, slice_df, slice_df.count())
            consumer(*map(read_staged, ("rows", "files"), self.shapes(entries)))

    def _despite_faults(
        self, consumer: Consumer, entries: DataFrame, n_entries: int
    ) -> None:
        """Run ``consumer``, checking for bad files only on failure. Retry without them, or re-raise if none exist."""
        paths, errors = entries.select("path"), {}
        while True:
            try:
                return consumer(
                    *self._tagged(
                        entries, self._source.read_named(paths, n_entries), errors
                    )
                )
            except (PySparkException, Py4JJavaError):
                if not (failed := self._faults(paths.distinct())):
                    raise
            log.warning(
                "%d files are gone or cannot be read, and are set aside, such as %s.",
                len(failed),
                min(failed),
            )
            errors = errors | failed
            paths = entries.select("path").join(
                text_frame(entries.sparkSession, "path", [*errors]), "path", "anti"
            )

    def _faults(self, paths: DataFrame) -> dict[str, str]:
        if self._may_vanish:
            existing = filter_existing_paths(
                paths, Folder(paths.sparkSession, self._source.root).uri
            )
            if (
                missing := paths.join(never_broadcast(existing), "path", "left_anti")
                .toArrow()["path"]
                .to_pylist()
            ):
                return dict.fromkeys(missing, FILE_NOT_FOUND_MESSAGE)
        return (
            dict(find_corrupt_files(paths, self._source).collect())
            if self._quarantine
            else {}
        )

    def _tagged(
        self, entries: DataFrame, rows: DataFrame, errors: dict[str, str]
    ) -> tuple[DataFrame, DataFrame]:
        spark = entries.sparkSession
        if errors:
            errors_df = spark.createDataFrame(
                pa.table({"path": list(errors), ERROR: list(errors.values())})
            )
            files = entries.join(errors_df, "path", "left").select(
                *entries.columns, ERROR
            )
        else:
            files = entries.withColumn(ERROR, F.lit(None).cast("string"))
        files = files.withColumn(GONE, F.col(ERROR).eqNullSafe(FILE_NOT_FOUND_MESSAGE))
        files = files if self._quarantine else files.drop(ERROR)
        if not self._tags:
            return rows, files
        # Slices are bounded in size, so broadcast the entries to avoid shuffling the rows.
        tags_df = F.broadcast(entries.select("path", *self._tags))
        return (
            rows.withColumnsRenamed({tag: f"record_{tag}" for tag in self._tags}).join(
                tags_df, "path"
            ),
            files,
        )


class SelectedFilesWriter:
    """Appends batches of :class:`SelectedFiles` to a sink. ``schema`` is the schema of their entries."""

    def __init__(
        self,
        spark: SparkSession,
        source: FileSource,
        sink: TableSink,
        schema: StructType,
        tags: Sequence[str] = (),
        quarantine: bool = False,
    ) -> None:
        self._sink = sink
        self._files = SelectedFiles(source, tags, quarantine)
        row_schema, file_schema = self._files.shapes(empty_frame(spark, schema))
        sink.prepare(
            spark,
            empty_frame(spark, row_schema)
            .withColumn("run_at", F.current_timestamp())
            .schema,
            file_schema,
        )

    def write(
        self,
        batch_id: int,
        entries: DataFrame,
        at: datetime,
        n_entries: int | None = None,
    ) -> int:
        """Commit materialized entries as one batch and return their count. No batch is written if there are none.

        ``batch_id`` must have been the next ID when the entries were selected; a concurrent commit fails the write.
        """

        def commit(rows: DataFrame, files: DataFrame) -> None:
            self._sink.write(
                batch_id,
                at,
                rows.withColumn("run_at", F.lit(at)),
                files,
                first_time=True,
            )

        if n_entries := entries.count() if n_entries is None else n_entries:
            self._files.feed(commit, entries, n_entries)
        return n_entries
