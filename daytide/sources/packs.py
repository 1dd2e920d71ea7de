"""Pass a batch of many files to a stream as a single entry, so the driver never holds the full file list.

Spark's file source keeps several copies of each path of a batch in memory, and retains it in the checkpoint
forever. A pack stages the batch's rows instead. The source files are read in bounded chunks and compacted into a
few Parquet files that live as long as the batch. The stream sees only the pack's folder, whose commit log lists
those Parquet files. A sidecar table records the batch's original source files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.plans.templates import escape
from daytide.session import task_slots, tune_session
from daytide.sources import manifests
from daytide.sources.files import FileSource
from daytide.sources.listing import SINK_LOG, list_patterns, look_up_paths
from daytide.sources.storage import Folder, Scratch

FILES_PER_SLICE = 50_000

_PACKS = "packs"
_RECORD = "files"
_MARK = "?packed"
_TASKS_PER_SLOT = 2
_BYTES_PER_TASK = 1 << 27


class Pack:
    """One attempt to stage batch ``batch_id`` under ``home``. Each attempt reads the files' current contents."""

    def __init__(self, spark: SparkSession, home: Folder, batch_id: int) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{home.uri}/{_PACKS}/{batch_id}")
        self._rows = Scratch(spark, self._folder.uri)
        self.batch_id = batch_id
        self.entry = manifests.build_manifest_entry(
            quote(self._folder.uri, safe="/:@") + _MARK, batch_id
        )

    def fill(self, source: FileSource, files: DataFrame) -> None:
        """Stage the rows of ``files`` (``path, modified_at, size_bytes``), skipping files that no longer exist."""
        spark = self._spark
        root = Folder(self._spark, source.root).uri
        self._record(files, root)
        n_files, n_bytes = files.selectExpr("count(*)", "sum(size_bytes)").first()
        n_slices = -(-n_files // FILES_PER_SLICE)
        n_tasks = max(
            _TASKS_PER_SLOT * task_slots(spark), n_bytes // (n_slices * _BYTES_PER_TASK)
        )
        existing_files = look_up_paths(files, root).filter("path = pattern")
        for slice_id, manifest in enumerate(
            manifests.write_manifests(existing_files, root, self._rows, n_slices)
        ):
            # Write one file per task to preserve the order in which the task read its rows.
            writer = (
                source.read_manifest(spark, manifest)
                .coalesce(n_tasks)
                .write.option("maxRecordsPerFile", 0)
            )
            writer.parquet(f"{self._rows.uri}/rows/{slice_id}")
        staged_files = list_patterns(spark, ["rows/*"], self._rows.uri)
        logs = [
            Folder(spark, log)
            for log in manifests.write_manifests(
                staged_files, self._rows.uri, self._rows
            )
        ]
        # A compacted log file supersedes those written by earlier attempts.
        compact_file = f"{SINK_LOG}/{len(self._folder.names(SINK_LOG))}.compact"
        self._folder.create(
            compact_file, logs[0].read(f"{SINK_LOG}/0") if logs else "v1"
        )

    def _record(self, files: DataFrame, root: str) -> None:
        if not self._folder.exists(success_marker := f"{_RECORD}/_complete"):
            file_uri = F.concat(
                manifests.encoded_uri(root),
                F.lit("?modified="),
                F.unix_millis("modified_at"),
            )
            pack_files = files.select(
                _relative_pack_path(F.lit(self._folder.uri)).alias("pack"),
                file_uri.alias("file"),
            )
            pack_files.write.parquet(f"{self._folder.uri}/{_RECORD}", mode="append")
            self._folder.create(success_marker)

    def remove_rows(self) -> None:
        self._rows.remove()


def stream_packs(
    spark: SparkSession, source: FileSource, folders: Sequence[str]
) -> DataFrame:
    """Stream the source's rows from the packs added to each folder's manifest."""
    tune_session(spark)
    schema = source.read_files(spark, []).schema
    options = {
        **manifests.STREAM_OPTIONS,
        "ignoreMissingFiles": False,
        "ignoreCorruptFiles": False,
    }
    return reduce(
        DataFrame.unionAll,
        (spark.readStream.load(path, "parquet", schema, **options) for path in folders),
    )


def expand_packs(entries: DataFrame, checkpoint: Folder) -> DataFrame:
    """Expand each pack entry in a checkpoint log into one entry per source file ``path``."""
    if not any(
        checkpoint.exists(f"relays/{relay}/{_PACKS}")
        for relay in checkpoint.names("relays")
    ):
        return entries
    is_pack = F.col("path").endswith(_MARK)
    packs = entries.filter(is_pack).withColumn(
        "pack", _relative_pack_path(F.substring_index("path", "?", 1))
    )
    table_paths = [
        escape(f"{checkpoint.uri}/{row.pack}/{_RECORD}")
        for row in packs.select("pack").collect()
    ]
    if not table_paths:
        return entries
    # Deduplicate, since an interrupted attempt may have written the file list without its success marker.
    files = (
        entries.sparkSession.read.schema("pack string, file string")
        .parquet(*table_paths)
        .distinct()
    )
    expanded = files.join(F.broadcast(packs), "pack").withColumn("path", F.col("file"))
    return entries.filter(~is_pack).unionAll(expanded.select(entries.columns))


def _relative_pack_path(folder: Column) -> Column:
    """Return a pack's folder path relative to its checkpoint."""
    return F.substring_index(folder, "/", -4)
