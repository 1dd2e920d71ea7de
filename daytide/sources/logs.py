"""Read Spark's metadata logs as DataFrames: checkpoint source logs and file sink commit logs."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daytide.functions.paths import file_name, relative_log_path
from daytide.plans import templates
from daytide.session import empty_frame, never_broadcast
from daytide.sources import listing
from daytide.sources.files import FileSource
from daytide.sources.manifests import resolve_logged_file
from daytide.sources.packs import expand_packs
from daytide.sources.storage import Folder, Journal, new_attempt_id

_LOG_NAME = r"(\d+)(?:\.compact)?"
_ENTRY_SCHEMA = "path string, timestamp long, batchId long"
_SOURCE_ENTRY_SCHEMA = f"{_ENTRY_SCHEMA}, source int"
_HISTORY = "history"
_OFFSET_RANGE_SCHEMA = pa.schema(
    [
        ("batch_id", pa.int64()),
        ("after", pa.list_(pa.int64())),
        ("through", pa.list_(pa.int64())),
    ]
)


class Checkpoint:
    """The checkpoint of a stream over one :class:`FileSource`. Files written by Spark are never modified.

    Each Spark source in the stream assigns an offset to every group of files it emits. A checkpoint position
    is the list of those offsets, with -1 for a source that has consumed nothing. Spark retains every file
    entry, but only the positions of recent batches; :meth:`index_batches` persists them all.
    """

    def __init__(self, spark: SparkSession, path: str, source: FileSource) -> None:
        self._spark = spark
        self._source = source
        self._folder = Folder(spark, path)
        self._index = Journal(self._folder, "batches")

    def require(self) -> None:
        if not self._folder.exists("metadata"):
            raise ValueError(
                f"{self._folder.uri} is not the checkpoint of a stream that has run."
            )

    def query_id(self) -> str:
        return json.loads(self._folder.read("metadata"))["id"]

    def has_active_query(self) -> bool:
        """Return whether an active query in this session is using the checkpoint."""
        query_id = self._folder.exists("metadata") and self.query_id()
        return any(query.id == query_id for query in self._spark.streams.active)

    def position_after(self, batch_id: int) -> list[int] | None:
        """Return the end offsets of ``batch_id``, or ``None`` if they are no longer available."""
        if batch_id < 0:
            return []
        if not self._folder.exists(f"offsets/{batch_id}"):
            return (self._index.get(batch_id) or {}).get("through")
        lines = self._folder.read(f"offsets/{batch_id}").splitlines()[2:]
        return [
            int(match[1]) if (match := re.search(r'"logOffset":(\d+)', line)) else -1
            for line in lines
        ]

    def last_begun_batch(self) -> int:
        return max(self._logged("offsets"), default=-1)

    def last_committed_batch(self) -> int:
        return max(self._logged("commits"), default=-1)

    def committed_position(self) -> list[int]:
        """Return the end offsets of the last batch committed to the sink."""
        return self.position_after(self.last_committed_batch())

    def recorded_position(self) -> list[int]:
        """Return the latest source log offsets, which the stream will reach once pending work completes."""
        source_ids = range(max(self._logged("sources"), default=-1) + 1)
        return [
            max(self._logged(f"sources/{source_id}"), default=-1)
            for source_id in source_ids
        ]

    def ends_with(self, entry: str) -> bool:
        """Return whether the latest log file of any source contains this manifest entry."""
        name = json.loads(entry)["path"].rpartition("/")[2]
        logs = {
            log: self._logged(log)
            for log in (f"sources/{source_id}" for source_id in self._logged("sources"))
        }
        return any(
            f'/{name}"' in self._folder.read(f"{log}/{files[max(files)]}")
            for log, files in logs.items()
            if files
        )

    def batch_times(self, batch_id: int) -> tuple[int, int] | None:
        """Return the start and commit times of a recent batch, in epoch milliseconds."""
        logs = f"offsets/{batch_id}", f"commits/{batch_id}"
        return (
            tuple(map(self._folder.modified_ms, logs))
            if all(map(self._folder.exists, logs))
            else None
        )

    def _logged(self, log: str) -> dict[int, str]:
        return {
            int(match[1]): name
            for name in self._folder.names(log)
            if (match := re.fullmatch(_LOG_NAME, name))
        }

    def index_batches(self) -> None:
        """Persist each batch's offset range before Spark purges it."""
        for offset_range in self._unindexed():
            self._index.add(offset_range["batch_id"], offset_range)

    def _unindexed(self) -> list[dict]:
        last_indexed = self._index.last()
        return [
            {
                "batch_id": batch_id,
                "after": self.position_after(batch_id - 1),
                "through": self.position_after(batch_id),
            }
            for batch_id in sorted(self._logged("offsets"))
            if batch_id > last_indexed
        ]

    def log_bytes(self) -> int:
        """Return the size of the compacted source logs, which the driver loads on start and rewrites periodically."""
        logs = (f"sources/{source_id}" for source_id in self._logged("sources"))
        return sum(
            self._folder.size(f"{log}/{last}.compact")
            for log in logs
            for last in self._compactions(log)[-1:]
        )

    def _compactions(self, log: str) -> list[int]:
        return sorted(
            offset
            for offset, name in self._logged(log).items()
            if name.endswith(".compact")
        )

    def shorten_logs(self) -> None:
        """Archive past file entries to a table and reset Spark's source logs to empty.

        The sources lose track of seen files, so only use this on a stopped, manifest-driven stream with every
        batch committed. Spark reads a log from its latest compact file, so this appends an empty one. The stream
        keeps its state and advances past the added offsets in one empty batch.
        """
        position = self.recorded_position()
        history = self._history()
        table = f"{_HISTORY}/entries/{new_attempt_id()}"
        self._between(history["through"], position).write.parquet(
            f"{self._folder.uri}/{table}"
        )
        self._folder.publish(
            _HISTORY, {"through": position, "tables": [*history["tables"], table]}
        )
        conf_interval = int(
            self._spark.conf.get("spark.sql.streaming.fileSource.log.compactInterval")
        )
        for source_id, last_offset in enumerate(position):
            if compactions := self._compactions(log := f"sources/{source_id}"):
                # Spark derives the compaction interval from the last two compact files; it must divide offset + 1.
                first_interval = (
                    compactions[-1] + 1
                    if (compactions[-1] + 1) % conf_interval
                    else conf_interval
                )
                next_compaction = compactions[-1] + (
                    compactions[-1] - compactions[-2]
                    if compactions[1:]
                    else first_interval
                )
                for offset in range(last_offset + 1, next_compaction):
                    self._folder.create(f"{log}/{offset}", "v1")
                self._folder.create(f"{log}/{next_compaction}.compact", "v1")

    def _history(self) -> dict:
        return self._folder.latest(_HISTORY) or {"through": [], "tables": []}

    def entries(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return ``batch_id, path, modified_at`` for the files in a range of committed batches (default: all).

        Raises ``ValueError`` if a batch's offsets were purged, e.g. in a long-running stream run by another program.
        """
        last = (
            self.last_committed_batch()
            if last is None
            else min(last, self.last_committed_batch())
        )
        unindexed = self._spark.createDataFrame(
            pa.Table.from_pylist(self._unindexed(), _OFFSET_RANGE_SCHEMA)
        )
        ranges = (
            self._index.read(
                self._spark, from_arrow_schema(_OFFSET_RANGE_SCHEMA), first, last
            )
            .unionAll(unindexed)
            .distinct()
        )
        ranges = ranges.dropna().where(F.col("batch_id").between(first, last))
        if (n_missing := len(range(max(first, 0), last + 1)) - ranges.count()) > 0:
            raise ValueError(
                f"The checkpoint no longer tells {n_missing} of the batches {first} to {last} apart."
            )

        # Each range covers only a few offsets per source. Exploding them turns the range join into an equi-join.
        bounds = ranges.selectExpr(
            "batch_id", "after", "posexplode(through) AS (source, high)"
        )
        bounds = bounds.withColumn(
            "low", F.expr("coalesce(get(after, source), -1) + 1")
        ).where("low <= high")
        offsets = bounds.selectExpr(
            "batch_id", "source", "explode(sequence(low, high)) AS batchId"
        )
        positions = (
            ([], [])
            if first > last
            else (self.position_after(first - 1) or [], self.position_after(last))
        )
        return self._as_files(
            self._between(*positions).join(offsets, ["source", "batchId"]), "batch_id"
        )

    def batch_files(self, batch_id: int) -> DataFrame:
        return self.files(
            self.position_after(batch_id - 1), self.position_after(batch_id)
        )

    def files(self, after: Sequence[int], through: Sequence[int]) -> DataFrame:
        """Return ``path, modified_at`` for the files logged between two positions, including empty files."""
        return self._as_files(self._between(after, through))

    def _as_files(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        root = Folder(self._spark, self._source.root).uri
        files = entries.select(
            *extra_cols,
            resolve_logged_file(root).alias("file"),
            F.col("path").contains("?").alias("chosen"),
        )
        files = files.select(
            "*",
            relative_log_path(F.col("file.uri"), root).alias("path"),
            "file.modified_at",
        )
        # A stream that does its own listing may have logged files that it then pruned without reading.
        return files.where(F.col("chosen") | self._source.admits(F.col("path"))).drop(
            "file", "chosen"
        )

    def _between(self, after: Sequence[int], through: Sequence[int]) -> DataFrame:
        history, entry_dfs = self._history(), []
        tables = [
            templates.escape(f"{self._folder.uri}/{table}")
            for table in history["tables"]
        ]
        for source_id, (low, high, last_archived) in enumerate(
            zip_longest(after, through, history["through"], fillvalue=-1)
        ):
            if low < min(high, last_archived):
                archived_df = self._spark.read.schema(_SOURCE_ENTRY_SCHEMA).parquet(
                    *tables
                )
                entry_dfs.append(
                    archived_df.where(
                        f"source = {source_id} AND batchId > {low} AND batchId <= {high}"
                    )
                )
            if max(low, last_archived) < high:
                entry_dfs.append(
                    self._entries(source_id, max(low, last_archived), high)
                )
        if not entry_dfs:
            return empty_frame(self._spark, _SOURCE_ENTRY_SCHEMA)
        return expand_packs(reduce(DataFrame.unionAll, entry_dfs), self._folder)

    def _entries(self, source: int, after: int, through: int) -> DataFrame:
        log_files = self._logged(log := f"sources/{source}")
        # A compact file contains all earlier entries, and the earlier log files may have been deleted.
        compactions = self._compactions(log)
        first = max(
            [after + 1, *(offset for offset in compactions if offset <= through)]
        )
        offsets = (
            range(first, through + 1) if first in log_files else [max(compactions)]
        )
        paths = [
            templates.escape(f"{self._folder.uri}/{log}/{log_files[offset]}")
            for offset in offsets
        ]
        entries = (
            self._spark.read.schema(_ENTRY_SCHEMA)
            .json(paths)
            .where(f"batchId > {after} AND batchId <= {through}")
        )
        return entries.withColumn("source", F.lit(source))


def drop_uncommitted_files(files: DataFrame, root: str) -> DataFrame:
    """Drop files that have a ``sink_log`` but are not listed in it."""
    logs = files.select(F.col("sink_log").alias("path")).dropna().distinct()
    committed = files.dropna(subset="sink_log").join(
        never_broadcast(committed_paths(logs, root)), "path", "left_semi"
    )
    return files.where(F.isnull("sink_log")).unionByName(committed)


def sink_log_paths(
    spark: SparkSession, source: FileSource, as_of: datetime
) -> DataFrame:
    """Return the ``path`` of each file committed by streaming sinks in the window's directories."""
    logs = listing.text_frame(spark, "path", source.sink_logs(spark, as_of))
    return committed_paths(logs, Folder(spark, source.root).uri)


def committed_paths(
    logs: DataFrame, root: str, max_batch_id: int | None = None
) -> DataFrame:
    """Return the ``path`` of each file listed in the commit logs at ``path``, across all batches by default.

    Spark's readers cannot read these logs directly. The latest compact file contains all earlier entries.
    """
    batch_id = F.regexp_extract(file_name("path"), rf"\A{_LOG_NAME}\z", 1).try_cast(
        "long"
    )
    log_files = listing.look_up_paths(logs, root).where(
        batch_id.isNotNull() if max_batch_id is None else batch_id <= max_batch_id
    )
    last_compaction = F.max(
        F.when(F.col("path").endswith(".compact"), batch_id).otherwise(0)
    ).over(Window.partitionBy("pattern"))
    lines = listing.read_lines(
        log_files.withColumn("since", last_compaction).where(
            batch_id >= F.col("since")
        ),
        root,
    )
    entries = lines.select(
        F.json_tuple("line", "path", "action").alias("uri", "action")
    )
    return entries.where(F.col("action") == "add").select(
        relative_log_path(F.col("uri"), root).alias("path")
    )
