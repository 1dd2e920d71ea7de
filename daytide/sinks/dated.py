"""A file sink that rolls over to a new folder daily, so downstream jobs can read it with a sliding window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytide.clock import date_in_timezone, parse_zone
from daytide.plans import templates
from daytide.plans.windows import DEFAULT_TIME_ZONE
from daytide.session import empty_frame
from daytide.sinks.writers import FolderSink
from daytide.sources.listing import SINK_LOG
from daytide.sources.storage import Folder

_CURRENT_DAY = "sink-day"


@dataclass
class DatedFolderSink(FolderSink):
    """A file sink whose ``path`` template, such as ``out/{YYYY}/{MM}/{DD}``, is rendered with the write date.

    Each daily folder has its own commit log, which any Spark reader honours. Unlike the log of a single
    output folder, these logs do not grow over the lifetime of the stream.
    """

    time_zone: str = DEFAULT_TIME_ZONE

    def __post_init__(self) -> None:
        templates.validate_template(self.path)
        parse_zone(self.time_zone)

    def position(self, at: datetime) -> date:
        return date_in_timezone(at, self.time_zone)

    def _in_folder(self, folder: str) -> FolderSink:
        return FolderSink(folder, self.format, self.partition_by, self.options)

    def _log_of(self, spark: SparkSession, day: date) -> Folder:
        return Folder(spark, f"{templates.render(self.path, day)}/{SINK_LOG}")

    def for_run(
        self, spark: SparkSession, checkpoint: str, next_batch_id: int, at: datetime
    ) -> FolderSink:
        """Return the sink for the date of ``at``. Earlier days are never reopened, even if the clock moves back."""
        checkpoint_folder = Folder(spark, checkpoint)
        day = self.position(at)
        prev_day = (
            state := checkpoint_folder.latest(_CURRENT_DAY)
        ) and date.fromisoformat(state["day"])
        if not prev_day or prev_day < day:
            # The previous run may have stopped after the sink commit but before the checkpoint commit.
            if prev_day and {str(next_batch_id), f"{next_batch_id}.compact"} & set(
                self._log_of(spark, prev_day).names()
            ):
                next_batch_id += 1
            _log_empty_batches(spark, self._log_of(spark, day), next_batch_id)
            checkpoint_folder.publish(_CURRENT_DAY, {"day": str(day)})
        return self._in_folder(templates.render(self.path, max(day, prev_day or day)))

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the committed rows from all daily folders."""
        parent = templates.literal_prefix_folder(self.path)
        root = Folder(spark, parent or ".")
        day_glob = templates.to_wildcard_glob(self.path[len(parent) :].lstrip("/"))
        logs = root.folders_matching(f"{root.uri}/{day_glob}/{SINK_LOG}")
        daily_dfs = [
            self._in_folder(f"{root.uri}/{log.removesuffix(SINK_LOG)}").read(
                spark, schema
            )
            for log in logs
        ]
        return (
            reduce(DataFrame.unionByName, daily_dfs)
            if daily_dfs
            else empty_frame(spark, schema or StructType())
        )


def _log_empty_batches(spark: SparkSession, log: Folder, next_batch_id: int) -> None:
    """Backfill empty commit log entries for batches written to other folders.

    Spark requires the log to have no gaps since its last compaction.
    """
    interval = int(spark.conf.get("spark.sql.streaming.fileSink.log.compactInterval"))
    for batch_id in range(
        max(next_batch_id // interval * interval - 1, 0), next_batch_id
    ):
        log.claim(
            f"{batch_id}.compact" if (batch_id + 1) % interval == 0 else str(batch_id),
            "v1",
        )
