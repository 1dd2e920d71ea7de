"""A table of per-batch metrics for a running stream, collected as each batch is written.

The metrics are aggregates that Spark observes while writing to the sink, so no data is read twice. A listener
stores them by batch ID, and each ID can be written only once.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryListener
from pyspark.sql.types import StructType

from daytide.plans.templates import escape
from daytide.session import as_schema, empty_frame
from daytide.sinks.writers import EXACT_TIMES, FolderSink
from daytide.sources.listing import SINK_LOG, text_frame
from daytide.sources.logs import Checkpoint, committed_paths
from daytide.sources.storage import Folder, Journal

_BATCH_INFO_SCHEMA = "batch_id long, polled_at timestamp, duration_ms long"
_EVENT_SECONDS = 10.0


@dataclass(frozen=True)
class BatchMetrics:
    """A metrics table stored under ``root``. Pass it to an ``IngestJob`` that writes to a ``FolderSink``.

    Each batch gets a row with ``batch_id, polled_at, duration_ms, n_rows`` and the custom metrics in ``figures``.
    These are SQL aggregates over the batch's output rows, such as ``{"last_event": "max(event_time)"}``.
    """

    root: str
    figures: Mapping[str, str] = field(default_factory=dict)

    def aggregates(self) -> list[Column]:
        return [
            F.expr(expr).alias(name)
            for name, expr in {"n_rows": "count(*)", **self.figures}.items()
        ]

    def read(self, spark: SparkSession, since_batch: int = 0) -> DataFrame:
        folder = Folder(spark, self.root)
        if (schema_json := folder.latest("_schemas")) is None:
            raise KeyError(f"No job has measured anything into {folder.uri}.")
        metrics_df = Journal(folder, "batches").read(
            spark, StructType.fromJson(schema_json), since_batch
        )
        return metrics_df.filter(F.col("batch_id") >= since_batch)


def event_time_metrics(root: str, event_time_col: str = "event_time") -> BatchMetrics:
    """Create metrics for detecting producer lag and null event times."""
    templates = {
        "n_untimed": "count_if({} IS NULL)",
        "first_event": "min({})",
        "last_event": "max({})",
    }
    return BatchMetrics(
        root,
        {name: template.format(event_time_col) for name, template in templates.items()},
    )


class MetricsRecorder(StreamingQueryListener):
    """Populates a :class:`BatchMetrics` table during one query run. The caller must keep ``polled_at`` up to date."""

    def __init__(
        self,
        spark: SparkSession,
        metrics: BatchMetrics,
        sink: FolderSink,
        polled_at: datetime,
    ) -> None:
        self._spark = spark
        self._metrics = metrics
        self._sink = sink
        self.polled_at = polled_at
        self._folder = Folder(spark, metrics.root)
        self._rows = Journal(self._folder, "batches")
        self._stored = threading.Condition()
        self._name, self._complete_through = (
            f"metrics-{uuid.uuid4().hex}",
            self._rows.last(),
        )

    def observe(self, df: DataFrame, checkpoint: Checkpoint) -> DataFrame:
        """Return ``df`` with observed metrics attached. Call this before starting the query.

        A new metrics table starts at the job's next batch. An existing one is first backfilled with missing batches.
        """
        self._written = df.schema
        self._folder.claim("_first_batch", str(checkpoint.last_committed_batch() + 1))
        self._complete_through = max(
            self._complete_through, int(self._folder.read("_first_batch")) - 1
        )
        agg_schema = (
            empty_frame(self._spark, df.schema).agg(*self._metrics.aggregates()).schema
        )
        if (
            schema_json := StructType(
                [*as_schema(_BATCH_INFO_SCHEMA), *agg_schema]
            ).jsonValue()
        ) != self._folder.latest("_schemas"):
            self._folder.publish("_schemas", schema_json)
        self.complete(checkpoint, listening=False)
        return df.observe(self._name, self._as_json())

    def _as_json(self) -> Column:
        return F.to_json(F.struct(*self._metrics.aggregates()), EXACT_TIMES).alias(
            "figures"
        )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if "addBatch" in progress.durationMs and (
            observed := progress.observedMetrics.get(self._name)
        ):
            self._store(
                progress.batchId,
                self.polled_at,
                progress.batchDuration,
                observed["figures"],
            )

    def onQueryStarted(self, event: object) -> None:
        """No-op: there are no metrics to record yet."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: :meth:`complete` handles any batch that was not reported before termination."""

    def _store(
        self,
        batch_id: int,
        polled_at: datetime | None,
        duration_ms: int | None,
        metrics_json: str,
    ) -> None:
        metadata = {
            "batch_id": batch_id,
            "polled_at": polled_at and polled_at.isoformat(),
            "duration_ms": duration_ms,
        }
        with self._stored:
            self._rows.add(batch_id, metadata | json.loads(metrics_json))
            self._stored.notify_all()

    def complete(self, checkpoint: Checkpoint, listening: bool = True) -> None:
        """Block until every committed batch has a metrics row.

        A process that crashes right after a commit misses that batch's progress event. Metrics are recomputed
        for that batch only, using the files the sink committed for it and the timestamps in the checkpoint.
        """
        for batch_id in range(
            self._complete_through + 1, checkpoint.last_committed_batch() + 1
        ):
            with self._stored:
                was_reported = self._stored.wait_for(
                    lambda: batch_id in self._rows, _EVENT_SECONDS * listening
                )
            if not was_reported:
                metrics_json = self._output_of(batch_id).agg(self._as_json()).first()[0]
                start_ms, end_ms = checkpoint.batch_times(batch_id) or (None, None)
                started_at = start_ms and datetime.fromtimestamp(start_ms / 1000, UTC)
                self._store(
                    batch_id,
                    started_at,
                    start_ms and max(end_ms - start_ms, 0),
                    metrics_json,
                )
            self._complete_through = batch_id

    def _output_of(self, batch_id: int) -> DataFrame:
        root = Folder(self._spark, self._sink.path).uri
        log_df = text_frame(self._spark, "path", [SINK_LOG])
        batch_files = committed_paths(log_df, root, batch_id).exceptAll(
            committed_paths(log_df, root, batch_id - 1)
        )
        if not (
            paths := [
                escape(f"{root}/{path}")
                for path in batch_files.toArrow()["path"].to_pylist()
            ]
        ):
            return empty_frame(self._spark, self._written)
        return self._spark.read.load(
            paths,
            self._sink.format,
            self._written,
            **self._sink.all_options(),
            basePath=root,
        )
