"""Deduplicate events that producers resend in other files and on other days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.sinks.writers import ROWS, Batch, TableSink
from daytide.sources.files import FileSource
from daytide.streaming.ingest import IngestJob

WITHOUT_KEY = "without_key"


def first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    """Return the first row for each key in a stream. The state store holds only keys, never whole rows.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be shuffled
    to one task. To limit this skew, each Arrow batch of a few thousand rows is first reduced to one row per
    key, which needs neither state nor a shuffle. Keys may be struct columns, such as a window.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(batch.select(list(keys))).flatten()
            indexed = key_table.append_column("_row", pa.array(np.arange(len(batch))))
            first_indices = indexed.group_by(
                key_table.column_names, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(np.sort(first_indices["_row_min"].to_numpy()))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def dedup_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    key: str = "event_id",
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that appends the first row for each key to ``rows``, and rows with a null key to ``without_key``.

    Keys stay in state for the lifetime of the checkpoint, regardless of their date or event time.
    """
    has_key = F.col(key).isNotNull()

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_occurrences(df.filter(has_key), key).unionByName(
            df.filter(~has_key)
        )

    def route_batch(batch: Batch) -> dict[str, DataFrame]:
        df = batch.reuse(batch.rows)
        return {ROWS: df.filter(has_key), WITHOUT_KEY: df.filter(~has_key)}

    return IngestJob(
        spark, source, TableSink(output, route_batch), checkpoint, deduplicate, clock
    )
