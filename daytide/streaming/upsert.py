"""Upsert change files into a table of current assets, handling late, duplicate and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.sinks.writers import Batch, TableSink
from daytide.sources.files import FileSource
from daytide.streaming.ledger import CommitLog, LedgerIngest, committed_ingest

LATEST_CHANGES = "winners"
REJECTED = "rejected"

_PRECEDENCE_COLUMNS = ("version", "file_id", "row_no")
_VALUE_COLUMNS = ("changed_at", "host", "owner", "tier")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per asset. Deletes are kept as tombstones so an older put cannot restore it."""
    other_columns = [
        name
        for name in changes.columns
        if name not in ("asset_id", *_PRECEDENCE_COLUMNS)
    ]
    latest_df = changes.groupBy("asset_id").agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS, *other_columns)).alias("winner")
    )
    return latest_df.select("asset_id", "winner.*")


def merge_changes(batch: Batch) -> dict[str, DataFrame]:
    """Return the latest valid change for each asset in the batch, along with the rejected changes."""
    changes = batch.reuse(batch.rows)
    op = F.lower("op")
    is_valid = (
        F.col("asset_id").isNotNull()
        & F.col("version").isNotNull()
        & op.isNotNull()
        & op.isin("put", "delete")
    )
    valid_df = changes.filter(is_valid).select(
        "asset_id", *_PRECEDENCE_COLUMNS, op.alias("op"), *_VALUE_COLUMNS
    )
    return {
        LATEST_CHANGES: winning_changes(valid_df),
        REJECTED: changes.filter(~is_valid),
    }


def asset_upsert_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    commit_log: CommitLog | None = None,
    clock: Clock = utc_now,
) -> LedgerIngest:
    """Build a job that upserts each run's committed change files into the target table.

    Each batch writes only the assets it changes. These are compacted into the table every few batches.
    """
    sink = TableSink(output, merge_changes, merge={LATEST_CHANGES: winning_changes})
    return committed_ingest(spark, source, sink, commit_log, clock)


def current_assets(job: LedgerIngest) -> DataFrame:
    return (
        winning_changes(job.output(LATEST_CHANGES))
        .filter(F.col("op") == "put")
        .select("asset_id", "version", *_VALUE_COLUMNS)
    )
