"""Sessionize each account's sign-ins across files, days and batches.

Late data is always accepted, so sessions are never finalized, and a session window would keep all
of them in state and rewrite them in every batch. Instead, events are grouped into time buckets the
size of the session gap. An account's rows in one bucket always belong to the same session, so a
batch only appends one partial session per account and bucket. The cost of a batch does not grow
with history, and high-volume accounts produce no more rows per bucket than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.functions.times import MICROS_PER_SECOND, time_bucket
from daytide.session import new_work_folder
from daytide.sinks.writers import Batch, TableSink
from daytide.sources.catalog import Catalog
from daytide.sources.files import FileSource
from daytide.streaming.ingest import IngestJob

GAP_SECONDS = 30 * 60
PARTIAL_SESSIONS = "pieces"


def _merge(partial_sessions: DataFrame, *keys: str) -> DataFrame:
    return partial_sessions.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_rows").alias("n_rows"),
    )


def build_partial_sessions(
    signins: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    bucketed_df = signins.dropna(subset=["account", "event_time"]).select(
        "account",
        time_bucket("event_time", gap_seconds).alias("slot"),
        F.col("event_time").alias("first_at"),
        F.col("event_time").alias("last_at"),
        F.lit(1).alias("n_rows"),
    )
    return _merge(bucketed_df, "account", "slot")


def merge_partial_sessions(
    partial_sessions: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions across batches. A gap of exactly ``gap_seconds`` continues the session."""
    account_window = Window.partitionBy("account").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(account_window)
    )
    buckets_df = _merge(partial_sessions, "account", "slot").withColumn(
        "begins", gap_micros > gap_seconds * MICROS_PER_SECOND
    )
    sessionized_df = buckets_df.withColumn(
        "session", F.count_if("begins").over(account_window)
    )
    return _merge(sessionized_df, "account", "session").drop("session")


def session_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    gap_seconds: int = GAP_SECONDS,
    clock: Clock = utc_now,
) -> IngestJob:
    def aggregate_batch(batch: Batch) -> dict[str, DataFrame]:
        return {PARTIAL_SESSIONS: build_partial_sessions(batch.rows, gap_seconds)}

    def select_session_columns(signins: DataFrame) -> DataFrame:
        return signins.select("account", "event_time")

    return IngestJob(
        spark,
        source,
        TableSink(output, aggregate_batch),
        checkpoint,
        select_session_columns,
        clock,
    )


def current_sessions(job: IngestJob, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return all sessions, including open ones. ``gap_seconds`` must be at least the job's gap."""
    return merge_partial_sessions(job.output(PARTIAL_SESSIONS), gap_seconds)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the catalog's sign-ins through :func:`session_job`."""
    work_dir = new_work_folder(spark, "sessions")
    job = session_job(
        spark,
        Catalog(spark, folder).source("signin_rows"),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )
    job.run()
    return current_sessions(job)
