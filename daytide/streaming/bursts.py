"""Alert when an account has many failed sign-ins within a ten-minute sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.session import new_work_folder
from daytide.sinks.writers import TableSink
from daytide.sources.catalog import Catalog
from daytide.sources.files import FileSource
from daytide.streaming.dedup import first_occurrences
from daytide.streaming.ingest import IngestJob

MIN_FAILURES = 5
WINDOW, SLIDE = "10 minutes", "5 minutes"


def failure_burst_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    min_failures: int = MIN_FAILURES,
    lateness: str | None = None,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that emits a window once it has ``min_failures`` distinct failures, and again as the count grows.

    Late rows are never dropped unless ``lateness`` sets a watermark, which also evicts old windows from state.
    """

    def count_failures(signins: DataFrame) -> DataFrame:
        failures = (
            signins.filter(F.col("outcome") == "failure")
            .select("account", "event_id", "event_time")
            .dropna()
        )
        if lateness:
            failures = failures.withWatermark("event_time", lateness)
        windowed = failures.select(
            "account", "event_id", F.window("event_time", WINDOW, SLIDE)
        )
        return (
            first_occurrences(windowed, "account", "window", "event_id")
            .groupBy("account", "window")
            .agg(F.count("*").alias("n_failures"))
            .filter(F.col("n_failures") >= min_failures)
            .select(
                "account", F.col("window.start").alias("window_start"), "n_failures"
            )
        )

    return IngestJob(
        spark,
        source,
        TableSink(output, output_mode="update"),
        checkpoint,
        count_failures,
        clock,
    )


def current_bursts(job: IngestJob) -> DataFrame:
    """Return the latest failure count for each account and window that triggered an alert."""
    return (
        job.output()
        .groupBy("account", "window_start")
        .agg(F.max("n_failures").alias("n_failures"))
    )


def stream_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the catalog's sign-ins through :func:`failure_burst_job`."""
    work_dir = new_work_folder(spark, "failure-bursts")
    job = failure_burst_job(
        spark,
        Catalog(spark, folder).source("signin_rows"),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )
    job.run()
    return current_bursts(job)
