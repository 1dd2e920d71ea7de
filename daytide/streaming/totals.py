"""Stateful aggregations that persist across restarts and as the date window advances.

The jobs run a partial aggregation before the shuffle, so a skewed tenant is not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.functions.paths import extract_tenant
from daytide.sinks.writers import ROWS, Batch, FolderSink, TableSink
from daytide.sources.files import FileSource
from daytide.streaming.ingest import IngestJob


def outcome_totals(signins: DataFrame) -> DataFrame:
    """Count rows and sum latency by tenant and outcome, for a batch or streaming DataFrame."""
    return signins.groupBy(extract_tenant("path").alias("tenant"), "outcome").agg(
        F.count("*").alias("n_rows"), F.sum("latency_ms").alias("total_latency_ms")
    )


def running_totals_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that updates running totals from new files. Each batch writes only the updated totals."""
    sink = TableSink(output, output_mode="update", merge={ROWS: _latest_totals})
    return IngestJob(spark, source, sink, checkpoint, outcome_totals, clock)


def _latest_totals(changes: DataFrame) -> DataFrame:
    latest = F.max(F.struct("batch_id", "n_rows", "total_latency_ms")).alias("latest")
    return (
        changes.groupBy("tenant", "outcome")
        .agg(latest)
        .select("tenant", "outcome", "latest.*")
    )


def current_totals(job: IngestJob) -> DataFrame:
    return _latest_totals(job.output()).drop("batch_id")


def account_totals_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that counts rows per account. Each batch writes the updated counts and records its input files."""

    def count_by_account(signins: DataFrame) -> DataFrame:
        return signins.groupBy("account").agg(F.count("*").alias("n_rows"))

    sink = TableSink(output, ledger=True, output_mode="update")
    return IngestJob(spark, source, sink, checkpoint, count_by_account, clock)


def totals_by_batch(job: IngestJob) -> DataFrame:
    """Return each batch of an :func:`account_totals_job` with cumulative totals as of the end of its poll.

    The totals are ``total_rows`` and ``n_accounts``, the number of distinct non-null accounts.
    """
    previous_count = F.lag("n_rows").over(
        Window.partitionBy("account").orderBy("batch_id")
    )
    deltas_df = (
        job.output()
        .withColumn("before", previous_count)
        .groupBy("batch_id")
        .agg(
            F.sum(F.col("n_rows") - F.coalesce("before", F.lit(0))).alias("rows"),
            F.count_if(F.col("before").isNull() & F.col("account").isNotNull()).alias(
                "accounts"
            ),
        )
    )
    batches_df = (
        job.ledger()
        .groupBy("batch_id")
        .agg(
            F.min("run_at").alias("polled_at"),
            F.count("*").alias("n_files"),
            F.min("modified_at").alias("oldest"),
            F.max("modified_at").alias("newest"),
        )
    )
    # A single-partition window is safe here because there is only one row per batch.
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("polled_at")
    totals = F.sum("rows").over(cumulative_window).alias("total_rows"), F.sum(
        "accounts"
    ).over(cumulative_window).alias("n_accounts")
    return (
        batches_df.join(deltas_df, "batch_id", "left")
        .fillna(0, ["rows", "accounts"])
        .select(*batches_df.columns, *totals)
    )


def asset_totals_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that tracks the change count and maximum version of each asset.

    Each batch writes the updated assets with its poll time.
    """

    def aggregate_by_asset(changes: DataFrame) -> DataFrame:
        return changes.groupBy("asset_id").agg(
            F.count("*").alias("n_changes"), F.max("version").alias("top_version")
        )

    def add_poll_time(batch: Batch) -> dict[str, DataFrame]:
        return {ROWS: batch.rows.select(F.lit(batch.at).alias("polled_at"), "*")}

    return IngestJob(
        spark,
        source,
        TableSink(output, add_poll_time, output_mode="update"),
        checkpoint,
        aggregate_by_asset,
        clock,
    )


def hourly_counts_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    lateness: str = "6 hours",
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that appends counts per tenant and UTC hour once, when the watermark closes the window.

    Rows that arrive after their window has closed are dropped. Future-dated rows are also dropped:
    one machine with clock skew could otherwise advance the watermark and close every tenant's windows.
    """

    def count_by_hour(signins: DataFrame) -> DataFrame:
        return (
            signins.filter(F.col("event_time") <= F.col("run_at"))
            .withWatermark("event_time", lateness)
            .groupBy(
                extract_tenant("path").alias("tenant"), F.window("event_time", "1 hour")
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("outcome") == "failure").alias("n_failures"),
            )
            .select(
                "tenant",
                F.col("window.start").alias("hour_start"),
                "n_rows",
                "n_failures",
            )
        )

    return IngestJob(
        spark, source, FolderSink(output), checkpoint, count_by_hour, clock
    )
