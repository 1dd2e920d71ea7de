"""Audit reader logs against the store: batch metrics, uncommitted batches, duplicate ingests and rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.sources.catalog import Catalog, stored_files
from daytide.sources.zones import ASSETS
from daytide.streaming.ingest import SLOW_LISTING_MS

_ENTRY_KEY = ["feed_id", "path"]
_BATCH_KEY = ["feed_id", "batch_id"]


def get_polled_batches(poll_log: DataFrame) -> DataFrame:
    """Aggregate poll attempts into one row per batch, excluding idle polls."""
    return (
        poll_log.filter(F.col("batch_id").isNotNull())
        .groupBy(_BATCH_KEY)
        .agg(
            F.count("*").alias("attempts"),
            (F.count_if("committed") > 0).alias("committed"),
            F.max("listing_ms").alias("listing_ms"),
            F.max("polled_at").alias("last_attempt_at"),
        )
    )


def compute_batch_metrics(
    poll_log: DataFrame, source_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute attempts, listing time and file, byte and row counts per batch. ``files`` must include ``n_rows``."""
    batch_sizes = (
        source_log.select(*_BATCH_KEY, "path")
        .distinct()
        .join(files.select("path", "size_bytes", "n_rows"), "path", "left")
        .groupBy(_BATCH_KEY)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    is_slow = F.coalesce(F.col("listing_ms") > SLOW_LISTING_MS, F.lit(False))
    count_columns = ["n_files", "n_bytes", "n_rows"]
    batches = (
        get_polled_batches(poll_log)
        .join(batch_sizes, _BATCH_KEY, "left")
        .fillna(0, count_columns)
    )
    return batches.select(
        *_BATCH_KEY,
        "attempts",
        "committed",
        "listing_ms",
        is_slow.alias("slow"),
        *count_columns,
    )


def find_unfinished(
    poll_log: DataFrame, source_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Return files to reprocess on restart, each marked ``intact``, ``changed`` or ``gone`` since it was logged."""
    uncommitted = (
        get_polled_batches(poll_log)
        .filter(~F.col("committed"))
        .select(*_BATCH_KEY, "last_attempt_at")
    )
    current_versions = files.select("path", F.col("modified_at").alias("stored_at"))
    is_intact = F.bool_or(F.col("modified_at") == F.col("stored_at"))
    return (
        source_log.join(uncommitted, _BATCH_KEY)
        .join(current_versions, "path", "left")
        .groupBy(*_BATCH_KEY, "path", "last_attempt_at")
        .agg(
            F.when(is_intact, "intact")
            .when(~is_intact, "changed")
            .otherwise("gone")
            .alias("state")
        )
    )


def find_duplicate_ingests(source_log: DataFrame) -> DataFrame:
    """Return files that a feed logged in multiple batches, violating the exactly-once guarantee."""
    return (
        source_log.groupBy(_ENTRY_KEY)
        .agg(
            F.sort_array(F.collect_set("batch_id")).alias("batch_ids"),
            (F.min("modified_at") == F.max("modified_at")).alias("same_version"),
        )
        .filter(F.size("batch_ids") > 1)
    )


def find_rewrites(source_log: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return files overwritten in place after ingestion. A stream never reads their new content."""
    ingested = source_log.groupBy(_ENTRY_KEY).agg(
        F.max("modified_at").alias("logged_modified_at")
    )
    versions = uploads.groupBy(
        "path", F.col("modified_at").alias("logged_modified_at")
    ).agg(F.max_by("size_bytes", "file_id").alias("logged_size_bytes"))
    return (
        ingested.join(stored_files(uploads), "path")
        .filter(F.col("modified_at") > F.col("logged_modified_at"))
        .join(versions, ["path", "logged_modified_at"], "left")
        .select(
            *_ENTRY_KEY,
            "logged_modified_at",
            "modified_at",
            "logged_size_bytes",
            "size_bytes",
            "n_uploads",
        )
    )


def reconcile_sink(
    files: DataFrame, commits: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return sink files that are ``orphan`` (stored but not committed) or ``missing`` (committed but not stored)."""
    orphans = files.join(commits, "path", "left_anti").withColumn(
        "finding", F.lit("orphan")
    )
    missing = (
        commits.join(uploads, "path", "left_anti")
        .select("path", F.lit("missing").alias("finding"))
        .distinct()
    )
    return orphans.select("path", "finding", "size_bytes", "n_rows").unionByName(
        missing, allowMissingColumns=True
    )


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and listing time of every batch, flagging listings over two seconds as ``slow``."""
    catalog = Catalog(spark, folder)
    return compute_batch_metrics(
        catalog["poll_log"],
        catalog["source_log"],
        catalog.with_row_counts(catalog.stored()),
    )


def unfinished_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files in uncommitted batches and whether each still matches its logged version."""
    catalog = Catalog(spark, folder)
    return find_unfinished(catalog["poll_log"], catalog["source_log"], catalog.stored())


def repeated_ingests(spark: SparkSession, folder: str) -> DataFrame:
    """Return files that a feed ingested more than once. The result is empty for a consistent log."""
    return find_duplicate_ingests(Catalog(spark, folder)["source_log"])


def rewritten_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return files whose stored version is newer than the version a feed ingested."""
    catalog = Catalog(spark, folder)
    return find_rewrites(catalog["source_log"], catalog["uploads"])


def orphan_sink_files(spark: SparkSession, folder: str) -> DataFrame:
    """List mismatches between the assets zone and its commit log, without modifying any files."""
    catalog = Catalog(spark, folder)
    files = catalog.with_row_counts(catalog.dated(ASSETS), [ASSETS])
    return reconcile_sink(files, catalog["sink_commits"], catalog["uploads"])
