"""Report on the feeds' pending, permanently missed and fully processed files.

``feeds`` must contain only usable feeds, and ``files`` the files stored as of the report time.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import utc
from daytide.functions.times import local_midnight
from daytide.plans.feeds import feed_files, has_expired, in_window, usable_feeds
from daytide.sources.catalog import Catalog

MAX_FILE_AGE = timedelta(days=7)
BACKLOG_TIME = utc("2024-03-03 12:00")
AUDIT_TIME = utc("2024-03-05 00:00")
FIRST_POLL_DAY = date(2024, 2, 25)

_ENTRY_KEY = ["feed_id", "path"]
_BATCH_KEY = ["feed_id", "batch_id"]


def find_pending(
    feeds: DataFrame,
    files: DataFrame,
    entries: DataFrame,
    at: datetime,
    max_age: timedelta = MAX_FILE_AGE,
) -> DataFrame:
    """Return files in each feed's window that are absent from its log ``entries`` and within ``max_age``.

    As in streaming, age is relative to the latest file the feed has ingested, not to wall-clock time.
    """
    latest_per_feed = entries.groupBy("feed_id").agg(
        F.max("modified_at").alias("newest")
    )
    age = F.unix_micros("newest") - F.unix_micros("modified_at")
    return (
        feed_files(feeds, files)
        .filter(in_window(at))
        .join(entries, _ENTRY_KEY, "left_anti")
        .join(latest_per_feed, "feed_id", "left")
        .filter(age.isNull() | (age <= max_age // timedelta(microseconds=1)))
        .select(*_ENTRY_KEY, "path_date", "modified_at", "size_bytes")
    )


def find_missed(
    feeds: DataFrame, files: DataFrame, entries: DataFrame, at: datetime, since: date
) -> DataFrame:
    """Return files that expired from a feed's window unread, as ``landed_late`` or (if on time) ``not_read``."""
    expired_at = local_midnight(
        F.date_add("path_date", F.col("days")), F.col("time_zone")
    )
    reason = F.when(F.col("first_landed_at") >= expired_at, "landed_late").otherwise(
        "not_read"
    )
    return (
        feed_files(feeds, files)
        .filter((F.col("path_date") >= since) & has_expired(at))
        .join(entries, _ENTRY_KEY, "left_anti")
        .select(
            *_ENTRY_KEY,
            "path_date",
            expired_at.alias("expired_at"),
            "first_landed_at",
            reason.alias("reason"),
        )
    )


def find_removable(
    feeds: DataFrame, files: DataFrame, committed_entries: DataFrame, at: datetime
) -> DataFrame:
    """Return files that expired from every reader's window and whose current version every reader committed."""
    version_key = [*_ENTRY_KEY, "modified_at"]
    committed_versions = committed_entries.select(
        *version_key, F.lit(True).alias("read")
    ).distinct()
    return (
        feed_files(feeds, files)
        .join(committed_versions, version_key, "left")
        .groupBy("path", "size_bytes")
        .agg(
            F.count("*").alias("n_readers"),
            F.bool_and(F.col("read").isNotNull() & has_expired(at)).alias("done"),
        )
        .filter("done")
        .select("path", "n_readers", "size_bytes")
    )


def pending_files(
    spark: SparkSession, folder: str, at: datetime = BACKLOG_TIME
) -> DataFrame:
    """Return each feed's backlog as of ``at``. A batch counts as read from its first poll, even if uncommitted."""
    catalog = Catalog(spark, folder)
    polls = catalog["poll_log"].filter(F.col("polled_at") <= F.lit(at))
    entries = catalog["source_log"].join(polls, _BATCH_KEY, "left_semi")
    return find_pending(usable_feeds(catalog["feeds"]), catalog.stored(at), entries, at)


def missed_files(
    spark: SparkSession,
    folder: str,
    at: datetime = AUDIT_TIME,
    since: date = FIRST_POLL_DAY,
) -> DataFrame:
    """Return files dated ``since`` or later that a feed has permanently missed, with the reason."""
    catalog = Catalog(spark, folder)
    return find_missed(
        usable_feeds(catalog["feeds"]),
        catalog.stored(at),
        catalog["source_log"],
        at,
        since,
    )


def retention_candidates(
    spark: SparkSession, folder: str, at: datetime = AUDIT_TIME
) -> DataFrame:
    """List the source files that are safe to delete, without deleting them."""
    catalog = Catalog(spark, folder)
    entries = catalog["source_log"].join(
        catalog["poll_log"].filter("committed"), _BATCH_KEY, "left_semi"
    )
    return find_removable(
        usable_feeds(catalog["feeds"]), catalog.stored(at), entries, at
    )
