"""Data volume reports for a window: file listings, and counts per file and per day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import DateOrDatetime, date_in_timezone
from daytide.functions.paths import file_name
from daytide.plans.windows import check_positive
from daytide.sinks.writers import with_row_counts
from daytide.sources.catalog import REPORT_DAY, Catalog
from daytide.sources.files import FileSource


def file_volumes(
    spark: SparkSession, source: FileSource, as_of: DateOrDatetime
) -> DataFrame:
    """List the window's files with ``n_rows``, which is 0 for an empty file."""
    return with_row_counts(source.files(spark, as_of), source.read(spark, as_of))


def zone_volumes(
    spark: SparkSession,
    source: FileSource,
    as_of: DateOrDatetime,
    time_zones: Sequence[str],
) -> DataFrame:
    """Return :func:`file_volumes` for the current window in each ``time_zone``."""
    volume_dfs = (
        file_volumes(spark, source.with_window(time_zone=tz), as_of).withColumn(
            "time_zone", F.lit(tz)
        )
        for tz in time_zones
    )
    return reduce(DataFrame.unionAll, volume_dfs)


def window_calendar(spark: SparkSession, end: date, days: int) -> DataFrame:
    """Build a date spine with ``path_date`` and ``days_back`` (0 for ``end``) for each day of a window."""
    offsets = spark.range(days, numPartitions=1).select(
        F.col("id").cast("int").alias("days_back")
    )
    return offsets.withColumn("path_date", F.date_sub(F.lit(end), F.col("days_back")))


def daily_volumes(
    spark: SparkSession,
    source: FileSource,
    as_of: DateOrDatetime,
    lengths: Sequence[int],
) -> DataFrame:
    """Count files and rows per day for windows of several lengths. Only the longest window is read."""
    for days in lengths:
        check_positive("days", days)
    widest_source = source.with_window(days=max(lengths))
    files = widest_source.files(spark, as_of).select(
        "path_date", F.lit(1).alias("is_file")
    )
    rows = widest_source.read(spark, as_of).select(
        "path_date", F.lit(0).alias("is_file")
    )
    totals = (
        files.unionAll(rows)
        .groupBy("path_date")
        .agg(
            F.sum("is_file").alias("n_files"),
            F.sum(1 - F.col("is_file")).alias("n_rows"),
        )
    )
    days = window_calendar(
        spark, date_in_timezone(as_of, widest_source.scheme.time_zone), max(lengths)
    )
    covering_lengths = F.filter(
        F.lit(sorted(set(lengths))), lambda length: F.col("days_back") < length
    )
    return (
        days.join(totals, "path_date", "left")
        .fillna(0)
        .select(
            F.explode(covering_lengths).alias("days"), "path_date", "n_files", "n_rows"
        )
    )


def file_manifest(
    spark: SparkSession, folder: str, days: int = 7, end: date = REPORT_DAY
) -> DataFrame:
    """List a window's files across all zones with their modification times and sizes, using only the catalog."""
    files = Catalog(spark, folder).dated(days=days, end=end)
    return files.select(
        "path",
        file_name("path").alias("file_name"),
        "zone",
        "path_date",
        "modified_at",
        "size_bytes",
    )
