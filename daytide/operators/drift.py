"""Detect schema drift and mismatches between event dates and partition dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.functions.records import json_field_types
from daytide.functions.times import utc_date
from daytide.sources.catalog import Catalog
from daytide.sources.zones import AUDIT, SIGNIN

DECLARED_AUDIT_FIELDS = ("id", "time", "action", "status")


def measure_date_drift(events: DataFrame, files: DataFrame) -> DataFrame:
    """Count rows and files by tenant and by the offset in days from partition date to UTC event date.

    Events are pre-aggregated by file and date, so only the counts are joined to the file listing.
    """
    counts = events.groupBy("file_id", utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias("n")
    )
    return (
        counts.join(files.select("file_id", "tenant", "path_date"), "file_id")
        .groupBy("tenant", F.datediff("event_date", "path_date").alias("drift_days"))
        .agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"))
    )


def profile_fields(lines: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Count the top-level JSON fields and types in ``line`` per ``path_date``, with the date each first appeared."""
    counts = (
        lines.select("path_date", F.inline(json_field_types(F.col("line"))))
        .groupBy("path_date", "field", "json_type")
        .agg(F.count("*").alias("n_lines"))
    )
    first_date = F.min("path_date").over(Window.partitionBy("field", "json_type"))
    return counts.withColumns(
        {"declared": F.col("field").isin(*declared), "first_date": first_date}
    )


def path_date_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far sign-in events drift from their partition date, to show which partitions a time range needs."""
    catalog = Catalog(spark, folder)
    return measure_date_drift(catalog[SIGNIN.table], catalog.dated(SIGNIN))


def schema_drift(
    spark: SparkSession, folder: str, declared: Sequence[str] = DECLARED_AUDIT_FIELDS
) -> DataFrame:
    """Profile the fields in audit files, showing which ones a fixed-schema stream drops."""
    return profile_fields(Catalog(spark, folder).content(AUDIT), declared)
