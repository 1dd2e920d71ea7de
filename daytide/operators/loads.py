"""Batch loads into a date-partitioned table: reload the open days and compact the closed ones."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import DateOrDatetime
from daytide.functions.paths import path_date
from daytide.plans import templates
from daytide.plans.windows import ExplicitDays, FixedPaths
from daytide.session import quoted, task_slots
from daytide.sinks.tables import DayTable
from daytide.sources.files import FileSource

TARGET_FILE_BYTES = 512 * 2**20


def reload_window(
    spark: SparkSession, source: FileSource, table: DayTable, as_of: datetime
) -> None:
    """Atomically overwrite the window's date partitions with the current source data.

    Unlike a stream, this picks up files that were rewritten in place and drops rows from deleted files.
    """
    table.replace(
        source.read(spark, as_of).withColumn("loaded_at", F.lit(as_of)),
        source.scheme.dates(as_of),
    )


@dataclass(frozen=True)
class ClosedDay:
    n_files: int
    n_bytes: int
    stamp: str


def list_closed_days(
    spark: SparkSession,
    source: FileSource,
    as_of: DateOrDatetime,
    lookback: int | None = None,
) -> dict[date, ClosedDay]:
    """Summarize the days before the window that have files, optionally limited to the last ``lookback`` days.

    A day's ``stamp`` is a fingerprint that changes whenever one of its files does.
    """
    window = source.scheme
    if lookback is None:
        history = replace(
            source, scheme=FixedPaths((templates.to_wildcard_glob(window.template),))
        )
    else:
        history = source.with_window(days=window.days + lookback)
    dated_files = history.files(spark, as_of).withColumn(
        "path_date", path_date("path", window.template, descend=True)
    )
    summaries = (
        dated_files.filter(F.col("path_date") < window.dates(as_of)[0])
        .groupBy("path_date")
        .agg(
            F.count("*"),
            F.sum("size_bytes"),
            F.bit_xor(F.xxhash64("path", "modified_at", "size_bytes")),
        )
    )
    return {
        day: ClosedDay(count, size, f"{count}:{size}:{digest}")
        for day, count, size, digest in summaries.collect()
    }


def compact_closed_days(
    spark: SparkSession,
    source: FileSource,
    table: DayTable,
    as_of: DateOrDatetime,
    lookback: int | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[date, ClosedDay]:
    """Compact the days from :func:`list_closed_days` into a few large files, and return those days.

    Only days that are new or have changed are rewritten. They are committed atomically, and only
    if their row counts match the source. The source is not modified.
    """
    days = list_closed_days(spark, source, as_of, lookback)
    fingerprints = table.stamps()
    changed_days = {
        day: summary
        for day, summary in days.items()
        if fingerprints.get(day) != summary.stamp
    }
    if changed_days or not fingerprints:
        source_df = replace(
            source, scheme=ExplicitDays(source.scheme.template, tuple(changed_days))
        ).read(spark, as_of)
        table.replace(
            _repartition_by_target_size(
                source_df.drop("modified_at"), changed_days, target_bytes
            ),
            changed_days,
            stamps={day: summary.stamp for day, summary in changed_days.items()},
            verify=lambda compacted_df: _check_row_counts(source_df, compacted_df),
        )
    return days


def _repartition_by_target_size(
    df: DataFrame, days: Mapping[date, ClosedDay], target_bytes: int
) -> DataFrame:
    """Split each large day into one shard per output file, and keep each small day in a single partition."""
    file_counts = {
        day: min(summary.n_files, math.ceil(summary.n_bytes / target_bytes))
        for day, summary in days.items()
    }
    shard_counts = {day: count for day, count in file_counts.items() if count > 1}
    shard = F.lit(0)
    if shard_counts:
        count_map = F.create_map(
            *[F.lit(value) for pair in shard_counts.items() for value in pair]
        )
        hashable_cols = [
            quoted(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        shard = F.pmod(
            F.xxhash64(*hashable_cols),
            F.coalesce(F.try_element_at(count_map, "path_date"), F.lit(1)),
        )
    # Use twice as many partitions as shards so that most shards get their own partition and output file.
    return df.repartition(
        2 * sum(shard_counts.values()) + task_slots(df.sparkSession), "path_date", shard
    )


def _check_row_counts(source_df: DataFrame, compacted_df: DataFrame) -> None:
    deltas = source_df.select("path_date", F.lit(1).alias("n")).unionAll(
        compacted_df.select("path_date", F.lit(-1))
    )
    if (
        mismatches := deltas.groupBy("path_date")
        .agg(F.sum("n").alias("lost"))
        .filter(F.col("lost") != 0)
        .collect()
    ):
        raise RuntimeError(
            f"Compaction was not published; row counts differ from the source: {mismatches}."
        )


def compaction_report(
    spark: SparkSession, table: DayTable, days: Mapping[date, ClosedDay]
) -> DataFrame:
    """Report the source file count and compacted table statistics for each closed day of sign-ins."""
    compacted = table.read(with_file=True)
    event_counts = compacted.groupBy("path_date").agg(
        F.count_distinct("event_id").alias("n_events")
    )
    by_file = compacted.groupBy("path_date", "data_file").agg(
        F.count("*").alias("n"), F.sum("latency_ms").alias("ms")
    )
    totals = by_file.groupBy("path_date").agg(
        F.sum("n").alias("n_rows"),
        F.sum("ms").alias("total_latency_ms"),
        F.count("*").alias("n_output_files"),
    )
    file_counts = [(day, summary.n_files) for day, summary in days.items()]
    source_counts = spark.createDataFrame(
        file_counts, "path_date date, n_source_files long"
    )
    report = (
        source_counts.join(totals, "path_date", "left")
        .join(event_counts, "path_date", "left")
        .fillna(0)
    )
    return report.select(
        "path_date",
        "n_source_files",
        "n_rows",
        "n_events",
        "total_latency_ms",
        "n_output_files",
    )
