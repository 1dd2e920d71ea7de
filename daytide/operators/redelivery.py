"""Detect data redelivered by producers, which path-based file tracking misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.operators.graphs import connected_components
from daytide.operators.ordering import with_row_number
from daytide.session import materialize
from daytide.sources.catalog import Catalog
from daytide.sources.zones import AUDIT, SIGNIN

_LINES_PER_SLICE_BITS = 16
_DIGEST_PARTS, _HEX_PER_PART = 4, 15


def _content_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive 240-bit ``digest`` per file by summing a SHA-256 of each line and its position.

    Sums support partial aggregation, so even a huge file is never shuffled to a single task.
    """
    hashed = lines.select("file_id", "line_no", F.sha2("line", 256).alias("line_hash"))
    numbered = with_row_number(
        hashed,
        "file_id",
        "line_no",
        F.shiftright("line_no", _LINES_PER_SLICE_BITS),
        "position",
    )
    positional_hashes = numbered.select(
        "file_id", F.sha2(F.concat_ws(":", "position", "line_hash"), 256).alias("hash")
    )
    parts = (
        F.substring("hash", 1 + part * _HEX_PER_PART, _HEX_PER_PART)
        for part in range(_DIGEST_PARTS)
    )
    sums = [F.sum(F.conv(part, 16, 10).cast("decimal(28, 0)")) for part in parts]
    return positional_hashes.groupBy("file_id").agg(F.array(*sums).alias("digest"))


def find_copies(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files with identical lines in the same order, each with the path of the copy that landed first.

    An order-insensitive checksum finds candidates while shuffling only one row per file. Only files
    with matching checksums have their lines sorted for the full digest.
    """
    checksums = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.bit_xor(F.xxhash64("line")).alias("mix")
    )
    files = files.select("file_id", "path", "landed_at").join(checksums, "file_id")
    duplicate_checksums = (
        files.groupBy("n_lines", "mix").count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        files.join(duplicate_checksums, ["n_lines", "mix"], "left_semi")
    )

    digests = _content_digests(lines.join(candidates, "file_id", "left_semi"))
    candidates = materialize(candidates.join(digests, "file_id"))
    groups = candidates.groupBy("digest").agg(
        F.min(F.struct("landed_at", "file_id", "path"))["path"].alias("original_path"),
        F.count("*").alias("n_copies"),
    )
    duplicates = candidates.join(groups.filter(F.col("n_copies") > 1), "digest")
    return duplicates.select("path", "original_path", "n_copies", "n_lines")


def group_by_shared_events(files: DataFrame, events: DataFrame) -> DataFrame:
    """Group files into connected components by shared ``event_id`` values.

    Events are deduplicated within each file. Each file containing an event gets an edge to that
    event's lowest ``file_id``, which avoids pairwise edges.
    """
    event_files = (
        events.select("event_id", "file_id")
        .dropna()
        .distinct()
        .join(files, "file_id", "left_semi")
    )
    redelivered_events = (
        event_files.groupBy("event_id")
        .agg(F.min("file_id").alias("anchor"), F.max("file_id").alias("last"))
        .filter(F.col("anchor") < F.col("last"))
    )
    edges = event_files.join(redelivered_events, "event_id").select("file_id", "anchor")
    components = connected_components(edges).toDF("file_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("n_files"))
    return (
        components.join(group_sizes, "group_id")
        .join(files, "file_id")
        .select("path", "group_id", "n_files")
    )


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find audit files that were redelivered under a different name or date."""
    catalog = Catalog(spark, folder)
    return find_copies(catalog.dated(AUDIT), catalog[AUDIT.table])


def redelivery_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group sign-in files that share events to show the extent of producer retries."""
    catalog = Catalog(spark, folder)
    return group_by_shared_events(
        catalog.dated(SIGNIN).select("file_id", "path"), catalog[SIGNIN.table]
    )
