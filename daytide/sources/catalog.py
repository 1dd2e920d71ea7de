"""Catalog tables that record the store's uploads, file contents and reader activity.

Reports query these tables instead of listing and opening years of small files. ``uploads`` has one
row per write, so it also supports point-in-time queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.functions.paths import is_hidden, path_date, extract_tenant, extract_zone
from daytide.plans import templates
from daytide.plans.windows import FixedPaths, check_positive
from daytide.session import tune_session
from daytide.sources.files import FileSource
from daytide.sources.options import NO_AGE_LIMIT
from daytide.sources.zones import ASSETS, PARTNER, SIGNIN, ZONES, Zone

REPORT_DAY = date(2024, 3, 3)
"""Default end date for report windows: the last complete day in the catalog."""

_LINES = "file_id long, line_no int, line string"
_UPLOADS = "file_id long, path string, landed_at timestamp, modified_at timestamp, size_bytes long"
SCHEMAS = {
    "uploads": _UPLOADS,
    "partner_uploads": _UPLOADS,
    "partner_rows": PARTNER.schema,
    "signin_rows": f"file_id long, {SIGNIN.schema}",
    "audit_lines": _LINES,
    "flow_lines": _LINES,
    "syslog_lines": _LINES,
    "asset_rows": ASSETS.schema,
    "sink_commits": "path string, committed_at timestamp",
    "feeds": "feed_id long, template string, file_format string, schema_ddl string, days string, "
    "time_zone string, max_files string, clean_source string, archive_dir string",
    "poll_log": "poll_id long, feed_id long, polled_at timestamp, batch_id long, listing_ms long, committed boolean",
    "source_log": "feed_id long, batch_id long, path string, modified_at timestamp",
    "path_rules": "rule_id long, pattern string, active_from timestamp, active_to timestamp",
    "indicators": "indicator_id long, ip string, valid_from timestamp, valid_to timestamp, severity int",
}


class Catalog:
    """A folder of tables stored as ``<name>.parquet``. Read a table by name, e.g. ``catalog["uploads"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        tune_session(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def source(self, name: str) -> FileSource:
        """Return a streaming source that picks up files as they are added to a table."""
        scheme = FixedPaths((templates.escape(f"{name}.parquet"),))
        return FileSource(
            self.folder,
            scheme,
            "parquet",
            SCHEMAS[name],
            {"maxFileAge": NO_AGE_LIMIT},
            False,
        )

    def stored(self, at: datetime | None = None) -> DataFrame:
        return stored_files(self["uploads"], at)

    def dated(
        self, *zones: Zone, days: int | None = None, end: date = REPORT_DAY
    ) -> DataFrame:
        """Return the latest upload of each dated file in ``zones``, optionally for ``days`` days ending on ``end``."""
        uploads_df = dated_uploads(self["uploads"], zones or ZONES)
        if days is not None:
            check_positive("days", days)
            uploads_df = uploads_df.filter(
                F.col("path_date").between(end - timedelta(days=days - 1), end)
            )
        return stored_files(uploads_df).withColumns(
            {"zone": extract_zone("path"), "tenant": extract_tenant("path")}
        )

    def content(
        self, zone: Zone, days: int | None = None, end: date = REPORT_DAY
    ) -> DataFrame:
        """Return the rows of the files selected by :meth:`dated`, with their ``path_date`` and ``tenant``."""
        files_df = self.dated(zone, days=days, end=end).select(
            "file_id", "path_date", "tenant"
        )
        return self[zone.table].join(files_df, "file_id")

    def with_row_counts(
        self, files_df: DataFrame, zones: Sequence[Zone] = ZONES
    ) -> DataFrame:
        """Add ``n_rows``, the raw row or line count of each upload, aggregated before the shuffle."""
        file_id_dfs = [
            self[zone.table].select(F.lit(zone.name).alias("zone"), "file_id")
            for zone in zones
        ]
        counts_df = (
            reduce(DataFrame.unionAll, file_id_dfs)
            .groupBy("zone", "file_id")
            .agg(F.count("*").alias("n_rows"))
        )
        return (
            files_df.withColumn("zone", extract_zone("path"))
            .join(counts_df, ["zone", "file_id"], "left")
            .fillna(0, "n_rows")
        )


def stored_files(uploads_df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Return the latest upload per path, as of ``at`` if given, with ``first_landed_at`` and ``n_uploads``."""
    if at is not None:
        uploads_df = uploads_df.filter(F.col("landed_at") <= F.lit(at))
    group_keys = [name for name in ("path", "path_date") if name in uploads_df.columns]
    return (
        uploads_df.groupBy(group_keys)
        .agg(
            F.max(F.struct("landed_at", "file_id", "modified_at", "size_bytes")).alias(
                "last"
            ),
            F.min("landed_at").alias("first_landed_at"),
            F.count("*").alias("n_uploads"),
        )
        .select(*group_keys, "last.*", "first_landed_at", "n_uploads")
    )


def first_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the earliest upload per path."""
    group_keys = [name for name in ("path", "path_date") if name in uploads_df.columns]
    first_upload = F.min(F.struct("landed_at", "file_id", "modified_at", "size_bytes"))
    return (
        uploads_df.groupBy(group_keys)
        .agg(first_upload.alias("first"))
        .select(*group_keys, "first.*")
    )


def dated_uploads(uploads_df: DataFrame, zones: Sequence[Zone] = ZONES) -> DataFrame:
    """Return the non-hidden uploads that match a zone's template with a valid date, added as ``path_date``."""
    zone_filters = [F.col("path").startswith(f"{zone.name}/") for zone in zones]
    day = F.coalesce(
        *[
            F.when(in_zone, path_date("path", zone.template))
            for in_zone, zone in zip(zone_filters, zones)
        ]
    )
    visible_df = uploads_df.filter(
        reduce(Column.__or__, zone_filters) & ~is_hidden("path")
    )
    return visible_df.withColumn("path_date", day).filter(
        F.col("path_date").isNotNull()
    )
