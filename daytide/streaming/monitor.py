"""Ledger-based monitoring of batches, missing days, late-arriving files and expired backlog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.clock import parse_zone, utc
from daytide.functions.times import utc_date, utc_midnight
from daytide.plans.windows import DayWindow, FixedPaths
from daytide.sinks.tables import BatchTables
from daytide.sources.listing import SLOW_LISTING_MS, ListingStats
from daytide.sources.storage import Folder
from daytide.streaming.ingest import BatchProgress, IngestJob
from daytide.streaming.ledger import LedgerIngest

_LISTING_COUNTS = ("n_listed", "n_new", "listing_ms")


def batch_summary(ledger: DataFrame) -> DataFrame:
    """Return the file count, row count and modification time range of each batch."""
    return ledger.groupBy("batch_id").agg(
        F.count("*").alias("n_files"),
        F.min("modified_at").alias("oldest"),
        F.max("modified_at").alias("newest"),
        F.sum("n_rows").alias("n_rows"),
    )


def batch_metrics(ledger: DataFrame, progress: Sequence[BatchProgress]) -> DataFrame:
    """Return the :func:`batch_summary` and listing duration of each batch in ``progress``."""
    timings = ledger.sparkSession.createDataFrame(
        [
            (batch.batch_id, batch.listing_ms, batch.listing_ms > SLOW_LISTING_MS)
            for batch in progress
        ],
        "batch_id long, listing_ms long, slow boolean",
    )
    return timings.join(batch_summary(ledger), "batch_id", "left").fillna(
        0, ["n_files", "n_rows"]
    )


def batches_with_totals(
    ledger: DataFrame, df: DataFrame, **conditions: Column
) -> DataFrame:
    """Return each batch's file stats and ``run_at``, with cumulative row counts per condition through that run."""
    runs = df.groupBy("run_at").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    batches = batch_summary(ledger).join(
        ledger.select("batch_id", "run_at").distinct(), "batch_id"
    )
    # A single-partition window is safe here because there is only one row per batch and per run.
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("run_at")
    totals = {
        name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
        for name in conditions
    }
    combined = (
        batches.unionByName(runs, allowMissingColumns=True)
        .withColumns(totals)
        .dropna(subset="batch_id")
    )
    return combined.select(
        "batch_id", "run_at", "n_files", "oldest", "newest", *conditions
    )


def with_origin(ledger: DataFrame, window: DayWindow) -> DataFrame:
    """Add a ``via`` column: ``window`` if the file was in its run's window, otherwise ``inventory``."""
    run_date = utc_date(
        F.from_utc_timestamp("run_at", str(parse_zone(window.time_zone)))
    )
    was_listed = F.datediff(run_date, "path_date").between(0, window.days - 1)
    return ledger.withColumn("via", F.when(was_listed, "window").otherwise("inventory"))


def arrival_report(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file as ``on_time``, ``late`` (arrived after its UTC day ended) or ``missed``.

    ``files`` must have the columns ``path, path_date, first_landed_at``.
    """
    on_time = F.col("first_landed_at") < utc_midnight(F.date_add("path_date", 1))
    status = (
        F.when(F.col("run_at").isNull(), "missed")
        .when(on_time, "on_time")
        .otherwise("late")
    )
    outcomes = files.join(
        ledger.select("path", "run_at", "n_rows"), "path", "left"
    ).fillna(0, "n_rows")
    return outcomes.select(
        "path",
        "path_date",
        "first_landed_at",
        "run_at",
        status.alias("status"),
        "n_rows",
    )


class ListingLog:
    """Logs a job's listing stats to a table. Pass it to a ``LedgerIngest`` or ``FeedIngest`` as ``on_listing``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._tables = BatchTables(spark, root)

    def __call__(self, listing: ListingStats) -> None:
        columns = (F.lit(value).alias(name) for name, value in asdict(listing).items())
        df = self._spark.range(1, numPartitions=1).select(*columns)
        self._tables.append(
            listings=df.withColumns(
                {name: df[name].cast("long") for name in _LISTING_COUNTS}
            )
        )

    def read(self) -> DataFrame:
        """Return one row per listing, with a 1-based ``poll_no``."""
        listings = self._tables.read("listings")
        return listings.select(
            (F.col("batch_id") + 1).cast("int").alias("poll_no"),
            *listings.drop("batch_id").columns,
        )


@dataclass
class MonitoredIngest:
    """Logs each run of a ledger-backed job, to distinguish a stalled producer from an idle one."""

    job: IngestJob | LedgerIngest
    log_root: str

    def run(self) -> None:
        spark = self.job.spark
        source = self.job.source
        run_at = self.job.clock()
        replace(self.job, clock=lambda: run_at).run()
        absent_days = (
            len(source.scheme.dates(run_at)) - F.count_distinct("path_date")
        ).cast("int")
        run_stats = source.files(spark, run_at).agg(
            F.lit(run_at).alias("run_at"), absent_days.alias("absent_days")
        )
        BatchTables(spark, self.log_root).append(runs=run_stats)

    def runs(self) -> DataFrame:
        """Return each run's number of window days with no files, last batch ID (if any), and file and row counts."""
        ingest_stats = (
            self.job.ledger()
            .groupBy("run_at")
            .agg(
                F.max("batch_id").alias("batch_id"),
                F.count("*").alias("n_files"),
                F.sum("n_rows").alias("n_rows"),
            )
        )
        runs = BatchTables(self.job.spark, self.log_root).read("runs").drop("batch_id")
        return runs.join(ingest_stats, "run_at", "left").fillna(
            0, ["n_files", "n_rows"]
        )


@dataclass
class StateSizeMonitor:
    """Logs the number of paths in a ledger job's state after each run, to show that the state stays bounded."""

    job: LedgerIngest
    log_root: str

    def run(self) -> None:
        now = self.job.clock()
        replace(self.job, clock=lambda: now).run()
        stats = self.job.remembered().agg(
            F.lit(now).alias("run_at"), F.count_distinct("path").alias("n_remembered")
        )
        BatchTables(self.job.spark, self.log_root).append(runs=stats)

    def runs(self) -> DataFrame:
        """Return the ingested file and row counts and the resulting state size for each run, including idle runs."""
        counts = (
            self.job.ledger()
            .groupBy("run_at")
            .agg(F.count("*").alias("n_new"), F.sum("n_rows").alias("n_rows"))
        )
        runs = (
            BatchTables(self.job.spark, self.log_root)
            .read("runs")
            .join(counts, "run_at", "left")
        )
        return runs.fillna(0, ["n_new", "n_rows"]).select(
            "run_at", "n_new", "n_rows", "n_remembered"
        )


@dataclass
class CappedIngest:
    """Limits a ledger-backed job to one batch per poll, regardless of backlog size.

    When a day leaves the window, its unread files are logged to a table so they can be
    backfilled rather than silently lost. :meth:`note_expired` also works as the callback in
    ``IngestJob.follow(drain=False, on_rollover=...)``.
    """

    job: IngestJob | LedgerIngest
    log_root: str

    def __post_init__(self) -> None:
        if not self.job.source.options.is_capped:
            raise ValueError(
                "A capped job needs maxFilesPerTrigger or maxBytesPerTrigger."
            )

    def poll(self) -> None:
        folder = Folder(self.job.spark, self.log_root)
        scheme = self.job.source.scheme
        now = self.job.clock()
        last_window = folder.latest("_window")
        if last_window is None or scheme.patterns(
            utc(last_window["at"])
        ) != scheme.patterns(now):
            self.note_expired(utc(last_window["at"]) if last_window else now, now)
            folder.publish("_window", {"at": now.isoformat()})
        self.job.step()

    def note_expired(self, since: datetime, now: datetime) -> None:
        """Record unread files for all days that left the window after ``since``, including during an outage."""
        source, times = self.job.source, [since]
        while (stride := source.scheme.span() / 2) and times[-1] + stride < now:
            times.append(times[-1] + stride)
        dropped = {
            pattern for ts in times for pattern in source.scheme.patterns(ts)
        } - set(source.scheme.patterns(now))
        files = replace(source, scheme=FixedPaths(tuple(dropped))).files(
            self.job.spark, now
        )
        unread = files.join(self.job.ledger(), "path", "left_anti").select(
            "path", "modified_at", "size_bytes"
        )
        expired = unread.withColumns(
            {**source.scheme.columns(F.col("path")), "expired_at": F.lit(now)}
        )
        BatchTables(self.job.spark, self.log_root).append(expired=expired)

    def expired(self) -> DataFrame:
        """Return the files that left the window unread, excluding any that have since been backfilled."""
        expired_files = (
            BatchTables(self.job.spark, self.log_root).read("expired").drop("batch_id")
        )
        return expired_files.dropDuplicates(["path"]).join(
            self.job.ledger(), "path", "left_anti"
        )

    def report(self) -> DataFrame:
        """Return every file seen so far with its ``status``: ingested, expired or pending in the current window."""
        ledger = self.job.ledger()
        pending = self.job.source.files(self.job.spark, self.job.clock()).join(
            ledger, "path", "left_anti"
        )
        columns = ("path", "path_date", "modified_at")
        ingested = ledger.select(
            *columns, F.lit("ingested").alias("status"), "batch_id", "run_at", "n_rows"
        )
        unread = (
            self.expired()
            .select(*columns, F.lit("expired").alias("status"), "expired_at")
            .unionByName(
                pending.select(*columns, F.lit("pending").alias("status")),
                allowMissingColumns=True,
            )
        )
        return ingested.unionByName(unread, allowMissingColumns=True)
