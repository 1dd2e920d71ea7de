"""Ingest every feed in a config table with a single job.

Running one stream per feed would repeatedly list shared folders and read shared files. Instead, all windows are
listed in one pass, new files are found by an anti join against the active dates of a ``(feed_id, path)`` ledger,
and feeds with the same format and schema share one scan and one table.
"""

from __future__ import annotations

import hashlib
import logging
import re
import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.operators.ordering import with_global_rank
from daytide.plans.feeds import check_feeds, file_cap, is_usable, window_days
from daytide.plans.templates import DATE_TOKENS, escape, literal_prefix_folder
from daytide.plans.windows import FixedPaths
from daytide.session import Keep, empty_frame, never_broadcast
from daytide.sinks.tables import BatchTables
from daytide.sinks.writers import CORRUPT, LEDGER, TableSink
from daytide.sources.files import FileSource
from daytide.sources.listing import SINK_LOG, ListingStats, list_patterns
from daytide.sources.logs import drop_uncommitted_files
from daytide.sources.storage import Folder, Scratch, new_attempt_id
from daytide.streaming.picked import SelectedFilesWriter

_LEDGER_SCHEMA = "feed_id long, path string, path_date date, modified_at timestamp, size_bytes long, n_rows long, run_at timestamp"
_ENTRY_KEY = ["feed_id", "path"]
_READER_KEY = ["file_format", "schema_ddl"]
_METADATA_COLUMNS = ["path_date", "modified_at", "size_bytes", "sink_log"]
_CORRUPT_SCHEMA = "feed_id long, path string, error string, run_at timestamp"
_MAX_CONCURRENT_READERS = 8
_MAX_BROADCAST_DAYS = 100_000
_LANES = 64
_PLAN = "_plan"
_UNREADABLE = "unreadable"
# Matches a date token whose position can vary due to a wildcard or alternation. Replace tokens with newlines first.
_VARIABLE_DATE_POSITION = r"[*}][^/]*\n|\{[^}]*[/{\n]"
# Spark errors raised when a format, schema or file content is incompatible with a feed's config.
_CONFIG_ERROR_PATTERN = re.compile(
    "DATA_SOURCE_NOT_FOUND|Failed to find data source|UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE|COLUMN_ALREADY_EXISTS"
    "|PARQUET_COLUMN_DATA_TYPE_MISMATCH|MALFORMED_RECORD_IN_PARSING|XML_ROW_TAG_MISSING"
    "|only produces a single data column|supports only a single column"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Feed:
    """A usable feed and its date window for one run."""

    id: int
    template: str
    max_files: int | None
    n_days: int
    first_day: date

    @property
    def gives_one_date(self) -> bool:
        """Whether the template maps each path to at most one date."""
        return not re.search(
            _VARIABLE_DATE_POSITION,
            re.sub("|".join(map(re.escape, DATE_TOKENS)), "\n", self.template),
        )


@dataclass(frozen=True)
class _PendingEntries:
    """A snapshot of the entries not yet in any ledger, and of each ledger's next batch ID.

    ``is_open`` filters a ledger to the rows that could match these entries.
    """

    entries: DataFrame
    next_batch_ids: Mapping[str, int]
    is_open: Column


@dataclass
class FeedIngest:
    """Multi-feed ingestion job. Templates are relative to ``root``; ``reader_options`` is keyed by file format.

    Any setting may change between runs. Ledger lookups are limited to the dates covered by the longest window, so
    their cost does not grow with history. The full ledger is only searched for feeds whose template has changed or
    can map one path to several dates. If a streaming sink has a commit log in a feed's date folder, or in a parent
    of all its date folders, only committed files are ingested. The feeds' cleanup settings are not applied.
    """

    spark: SparkSession
    feeds: DataFrame
    root: str
    output: str
    reader_options: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    clock: Clock = utc_now
    on_listing: Callable[[ListingStats], None] | None = None

    def run(self) -> None:
        """Ingest the new files of each usable feed.

        Corrupt files are quarantined without affecting other files. A feed whose config does not
        match its files does not block other feeds: it is reported by :meth:`skipped`, and
        :meth:`failed` returns True. Any other error, such as a failed write, is raised. The next
        run then retries the remaining files, even if their dates have left the window.
        """
        self._take(capped=False)

    def step(self) -> None:
        """Like :meth:`run`, but limit each feed to its oldest ``max_files`` files so a backlog cannot delay others.

        Feeds without a valid limit ingest all files. Files from a failed run are always retried first, all at once.
        """
        self._take(capped=True)

    def _take(self, capped: bool) -> None:
        at = self.clock()
        output = Folder(self.spark, self.output)
        checked_feeds = check_feeds(self.feeds)
        prev_state, plan = output.latest(_PLAN) or {}, Scratch(
            self.spark, output.uri, name := f"plans/{new_attempt_id()}"
        )
        with Scratch(self.spark) as scratch:
            days, feeds = _windows(checked_feeds.filter(is_usable()), at, scratch.keep)
            state = {
                "templates": self._steady_templates(feeds, prev_state.get("templates"))
            }

            def save_plan(entries: DataFrame) -> DataFrame:
                entries = (
                    _apply_feed_limits(scratch.keep(entries), feeds, scratch.keep)
                    if capped
                    else entries
                )
                return plan.keep(entries.drop("is_redo"))

            pending, reader_groups = self._poll(
                at, days, feeds, prev_state | state, save_plan
            )
            if reader_groups:
                output.publish(_PLAN, {**state, "entries": f"{name}/{plan.names()[0]}"})
            with ThreadPoolExecutor(_MAX_CONCURRENT_READERS) as pool:
                results = pool.map(
                    lambda group: self._ingest(pending, *group, at, scratch.keep),
                    reader_groups,
                )
                failures = {
                    feed_id: reason
                    for result in results
                    for feed_id, reason in result.items()
                }
        self._report(checked_feeds.filter(~is_usable()), failures, at)
        if reader_groups or state != prev_state:
            output.publish(_PLAN, state)
        # Not reached on an exception, which leaves the plan in place for the next run to resume.
        plan.remove()

    def failed(self) -> bool:
        """Return whether the last run failed to read any usable feed."""
        return (
            not self.skipped().filter(F.col("reason").startswith(_UNREADABLE)).isEmpty()
        )

    def damaged(self) -> DataFrame:
        """Return the quarantined files and their ``error``, once for each feed that listed them."""
        return self._gathered(CORRUPT, _CORRUPT_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return the files ingested by each feed, with their row counts."""
        return self._gathered(LEDGER, _LEDGER_SCHEMA)

    def _gathered(self, name: str, schema: str) -> DataFrame:
        empty_df = empty_frame(self.spark, schema)
        dfs = [
            tables.read(name).select(empty_df.columns)
            for tables in self._tables().values()
            if name in tables
        ]
        return reduce(DataFrame.unionAll, dfs, empty_df)

    def records(self, feed_id: int) -> DataFrame:
        """Return the records a feed has ingested with its current format and schema."""
        feed_filter = F.col("feed_id") == feed_id
        reader_key = self.feeds.filter(feed_filter).select(*_READER_KEY).first()
        if reader_key is None:
            raise KeyError(f"There is no feed {feed_id}.")
        return self._sink(_reader_id(*reader_key)).read(self.spark).filter(feed_filter)

    def skipped(self) -> DataFrame:
        """Return ``feed_id, reason, run_at`` for the feeds that the last run could not ingest."""
        return (
            BatchTables(self.spark, f"{self.output}/runs")
            .read("skipped", last_only=True)
            .drop("batch_id")
        )

    def _sink(self, reader_id: str) -> TableSink:
        return TableSink(f"{self.output}/records/{reader_id}", ledger=True)

    def _tables(self) -> dict[str, BatchTables]:
        return {
            name: self._sink(name).tables(self.spark)
            for name in Folder(self.spark, self.output).names("records")
        }

    def _steady_templates(
        self, feeds: list[_Feed], previous: dict | None
    ) -> dict[str, str | None]:
        """Map every feed that was ever usable to its template, or to None once its ledger dates are unreliable."""
        if previous is None:
            previous = {
                str(feed_id): None
                for (feed_id,) in self.ledger().select("feed_id").distinct().collect()
            }
        current = {
            str(feed.id): feed.template if feed.gives_one_date else None
            for feed in feeds
        }
        return previous | {
            key: template if previous.get(key, template) == template else None
            for key, template in current.items()
        }

    def _poll(
        self,
        at: datetime,
        days: DataFrame,
        feeds: list[_Feed],
        state: dict,
        materialize: Keep,
    ) -> tuple[_PendingEntries, list[tuple]]:
        """Materialize the pending entries and return them with their feed IDs grouped by format and schema."""
        start_time = time.monotonic()
        root = Folder(self.spark, self.root)
        first_day = min((feed.first_day for feed in feeds), default=date.max)
        listed = self._listed(root, days, feeds).persist()
        try:
            n_listed, has_logs = listed.selectExpr(
                "count(*)", "any(sink_log IS NOT NULL)"
            ).first()
            listing_ms = round(1000 * (time.monotonic() - start_time))
            entries = drop_uncommitted_files(listed, root.uri) if has_logs else listed
            entries = entries.drop("sink_log").withColumn("is_redo", F.lit(False))
            if "entries" in state:
                retry_entries = self._unfinished(state["entries"], days).withColumn(
                    "is_redo", F.lit(True)
                )
                entries = retry_entries.unionByName(
                    entries.join(retry_entries, _ENTRY_KEY, "left_anti")
                )
                first_day = min(
                    first_day,
                    retry_entries.agg(F.min("path_date")).first()[0] or date.max,
                )
            full_scan_ids = [
                int(feed_id)
                for feed_id, template in state["templates"].items()
                if template is None
            ]
            ledger_filter = F.expr(f"path_date >= DATE '{first_day}'") | F.col(
                "feed_id"
            ).isin(full_scan_ids)
            pending = self._unread(entries, ledger_filter, materialize)
        finally:
            listed.unpersist()
        reader_groups = (
            pending.entries.groupBy(*_READER_KEY)
            .agg(F.collect_set("feed_id"), F.count("*"))
            .collect()
        )
        stats = ListingStats.report(
            at, n_listed, sum(group[-1] for group in reader_groups), listing_ms
        )
        if self.on_listing:
            self.on_listing(stats)
        return pending, [group[:-1] for group in reader_groups]

    def _listed(self, root: Folder, days: DataFrame, feeds: list[_Feed]) -> DataFrame:
        files = list_patterns(self.spark, days.select("pattern").distinct(), root.uri)
        # One wildcard pattern can match most of the files, so broadcast or salt the join to avoid skew.
        if sum(feed.n_days for feed in feeds) <= _MAX_BROADCAST_DAYS:
            entries = files.join(F.broadcast(days), "pattern")
        else:
            salted_days = days.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1)))
            )
            entries = never_broadcast(
                files.withColumn("lane", F.pmod(F.hash("path"), _LANES))
            ).join(salted_days, ["pattern", "lane"])
        entries = entries.groupBy(*_ENTRY_KEY, *_READER_KEY).agg(
            *[F.min(name).alias(name) for name in _METADATA_COLUMNS]
        )
        return entries.withColumn(
            "sink_log", F.coalesce("sink_log", *_ancestor_sink_logs(root, feeds))
        )

    def _unfinished(self, plan_path: str, days: DataFrame) -> DataFrame:
        """Load a failed run's entries for feeds that are still usable, with their current format and schema."""
        planned = self.spark.read.parquet(
            escape(f"{Folder(self.spark, self.output).uri}/{plan_path}")
        )
        return planned.drop(*_READER_KEY).join(
            days.select("feed_id", *_READER_KEY).distinct(), "feed_id"
        )

    def _unread(
        self, entries: DataFrame, ledger_filter: Column, materialize: Keep
    ) -> _PendingEntries:
        next_batch_ids = {
            name: tables.next_batch_id() for name, tables in self._tables().items()
        }
        return _PendingEntries(
            materialize(
                entries.join(
                    self.ledger().filter(ledger_filter), _ENTRY_KEY, "left_anti"
                )
            ),
            next_batch_ids,
            ledger_filter,
        )

    def _ingest(
        self,
        pending: _PendingEntries,
        file_format: str,
        schema: str,
        feed_ids: Sequence[int],
        at: datetime,
        materialize: Keep,
    ) -> dict[int, str]:
        """Ingest feeds that share a format and schema. On a config error, bisect them to isolate the failing feeds."""
        entries = pending.entries.filter(F.col("feed_id").isin(*feed_ids))
        reader_id = _reader_id(file_format, schema)
        try:
            options = self.reader_options.get(file_format.lower(), {})
            files = entries.drop(*_READER_KEY)
            source = FileSource(self.root, FixedPaths(), file_format, schema, options)
            writer = SelectedFilesWriter(
                self.spark,
                source,
                self._sink(reader_id),
                files.schema,
                ["feed_id"],
                quarantine=True,
            )
            writer.write(pending.next_batch_ids.get(reader_id, 0), files, at)
            return {}
        except (PySparkException, Py4JJavaError, ValueError) as error:
            if not _is_feed_config_error(error):
                raise
            if len(feed_ids) == 1:
                log.warning("Feed %d could not be read: %s", feed_ids[0], error)
                return {feed_ids[0]: f"{_UNREADABLE}: {error}"}
        failures, mid = {}, len(feed_ids) // 2
        for subset in (feed_ids[:mid], feed_ids[mid:]):
            failures |= self._ingest(
                self._unread(entries, pending.is_open, materialize),
                file_format,
                schema,
                subset,
                at,
                materialize,
            )
        return failures

    def _report(
        self, unusable_feeds: DataFrame, failures: Mapping[int, str], at: datetime
    ) -> None:
        skipped = unusable_feeds.select(
            "feed_id", F.array_join("problems", ", ").alias("reason")
        )
        if failures:
            skipped = skipped.unionAll(
                self.spark.createDataFrame(list(failures.items()), skipped.schema)
            )
        BatchTables(self.spark, f"{self.output}/runs").append(
            skipped=skipped.withColumn("run_at", F.lit(at))
        )


def _windows(
    usable_feeds: DataFrame, at: datetime, materialize: Keep
) -> tuple[DataFrame, list[_Feed]]:
    """Return each feed's window dates and summary, materialized so that a run sees a consistent config snapshot."""
    feed_columns = ["feed_id", "template", "max_files"]
    days = window_days(usable_feeds.withColumn("max_files", file_cap()), F.lit(at))
    days = materialize(days.select(*feed_columns, *_READER_KEY, "pattern", "path_date"))
    feeds = [
        _Feed(*row)
        for row in days.groupBy(feed_columns)
        .agg(F.count("*"), F.min("path_date"))
        .collect()
    ]
    return days.drop("template", "max_files"), feeds


def _ancestor_sink_logs(root: Folder, feeds: list[_Feed]) -> list[Column]:
    """Return one column per commit log located above a feed's date folders, holding its path for matching feeds."""
    feed_ids_by_log = defaultdict(list)
    for feed in feeds:
        feed_ids_by_log[
            f"{literal_prefix_folder(feed.template)}/{SINK_LOG}".lstrip("/")
        ].append(feed.id)
    return [
        F.when(F.col("feed_id").isin(ids), path)
        for path, ids in feed_ids_by_log.items()
        if root.exists(path)
    ]


def _apply_feed_limits(
    entries: DataFrame, feeds: list[_Feed], materialize: Keep
) -> DataFrame:
    """Apply each feed's file limit, keeping all retries. Ranking with a global sort avoids skew from large feeds."""
    if not (counts := dict(sorted(entries.groupBy("feed_id").count().collect()))):
        return entries
    limits = {feed.id: feed.max_files for feed in feeds}
    starts = accumulate(counts.values(), initial=0)
    stops = [
        start + (limits[feed_id] or count)
        for (feed_id, count), start in zip(counts.items(), starts)
    ]
    bounds = entries.sparkSession.createDataFrame(
        pa.table({"feed_id": list(counts), "stop": stops})
    )
    ranked = with_global_rank(
        entries, ["feed_id", F.desc("is_redo"), "modified_at", "path"], materialize
    )
    return (
        ranked.join(bounds, "feed_id")
        .filter("is_redo OR place < stop")
        .select(entries.columns)
    )


def _is_feed_config_error(error: Exception) -> bool:
    return isinstance(error, (ValueError, ParseException)) or bool(
        _CONFIG_ERROR_PATTERN.search(str(error))
    )


def _reader_id(file_format: str, schema: str) -> str:
    return hashlib.sha256(f"{file_format}\n{schema}".encode()).hexdigest()[:16]
