"""Admission control for a job's batches: one size limit, ordering and age limit for all files, regardless of name.

A poll joins a distributed listing with the job's seen-files state, ranks the new files in Spark, and stores them
as a plan. A batch is a range of ranks in that plan. It is recorded before it is read, and replayed until it is
finished, even after its dates have left the window. Only counts and bounds are collected to the driver.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc, utc_now
from daytide.functions.paths import file_name
from daytide.operators.ordering import with_global_rank
from daytide.session import Keep, materialize, never_broadcast
from daytide.sinks.tables import ConcurrentWriterError
from daytide.sources.files import FileSource
from daytide.sources.listing import ListingStats, is_visible, stat_files
from daytide.sources.logs import drop_uncommitted_files
from daytide.sources.odd_names import has_glob_metachars
from daytide.sources.options import READ_ODD_NAMES
from daytide.sources.storage import Folder, Journal, Scratch
from daytide.streaming.memory import SeenFiles, Run, RunStore

CommitLog = Callable[[datetime], DataFrame]

_FILE_COLUMNS = ["path", "modified_at", "size_bytes"]
_NEW_FILE_AGGREGATES = (
    "count_if(is_new) AS n_files",
    "sum(size_bytes) FILTER (WHERE is_new) AS n_bytes",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AdmittedBatch:
    """A recorded batch: its poll time and the ``path, modified_at, size_bytes`` of its files."""

    id: int
    at: datetime
    n_files: int
    files: DataFrame


@dataclass(frozen=True)
class _Plan:
    """The files admitted by one poll. The next batch begins at rank ``start``; ``stop`` is set once it is recorded."""

    run: Run
    at: str
    start: int = 0
    stop: int | None = None


@dataclass(frozen=True)
class _State:
    root: str
    next_batch: int = 0
    memory: SeenFiles = field(default_factory=SeenFiles)
    plan: _Plan | None = None
    adopted: list[str] = field(default_factory=list)

    @classmethod
    def from_json(cls, document: dict) -> _State:
        plan = document["plan"] and _Plan(
            **{**document["plan"], "run": Run(**document["plan"]["run"])}
        )
        return cls(
            **{
                **document,
                "memory": SeenFiles.from_json(document["memory"]),
                "plan": plan,
            }
        )


@dataclass
class Admission:
    """Assign files to batches. All state is stored under ``root``, and source options may change between batches.

    In a folder that has a streaming sink's commit log, only committed files are admitted. If ``commit_log`` is
    set, it returns the paths committed as of a given time and applies to all folders instead. ``on_listing`` is
    called after every poll, including those that find no new files.
    """

    spark: SparkSession
    source: FileSource
    root: str
    clock: Clock = utc_now
    commit_log: CommitLog | None = None
    on_listing: Callable[[ListingStats], None] | None = None

    def __post_init__(self) -> None:
        self.source.options.warn_of_losses(self.source.scheme.span())
        folder, self._store = Folder(self.spark, self.root), Folder(
            self.spark, self.source.root
        )
        self._store.warn_of_unreadable_names()
        self._states, self._runs = Journal(folder, "states"), RunStore(
            self.spark, folder, self.source.scheme
        )
        self._version, self._state = -1, _State(self._store.uri)
        self._listed_position, self._n_too_old = None, 0
        self._load(self._states.last())
        if self._state.root != self._store.uri:
            raise ValueError(
                f"This job remembers paths below {self._state.root}. Keep that root for a new template."
            )

    def _load(self, version: int) -> None:
        if version != self._version:
            self._version, self._state = version, _State.from_json(
                self._states.get(version)
            )

    def _catch_up(self) -> None:
        """Reload the state if another job instance has updated it. The usual, unchanged case costs one call."""
        if self._version + 1 in self._states:
            self._load(self._states.last())

    def _save(self, **changes: object) -> None:
        if (
            state := replace(self._state, **changes)
        ) == self._state and not self.is_new:
            return
        if not self._states.add(self._version + 1, asdict(state)):
            raise ConcurrentWriterError(
                f"Another job is choosing files for {self.root}."
            )
        self._version, self._state = self._version + 1, state

    @property
    def is_new(self) -> bool:
        return self._version < 0

    @property
    def has_open_batch(self) -> bool:
        """Whether a batch has been recorded but not finished."""
        return self._state.plan is not None and self._state.plan.stop is not None

    def open_batch(self) -> AdmittedBatch | None:
        return self._next_batch() if self.has_open_batch else None

    @property
    def n_planned(self) -> int:
        """The number of files from an earlier poll that are still pending."""
        return plan.run.n_files - plan.start if (plan := self._state.plan) else 0

    def begin(self) -> None:
        """Save the initial empty state, so that :attr:`is_new` becomes false."""
        self._save()

    def has_adopted(self, origin: str) -> bool:
        return origin in self._state.adopted

    def adopt(self, origin: str, files: DataFrame, next_batch: int = 0) -> None:
        """Mark ``files`` (``path, modified_at``) as seen. Each ``origin`` is imported only once."""
        self._catch_up()
        if not self.has_adopted(origin):
            state = self._state
            run = self._runs.write(files.select("path", "modified_at"), files.count())
            seen_state = state.memory.with_run(run)
            next_batch = max(state.next_batch, next_batch)
            self._save(
                memory=seen_state,
                next_batch=next_batch,
                adopted=[*state.adopted, origin],
            )

    def remembered(self) -> DataFrame:
        """Return ``path, modified_at`` of the files that would count as seen after a restart."""
        self._catch_up()
        return self._runs.taken(
            self._state.memory, self.source.options.age_limit
        ).select("path", "modified_at")

    def pending(self, window_at: datetime) -> DataFrame:
        """Return the backlog without changing state: files of unfinished batches, plus those a poll would add."""
        self._catch_up()
        seen_state = self._runs.since(self._state.memory, self._first_day(window_at))
        plan = self._state.plan
        new = self._committed(
            materialize(
                self._judged(window_at, seen_state, materialize).filter("is_new")
            ),
            window_at,
        )
        if not plan:
            return new.select(_FILE_COLUMNS)
        planned = self._runs.read([plan.run]).filter(
            f"coalesce(place, 0) >= {plan.start}"
        )
        return planned.select(_FILE_COLUMNS).unionAll(new.select(_FILE_COLUMNS))

    def leftovers(self) -> list[str]:
        """Return orphaned folders that a lifecycle rule may delete once they are older than any running poll."""
        self._catch_up()
        return self._runs.leftovers(self._state.memory.runs)

    def _first_day(self, window_at: datetime) -> date:
        needs_full_history = (
            self.source.options.flag("fileNameOnly") or self.source.inventory
        )
        return (
            date.min if needs_full_history else self.source.scheme.first_day(window_at)
        )

    def batches(
        self, window_at: datetime, single: bool = False
    ) -> Iterator[AdmittedBatch]:
        """Yield an earlier plan's remaining batches, then those of the window's new files; only one if ``single``.

        Pass each batch to :meth:`finish` before requesting the next. With ``single``, no further batches are
        planned. ``latestFirst`` also plans one batch at a time, so new files can take priority over the backlog.
        """
        self._catch_up()
        single_batch = single or self.source.options.flag("latestFirst")
        should_poll = True
        while self._state.plan or should_poll:
            if not self._state.plan:
                should_poll = self._poll(window_at, single_batch)
            if self._state.plan:
                yield self._next_batch()
            if single:
                return

    def finish(self, batch: AdmittedBatch) -> None:
        """Commit a batch once its rows are durably written to the output."""
        plan = self._state.plan
        remaining_plan = (
            replace(plan, start=plan.stop, stop=None)
            if plan.stop < plan.run.n_files
            else None
        )
        self._save(next_batch=batch.id + 1, plan=remaining_plan)
        self._save(memory=self._runs.merged(self._state.memory))

    def _next_batch(self) -> AdmittedBatch:
        plan = self._state.plan
        files = self._runs.read([self._state.plan.run])
        if plan.stop is None:
            self._save(plan=(plan := replace(plan, stop=self._stop_of(plan, files))))
        if (n_files := plan.stop - plan.start) < plan.run.n_files:
            files = files.filter(F.col("place").between(plan.start, plan.stop - 1))
        return AdmittedBatch(
            self._state.next_batch, utc(plan.at), n_files, files.select(_FILE_COLUMNS)
        )

    def _stop_of(self, plan: _Plan, files: DataFrame) -> int:
        """Return the batch's exclusive end rank. Admit at least one file, so an oversized file cannot block others."""
        options = self.source.options
        if options.max_bytes is None:
            return min(
                plan.start + (options.max_files or plan.run.n_files), plan.run.n_files
            )
        offset = (
            files.filter(F.col("place") == plan.start)
            .selectExpr("total - size_bytes")
            .first()[0]
        )
        stop_df = files.filter(
            F.col("total").between(offset, offset + options.max_bytes)
        ).agg(F.max("place") + 1)
        return max(plan.start + 1, stop_df.first()[0] or 0)

    def _poll(self, window_at: datetime, single_batch: bool) -> bool:
        """Plan the window's new files, if any, and return whether some remain unplanned."""
        now, start_time = self.clock(), time.monotonic()
        seen_state = self._runs.forget(self._state.memory, self._first_day(window_at))
        with Scratch(self.spark, self.root) as scratch:
            classified = self._judged(window_at, seen_state, scratch.keep).persist()
            try:
                aggs = (
                    "count(*)",
                    "count_if(is_too_old)",
                    "any(is_new AND sink_log IS NOT NULL)",
                    *_NEW_FILE_AGGREGATES,
                )
                n_listed, n_too_old, has_logs, n_new, n_bytes = classified.selectExpr(
                    *aggs
                ).first()
                new = classified.filter("is_new")
                if n_new and (
                    has_logs or self.commit_log or self.source.outer_log(self.spark)
                ):
                    new = scratch.keep(self._committed(new, window_at))
                    n_new, n_bytes = new.selectExpr(*_NEW_FILE_AGGREGATES).first()
                stats = ListingStats.report(
                    now, n_listed, n_new, round(1000 * (time.monotonic() - start_time))
                )
                plan = (
                    self._plan(
                        new.select(_FILE_COLUMNS),
                        n_new,
                        n_bytes,
                        single_batch,
                        scratch.keep,
                        now,
                    )
                    if n_new
                    else None
                )
            finally:
                classified.unpersist()
        self._save(
            memory=seen_state.with_run(plan.run) if plan else seen_state, plan=plan
        )
        if n_too_old > self._n_too_old:
            log.warning(
                "%d files in the window are never read, as maxFileAge makes them too old.",
                n_too_old,
            )
        self._n_too_old = n_too_old
        if self.on_listing:
            self.on_listing(stats)
        return plan is not None and plan.run.n_files < n_new

    def _listing(self, window_at: datetime, materialize_fn: Keep) -> DataFrame:
        """List the window's files. A non-recursive listing is lazy, so its plan is reused until the window moves."""
        position = self.source.scheme.position(window_at)
        if (
            position is None
            or position != self._listed_position
            or self.source.options.flag("recursiveFileLookup")
        ):
            self._listed = self.source.listing(
                self.spark, window_at, materialize_fn
            ).drop("depth")
            self._listed_position = position
        return self._listed

    def _judged(
        self, window_at: datetime, seen_state: SeenFiles, materialize_fn: Keep
    ) -> DataFrame:
        """Return the window and inventory files, with ``is_new`` set for those neither seen nor too old.

        If the seen-files state is bounded by date, its expired entries are read too. ``is_too_old`` then flags
        the unseen files that the age limit drops.
        """
        source = self.source
        options = self.source.options
        is_bounded = seen_state.first_day > str(date.min)
        files = self._listing(window_at, materialize_fn)
        seen = self._runs.taken(seen_state, None if is_bounded else options.age_limit)
        if source.inventory:
            # Most inventory files were ingested long ago, so only stat the unseen ones.
            unseen = (
                source.inventory()
                .select("path")
                .filter(is_visible())
                .distinct()
                .join(seen, "path", "left_anti")
            )
            files = files.unionByName(stat_files(unseen, self._store.uri))
            files = files.groupBy("path").agg(
                *(F.max(name).alias(name) for name in files.columns[1:])
            )

        join_key = file_name("path") if options.flag("fileNameOnly") else F.col("path")
        seen_keys = seen.groupBy(join_key.alias("known")).agg(
            F.expr("max(unix_millis(modified_at)) AS known_ms")
        )
        is_new = F.isnull("known")
        is_too_old = F.lit(False)
        if (cutoff_ms := seen_state.oldest_ms(options.age_limit)) is not None:
            is_recent = f"unix_millis(modified_at) >= {cutoff_ms}"
            is_new = F.expr(
                f"{is_recent} AND (known IS NULL OR known_ms < {cutoff_ms})"
            )
            is_too_old = F.expr(f"{is_bounded} AND known IS NULL AND NOT {is_recent}")
        if not options.flag(READ_ODD_NAMES, True):
            is_new &= ~has_glob_metachars(file_name("path"))
        joined = files.join(seen_keys, join_key == F.col("known"), "left")
        return joined.select(
            *files.columns, is_new.alias("is_new"), is_too_old.alias("is_too_old")
        )

    def _committed(self, files: DataFrame, window_at: datetime) -> DataFrame:
        if self.commit_log:
            return files.join(
                never_broadcast(self.commit_log(window_at)), "path", "left_semi"
            )
        if outer_log := self.source.outer_log(self.spark):
            files = files.fillna(outer_log, "sink_log")
        return drop_uncommitted_files(files, self._store.uri)

    def _plan(
        self,
        files: DataFrame,
        n_files: int,
        n_bytes: int,
        single_batch: bool,
        materialize_fn: Keep,
        now: datetime,
    ) -> _Plan | None:
        """Store the files as a plan. Rank them, with one global sort, only if together they exceed the batch limit."""
        options = self.source.options
        sort_order = [
            (F.desc if options.flag("latestFirst") else F.asc)(name)
            for name in ("modified_at", "path")
        ]
        if n_files <= (options.max_files or n_files) and n_bytes <= (
            options.max_bytes or n_bytes
        ):
            single_batch = True
        elif single_batch and options.max_files:
            files = files.orderBy(sort_order).limit(options.max_files)
        else:
            files = with_global_rank(
                files, sort_order, materialize_fn, F.col("size_bytes")
            )
            files = (
                files.filter(f"place = 0 OR total <= {options.max_bytes}")
                if single_batch
                else files
            )
        # Losing an executor may cause the listing to be recomputed, so the stored run is the source of truth.
        run = self._runs.write(files, n_files)
        return (
            _Plan(run, now.isoformat(), stop=run.n_files if single_batch else None)
            if run.n_files
            else None
        )
