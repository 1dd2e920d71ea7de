"""State that tracks the files a job has ingested, at a cost proportional to the window rather than the history.

Entries are stored in runs, which are Parquet tables partitioned by day. A small metadata document lists the active
partitions of each run and the latest file modification time. A day is evicted from it on leaving the window, and is
restored only for a wider window, such as a backfill.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daytide.plans.templates import escape
from daytide.plans.windows import PathScheme
from daytide.session import empty_frame, tune_session
from daytide.sources.storage import Folder, new_attempt_id

RUNS_PER_MERGE = 8
FILES_PER_TASK = 1_000_000

_ENTRY_SCHEMA = (
    "path string, modified_at timestamp, size_bytes long, place long, total long"
)
_SORT_COLUMNS = ("modified_at", "path")
_RUNS, _EXPIRED = "runs", "expired"
# Partition value for paths without a date. It sorts after all dates, so it never expires.
_UNDATED = "undated"


@dataclass(frozen=True)
class Run:
    """Metadata for a stored set of entries. ``tier`` is the number of compactions they have been through."""

    folder: str
    days: list[str]
    n_files: int
    newest_ms: int | None
    tier: int = 0


@dataclass(frozen=True)
class SeenFiles:
    """The runs that list all ingested files for the days from ``first_day`` onward."""

    runs: list[Run] = field(default_factory=list)
    first_day: str = str(date.min)
    newest_ms: int | None = None

    @classmethod
    def from_json(cls, document: dict) -> SeenFiles:
        return cls(**{**document, "runs": [Run(**run) for run in document["runs"]]})

    def with_run(self, run: Run) -> SeenFiles:
        if not run.n_files:
            return self
        newest_ms = (
            run.newest_ms
            if self.newest_ms is None
            else max(run.newest_ms, self.newest_ms)
        )
        return replace(self, runs=[*self.runs, run], newest_ms=newest_ms)

    def oldest_ms(self, max_age: timedelta | None) -> int | None:
        """Return the earliest modification time allowed by ``max_age``. Only ingested files advance this cutoff."""
        if max_age is None or self.newest_ms is None:
            return None
        return self.newest_ms - max_age // timedelta(milliseconds=1)


class RunStore:
    """Stores a job's runs in ``folder``. Runs are immutable, so an earlier :class:`SeenFiles` stays readable."""

    def __init__(self, spark: SparkSession, folder: Folder, scheme: PathScheme) -> None:
        self._spark = spark
        self._folder = folder
        self._scheme = scheme

    def write(self, entries: DataFrame, max_entries: int, tier: int = 0) -> Run:
        """Write entries (at least ``path, modified_at``) as a run. ``max_entries`` is used to avoid small files."""
        folder = f"{_RUNS}/{new_attempt_id()}"
        obs = Observation()
        if not max_entries:
            return Run(folder, [], 0, None)
        day = F.coalesce(
            self._scheme.day_of(F.col("path")).cast("string"), F.lit(_UNDATED)
        )
        days_expr = "array_join(sort_array(collect_set(day)), ' ') AS days"
        agg_exprs = (
            days_expr,
            "count(*) AS n_files",
            "max(unix_millis(modified_at)) AS newest_ms",
        )
        entries = entries.withColumn("day", day)
        n_tasks = -(-max_entries // FILES_PER_TASK)
        entries = (
            entries.repartitionByRange(n_tasks, "day", *_SORT_COLUMNS)
            if n_tasks > 1
            else entries.coalesce(1)
        )
        entries.observe(obs, *map(F.expr, agg_exprs)).write.partitionBy("day").parquet(
            f"{self._folder.uri}/{folder}"
        )
        metrics = obs.get
        return Run(
            folder,
            metrics["days"].split(),
            metrics["n_files"],
            metrics["newest_ms"],
            tier,
        )

    def read(self, runs: list[Run]) -> DataFrame:
        partition_paths = [
            escape(f"{self._folder.uri}/{run.folder}/day={day}")
            for run in runs
            for day in run.days
        ]
        if not partition_paths:
            return empty_frame(self._spark, _ENTRY_SCHEMA)
        tune_session(self._spark)
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*partition_paths)

    def taken(self, memory: SeenFiles, max_age: timedelta | None) -> DataFrame:
        """Return the seen entries within ``max_age``. An older file is treated as new if it is rewritten."""
        if (cutoff_ms := memory.oldest_ms(max_age)) is None:
            return self.read(memory.runs)
        recent_entries = self.read(
            [run for run in memory.runs if run.newest_ms >= cutoff_ms]
        )
        return recent_entries.filter(F.unix_millis("modified_at") >= cutoff_ms)

    def since(self, memory: SeenFiles, first_day: date) -> SeenFiles:
        """Return the state for only the days from ``first_day`` onward, restoring any that were evicted."""
        start_day, runs = str(first_day), list(memory.runs)
        if start_day < memory.first_day:
            days_to_restore = (
                day
                for day in self._folder.names(_EXPIRED)
                if start_day <= day < memory.first_day
            )
            runs += (Run(**run) for day in days_to_restore for run in self._noted(day))
        runs = [
            replace(run, days=[day for day in run.days if day >= start_day])
            for run in runs
        ]
        return replace(
            memory, runs=[run for run in runs if run.days], first_day=start_day
        )

    def forget(self, memory: SeenFiles, first_day: date) -> SeenFiles:
        """Like :meth:`since`, but first record where the evicted days' entries are stored. Idempotent."""
        for day in sorted(
            {day for run in memory.runs for day in run.days if day < str(first_day)}
        ):
            saved, new = self._noted(day), [
                asdict(replace(run, days=[day]))
                for run in memory.runs
                if day in run.days
            ]
            self._folder.publish(
                f"{_EXPIRED}/{day}",
                {"runs": saved + [run for run in new if run not in saved]},
            )
        return self.since(memory, first_day)

    def _noted(self, day: str) -> list[dict]:
        return (self._folder.latest(f"{_EXPIRED}/{day}") or {"runs": []})["runs"]

    def merged(self, memory: SeenFiles) -> SeenFiles:
        """Compact each tier with at least ``RUNS_PER_MERGE`` runs, so the run count grows only logarithmically."""
        for tier, count in sorted(Counter(run.tier for run in memory.runs).items()):
            if count >= RUNS_PER_MERGE:
                tier_runs = [run for run in memory.runs if run.tier == tier]
                entries = self.read(tier_runs).select("path", "modified_at")
                compacted_run = self.write(
                    entries, sum(run.n_files for run in tier_runs), tier + 1
                )
                memory = replace(
                    memory, runs=[run for run in memory.runs if run.tier != tier]
                ).with_run(compacted_run)
        return memory

    def leftovers(self, active_runs: list[Run]) -> list[str]:
        """Return the URIs of unreferenced runs: those already compacted, never committed or still being written."""
        expired = {
            run["folder"]
            for day in self._folder.names(_EXPIRED)
            for run in self._noted(day)
        }
        stored = {f"{_RUNS}/{name}" for name in self._folder.names(_RUNS)}
        return [
            f"{self._folder.uri}/{path}"
            for path in sorted(stored - expired - {run.folder for run in active_runs})
        ]
