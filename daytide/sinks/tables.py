"""Parquet tables with atomic commits on object stores, which lack atomic folder renames.

Each write goes to a new folder and becomes visible only once a small metadata file references it. Nothing
is overwritten or deleted; ``leftovers`` lists unreferenced folders for a lifecycle rule to clean up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from daytide.plans.templates import escape
from daytide.session import empty_frame, quoted, tune_session
from daytide.sources.storage import Folder, new_attempt_id

COMPACT_EVERY = 16

TableWriter = Callable[..., DataFrame]
Merge = Callable[[DataFrame], DataFrame]

_RUNS = "compacted"
_REPAIRED = "repaired"
_MARKERS_PER_PAGE = 1_000
_MAX_RUN_BYTES = 1 << 30
_FILE_BYTES = 1 << 27


class ConcurrentWriterError(RuntimeError):
    """Raised when two jobs write to the same tables. The failing job has made no duplicate commit."""


class BatchTables:
    """A group of tables that are committed together, one batch at a time.

    The layout is ``<table>/batch_id=<n>/attempt=<id>``. A single marker commits an attempt for all
    tables, and a retried batch supersedes its earlier attempt. Old batches are compacted so that
    reads do not slow down as batches accumulate. A repair overrides a range of batches, whether or
    not they have been compacted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._schemas: dict[str, dict] | None = None

    def declare(self, schemas: Mapping[str, StructType]) -> None:
        """Register the table schemas so that the tables can be read before any rows are written."""
        schemas_json = {name: schema.jsonValue() for name, schema in schemas.items()}
        if schemas_json != self._declared():
            self._folder.publish("_schemas", schemas_json)
            self._schemas = schemas_json

    def _declared(self) -> dict[str, dict]:
        self._schemas = self._schemas or self._folder.latest("_schemas") or {}
        return self._schemas

    def __contains__(self, name: str) -> bool:
        return name in self._declared()

    def commits(self) -> dict[int, str]:
        """Return the committed attempt ID for each uncompacted batch."""
        return self._commits_after(self._compacted()["through"])

    def _commits_after(self, after_id: int) -> dict[int, str]:
        pages = [
            page
            for page in self._folder.names("_commits")
            if int(page) >= (after_id + 1) // _MARKERS_PER_PAGE
        ]
        markers = (
            name.split("-")
            for page in pages
            for name in self._folder.names(f"_commits/{page}")
        )
        commits = {
            int(batch_id): attempt_id
            for batch_id, attempt_id in markers
            if int(batch_id) > after_id
        }
        # A writer may have crashed after claiming a batch but before writing its commit marker.
        if self._folder.exists(
            claim_path := _claim_path(next_id := max(commits, default=after_id) + 1)
        ):
            commits[next_id] = self._folder.read(claim_path)
        return commits

    def _compacted(self) -> dict:
        return self._folder.latest("_compactions") or {"through": -1, "runs": {}}

    def next_batch_id(self) -> int:
        return max(self.commits(), default=-1) + 1

    @contextmanager
    def attempt(self, batch_id: int, first_time: bool = False) -> Iterator[TableWriter]:
        """Yield ``write(name, rows, partition_by=())`` and commit if the block succeeds.

        ``write`` returns the rows read back from storage. ``first_time`` means the batch is not a
        retry and must be claimed, which only one concurrent writer can do.
        """
        attempt_id = new_attempt_id()
        yield self._writer(_batch_folder(batch_id, attempt_id))
        if first_time:
            commits = self.commits()
            if batch_id - 1 in commits:
                self._mark(batch_id - 1, commits[batch_id - 1])
            if batch_id <= max(commits, default=-1) or not self._folder.claim(
                _claim_path(batch_id), attempt_id
            ):
                raise ConcurrentWriterError(
                    f"Another job has committed batch {batch_id} of {self._folder.uri}."
                )
        self._mark(batch_id, attempt_id)

    def _writer(self, folder: str) -> TableWriter:
        def write(
            name: str, rows: DataFrame, partition_by: Sequence[str] = ()
        ) -> DataFrame:
            path = f"{self._folder.uri}/{name}/{folder}"
            rows.write.partitionBy(*partition_by).parquet(path)
            return rows.sparkSession.read.schema(rows.schema).parquet(escape(path))

        return write

    @contextmanager
    def repair(
        self, first_id: int, last_id: int
    ) -> Iterator[Callable[[int], TableWriter]]:
        """Yield a per-batch writer factory and atomically replace the batch range if the block succeeds."""
        folder = f"{_REPAIRED}/{new_attempt_id()}"
        yield lambda batch_id: self._writer(f"{folder}/batch_id={batch_id}")
        table_names = [
            name for name in self._declared() if self._folder.exists(f"{name}/{folder}")
        ]
        active_repairs = [
            repair
            for repair in self._repairs()
            if repair["first"] < first_id or last_id < repair["last"]
        ]
        new_repair = {
            "first": first_id,
            "last": last_id,
            "folder": folder,
            "tables": table_names,
        }
        self._folder.publish("_repairs", {"repairs": [*active_repairs, new_repair]})

    def _repairs(self) -> list[dict]:
        return (self._folder.latest("_repairs") or {"repairs": []})["repairs"]

    def is_repaired(self) -> Column:
        """Return a predicate that is true for rows whose ``batch_id`` is in a repaired range."""
        return reduce(or_, map(_in_range, self._repairs()), F.lit(False))

    def _mark(self, batch_id: int, attempt_id: str) -> None:
        if not self._folder.exists(
            marker := f"_commits/{batch_id // _MARKERS_PER_PAGE:09d}/{batch_id:012d}-{attempt_id}"
        ):
            self._folder.create(marker)

    def append(self, **tables: DataFrame) -> None:
        """Commit the given tables as the next batch."""
        self.declare({name: df.schema for name, df in tables.items()})
        with self.attempt(self.next_batch_id(), first_time=True) as write:
            for name, df in tables.items():
                write(name, df)
        self.compact()

    def compact(
        self,
        min_batches: int = COMPACT_EVERY,
        merge_fns: Mapping[str, Merge] | None = None,
    ) -> None:
        """Compact old batches into one run per table once ``min_batches`` are eligible.

        The last two batches are excluded because a stream may replay them. A new run also absorbs
        preceding runs with no more batches than its own, up to a size limit, so the run count grows
        only logarithmically with batch count or linearly with data size. A table in ``merge_fns`` is
        instead reduced to a single run by its function, whose input and output include ``batch_id``.
        """
        compaction = self._compacted()
        eligible_commits = list(self._commits_after(compaction["through"]).items())[:-2]
        if len(eligible_commits) < min_batches:
            return
        runs_by_table = {}
        for name in self._declared():
            runs = list(compaction["runs"].get(name, []))
            folders = [_batch_folder(*commit) for commit in eligible_commits]
            size = sum(self._folder.size(f"{name}/{path}") for path in folders)
            n_batches = len(eligible_commits)
            run_folders = []
            merge_fn = (merge_fns or {}).get(name)
            if not merge_fn and size > _MAX_RUN_BYTES:
                runs_by_table[name] = [
                    *runs,
                    {"folders": folders, "n_batches": n_batches, "size": size},
                ]
                continue
            while runs and (
                merge_fn
                or (
                    runs[-1]["n_batches"] <= n_batches
                    and runs[-1]["size"] + size <= _MAX_RUN_BYTES
                )
            ):
                run = runs.pop()
                size = size + run["size"]
                n_batches = n_batches + run["n_batches"]
                run_folders = run_folders + run["folders"]
            df = self._read(name, run_folders + folders)
            folder = f"{_RUNS}/{new_attempt_id()}"
            df = (
                merge_fn(df).select(*map(quoted, df.columns))
                if merge_fn
                else df.coalesce(1 + size // _FILE_BYTES)
            )
            df.write.parquet(f"{self._folder.uri}/{name}/{folder}")
            runs_by_table[name] = [
                *runs,
                {"folders": [folder], "n_batches": n_batches, "size": size},
            ]
        self._folder.publish(
            "_compactions", {"through": eligible_commits[-1][0], "runs": runs_by_table}
        )

    def read(
        self, name: str, before: int | None = None, last_only: bool = False
    ) -> DataFrame:
        """Read a table, including its ``batch_id`` column.

        ``before`` is an exclusive upper bound on the batch ID. ``last_only`` reads only the latest matching batch.
        """
        if name not in self:
            raise KeyError(f"{self._folder.uri} has no table {name!r}.")
        compaction = self._compacted()
        commits = self._commits_after(compaction["through"]).items()
        uncompacted = {
            commit[0]: _batch_folder(*commit)
            for commit in commits
            if before is None or commit[0] < before
        }
        folders = list(uncompacted.values())
        df = self._read(
            name,
            folders[-1:] if last_only else _run_folders(compaction, name) + folders,
        )
        for repair in (
            repair for repair in self._repairs() if name in repair["tables"]
        ):
            repaired_df = _read_folders(
                self._spark,
                f"{self._folder.uri}/{name}/{repair['folder']}",
                [""],
                df.schema,
            )
            repaired_df = (
                repaired_df.filter(F.col("batch_id") == max(uncompacted, default=-1))
                if last_only
                else repaired_df
            )
            df = df.filter(~_in_range(repair)).unionAll(repaired_df)
        return df if before is None else df.filter(F.col("batch_id") < before)

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        """Read batch and run folders. ``batch_id`` is a partition column in batches and a data column in runs."""
        schema = StructType.fromJson(self._declared()[name]).add(
            StructField("batch_id", LongType())
        )
        base_path = f"{self._folder.uri}/{name}"
        runs = [folder for folder in folders if folder.startswith(_RUNS)]
        df = _read_folders(
            self._spark,
            base_path,
            [folder for folder in folders if folder not in runs],
            schema,
        )
        return (
            df.unionAll(
                _read_folders(self._spark, base_path, runs, schema, partitioned=False)
            )
            if runs
            else df
        )

    def leftovers(self, snapshots: Sequence[str] = ()) -> list[str]:
        """List unreferenced folders from failed, superseded, compacted or in-progress attempts.

        For tables in ``snapshots``, each batch is a full snapshot. Only the latest is retained, along
        with the previous one in case the latest is replayed.
        """
        compaction = self._compacted()
        uncompacted = [_batch_folder(*commit) for commit in self.commits().items()]
        retained_folders = {
            name: (
                uncompacted[-2:]
                if name in snapshots
                else _run_folders(compaction, name) + uncompacted
            )
            for name in self._declared()
        }
        referenced = {
            f"{name}/{folder}"
            for name, folders in retained_folders.items()
            for folder in folders
        }
        referenced |= {
            f"{name}/{repair['folder']}"
            for repair in self._repairs()
            for name in repair["tables"]
        }
        patterns = f"batch_id=*/attempt=*,{_RUNS}/*,{_REPAIRED}/*"
        return sorted(
            set(
                self._folder.folders_matching(
                    f"{escape(self._folder.uri)}/*/{{{patterns}}}"
                )
            )
            - referenced
        )


def _in_range(repair: dict) -> Column:
    return F.col("batch_id").between(repair["first"], repair["last"])


def _claim_path(batch_id: int) -> str:
    return f"_claims/{batch_id:012d}"


def _batch_folder(batch_id: int, attempt_id: str) -> str:
    return f"batch_id={batch_id}/attempt={attempt_id}"


def _run_folders(compaction: dict, name: str) -> list[str]:
    return [
        folder for run in compaction["runs"].get(name, []) for folder in run["folders"]
    ]


class DayTable:
    """A table partitioned by ``path_date`` that can atomically replace any set of partitions.

    The layout is ``load=<id>/path_date=<day>``; the latest manifest maps each day to its load.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)

    def _manifest(self) -> dict:
        return self._folder.latest("_manifests") or {"schema": None, "days": {}}

    def stamps(self) -> dict[date, str | None]:
        """Return the stamp recorded for each loaded day, including days with no rows."""
        return {
            date.fromisoformat(day): entry["stamp"]
            for day, entry in self._manifest()["days"].items()
        }

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date],
        stamps: Mapping[date, str] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the partitions for ``days`` with ``rows``. Days with no rows become empty.

        ``verify`` receives the staged rows before the commit and can raise to keep the existing partitions.
        """
        load = f"load={new_attempt_id()}"
        rows.write.partitionBy("path_date").parquet(f"{self._folder.uri}/{load}")
        written_days = {
            name.partition("=")[2] for name in self._folder.names(load) if "=" in name
        }
        entries = {
            str(day): {
                "load": load if str(day) in written_days else None,
                "stamp": (stamps or {}).get(day),
            }
            for day in days
        }
        if unexpected_days := written_days - set(entries):
            raise ValueError(
                f"The rows hold days that are not being replaced: {sorted(unexpected_days)}."
            )
        if verify:
            verify(self._read({"schema": rows.schema.jsonValue(), "days": entries}))
        merged_entries = {**self._manifest()["days"], **entries}
        self._folder.publish(
            "_manifests", {"schema": rows.schema.jsonValue(), "days": merged_entries}
        )

    def read(self, with_file: bool = False) -> DataFrame:
        """Read the table. ``with_file`` adds a ``data_file`` column with each row's file path."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            raise KeyError(f"{self._folder.uri} has never been loaded.")
        return self._read(manifest, with_file)

    def _read(self, manifest: dict, with_file: bool = False) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        return _read_folders(
            self._spark, self._folder.uri, _day_folders(manifest), schema, with_file
        )

    def leftovers(self) -> list[str]:
        """List unreferenced partition folders from superseded, uncommitted or in-progress loads."""
        all_folders = self._folder.folders_matching(
            f"{escape(self._folder.uri)}/load=*/path_date=*"
        )
        return sorted(set(all_folders) - set(_day_folders(self._manifest())))


def _day_folders(manifest: dict) -> list[str]:
    return [
        f"{entry['load']}/path_date={day}"
        for day, entry in manifest["days"].items()
        if entry["load"]
    ]


def _read_folders(
    spark: SparkSession,
    base_path: str,
    folders: list[str],
    schema: StructType,
    with_file: bool = False,
    partitioned: bool = True,
) -> DataFrame:
    if not folders:
        return empty_frame(
            spark,
            StructType([*schema]).add("data_file", "string") if with_file else schema,
        )
    tune_session(spark)
    reader = spark.read.schema(schema).options(
        **{"basePath": base_path} if partitioned else {}
    )
    df = reader.parquet(*[escape(f"{base_path}/{name}") for name in folders])
    return df.selectExpr(
        *map(quoted, schema.names),
        *(["_metadata.file_path AS data_file"] if with_file else []),
    )
