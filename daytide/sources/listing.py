"""List storage on the executors and return a DataFrame of files, including empty files.

The listing is breadth-first and repartitions the directories found at each level across all tasks. Tasks only list
individual directories, never whole subtrees, however skewed the tree is, and the result stays distributed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daytide.functions.paths import file_name
from daytide.plans import templates
from daytide.session import Keep, materialize, task_slots
from daytide.sources.hadoop import get_store_calls

SINK_LOG = "_spark_metadata"
SLOW_LISTING_MS = 2_000
ROUTES_PER_LISTING = 10_000
"""Approximate number of patterns that share one listing of a common directory. Affects performance only."""

# A route is a pattern parsed into steps. Each step descends ``into`` a literal subdirectory and continues with
# every matching entry. The literal ``tail`` follows the last step.
_STEP = pa.struct(
    [("into", pa.string()), ("head", pa.string()), ("regex", pa.string())]
)
_ROUTE = pa.schema(
    [("pattern", pa.string()), ("steps", pa.list_(_STEP)), ("tail", pa.string())]
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ListingStats:
    """Metrics for one poll of a window: total file count, new file count and listing duration."""

    polled_at: datetime
    n_listed: int
    n_new: int
    listing_ms: int
    warned: bool

    @classmethod
    def report(
        cls, polled_at: datetime, n_listed: int, n_new: int, listing_ms: int
    ) -> ListingStats:
        """Log and return the listing metrics. Slow listings are logged as warnings."""
        is_slow = listing_ms > SLOW_LISTING_MS
        log.log(
            logging.WARNING if is_slow else logging.DEBUG,
            "Listed %d files in %d ms.",
            n_listed,
            listing_ms,
        )
        return cls(polled_at, n_listed, n_new, listing_ms, is_slow)


def repartition_for_io(rows: DataFrame) -> DataFrame:
    """Repartition across all task slots to parallelize slow per-row storage calls.

    Uses hash partitioning rather than round-robin: a listing recomputed after executor loss may have
    changed, and each row must still go to the same partition.
    """
    return rows.repartition(task_slots(rows.sparkSession), *rows.columns)


def text_frame(spark: SparkSession, column: str, texts: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({column: pa.array(texts, pa.string())}))


def list_patterns(
    spark: SparkSession,
    patterns: DataFrame | Sequence[str],
    root: str,
    recursive: bool = False,
    name_filter: str | None = None,
    keep: Keep = materialize,
) -> DataFrame:
    """List the files Spark would read for each pattern, with the columns of :func:`walk` except ``is_folder``."""
    entries = walk(spark, patterns, root, is_visible() if recursive else None, keep)
    file_filter = ~F.col("is_folder") & is_visible()
    if name_filter:
        file_filter &= file_name("path").rlike(
            _anchor_regex(templates.to_regex(name_filter))
        )
    return entries.where(file_filter).drop("is_folder")


def walk(
    spark: SparkSession,
    patterns: DataFrame | Sequence[str],
    root: str,
    descend: Column | None = None,
    keep: Keep = materialize,
) -> DataFrame:
    """List matching files and the contents of matching directories, recursing where ``descend`` is true.

    Returns ``pattern, path, is_folder, depth, modified_at, size_bytes, sink_log``, including hidden entries.
    ``depth`` is the number of directories between the matched directory and the entry. ``sink_log`` is the
    streaming sink commit log in the matched directory, if any. ``keep`` materializes each level of the traversal.
    """
    matches = _match_routes(spark, patterns, root).where(file_name("path") != SINK_LOG)
    is_file = F.expr("NOT entry.is_folder AND tail = ''")
    listings = with_uri(matches, root).select(
        "pattern",
        F.when(is_file, F.array("entry"))
        .otherwise(_entries(spark, root))
        .alias("entries"),
    )
    # One call lists both the commit log and its sibling files, so those files are never seen without the log.
    log_uri = f"get(filter(entries, entry -> entry.is_folder AND endswith(entry.uri, '/{SINK_LOG}')), 0).uri"
    listings = listings.selectExpr(
        "*", "0 AS depth", f"substr({log_uri}, {len(root) + 2}) AS sink_log"
    )
    if descend is None:
        return _explode_entries(listings, root)

    levels = [keep(_explode_entries(listings, root))]
    while not (folders := levels[-1].where(F.col("is_folder") & descend)).isEmpty():
        folders = with_uri(
            repartition_for_io(
                folders.selectExpr("pattern", "path", "depth + 1 AS depth", "sink_log")
            ),
            root,
        )
        levels.append(
            keep(
                _explode_entries(
                    folders.withColumn("entries", _entries(spark, root)), root
                )
            )
        )
    return reduce(DataFrame.unionAll, levels)


def _build_routes(patterns: Iterable[str]) -> pa.RecordBatch:
    routes = []
    for pattern in patterns:
        for expanded in sorted(set(templates.expand_braces(pattern)) - {""}):
            steps, literal = [], ""
            for segment in filter(None, expanded.split("/")):
                if templates.is_literal(segment):
                    literal += f"/{segment}"
                else:
                    prefix = templates.literal_head(segment)
                    regex = (
                        _anchor_regex(templates.to_regex(segment))
                        if segment.rstrip("*") != prefix
                        else None
                    )
                    steps = [*steps, {"into": literal, "head": prefix, "regex": regex}]
                    literal = ""
            routes.append({"pattern": pattern, "steps": steps, "tail": literal})
    return pa.RecordBatch.from_pylist(routes, _ROUTE)


def _match_routes(
    spark: SparkSession, patterns: DataFrame | Sequence[str], root: str
) -> DataFrame:
    """Return ``pattern, path`` for each candidate match, with the route's ``tail`` and last matched ``entry``.

    Routes that reach the same directory share one listing of it.
    """
    if isinstance(patterns, DataFrame):
        routes = patterns.select("pattern").mapInArrow(
            lambda batches: (
                _build_routes(batch["pattern"].to_pylist()) for batch in batches
            ),
            from_arrow_schema(_ROUTE),
        )
        n_routes, lengths = routes.selectExpr(
            "count(*)", "collect_set(size(steps))"
        ).first()
    else:
        route_batch = _build_routes(patterns)
        routes, n_routes = spark.createDataFrame(
            pa.Table.from_batches([route_batch])
        ), len(route_batch)
        lengths = set(route_batch["steps"].value_lengths().to_pylist())

    def init_routes(length: int) -> DataFrame:
        null_entry = "CAST(NULL AS struct<uri: string, is_folder: boolean, modified_ms: long, size_bytes: long>)"
        return routes.where(f"size(steps) = {length}").selectExpr(
            "*", "'' AS reached", f"{null_entry} AS entry"
        )

    # Shorter routes start in later iterations, so all routes finish in the same one.
    max_length = max(lengths, default=0)
    n_slots = task_slots(spark)
    frontier = init_routes(max_length)
    for steps_left in range(max_length, 0, -1):
        step = f"element_at(steps, {-steps_left})"
        name = "substring_index(entry.uri, '/', -1)"
        salt = f"pmod(xxhash64(pattern), {1 + n_routes // ROUTES_PER_LISTING}) AS lane"
        frontier = frontier.selectExpr(
            f"substr(concat(reached, {step}.into), 2) AS path",
            salt,
            "pattern",
            "steps",
            "tail",
        )
        folders = frontier.repartition(n_slots, "path", "lane").groupBy("path", "lane")
        folders = with_uri(
            folders.agg(F.expr("collect_list(struct(pattern, steps, tail)) AS routes")),
            root,
        )
        children = folders.select(
            "uri", "routes", F.explode(_entries(spark, root)).alias("entry")
        )
        frontier = (
            children.where("entry.uri != uri")
            .selectExpr(
                "inline(routes)",
                f"substr(entry.uri, {len(root) + 1}) AS reached",
                "entry",
            )
            .where(
                f"(entry.is_folder OR ({steps_left} = 1 AND tail = '')) AND startswith({name}, {step}.head)"
            )
            .where(f"{step}.regex IS NULL OR {name} RLIKE {step}.regex")
        )
        frontier = (
            frontier.unionAll(init_routes(steps_left - 1))
            if steps_left - 1 in lengths
            else frontier
        )
    matches = frontier.selectExpr(
        "pattern", "substr(concat(reached, tail), 2) AS path", "tail", "entry"
    )
    return matches.repartition(n_slots, "path")


def _anchor_regex(regex: str) -> str:
    return rf"(?s)\A(?:{regex})\z"


def with_uri(rows: DataFrame, root: str, path: Column | str = "path") -> DataFrame:
    """Add the ``uri`` column used by the storage calls in :mod:`.hadoop`."""
    return rows.withColumn("uri", F.concat(F.lit(f"{root}/"), path))


def _entries(spark: SparkSession, root: str) -> Column:
    calls = get_store_calls(spark, root)
    return F.when(calls.exists, calls.entries)


def _explode_entries(listings: DataFrame, root: str) -> DataFrame:
    metadata_cols = (
        "is_folder",
        "depth",
        "timestamp_millis(modified_ms) AS modified_at",
        "size_bytes",
        "sink_log",
    )
    entries = listings.selectExpr("pattern", "depth", "sink_log", "inline(entries)")
    return entries.selectExpr(
        "pattern", f"substr(uri, {len(root) + 2}) AS path", *metadata_cols
    )


def is_visible() -> Column:
    """Return a predicate on ``path`` that excludes hidden names and in-progress Hadoop copies, as Spark does."""
    return F.expr(
        "left(substring_index(path, '/', -1), 1) NOT IN ('_', '.') AND NOT endswith(path, '._COPYING_')"
    )


def list_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list ``path, modified_at, size_bytes`` for all files under ``root``, including hidden files."""
    return (
        walk(spark, ["*"], root, F.lit(True))
        .where("NOT is_folder")
        .select("path", "modified_at", "size_bytes")
    )


def look_up_paths(paths: DataFrame, root: str) -> DataFrame:
    """List the directory or file at each distinct literal ``path``, like :func:`walk` with it as ``pattern``."""
    lookups = with_uri(repartition_for_io(paths.select("path")), root).withColumn(
        "entries", _entries(paths.sparkSession, root)
    )
    listings = lookups.selectExpr(
        "path AS pattern", "0 AS depth", "string(NULL) AS sink_log", "entries"
    )
    return _explode_entries(listings, root)


def stat_files(paths: DataFrame, root: str) -> DataFrame:
    """Given distinct ``path`` values, return ``path, modified_at, size_bytes, sink_log`` for the existing files."""
    files = look_up_paths(paths, root).where("path = pattern")
    log_path = F.regexp_replace("path", r"[^/]+\z", SINK_LOG)
    sink_log = F.when(get_store_calls(paths.sparkSession, root).exists, log_path).alias(
        "sink_log"
    )
    return with_uri(files, root, log_path).select(
        "path", "modified_at", "size_bytes", sink_log
    )


def stat_required_files(paths: DataFrame, root: str) -> DataFrame:
    """Return ``path, modified_at, size_bytes`` per ``path``. Evaluation fails if any is not an existing file."""
    lookups = with_uri(repartition_for_io(paths.select("path")), root).withColumn(
        "found", _entries(paths.sparkSession, root)
    )
    matching_entry = F.expr("get(filter(found, entry -> entry.uri = uri), 0)")
    file = F.coalesce(
        matching_entry,
        F.raise_error(F.concat(F.lit("The file does not exist: "), "uri")),
    ).alias("file")
    return lookups.select("path", file).selectExpr(
        "path", "timestamp_millis(file.modified_ms) AS modified_at", "file.size_bytes"
    )


def filter_existing_paths(paths: DataFrame, root: str) -> DataFrame:
    """Filter distinct ``path`` values to those that are existing files."""
    return look_up_paths(paths, root).where("path = pattern").select("path")


def read_lines(paths: DataFrame, root: str) -> DataFrame:
    """Read small text files into one row per ``line``, including hidden files that Spark's readers skip."""
    text = get_store_calls(paths.sparkSession, root).content.cast("string")
    return with_uri(repartition_for_io(paths.select("path")), root).select(
        F.explode(F.split(text, "\n")).alias("line")
    )


def count_lines(paths: DataFrame, root: str) -> DataFrame:
    """Return ``path, n_lines`` for text files, including hidden files that Spark's readers skip."""
    n_lines = get_store_calls(paths.sparkSession, root).line_count
    return with_uri(repartition_for_io(paths.select("path")), root).select(
        "path", n_lines.alias("n_lines")
    )
