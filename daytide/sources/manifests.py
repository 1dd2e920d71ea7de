"""Use manifests to make Spark's built-in file source read an exact set of files from any location.

When a directory has a file sink commit log, the source skips listing and reads the files in the log. A manifest
is a log in that format, so files are scanned in place with predicate pushdown and column pruning.

The exception is paths with glob metacharacters, which make Spark's planning time quadratic (see
:mod:`.odd_names`). These files are read from temporary copies whose glob-safe names encode the original path.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.session import has_shared_folder, shared_folder
from daytide.sources.hadoop import get_store_calls
from daytide.sources.listing import SINK_LOG, repartition_for_io
from daytide.sources.storage import Folder, Scratch, new_attempt_id

STREAM_OPTIONS = {"recursivefilelookup": "true", "maxfileage": "1ms"}
"""Entry timestamps derive from the batch ID, so with this ``maxFileAge`` Spark tracks only the last two batches."""

MANY_FILES = 2_000
"""Spark's readers fetch the status of every input file and collect the results on the driver. Above this threshold,
tasks write the statuses to a manifest instead. Affects performance only."""

SMALL_FILE_BYTES = 1 << 16
"""Files up to this size cost more to open than to read. Affects performance only."""

_BASE_TIMESTAMP = 10**15
# Spark fetches a file's status again before reading it, so these fields only need placeholder values.
_ENTRY_DEFAULTS = {
    "action": "add",
    "isDir": False,
    "size": 1,
    "blockSize": 1,
    "blockReplication": 1,
}
_RETAINED_VERSIONS = 4
_COPIES_FOLDER = "plainly-named-copies"
_GLOB_METACHAR = re.compile(r"[*?\[\]{}\\]")
_TO_ESCAPE = re.compile(r"[*?\[\]{}\\~]")
# An escaped name can exceed the file system's length limit. It is then split into directories with this separator.
_BREAK, _LONGEST_NAME, _PIECE = "~/-", 240, 60


class Manifest:
    """A manifest in a new directory under ``parent`` for one stream run. It lists only the latest published entries."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        if _GLOB_METACHAR.search(parent):
            raise ValueError(
                f"Spark would take {parent} for a glob; choose a checkpoint without such characters."
            )
        if _ignores_sink_metadata(spark):
            raise ValueError(
                "This session ignores commit logs, so its streams would find no file in a manifest."
            )
        self._folder = Scratch(spark, parent)
        self._version = 0
        self.uri = self._folder.uri
        self.show([])

    def show(self, entries: Sequence[str]) -> None:
        # A compact file supersedes all earlier log versions.
        self._folder.create(
            f"{SINK_LOG}/{self._version}.compact", "\n".join(["v1", *entries])
        )
        if self._version >= _RETAINED_VERSIONS:
            self._folder.remove(
                f"{SINK_LOG}/{self._version - _RETAINED_VERSIONS}.compact"
            )
        self._version += 1

    def remove(self) -> None:
        self._folder.remove()


def _ignores_sink_metadata(spark: SparkSession) -> bool:
    return (
        spark.conf.get(
            "spark.sql.streaming.fileStreamSink.ignoreMetadata", "false"
        ).lower()
        == "true"
    )


def supports_manifests(spark: SparkSession, folder: str) -> bool:
    return not (_GLOB_METACHAR.search(folder) or _ignores_sink_metadata(spark))


def can_share_manifests(spark: SparkSession) -> bool:
    return has_shared_folder(spark) and supports_manifests(spark, shared_folder(spark))


def write_manifests(
    files: DataFrame, root: str, scratch: Scratch, n_slices: int = 1
) -> list[str]:
    """Hash-partition ``path, modified_at, size_bytes`` rows into manifests, one directory per batch read.

    Batch reads trust the recorded sizes, so these must be current. They skip file lookups and accept any file name.
    """
    return [
        *_write_slices(
            files, root, scratch, F.pmod(F.xxhash64("path"), F.lit(n_slices)), n_slices
        ).values()
    ]


def write_manifests_by_size(
    files: DataFrame, root: str, scratch: Scratch
) -> tuple[list[str], list[str]]:
    """Write separate manifests for small and large files in one pass. See :func:`write_manifests`."""
    folders = _write_slices(
        files, root, scratch, (F.col("size_bytes") > SMALL_FILE_BYTES).cast("int"), 2
    )
    return tuple(
        [folders[slice_id]] if slice_id in folders else [] for slice_id in (0, 1)
    )


def _write_slices(
    files: DataFrame, root: str, scratch: Scratch, slice_expr: Column, n_slices: int
) -> dict[int, str]:
    file_status = {
        "path": encoded_uri(root),
        "modificationTime": F.unix_millis("modified_at"),
        "size": F.col("size_bytes"),
    }
    fields = {
        name: F.lit(value) for name, value in _ENTRY_DEFAULTS.items()
    } | file_status
    entry = F.to_json(F.struct(*(value.alias(name) for name, value in fields.items())))
    entries = files.select(slice_expr.alias("slice"), entry.alias("entry"))
    log_text = F.concat_ws("\n", F.lit("v1"), F.collect_list("entry"))
    logs = entries.repartition(n_slices, "slice").groupBy("slice").agg(log_text)
    logs.write.partitionBy("slice").text(
        f"{scratch.uri}/{(name := new_attempt_id())}", compression="none"
    )
    folders = [
        f"{name}/{partition}"
        for partition in scratch.names(name)
        if partition.startswith("slice=")
    ]
    for folder in folders:
        (log_file,) = scratch.names(folder)
        scratch.move(f"{folder}/{log_file}", f"{folder}/{SINK_LOG}/0")
    return {
        int(folder.rpartition("=")[2]): f"{scratch.uri}/{folder}" for folder in folders
    }


def encoded_uri(root: str) -> Column:
    """Return the percent-encoded URI of a ``path`` under ``root``."""
    encoded_path = F.replace(
        F.replace(F.url_encode("path"), F.lit("+"), F.lit("%20")),
        F.lit("%2F"),
        F.lit("/"),
    )
    return F.concat(F.lit(f"{quote(root, safe='/:@')}/"), encoded_path)


def build_manifest_entry(uri: str, batch_id: int) -> str:
    return json.dumps(
        {"path": uri, "modificationTime": _BASE_TIMESTAMP + batch_id, **_ENTRY_DEFAULTS}
    )


def copies_folder(batch_id: int) -> str:
    return f"{_COPIES_FOLDER}/{batch_id}"


def build_manifest_entries(
    files: DataFrame, root: str, batch_id: int, base_dir: Folder
) -> list[str]:
    """Build manifest entries for a batch of ``path, modified_at``. Its :func:`copies_folder` is under ``base_dir``.

    Publishing the entries is idempotent, as Spark skips those it has seen. Each URI has a query string, which Hadoop
    ignores. It makes the path unique per batch and preserves the file's real modification time in the checkpoint.
    """
    entries, copies = [], []
    for path, modified_ms in zip(
        *files.select("path", F.unix_millis("modified_at"))
        .toArrow()
        .to_pydict()
        .values()
    ):
        if _GLOB_METACHAR.search(uri := f"{root}/{path}"):
            copy_uri = "/".join(
                [
                    base_dir.uri,
                    copies_folder(batch_id),
                    str(modified_ms),
                    *map(_encode_file_name, path.split("/")),
                ]
            )
            copies.append({"uri": uri, "target": copy_uri})
            uri = copy_uri
        entries.append(
            build_manifest_entry(
                f"{quote(uri, safe='/:@')}?modified={modified_ms}&batch={batch_id}",
                batch_id,
            )
        )
    if copies and not base_dir.exists(
        completion_marker := f"{copies_folder(batch_id)}/_complete"
    ):
        spark = files.sparkSession
        calls = get_store_calls(files.sparkSession, root)
        copied = F.when(
            calls.exists, calls.copied_to(get_store_calls(spark, base_dir.uri))
        ).alias("copied")
        repartition_for_io(spark.createDataFrame(pa.Table.from_pylist(copies))).select(
            copied
        ).write.save(None, "noop", "append")
        base_dir.create(completion_marker)
    return entries


def _encode_file_name(name: str) -> str:
    def escape(text: str) -> str:
        return _TO_ESCAPE.sub(lambda match: f"~{ord(match.group()):02X}", text)

    if len(escape(name).encode()) <= _LONGEST_NAME:
        return escape(name)
    return _BREAK.join(
        escape(name[max(stop - _PIECE, 0) : stop])
        for stop in reversed(range(len(name), 0, -_PIECE))
    )


def resolve_original_file(file: Column, root: str) -> Column:
    """Return a struct of percent-encoded ``uri`` and ``modified_at``, mapping a glob-safe copy to its original."""
    path_parts = F.split(
        F.substring_index(file["uri"], f"/{_COPIES_FOLDER}/", -1), "/", 3
    )
    original_uri = F.concat(
        F.lit(f"{quote(root, safe='/:@')}/"),
        F.translate(F.replace(path_parts[2], F.lit(_BREAK)), "~", "%"),
    )
    is_copy = file["uri"].contains(f"/{_COPIES_FOLDER}/")
    modified_at = F.when(
        is_copy, F.timestamp_millis(path_parts[1].cast("long"))
    ).otherwise(file["modified_at"])
    return file.withField(
        "uri", F.when(is_copy, original_uri).otherwise(file["uri"])
    ).withField("modified_at", modified_at)


def resolve_logged_file(root: str) -> Column:
    """Apply :func:`resolve_original_file` to a checkpoint entry's ``path, timestamp``, from a manifest or not."""
    modified_ms = F.coalesce(
        F.regexp_extract("path", r"\?modified=(-?\d+)", 1).try_cast("long"),
        F.col("timestamp"),
    )
    uri = F.substring_index("path", "?", 1)
    return resolve_original_file(
        F.struct(
            uri.alias("uri"), F.timestamp_millis(modified_ms).alias("modified_at")
        ),
        root,
    )
