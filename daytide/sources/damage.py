"""Distinguish corrupt files from storage failures unrelated to a file's content."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from os.path import splitext

import pyarrow as pa
from pyarrow import orc, parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.sources.files import FileSource
from daytide.sources.hadoop import get_store_calls
from daytide.sources.listing import repartition_for_io, with_uri
from daytide.sources.storage import Folder, open_store

FILE_NOT_FOUND_MESSAGE = "The file no longer exists."
MAX_FETCHED_BYTES = 1 << 27
"""Files up to this size are fetched whole via Hadoop. Arrow streams larger ones and needs its own store access."""

_READ_BYTES = 1 << 20
# Arrow codecs by file extension. Hadoop uses its own framing for LZ4 and Snappy, so they cannot be validated here.
_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}

_Opener = Callable[[], pa.NativeFile]


def find_corrupt_files(paths_df: DataFrame, source: FileSource) -> DataFrame:
    """Return ``path, error`` for files that are missing, or that can be read but not fully decoded.

    Parquet and ORC files are decoded; other formats are only decompressed. Empty files are valid.
    Storage read errors are raised rather than reported, since the file itself may be intact.
    """
    file_format = source.format.lower()
    root = Folder(paths_df.sparkSession, source.root).uri
    calls = get_store_calls(paths_df.sparkSession, root)

    def get_file_error(
        path: str, size: int | None, content: pa.BinaryScalar
    ) -> str | None:
        if not size:
            return FILE_NOT_FOUND_MESSAGE if size is None else None
        if content.is_valid:
            return _decoding_error(
                partial(pa.BufferReader, content.as_buffer()), path, file_format
            )
        store, base_path = open_store(root)
        return _decoding_error(
            partial(store.open_input_file, f"{base_path}/{path}"), path, file_format
        )

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = map(
                get_file_error,
                batch["path"].to_pylist(),
                batch["size"].to_pylist(),
                batch["content"],
            )
            yield pa.record_batch(
                [batch["path"], pa.array(list(errors), pa.string())],
                names=["path", "error"],
            )

    files_df = with_uri(repartition_for_io(paths_df.select("path")), root).withColumn(
        "found", F.when(calls.exists, calls.entries)
    )
    files_df = files_df.withColumn(
        "size", F.expr("get(filter(found, entry -> entry.uri = uri), 0).size_bytes")
    )
    content = F.when(F.col("size").between(1, MAX_FETCHED_BYTES), calls.content).alias(
        "content"
    )
    return (
        files_df.select("path", "size", content)
        .mapInArrow(validate_batches, "path string, error string")
        .dropna()
    )


def _decoding_error(open_file: _Opener, path: str, file_format: str) -> str | None:
    try:
        with open_file() as file:
            _decode(file, path, file_format)
    except (pa.ArrowInvalid, OSError) as error:
        with open_file() as file:
            _read_to_eof(file)
        return str(error)
    return None


def _decode(file: pa.NativeFile, path: str, file_format: str) -> None:
    if file_format == "parquet":
        for _ in parquet.ParquetFile(file).iter_batches():
            continue
    elif file_format == "orc":
        orc_file = orc.ORCFile(file)
        for stripe_index in range(orc_file.nstripes):
            orc_file.read_stripe(stripe_index)
    elif codec := _CODECS.get(splitext(path)[1]):
        _read_to_eof(pa.CompressedInputStream(file, codec))


def _read_to_eof(stream: pa.NativeFile) -> None:
    while stream.read(_READ_BYTES):
        continue
