"""Tests for corrupt file detection. All corruption here is synthetic."""

import bz2
import gzip
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc, parquet

from daytide import LedgerIngest, TableSink
from daytide.sources import damage
from tests.compare import to_multiset
from tests.stores import create_df, table, values


def encode_sample_file(kind):
    json_lines = "".join(
        f'{{"id": {record_id}}}\n' for record_id in range(5_000)
    ).encode()
    if kind in ("gz", "bz2"):
        return {"gz": gzip, "bz2": bz2}[kind].compress(json_lines)
    stream = pa.BufferOutputStream()
    {"parquet": parquet, "orc": orc}[kind].write_table(
        table("id long", zip(range(5_000))), stream
    )
    return stream.getvalue().to_pybytes()


def write_bytes(landing, name, content):
    Path(landing.root, path := landing.put_ids("03/01", name)).write_bytes(content)
    return path


@pytest.mark.parametrize("route", ["fetched", "streamed"])
@pytest.mark.parametrize(
    "kind, file_format",
    [("gz", "json"), ("bz2", "json"), ("parquet", "parquet"), ("orc", "orc")],
)
def test_detects_truncated_and_missing_files(
    spark, landing, mounted, monkeypatch, route, kind, file_format
):
    source = replace(landing.source(), format=file_format)
    valid_bytes = encode_sample_file(kind)
    if route == "fetched":
        source = replace(source, root=f"{mounted}/store")
    else:
        monkeypatch.setattr(damage, "MAX_FETCHED_BYTES", 10)
    contents = {
        "sound [1]%": valid_bytes,
        "empty": b"",
        "cut": valid_bytes[: len(valid_bytes) // 2],
    }
    valid_path, empty_path, truncated_path = (
        write_bytes(landing, f"{name}.{kind}", content)
        for name, content in contents.items()
    )
    paths_df = create_df(
        spark,
        "path string",
        zip([valid_path, empty_path, truncated_path, "absent", "logs/a"]),
    )
    errors = dict(damage.find_corrupt_files(paths_df, source).collect())
    assert errors.pop(truncated_path) != damage.FILE_NOT_FOUND_MESSAGE
    assert errors == dict.fromkeys(["absent", "logs/a"], damage.FILE_NOT_FOUND_MESSAGE)


def test_quarantine_supports_hadoop_only_filesystem(spark, landing, mounted):
    valid_bytes = encode_sample_file("parquet")
    write_bytes(landing, "sound", valid_bytes)
    write_bytes(landing, "cut", valid_bytes[:-9])
    source = replace(landing.source(), root=f"{mounted}/store", format="parquet")
    job = LedgerIngest(
        spark,
        source,
        TableSink(f"{mounted}/output"),
        clock=landing.clock,
        quarantine=True,
    )
    assert job.run() == 2 and values(job.output()) == list(range(5_000))
    assert to_multiset(job.outcomes().select("file_name", "status")) == to_multiset(
        [("sound", "ingested"), ("cut", "damaged")]
    )
