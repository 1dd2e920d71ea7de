"""Tests for deleting and archiving the source files of committed batches."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daytide import FolderSink, IngestJob
from daytide.sources.hadoop import StoreCalls, get_store_calls
from daytide.sources.listing import count_lines
from daytide.streaming import cleanup
from daytide.streaming.cleanup import CleaningIngest, WorkingCopy
from tests.compare import to_multiset
from tests.stores import create_df, values


@pytest.fixture
def files(landing):
    """Write sample files and return the paths to be ingested and the paths that cleanup must retain."""
    ingested = [
        landing.put_ids("03/01", "a b%20+é[1]", 1, 1),
        landing.put_ids("02/29", "empty"),
        landing.put_ids("03/01", "f", 2),
    ]
    retained = [
        landing.put_ids("03/01", name, 9)
        for name in ("_hidden", "05/nested", "sub[1]/nested")
    ]
    return ingested, [
        *retained,
        landing.put_ids("02/28", "old", 9),
        landing.put_ids("3/1", "undated", 9),
    ]


def make_job(spark, landing, working_copy, transform=None):
    source = replace(landing.source(), root=working_copy.root)
    return IngestJob(
        spark,
        source,
        FolderSink(landing.output),
        landing.checkpoint,
        transform,
        landing.clock,
    )


def to_local_path(uri):
    return uri.removeprefix("file:")


def test_deletes_only_ingested_files_and_only_from_working_copy(spark, landing, files):
    ingested, retained = files
    working_copy = WorkingCopy(spark, landing.root)
    cleanup_job = CleaningIngest(working_copy, make_job(spark, landing, working_copy))
    cleanup_job.run()
    assert values(cleanup_job.job.output()) == [1, 1, 2]
    assert landing.paths(to_local_path(working_copy.root)) == sorted(retained)
    expected = [
        *zip(ingested, ["deleted"] * 3, (2, 0, 1)),
        *((path, "source", 0) for path in retained),
    ]
    assert to_multiset(cleanup_job.row_counts()) == to_multiset(expected)
    assert landing.paths() == sorted(ingested + retained)


def test_archiving_preserves_path_and_content(spark, landing, files):
    ingested, retained = files
    working_copy = WorkingCopy(spark, landing.root)
    archive = str(landing.folder / "archive")
    cleanup_job = CleaningIngest(
        working_copy, make_job(spark, landing, working_copy), "archive", archive
    )
    cleanup_job.run()
    assert landing.paths(archive) == sorted(ingested)
    assert all(
        Path(archive, path).read_bytes() == Path(landing.root, path).read_bytes()
        for path in ingested
    )
    expected = [
        *zip(ingested, ["archive"] * 3, (2, 0, 1)),
        *((path, "source", 1) for path in retained),
    ]
    assert to_multiset(cleanup_job.line_counts()) == to_multiset(expected)


def test_cleanup_waits_for_commit_and_resumes_after_restart(spark, landing, files):
    ingested, retained = files
    working_copy = WorkingCopy(spark, landing.root)
    failing_job = make_job(
        spark,
        landing,
        working_copy,
        lambda df: df.filter(F.assert_true(F.col("id") != 2).isNull()),
    )
    with pytest.raises(StreamingQueryException):
        CleaningIngest(working_copy, failing_job).run()
    assert landing.paths(to_local_path(working_copy.root)) == sorted(
        ingested + retained
    )

    make_job(spark, landing, working_copy).run()
    Path(to_local_path(working_copy.root), ingested[2]).write_text('{"id": 3}\n')
    restarted_job = CleaningIngest(working_copy, make_job(spark, landing, working_copy))
    restarted_job.run()
    assert landing.paths(to_local_path(working_copy.root)) == sorted(
        [*retained, ingested[2]]
    )
    assert restarted_job.clean() == 0


@pytest.mark.parametrize("mode", ["delete", "archive"])
def test_task_retries_are_idempotent(spark, landing, files, monkeypatch, mode):
    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A lost executor, made up for the test.")

    def inject_task_failure(df):
        return df.mapInArrow(yield_then_fail_once, df.schema)

    original_materialize = cleanup.materialize
    original_removals = CleaningIngest._removals
    monkeypatch.setattr(
        cleanup, "materialize", lambda df: original_materialize(inject_task_failure(df))
    )
    monkeypatch.setattr(
        CleaningIngest,
        "_removals",
        lambda *args: inject_task_failure(original_removals(*args)),
    )
    ingested, retained = files
    working_copy = WorkingCopy(spark, landing.root)
    archive = str(landing.folder / "archive")
    cleanup_job = CleaningIngest(
        working_copy, make_job(spark, landing, working_copy), mode, archive
    )
    cleanup_job.run()
    assert values(cleanup_job.job.output()) == [1, 1, 2] and values(
        working_copy.paths, "path"
    ) == sorted(ingested + retained)
    assert landing.paths(to_local_path(working_copy.root)) == sorted(retained)
    assert landing.paths(archive) == (sorted(ingested) if mode == "archive" else [])


def test_archiving_completes_interrupted_move_without_overwriting_conflicts(
    spark, landing
):
    partially_moved_path = landing.put_ids("03/01", "a", 1)
    conflicting_path = landing.put_ids("03/01", "b", 2)
    working_copy = WorkingCopy(spark, landing.root)
    archive = landing.folder / "archive"
    (archive / partially_moved_path).parent.mkdir(parents=True)
    (archive / partially_moved_path).write_text('{"id": 1}\n')
    (archive / conflicting_path).write_text('{"id": 7}\n')
    CleaningIngest(
        working_copy, make_job(spark, landing, working_copy), "archive", str(archive)
    ).run()
    assert landing.paths(to_local_path(working_copy.root)) == [conflicting_path]
    assert (archive / conflicting_path).read_text() == '{"id": 7}\n'


@pytest.mark.parametrize("mode", ["delete", "archive"])
def test_cleanup_supports_hadoop_only_filesystem(spark, landing, files, mounted, mode):
    ingested, retained = files
    working_copy = WorkingCopy(spark, f"{mounted}/store", inside=f"{mounted}/work")
    cleanup_job = CleaningIngest(
        working_copy, make_job(spark, landing, working_copy), mode, f"{mounted}/archive"
    )
    cleanup_job.run()
    location = "archive" if mode == "archive" else "deleted"
    expected = [
        *zip(ingested, [location] * 3, (2, 0, 1)),
        *((path, "source", 0) for path in retained),
    ]
    assert working_copy.root.startswith("viewfs:") and to_multiset(
        cleanup_job.row_counts()
    ) == to_multiset(expected)
    for path in ingested:
        assert not Path(
            working_copy.root.replace(mounted, str(landing.folder)), path
        ).exists()
        assert (landing.folder / "archive" / path).exists() == (mode == "archive")
    assert landing.paths() == sorted(ingested + retained)


def test_failed_delete_raises_and_is_retried(spark, landing, monkeypatch):
    path = landing.put_ids("03/01", "f", 1)
    working_copy = WorkingCopy(spark, landing.root)
    cleanup_job = CleaningIngest(working_copy, make_job(spark, landing, working_copy))
    with monkeypatch.context() as patch, pytest.raises(OSError, match=path):
        patch.setattr(StoreCalls, "deleted", property(lambda self: F.lit(False)))
        cleanup_job.run()
    assert (
        cleanup_job.clean() == 1
        and landing.paths(to_local_path(working_copy.root)) == []
    )


def test_count_lines_matches_spark_text_reader(spark, landing):
    contents = {
        "none": "",
        "open": "a\né",
        "closed": "a\n\n",
        "returns": "a\r\nb\rc",
        "long": "x" * 3_000_000 + "\ny",
    }
    for name, content in contents.items():
        landing.put(name, content)
    line_counts_df = count_lines(
        create_df(spark, "path string", zip(contents)), f"file:{landing.root}"
    )
    assert to_multiset(line_counts_df) == to_multiset(
        [(name, spark.read.text(f"{landing.root}/{name}").count()) for name in contents]
    )


def test_rejects_unsafe_cleanup_configurations(spark, landing, mounted):
    landing.put_ids("03/01", "_spark_metadata/0")
    working_copy = WorkingCopy(spark, landing.root)
    job = make_job(spark, landing, working_copy)
    for archive_root in (
        working_copy.root,
        f"{working_copy.root}/logs/archive",
        f"{working_copy.root}/logs/a/2024/03/01/archive",
    ):
        with pytest.raises(ValueError, match="matches the archive root"):
            CleaningIngest(working_copy, job, "archive", archive_root)
    CleaningIngest(working_copy, job, "archive", f"{working_copy.root}/archive")
    with pytest.raises(ValueError, match="needs an archive root"):
        CleaningIngest(working_copy, job, "archive")
    with pytest.raises(ValueError, match="same file system"):
        CleaningIngest(working_copy, job, "archive", f"{mounted}/archive")
    with pytest.raises(ValueError, match="working copy"):
        CleaningIngest(working_copy, replace(job, source=landing.source()))
    with pytest.raises(ValueError, match="streaming sink"):
        CleaningIngest(working_copy, job).run()


def test_local_working_copy_avoids_subprocess_per_file(spark, landing):
    paths = [
        landing.put_ids("03/01", f"part {i}%20[1]", i, tenant=f"t{i % 3}")
        for i in range(9)
    ]
    store_calls = get_store_calls(spark, "file:/")
    root = WorkingCopy(spark, landing.root).root.removeprefix("file:")
    # Hadoop's java.io.File copy overload is the one that does not set file permissions.
    assert "java.io.File" in str(store_calls.copied_to(store_calls))
    assert landing.paths(root) == sorted(paths)
    assert all(
        Path(root, path).read_bytes() == Path(landing.root, path).read_bytes()
        for path in paths
    )
