"""Test streaming ingestion over a rolling window: new files, rollover, restarts and recovery."""

import logging
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daytide import (
    CustomPaths,
    FolderSink,
    HourWindow,
    IngestJob,
    TableSink,
    dated_files,
    utc,
)
from daytide.clock import utc_now
from daytide.streaming import ingest
from daytide.streaming.monitor import batch_metrics
from tests.compare import to_multiset, to_tuples
from tests.stores import NOON, PATH_TEMPLATE, values


def make_job(spark, landing, source=None, sink=None, transform=None):
    sink = sink or FolderSink(landing.output)
    return IngestJob(
        spark,
        source or landing.source(),
        sink,
        landing.checkpoint,
        transform,
        landing.clock,
    )


def wait_until(condition, timeout_seconds=30):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


class FailAfterWriteSink(TableSink):
    def write(self, batch_id, at, rows, files):
        with self.tables(rows.sparkSession).attempt(batch_id) as write:
            write("rows", rows)
            raise RuntimeError("lost power")


def test_ingests_new_files_without_duplicates_after_restart(spark, landing):
    def write_file(record_id, day):
        landing.put(f"2024/{day}/{record_id}.json", f"{{'id': {record_id}}}")

    source = dated_files(
        landing.root + "/{YYYY}/{MM}/{DD}", "json", "id long", file_columns=False
    )
    job = make_job(spark, landing, source, FolderSink(landing.output, "json"))
    write_file(0, "03/01"), write_file(1, "02/29"), write_file(2, "02/28")
    with job.follow() as follower:
        follower.catch_up()
        assert values(job.output()) == [0, 1]
        write_file(3, "03/01")
        follower.catch_up()
        assert values(job.output()) == [0, 1, 3]
    assert not follower.query.isActive

    restarted_job = replace(job)
    assert restarted_job.run() == []
    write_file(4, "03/01")
    assert [(batch.batch_id, batch.n_rows) for batch in restarted_job.run()] == [(2, 1)]
    assert values(spark.read.json(landing.output)) == [0, 1, 3, 4]


def test_window_advances_with_clock_on_same_checkpoint(spark, landing):
    job = make_job(
        spark, landing, sink=FolderSink(landing.output, partition_by=["path_date"])
    )
    landing.put_ids("02/29", "yesterday", 1)
    landing.put_ids("03/01", "today", 2)
    landing.put_ids("03/02", "early", 3)
    job.run()
    landing.put_ids("02/29", "too-late", 4)
    landing.put_ids("03/01", "late[1]", 5)
    landing.put_ids("03/01", "today", 6)
    landing.set_time("2024-03-02 00:00")
    job.run()
    midnight = landing.clock()
    expected = [(1, NOON, 29), (2, NOON, 1), (3, midnight, 2), (5, midnight, 1)]
    assert to_multiset(
        job.output().select("id", "run_at", F.dayofmonth("path_date"))
    ) == to_multiset(expected)


def test_missing_partitions_create_no_batch_or_source_directory(spark, landing):
    for sink in (
        FolderSink(landing.output + "-files"),
        TableSink(landing.output, ledger=True),
    ):
        job = replace(
            make_job(spark, landing, sink=sink),
            checkpoint=landing.checkpoint + type(sink).__name__,
        )
        assert job.run() == [] and job.step() == []
        assert job.output().select("id", "path").count() == 0
    assert job.ledger().select("path", "n_rows", "batch_id").count() == 0
    assert not (landing.folder / "store").exists()


def test_failed_batch_is_retried_with_same_files_after_partitions_expire(
    spark, landing
):
    job = make_job(spark, landing, sink=TableSink(landing.output, ledger=True))
    first_path = landing.put_ids("02/29", "first", 1)
    job.run()
    second_path = landing.put_ids("03/01", "second", 2)
    special_char_path = landing.put_ids("03/01", "odd[1]", 3)
    with pytest.raises(StreamingQueryException, match="lost power"):
        replace(job, sink=FailAfterWriteSink(landing.output, ledger=True)).run()
    assert values(job.output()) == [1]

    landing.put_ids("03/01", "second", 20, 21)
    landing.put_ids("03/01", "never-recorded", 4)
    third_path = landing.put_ids("03/05", "third", 5)
    landing.set_time("2024-03-05 12:00")
    job.run()
    assert to_multiset(job.output().select("batch_id", "id")) == to_multiset(
        [(0, 1), (1, 20), (1, 21), (1, 3), (2, 5)]
    )
    assert to_multiset(
        job.ledger().select("batch_id", "path", "n_rows")
    ) == to_multiset(
        [
            (0, first_path, 1),
            (1, second_path, 2),
            (1, special_char_path, 1),
            (2, third_path, 1),
        ]
    )
    assert len(job.sink.tables(spark).leftovers()) == 1


def test_file_sink_hides_output_of_failed_batch(spark, landing):
    for i in range(8):
        landing.put_ids("03/01", f"f{i}", i)
    with pytest.raises(StreamingQueryException):
        make_job(
            spark,
            landing,
            transform=lambda df: df.filter(F.assert_true(F.col("id") != 5).isNull()),
        ).run()
    job = make_job(spark, landing)
    assert values(job.output()) == []
    job.run()
    assert values(job.output()) == list(range(8))


def test_rejects_concurrent_writer_on_same_checkpoint(spark, landing):
    job = make_job(spark, landing)
    with job.follow() as follower:
        with pytest.raises(Exception, match="already active"):
            replace(job).run()
        assert follower.query.isActive


def test_new_checkpoint_cannot_overwrite_existing_batches(spark, landing):
    landing.put_ids("03/01", "f", 1)
    job = make_job(spark, landing, sink=TableSink(landing.output))
    job.run()
    with pytest.raises(ValueError, match="another checkpoint"):
        replace(job, checkpoint=landing.checkpoint + "-new").run()


def test_native_stream_cannot_read_or_clean_sink_directories(spark, landing):
    landing.put_ids("02/29", "_spark_metadata/0")
    with pytest.raises(ValueError, match="uncommitted files"):
        landing.source().stream(spark, NOON)
    with pytest.raises(ValueError, match="streaming sink"):
        make_job(spark, landing, landing.source(cleanSource="delete")).run()


def test_backfill_ingests_old_partitions_without_duplicates(spark, landing):
    job = make_job(spark, landing)
    old_mtime = NOON - timedelta(days=20)
    landing.put_ids("02/10", "ancient", 0, modified=old_mtime)
    landing.set_time("2024-02-10 12:00")
    job.run()
    landing.put_ids("02/11", "skipped", 1, modified=old_mtime)
    landing.put_ids("03/01", "fresh", 2)
    landing.clock.at = NOON
    job.run()
    assert values(job.output()) == [0, 2]
    job.backfill(days=30)
    job.run()
    assert values(job.output()) == [0, 1, 2]


def test_warns_when_window_exceeds_max_file_age(spark, landing):
    with pytest.warns(UserWarning, match="longer than maxFileAge"):
        landing.source(days=8).stream(spark, NOON)


def test_ledger_records_empty_files_and_survives_log_compaction(spark, landing):
    paths = [
        landing.put_ids(
            "03/01", f"f{n}", *range(n % 3), modified=NOON + timedelta(seconds=n)
        )
        for n in range(12)
    ]
    job = make_job(
        spark,
        landing,
        landing.source(maxFilesPerTrigger=1),
        TableSink(landing.output, ledger=True),
    )
    assert len(job.step()) == 1
    second_step = job.step()
    assert to_tuples(
        batch_metrics(job.ledger(), second_step).select("batch_id", "n_files", "n_rows")
    ) == [(1, 1, 1)]
    assert len(job.run()) == 10
    expected = [
        (n, path, f"f{n}", date(2024, 3, 1), NOON + timedelta(seconds=n), n % 3)
        for n, path in enumerate(paths)
    ]
    assert to_multiset(
        job.ledger().select(
            "batch_id", "path", "file_name", "path_date", "modified_at", "n_rows"
        )
    ) == to_multiset(expected)
    assert values(
        job.recorded.files([], job.recorded.committed_position()), "path"
    ) == sorted(paths)


def test_hour_window_reads_only_hourly_partitions(spark, landing, far_session_zone):
    source = replace(
        landing.source(),
        scheme=HourWindow(PATH_TEMPLATE + "/{HH}", hours=13, time_zone="+01:00"),
    )
    for i, name in enumerate(("00/f", "01/f", "13/f", "14/f", "f", "13/retry/f")):
        landing.put_ids("03/01", name, i)
    job = make_job(spark, landing, source)
    job.run()
    assert to_multiset(job.output().select("id", "path_hour")) == to_multiset(
        [(1, utc("2024-03-01 00:00")), (2, NOON)]
    )


def test_custom_paths_can_change_or_be_empty_between_runs(spark, landing):
    landing.put_ids("03/01", "f", 1)
    landing.put_ids("03/01", "05/g[1]", 2)
    active_patterns = []
    job = make_job(
        spark,
        landing,
        replace(landing.source(), scheme=CustomPaths(lambda as_of: active_patterns)),
    )
    for patterns, expected_ids in (
        ([], []),
        (["logs/a/2024/03/01"], [1]),
        ([], [1]),
        (["logs/*/2024/03/01", "logs/a/*/*/*/05"], [1, 2]),
    ):
        active_patterns[:] = patterns
        job.run()
        assert values(job.output()) == expected_ids


@pytest.mark.parametrize(("drain", "ids"), [(True, [1, 2, 3]), (False, [1, 3])])
@pytest.mark.parametrize("lists_itself", [False, True])
def test_follower_optionally_drains_old_window_before_rollover(
    spark, landing, drain, ids, lists_itself
):
    job = make_job(
        spark, landing, landing.source(basePath=landing.root if lists_itself else None)
    )
    rollovers = []
    landing.put_ids("02/29", "seen", 1)
    with job.follow(
        "36500 days", drain, lambda *timestamps: rollovers.append(timestamps)
    ) as follower:
        wait_until(lambda: follower.query.lastProgress)
        assert not follower.roll()
        landing.put_ids("02/29", "last-minute", 2)
        landing.put_ids("03/02", "tomorrow", 3)
        landing.set_time("2024-03-02 00:00")
        assert follower.roll()
        wait_until(lambda: follower.query.lastProgress)
    assert values(job.output()) == ids
    assert rollovers == [(NOON, landing.clock())]


def test_follower_rolls_over_automatically_at_local_midnight(spark, landing):
    clock_offset = utc("2024-03-01 14:59:58") - utc_now()
    stop_event = threading.Event()
    source = landing.source(days=1).with_window(time_zone="Asia/Tokyo")
    job = replace(
        make_job(spark, landing, source), clock=lambda: utc_now() + clock_offset
    )
    landing.put_ids("03/02", "tomorrow", 1)
    with ThreadPoolExecutor(1) as pool, job.follow() as follower:
        future = pool.submit(follower.run_until, stop_event, 0.1)
        try:
            wait_until(lambda: values(job.output()) == [1])
        finally:
            stop_event.set()
        future.result()
    assert to_tuples(job.output().select("run_at"))[0][0] >= utc("2024-03-01 15:00")


def test_follower_propagates_query_failure(spark, landing):
    landing.put_ids("03/01", "f", 1)
    with make_job(
        spark, landing, sink=FailAfterWriteSink(landing.output)
    ).follow() as follower:
        with pytest.raises(StreamingQueryException, match="lost power"):
            follower.run_until(threading.Event(), 0.1)


def test_clean_source_option_archives_processed_files(spark, landing):
    first_path = landing.put_ids(
        "03/01", "first", 1, modified=NOON - timedelta(hours=1)
    )
    second_path = landing.put_ids("03/01", "second", 2)
    archive_dir = str(landing.folder / "archive")
    job = make_job(
        spark,
        landing,
        landing.source(
            cleanSource="archive", sourceArchiveDir=archive_dir, maxFilesPerTrigger=1
        ),
    )
    job.run()
    wait_until(lambda: landing.paths() == [second_path])
    assert landing.paths(archive_dir) == [f"{landing.root}/{first_path}".lstrip("/")]


def test_slow_listing_logs_warning(spark, landing, caplog, monkeypatch):
    monkeypatch.setattr(ingest, "SLOW_LISTING_MS", -1)
    landing.put_ids("03/01", "f", 1)
    with caplog.at_level(logging.WARNING, "daytide"):
        make_job(spark, landing).run()
    assert "Batch 0 read 1 rows after listing" in caplog.text
