"""Test ledger ingestion with failures, concurrent writers, corrupt files and long batch histories."""

import gzip
import logging
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daytide import FolderSink, IngestJob, LedgerIngest, TableSink, dated_files
from daytide.clock import utc_now
from daytide.operators.replay import replay_checkpoint
from daytide.session import settings
from daytide.sinks.tables import BatchTables
from daytide.sources import listing
from daytide.sources.storage import Folder
from daytide.streaming import memory, picked
from daytide.streaming.admission import Admission
from daytide.streaming.monitor import ListingLog
from tests.compare import to_multiset, to_tuples
from tests.stores import NOON, PATH_TEMPLATE, batches, create_df, table, values

pytestmark = pytest.mark.filterwarnings("ignore:With (latestFirst|fileNameOnly)")


def make_job(spark, landing, split=None, job_options=(), **options):
    sink = TableSink(landing.output, split) if split else TableSink(landing.output)
    return LedgerIngest(
        spark, landing.source(**options), sink, clock=landing.clock, **dict(job_options)
    )


@pytest.mark.parametrize("seed", range(2))
def test_batch_boundaries_are_independent_of_partitioning(
    spark, landing, monkeypatch, seed
):
    monkeypatch.setattr(memory, "FILES_PER_TASK", 5 + 100 * seed)
    rng = random.Random(seed)
    sizes = rng.choices([0, 0, *range(10), 25], k=24)
    max_bytes = rng.randint(12, 24)
    expected = []
    batch_bytes = None
    for i, size in enumerate(sizes):
        landing.put(
            f"logs/a/2024/03/01/{i:02d}", " " * size, NOON + timedelta(seconds=i // 3)
        )
        fits_in_batch = batch_bytes is not None and batch_bytes + size <= max_bytes
        batch_bytes = batch_bytes + size if fits_in_batch else size
        expected.append(expected[-1] + (not fits_in_batch) if expected else 0)
    admission, batch_id_by_path = (
        Admission(
            spark, landing.source(maxBytesPerTrigger=max_bytes), landing.checkpoint
        ),
        {},
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for batch in admission.batches(NOON):
            batch_id_by_path |= dict.fromkeys(values(batch.files, "path"), batch.id)
            admission.finish(batch)
    assert [batch_id for _, batch_id in sorted(batch_id_by_path.items())] == expected


@pytest.mark.parametrize("slice_size", [1, 2, picked.FILES_PER_SLICE])
@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"maxFileAge": "1d", "fileNameOnly": True, "latestFirst": True}, [[0, 1, 2]]),
        ({"maxBytesPerTrigger": 20}, [[0, 1], [2]]),
    ],
)
def test_slice_size_does_not_affect_output(
    spark, landing, monkeypatch, slice_size, options, expected
):
    monkeypatch.setattr(picked, "FILES_PER_SLICE", slice_size)
    for i in range(3):
        landing.put_ids(
            "03/01", "part-0", i, modified=NOON + timedelta(days=10 * i), tenant=f"t{i}"
        )
    job = make_job(spark, landing, **options)
    assert job.step() + job.run() == 3
    assert batches(job) == expected and values(job.ledger(), "n_rows") == [1, 1, 1]


def test_failed_batch_is_retried_after_partition_expires(spark, landing):
    def fail_on_second_batch(batch):
        if batch.id == 1:
            raise RuntimeError("A crash made up for the test.")
        return {"rows": batch.rows}

    for i in range(3):
        landing.put_ids("02/29", f"f{i}", i, modified=NOON + timedelta(hours=i))
    with pytest.raises(RuntimeError, match="made up"):
        make_job(spark, landing, fail_on_second_batch, maxFilesPerTrigger=1).run()
    landing.set_time("2024-03-09 12:00")
    landing.put_ids("03/09", "new", 9)
    job = make_job(spark, landing, maxFilesPerTrigger=1)
    assert job.run() == 3 and job.run() == 0
    assert batches(job) == [[0], [1], [2], [9]]


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    barrier = threading.Barrier(8)

    def try_claim(writer_id):
        barrier.wait()
        return folder.claim("claims/0", str(writer_id))

    with ThreadPoolExecutor(8) as pool:
        claimed = list(pool.map(try_claim, range(8)))
    assert (
        sum(claimed) == 1
        and folder.read("claims/0") == str(claimed.index(True))
        and folder.names("claims") == ["0"]
    )


def test_batch_is_committed_if_writer_crashes_right_after_claim(
    spark, tmp_path, monkeypatch
):
    tables = BatchTables(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(BatchTables, "_mark", lambda *_: None)
        tables.append(a=spark.range(1))
    tables.append(a=spark.range(1, 2))
    assert to_multiset(tables.read("a")) == to_multiset([(0, 0), (1, 1)])


def test_compacting_old_batches_preserves_rows_and_totals(spark, tmp_path):
    def merge_sums(df):
        return df.agg(F.sum("id").alias("id"), F.max("batch_id").alias("batch_id"))

    sink = TableSink(
        str(tmp_path),
        lambda batch: {"rows": batch.rows, "sums": batch.rows},
        merge={"sums": merge_sums},
        compact_every=2,
    )
    sink.prepare(spark, spark.range(0).schema, spark.range(0).schema)
    for batch_id in range(10):
        sink.write(
            batch_id, NOON, spark.range(batch_id, batch_id + 1, numPartitions=1), None
        )
    sink.write(9, NOON, spark.range(9, 10), None)
    tables = sink.tables(spark)
    assert (
        to_multiset(tables.read("rows")) == to_multiset([(n, n) for n in range(10)])
        and tables.next_batch_id() == 10
    )
    assert to_multiset(tables.read("sums")) == to_multiset([(28, 7), (8, 8), (9, 9)])
    assert values(tables.read("rows", before=5)) == [0, 1, 2, 3, 4]
    active_dirs = {
        str(Path(file.removeprefix("file://")).parent.relative_to(tmp_path))
        for file in tables.read("rows").inputFiles()
    }
    assert len(active_dirs) == 3 and not active_dirs & set(tables.leftovers())


def test_quarantines_corrupt_files_and_propagates_other_errors(spark, landing):
    landing.put_ids("03/01", "sound", 1, 2)
    landing.put_ids("03/01", "empty.gz")
    truncated_path = landing.put_ids("03/01", "cut.json.gz")
    # Simulate corruption: a gzip file that is truncated after many valid lines.
    compressed = gzip.compress(
        "".join(f'{{"id": {n}}}\n' for n in range(50_000)).encode()
    )
    Path(landing.root, truncated_path).write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        make_job(spark, landing).run()
    job = make_job(spark, landing, job_options={"quarantine": True})
    assert job.run() == 3 and job.run() == 0 and values(job.output()) == [1, 2]
    assert to_multiset(
        job.outcomes().select("file_name", "status", "n_rows")
    ) == to_multiset(
        [
            ("sound", "ingested", 2),
            ("empty.gz", "ingested", 0),
            ("cut.json.gz", "damaged", 0),
        ]
    )

    landing.put_ids("03/01", "later", 3, modified=utc_now())
    failing_job = make_job(
        spark,
        landing,
        lambda batch: {
            "rows": batch.rows.filter(F.assert_true(F.col("id") < 0).isNull())
        },
        {"quarantine": True},
    )
    with pytest.raises(Exception, match="is not true"):
        failing_job.run()
    assert values(job.output("damaged"), "path") == [truncated_path]


def test_records_listing_metrics_and_warns_on_slow_listing(
    spark, landing, monkeypatch, caplog
):
    listing_log = ListingLog(spark, str(landing.folder / "listings"))
    job = make_job(spark, landing, job_options={"on_listing": listing_log})
    landing.put_ids("03/01", "f", 1)
    for threshold_ms in (10**9, -1):
        monkeypatch.setattr(listing, "SLOW_LISTING_MS", threshold_ms)
        job.run()
    assert to_multiset(listing_log.read().drop("listing_ms")) == to_multiset(
        [(1, NOON, 1, 1, False), (2, NOON, 1, 0, True)]
    )
    assert [
        record.args[0] for record in caplog.records if record.levelno == logging.WARNING
    ] == [1]


def test_follow_drains_old_window_before_rollover(spark, landing):
    class FakeStopEvent:
        def wait(self, timeout):
            landing.put_ids("02/29", "late", 1)
            landing.put_ids("03/02", "new", 2)
            should_stop, landing.clock.at = landing.clock.at > NOON, NOON + timedelta(
                days=1
            )
            return should_stop

    job = make_job(spark, landing)
    job.follow(FakeStopEvent())
    assert batches(job) == [[1], [2]]


def test_migrates_from_native_stream_checkpoint(spark, landing):
    landing.put_ids("03/01", "read 100%", 1)
    landing.put_ids("03/02", "future", 2)
    native_writer = (
        spark.readStream.schema("id long")
        .json(f"{landing.root}/logs/*/*/*/*")
        .writeStream.format("noop")
    )
    native_writer.option("checkpointLocation", landing.checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()
    checkpoint_paths = landing.paths(landing.checkpoint)
    landing.put_ids("03/01", "read 100%", 3)
    landing.put_ids("03/01", "unread", 4)
    landing.set_time("2024-03-02 12:00")
    for _ in range(2):
        job = make_job(spark, landing)
        job.adopt(landing.checkpoint)
        job.run()
    assert (
        values(job.output()) == [4]
        and landing.paths(landing.checkpoint) == checkpoint_paths
    )


@pytest.mark.parametrize("options", [{}, {"maxFilesPerTrigger": 9}])
def test_replays_folder_sink_job_from_checkpoint(spark, landing, options):
    job = IngestJob(
        spark,
        landing.source(**options),
        FolderSink(landing.output),
        landing.checkpoint,
        clock=landing.clock,
    )
    landing.put("logs/a/2024/03/01/f[1]", '{"id": 1, "dropped": "x"}\n')
    job.run()
    deleted_path = landing.put_ids("03/01", "gone", 2)
    landing.put_ids("03/01", "kept", 3)
    landing.put_ids("03/01", "sub/unlisted", 4)
    job.run()
    Path(landing.root, deleted_path).unlink()
    wide_source = dated_files(
        PATH_TEMPLATE, "json", "id long, dropped string", root=landing.root
    )
    full_replay = replay_checkpoint(
        spark, wide_source, landing.checkpoint, str(landing.folder / "all")
    )
    assert to_multiset(
        full_replay.rows.select("batch_id", "id", "dropped")
    ) == to_multiset([(0, 1, "x"), (1, 3, None)])
    assert to_tuples(full_replay.gone) == [(deleted_path, 1)]
    assert values(
        replay_checkpoint(
            spark,
            wide_source,
            landing.checkpoint,
            str(landing.folder / "last"),
            start=0,
        ).rows
    ) == [3]


def test_relay_preserves_nested_values_and_timestamps(spark, landing):
    schema = "id long, path string, at timestamp, client struct<app: string, seen: timestamp>, tags array<string>"
    rows = [
        (
            1,
            "own",
            NOON + timedelta(microseconds=1),
            {"app": "é", "seen": NOON},
            ["a", None],
        ),
        (2, None, None, None, None),
    ]
    landing.put("logs/a/2024/03/01/f", table(schema, rows))
    source = dated_files(
        PATH_TEMPLATE,
        "parquet",
        schema,
        root=landing.root,
        options={"maxFilesPerTrigger": 1},
        file_columns=False,
    )
    job = IngestJob(
        spark,
        source,
        FolderSink(landing.output),
        landing.checkpoint,
        clock=landing.clock,
    )
    job.run()
    assert job.relays(NOON) and to_multiset(job.output()) == to_multiset(
        create_df(spark, schema, rows)
    )
