"""Test state retention and storage in long-running jobs, missing files and inventory-based file discovery."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import AnalysisException

from daytide import NO_AGE_LIMIT, LedgerIngest, TableSink
from daytide.sinks.tables import ConcurrentWriterError
from daytide.sources import storage
from daytide.sources.storage import Folder, Journal
from daytide.streaming import memory
from daytide.streaming.admission import Admission
from daytide.streaming.monitor import with_origin
from tests.compare import to_multiset
from tests.stores import NOON, batches, crash, create_df, values

pytestmark = pytest.mark.filterwarnings("ignore:With latestFirst")


def get_admitted_batches(spark, landing, days=2, **options):
    """Resume from the checkpoint, mark each admitted batch as finished and return the file names per batch."""
    admission = Admission(spark, landing.source(days, **options), landing.checkpoint)
    names_per_batch = []
    for batch in admission.batches(landing.clock()):
        names_per_batch.append(
            [path.rpartition("/")[2] for path in values(batch.files, "path")]
        )
        admission.finish(batch)
    return names_per_batch


def remembered(spark, landing):
    return Admission(spark, landing.source(), landing.checkpoint).remembered()


def test_poll_skips_expired_state_but_enforces_default_max_file_age(spark, landing):
    landing.put_ids("02/29", "newest", modified=NOON + timedelta(days=5))
    retained_path = landing.put_ids("03/01", "kept")
    assert get_admitted_batches(spark, landing) == [["newest", "kept"]]
    (expired_state_file,) = Path(landing.checkpoint).glob(
        "runs/*/day=2024-02-29/*.parquet"
    )
    # Corrupt the expired partition's state so that any poll that reads it fails.
    expired_state_file.write_bytes(b"not Parquet")
    landing.set_time("2024-03-02 12:00")
    landing.put_ids("03/02", "too-old", modified=NOON - timedelta(days=3))
    assert get_admitted_batches(spark, landing) == [] and values(
        remembered(spark, landing), "path"
    ) == [retained_path]
    checkpoint_paths = landing.paths(landing.checkpoint)
    assert (
        get_admitted_batches(spark, landing) == []
        and landing.paths(landing.checkpoint) == checkpoint_paths
    )


def test_warns_on_files_exceeding_max_age_and_rejects_root_change(
    spark, landing, caplog
):
    landing.put_ids("03/01", "taken-though-old", modified=NOON - timedelta(days=8))
    landing.put_ids("03/01", "newest")
    get_admitted_batches(spark, landing)
    landing.put_ids("03/01", "too-old", modified=NOON - timedelta(days=8))
    assert (
        get_admitted_batches(spark, landing) == []
        and "1 files in the window are never read" in caplog.text
    )
    with pytest.raises(ValueError, match="Keep that root"):
        Admission(
            spark,
            replace(landing.source(), root=f"{landing.root}/logs"),
            landing.checkpoint,
        )


def test_wider_window_restores_evicted_state_after_crash_during_rollover(
    spark, landing, monkeypatch
):
    landing.put_ids("02/29", "taken")
    get_admitted_batches(spark, landing)
    landing.put_ids("02/29", "straggler")
    landing.set_time("2024-03-02 12:00")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(Admission, "_save", crash)
        get_admitted_batches(spark, landing)
    for expected_batches in ([["straggler"]], []):
        assert (
            get_admitted_batches(spark, landing) == []
            and remembered(spark, landing).isEmpty()
        )
        assert get_admitted_batches(spark, landing, days=5) == expected_batches


def test_compacts_state_from_multiple_polls(spark, landing, monkeypatch):
    monkeypatch.setattr(memory, "RUNS_PER_MERGE", 3)
    paths = []
    for i in range(4):
        paths.append(landing.put_ids("03/01", f"f{i}"))
        assert get_admitted_batches(spark, landing) == [[f"f{i}"]]
    assert (
        values(remembered(spark, landing), "path") == paths
        and len(remembered(spark, landing).inputFiles()) == 2
    )
    assert len(Admission(spark, landing.source(), landing.checkpoint).leftovers()) == 3


@pytest.mark.parametrize("cap", [{"maxFilesPerTrigger": 2}, {"maxBytesPerTrigger": 29}])
def test_latest_first_records_each_file_once(spark, landing, cap):
    for i in range(5):
        landing.put_ids("03/01", f"f{i}", i, modified=NOON + timedelta(hours=i))
    assert get_admitted_batches(spark, landing, latestFirst=True, **cap) == [
        ["f3", "f4"],
        ["f1", "f2"],
        ["f0"],
    ]
    assert (
        sum(
            parquet.read_metadata(part).num_rows
            for part in Path(landing.checkpoint).rglob("*.parquet")
        )
        == 5
    )


def test_removing_rate_limit_admits_remaining_planned_files_in_one_batch(
    spark, landing
):
    paths = [landing.put_ids("03/01", f"f{i}") for i in range(4)]
    admission = Admission(
        spark, landing.source(maxFilesPerTrigger=1), landing.checkpoint
    )
    batch_iter = admission.batches(NOON)
    admission.finish(next(batch_iter))
    next(batch_iter)
    paths.append(landing.put_ids("03/01", "later"))
    assert values(admission.pending(NOON), "path") == paths[1:]
    assert get_admitted_batches(spark, landing) == [["f1"], ["f2", "f3"], ["later"]]


def test_latest_record_lookup_lists_only_last_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "RECORDS_PER_PAGE", 10)
    folder = Folder(spark, str(tmp_path))
    listed_dirs = []
    journal = Journal(folder, "log")
    assert journal.last() == -1 and all(
        journal.add(record_id, {"id": record_id}) for record_id in range(53)
    )
    assert not journal.add(52, {}) and values(
        journal.read(spark, "id long", 19, 20)
    ) == list(range(10, 30))
    monkeypatch.setattr(
        folder,
        "names",
        lambda name, original=folder.names: listed_dirs.append(name) or original(name),
    )
    assert folder.latest("log") == {"id": 52} and listed_dirs == [
        "log",
        "log/page-0000005",
    ]


def test_missing_file_is_skipped_and_not_ingested_when_recreated(spark, landing):
    def delete_file_during_scan(batch):
        if batch.rows.inputFiles():
            Path(landing.root, deleted_during_scan).unlink(missing_ok=True)
        return {"rows": batch.rows}

    deleted_before_scan = landing.put_ids("03/01", "early[1]", 1)
    deleted_during_scan = landing.put_ids("03/01", "late", 2)
    valid_path = landing.put_ids("03/01", "sound", 3)
    empty_path = landing.put_ids("03/01", "empty")
    job = LedgerIngest(
        spark,
        landing.source(ignoreMissingFiles=False),
        TableSink(landing.output),
        clock=landing.clock,
    )
    assert job.record().n_files == 4
    Path(landing.root, deleted_before_scan).unlink()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job.run()
    job = replace(
        job,
        source=landing.source(),
        sink=TableSink(landing.output, delete_file_during_scan),
    )
    job.step()
    landing.put_ids("03/01", "early[1]", 1)
    assert job.run() == 0 and batches(job) == [[3]]
    assert to_multiset(
        job.outcomes().select("path", "status", "n_rows")
    ) == to_multiset(
        [
            (deleted_before_scan, "gone", 0),
            (deleted_during_scan, "gone", 0),
            (valid_path, "ingested", 1),
            (empty_path, "ingested", 0),
        ]
    )


def test_batch_committed_but_not_checkpointed_is_not_rewritten(
    spark, landing, monkeypatch
):
    job = LedgerIngest(
        spark, landing.source(), TableSink(landing.output), clock=landing.clock
    )
    landing.put_ids("03/01", "a", 1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(Admission, "finish", crash)
        job.run()
    replace(job).step()
    assert batches(job) == [[1]]

    job.sink.write(
        1, NOON, job.output().drop("batch_id"), job.past_files(0, 0).drop("batch_id")
    )
    landing.put_ids("03/01", "b", 2)
    with pytest.raises(ConcurrentWriterError, match="other files"):
        job.run()


def test_deduplicates_files_across_inventory_and_window(spark, landing):
    old_path = landing.put_ids("01/01", "a [1]%20", 1)
    overlap_path = landing.put_ids("03/01", "both", 2)
    future_path = landing.put_ids("03/03", "future", 3)
    orphan_path = landing.put_ids("01/02", "uncommitted", 9)
    landing.put("logs/a/2024/01/02/_spark_metadata/0", "v1")
    landing.put_ids("01/01", "a 1%20", 9)
    invalid_paths = [
        landing.put_ids("01/01", "_hidden", 9),
        "logs/a/2024/01/01",
        "logs/absent",
        None,
        "",
    ]
    inventory_df = create_df(
        spark,
        "path string",
        zip(
            [old_path, old_path, overlap_path, future_path, orphan_path, *invalid_paths]
        ),
    )
    source = replace(
        landing.source(maxFileAge=NO_AGE_LIMIT), inventory=lambda: inventory_df
    )
    job = LedgerIngest(spark, source, TableSink(landing.output), clock=landing.clock)
    job.run()
    landing.set_time("2024-03-03 12:00")
    assert job.run() == 0 and batches(job) == [[1, 2, 3]]
    assert to_multiset(
        with_origin(job.ledger(), source.scheme).select("path", "via")
    ) == to_multiset(
        [(old_path, "inventory"), (overlap_path, "window"), (future_path, "inventory")]
    )
