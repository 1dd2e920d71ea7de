"""Tests for replaying and repairing past batches, which keep their batch IDs regardless of age."""

from dataclasses import replace
from pathlib import Path

import pytest

from daytide import NO_AGE_LIMIT, FolderSink, IngestJob, LedgerIngest, TableSink
from daytide.operators.replay import repair_batches, replay_checkpoint
from daytide.session import settings
from tests.compare import to_multiset
from tests.stores import NOON, batches, crash, values

SHORT_RETENTION = {"spark.sql.streaming.minBatchesToRetain": 2}


def test_replay_preserves_batch_ids_after_offsets_are_purged(spark, landing):
    source = landing.source(maxFileAge=NO_AGE_LIMIT)
    job = IngestJob(
        spark,
        source,
        FolderSink(landing.output),
        landing.checkpoint,
        clock=landing.clock,
    )
    with settings(
        spark,
        SHORT_RETENTION | {"spark.sql.streaming.fileSource.log.compactInterval": 2},
    ):
        for i in range(6):
            landing.put_ids("03/01", f"f{i}" + "[1]" * (i % 2), i)
            if i < 2:
                job.run()
        replace(job, source=source.with_options(maxFilesPerTrigger=1)).run()
    assert not Path(landing.checkpoint, "offsets", "1").exists()
    for start, end, expected_ids in ((None, None, range(6)), (0, 2, (1, 2))):
        replayed = replay_checkpoint(
            spark, source, landing.checkpoint, f"{landing.output}-{start}", start, end
        )
        assert to_multiset(replayed.rows.select("batch_id", "id")) == to_multiset(
            [(i, i) for i in expected_ids]
        )


def test_replay_rejects_purged_batches_of_external_stream(spark, landing):
    for i in range(6):
        landing.put_ids("03/01", f"f{i}", 1)
    writer = (
        landing.source(maxFilesPerTrigger=1)
        .stream(spark, NOON)
        .writeStream.trigger(availableNow=True)
    )
    with settings(spark, SHORT_RETENTION):
        writer.start(
            format="noop", checkpointLocation=landing.checkpoint
        ).awaitTermination()
    with pytest.raises(ValueError, match="no longer tells"):
        replay_checkpoint(spark, landing.source(), landing.checkpoint, landing.output)
    replayed = replay_checkpoint(
        spark, landing.source(), landing.checkpoint, landing.output, start=4
    )
    assert values(replayed.rows, "batch_id") == [5]


@pytest.mark.parametrize("kind", ["stream", "ledger"])
def test_repair_replaces_batch_range_atomically_and_job_resumes(spark, landing, kind):
    source = landing.source(maxFilesPerTrigger=1)
    sink = TableSink(landing.output, ledger=True, compact_every=2)
    if kind == "stream":
        job = IngestJob(
            spark,
            source,
            sink,
            landing.checkpoint,
            lambda df: df.filter("id < 90"),
            landing.clock,
        )
    else:
        job = LedgerIngest(spark, source, sink, clock=landing.clock)
    for batch_id in range(4):
        landing.put_ids("02/29", f"f{batch_id}", *[batch_id] * (batch_id != 2))
    job.run()
    paths = [
        landing.put_ids("02/29", f"f{i}", 10 + i, 20 + i, *[99] * (kind == "stream"))
        for i in range(4)
    ]
    landing.set_time("2024-03-09 12:00")

    failing_sink = replace(
        sink, split=lambda batch: crash() if batch.id == 2 else {"rows": batch.rows}
    )
    with pytest.raises(RuntimeError, match="made up"):
        repair_batches(replace(job, sink=failing_sink), 1, 2)
    assert batches(job) == [[0], [1], [3]]
    assert repair_batches(job, 1, 2) == range(1, 3)
    assert repair_batches(job, 2, 2) == range(2, 3) and not repair_batches(job, 4, 9)
    Path(landing.root, paths[3]).unlink()
    with pytest.raises(ValueError, match="would lose the rows"):
        repair_batches(job, 3, 9)
    with pytest.raises(ValueError, match="starts with batch 2"):
        repair_batches(job, 2, 1)

    landing.put_ids("03/09", "new", 4)
    job.run()
    assert batches(job) == [[0], [11, 21], [12, 22], [3], [4]]
    repaired_df = job.ledger().filter(sink.tables(spark).is_repaired())
    assert to_multiset(repaired_df.select("batch_id", "n_rows")) == to_multiset(
        [(1, 2), (2, 2)]
    )


def test_repair_recovers_dropped_field_and_skips_file_deleted_before_ingestion(
    spark, landing
):
    landing.put("logs/a/2024/03/01/f", '{"id": 1, "dropped": "x"}\n')
    deleted_path = landing.put_ids("03/01", "gone", 2)
    job = LedgerIngest(
        spark, landing.source(), TableSink(landing.output), clock=landing.clock
    )
    job.record()
    Path(landing.root, deleted_path).unlink()
    job.step()
    extended_schema_job = replace(
        job, source=replace(job.source, schema="id long, dropped string")
    )
    repair_batches(extended_schema_job, 0, 0)
    assert to_multiset(
        extended_schema_job.output().select("id", "dropped")
    ) == to_multiset([(1, "x")])
    assert values(extended_schema_job.outcomes(), "status") == ["gone", "ingested"]
