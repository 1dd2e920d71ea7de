"""Tests for the per-batch metrics table of a streaming job."""

from dataclasses import replace

import pytest

from daytide import NO_AGE_LIMIT, BatchMetrics, FolderSink, IngestJob, TableSink, utc
from daytide.streaming.metrics import MetricsRecorder
from tests.compare import to_multiset
from tests.stores import NOON, crash, values


def make_job(spark, landing, **options):
    metrics = BatchMetrics(
        str(landing.folder / "metrics"),
        {"top": "max(id)", "newest": "max(modified_at)"},
    )
    sink = FolderSink(landing.output, partition_by=["path_date"])
    return IngestJob(
        spark,
        landing.source(**options),
        sink,
        landing.checkpoint,
        clock=landing.clock,
        metrics=metrics,
    )


def test_records_metrics_for_each_batch_while_stream_runs_across_midnight(
    spark, landing, monkeypatch
):
    monkeypatch.setattr(MetricsRecorder, "_output_of", crash)
    job = make_job(spark, landing, maxFilesPerTrigger=1)
    midnight = utc("2024-03-02 00:00")
    landing.put_ids("03/01", "a", 1, 2), landing.put_ids("03/01", "empty")
    with job.follow(interval=None) as follower:
        follower.catch_up()
        assert values(job.metrics.read(spark), "batch_id") == [0, 1]
        landing.put_ids("03/02", "b[1]", 3)
        landing.clock.at = midnight
        follower.catch_up()
    assert to_multiset(job.metrics.read(spark).drop("duration_ms")) == to_multiset(
        [(0, NOON, 2, 2, NOON), (1, NOON, 0, None, None), (2, midnight, 1, 3, NOON)]
    )
    assert (
        min(values(job.metrics.read(spark), "duration_ms")) > 0
        and not spark.streams._jsqm.listListeners()
    )


def test_backfills_missing_batch_metrics_on_restart(spark, landing):
    job = make_job(spark, landing, maxFileAge=NO_AGE_LIMIT)
    # A run with metrics disabled simulates a crash between committing a batch and recording its metrics.
    for batch_id, metrics in enumerate((None, job.metrics, None, job.metrics)):
        landing.put_ids("03/01", f"f{batch_id}", *[batch_id] * (batch_id + 1))
        replace(job, metrics=metrics).run()
    metrics_df = (
        job.metrics.read(spark)
        .filter("duration_ms >= 0")
        .select("batch_id", "n_rows", "top")
    )
    assert to_multiset(metrics_df) == to_multiset([(1, 2, 1), (2, 3, 2), (3, 4, 3)])
    with pytest.raises(ValueError, match="need a FolderSink"):
        replace(job, sink=TableSink(landing.output))
