"""Tests for relay-based file selection: defaults, checkpoint migration, late commit logs and crash recovery."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daytide import (
    NO_AGE_LIMIT,
    DatedFolderSink,
    FolderSink,
    IngestJob,
    TableSink,
    dated_files,
)
from daytide.session import settings
from daytide.streaming.admission import Admission
from daytide.streaming.relay import Relay
from tests.compare import to_multiset
from tests.stores import NOON, PATH_TEMPLATE, batches, crash, table, values


def make_job(spark, landing, transform=None, sink=None, **options):
    sink = sink or TableSink(landing.output)
    return IngestJob(
        spark,
        landing.source(**options),
        sink,
        landing.checkpoint,
        transform,
        landing.clock,
    )


def run_plain_stream(spark, landing, **options):
    writer = (
        landing.source(**options)
        .stream(spark, NOON)
        .writeStream.trigger(availableNow=True)
    )
    query = writer.start(
        f"{landing.output}-bare", checkpointLocation=f"{landing.checkpoint}-bare"
    )
    query.awaitTermination()
    return [progress.numInputRows for progress in query.recentProgress]


def test_only_ingested_files_advance_default_age_cutoff(spark, landing):
    job = make_job(spark, landing)
    landing.put_ids("03/01", "first", 1)
    landing.put_ids("03/01", "sub/unread", 9, modified=NOON + timedelta(days=30))
    job.run()
    assert run_plain_stream(spark, landing) == [1]
    landing.put_ids("03/01", "plain", 2), landing.put_ids("03/01", "f[3]", 3)
    assert run_plain_stream(spark, landing) == [2]
    for name in ("old", "old[1]"):
        landing.put_ids("03/01", name, 8, modified=NOON - timedelta(days=8))
    job.run()
    assert batches(job) == [[1], [2, 3]]


def test_plain_stream_respects_max_files_per_trigger_or_fails(spark, landing):
    landing.put_ids("03/01", "plain", 1), landing.put_ids(
        "03/01", "odd[1]", 2, modified=NOON - timedelta(hours=1)
    )
    with pytest.raises(StreamingQueryException, match="glob characters"):
        run_plain_stream(spark, landing, maxFilesPerTrigger=1)
    assert run_plain_stream(
        spark, landing, maxFilesPerTrigger=1, recursiveFileLookup=True
    ) == [1, 1]


def test_rate_limit_can_be_added_to_stateful_checkpoint_with_uncommitted_batch(
    spark, landing
):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    def failing_transform(df):
        return sum_ids(df.filter(F.assert_true(F.col("id") < 0).isNull()))

    sink = TableSink(landing.output, output_mode="update")
    landing.put_ids("03/01", "a", 1), landing.put_ids("03/01", "a[1]", 2)
    make_job(spark, landing, sum_ids, sink, maxFileAge=NO_AGE_LIMIT).run()
    landing.put_ids("03/01", "b", 4), landing.put_ids(
        "03/01", "b[1]", 8
    ), landing.put_ids("03/01", "sub/unread", 999)
    with pytest.raises(StreamingQueryException):
        make_job(spark, landing, failing_transform, sink, maxFileAge=NO_AGE_LIMIT).run()
    assert not Relay.home(spark, landing.checkpoint, 0).exists()
    landing.put_ids("03/01", "c", 16), landing.put_ids("03/01", "c[1]", 32)
    rate_limited_job = make_job(spark, landing, sum_ids, sink, maxFilesPerTrigger=1)
    rate_limited_job.run()
    assert batches(rate_limited_job) == [[3], [15], [31], [63]]


def test_rate_limited_stream_scans_files_in_place_with_predicate_pushdown(
    spark, landing
):
    schema = "id long, outcome string, unused string"
    landing.put(
        "logs/a/2024/03/01/f", table(schema, [(1, "failure", "x"), (2, "success", "y")])
    )
    source = dated_files(
        PATH_TEMPLATE,
        "parquet",
        schema,
        root=landing.root,
        options={"maxFilesPerTrigger": 1},
    )
    filter_job = make_job(
        spark, landing, lambda df: df.filter("outcome = 'failure'").select("id")
    )
    job = replace(filter_job, source=source, sink=FolderSink(landing.output))
    with job.follow(interval=None) as follower:
        follower.catch_up()
        execution = follower.query._jsq.streamingQuery().lastExecution()
        plan = execution.explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
                "formatted"
            )
        )
    assert (
        "EqualTo(outcome,failure)" in plan
        and "struct<id:bigint,outcome:string>" in plan
        and "Arrow" not in plan
    )
    assert f"{landing.root}/logs/a/2024/03/01/f" in plan and values(job.output()) == [1]
    assert not list(Path(landing.checkpoint).rglob("_spark_metadata"))


def test_copied_file_preserves_path_and_mtime_in_output_and_checkpoint(spark, landing):
    names = ("~5B [é]%41+?", "[]" * 120, "語" * 80 + "[_.]" * 3)
    expected = [
        (
            landing.put_ids(
                "03/01", name, 1, modified=NOON + timedelta(seconds=i), tenant="t{1}"
            ),
            i,
        )
        for i, name in enumerate(names)
    ]
    job = make_job(spark, landing)
    job.run()
    for df in (job.output(), job.past_files()):
        assert to_multiset(df.select("path", F.second("modified_at"))) == to_multiset(
            expected
        )
    assert not [path for path in landing.paths(landing.checkpoint) if "copies" in path]


@pytest.mark.parametrize(
    "step", [(Relay, "entries"), (Admission, "finish")], ids=["recorded", "committed"]
)
def test_batch_is_processed_exactly_once_after_crash(spark, landing, monkeypatch, step):
    landing.put_ids("02/29", "a", 1), landing.put_ids("02/29", "b[1]", 2)
    paths_to_delete = [landing.put_ids("02/29", name) for name in ("gone", "gone[1]")]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(*step, crash)
        make_job(spark, landing).run()
    for path in paths_to_delete:
        Path(landing.root, path).unlink()
    landing.put_ids("03/05", "c", 3)
    landing.set_time("2024-03-05 12:00")
    job = make_job(spark, landing)
    job.run()
    assert batches(job) == [[1, 2], [3]]


def test_batch_not_delivered_to_spark_stays_pending(spark, landing, monkeypatch):
    path = landing.put_ids("03/01", "f", 1)
    job = make_job(spark, landing)
    monkeypatch.setattr(Relay, "show", lambda *_: None)
    with pytest.raises(RuntimeError, match="stay pending"):
        job.run()
    assert values(job.pending(), "path") == [path]


def test_query_stays_active_across_first_upstream_commit_and_midnight(spark, landing):
    staging_template = f"{landing.root}/stage/{{YYYY}}{{MM}}{{DD}}"
    producer = make_job(
        spark,
        landing,
        sink=DatedFolderSink(staging_template, "json"),
        maxFileAge=NO_AGE_LIMIT,
    )
    staging_source = dated_files(
        staging_template, "json", "id long", options={"maxFileAge": NO_AGE_LIMIT}
    )
    consumer = replace(
        make_job(spark, landing),
        source=staging_source,
        checkpoint=f"{landing.checkpoint}-consumer",
    )
    with consumer.follow(interval=None, drain=False) as follower:
        follower.catch_up()
        query = follower.query
        for day in (1, 2):
            landing.set_time(f"2024-03-0{day} 12:00")
            landing.put_ids(f"03/0{day}", "f", day)
            producer.run()
            landing.put(
                f"stage/2024030{day}/part-of-a-failed-task.json", '{"id": 99}\n'
            )
            follower.catch_up()
        assert follower.query is query and query.isActive
    assert batches(consumer) == [[1], [2]]


def test_source_respects_commit_log_in_parent_of_daily_partitions(spark, landing):
    landing.put_ids("02/29", "f", 1), landing.put_ids("03/01", "f", 2)
    make_job(
        spark, landing, sink=FolderSink(f"{landing.root}/out", "json", ["path_date"])
    ).run()
    landing.put("out/path_date=2024-03-01/part-of-a-failed-task.json", '{"id": 99}\n')
    source = landing.source(maxFileAge=NO_AGE_LIMIT).with_window(
        template="out/path_date={YYYY}-{MM}-{DD}"
    )
    consumer = replace(
        make_job(spark, landing),
        source=source,
        checkpoint=f"{landing.checkpoint}-consumer",
    )
    consumer.run()
    assert batches(consumer) == [[1, 2]]


def test_follower_rolls_over_dated_sink_at_midnight_in_sink_time_zone(spark, landing):
    sink = DatedFolderSink(landing.output + "/{YYYY}{MM}{DD}", time_zone="+06:00")
    with make_job(spark, landing, sink=sink).follow(interval=None) as follower:
        for hour in (17, 18):
            landing.set_time(f"2024-03-01 {hour}:00")
            landing.put_ids("03/01", f"f{hour}", hour)
            follower.catch_up()
    assert [
        values(spark.read.parquet(f"{landing.output}/2024030{day}")) for day in (1, 2)
    ] == [[17], [18]]


def test_dated_sink_does_not_duplicate_batch_retried_after_date_rollover(
    spark, landing
):
    sink = DatedFolderSink(landing.output + "/{YYYY}-{MM}-{DD}", time_zone="+13:00")
    job = make_job(spark, landing, sink=sink, maxFileAge=NO_AGE_LIMIT)
    with settings(spark, {"spark.sql.streaming.fileSink.log.compactInterval": 2}):
        for batch_id, day in enumerate((1, 2, 3, 3)):
            landing.set_time(f"2024-03-0{day} 12:00")
            landing.put_ids(f"03/0{day}", f"f{batch_id}", batch_id)
            job.run()
            if batch_id == 1:
                # Simulate a crash after the sink commit but before the checkpoint commit.
                for commit_file in Path(landing.checkpoint, "commits").glob("*1*"):
                    commit_file.unlink()
        ids_by_day = [
            values(spark.read.parquet(f"{landing.output}/2024-03-0{day}"))
            for day in (2, 3, 4)
        ]
        assert ids_by_day == [[0], [1], [2, 3]] and values(job.output()) == [0, 1, 2, 3]


def test_oversized_source_log_migration_preserves_state_batches_and_file_history(
    spark, landing
):
    sink = TableSink(landing.output, output_mode="update")
    job = make_job(
        spark,
        landing,
        lambda df: df.agg(F.sum("id").alias("id")),
        sink,
        maxFileAge=NO_AGE_LIMIT,
    )
    job = replace(job, max_log_bytes=len("v1"))
    paths = []
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": 2}):
        for i in range(4):
            paths.append(landing.put_ids("03/01", f"f{i}", 2**i))
            job.run()
    assert batches(job) == [[1], [3], [3], [7], [15]]
    assert to_multiset(job.past_files().select("batch_id", "path")) == to_multiset(
        list(zip((0, 1, 3, 4), paths))
    )
    compacted_log = Path(landing.checkpoint, "sources", "0", "5.compact").read_text()
    assert [path for path in paths if path in compacted_log] == paths[2:]
