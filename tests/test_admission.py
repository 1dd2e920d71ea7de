"""Tests for rate limits, ordering, file age and file names. Streaming and ledger jobs must select the same files."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from daytide import IngestJob, TableSink, dated_files, utc
from daytide.sinks.tables import ConcurrentWriterError
from daytide.sources.catalog import SCHEMAS
from daytide.streaming.ledger import (
    LedgerIngest,
    commit_log_from_table,
    committed_ingest,
)
from daytide.streaming.monitor import (
    CappedIngest,
    MonitoredIngest,
    arrival_report,
    batch_summary,
)
from tests.compare import to_multiset, to_tuples
from tests.stores import NOON, create_df, values

pytestmark = pytest.mark.filterwarnings("ignore:With latestFirst")


@pytest.fixture(params=["stream", "ledger"])
def make_job(request, spark, landing):
    def create_job(**options):
        sink = TableSink(landing.output, ledger=True)
        if request.param == "ledger":
            return LedgerIngest(
                spark, landing.source(**options), sink, clock=landing.clock
            )
        return IngestJob(
            spark,
            landing.source(**options),
            sink,
            landing.checkpoint,
            clock=landing.clock,
        )

    return create_job


def at(hours):
    return NOON + timedelta(hours=hours)


def batches(job):
    ids_by_batch_df = (
        job.output().groupBy("batch_id").agg(F.sort_array(F.collect_list("id")))
    )
    return [list(ids) for _, ids in sorted(to_tuples(ids_by_batch_df))]


def test_backlog_is_ingested_oldest_first_across_days_and_tenants(make_job, landing):
    for i, (day, tenant) in enumerate(
        [("03/01", "b"), ("02/29", "a"), ("03/01", "a"), ("02/29", "b")]
    ):
        landing.put_ids(day, "f", i, modified=at(i), tenant=tenant)
    landing.put_ids("03/01", "empty", modified=at(4))
    job = make_job(maxFilesPerTrigger=2)
    job.run()
    assert to_multiset(batch_summary(job.ledger())) == to_multiset(
        [(0, 2, at(0), at(1), 2), (1, 2, at(2), at(3), 2), (2, 1, at(4), at(4), 0)]
    )


def test_latest_first_prioritizes_new_files_over_backlog(make_job, landing):
    for i in range(3):
        landing.put_ids("03/01", f"f{i}", i, modified=at(-1000 + 400 * i))
    job = make_job(maxFilesPerTrigger=2, latestFirst=True)
    job.step()
    landing.put_ids("03/01", "fresh", 3, modified=at(1))
    landing.put_ids("03/01", "fresher", 4, modified=at(2))
    job.run()
    assert batches(job) == [[1, 2], [3, 4], [0]]


def test_max_bytes_per_trigger_still_admits_oversized_file(make_job, landing):
    landing.put_ids("03/01", "large", 1, 2, 3, modified=at(0))
    landing.put_ids("03/01", "small", 4, modified=at(1))
    landing.put_ids("03/01", "also-small", 5, modified=at(2))
    job = make_job(maxBytesPerTrigger=25)
    job.run()
    assert batches(job) == [[1, 2, 3], [4, 5]]


def test_file_age_is_relative_to_latest_ingested_file(make_job, landing):
    hours_per_week = 7 * 24
    landing.put_ids("03/01", "very-old", 0, modified=at(-10 * hours_per_week))
    landing.put_ids("03/01", "newest", 1, modified=at(0))
    make_job().run()
    landing.put_ids("03/01", "just-passes", 2, modified=at(-hours_per_week))
    landing.put_ids(
        "03/01", "too-old", 3, modified=at(-hours_per_week) - timedelta(seconds=1)
    )
    landing.put_ids("03/01", "very-old", 4, modified=at(0))
    landing.put_ids("03/01", "newest", 5, modified=at(1))
    job = make_job()
    job.run()
    assert batches(job) == [[0, 1], [2, 4]]


def test_file_name_only_skips_names_ingested_from_other_directories(make_job, landing):
    landing.put_ids("02/29", "same", 1)
    landing.put_ids("03/01", "same", 2)
    landing.put_ids("03/01", "was-empty[1]")
    with pytest.warns(UserWarning, match="data is lost"):
        make_job(fileNameOnly=True).run()
        for record_id, name in enumerate(("same", "was-empty[1]", "Same"), 3):
            landing.put_ids("03/03", name, record_id)
        landing.set_time("2024-03-03 12:00")
        job = make_job(fileNameOnly=True)
        job.run()
    assert batches(job) == [[1, 2], [5]]


def test_rate_limit_is_shared_by_special_and_plain_names_and_ignores_unlisted_files(
    make_job, landing
):
    landing.put_ids("03/01", "hour=5/unlisted", 9, modified=at(-1))
    for i, name in enumerate(("a[1]", "b", "c[1]")):
        landing.put_ids("03/01", name, i, modified=at(i))
    job = make_job(maxFilesPerTrigger=2)
    assert job.run() and not job.run()
    assert batches(job) == [[0, 1], [2]]


def test_max_file_age_is_shared_by_special_and_plain_names_and_ignores_unlisted_files(
    make_job, landing
):
    landing.put_ids("03/01", "newest", 0)
    landing.put_ids("03/01", "sub/unlisted", 9, modified=at(1000))
    make_job(maxFileAge="1d").run()
    for record_id, (name, hours) in enumerate(
        (("old", -25), ("old[1]", -25), ("recent[1]", -24)), 1
    ):
        landing.put_ids("03/01", name, record_id, modified=at(hours))
    job = make_job(maxFileAge="1d")
    job.run()
    assert batches(job) == [[0], [3]]


def test_conflicting_ledger_writer_commits_nothing(spark, landing):
    def run_concurrent_writer(batch):
        if not batch.rows.isEmpty():
            concurrent_job.run()
        return {"rows": batch.rows}

    landing.put_ids("03/01", "f", 1)
    concurrent_job = LedgerIngest(
        spark, landing.source(), TableSink(landing.output), clock=landing.clock
    )
    with pytest.raises(ConcurrentWriterError):
        LedgerIngest(
            spark,
            landing.source(),
            TableSink(landing.output, run_concurrent_writer),
            clock=landing.clock,
        ).run()
    assert values(concurrent_job.output()) == [1]


def test_backlog_in_expired_partition_is_reported(make_job, landing):
    paths = [landing.put_ids("02/29", f"f{i}", i, modified=at(i)) for i in range(2)]
    paths += [landing.put_ids("03/01", f"g{i}", i, modified=at(i)) for i in (2, 3)]
    log_root = str(landing.folder / "expiry")
    CappedIngest(make_job(maxFilesPerTrigger=1), log_root).poll()
    landing.set_time("2024-03-02 12:00")
    capped_job = CappedIngest(make_job(maxFilesPerTrigger=1), log_root)
    capped_job.poll()
    expected = zip(
        paths, ("ingested", "expired", "ingested", "pending"), (0, None, 1, None)
    )
    assert to_multiset(
        capped_job.report().select("path", "status", "batch_id")
    ) == to_multiset(list(expected))
    with pytest.raises(ValueError, match="needs maxFilesPerTrigger"):
        CappedIngest(make_job(), log_root)


def test_partitions_skipped_during_outage_are_reported_as_expired(make_job, landing):
    capped_job = CappedIngest(
        make_job(maxFilesPerTrigger=1), str(landing.folder / "expiry")
    )
    capped_job.poll()
    skipped_paths = [
        landing.put_ids(day, "f", 1) for day in ("02/29", "03/04", "03/07")
    ]
    landing.put_ids("02/28", "before-the-job", 1)
    landing.put_ids("03/08", "current", 2)
    landing.set_time("2024-03-09 00:00")
    capped_job.poll()
    assert values(capped_job.expired(), "path") == skipped_paths and values(
        capped_job.job.output()
    ) == [2]


def test_run_log_distinguishes_missing_partitions_from_idle_ones(make_job, landing):
    monitored_job = MonitoredIngest(make_job(), str(landing.folder / "runs"))
    monitored_job.run()
    landing.put_ids("03/01", "f", 1, 2)
    landing.put_ids("03/01", "empty")
    for hours in (1, 2):
        landing.clock.at = at(hours)
        monitored_job.run()
    assert to_multiset(monitored_job.runs()) == to_multiset(
        [(at(0), 2, None, 0, 0), (at(1), 1, 0, 2, 2), (at(2), 1, None, 0, 0)]
    )


def test_file_is_late_once_its_partition_date_ends(spark, far_session_zone):
    day = date(2024, 3, 1)
    midnight = utc("2024-03-02 00:00")
    arrivals = [
        ("a", day, midnight - timedelta(microseconds=1)),
        ("b", day, midnight),
        ("c", day, NOON),
    ]
    files_df = create_df(
        spark, "path string, path_date date, first_landed_at timestamp", arrivals
    )
    ledger_df = create_df(
        spark,
        "path string, run_at timestamp, n_rows long",
        [("a", NOON, 1), ("b", NOON, 0)],
    )
    report_df = arrival_report(files_df, ledger_df).select("path", "status", "n_rows")
    assert to_multiset(report_df) == to_multiset(
        [("a", "on_time", 1), ("b", "late", 0), ("c", "missed", 0)]
    )


def test_file_listed_before_commit_is_ingested_after_commit(spark, landing):
    early_path = landing.put_ids("03/01", "early", 1)
    delayed_path = landing.put_ids("03/01", "slow", 2)
    landing.put_ids("03/01", "orphan", 3)
    commits_df = create_df(
        spark,
        SCHEMAS["sink_commits"],
        [
            (early_path, at(0)),
            (early_path, at(0)),
            (delayed_path, at(1)),
            ("absent", at(0)),
        ],
    )
    job = committed_ingest(
        spark,
        landing.source(),
        TableSink(landing.output),
        commit_log_from_table(commits_df),
        landing.clock,
    )
    for hours in (0, 1, 2):
        landing.clock.at = at(hours)
        job.run()
    assert to_multiset(job.output().select("id", "run_at")) == to_multiset(
        [(1, at(0)), (2, at(1))]
    )


def test_committed_ingest_respects_spark_file_sink_log(spark, landing):
    def write_partition(day, *ids):
        landing.put(
            f"inbox/{day}/{ids[0]}",
            "".join(f'{{"id": {record_id}}}\n' for record_id in ids),
        )
        stream_df = spark.readStream.schema("id long").json(
            f"{landing.root}/inbox/{day}"
        )
        writer = stream_df.writeStream.format("json").option(
            "checkpointLocation", f"{landing.checkpoint}/{day}"
        )
        writer.trigger(availableNow=True).start(
            f"{landing.root}/sink out/{day}"
        ).awaitTermination()

    source = dated_files(
        "sink out/{YYYY}{MM}{DD}", "json", "id long", root=landing.root
    )
    job = committed_ingest(
        spark, source, TableSink(landing.output), clock=landing.clock
    )
    assert job.run() == 0
    write_partition("20240229", 1, 2)
    write_partition("20240301", 3)
    landing.put("sink out/20240301/part-of-a-failed-task.json", '{"id": 99}\n')
    job.run()
    write_partition("20240301", 4)
    job.run()
    assert values(job.output()) == [1, 2, 3, 4]
    with pytest.raises(ValueError, match="commit log still names"):
        committed_ingest(
            spark, source.with_options(cleanSource="delete"), TableSink(landing.output)
        )


def test_default_job_auto_detects_commit_log(make_job, landing):
    def commit(batch_id, path):
        entry = f'{{"path": "file://{landing.root}/{path}", "action": "add"}}'
        landing.put(f"logs/a/2024/03/01/_spark_metadata/{batch_id}", f"v1\n{entry}")

    early_path = landing.put_ids("03/01", "early", 1)
    delayed_path = landing.put_ids("03/01", "slow", 2)
    landing.put_ids("03/01", "part-of-a-failed-task", 99)
    landing.put_ids("02/29", "without-a-log", 3)
    commit(0, early_path)
    make_job().run()
    commit(1, delayed_path)
    job = make_job()
    job.run()
    assert batches(job) == [[1, 3], [2]]
    with pytest.raises(ValueError, match="uncommitted"):
        landing.source().stream(job.spark, NOON)
