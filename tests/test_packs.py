"""Tests that grouping a large batch of files into packs preserves rows, batch boundaries and file history."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from daytide import (
    NO_AGE_LIMIT,
    FolderSink,
    IngestJob,
    LedgerIngest,
    TableSink,
    dated_files,
)
from daytide.operators.replay import repair_batches
from daytide.session import settings, task_slots
from daytide.sources import manifests, packs
from daytide.streaming.syslog import syslog_job
from tests.compare import to_tuples
from tests.stores import NOON, PATH_TEMPLATE, batches, crash, values

NAMES = ("plain", "with space", "%2F", "a+b", "k=v", "a[1]", "why?", "st*r")


@pytest.fixture(autouse=True)
def few_are_many(monkeypatch):
    monkeypatch.setattr(manifests, "MANY_FILES", 2)
    monkeypatch.setattr(packs, "FILES_PER_SLICE", 4)


def make_table_job(spark, landing):
    source = landing.source(maxFileAge=NO_AGE_LIMIT)
    sink = TableSink(landing.output, ledger=True)
    return IngestJob(spark, source, sink, landing.checkpoint, clock=landing.clock)


def read_log_entries(landing):
    log_files = Path(landing.checkpoint, "sources").glob("*/[0-9]*")
    return [
        line for log_file in log_files for line in log_file.read_text().splitlines()[1:]
    ]


def test_pack_has_one_source_log_entry_and_ledger_records_every_file(spark, landing):
    paths = [
        landing.put_ids("03/01", name, record_id, record_id)
        for record_id, name in enumerate(NAMES)
    ]
    empty_path = landing.put_ids("02/29", "empty")
    job = make_table_job(spark, landing)
    job.run()
    assert job.run() == [] and len(read_log_entries(landing)) == 1
    assert sorted(to_tuples(job.output().select("id", "path"))) == sorted(
        [*enumerate(paths)] * 2
    )
    ledger_df = job.ledger().select("path", "n_rows", "modified_at")
    assert sorted(to_tuples(ledger_df)) == sorted(
        [(empty_path, 0, NOON), *((path, 2, NOON) for path in paths)]
    )
    assert values(job.past_files(), "path") == sorted([empty_path, *paths])
    assert not list(Path(landing.checkpoint).glob("relays/0/packs/*/scratch-*"))


def test_window_can_cross_pack_threshold_in_both_directions(spark, landing):
    job = make_table_job(spark, landing)
    landing.put_ids("02/29", "a[1]", 0)
    job.run()
    for record_id in (1, 2, 3):
        landing.put_ids("03/01", f"b{record_id}", record_id)
    job.run()
    landing.set_time("2024-03-03 12:00")
    landing.put_ids("03/03", "c", 4)
    job.run()
    assert batches(job) == [[0], [1, 2, 3], [4]] and len(read_log_entries(landing)) == 3
    assert values(job.past_files(), "batch_id") == [0, 1, 1, 1, 2]


def test_uncommitted_pack_is_retried_with_current_contents_of_same_files(
    spark, landing
):
    for record_id in (1, 2, 3):
        landing.put_ids("03/01", f"a{record_id}", record_id)
    job = make_table_job(spark, landing)
    failing_sink = TableSink(landing.output, ledger=True)
    failing_sink.write = crash
    with pytest.raises(StreamingQueryException):
        replace(job, sink=failing_sink).run()
    landing.put_ids("03/01", "a1", 10, 11)
    landing.put_ids("03/01", "too late", 99)
    landing.put_ids("03/03", "b", 4)
    landing.set_time("2024-03-03 12:00")
    job.run()
    assert batches(job) == [[2, 3, 10, 11], [4]]


def test_pack_of_empty_files_produces_no_rows(spark, landing):
    for name in "abc":
        landing.put_ids("03/01", name)
    job = replace(make_table_job(spark, landing), sink=FolderSink(landing.output))
    job.run()
    assert job.output().isEmpty() and job.past_files().count() == 3


def test_pack_preserves_line_order(spark, landing):
    for name in "abc":
        landing.put(
            f"logs/a/2024/03/01/{name}",
            "".join(f"{name}{i}\n more\n" for i in range(300)),
        )
    source = dated_files(PATH_TEMPLATE, "text", "line string", root=landing.root)
    job = syslog_job(spark, source, landing.output, landing.checkpoint, landing.clock)
    job.run()
    expected = [(i + 1, f"{name}{i}\n more") for name in "abc" for i in range(300)]
    assert sorted(to_tuples(job.output().select("record_no", "message"))) == sorted(
        expected
    )


def test_read_files_avoids_per_file_spark_lookups_for_many_paths(spark, landing):
    paths = [
        landing.put_ids("03/01", f"{name}{i}", 1) for name in NAMES for i in range(5)
    ]
    df = landing.source().read_files(
        spark, [*paths, paths[0], landing.put_ids("03/01", "_hidden", 2)]
    )
    assert "MetadataLogFileIndex" in df._jdf.queryExecution().executedPlan().toString()
    assert sorted(to_tuples(df.select("path", "modified_at"))) == [
        (path, NOON) for path in sorted(paths)
    ]
    with pytest.raises(PySparkException, match="does not exist"):
        landing.source().read_files(spark, [*paths, "logs/a/2024/03/01/absent"])


def test_repair_of_many_files_collects_only_missing_paths(spark, landing, monkeypatch):
    paths = [
        landing.put_ids("03/01", name, record_id)
        for record_id, name in enumerate(NAMES)
    ]
    empty_path = landing.put_ids("03/01", "empty")
    job = make_table_job(spark, landing)
    job.run()
    landing.put_ids("03/01", NAMES[0], 10, 10)
    Path(landing.root, empty_path).unlink()
    df_class, collected = type(job.output()), []
    to_arrow = df_class.toArrow
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "toArrow",
            lambda df: collected.append(to_arrow(df)) or collected[-1],
        )
        repair_batches(job, 0, 0)
    assert [path for table in collected for path in table["path"].to_pylist()] == [
        empty_path
    ]
    expected = [*list(enumerate(paths))[1:], (10, paths[0]), (10, paths[0])]
    assert sorted(to_tuples(job.output().select("id", "path"))) == expected


def test_all_sources_use_relays_when_one_exceeds_pack_threshold(spark, landing):
    for record_id, tenant in enumerate("aaab"):
        landing.put_ids("03/01", f"part{record_id}", record_id, tenant=tenant)
    source = landing.source(maxFileAge=NO_AGE_LIMIT)
    sources = [
        source.with_window(template=PATH_TEMPLATE.replace("*", tenant))
        for tenant in "ab"
    ]
    sink = FolderSink(landing.output)
    job = IngestJob(
        spark,
        sources,
        sink,
        landing.checkpoint,
        lambda a, b: a.unionAll(b),
        landing.clock,
    )
    assert set(job.relays(NOON)) == {0, 1}
    job.run()
    job.run()
    assert values(job.output()) == [0, 1, 2, 3]


# These settings make Spark schedule one task per file.
ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": 1 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
}


def test_small_inventory_files_are_coalesced(spark, landing):
    paths = [
        landing.put_ids("01/15", f"{name}{i}", i) for name in NAMES for i in range(5)
    ]
    inventory_df = spark.createDataFrame([(path,) for path in paths], "path string")
    source = replace(
        landing.source(maxFileAge=NO_AGE_LIMIT), inventory=lambda: inventory_df
    )
    job = LedgerIngest(spark, source, TableSink(landing.output), clock=landing.clock)
    with settings(spark, {}, required=ONE_FILE_PER_TASK_CONF):
        assert job.run() == len(paths)
    assert dict(to_tuples(job.output().groupBy("path").count())) == dict.fromkeys(
        paths, 1
    )
    assert len(job.output().inputFiles()) <= task_slots(spark)


def test_read_files_coalesces_small_files_but_not_large_files(spark, landing):
    small = [landing.put_ids("03/01", f"small{i}", i) for i in range(20)]
    large = [landing.put_ids("03/01", f"large{i}", *range(10_000)) for i in range(6)]
    with settings(spark, {}, required=ONE_FILE_PER_TASK_CONF):
        df = landing.source().read_files(spark, [*small, *large])
        assert df.rdd.getNumPartitions() == task_slots(spark) + len(large)
        assert dict(to_tuples(df.groupBy("path").count())) == dict.fromkeys(
            small, 1
        ) | dict.fromkeys(large, 10_000)
