"""Test executor-side file listing with Hadoop file systems, deep directory trees and large pattern tables."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from daytide import IngestJob, LedgerIngest, TablePaths, TableSink
from daytide.operators.folders import folder_totals
from daytide.session import materialize
from tests.compare import to_multiset
from tests.stores import NOON, batches, create_df, values


@pytest.mark.parametrize("kind", ["stream", "ledger"])
def test_rate_limits_and_commit_logs_work_on_hadoop_only_filesystem(
    spark, landing, mounted, kind
):
    empty_path = landing.put_ids("02/29", "empty")
    special_char_path = landing.put_ids("02/29", "odd [1]%", 1)
    committed_path = landing.put_ids("03/01", "committed", 2)
    orphan_path = landing.put_ids("03/01", "orphan", 9)
    landing.put(
        "logs/a/2024/03/01/_spark_metadata/0",
        f'v1\n{{"path":"{mounted}/store/{committed_path}","action":"add"}}',
    )
    source = replace(landing.source(maxFilesPerTrigger=2), root=f"{mounted}/store")
    assert to_multiset(
        source.files(spark, NOON).select("path", "modified_at", "size_bytes")
    ) == to_multiset(
        [
            (empty_path, NOON, 0),
            (special_char_path, NOON, 10),
            (committed_path, NOON, 10),
            (orphan_path, NOON, 10),
        ]
    )
    sink = TableSink(f"{mounted}/output", ledger=True)
    if kind == "stream":
        job = IngestJob(
            spark, source, sink, f"{mounted}/checkpoint", clock=landing.clock
        )
    else:
        job = LedgerIngest(spark, source, sink, clock=landing.clock)
    job.run()
    assert batches(job) == [[1], [2]] and values(job.ledger(), "path") == [
        empty_path,
        special_char_path,
        committed_path,
    ]


def test_listing_does_not_require_python_workers(spark, landing):
    plan = (
        landing.source()
        .files(spark, NOON)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "listStatus" in plan and "Arrow" not in plan and "Python" not in plan


def test_skewed_directory_tree_is_repartitioned_at_each_level(spark, landing):
    paths = [landing.put_ids("03/01", f"only/wide/{i}/f", i) for i in range(40)]
    level_dfs = []

    def capture_level(level_df):
        level_dfs.append(
            materialize(level_df.withColumn("task", F.spark_partition_id()))
        )
        return level_dfs[-1].drop("task")

    assert values(
        landing.source(recursiveFileLookup=True).listing(spark, NOON, capture_level),
        "path",
    ) == sorted(paths)
    assert [set(values(level_df, "depth")) for level_df in level_dfs] == [
        {0},
        {1},
        {2},
        {3},
    ]
    assert (
        len(set(values(level_dfs[-1], "task"))) == spark.sparkContext.defaultParallelism
    )


def test_folder_totals_match_reference(spark, landing):
    rng, mtime_by_path = random.Random(0), {}
    for i in range(60):
        folders = rng.choices(
            ["a", "A", "k=v", "_k=v", ".x", "b[1]", "{*}"], k=rng.randrange(4)
        )
        relative_path = "/".join(
            [*folders, rng.choice(["f", "g[1]", "_h", ".f.crc", "12:00"])]
        )
        mtime = NOON + timedelta(minutes=i)
        tenant = rng.choice(["t1", "t[1]"])
        mtime_by_path[
            landing.put_ids("03/01", relative_path, modified=mtime, tenant=tenant)
        ] = mtime
    landing.put_ids("02/28", "expired/f")
    landing.put("logs/t1/2024/02/29", "a file in place of a day folder")

    expected = []
    for folder in {
        "/".join(path.split("/")[:depth])
        for path in mtime_by_path
        for depth in range(5, path.count("/") + 1)
    }:
        descendant_paths = [
            path for path in mtime_by_path if path.startswith(f"{folder}/")
        ]
        visible_paths = [
            path for path in descendant_paths if "/_" not in path and "/." not in path
        ]
        n_direct = sum(path.rpartition("/")[0] == folder for path in visible_paths)
        counts = (
            n_direct,
            len(visible_paths) - n_direct,
            len(descendant_paths) - len(visible_paths),
        )
        expected.append(
            (
                folder,
                date(2024, 3, 1),
                folder.count("/") - 4,
                *counts,
                max(map(mtime_by_path.get, descendant_paths)),
            )
        )
    assert to_multiset(folder_totals(spark, landing.source(), NOON)) == to_multiset(
        expected
    )


def test_table_paths_supports_large_pattern_tables(spark, landing):
    for record_id in (7, 119_999, 120_000):
        landing.put_ids("03/01", f"n{record_id}-x", record_id)
    landing.put_ids("01/01", "literal", 1)
    landing.put_ids("01/02", "deep/f[1]", 2, tenant="b")
    generated_df = spark.range(120_000).selectExpr(
        "concat('logs/*/2024/03/01/n', id, '-*') AS pattern"
    )
    edge_cases = [
        "logs/a/2024/01/01",
        "logs/{c/x,b/2024}/01/0?/deep",
        "logs/a/2024/03/01/n7*",
        "logs/{broken",
        "",
        None,
    ]
    patterns_df = generated_df.unionAll(
        create_df(spark, "pattern string", zip(edge_cases))
    )
    source = replace(landing.source(), scheme=TablePaths(lambda as_of: patterns_df))
    job = IngestJob(
        spark,
        source,
        TableSink(landing.output),
        landing.checkpoint,
        clock=landing.clock,
    )
    job.run()
    assert batches(job) == [[1, 2, 7, 119_999]]
