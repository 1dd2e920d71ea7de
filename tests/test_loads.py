"""Test date-partitioned tables, reloads, compaction and replay."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daytide import utc
from daytide.operators.loads import (
    compact_closed_days,
    compaction_report,
    reload_window,
)
from daytide.operators.replay import replay_batches
from daytide.sinks.tables import BatchTables, DayTable
from daytide.sources.zones import SIGNIN
from tests.compare import to_multiset, to_tuples
from tests.stores import NOON, create_df, table, values

FEB_27 = date(2024, 2, 27)
FEB_28 = date(2024, 2, 28)
MARCH_1 = date(2024, 3, 1)


def test_batch_tables_commit_atomically_and_are_overwritten_on_retry(spark, landing):
    tables = BatchTables(spark, landing.output)
    tables.append(a=spark.range(1), b=spark.range(1))
    with pytest.raises(RuntimeError), tables.attempt(1) as write:
        write("a", spark.range(5))
        raise RuntimeError
    assert values(tables.read("a")) == [0]
    for n_rows in (2, 3):
        with tables.attempt(1) as write:
            write("a", spark.range(n_rows))
            write("b", spark.range(0))
    reopened = BatchTables(spark, landing.output)
    assert values(reopened.read("a")) == [0, 0, 1, 2] and values(
        reopened.read("b")
    ) == [0]
    assert values(reopened.read("a", last_only=True)) == [0, 1, 2] and values(
        reopened.read("a", before=1)
    ) == [0]
    assert len(reopened.leftovers()) == 3
    reopened.append(a=spark.range(1), b=spark.range(1))
    (superseded_dir,) = set(reopened.leftovers(snapshots=["a"])) - set(
        reopened.leftovers()
    )
    assert superseded_dir.startswith("a/batch_id=0/")


def test_reload_overwrites_only_partitions_in_window(spark, landing):
    day_table = DayTable(spark, landing.output)
    landing.put_ids("02/29", "f", 1)
    landing.put_ids("03/01", "f", 2, 3)
    reload_window(spark, landing.source(), day_table, NOON)
    landing.put_ids("02/29", "f", 4)
    landing.put_ids("03/01", "f")
    landing.put_ids("03/02", "f", 5)
    next_noon = utc("2024-03-02 12:00")
    for _ in range(2):
        reload_window(spark, landing.source(), day_table, next_noon)
        assert to_multiset(day_table.read().select("id", "loaded_at")) == to_multiset(
            [(1, NOON), (5, next_noon)]
        )
    assert len(day_table.leftovers()) == 2


def test_failed_load_leaves_partitions_unchanged(spark, landing):
    day_table = DayTable(spark, landing.output)
    df = create_df(spark, "id long, path_date date", [(1, FEB_28), (2, MARCH_1)])
    day_table.replace(df, [FEB_28, MARCH_1])

    def fail_validation(staged_df):
        raise RuntimeError("too few rows")

    with pytest.raises(RuntimeError, match="too few rows"):
        day_table.replace(df.limit(1), [FEB_28, MARCH_1], verify=fail_validation)
    with pytest.raises(ValueError, match="not being replaced"):
        day_table.replace(df.withColumn("id", F.lit(9).cast("long")), [FEB_28])
    assert to_multiset(day_table.read()) == to_multiset(df)


def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(spark, landing):
    def write_events(path, *event_ids):
        rows = [
            {"event_id": event_id, "latency_ms": event_id, "client": {}, "factors": []}
            for event_id in event_ids
        ]
        landing.put(f"signin/{path}", table(SIGNIN.schema, rows) if event_ids else "")

    for i in range(6):
        write_events(f"t{i % 2}/2024/02/28/f{i}", i, i, None)
    write_events("t0/2024/02/27/empty")
    for ignored_path in (
        "t0/2024/02/29/open",
        "t0/2024/02/30/impossible",
        "t0/2024/02/28/05/nested",
    ):
        write_events(ignored_path, 99)
    source_paths = landing.paths()
    source = SIGNIN.source(landing.root)
    day_table = DayTable(spark, landing.output)

    closed_days = compact_closed_days(spark, source, day_table, NOON)
    assert to_multiset(compaction_report(spark, day_table, closed_days)) == to_multiset(
        [(FEB_27, 1, 0, 0, 0, 0), (FEB_28, 6, 18, 6, 30, 1)]
    )
    assert to_multiset(day_table.read()) == to_multiset(
        source.with_window(days=1).read(spark, FEB_28).select(day_table.read().columns)
    )
    output_paths = landing.paths(landing.output)
    compact_closed_days(spark, source, day_table, NOON)
    assert (
        landing.paths(landing.output) == output_paths
        and landing.paths() == source_paths
    )

    write_events("t0/2024/02/27/straggler", 7)
    assert list(compact_closed_days(spark, source, day_table, NOON, lookback=1)) == [
        FEB_28
    ]
    closed_days = compact_closed_days(spark, source, day_table, NOON)
    assert to_multiset(compaction_report(spark, day_table, closed_days)) == to_multiset(
        [(FEB_27, 2, 1, 1, 7, 1), (FEB_28, 6, 18, 6, 30, 1)]
    )
    assert day_table.leftovers() == []


def test_compaction_splits_large_partition_without_increasing_file_count(
    spark, landing
):
    for i in range(4):
        landing.put_ids("02/28", f"f{i}", *range(100 * i, 100 * i + 100))
    day_table = DayTable(spark, landing.output)
    compact_closed_days(spark, landing.source(), day_table, NOON, target_bytes=500)
    compacted_df = day_table.read(with_file=True)
    assert (
        values(compacted_df) == list(range(400))
        and 1 < len(set(values(compacted_df, "data_file"))) <= 4
    )


def test_compacting_empty_source_returns_empty_report(spark, landing):
    day_table = DayTable(spark, landing.output)
    assert (
        to_tuples(
            compaction_report(
                spark,
                day_table,
                compact_closed_days(
                    spark, SIGNIN.source(landing.root), day_table, NOON
                ),
            )
        )
        == []
    )


def test_replay_reads_batch_range_and_reports_missing_files(spark, landing):
    first_path = landing.put_ids("01/01", "first", 1)
    special_char_path = landing.put_ids("01/02", "a [1]%20", 2, 2)
    landing.put_ids("01/02", "a 1%20", 99)
    entries = [
        (1, 0, first_path),
        (1, 1, special_char_path),
        (1, 1, special_char_path),
        (2, 1, special_char_path),
        (1, 2, first_path),
        (1, 2, "logs/gone"),
        (1, 3, special_char_path),
    ]
    log_df = create_df(spark, "feed_id long, batch_id long, path string", entries)

    def replay(start, end):
        return replay_batches(
            landing.source(),
            log_df,
            str(Path(landing.output, f"{start}-{end}")),
            start,
            end,
        )

    def collect_rows(result):
        return to_multiset(result.rows.select("feed_id", "batch_id", "id"))

    partial_replay = replay(0, 2)
    assert collect_rows(partial_replay) == to_multiset(
        [(1, 1, 2), (1, 1, 2), (2, 1, 2), (2, 1, 2), (1, 2, 1)]
    )
    assert to_tuples(partial_replay.gone.select("feed_id", "batch_id", "path")) == [
        (1, 2, "logs/gone")
    ]
    assert collect_rows(replay(None, 0)) + collect_rows(partial_replay) == collect_rows(
        replay(None, 2)
    )
    assert not collect_rows(replay(3, 3))
    with pytest.raises(ValueError, match="starts after"):
        replay(3, 2)
    with pytest.raises(ValueError, match="not empty"):
        replay(0, 2)
