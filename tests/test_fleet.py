"""Tests for ingesting all feeds defined in a config table."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkRuntimeError

from daytide import TableSink
from daytide.sources.catalog import SCHEMAS
from daytide.sources.listing import list_all_files
from daytide.streaming import fleet, picked
from daytide.streaming.fleet import FeedIngest
from tests.compare import to_multiset, to_tuples
from tests.stores import NOON, PATH_TEMPLATE, crash, create_df, table, values


def make_job(spark, landing, feeds):
    options = {"csv": {"header": True, "sep": ";"}}
    return FeedIngest(
        spark,
        create_df(spark, SCHEMAS["feeds"], feeds),
        landing.root,
        landing.output,
        options,
        landing.clock,
    )


def test_feeds_have_independent_windows_formats_and_progress(spark, landing):
    old_path = landing.put_ids("02/29", "old", 1)
    today_path = landing.put_ids("03/01", "today[1]", 2, 2)
    tomorrow_path = landing.put_ids("03/02", "empty")
    landing.put("csv/20240301/f", "feed_id;x\n7;a\n\n8;b\n")
    feeds = [
        (1, PATH_TEMPLATE, "json", "id long"),
        (
            2,
            PATH_TEMPLATE,
            "json",
            "id long",
            "2",
            "Pacific/Kiritimati",
            "not a number",
        ),
        (3, "csv/{YYYY}{MM}{DD}", "csv", "feed_id int, x string"),
        (4, "nothing/{YYYY}{MM}{DD}", "json", "id long"),
        (5, PATH_TEMPLATE, None, "id long", "0"),
    ]
    job = make_job(spark, landing, feeds)
    job.run()
    job.run()
    expected_entries = [
        (1, old_path, 1),
        (1, today_path, 2),
        (2, today_path, 2),
        (2, tomorrow_path, 0),
        (3, "csv/20240301/f", 2),
    ]
    assert to_multiset(job.ledger().select("feed_id", "path", "n_rows")) == to_multiset(
        expected_entries
    )
    assert values(job.records(2)) == [2, 2]
    assert values(job.records(3), "record_feed_id") == [7, 8]
    assert to_tuples(job.skipped().select("feed_id", "reason")) == [
        (5, "bad_days, no_format")
    ]

    updated_job = make_job(
        spark, landing, [*feeds, (6, PATH_TEMPLATE, "json", "id long", "1")]
    )
    updated_job.run()
    assert to_multiset(
        updated_job.ledger().select("feed_id", "path", "n_rows")
    ) == to_multiset([*expected_entries, (6, today_path, 2)])


def test_unreadable_feed_does_not_block_other_feeds(spark, landing):
    landing.put("good/20240301/f", table("id long", [(1,)]))
    # Simulate corruption with a file that is not valid Parquet.
    landing.put("bad/20240301/f", "this file was cut off")
    landing.put("bad/20240301/sound", table("id long", [(2,)]))
    valid_feed_path = "good/{YYYY}{MM}{DD}"
    corrupt_feed_path = "bad/{YYYY}{MM}{DD}"
    feeds = [
        (1, valid_feed_path, "parquet", "id long"),
        (2, corrupt_feed_path, "parquet", "id long"),
        (3, valid_feed_path, "parquet", "id lung"),
        (4, valid_feed_path, "", "id long"),
    ]
    job = make_job(
        spark, landing, [*feeds, (5, valid_feed_path, "no-such-format", "id long")]
    )
    job.run()
    assert to_multiset(job.ledger().select("feed_id", "n_rows")) == to_multiset(
        [(1, 1), (2, 0), (2, 1)]
    )
    assert to_tuples(job.damaged().select("feed_id", "path")) == [
        (2, "bad/20240301/f")
    ] and values(job.records(2)) == [2]
    assert values(job.skipped(), "feed_id") == [3, 4, 5] and job.failed()


def test_infrastructure_error_is_propagated(spark, landing, monkeypatch):
    def fail(*_, **__):
        raise PySparkRuntimeError("A lost executor, made up for the test.")

    landing.put_ids("03/01", "f", 1)
    monkeypatch.setattr(TableSink, "write", fail)
    with pytest.raises(PySparkRuntimeError):
        make_job(spark, landing, [(1, PATH_TEMPLATE, "json", "id long")]).run()


def test_failed_run_is_recovered_after_partition_expires(spark, landing, monkeypatch):
    def fail(*_, **__):
        raise PySparkRuntimeError("A failed write, made up for the test.")

    feeds = [
        (1, PATH_TEMPLATE, "json", "id long"),
        (2, PATH_TEMPLATE, "json", "id long"),
    ]
    landing.put_ids("02/29", "expires", 1)
    landing.put_ids("03/01", "stays", 2)
    with monkeypatch.context() as patch, pytest.raises(PySparkRuntimeError):
        patch.setattr(TableSink, "write", fail)
        make_job(spark, landing, feeds).run()

    landing.set_time("2024-03-02 12:00")
    landing.put_ids("03/02", "new", 3)
    restarted_job = make_job(spark, landing, feeds[:1])
    restarted_job.run()
    assert values(restarted_job.records(1)) == [1, 2, 3] and values(
        restarted_job.ledger(), "feed_id"
    ) == [1, 1, 1]

    job = make_job(spark, landing, feeds)
    job.run()
    assert values(job.records(1)) == [1, 2, 3] and values(job.records(2)) == [2, 3]


def test_run_limits_ledger_lookup_to_open_days_and_removes_plan_files(
    spark, landing, monkeypatch
):
    ledger_lookups = []
    original_unread = FeedIngest._unread

    def spy_unread(job, entries, is_open, keep):
        ledger_lookups.append(job.ledger().filter(is_open))
        return original_unread(job, entries, is_open, keep)

    monkeypatch.setattr(FeedIngest, "_unread", spy_unread)
    old_path = landing.put_ids("02/29", "f", 1)
    recent_path = landing.put_ids("03/01", "f", 2)
    make_job(spark, landing, [(1, PATH_TEMPLATE, "json", "id long")]).run()
    landing.set_time("2024-03-02 12:00")
    make_job(spark, landing, [(1, PATH_TEMPLATE, "json", "id long")]).run()
    assert values(ledger_lookups[-1], "path") == [recent_path]

    wide_window_job = make_job(
        spark, landing, [(1, PATH_TEMPLATE, "json", "id long", "30")]
    )
    wide_window_job.run()
    assert values(ledger_lookups[-1], "path") == [old_path, recent_path] and values(
        wide_window_job.records(1)
    ) == [1, 2]
    assert landing.paths(f"{landing.output}/plans") == []


def test_file_matching_multiple_dates_is_ingested_once(spark, landing):
    landing.put("ranges/20240101-20240301/f", '{"id": 1}')
    landing.put("swapped/2024/01/03/f", '{"id": 2}')
    date_range_feed = (1, "ranges/*{YYYY}{MM}{DD}*", "json", "id long", "3")
    landing.set_time("2024-01-03 12:00")
    make_job(
        spark,
        landing,
        [date_range_feed, (2, "swapped/{YYYY}/{MM}/{DD}", "json", "id long")],
    ).run()
    landing.set_time("2024-03-01 12:00")
    listings = []
    job = make_job(
        spark,
        landing,
        [date_range_feed, (2, "swapped/{YYYY}/{DD}/{MM}", "json", "id long")],
    )
    job.on_listing = listings.append
    job.run()
    assert (listings[0].n_listed, listings[0].n_new) == (2, 0) and values(
        job.ledger(), "feed_id"
    ) == [1, 2]


def test_feed_reading_file_sink_output_ingests_only_committed_files(spark, landing):
    def commit(log_path, path):
        landing.put(
            log_path, f'v1\n{{"path":"file://{landing.root}/{path}","action":"add"}}'
        )

    landing.put_ids("02/29", "plain", 1)
    commit(
        "logs/a/2024/03/01/_spark_metadata/0", landing.put_ids("03/01", "committed", 2)
    )
    delayed_path = landing.put_ids("03/01", "slow", 4)
    landing.put("parts/day=20240301/committed", '{"id": 3}')
    landing.put("parts/day=20240301/orphan", '{"id": 9}')
    commit("parts/_spark_metadata/0", "parts/day=20240301/committed")
    feeds = [
        (1, PATH_TEMPLATE, "json", "id long"),
        (2, "parts/day={YYYY}{MM}{DD}", "json", "id long"),
    ]
    job = make_job(spark, landing, feeds)
    job.run()
    assert values(job.records(1)) == [1, 2] and values(job.records(2)) == [3]
    commit("logs/a/2024/03/01/_spark_metadata/1", delayed_path)
    job.run()
    assert values(job.records(1)) == [1, 2, 4] and values(job.records(2)) == [3]


def test_step_respects_per_feed_rate_limits_and_retries_failed_step_first(
    spark, landing, monkeypatch
):
    for i in (1, 2, 3):
        landing.put_ids("02/29", f"f{9 - i}", i, modified=NOON + timedelta(minutes=i))
    feeds = [
        (feed_id, PATH_TEMPLATE, "json", "id long", None, None, max_files)
        for feed_id, max_files in enumerate(["1", "2", "bad"])
    ]
    job = make_job(spark, landing, feeds)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(TableSink, "write", crash)
        job.step()

    landing.set_time("2024-03-02 12:00")
    landing.put_ids("03/02", "oldest", 0)
    job.step()
    assert [values(job.records(feed_id)) for feed_id in range(3)] == [
        [1],
        [1, 2],
        [0, 1, 2, 3],
    ]


def test_ingests_when_feed_days_exceed_broadcast_threshold(spark, landing, monkeypatch):
    monkeypatch.setattr(fleet, "_MAX_BROADCAST_DAYS", 0)
    landing.put_ids("03/01", "f", 1)
    job = make_job(spark, landing, [(1, PATH_TEMPLATE, "json", "id long")])
    job.run()
    assert values(job.records(1)) == [1] and not job.failed()


def test_large_file_lists_are_sliced_without_losing_entries(spark, monkeypatch):
    monkeypatch.setattr(picked, "FILES_PER_SLICE", 21)
    entries = [(i % 3, f"f{i // 3}") for i in range(90)]
    slices = [
        to_tuples(slice_df)
        for slice_df in picked.iter_slices(
            create_df(spark, "feed_id long, path string", entries)
        )
    ]
    assert max(map(len, slices)) <= 21 and to_multiset(
        [entry for rows in slices for entry in rows]
    ) == to_multiset(entries)
    assert sum(len({path for _, path in rows}) for rows in slices) == 30
