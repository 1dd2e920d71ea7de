"""Tests that streaming state survives restarts and window advances. Each run is a new job on the same checkpoint."""

import random
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from daytide import TableSink, utc
from daytide.sources.catalog import SCHEMAS
from daytide.sources.zones import ASSETS, FLOWS, SIGNIN
from daytide.streaming.alerts import indicator_alert_job
from daytide.streaming.bursts import current_bursts, failure_burst_job
from daytide.streaming.dedup import WITHOUT_KEY, dedup_job
from daytide.streaming.first_seen import ALERTS, new_address_job
from daytide.streaming.flow_join import signin_flow_job
from daytide.streaming.ledger import commit_log_from_table
from daytide.streaming.sessions import current_sessions, session_job
from daytide.streaming.totals import (
    current_totals,
    hourly_counts_job,
    running_totals_job,
)
from daytide.streaming.upsert import REJECTED, asset_upsert_job, current_assets
from tests.compare import to_multiset, to_tuples
from tests.stores import NOON, create_df, table, values


def timestamp_at_minute(minute):
    return NOON + timedelta(minutes=minute)


@pytest.fixture
def run(spark, landing):
    """Write sign-ins to the clock's date partition, run a new job on them, and advance the clock by three days."""
    file_ids = count()

    def write_and_run(job_factory, signins, *args, **kwargs):
        landing.put(
            f"signin/t/{landing.clock():%Y/%m/%d}/f{next(file_ids)}",
            table(SIGNIN.schema, signins),
        )
        job = job_factory(
            spark,
            SIGNIN.source(landing.root),
            *args,
            landing.output,
            landing.checkpoint,
            clock=landing.clock,
            **kwargs,
        )
        job.run()
        landing.clock.at += timedelta(days=3)
        return job

    return write_and_run


def test_running_totals_retain_days_that_left_the_window(run):
    run(
        running_totals_job,
        [
            {"outcome": "success", "latency_ms": 2**31 - 1},
            {"outcome": None},
            {"outcome": "SUCCESS", "latency_ms": 1},
        ],
    )
    job = run(
        running_totals_job, [{"outcome": "success", "latency_ms": 1}, {"outcome": None}]
    )
    assert to_multiset(current_totals(job)) == to_multiset(
        [("t", "success", 2, 2**31), ("t", None, 2, None), ("t", "SUCCESS", 1, 1)]
    )


def test_hourly_counts_emit_each_window_once_and_drop_late_rows(run, far_session_zone):
    def make_signins(*times):
        return [
            {"event_time": time and utc(f"2024-03-01 {time}"), "outcome": "failure"}
            for time in times
        ]

    job = run(
        hourly_counts_job,
        make_signins("00:00", "04:59:59", "05:00", "11:00", "12:00:01", None),
    )
    closed_windows = [
        ("t", utc("2024-03-01 00:00"), 1, 1),
        ("t", utc("2024-03-01 04:00"), 1, 1),
    ]
    assert to_multiset(job.output()) == to_multiset(closed_windows)
    job = run(hourly_counts_job, make_signins("04:30", "02:00", "05:30", "17:59"))
    assert to_multiset(job.output()) == to_multiset(
        [*closed_windows, ("t", utc("2024-03-01 05:00"), 2, 2)]
    )


def test_dedup_drops_duplicates_regardless_of_lateness(run):
    run(
        dedup_job,
        [{"event_id": 1, "account": "first"}] * 50 + [{"account": "no id"}] * 2,
    )
    job = run(
        dedup_job,
        [
            {"event_id": 1, "account": "other values"},
            {"event_id": 2, "account": "new"},
            {"account": "no id"},
        ],
    )
    assert to_multiset(
        job.output().select("event_id", "account", "batch_id")
    ) == to_multiset([(1, "first", 0), (2, "new", 1)])
    assert job.output(WITHOUT_KEY).count() == 3


def test_alerts_only_on_new_address_for_known_account(run, landing):
    def make_signins(*pairs):
        return [
            {"account": account, "src_ip": ip, "outcome": "success"}
            for account, ip in pairs
        ]

    run(
        new_address_job,
        [
            *make_signins(("a", "1"), ("a", "2"), (None, "1")),
            {"account": "b", "src_ip": "1", "outcome": "failure"},
        ],
    )
    second_run_time = landing.clock()
    run(new_address_job, make_signins(("a", "1"), ("a", "3"), ("a", "3"), ("b", "2")))
    third_run_time = landing.clock()
    job = run(
        new_address_job, make_signins(("a", "3"), ("a", "4"), ("b", "1"), ("b", None))
    )
    expected = [
        ("a", "3", second_run_time, 2, 2),
        ("a", "4", third_run_time, 1, 3),
        ("b", "1", third_run_time, 1, 1),
    ]
    assert to_multiset(job.output(ALERTS).drop("batch_id")) == to_multiset(expected)


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_burst_is_detected_across_runs_and_ignores_duplicates(run, lateness):
    def make_failures(*event_ids):
        return [
            {
                "event_id": event_id,
                "event_time": timestamp_at_minute(event_id),
                "account": "",
                "outcome": "failure",
            }
            for event_id in event_ids
        ]

    assert (
        to_tuples(
            current_bursts(
                run(
                    failure_burst_job,
                    make_failures(0, 3, 4, 9, 9, 10),
                    lateness=lateness,
                )
            )
        )
        == []
    )
    job = run(failure_burst_job, make_failures(4, 5, 6), lateness=lateness)
    assert to_tuples(current_bursts(job)) == [("", timestamp_at_minute(0), 6)]


def test_late_row_merges_two_sessions(run):
    def make_signins(*minutes):
        return [
            {"account": "a", "event_time": timestamp_at_minute(minute)}
            for minute in minutes
        ]

    job = run(
        session_job,
        [*make_signins(0, 30, 30, 90, 120.001), {"account": "a"}, {"event_time": NOON}],
    )
    unmerged_session = (
        "a",
        timestamp_at_minute(120.001),
        timestamp_at_minute(120.001),
        1,
    )
    assert to_multiset(current_sessions(job)) == to_multiset(
        [
            ("a", timestamp_at_minute(0), timestamp_at_minute(30), 3),
            ("a", timestamp_at_minute(90), timestamp_at_minute(90), 1),
            unmerged_session,
        ]
    )
    assert to_multiset(
        current_sessions(run(session_job, make_signins(60)))
    ) == to_multiset(
        [("a", timestamp_at_minute(0), timestamp_at_minute(90), 5), unmerged_session]
    )


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_signins_join_flows_regardless_of_arrival_order(run, landing, lateness):
    def write_flows(*flows):
        lines = [
            f"{int(timestamp_at_minute(minute).timestamp())};{ip};;1;{num_bytes};allow;"
            for minute, ip, num_bytes in flows
        ]
        landing.put(
            f"flows/t/dt={landing.clock():%Y%m%d}/f",
            "\n".join(["start;src_ip;dst_ip;dst_port;bytes;verdict;note", *lines]),
        )

    def make_signin(minute, ip):
        return {
            "event_id": minute,
            "event_time": timestamp_at_minute(minute),
            "src_ip": ip,
            "outcome": "success",
        }

    flow_source = FLOWS.source(landing.root).as_lines()
    write_flows((6, "a", 0), (7, "a", 1), (3, "b", "-"))
    run(signin_flow_job, [make_signin(7, "a")] * 2, flow_source, lateness=lateness)
    write_flows((17, "a", 2), (17, "a", 2), (18, "a", 3), (8, "A", 4))
    job = run(
        signin_flow_job,
        [make_signin(7, "a"), make_signin(1, "b")],
        flow_source,
        lateness=lateness,
    )
    expected = [
        (7, timestamp_at_minute(7), 1),
        (7, timestamp_at_minute(17), 2),
        (7, timestamp_at_minute(17), 2),
        (1, timestamp_at_minute(3), None),
    ]
    assert to_multiset(
        job.output().select("event_id", "flow_at", "bytes")
    ) == to_multiset(expected)


def test_indicator_alert_is_appended_once_per_matching_row(spark, run):
    indicators_df = create_df(
        spark,
        SCHEMAS["indicators"],
        [
            (1, "FE::1 ", None, timestamp_at_minute(5), 1),
            (2, "fe::1", timestamp_at_minute(0), None, 3),
            (3, " "),
        ],
    )
    signins = [
        {
            "event_id": minute,
            "src_ip": " Fe::1",
            "event_time": timestamp_at_minute(minute),
        }
        for minute in (-1, 0, 0)
    ]
    run(
        indicator_alert_job,
        [*signins, {"src_ip": "fe::1"}, {"src_ip": "", "event_time": NOON}],
        indicators_df,
    )
    job = run(indicator_alert_job, [], indicators_df)
    assert to_multiset(
        job.output().select("event_id", "indicator_id", "severity")
    ) == to_multiset([(-1, 1, 1), (0, 2, 3), (0, 2, 3)])


def test_stale_upserts_do_not_overwrite_newer_or_restore_deleted_assets(spark, landing):
    def run_upsert(file_id, changes):
        path = f"assets/{landing.clock():%d-%m-%Y}/f{file_id}"
        rows = [
            (file_id, row_no, asset_id, version, None, op, host)
            for row_no, (asset_id, version, op, host) in enumerate(changes)
        ]
        landing.put(path, table(ASSETS.schema, rows))
        commit_log = commit_log_from_table(
            create_df(spark, SCHEMAS["sink_commits"], [(path, NOON)])
        )
        job = asset_upsert_job(
            spark,
            ASSETS.source(landing.root),
            landing.output,
            commit_log,
            landing.clock,
        )
        job.run()
        return job

    run_upsert(
        5,
        [
            (1, 2, "put", "kept"),
            (2, 2, "DELETE", None),
            (3, 1, "put", "first"),
            (None, 1, "put", "x"),
            (4, 1, None, "x"),
        ],
    )
    landing.set_time("2024-03-09 12:00")
    late_changes = [
        (1, 1, "put", "stale"),
        (2, 1, "put", "revived"),
        (3, 1, "Put", "lost tie"),
        (3, 1, "put", "won tie"),
        (1, None, "put", "x"),
    ]
    job = run_upsert(6, late_changes)
    assert to_multiset(
        current_assets(job).select("asset_id", "version", "host")
    ) == to_multiset([(1, 2, "kept"), (3, 1, "won tie")])
    assert job.run() == 0 and job.output(REJECTED).count() == 3


def test_batch_replay_is_idempotent_after_crash_between_commit_and_checkpoint(
    run, landing, monkeypatch
):
    original_write = TableSink.write

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("lost power")

    known_ip_signin, new_ip_signin = (
        {"account": "a", "src_ip": ip, "outcome": "success"} for ip in "12"
    )
    run(new_address_job, [known_ip_signin])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(TableSink, "write", write_then_fail)
        run(new_address_job, [new_ip_signin])
    assert values(run(new_address_job, [known_ip_signin]).output(ALERTS), "src_ip") == [
        "2"
    ]
