"""Tests comparing sketches with exact counts, and models with their baselines on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from daytide import utc
from daytide.operators import sketches_sql
from daytide.operators.anomalies import unusual_files
from daytide.operators.capacity import (
    estimate_backlog_rows,
    fit_rows_to_size,
    landing_forecast,
)
from daytide.operators.capacity_sql import HOURLY_LANDINGS
from daytide.operators.lateness import (
    compute_roc_auc,
    label_files,
    late_file_model,
    score_lateness,
)
from daytide.operators.sketches import (
    build_account_sketches,
    approx_daily_accounts,
    approx_landing_delay,
    approx_top_destinations,
    estimate_accounts,
    heavy_hitters,
)
from daytide.sinks.tables import DayTable
from daytide.sources.catalog import Catalog
from daytide.sources.storage import Folder
from tests.compare import to_multiset, run_duckdb_query, to_tuples
from tests.stores import NOON, create_df, write_catalog


@pytest.fixture(params=["sf0.001", "sf0.1"])
def sample(request, data_dir):
    return str(data_dir / request.param)


def test_approx_daily_accounts_is_within_tolerance_and_persists_sketches(
    spark, sample, tmp_path
):
    estimates = {
        day: counts
        for day, *counts in to_tuples(
            approx_daily_accounts(spark, sample, output=str(tmp_path))
        )
    }
    exact = {
        day: counts
        for day, *counts in to_tuples(
            run_duckdb_query(sample, sketches_sql.EXACT_DAILY_ACCOUNTS)
        )
    }
    assert (
        estimates.keys()
        == exact.keys()
        == DayTable(spark, str(tmp_path)).stamps().keys()
    )
    for day, (n_rows, *account_counts) in exact.items():
        assert estimates[day][0] == n_rows
        assert all(
            abs(estimate - expected) <= (max(0.05 * expected, 2) if expected else 0)
            for estimate, expected in zip(estimates[day][1:], account_counts)
        )


def test_account_estimates_count_empty_strings_and_ignore_nulls(spark):
    start_date = date(2024, 3, 1)
    end_date = date(2024, 3, 8)
    rows = [
        (start_date, ""),
        (start_date, "a"),
        (start_date, "a"),
        (start_date, "A"),
        (end_date, None),
        (start_date - timedelta(days=1), "outside"),
    ]
    estimates = to_tuples(
        estimate_accounts(
            build_account_sketches(
                create_df(spark, "path_date date, account string", rows)
            ),
            end_date,
            8,
        )
    )
    assert sorted(estimates) == [
        (start_date, 4, 3, 3),
        *((start_date + timedelta(days=n), 0, 0, 3) for n in range(1, 7)),
        (end_date, 1, 0, 0),
    ]


def test_delay_quantiles_are_within_rank_error_bound(spark, sample):
    exact = {
        row["zone"]: row["delays"]
        for row in run_duckdb_query(
            sample, sketches_sql.SORTED_LANDING_DELAYS
        ).to_pylist()
    }
    estimates = approx_landing_delay(spark, sample).collect()
    assert len(estimates) == 3 * len(exact)
    for zone, quantile, n, delay in estimates:
        min_rank = bisect_left(exact[zone], delay) + 1
        max_rank = bisect_right(exact[zone], delay)
        assert n == len(exact[zone]) and min_rank <= max_rank
        assert min_rank - (0.005 * n + 1) <= quantile * n <= max_rank + 0.005 * n + 1


def assert_heavy_hitters(estimates, exact):
    total = sum(exact.values())
    assert {value for value, count in exact.items() if count >= 0.01 * total} <= {
        value for value, *_ in estimates
    }
    for value, estimate, n_total in estimates:
        assert (
            n_total == total
            and exact[value] >= 0.005 * total
            and abs(estimate - exact[value]) <= 0.0025 * total
        )


def test_approx_top_destinations_is_within_tolerance(spark, sample):
    exact = dict(
        to_tuples(run_duckdb_query(sample, sketches_sql.EXACT_DESTINATION_COUNTS))
    )
    assert_heavy_hitters(to_tuples(approx_top_destinations(spark, sample)), exact)


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 199 < 3 THEN 'warm' WHEN id % 251 = 1 THEN 'cool'
        WHEN id > 9 THEN string(id) END"""
    df = spark.range(300_000, numPartitions=4).selectExpr(f"{value_expr} AS ip")
    exact = dict(to_tuples(df.dropna().groupBy("ip").count()))
    assert_heavy_hitters(to_tuples(heavy_hitters(df, "ip", 0.01)), exact)
    assert to_tuples(heavy_hitters(df.limit(0), "ip", 0.01)) == []


def test_row_count_regression_requires_variance_in_file_size(spark):
    points = [
        ("line", 10, 1),
        ("line", 30, 5),
        ("flat", 1, 7),
        ("flat", 2, 7),
        ("point", 5, 1),
        ("point", 5, 2),
    ]
    model_df = fit_rows_to_size(
        create_df(spark, "zone string, size_bytes long, n_rows long", points)
    )
    assert to_multiset(model_df) == to_multiset(
        [
            ("line", 2, 0.2, -1.0, 1.0),
            ("flat", 2, 0.0, 7.0, None),
            ("point", 2, None, None, None),
        ]
    )
    listing_df = create_df(
        spark,
        "path string, size_bytes long",
        [("line/a", 100), ("line/b", 0), ("point/a", 5)],
    )
    assert to_multiset(estimate_backlog_rows(listing_df, model_df)) == to_multiset(
        [("line/a", 100, 19.0), ("line/b", 0, 0.0), ("point/a", 5, None)]
    )


def test_forecast_error_is_within_tolerance_of_weekly_mean_baseline(
    spark, sample, tmp_path, far_session_zone
):
    expected = {
        (zone, hour): rest
        for zone, hour, *rest in to_tuples(run_duckdb_query(sample, HOURLY_LANDINGS))
    }
    forecasts = to_tuples(landing_forecast(spark, sample, output=str(tmp_path)))
    assert {(zone, hour): actual for zone, hour, actual, _ in forecasts} == {
        key: actual for key, (actual, _) in expected.items()
    }
    assert len(forecasts) == 120 and all(
        math.isfinite(forecast) and forecast >= 0 for *_, forecast in forecasts
    )
    forecast_error = sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
    baseline_error = sum(
        abs(actual - baseline) for actual, baseline in expected.values()
    )
    assert forecast_error <= 1.1 * baseline_error
    metrics = Folder(spark, str(tmp_path)).latest("quality")
    assert metrics == pytest.approx(
        {"forecast": forecast_error / 120, "baseline": baseline_error / 120}
    )


def test_forecast_has_no_data_leakage_from_target_day(spark, tmp_path):
    past_uploads = [
        (
            n,
            f"audit/f{n}",
            utc("2024-03-03 00:00") - timedelta(hours=n, microseconds=1),
            NOON,
            1,
        )
        for n in range(200)
    ]
    today_uploads = [
        (1000 + n, f"audit/g{n}", utc("2024-03-03 00:00"), NOON, 1) for n in range(50)
    ]
    without_today, with_today = (
        to_multiset(
            landing_forecast(
                spark, write_catalog(tmp_path / name, uploads=uploads)
            ).drop("actual")
        )
        for name, uploads in (
            ("past", past_uploads),
            ("all", past_uploads + today_uploads),
        )
    )
    assert without_today == with_today


def test_lateness_model_matches_baseline_and_is_reproducible(spark, data_dir, tmp_path):
    catalog_dir = str(data_dir / "sf0.1")
    scores_df = late_file_model(spark, catalog_dir, output=str(tmp_path))
    metrics = Folder(spark, str(tmp_path)).latest("quality")
    assert metrics["score"] >= metrics["baseline"] - 0.03 and metrics["baseline"] > 0.6
    assert to_multiset(late_file_model(spark, catalog_dir)) == to_multiset(scores_df)
    holdout_df = label_files(Catalog(spark, catalog_dir)["uploads"]).filter(
        "path_date >= '2024-03-01'"
    )
    assert to_multiset(
        score_lateness(PipelineModel.load(f"{tmp_path}/model"), holdout_df).select(
            scores_df.columns
        )
    ) == to_multiset(scores_df)


def test_lateness_model_handles_empty_or_single_class_training_data(spark, tmp_path):
    expiry = utc("2024-03-03 00:00")
    holdout_uploads = [
        (1, "assets/01-03-2024/a", expiry, NOON, 0),
        (2, "audit/t/2024/03/01/b", expiry - timedelta(microseconds=1), NOON, 9),
    ]
    reupload = (3, "audit/t/2024/03/01/b", expiry, NOON, 9)
    on_time_upload = (4, "audit/t/2024/02/29/c", NOON, NOON, 9)
    untrained_scores_df = late_file_model(
        spark, write_catalog(tmp_path / "none", uploads=[*holdout_uploads, reupload])
    )
    assert to_multiset(untrained_scores_df) == to_multiset(
        [(holdout_uploads[0][1], True, 0.5), (holdout_uploads[1][1], False, 0.5)]
    )
    single_class_scores = to_tuples(
        late_file_model(
            spark,
            write_catalog(
                tmp_path / "prompt", uploads=[*holdout_uploads, on_time_upload]
            ),
        )
    )
    assert len(single_class_scores) == 2 and all(
        0 <= score < 0.5 for *_, score in single_class_scores
    )


def test_lateness_scoring_works_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    uploads = [
        (1, "audit/t/2024/02/28/prompt", utc("2024-02-28 12:00"), NOON, 9),
        (2, "audit/u/2024/02/28/late", NOON, NOON, 9),
        (3, "audit/t/2024/03/01/a", NOON, NOON, 9),
        (4, "audit/u/2024/03/01/b", NOON, NOON, 9),
    ]
    scores = dict(
        late_file_model(spark, write_catalog(tmp_path, uploads=uploads))
        .select("path", "score")
        .collect()
    )
    assert len(scores) == 2 and scores[uploads[2][1]] < 0.5 < scores[uploads[3][1]]


def test_roc_auc_counts_ties_as_half(spark):
    rng = random.Random(2)
    rows = [(rng.random() < 0.3, rng.randrange(6) / 5) for _ in range(200)]
    pair_scores = [
        (score_a > score_b) + (score_a == score_b) / 2
        for label_a, score_a in rows
        if label_a
        for label_b, score_b in rows
        if not label_b
    ]
    assert compute_roc_auc(create_df(spark, "is_late boolean, s double", rows), "s")[
        "s"
    ] == pytest.approx(sum(pair_scores) / len(pair_scores))


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    rng, uploads, lines = random.Random(4), [], []

    def add_upload(
        tenant, day, name, n_rows, size_per_row=100, delay=60, n_malformed=0
    ):
        uploads.append(
            (
                len(uploads),
                f"audit/{tenant}/2024/{day}/{name}",
                NOON + timedelta(seconds=delay),
                NOON,
                n_rows * size_per_row,
            )
        )
        lines.extend(
            (len(uploads) - 1, line_number, "{" if line_number < n_malformed else "{}")
            for line_number in range(n_rows)
        )

    for day in ("02/27", "03/03"):
        for i in range(30):
            add_upload(
                "small", day, f"f{i}", rng.randint(8, 12), delay=rng.randint(40, 80)
            )
            add_upload(
                "large", day, f"f{i}", rng.randint(80, 120), delay=rng.randint(40, 80)
            )
    add_upload("small", "03/03", "size", 10, size_per_row=5000)
    add_upload("small", "03/03", "rows", 100, size_per_row=10)
    add_upload("large", "03/02", "delay", 100, delay=10**6)
    add_upload("large", "03/02", "bad_lines", 100, n_malformed=60)
    add_upload("new", "03/03", "ordinary", 30)
    ranked = sorted(
        to_tuples(
            unusual_files(
                spark, write_catalog(tmp_path, uploads=uploads, audit_lines=lines)
            ).select("rank", "path", "reason")
        )
    )
    assert len(ranked) == 65 and [rank for rank, *_ in ranked[:5]] == [1, 2, 3, 4, 5]
    assert all(path.endswith(f"/{reason}") for _, path, reason in ranked[:4])


def test_files_without_history_are_not_anomalous(spark, tmp_path):
    catalog_dir = write_catalog(
        tmp_path, uploads=[(1, "audit/t/2024/03/03/f", NOON, NOON, 0)]
    )
    assert to_tuples(
        unusual_files(spark, catalog_dir).select("n_rows", "score", "reason", "rank")
    ) == [(0, 0.0, None, 1)]
