"""Approximate aggregations using mergeable sketches: one pass, bounded memory, and no shuffle of raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.functions.paths import extract_zone
from daytide.functions.records import parse_csv_records
from daytide.functions.times import seconds_between
from daytide.operators.volume import window_calendar
from daytide.session import new_work_folder
from daytide.sinks.tables import DayTable
from daytide.sources.catalog import REPORT_DAY, Catalog
from daytide.sources.zones import FLOW_DIALECT, FLOW_FIELDS, FLOWS, SIGNIN

DELAY_QUANTILES = (0.5, 0.9, 0.99)

# 2^16 HyperLogLog registers give a standard error of 0.4 percent, using 32 KB per day.
_HLL_BITS = 16
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# With this many counters, the error in a frequent item's count is under 0.04 percent of all rows.
_TRACKED_ITEMS = 10_000
_DAYS_PER_WEEK = 7


def build_account_sketches(signins: DataFrame) -> DataFrame:
    """Return ``n_rows`` and a HyperLogLog ``sketch`` of the accounts for each ``path_date``."""
    # Add a prefix because the sketch ignores empty strings, which are valid accounts.
    account = F.concat(F.lit("@"), "account")
    return signins.groupBy("path_date").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(account, _HLL_BITS).alias("sketch"),
    )


def estimate_accounts(sketches: DataFrame, end: date, days: int) -> DataFrame:
    """Estimate daily and trailing-week distinct accounts for each day of a window, using only the sketches."""
    in_window = sketches.filter(
        F.col("path_date").between(end - timedelta(days=days - 1), end)
    )
    exploded = in_window.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1))).alias("later")
    )
    is_same_day = F.col("later") == 0
    estimates = exploded.groupBy(
        F.date_add("path_date", F.col("later")).alias("path_date")
    ).agg(
        F.sum(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
            "accounts_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts_week"),
    )
    return (
        window_calendar(sketches.sparkSession, end, days)
        .select("path_date")
        .join(estimates, "path_date", "left")
        .fillna(0)
    )


def delay_quantiles(
    uploads: DataFrame, quantiles: Sequence[float] = DELAY_QUANTILES
) -> DataFrame:
    """Estimate per-zone quantiles of the delay in seconds between ``modified_at`` and ``landed_at``."""
    levels = F.lit(list(quantiles))
    delays = F.percentile_approx(
        seconds_between("modified_at", "landed_at"), levels, _RANK_ACCURACY
    )
    by_zone = uploads.groupBy(extract_zone("path").alias("zone")).agg(
        F.count("*").alias("n_uploads"), delays.alias("delays")
    )
    exploded = by_zone.select(
        "zone", "n_uploads", F.posexplode("delays").alias("index", "delay_s")
    )
    return exploded.select(
        "zone", F.get(levels, F.col("index")).alias("quantile"), "n_uploads", "delay_s"
    )


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return every value that makes up at least ``share`` of the non-null rows, and none below ``share / 2``."""
    max_items_tracked = max(_TRACKED_ITEMS, math.ceil(100 / share))
    top_k = F.call_function(
        "approx_top_k",
        F.col(column),
        F.lit(math.ceil(2 / share)),
        F.lit(max_items_tracked),
    )
    summary = df.filter(F.col(column).isNotNull()).agg(
        F.count("*").alias("n_total"), top_k.alias("top")
    )
    value_counts = summary.select(F.inline("top").alias(column, "n_lines"), "n_total")
    return value_counts.filter(F.col("n_lines") >= 0.75 * share * F.col("n_total"))


def approx_daily_accounts(
    spark: SparkSession,
    folder: str,
    days: int = 30,
    end: date = REPORT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Write a sketch for each day of the window to ``output``, and estimate distinct accounts from them.

    A daily job only needs to overwrite the latest partitions; longer ranges never rescan the sign-ins.
    """
    table = DayTable(spark, output or new_work_folder(spark, "account-sketches"))
    window_dates = (end - timedelta(days=offset) for offset in range(days))
    table.replace(
        build_account_sketches(Catalog(spark, folder).content(SIGNIN, days, end)),
        window_dates,
    )
    return estimate_accounts(table.read(), end, days)


def approx_landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of file age at landing time, to help tune ``maxFileAge``."""
    return delay_quantiles(Catalog(spark, folder)["uploads"])


def approx_top_destinations(
    spark: SparkSession,
    folder: str,
    days: int = 7,
    end: date = REPORT_DAY,
    share: float = 0.01,
) -> DataFrame:
    """Estimate the most frequent destination IPs in a window of network flows."""
    catalog = Catalog(spark, folder)
    lines = catalog[FLOWS.table]
    headers = lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
    files = (
        catalog.dated(FLOWS, days=days, end=end)
        .select("file_id")
        .join(headers, "file_id")
    )
    data_lines = (
        lines.join(files, "file_id")
        .filter(F.col("line_no") > F.col("header_no"))
        .select("line")
    )
    return heavy_hitters(
        parse_csv_records(data_lines, FLOW_FIELDS, FLOW_DIALECT), "dst_ip", share
    )
