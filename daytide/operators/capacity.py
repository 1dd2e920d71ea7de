"""Capacity planning: estimate row counts from file sizes and forecast the next day's hourly file arrivals."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.functions.paths import extract_zone
from daytide.functions.times import SECONDS_PER_HOUR, time_bucket
from daytide.session import save_table, new_work_folder
from daytide.sources.catalog import REPORT_DAY, Catalog
from daytide.sources.storage import Folder
from daytide.sources.zones import ZONES

HISTORY_DAYS = 7

# Expected file count at which a zone's own history for an hour and the pooled estimate get equal weight.
_CREDIBLE_FILES = 300
_HOURS_PER_DAY = 24

log = logging.getLogger(__name__)


def fit_rows_to_size(files: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``n_rows`` on ``size_bytes`` per zone. Undefined statistics are null."""
    x = F.col("size_bytes").cast("double")
    y = F.col("n_rows").cast("double")
    can_fit = F.min(x) < F.max(x)
    return files.groupBy("zone").agg(
        F.count("*").alias("n_files"),
        F.when(can_fit, F.regr_slope(y, x)).alias("slope"),
        F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
        F.when(can_fit & (F.min(y) < F.max(y)), F.regr_r2(y, x)).alias("r2"),
    )


def estimate_backlog_rows(listing: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_rows`` to a listing with ``path`` and ``size_bytes``, without opening the files."""
    coefficients = model.select("zone", "slope", "intercept")
    expected = F.col("intercept") + F.col("slope") * F.col("size_bytes")
    joined = listing.withColumn("zone", extract_zone("path")).join(
        coefficients, "zone", "left"
    )
    return joined.select(
        *listing.columns,
        F.when(expected < 0, 0.0).otherwise(expected).alias("expected_rows"),
    )


def forecast_landings(uploads: DataFrame, day: date, zones: Sequence[str]) -> DataFrame:
    """Return ``actual``, ``forecast`` and ``baseline`` upload counts for each zone and UTC hour of ``day``.

    The baseline is the zone's mean for that hour over the previous week. That mean is noisy at low
    volume, so the forecast shrinks it towards a pooled estimate: the zone's daily volume distributed
    by the hourly profile of all zones. Both use only data from before ``day``.
    """
    midnight = datetime.combine(day, time(), UTC)
    first_hour = int(midnight.timestamp()) // SECONDS_PER_HOUR
    offset = time_bucket("landed_at", SECONDS_PER_HOUR) - first_hour
    start = midnight - timedelta(days=HISTORY_DAYS)
    end = midnight + timedelta(days=1)
    landings = uploads.filter(
        (F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end))
    ).select(
        extract_zone("path").alias("zone"),
        F.pmod(offset, F.lit(_HOURS_PER_DAY)).alias("hour"),
        (offset >= 0).alias("on_day"),
    )
    zone_hour_grid = uploads.sparkSession.range(_HOURS_PER_DAY, numPartitions=1).select(
        F.explode(F.lit(list(zones))).alias("zone"),
        F.col("id").alias("hour"),
        F.lit(None).cast("boolean"),
    )
    counts = (
        landings.filter(F.col("zone").isin(*zones))
        .unionAll(zone_hour_grid)
        .groupBy("zone", "hour")
        .agg(
            F.count_if("on_day").alias("actual"),
            F.count_if(~F.col("on_day")).alias("seen"),
        )
        .withColumn("all_zones", F.sum("seen").over(Window.partitionBy("hour")))
    )
    zone_window = Window.partitionBy("zone")
    hourly_share = F.coalesce(
        F.try_divide("all_zones", F.sum("all_zones").over(zone_window)), F.lit(0.0)
    )
    pooled_estimate = F.sum("seen").over(zone_window) * hourly_share
    weight = pooled_estimate / (pooled_estimate + _CREDIBLE_FILES)
    return counts.select(
        "zone",
        F.timestamp_seconds((F.col("hour") + first_hour) * SECONDS_PER_HOUR).alias(
            "hour_start"
        ),
        "actual",
        (
            (weight * F.col("seen") + (1 - weight) * pooled_estimate) / HISTORY_DAYS
        ).alias("forecast"),
        (F.col("seen") / HISTORY_DAYS).alias("baseline"),
    )


def forecast_errors(forecasts: DataFrame) -> dict[str, float]:
    """Return the mean absolute error of the ``forecast`` and ``baseline`` columns."""
    errors = [
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(*errors).first().asDict()


def backlog_rows_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress row count on file size over all dated files in the catalog."""
    catalog = Catalog(spark, folder)
    return fit_rows_to_size(catalog.with_row_counts(catalog.dated()))


def landing_forecast(
    spark: SparkSession, folder: str, day: date = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Forecast the number of files landing in each hour of ``day``.

    The forecasts and the error metrics for both forecast and baseline are saved under ``output``.
    """
    output = output or new_work_folder(spark, "landing-forecast")
    forecasts = forecast_landings(
        Catalog(spark, folder)["uploads"], day, [zone.name for zone in ZONES]
    )
    forecasts = save_table(forecasts, f"{output}/forecasts")
    errors = forecast_errors(forecasts)
    Folder(spark, output).publish("quality", errors)
    log.info(
        "Mean absolute error: %(forecast).3f files an hour; baseline %(baseline).3f.",
        errors,
    )
    return forecasts.drop("baseline")
