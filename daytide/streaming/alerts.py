"""Match streaming sign-ins against threat indicators by IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.functions.paths import extract_tenant
from daytide.functions.records import normalize_address
from daytide.operators.indicators import block_of, watch_periods
from daytide.session import save_table, new_work_folder
from daytide.sinks.writers import FolderSink
from daytide.sources.files import FileSource
from daytide.streaming.ingest import IngestJob


def match_periods(signins: DataFrame, periods: DataFrame) -> DataFrame:
    """Range-join sign-ins to the periods from :func:`watch_periods`. Each sign-in matches at most one.

    Each period is indexed by the aligned time buckets it overlaps, using a bucket size just above its
    duration. An IP address's periods never overlap, so a bucket holds only a few. A row is compared with
    only those few per bucket size, regardless of how many periods its address has.
    """
    level = F.ceil(
        F.log2((F.col("end").cast("decimal(20, 0)") - F.col("start")).cast("double"))
    ).cast("int")
    buckets = F.sequence(block_of(F.col("start")), block_of(F.col("end") - 1))
    period_index = periods.withColumn("level", level).withColumn(
        "block", F.explode(buckets)
    )
    levels = period_index.groupBy("ip").agg(F.collect_set("level").alias("levels"))

    event_us = F.unix_micros("event_time")
    events = signins.select(
        "run_at",
        "path",
        "event_id",
        "account",
        "event_time",
        normalize_address("src_ip").alias("ip"),
    )
    probes = (
        events.join(levels, "ip")
        .withColumn("level", F.explode("levels"))
        .withColumn("block", block_of(event_us))
    )
    return (
        probes.join(period_index, ["ip", "level", "block"])
        .filter((F.col("start") <= event_us) & (event_us < F.col("end")))
        .select(
            "run_at",
            extract_tenant("path").alias("tenant"),
            "event_id",
            "account",
            "indicator_id",
            "severity",
        )
    )


def indicator_alert_job(
    spark: SparkSession,
    source: FileSource,
    indicators: DataFrame,
    output: str,
    checkpoint: str,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that appends an alert for each matching row, with its most severe indicator.

    The indicators are snapshotted when the job is created; create a new job on the same checkpoint to
    refresh them. They are saved as a table so that Spark knows their size and can choose a join strategy.
    """
    periods = save_table(
        watch_periods(indicators), new_work_folder(spark, "watch-periods")
    )
    return IngestJob(
        spark,
        source,
        FolderSink(output),
        checkpoint,
        lambda df: match_periods(df, periods),
        clock,
    )
