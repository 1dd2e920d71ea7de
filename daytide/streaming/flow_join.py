"""Join each successful sign-in to the network flows from its IP address in the next ten minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.functions.records import parse_csv_records, parse_integer
from daytide.functions.times import epoch_to_timestamp, time_bucket
from daytide.session import new_work_folder
from daytide.sinks.writers import FolderSink
from daytide.sources.catalog import Catalog
from daytide.sources.files import FileSource
from daytide.sources.zones import FLOW_DIALECT, FLOW_FIELDS
from daytide.streaming.dedup import first_occurrences
from daytide.streaming.ingest import IngestJob

JOIN_WINDOW_SECONDS = 10 * 60


def parse_flows(lines: DataFrame) -> DataFrame:
    """Parse lines that have all seven fields, a start time and a source IP. This also drops header lines."""
    flows = parse_csv_records(lines.select("line"), FLOW_FIELDS, FLOW_DIALECT).select(
        F.col("src_ip").alias("flow_ip"),
        epoch_to_timestamp(parse_integer(F.col("start"))).alias("flow_at"),
        "dst_ip",
        parse_integer(F.col("bytes")).alias("bytes"),
    )
    return flows.dropna(subset=["flow_ip", "flow_at"])


def join_signins_with_flows(
    signins: DataFrame,
    flow_lines: DataFrame,
    window_seconds: int = JOIN_WINDOW_SECONDS,
    lateness: str | None = None,
) -> DataFrame:
    """Join the sign-in and flow streams, regardless of arrival order.

    The join key is the IP address plus a time bucket of ``window_seconds``. This spreads a hot IP
    across many tasks and only compares rows that are close in time. Setting ``lateness`` adds a
    watermark so that old state can be evicted; without it, late rows are never dropped.
    """
    dedup_key = ("event_id", "event_time", "src_ip")
    successes = (
        signins.filter(F.col("outcome") == "success").select(*dedup_key).dropna()
    )
    flows = parse_flows(flow_lines)
    if lateness:
        successes = successes.withWatermark("event_time", lateness)
        flows = flows.withWatermark("flow_at", lateness)
    bucket = time_bucket("event_time", window_seconds)
    bucketed_signins = first_occurrences(successes, *dedup_key).withColumn(
        "slot", F.explode(F.array(bucket, bucket + 1))
    )
    join_condition = (
        (F.col("src_ip") == F.col("flow_ip"))
        & (F.col("slot") == F.col("flow_slot"))
        & F.col("flow_at").between(
            F.col("event_time"),
            F.expr(f"event_time + interval {window_seconds} seconds"),
        )
    )
    joined = bucketed_signins.join(
        flows.withColumn("flow_slot", time_bucket("flow_at", window_seconds)),
        join_condition,
    )
    return joined.select(*dedup_key, "flow_at", "dst_ip", "bytes")


def signin_flow_job(
    spark: SparkSession,
    signins: FileSource,
    flow_lines: FileSource,
    output: str,
    checkpoint: str,
    lateness: str | None = None,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build the join job. ``flow_lines`` must provide raw lines, e.g. ``FLOWS.source(root).as_lines()``."""

    def join_streams(left: DataFrame, right: DataFrame) -> DataFrame:
        return join_signins_with_flows(left, right, lateness=lateness)

    return IngestJob(
        spark,
        (signins, flow_lines),
        FolderSink(output),
        checkpoint,
        join_streams,
        clock,
    )


def stream_signin_flow_join(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the catalog's sign-ins and flow lines through :func:`signin_flow_job`."""
    catalog = Catalog(spark, folder)
    work_dir = new_work_folder(spark, "signin-flows")
    sources = catalog.source("signin_rows"), catalog.source("flow_lines")
    job = signin_flow_job(
        spark, *sources, f"{work_dir}/output", f"{work_dir}/checkpoint"
    )
    job.run()
    return job.output()
