"""Merge sign-ins, audit records and network flows into one event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.functions.paths import extract_tenant, extract_zone
from daytide.functions.records import parse_integer, null_if_empty
from daytide.functions.times import epoch_to_timestamp
from daytide.plans.windows import DEFAULT_DAYS
from daytide.sinks.writers import FolderSink
from daytide.sources.zones import AUDIT, FLOW_FIELDS, FLOWS, SIGNIN
from daytide.streaming.ingest import IngestJob


def _to_events(df: DataFrame, event_time: Column, activity_col: str) -> DataFrame:
    return df.filter(event_time.isNotNull()).select(
        extract_zone("path").alias("zone"),
        extract_tenant("path").alias("tenant"),
        event_time.alias("event_time"),
        null_if_empty(F.col("src_ip")).alias("src_ip"),
        null_if_empty(F.lower(activity_col)).alias("activity"),
    )


def merge_events(signins: DataFrame, audit: DataFrame, flows: DataFrame) -> DataFrame:
    """Union the three logs under a common schema, dropping records without a valid timestamp."""
    return (
        _to_events(signins, F.col("event_time"), "outcome")
        .unionAll(_to_events(audit, F.col("time"), "action"))
        .unionAll(
            _to_events(
                flows, epoch_to_timestamp(parse_integer(F.col("start"))), "verdict"
            )
        )
    )


def timeline_job(
    spark: SparkSession,
    root: str,
    output: str,
    checkpoint: str,
    days: int = DEFAULT_DAYS,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that reads the three zones under ``root`` in one query, with one checkpoint and output.

    Flow fields are read as strings, so the reader drops a line only if it has the wrong number of
    fields, not because of an invalid value in a field that the timeline does not use.
    """
    flow_schema = ", ".join(f"{name} string" for name in FLOW_FIELDS)
    sources = (
        SIGNIN.source(root, days),
        AUDIT.source(root, days, "time timestamp, src_ip string, action string"),
        # With column pruning, the reader would skip unused fields and could not validate the field count.
        FLOWS.source(root, days, flow_schema).with_options(
            mode="DROPMALFORMED", columnPruning=False
        ),
    )
    return IngestJob(
        spark,
        sources,
        FolderSink(output, partition_by=["zone"]),
        checkpoint,
        merge_events,
        clock,
    )
