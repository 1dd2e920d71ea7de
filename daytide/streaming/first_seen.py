"""Alert on a known account's first sign-in from a new IP address.

State is keyed by account and IP address instead of stored as one set per account. This avoids skew
from service accounts with millions of addresses, and each micro-batch only updates the state for
the pairs it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.sinks.writers import Batch, TableSink
from daytide.sources.files import FileSource
from daytide.streaming.ingest import IngestJob

ALERTS = "alerts"
LEARNED = "learned"

_PAIR_KEY = ["account", "src_ip"]


def _new_pairs(signins: DataFrame) -> DataFrame:
    """Return the account/IP pairs first seen in this batch, with their row counts. Requires update mode."""
    # In a streaming query, current_timestamp() is the batch timestamp and is unchanged if the batch is replayed.
    successes = signins.filter(F.col("outcome") == "success").select(_PAIR_KEY).dropna()
    pairs = (
        successes.withColumn("batch", F.current_timestamp())
        .groupBy(_PAIR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
        )
    )
    return pairs.filter(F.col("first_batch") == F.col("last_batch")).select(
        *_PAIR_KEY, "n_rows"
    )


def _learn_and_alert(batch: Batch) -> dict[str, DataFrame]:
    new_pairs = batch.reuse(batch.rows)
    new_counts = new_pairs.groupBy("account").agg(F.count("*").alias("n_addresses"))
    history = batch.earlier(LEARNED, like=new_counts).join(
        new_counts, "account", "left_semi"
    )
    known_counts = history.groupBy("account").agg(F.sum("n_addresses").alias("n_known"))
    alerts = new_pairs.join(known_counts, "account").select(
        *_PAIR_KEY, F.lit(batch.at).alias("run_at"), "n_rows", "n_known"
    )
    return {LEARNED: new_counts, ALERTS: alerts}


def _running_counts(learned: DataFrame) -> DataFrame:
    """Compact old batches into one row per account."""
    return learned.groupBy("account").agg(
        F.sum("n_addresses").alias("n_addresses"), F.max("batch_id").alias("batch_id")
    )


def new_address_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that appends to ``alerts``. An account's first batch sets its baseline and raises no alerts."""
    sink = TableSink(
        output, _learn_and_alert, output_mode="update", merge={LEARNED: _running_counts}
    )
    return IngestJob(spark, source, sink, checkpoint, _new_pairs, clock)
