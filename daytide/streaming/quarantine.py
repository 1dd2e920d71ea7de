"""Ingest jobs that quarantine invalid lines. Each line goes to exactly one of two tables, committed atomically."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daytide.clock import Clock, utc_now
from daytide.functions import records
from daytide.sinks.writers import ROWS, Batch, TableSink
from daytide.sources.files import FileSource
from daytide.streaming.ingest import IngestJob

QUARANTINE = "quarantine"

_RAW_LINE = "_raw_line"


def route_by_reason(batch: Batch) -> dict[str, DataFrame]:
    """Accept rows with a null ``reason``. Quarantine the rest with only their path, raw line, reason and ``run_at``."""
    rows = batch.reuse(batch.rows)
    return {
        ROWS: rows.filter(F.col("reason").isNull()).drop(_RAW_LINE, "reason"),
        QUARANTINE: rows.filter(F.col("reason").isNotNull()).select(
            "path", F.col(_RAW_LINE).alias("line"), "reason", "run_at"
        ),
    }


def judge_json(
    lines: DataFrame,
    schema: StructType,
    required: Sequence[str],
    typed: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-blank ``line`` as JSON and set ``reason`` to its first validation failure, if any.

    The checks run in order: ``malformed``, then ``bad_<field>`` for a ``required`` field that is missing,
    null or of the wrong type, then ``bad_<field>`` for a ``typed`` field with a value of the wrong type.
    """
    line, record = F.col(_RAW_LINE), F.col("record")
    parsed = records.with_json_record(
        lines.filter(~records.is_blank(F.col("line"))), schema
    )
    parsed = parsed.withColumnRenamed("line", _RAW_LINE)
    values = dict(zip(schema.names, records.json_columns(record, schema)))
    raw_values = records.parse_json_object(
        line, StructType([StructField(name, StringType()) for name in typed])
    )

    reason = F.when(record.isNull(), "malformed")
    for name in required:
        reason = reason.when(values[name].isNull(), f"bad_{name}")
    for name in typed:
        reason = reason.when(
            values[name].isNull() & raw_values[name].isNotNull(), f"bad_{name}"
        )
    other_cols = [name for name in lines.columns if name != "line"]
    reserved_names = {*other_cols, _RAW_LINE, "reason", "batch_id"}
    fields = [
        value.alias(f"record_{name}" if name in reserved_names else name)
        for name, value in values.items()
    ]
    return parsed.select(
        *fields,
        *other_cols,
        reason.alias("reason"),
        F.when(reason.isNotNull(), line).alias(_RAW_LINE),
    )


def json_quarantine_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    required: Sequence[str],
    typed: Sequence[str] = (),
    clock: Clock = utc_now,
) -> IngestJob:
    """Create a job that validates JSON lines against the source's schema; see :func:`judge_json`."""
    schema = source.declared_schema()
    validate = partial(judge_json, schema=schema, required=required, typed=typed)
    return IngestJob(
        spark,
        source.as_lines(),
        TableSink(output, route_by_reason),
        checkpoint,
        validate,
        clock,
    )


def csv_quarantine_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    clock: Clock = utc_now,
) -> IngestJob:
    """Create a job that parses CSV with the source's reader options, quarantining field count and type mismatches."""
    schema = StructType(
        [*source.declared_schema(), StructField(_RAW_LINE, StringType())]
    )
    csv_source = replace(source, schema=schema).with_options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=_RAW_LINE
    )

    def validate(df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("reason", "record_reason")
        return df.withColumn(
            "reason", F.when(F.col(_RAW_LINE).isNotNull(), "malformed")
        )

    return IngestJob(
        spark,
        csv_source,
        TableSink(output, route_by_reason),
        checkpoint,
        validate,
        clock,
    )
