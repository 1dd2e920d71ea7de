"""Parse raw text logs into typed records, merging continuation lines into multiline records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.clock import Clock, utc_now
from daytide.functions.records import is_blank
from daytide.sinks.writers import ROWS, TableSink
from daytide.sources.files import FileSource
from daytide.sources.options import WITH_FILE_OFFSET
from daytide.streaming.ingest import IngestJob

_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_HEADER = rf"\A({_TIME}) ([^ \[\]]+) ([^ \[\]]+)\[([0-9]{{1,9}})\]: "


def parse_syslog_records(lines: DataFrame) -> DataFrame:
    """Parse ``path, file_offset, line`` into ``path, record_no, n_lines, event_time, host, app, pid, message``.

    ``lines`` must be in read order. Blank lines are dropped, and an indented line continues the
    previous record in the same file, if there is one. If a record's first line does not match
    ``time host app[pid]: message``, the entire record becomes the message. Whitespace is not trimmed.

    Records are numbered within each file split and then offset by the counts of the preceding splits,
    so a large file does not have to pass through a single task.
    """
    indexed_df = lines.select(
        "path", "file_offset", "line", F.monotonically_increasing_id().alias("place")
    )
    indexed_df = indexed_df.filter(~is_blank(F.col("line"))).withColumn(
        "starts", (~F.col("line").rlike(r"\A[\t ]")).cast("int")
    )
    split_window = Window.partitionBy("path", "file_offset").orderBy("place")
    split_numbered_df = indexed_df.withColumns(
        {
            "within": F.sum("starts").over(split_window),
            "place": F.row_number().over(split_window),
        }
    )

    splits_df = indexed_df.groupBy("path", "file_offset").agg(
        F.sum("starts").alias("n"), F.min_by("starts", "place").alias("first")
    )
    file_window = Window.partitionBy("path").orderBy("file_offset")
    # The first line of a file starts a record even if it is indented.
    record_offset = (
        F.sum("n").over(file_window)
        - F.col("n")
        + 1
        - F.first("first").over(file_window)
    )
    numbered_df = split_numbered_df.join(
        splits_df.select("path", "file_offset", record_offset.alias("before")),
        ["path", "file_offset"],
    )

    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_offset", "place", "line"))
    )["line"]
    records_df = numbered_df.groupBy(
        "path", (F.col("before") + F.col("within")).cast("int").alias("record_no")
    ).agg(sorted_lines.alias("lines"))
    header, time, host, app, pid = (
        F.regexp_extract(F.col("lines")[0], _HEADER, group) for group in range(5)
    )
    parsed_df = records_df.withColumn("event_time", time.try_cast("timestamp"))
    has_header = F.col("event_time").isNotNull()
    return parsed_df.select(
        "path",
        "record_no",
        F.size("lines").alias("n_lines"),
        "event_time",
        F.when(has_header, host).alias("host"),
        F.when(has_header, app).alias("app"),
        F.when(has_header, pid.try_cast("int")).alias("pid"),
        F.substr(
            F.array_join("lines", "\n"),
            F.when(has_header, F.length(header)).otherwise(0) + 1,
        ).alias("message"),
    )


def syslog_job(
    spark: SparkSession,
    source: FileSource,
    output: str,
    checkpoint: str,
    clock: Clock = utc_now,
) -> IngestJob:
    """Build a job that appends records from new text files to ``rows``. ``source`` has a single ``line`` column."""
    sink = TableSink(
        output, lambda batch: {ROWS: parse_syslog_records(batch.reuse(batch.rows))}
    )
    return IngestJob(
        spark,
        source.with_options(**{WITH_FILE_OFFSET: True}),
        sink,
        checkpoint,
        clock=clock,
    )
