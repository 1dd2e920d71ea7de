"""Streaming sinks: Spark's file sink and tables committed batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytide.clock import utc_now
from daytide.functions.paths import file_name
from daytide.session import empty_frame
from daytide.sinks.tables import COMPACT_EVERY, BatchTables, Merge, TableWriter

ROWS = "rows"
LEDGER = "ledger"
CORRUPT = "damaged"
ERROR = "error"

EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass
class FolderSink:
    """Spark's exactly-once file sink: one output folder in any file format."""

    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)

    def all_options(self) -> dict[str, object]:
        """Return the options, defaulting to microsecond timestamps. Text formats otherwise keep only milliseconds."""
        return {**EXACT_TIMES, **self.options}

    def position(self, at: datetime) -> object:
        """Return a value that changes whenever a running query must roll over to another folder."""
        return None

    def for_run(
        self, spark: SparkSession, checkpoint: str, next_batch_id: int, at: datetime
    ) -> FolderSink:
        """Return the sink for a query that starts at time ``at``."""
        return self

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the committed rows. The commit log excludes files left behind by failed tasks."""
        reader = spark.read.format(self.format).options(**self.all_options())
        return (reader if schema is None else reader.schema(schema)).load(self.path)


@dataclass
class Batch:
    """A batch being written to a :class:`TableSink`."""

    id: int
    at: datetime
    rows: DataFrame
    tables: BatchTables
    _cached: list[DataFrame] = field(default_factory=list)

    def reuse(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several output tables until the batch is written."""
        self._cached.append(df.persist())
        return df

    def release(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def earlier(self, name: str, like: DataFrame, last_only: bool = False) -> DataFrame:
        """Read the rows that earlier batches wrote to a table, selecting the columns of ``like``.

        Previous attempts of the current batch are excluded, so retries are idempotent.
        """
        if name not in self.tables:
            return like.limit(0)
        return self.tables.read(name, before=self.id, last_only=last_only).select(
            like.columns
        )


def all_rows(batch: Batch) -> dict[str, DataFrame]:
    return {ROWS: batch.rows}


@dataclass
class TableSink:
    """Parquet tables that are committed together for each batch.

    ``split`` maps a batch to one DataFrame per table. It must only build DataFrames, because it is also
    called on an empty batch to infer their schemas. With ``ledger``, an extra table records each input
    file and its row count, taken from the ``rows`` table if there is one and from the batch otherwise.
    The count is null if those rows have no ``path`` column. Files with an ``error`` are also written
    to the ``damaged`` table.

    Compaction runs every ``compact_every`` batches. ``merge`` maps each changelog table to a function
    that reduces its rows to the current state.
    """

    root: str
    split: Callable[[Batch], Mapping[str, DataFrame]] = all_rows
    ledger: bool = False
    output_mode: str = "append"
    merge: Mapping[str, Merge] = field(default_factory=dict)
    compact_every: int = COMPACT_EVERY

    def tables(self, spark: SparkSession) -> BatchTables:
        return BatchTables(spark, self.root)

    def read(self, spark: SparkSession, name: str = ROWS) -> DataFrame:
        return self.tables(spark).read(name)

    def prepare(
        self,
        spark: SparkSession,
        rows_schema: StructType,
        files_schema: StructType | None,
    ) -> None:
        """Infer and register the output table schemas. ``files_schema`` is only required for the ledger."""
        batch = Batch(0, utc_now(), empty_frame(spark, rows_schema), self.tables(spark))
        outputs = dict(self.split(batch))
        batch.release()
        if self.ledger:
            outputs |= _build_file_tables(
                empty_frame(spark, files_schema),
                outputs.get(ROWS, batch.rows),
                batch.at,
            )
        batch.tables.declare({name: df.schema for name, df in outputs.items()})

    def write(
        self,
        batch_id: int,
        at: datetime,
        rows_df: DataFrame,
        files_df: DataFrame | None,
        first_time: bool = False,
    ) -> None:
        """Write and commit one batch."""
        tables = self.tables(rows_df.sparkSession)
        with tables.attempt(batch_id, first_time) as write:
            self.fill(write, Batch(batch_id, at, rows_df, tables), files_df)
        tables.compact(self.compact_every, self.merge)

    def fill(
        self, write: TableWriter, batch: Batch, files_df: DataFrame | None
    ) -> None:
        """Write a batch's output to each table. Ledger counts are computed from the stored rows."""
        try:
            written_dfs = {
                name: write(name, df) for name, df in self.split(batch).items()
            }
            if self.ledger:
                for name, df in _build_file_tables(
                    files_df, written_dfs.get(ROWS, batch.rows), batch.at
                ).items():
                    write(name, df)
        finally:
            batch.release()


def with_row_counts(
    files_df: DataFrame, rows_df: DataFrame, join_keys: Sequence[str] = ("path",)
) -> DataFrame:
    """Add each file's row count as ``n_rows``, using 0 for files with no rows."""
    counts_df = rows_df.groupBy(*join_keys).agg(F.count("*").alias("n_rows"))
    return files_df.join(counts_df, list(join_keys), "left").fillna(0, "n_rows")


def _build_file_tables(
    files_df: DataFrame, rows_df: DataFrame, at: datetime
) -> dict[str, DataFrame]:
    join_keys = ("feed_id", "path") if "feed_id" in files_df.columns else ("path",)
    if "path" in rows_df.columns:
        ledger_df = with_row_counts(files_df.drop(ERROR), rows_df, join_keys)
    else:
        ledger_df = files_df.drop(ERROR).withColumn("n_rows", F.lit(None).cast("long"))
    tables = {
        LEDGER: ledger_df.withColumns(
            {"file_name": file_name("path"), "run_at": F.lit(at)}
        )
    }
    if ERROR in files_df.columns:
        tables[CORRUPT] = files_df.filter(F.col(ERROR).isNotNull()).withColumn(
            "run_at", F.lit(at)
        )
    return tables
