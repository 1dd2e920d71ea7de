"""DataFrame steps that the corpus operators share: document keys, stored steps and joins on hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.session import quoted, save_table, settings, new_work_folder
from daytide.sources.storage import scratch_folder

KEY = ("id", "digest")
KEY_SCHEMA = "id long, digest long"

_NULL_ID_SENTINEL = -(2**63)
_MIN_SALT_BUCKETS = 64
_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows hold whole texts, so Spark's usual batches would take much of a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Once a step is stored, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def text_bytes() -> Column:
    """The text in UTF-8; empty where it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    """``KEY``: two numbers, never null, that tell documents apart even where ids are null or repeat."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_bytes()).alias("digest"),
    ]


def select_keyed_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    return docs.select(*key_columns(), text_bytes().alias("text"), *more)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Compute a step once, into a table in the shared folder."""
    folder = new_work_folder(frame.sparkSession, name)
    if scratch := _scratch_dir.get():
        folder = f"{scratch}/{folder.rpartition('/')[2]}"
    with settings(frame.sparkSession, _WRITE_CONF):
        return save_table(frame, folder)


def stores_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have a function of a DataFrame store its result, and then remove the tables that it stored on the way."""

    @wraps(steps)
    def run(frame: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with scratch_folder(frame.sparkSession) as folder:
            outer = _scratch_dir.set(folder)
            try:
                result = steps(frame, *args, **kwargs)
            finally:
                _scratch_dir.reset(outer)
            return stored(result, steps.__name__.strip("_"))

    return run


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """A column name that ``frame`` does not use."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once, and add each of its fields as a column."""
    name = unique_column_name(frame, "_result")
    frame = frame.withColumn(name, struct)
    return frame.withColumns(
        {field: F.col(name)[field] for field in frame.schema[name].dataType.names}
    ).drop(name)


def join_on_document_key(
    docs: DataFrame, findings: DataFrame, **also_on: str
) -> tuple[DataFrame, str]:
    """Join each document to its row of ``findings``, which has at most one for each ``KEY``.

    Returns the documents with one more column, and its name. It is a struct of the other columns of
    ``findings``, and null for a document without a row there. ``also_on`` extends the key: it names
    for a column of ``findings`` the column of ``docs`` that must equal it.
    """
    *key, found = (unique_column_name(docs, f"_{name}") for name in (*KEY, "found"))
    on = [*key, *also_on.values()]
    packed = findings.select(
        *KEY, *also_on, F.struct(*findings.drop(*KEY, *also_on).columns)
    ).toDF(*on, found)
    return (
        docs.withColumns(dict(zip(key, key_columns())))
        .join(packed, on, "left")
        .drop(*key),
        found,
    )


def remove_lines(numbers: Column) -> Column:
    """The text without the lines that have these numbers, counted from 0; unchanged if that list is null."""
    text = F.col("text").cast("string")
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
    # Binding the lines as a lambda's argument splits the text once, not again for each line.
    joined = F.transform(
        F.array(lines),
        lambda own: F.array_join(F.transform(kept, lambda at: F.get(own, at)), "\n"),
    )
    return F.when(numbers.isNull(), text).otherwise(joined[0])


def salt_column(spark: SparkSession, *spread_by: Column | str) -> Column:
    """A salt with enough values to spread one key over all tasks of a shuffle."""
    return F.pmod(
        F.xxhash64(*spread_by), F.lit(max(_MIN_SALT_BUCKETS, shuffle_partitions(spark)))
    ).cast("int")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row for each key, however many of ``rows`` share a key.

    Rows are salted by ``spread_by``, and a row of the table is copied only to the salts in use for
    its key. So rare keys cost no copies, and no task receives all rows of a hot one.
    """
    salted = rows.withColumn("_lane", salt_column(rows.sparkSession, *spread_by))
    copies = salted.select(*on, "_lane").distinct().join(table, list(on))
    return salted.join(copies, [*on, "_lane"], how).drop("_lane")


def select_original_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*map(quoted, docs.columns))
