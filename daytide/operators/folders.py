"""Per-folder file statistics for a window's date partitions and their subfolders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import DateOrDatetime
from daytide.functions.paths import path_date
from daytide.sources import listing
from daytide.sources.files import FileSource
from daytide.sources.storage import Folder


def folder_totals(
    spark: SparkSession, source: FileSource, at: DateOrDatetime
) -> DataFrame:
    """Return one row for each non-empty date partition and each of its subfolders, recursively.

    Rows have ``folder, path_date, depth`` (0 for a partition) and ``newest``, the latest file modification time.
    ``n_skipped`` counts hidden files and files under hidden folders, which all readers ignore. Of the visible
    files, ``n_direct`` are in the folder itself and ``n_below`` in its subfolders, so a partition's ``n_below``
    counts the files a job misses without ``recursiveFileLookup``. No files are opened.
    """
    entries = listing.walk(
        spark, source.scheme.patterns(at), Folder(spark, source.root).uri, F.lit(True)
    )
    is_file = ~F.col("is_folder")
    is_hidden = F.expr("substring_index(path, '/', -depth - 1)").rlike(r"(?:\A|/)[_.]")
    per_folder = entries.dropDuplicates(["path"]).groupBy(
        _ancestor_path(F.col("path"), is_file.cast("int")).alias("folder"),
        (F.col("depth") + F.col("is_folder").cast("int")).alias("depth"),
    )
    per_folder = per_folder.agg(
        F.count_if(is_file & ~is_hidden).alias("n_shown"),
        F.count_if(is_file & is_hidden).alias("n_skipped"),
        F.max(F.when(is_file, F.col("modified_at"))).alias("newest"),
    )
    # Roll up per-folder aggregates to their ancestors instead of exploding individual file rows.
    levels_up = F.col("up")
    exploded = per_folder.withColumn("up", F.explode(F.sequence(F.lit(0), "depth")))
    totals = exploded.groupBy(
        _ancestor_path(F.col("folder"), levels_up).alias("folder"),
        (F.col("depth") - levels_up).alias("depth"),
    ).agg(
        F.sum(F.when(levels_up == 0, F.col("n_shown")).otherwise(0)).alias("n_direct"),
        F.sum(F.when(levels_up > 0, F.col("n_shown")).otherwise(0)).alias("n_below"),
        F.sum("n_skipped").alias("n_skipped"),
        F.max("newest").alias("newest"),
    )
    day = path_date("folder", source.scheme.template, descend=True)
    return totals.filter(day.isNotNull()).select(
        "folder", day.alias("path_date"), *totals.columns[1:]
    )


def _ancestor_path(path: Column, levels: Column) -> Column:
    return F.call_function(
        "substring_index", path, F.lit("/"), F.size(F.split(path, "/")) - levels
    )
