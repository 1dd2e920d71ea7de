"""Window functions for groups that may be too large for one task.

Each runs in two stages: within the slices (range buckets) of a group, then over one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytide.session import Keep


def with_next_value(
    df: DataFrame, key: str, order_by: str, slice_expr: Column, output_col: str
) -> DataFrame:
    """Add the next ``order_by`` value within each key. ``slice_expr`` must be non-decreasing in ``order_by``."""
    sliced = df.withColumn("_slice", slice_expr)
    slice_starts = sliced.groupBy(key, "_slice").agg(F.min(order_by).alias("_start"))
    next_start = F.lead("_start").over(Window.partitionBy(key).orderBy("_slice"))
    next_slice_starts = slice_starts.select(
        key, "_slice", next_start.alias("_next_start")
    )
    local_lead = F.lead(order_by).over(
        Window.partitionBy(key, "_slice").orderBy(order_by)
    )
    joined = _repartition_by_slice(sliced, key).join(next_slice_starts, [key, "_slice"])
    return joined.select(
        *df.columns, F.coalesce(local_lead, "_next_start").alias(output_col)
    )


def with_row_number(
    df: DataFrame, key: str, order_by: str, slice_expr: Column, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key. ``slice_expr`` must be non-decreasing in ``order_by``."""
    sliced = df.withColumn("_slice", slice_expr)
    slice_sizes = sliced.groupBy(key, "_slice").agg(F.count("*").alias("_size"))
    preceding_count = F.sum("_size").over(
        Window.partitionBy(key).orderBy("_slice")
    ) - F.col("_size")
    offsets = slice_sizes.select(key, "_slice", preceding_count.alias("_before"))
    local_row_number = F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(order_by)
    )
    joined = _repartition_by_slice(sliced, key).join(offsets, [key, "_slice"])
    return joined.select(
        *df.columns, (F.col("_before") + local_row_number).alias(output_col)
    )


def with_global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    persist: Keep,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``place``, the 0-based global rank shared by ties, and ``total``, the inclusive cumulative weight.

    The slices are the partitions of a global sort, materialized by ``persist`` so that they stay stable.
    """
    weight = F.lit(1) if weight is None else weight
    sliced = persist(df.orderBy(*order_by).withColumn("_slice", F.spark_partition_id()))
    totals = sliced.groupBy("_slice").agg(
        F.count("*").alias("_rows"), F.sum(weight).alias("_weight")
    )
    global_window = Window.partitionBy(F.col("_slice") >= 0).orderBy("_slice")
    offsets = totals.withColumns(
        {
            name: F.sum(name).over(global_window) - F.col(name)
            for name in ("_rows", "_weight")
        }
    )
    slice_window = Window.partitionBy("_slice").orderBy(*order_by)
    return sliced.join(offsets, "_slice").select(
        *df.columns,
        (F.col("_rows") + F.rank().over(slice_window) - 1).alias("place"),
        (F.col("_weight") + F.sum(weight).over(slice_window)).alias("total"),
    )


def _repartition_by_slice(sliced: DataFrame, key: str) -> DataFrame:
    """Repartition by key and slice, since an upstream join on the key alone leaves each key in one task."""
    return sliced.repartition(key, "_slice")
