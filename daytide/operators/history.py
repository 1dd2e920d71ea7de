"""Rebuild each asset's validity periods (SCD Type 2 history) from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.functions.times import time_bucket
from daytide.operators.ordering import with_next_value
from daytide.session import save_table, new_work_folder
from daytide.sources.catalog import Catalog
from daytide.sources.zones import ASSETS

_SLICE_SECONDS = 60


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Return one row per put, valid until the asset's next put or delete, regardless of arrival order.

    Changes to an asset at the same timestamp are deduplicated by highest version, then latest file and row.
    """
    op = F.lower("op")
    deduped = (
        changes.dropna(subset=["asset_id", "changed_at"])
        .filter(op.isin("put", "delete"))
        .groupBy("asset_id", F.col("changed_at").alias("valid_from"))
        .agg(
            F.max(
                F.struct(
                    "version", "file_id", "row_no", op.alias("op"), "owner", "tier"
                )
            ).alias("change")
        )
    )
    periods = with_next_value(
        deduped,
        "asset_id",
        "valid_from",
        time_bucket("valid_from", _SLICE_SECONDS),
        "valid_to",
    )
    return periods.filter(F.col("change.op") == "put").select(
        "asset_id",
        "valid_from",
        "valid_to",
        "change.version",
        "change.owner",
        "change.tier",
    )


def asset_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the asset history from all committed change files, save it as a new table and return it."""
    catalog = Catalog(spark, folder)
    committed_files = catalog.dated(ASSETS).join(
        catalog["sink_commits"], "path", "left_semi"
    )
    changes = catalog[ASSETS.table].join(committed_files, "file_id", "left_semi")
    return save_table(
        build_validity_periods(changes),
        output or new_work_folder(spark, "asset-history"),
    )
