"""Test helpers for building small file stores and catalogs. All accounts, addresses and hosts are synthetic."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from daytide import FileSource, ManualClock, dated_files, utc
from daytide.session import as_schema
from daytide.sources.catalog import SCHEMAS

PATH_TEMPLATE = "logs/*/{YYYY}/{MM}/{DD}"
NOON = utc("2024-03-01 12:00")


def table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing fields are null."""
    arrow_schema = to_arrow_schema(as_schema(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), as_schema(schema))


def values(df: DataFrame, column: str = "id") -> list:
    """Collect a column into a sorted list, with nulls last."""
    return sorted(
        df.select(column).toArrow().column(0).to_pylist(),
        key=lambda value: (value is None, value),
    )


def batches(job) -> list[list[int]]:
    """Return the sorted IDs of each batch in the job's output table."""
    ids_by_batch = defaultdict(list)
    for batch_id, record_id in sorted(job.output().select("batch_id", "id").collect()):
        ids_by_batch[batch_id].append(record_id)
    return list(ids_by_batch.values())


def crash(*_: object, **__: object) -> None:
    raise RuntimeError("A crash made up for the test.")


def write_catalog(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write a Parquet catalog with the given rows and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(table(schema, tables.get(name, ())), folder / f"{name}.parquet")
    return str(folder)


class LandingZone:
    """A test landing zone with a manual clock and source, output and checkpoint directories."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.root, self.output, self.checkpoint = (
            str(folder / name) for name in ("store", "output", "checkpoint")
        )
        self.clock = ManualClock(NOON)

    def put(
        self, path: str, content: str | pa.Table, modified: datetime | None = None
    ) -> None:
        """Write a file atomically via a staging path, so a running stream never sees a partial file."""
        staging_path = self.folder / "draft"
        target_path = Path(self.root, path)
        if isinstance(content, str):
            staging_path.write_text(content, encoding="utf-8")
        else:
            pq.write_table(content, staging_path)
        os.utime(staging_path, ((modified or NOON).timestamp(),) * 2)
        target_path.parent.mkdir(parents=True, exist_ok=True)
        staging_path.replace(target_path)

    def put_ids(
        self,
        day: str,
        name: str,
        *ids: int,
        modified: datetime | None = None,
        tenant: str = "a",
    ) -> str:
        """Write IDs as JSON Lines to the partition for ``day`` (``MM/DD``) and return the file's relative path."""
        path = f"logs/{tenant}/2024/{day}/{name}"
        self.put(
            path, "".join(f'{{"id": {record_id}}}\n' for record_id in ids), modified
        )
        return path

    def source(self, days: int = 2, **options: object) -> FileSource:
        return dated_files(
            PATH_TEMPLATE, "json", "id long", days, root=self.root, options=options
        )

    def set_time(self, timestamp: str) -> None:
        self.clock.at = utc(timestamp)

    def paths(self, root: str | None = None) -> list[str]:
        base = Path(root or self.root)
        return sorted(
            str(path.relative_to(base)) for path in base.rglob("*") if path.is_file()
        )
