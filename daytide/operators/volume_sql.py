"""DuckDB SQL equivalent of the file manifest in :mod:`daytide.operators.volume`."""

from daytide.sources.catalog_sql import DATED_UPLOADS, stored

FILE_MANIFEST = f"""
SELECT path, string_split(path, '/')[-1] AS file_name, zone, path_date, modified_at, size_bytes
FROM {stored(DATED_UPLOADS)} WHERE path_date BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'"""
