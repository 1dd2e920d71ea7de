"""DuckDB SQL equivalent of :mod:`daytide.operators.redelivery`."""

from daytide.sources.catalog_sql import zone_files

DUPLICATE_FILES = f"""
SELECT path, first_value(path) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_path,
    count(*) OVER (PARTITION BY content) AS n_copies, len(content) AS n_lines
FROM {zone_files("audit")} JOIN (SELECT file_id, list(line ORDER BY line_no) AS content FROM audit_lines
GROUP BY ALL) USING (file_id)
QUALIFY n_copies > 1"""

REDELIVERY_GROUPS = f"""
WITH RECURSIVE files AS {zone_files("signin")},
sightings AS (SELECT DISTINCT event_id, file_id FROM files JOIN signin_rows USING (file_id)),
links AS MATERIALIZED (
    SELECT DISTINCT a.file_id AS a, b.file_id AS b FROM sightings a JOIN sightings b USING (event_id)
    WHERE a.file_id <> b.file_id
),
reach(file_id, other) AS (SELECT a, a FROM links UNION SELECT file_id, b FROM reach JOIN links ON a = other)
SELECT path, min(other) AS group_id, count(*) AS n_files FROM reach JOIN files USING (file_id) GROUP BY path"""
