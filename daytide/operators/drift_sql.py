"""DuckDB reference queries for :mod:`daytide.operators.drift`."""

from daytide.sources.catalog_sql import AUDIT_OBJECTS, utc_date, zone_files

PATH_DATE_DRIFT = f"""
SELECT tenant, ({utc_date("event_time")} - path_date)::INT AS drift_days, count(*) AS n_rows,
    count(DISTINCT path) AS n_files
FROM {zone_files("signin")} JOIN signin_rows USING (file_id) GROUP BY ALL"""

SCHEMA_DRIFT = f"""
SELECT path_date, field, json_type, count(*) AS n_lines, field IN ('id', 'time', 'action', 'status') AS declared,
    min(path_date) OVER (PARTITION BY field, json_type) AS first_date
FROM (
    SELECT path_date, field, CASE json_type(object, '/' || field)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE'
            THEN 'number'
        ELSE lower(json_type(object, '/' || field)) END AS json_type
    FROM (
        SELECT path_date, object, unnest(list_distinct(json_keys(object))) AS field
        FROM {zone_files("audit")} JOIN {AUDIT_OBJECTS} USING (file_id)
    )
) GROUP BY path_date, field, json_type"""
