"""DuckDB reference queries for the regression and hourly counts in :mod:`daytide.operators.capacity`."""

from daytide.sources.catalog_sql import (
    DATED_UPLOADS,
    ROW_COUNTS,
    timestamp_literal,
    stored,
)

BACKLOG_ROWS_MODEL = f"""
SELECT zone, count(*) AS n_files,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r2
FROM (SELECT zone, size_bytes AS x, coalesce(n_rows, 0) AS y FROM {stored(DATED_UPLOADS)}
LEFT JOIN {ROW_COUNTS} USING (zone, file_id))
GROUP BY zone"""

HOURLY_LANDINGS = f"""
SELECT zone, hour_start, count(*) FILTER (hours_before = 0) AS actual,
    count(*) FILTER (hours_before % 24 = 0 AND hours_before BETWEEN 24 AND 168) / 7 AS baseline
FROM (
    SELECT zone, hour_start, epoch(hour_start) / 3600 - floor(epoch(landed_at) / 3600) AS hours_before
    FROM (SELECT unnest(['signin', 'audit', 'flows', 'syslog', 'assets']) AS zone),
        (SELECT {timestamp_literal("2024-03-03 00:00")} + to_hours(unnest(range(24))) AS hour_start)
    LEFT JOIN uploads ON split_part(path, '/', 1) = zone
) GROUP BY zone, hour_start"""
