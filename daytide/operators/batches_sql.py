"""DuckDB reference queries for :mod:`daytide.operators.batches`."""

from daytide.sources.catalog_sql import ROW_COUNTS, stored, zone_files

INGEST_METRICS = f"""
WITH files AS (
    SELECT path, size_bytes, n_rows FROM {stored()} s
    LEFT JOIN {ROW_COUNTS} c ON c.file_id = s.file_id AND c.zone = split_part(path, '/', 1)
), batches AS (
    SELECT feed_id, batch_id, count(*) AS attempts, coalesce(bool_or(committed), false) AS committed,
        max(listing_ms) AS listing_ms
    FROM poll_log WHERE batch_id IS NOT NULL GROUP BY ALL
)
SELECT feed_id, batch_id, attempts, committed, listing_ms, coalesce(listing_ms > 2000, false) AS slow,
    count(path) AS n_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes, coalesce(sum(n_rows), 0)::BIGINT AS n_rows
FROM batches LEFT JOIN (SELECT DISTINCT feed_id, batch_id, path FROM source_log) USING (feed_id, batch_id)
LEFT JOIN files USING (path) GROUP BY ALL"""

UNFINISHED_BATCHES = f"""
WITH unfinished AS (
    SELECT feed_id, batch_id, max(polled_at) AS last_attempt_at FROM poll_log WHERE batch_id IS NOT NULL
    GROUP BY ALL HAVING NOT bool_or(committed IS TRUE)
)
SELECT feed_id, batch_id, path, last_attempt_at,
    CASE WHEN count(s.file_id) = 0 THEN 'gone' WHEN bool_or(s.modified_at = e.modified_at) THEN 'intact'
        ELSE 'changed' END AS state
FROM unfinished JOIN source_log e USING (feed_id, batch_id) LEFT JOIN {stored()} s USING (path) GROUP BY ALL"""

REPEATED_INGESTS = """
SELECT feed_id, path, list_sort(list(DISTINCT batch_id)) AS batch_ids, count(DISTINCT modified_at) = 1 AS same_version
FROM source_log GROUP BY ALL HAVING count(DISTINCT batch_id) > 1"""

REWRITTEN_AFTER_INGEST = f"""
SELECT feed_id, e.path, logged_modified_at, modified_at,
    (
        SELECT arg_max(size_bytes, file_id) FROM uploads u WHERE u.path = e.path AND u.modified_at = logged_modified_at
    ) AS logged_size_bytes,
    size_bytes, n_uploads
FROM (SELECT feed_id, path, max(modified_at) AS logged_modified_at FROM source_log GROUP BY ALL) e
JOIN {stored()} s ON s.path = e.path AND modified_at > logged_modified_at"""

ORPHAN_SINK_FILES = f"""
SELECT path, 'orphan' AS finding, size_bytes, (SELECT count(*) FROM asset_rows r WHERE r.file_id = f.file_id) AS n_rows
FROM {zone_files("assets")} f WHERE path NOT IN (SELECT path FROM sink_commits)
UNION
SELECT path, 'missing', NULL, NULL FROM sink_commits WHERE path NOT IN (SELECT path FROM uploads)"""
