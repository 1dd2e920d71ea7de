"""DuckDB reference queries for :mod:`daytide.operators.backlog`."""

from daytide.plans.feeds_sql import feed_files, local_date, local_midnight
from daytide.sources.catalog_sql import timestamp_literal, stored

_NOON = "2024-03-03 12:00"
_AUDIT = "2024-03-05 00:00"

PENDING_FILES = f"""
WITH entries AS (
    SELECT * FROM source_log
    SEMI JOIN (SELECT * FROM poll_log WHERE polled_at <= {timestamp_literal(_NOON)}) USING (feed_id, batch_id)
)
SELECT feed_id, path, path_date, modified_at, size_bytes FROM {feed_files(stored(at=_NOON))} f
WHERE {local_date(timestamp_literal(_NOON))} - path_date BETWEEN 0 AND days - 1
    AND NOT EXISTS (
        SELECT 1 FROM entries e
        WHERE e.feed_id = f.feed_id AND (e.path = f.path OR e.modified_at > f.modified_at + INTERVAL 168 HOUR)
    )"""

MISSED_FILES = f"""
SELECT feed_id, path, path_date, {local_midnight("path_date + days")} AS expired_at, first_landed_at,
    if(first_landed_at >= expired_at, 'landed_late', 'not_read') AS reason
FROM {feed_files(stored(at=_AUDIT))} ANTI JOIN source_log USING (feed_id, path)
WHERE path_date >= DATE '2024-02-25' AND {local_date(timestamp_literal(_AUDIT))} - path_date >= days"""

RETENTION_CANDIDATES = f"""
SELECT path, count(*) AS n_readers, size_bytes FROM (
    SELECT path, size_bytes, {local_date(timestamp_literal(_AUDIT))} - path_date >= days AND EXISTS (
        SELECT 1 FROM source_log e JOIN poll_log p USING (feed_id, batch_id)
        WHERE p.committed AND e.feed_id = f.feed_id AND e.path = f.path AND e.modified_at = f.modified_at
    ) AS done
    FROM {feed_files(stored(at=_AUDIT))} f
) GROUP BY path, size_bytes HAVING bool_and(done)"""
