"""DuckDB reference queries for :mod:`daytide.operators.coverage`."""

from daytide.plans.feeds_sql import USABLE_FEEDS, feed_files, local_date
from daytide.sources.catalog_sql import VISIBLE, timestamp_literal, stored

_REPORT_TIME = "2024-03-03 12:00"

FEED_COVERAGE = f"""
SELECT path, if(count(feed_id) = 0, 'unclaimed', 'overlap') AS finding,
    coalesce(list_sort(list(feed_id) FILTER (feed_id IS NOT NULL)), []) AS feed_ids, size_bytes
FROM {stored()} LEFT JOIN (SELECT path, feed_id FROM {feed_files(stored())}) USING (path)
WHERE {VISIBLE} GROUP BY path, size_bytes HAVING count(feed_id) <> 1"""

FEED_FRESHNESS = f"""
WITH listed AS (
    SELECT feed_id, path, size_bytes, landed_at, {local_date(timestamp_literal(_REPORT_TIME))} - path_date BETWEEN 0
        AND days - 1 AS current
    FROM {feed_files(stored(at=_REPORT_TIME))}
)
SELECT feed_id, count(path) AS all_files, count(path) FILTER (current) AS window_files,
    coalesce(sum(size_bytes) FILTER (current), 0)::BIGINT AS window_bytes,
        max(landed_at) FILTER (current) AS last_landed_at,
    coalesce(last_landed_at < {timestamp_literal(_REPORT_TIME)} - INTERVAL 12 HOUR, true) AS silent
FROM {USABLE_FEEDS} LEFT JOIN listed USING (feed_id) GROUP BY feed_id"""

OUTAGE_SKIPPED_DAYS = f"""
WITH feed AS MATERIALIZED {USABLE_FEEDS},
polls AS (SELECT feed_id, days, polled_at, {local_date("polled_at")} AS day FROM poll_log JOIN feed USING (feed_id)),
calendar AS (SELECT feed_id, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS path_date FROM polls
GROUP BY feed_id),
skipped AS (
    SELECT c.feed_id, path_date, min(polled_at) AS resumed_at,
        (arg_min(day, polled_at) - path_date + 1)::INT AS days_needed
    FROM calendar c JOIN polls p ON p.feed_id = c.feed_id AND day >= path_date
    GROUP BY c.feed_id, path_date HAVING NOT bool_or(day - path_date < days)
)
SELECT feed_id, path_date, resumed_at, days_needed, count(path) AS n_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes
FROM skipped LEFT JOIN {feed_files(stored())} USING (feed_id, path_date) GROUP BY ALL"""

WINDOW_SIZE_ADVICE = f"""
SELECT feed_id, days, count(*) AS n_files, count(*) FILTER (need > days) AS n_beyond,
    list_sort(list(need))[(99 * count(*) + 99) // 100] AS days_p99, max(need) AS days_max
FROM (SELECT *, greatest({local_date("first_landed_at")} - path_date + 1, 1)::INT AS need FROM {feed_files(stored())})
GROUP BY feed_id, days"""
