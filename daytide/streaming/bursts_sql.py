"""DuckDB SQL equivalent of :mod:`daytide.streaming.bursts`."""

FAILURE_BURSTS = """
SELECT account, to_timestamp((floor(epoch_us(event_time) / 300e6) - back) * 300) AS window_start,
    count(DISTINCT event_id) AS n_failures
FROM signin_rows, (VALUES (0), (1)) AS windows(back)
WHERE outcome = 'failure' AND account IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL HAVING n_failures >= 5"""
