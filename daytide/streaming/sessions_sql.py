"""DuckDB SQL equivalent of :mod:`daytide.streaming.sessions`."""

SESSIONS = """
SELECT account, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS n_rows FROM (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY account ORDER BY event_time) AS session FROM (
        SELECT account, event_time,
            epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY account ORDER BY event_time) AS pause
        FROM signin_rows WHERE account IS NOT NULL AND event_time IS NOT NULL
    )
) GROUP BY account, session"""
