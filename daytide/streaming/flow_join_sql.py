"""DuckDB SQL equivalent of :mod:`daytide.streaming.flow_join`."""

from daytide.sources.catalog_sql import flow_records, try_cast_integer

SIGNIN_FLOW_PAIRS = f"""
SELECT event_id, event_time, s.src_ip, flow_at, dst_ip, bytes
FROM (SELECT DISTINCT event_id, event_time, src_ip FROM signin_rows
WHERE outcome = 'success' AND event_id IS NOT NULL) s
JOIN (
    SELECT src_ip, to_timestamp({try_cast_integer("start")}) AS flow_at, dst_ip, {try_cast_integer("bytes")} AS bytes
    FROM {flow_records("flow_lines")}
) f ON f.src_ip = s.src_ip AND flow_at BETWEEN event_time AND event_time + INTERVAL 10 MINUTE"""
