"""DuckDB SQL equivalent of :mod:`daytide.operators.reach`."""

from daytide.sources.catalog_sql import zone_files

HOST_REACH = f"""
WITH RECURSIVE successes AS MATERIALIZED (
    SELECT src_ip, host, from_host FROM {zone_files("signin", "2024-02-03", "2024-03-03")}
    JOIN signin_rows USING (file_id)
    WHERE outcome = 'success' AND host IS NOT NULL
),
reach(host, hops, entry_host) USING KEY (host) AS (
    SELECT DISTINCT host, 0, host FROM successes
    WHERE nullif(lower(trim(src_ip, ' ')), '') IN (SELECT lower(trim(ip, ' ')) FROM indicators)
    UNION ALL
    SELECT s.host, min(r.hops) + 1, min(r.entry_host) FROM reach r JOIN successes s ON s.from_host = r.host
    WHERE s.host NOT IN (SELECT host FROM recurring.reach) GROUP BY s.host
)
SELECT host, hops, entry_host FROM reach"""
