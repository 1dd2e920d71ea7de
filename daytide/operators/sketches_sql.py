"""DuckDB SQL queries for the exact values that :mod:`daytide.operators.sketches` estimates."""

from daytide.sources.catalog_sql import FLOW_BODY, flow_records, zone_files

EXACT_DAILY_ACCOUNTS = f"""
SELECT day AS path_date, count(file_id) FILTER (path_date = day) AS n_rows,
    count(DISTINCT account) FILTER (path_date = day) AS accounts_day, count(DISTINCT account) AS accounts_week
FROM (SELECT DATE '2024-03-03' - unnest(range(30))::INT AS day)
LEFT JOIN (SELECT * FROM {zone_files("signin", "2024-02-03", "2024-03-03")} JOIN signin_rows USING (file_id))
    ON path_date BETWEEN day - 6 AND day
GROUP BY day"""

SORTED_LANDING_DELAYS = """
SELECT split_part(path, '/', 1) AS zone, list_sort(list((epoch_us(landed_at) - epoch_us(modified_at)) / 1e6)) AS delays
FROM uploads GROUP BY zone"""

EXACT_DESTINATION_COUNTS = f"""
SELECT dst_ip, count(*) AS n_lines FROM {zone_files("flows", "2024-02-26", "2024-03-03")}
JOIN {flow_records(FLOW_BODY)} USING (file_id) WHERE dst_ip IS NOT NULL GROUP BY dst_ip"""
