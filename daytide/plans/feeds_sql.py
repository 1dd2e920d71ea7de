"""DuckDB SQL equivalent of :mod:`daytide.plans.feeds`."""

from __future__ import annotations

from daytide.sources.catalog_sql import VISIBLE, path_matches

_OFFSET = "(if(time_zone[1] = '-', -1, 1) * (try_cast(time_zone[2:3] AS INT) * 60 + try_cast(time_zone[5:6] AS INT)))"
_IS_OFFSET = "time_zone[1] IN ('+', '-')"
_REGION = f"if({_IS_OFFSET}, 'UTC', time_zone)"

_VALIDATED_FEEDS = r"""(
    SELECT feed_id, template, list_filter([
        CASE WHEN lower(clean_source) NOT IN ('off', 'delete', 'archive') THEN 'bad_clean_source' END,
        CASE WHEN good_days IS NULL THEN 'bad_days' END,
        CASE WHEN NOT (regexp_full_match(max_files, '0*[1-9][0-9]*') AND try_cast(max_files AS INT) IS NOT NULL)
            AND max_files IS NOT NULL THEN 'bad_max_files' END,
        CASE WHEN good_zone IS NULL THEN 'bad_zone' END,
        CASE WHEN NOT (contains(template, '{YYYY}') AND contains(template, '{MM}') AND contains(template, '{DD}'))
            THEN 'missing_token' END,
        CASE WHEN lower(clean_source) = 'archive' AND archive_dir IS NULL THEN 'no_archive_dir' END,
        CASE WHEN file_format IS NULL THEN 'no_format' END,
        CASE WHEN schema_ddl IS NULL THEN 'no_schema' END,
        CASE WHEN template IS NULL THEN 'no_template' END
    ], lambda code: code IS NOT NULL) AS problems, good_days AS days, good_zone AS time_zone
    FROM (
        SELECT *,
            CASE WHEN days IS NULL THEN 2 WHEN regexp_full_match(days, '0*[1-9][0-9]*')
                THEN try_cast(days AS INT) END AS good_days,
            CASE WHEN time_zone IS NULL THEN 'UTC'
                WHEN regexp_full_match(time_zone, '[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
                    OR time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone END AS good_zone
        FROM feeds
    )
)"""

USABLE_FEEDS = f"""(
    SELECT feed_id, template, days, time_zone FROM {_VALIDATED_FEEDS}
    WHERE list_has_all(['bad_clean_source', 'bad_max_files', 'no_archive_dir'], problems)
)"""


def local_date(timestamp_expr: str) -> str:
    return f"(timezone({_REGION}, {timestamp_expr}) + to_minutes(if({_IS_OFFSET}, {_OFFSET}, 0)))::DATE"


def local_midnight(date_expr: str) -> str:
    return f"timezone({_REGION}, ({date_expr})::TIMESTAMP - to_minutes(if({_IS_OFFSET}, {_OFFSET}, 0)))"


def render_template_sql(date_expr: str) -> str:
    pattern = "template"
    for token, fmt in (("{YYYY}", "%Y"), ("{MM}", "%m"), ("{DD}", "%d")):
        pattern = f"replace({pattern}, '{token}', strftime({date_expr}, '{fmt}'))"
    return pattern


def feed_files(files: str) -> str:
    """Build a subquery joining each usable feed to its matching files, trying every date parsed from a path."""
    date_formats = (
        (r"\d{4}/\d\d/\d\d", "%Y/%m/%d"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        (r"\d\d-\d\d-\d{4}", "%d-%m-%Y"),
        (r"\d{8}", "%Y%m%d"),
    )
    dates = ", ".join(
        f"try_strptime(regexp_extract(path, '{regex}'), '{fmt}')::DATE"
        for regex, fmt in date_formats
    )
    return f"""(
    WITH feed AS MATERIALIZED (SELECT *, regexp_extract(template, '^[^*?{{]*') AS head FROM {USABLE_FEEDS}),
    near AS MATERIALIZED (
        SELECT * FROM (SELECT *, unnest(list_distinct([{dates}])) AS path_date FROM {files} WHERE {VISIBLE})
        JOIN feed ON starts_with(path, head)
    )
    SELECT * FROM near WHERE {path_matches(render_template_sql("path_date"))}
)"""


VALIDATE_FEEDS = f"SELECT feed_id, len(problems) = 0 AS accepted, problems, days, time_zone FROM {_VALIDATED_FEEDS}"

WINDOW_CALENDAR = f"""
WITH feed AS MATERIALIZED {USABLE_FEEDS}
SELECT poll_id, path_date, feed_id, {render_template_sql("path_date")} AS pattern FROM (
    SELECT *, {local_date("polled_at")} - unnest(range(days))::INT AS path_date FROM poll_log JOIN feed USING (feed_id)
)"""
