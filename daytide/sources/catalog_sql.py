"""DuckDB SQL fragments over the catalog tables, shared by the ``*_sql`` modules.

They are written for clarity and share no logic with the Spark code that they validate.
"""

from __future__ import annotations

_OPTIONAL_CHILD_SUFFIX = "(?:/[^/]+)?$"
_CSV_FIELD = '("(?:[^"]|"")*"|[^;"]*)'
_FLOW_FIELDS = ("start", "src_ip", "dst_ip", "dst_port", "bytes", "verdict", "note")

VISIBLE = "NOT regexp_matches(path, '(^|/)[_.][^/]*$')"
NOT_BLANK = r"regexp_matches(line, '\S')"

DATED_UPLOADS = rf"""(
    SELECT * FROM (
        SELECT *, split_part(path, '/', 1) AS zone, split_part(path, '/', 2) AS tenant, coalesce(
            try_strptime(regexp_extract(path, '^(?:signin|audit)/[^/]*/(\d{{4}}/\d\d/\d\d){_OPTIONAL_CHILD_SUFFIX}', 1), '%Y/%m/%d'),
            try_strptime(regexp_extract(path, '^flows/[^/]*/dt=(\d{{8}}){_OPTIONAL_CHILD_SUFFIX}', 1), '%Y%m%d'),
            try_strptime(regexp_extract(path, '^assets/(\d\d-\d\d-\d{{4}}){_OPTIONAL_CHILD_SUFFIX}', 1), '%d-%m-%Y'),
            CASE WHEN starts_with(split_part(path, '/', 4), 'sys-' || split_part(path, '/', 3) || '-')
                THEN try_strptime(
                regexp_extract(path, '^syslog/[^/]*/\d{{4}}/sys-(\d{{4}}-\d\d-\d\d)-[^/]*\.log{_OPTIONAL_CHILD_SUFFIX}', 1),
                    '%Y-%m-%d') END
        )::DATE AS path_date
        FROM uploads WHERE {VISIBLE}
    ) WHERE path_date IS NOT NULL
)"""

ROW_COUNTS = """(
    SELECT zone, file_id, count(*) AS n_rows FROM (
        SELECT 'signin' AS zone, file_id FROM signin_rows UNION ALL SELECT 'audit', file_id FROM audit_lines
        UNION ALL SELECT 'flows', file_id FROM flow_lines UNION ALL SELECT 'syslog', file_id FROM syslog_lines
        UNION ALL SELECT 'assets', file_id FROM asset_rows
    ) GROUP BY ALL
)"""

AUDIT_OBJECTS = f"""(
    SELECT file_id, line, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS object FROM (
        SELECT *, coalesce(try_cast(line AS JSON), try_cast(replace(line, '''', '"') AS JSON)) AS parsed
        FROM audit_lines WHERE {NOT_BLANK}
    )
)"""

FLOW_BODY = f"""(
    SELECT * FROM (SELECT * FROM flow_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id))
    WHERE {NOT_BLANK}
)"""


def timestamp_literal(timestamp: str) -> str:
    return f"TIMESTAMPTZ '{timestamp}:00+00'"


def utc_date(expr: str) -> str:
    return f"timezone('UTC', {expr})::DATE"


def stored(uploads: str = "uploads", at: str | None = None) -> str:
    """Return a subquery for the latest upload of each path, optionally as of the UTC time ``at``."""
    return f"""(
    SELECT *, min(landed_at) OVER (PARTITION BY path) AS first_landed_at, count(*) OVER (PARTITION BY path) AS n_uploads
    FROM {uploads} WHERE {f"landed_at <= {timestamp_literal(at)}" if at else "true"}
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
)"""


def zone_files(
    zone: str, start_date: str = "0001-01-01", end_date: str = "9999-12-31"
) -> str:
    """Return a subquery for the latest version of each file in a zone, within an inclusive date range."""
    date_filter = f"path_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    return f"(SELECT * FROM {stored(DATED_UPLOADS)} WHERE zone = '{zone}' AND {date_filter})"


def flow_records(lines: str) -> str:
    """Return a subquery that splits lines with exactly seven fields into string columns."""
    pattern = ";".join([_CSV_FIELD] * len(_FLOW_FIELDS))
    columns = ", ".join(
        f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
        for name in _FLOW_FIELDS
    )
    return f"""(
    SELECT file_id, {columns} FROM (
        SELECT file_id, regexp_extract(line, '^{pattern}$', {list(_FLOW_FIELDS)}) AS f
        FROM {lines} WHERE regexp_full_match(line, '{pattern}')
    )
)"""


def try_cast_integer(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def path_matches(pattern: str) -> str:
    """Return a predicate that checks whether a glob pattern matches ``path`` or its parent folder."""
    regex = f"rtrim({pattern}, '/')"
    for glob, repl in (
        (".", r"\."),
        ("**", "*"),
        ("?", "[^/]"),
        ("*", "[^/]*"),
        ("{", "("),
        ("}", ")"),
        (",", "|"),
    ):
        regex = f"replace({regex}, '{glob}', '{repl}')"
    return f"regexp_full_match(path, {regex} || '(/[^/]+)?')"
