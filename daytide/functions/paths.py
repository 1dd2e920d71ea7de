"""Column expressions for extracting metadata from file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytide.functions.times import utc_midnight
from daytide.plans import templates


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def extract_zone(path: Column | str) -> Column:
    """Return the first path segment, which identifies the log type."""
    return F.substring_index(path, "/", 1)


def extract_tenant(path: Column | str) -> Column:
    """Return the second path segment, which identifies the tenant."""
    return F.substring_index(F.substring_index(path, "/", 2), "/", -1)


def is_hidden(path: Column | str) -> Column:
    return F.substring(file_name(path), 1, 1).isin("_", ".")


def within_depth(path: Column, max_depth: int) -> Column:
    """Check whether the path has at most ``max_depth`` segments."""
    return F.substring_index(path, "/", max_depth) == path


def parent_folders(path: Column | str) -> Column:
    """Return all ancestor folders, starting with the empty root: ``a/b/c`` gives ``'', a, a/b``."""
    depths = F.sequence(F.lit(0), F.size(F.split(path, "/")) - 1)
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", path, F.lit("/"), depth),
    )


def path_date(path: Column | str, template: str, descend: bool = False) -> Column:
    """Extract the partition date using the template; null if the path does not match or the date is invalid."""
    regex, replacement = templates.build_date_extractor(template, descend=descend)
    return F.regexp_replace(path, regex, replacement).try_cast("date")


def listed_path_date(path: Column, template: str) -> Column:
    """Compute :func:`path_date` for a path already known to match the template.

    This runs for every row of every file, so it uses substrings when the date tokens have fixed
    positions, which is much faster than matching the whole path with a regex.
    """
    positions = templates.token_positions(template)
    if len(positions) < len(templates.DATE_TOKENS):
        return path_date(path, template, descend=True)

    def extract_digits(token: str) -> Column:
        segment_index, offset = positions[token]
        segment = file_name(F.substring_index(path, "/", segment_index + 1))
        return F.substring(segment, offset + 1, templates.token_width(token))

    return F.concat_ws("-", *map(extract_digits, templates.DATE_TOKENS)).try_cast(
        "date"
    )


def path_hour(path: Column | str, template: str) -> Column:
    """Return the start of the path's partition hour, interpreted as UTC."""
    regex, replacement = templates.build_date_extractor(
        template, templates.HOUR_TOKENS, descend=True
    )
    timestamp_str = F.regexp_replace(path, regex, replacement)
    day = F.substring(timestamp_str, 1, 10).try_cast("date")
    hour = F.substring(timestamp_str, 12, 2).try_cast("int")
    return utc_midnight(day) + F.make_dt_interval(hours=hour)


def render_pattern(template: Column, day: Column) -> Column:
    """Replace each date token in the template with its value for ``day``."""
    date_parts = (F.year(day), F.month(day), F.dayofmonth(day))
    for token, part in zip(templates.DATE_TOKENS, date_parts):
        digits = F.lpad(part.cast("string"), templates.token_width(token), "0")
        template = F.replace(template, F.lit(token), digits)
    return template


def relative_path(uri: Column, root: str) -> Column:
    """Decode a percent-encoded file URI and return its path relative to the fully qualified ``root``."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    full_path = F.when(uri.contains("%"), decoded).otherwise(uri)
    return F.substr(full_path, F.lit(len(root.rstrip("/")) + 2))


def relative_log_path(uri: Column, root: str) -> Column:
    """Like :func:`relative_path`, but for URIs in Spark's logs, which may use ``file:///`` for ``file:/``."""
    return relative_path(F.regexp_replace(uri, "^([^:/]+):///", "$1:/"), root)
