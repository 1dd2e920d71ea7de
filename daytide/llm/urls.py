"""Apply allow and block rules to URL hosts and paths with a sort-merge range join in native DataFrame operations.

A lookup key is the host with its labels reversed, followed by the path, e.g. ``com.example/en/page``.
A rule directly matches all keys prefixed by its own key. These form an interval, and the intervals
of one host are either nested or disjoint. Each URL is looked up once for its host and once per parent domain.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.llm.frames import salt_column, unique_column_name, stored
from daytide.session import quoted

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# This byte never occurs in valid UTF-8, so it sorts after anything that can follow a prefix.
_MAX_KEY_SENTINEL = b"\xff"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few ``(verdict, host, path)`` rules. Prefer reading large rule sets from a table."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best-matching ``rule`` and the ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence; ties go to block
    rules, then to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is everything between the first ``://`` and the path, with ASCII letters lowercased. A URL
    that is null, empty or missing ``://`` has an empty host and path. Rules without a host or verdict are
    ignored, and a null path is treated as empty. All rows are returned, including duplicates and null ids.
    Input columns that share a name with an output column are overwritten. ``id_column`` is used only as
    a salt to distribute one host's pages across tasks.
    """
    boundaries = stored(_build_rule_boundaries(rules), "url-rules")
    max_labels = boundaries.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 1
    salt_col = unique_column_name(pages, "_lane")
    best_rule_col = unique_column_name(pages, "_winner")
    host, path = (
        F.regexp_extract(
            F.coalesce(F.col("url").cast("string"), F.lit("")), _HOST_AND_PATH, n
        )
        for n in (1, 2)
    )
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(host),
            "path": path,
            salt_col: salt_column(pages.sparkSession, quoted(id_column)),
        }
    )

    distinct_urls = parsed.select(
        "host", "path", F.col(salt_col).alias("lane")
    ).distinct()
    best_rules = (
        _sweep(_build_lookup_keys(distinct_urls, max_labels), boundaries)
        .groupBy("host", "path", "lane")
        .agg(F.max("rule"))
    )
    joined = parsed.join(
        best_rules.toDF("host", "path", salt_col, best_rule_col),
        ["host", "path", salt_col],
        "left",
    )
    output_cols = {
        "rule": F.col(best_rule_col)["text"],
        "verdict": F.coalesce(F.col(best_rule_col)["verdict"], F.lit(default)),
    }
    added_cols = [
        name
        for name in ("host", "path", *output_cols)
        if name not in map(str.lower, pages.columns)
    ]
    return joined.withColumns(output_cols).select(
        *map(quoted, pages.columns), *added_cols
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sort_key(site: str, path: str) -> Column:
    return F.concat(site, F.lit(" "), path).cast("binary")


def _build_rule_boundaries(rules: DataFrame) -> DataFrame:
    """Return ``site, key, top`` for both endpoints of each rule's interval; ``top`` is the rule active from that key.

    This emulates a stack: in key order, a start pushes its rule and an end pops it, so a running sum gives
    the stack height. The top is the rule most recently pushed at that height, or null at height 0.
    """
    normalised_rules = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    text = F.concat("host", "path")
    rule = F.struct(
        F.length(text).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        text.alias("text"),
        "verdict",
    )
    intervals = (
        normalised_rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .groupBy(F.array_join(_reversed_labels("host"), ".").alias("site"), "path")
        .agg(F.max(rule).alias("rule"))
    )
    starts = intervals.select(
        "site", _sort_key("site", "path").alias("key"), F.lit(1).alias("step"), "rule"
    )
    ends = starts.select(
        "site", F.concat("key", F.lit(_MAX_KEY_SENTINEL)), F.lit(-1), F.lit(None)
    )
    endpoints = starts.unionAll(ends).withColumn(
        "height", F.sum("step").over(Window.partitionBy("site").orderBy("key"))
    )
    active_rule = F.last("rule", ignorenulls=True).over(
        Window.partitionBy("site", "height").orderBy("key")
    )
    return endpoints.select(
        "site", "key", F.struct(active_rule.alias("rule")).alias("top")
    )


def _build_lookup_keys(urls: DataFrame, max_labels: int) -> DataFrame:
    """Build a lookup key for each host and its parent domains, skipping those with more labels than any rule."""
    with_labels = urls.withColumn(
        "labels", F.slice(_reversed_labels("host"), 1, max_labels)
    )
    levels = with_labels.withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.size("labels")))
    )
    sites = levels.withColumn(
        "site", F.array_join(F.slice("labels", 1, F.col("level")), ".")
    )
    return sites.select(
        "host", "path", "lane", "site", _sort_key("site", "path").alias("key")
    )


def _sweep(lookup_keys: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Merge URLs and rule boundaries in key order to match each URL to its innermost enclosing rule interval.

    Each site's URLs are partitioned by salt (``lane``), and its boundaries are replicated to every salt value.
    """
    replicated_boundaries = (
        lookup_keys.select("site", "lane").distinct().join(boundaries, "site")
    )
    events = replicated_boundaries.unionByName(lookup_keys, allowMissingColumns=True)
    window_spec = Window.partitionBy("site", "lane").orderBy(
        "key", F.col("top").isNull()
    )
    last_boundary = F.last("top", ignorenulls=True).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = events.select("host", "path", "lane", last_boundary["rule"].alias("rule"))
    return matches.filter(F.col("host").isNotNull() & F.col("rule").isNotNull())
