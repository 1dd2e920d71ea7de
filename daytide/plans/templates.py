"""Path templates such as ``logs/*/{YYYY}/{MM}/{DD}``, and the glob patterns rendered from them.

A pattern is a Hadoop glob: ``*`` (or ``**``) and ``?`` match within one path segment, ``[a-z]`` is
a character class, ``{a,b}`` is an alternation, and a backslash escapes the next character. A pattern
selects a file if it matches the file's path or its immediate parent folder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise, takewhile

DATE_TOKENS = ("{YYYY}", "{MM}", "{DD}")
HOUR_TOKENS = (*DATE_TOKENS, "{HH}")

_TOKEN_DIGITS = {
    "{YYYY}": "(?!0000)[0-9]{4}",
    "{MM}": "0[1-9]|1[0-2]",
    "{DD}": "0[1-9]|[12][0-9]|3[01]",
    "{HH}": "[01][0-9]|2[0-3]",
}
_GLOB_ELEMENT = re.compile(
    r"\{(?:YYYY|MM|DD|HH)\}|\\.|\[(?:\\.|[^\]/\\])+\]|\*+|.", re.DOTALL
)
_GLOB_METACHAR = re.compile(r"[\\*?\[\]{},]")
_LITERAL_PREFIX = re.compile(r"[^\\*?\[{]*")
_NEVER_MATCH = "(?!)"


def validate_template(
    template: str | None, tokens: Sequence[str] = DATE_TOKENS
) -> None:
    if not template:
        raise ValueError("A path template is required, such as logs/{YYYY}/{MM}/{DD}.")
    if missing := [token for token in tokens if token not in template]:
        raise ValueError(f"The template {template!r} lacks {', '.join(missing)}.")
    if to_regex(template) == _NEVER_MATCH:
        raise ValueError(f"The template {template!r} is not a valid glob.")


def render(template: str, dt: date | datetime) -> str:
    """Render the glob pattern for one day, or for one hour if ``dt`` is a datetime."""
    values = [f"{dt.year:04d}", f"{dt.month:02d}", f"{dt.day:02d}"]
    if isinstance(dt, datetime):
        values.append(f"{dt.hour:02d}")
    for token, value in zip(HOUR_TOKENS, values):
        template = template.replace(token, value)
    return template


def to_wildcard_glob(template: str) -> str:
    """Return a glob pattern that matches the template for any date."""
    for token in DATE_TOKENS:
        template = template.replace(token, "[0-9]" * token_width(token))
    return template


def pieces(pattern: str) -> list[str]:
    """Split a pattern into template tokens, character classes, runs of ``*``, and escaped or single characters."""
    return _GLOB_ELEMENT.findall(pattern)


def escape(path: str) -> str:
    """Escape glob metacharacters so that the result matches exactly ``path``."""
    return _GLOB_METACHAR.sub(r"\\\g<0>", path)


def literal_head(pattern: str) -> str:
    """Return the literal prefix before the first wildcard, alternation or token."""
    return _LITERAL_PREFIX.match(pattern).group()


def is_literal(pattern: str) -> bool:
    return literal_head(pattern) == pattern


def literal_prefix_folder(template: str) -> str:
    """Return the deepest folder containing every path the template can match, or an empty string."""
    return "/".join(takewhile(is_literal, template.rstrip("/").split("/")[:-1]))


def expand_braces(pattern: str, holding: Sequence[str] = ("/",)) -> list[str]:
    """Expand each brace group that contains an element of ``holding`` into its alternatives."""
    elements = pieces(pattern)
    depth, boundaries = 0, []
    for index, element in enumerate(elements):
        if element == "{":
            depth += 1
            boundaries = [index] if depth == 1 else boundaries
        elif element == "," and depth == 1:
            boundaries.append(index)
        elif element == "}" and depth:
            depth -= 1
            if depth == 0 and any(
                inner in holding for inner in elements[boundaries[0] : index]
            ):
                prefix, suffix = elements[: boundaries[0]], elements[index + 1 :]
                variants = (
                    prefix + elements[start + 1 : end] + suffix
                    for start, end in pairwise([*boundaries, index])
                )
                return [
                    expanded
                    for variant in variants
                    for expanded in expand_braces("".join(variant), holding)
                ]
    return [pattern.rstrip("/")]


def common_depth(patterns: Sequence[str]) -> int | None:
    """Return the path segment count shared by all patterns, or ``None`` if the counts differ."""
    depths = {
        len(list(filter(None, variant.split("/"))))
        for pattern in patterns
        for variant in expand_braces(pattern)
    }
    return depths.pop() if len(depths) == 1 else None


def token_positions(template: str) -> dict[str, tuple[int, int]]:
    """Return the segment index and character offset of each date token that has a fixed position."""
    positions = {}
    if len(variants := expand_braces(template)) == 1:
        for segment_index, glob in enumerate(filter(None, variants[0].split("/"))):
            offset = 0
            for element in takewhile(
                lambda element: element[0] != "*" and element not in ("{", "{HH}"),
                pieces(glob),
            ):
                if element in DATE_TOKENS:
                    positions.setdefault(element, (segment_index, offset))
                offset += token_width(element) if element in DATE_TOKENS else 1
    return positions


def token_width(token: str) -> int:
    return len(token.strip("{}"))


def escape_top_level_commas(pattern: str) -> str:
    """Escape commas outside braces so that the pattern can be nested in an alternation."""
    depth, parts = 0, []
    for element in pieces(pattern):
        depth += (element == "{") - (element == "}")
        parts.append("\\," if element == "," and depth <= 0 else element)
    return "".join(parts)


def to_regex(pattern: str) -> str:
    """Convert a pattern to a regular expression valid in both Python and Java. Tokens match any date.

    An invalid pattern matches nothing, so that one bad config row cannot fail a whole job.
    """
    regex = _translate(pattern, {})
    try:
        re.compile(regex)
    except re.error:
        return _NEVER_MATCH
    return regex


def build_date_extractor(
    template: str, tokens: Sequence[str] = DATE_TOKENS, descend: bool = False
) -> tuple[str, str]:
    """Build the ``regexp_replace`` arguments that convert a matching path to ``yyyy-mm-dd[-hh]``.

    Non-matching paths yield only the dashes. A repeated token must have the same value each time. With
    ``descend``, files in subfolders also match.
    """
    variants = (
        expand_braces(template, holding=tokens)
        if to_regex(template) != _NEVER_MATCH
        else []
    )
    groups = [
        {token: f"{token.strip('{}')}{index}" for token in tokens if token in variant}
        for index, variant in enumerate(variants)
    ]
    path_regex = "|".join(map(_translate, variants, groups)) or _NEVER_MATCH
    suffix_regex = "(?:/.+)?" if descend else "(?:/[^/]+)?"
    group_refs = (
        "".join(f"${{{names[token]}}}" for names in groups if token in names)
        for token in tokens
    )
    return rf"(?s)\A(?:(?:{path_regex}){suffix_regex}\z|.*)", "-".join(group_refs)


def _translate(pattern: str, groups: dict[str, str]) -> str:
    depth, captured, regex = 0, set(), []
    for element in pieces(pattern):
        if element in captured:
            regex.append(rf"\k<{groups[element]}>")
        elif element in groups:
            captured.add(element)
            regex.append(f"(?<{groups[element]}>{_TOKEN_DIGITS[element]})")
        elif element in DATE_TOKENS:
            regex.append(f"(?:{_TOKEN_DIGITS[element]})")
        elif element == "{":
            depth += 1
            regex.append("(?:")
        elif element in ",}" and depth:
            depth -= element == "}"
            regex.append("|" if element == "," else ")")
        else:
            regex.append(_translate_element(element))
    return "".join(regex)


def _translate_element(element: str) -> str:
    if element[0] == "*":
        return "[^/]*"
    if element == "?":
        return "[^/]"
    if element[0] == "[" and len(element) > 1:
        negated = element[1] in "!^"
        members = re.sub(
            r"\\?([^-\w])|\\(.)",
            lambda match: re.escape(match[1] or match[2]),
            element[1 + negated : -1],
        )
        return f"(?!/)[{'^' if negated else ''}{members}]"
    return re.escape(
        element[1:]
        if element[0] == "\\" and len(element) > 1
        else element.strip("{}") or element
    )
