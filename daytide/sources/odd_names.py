"""Isolate file names that contain glob metacharacters, such as ``report[1].json``.

When Spark's file source builds a batch, it adds the batch's entire file list again for each such
name. Planning time is then proportional to the file count times the number of such names, and rows are
duplicated unless recursive file lookup is enabled. A stream is therefore the union of two sources: one
that excludes these names, and one that reads only these names and always uses recursive lookup.
Two sources cannot share a rate limit, an age limit or a set of seen names, so a stream with any of these uses one.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.plans import templates
from daytide.sources.globs import join_patterns
from daytide.sources.options import READ_ODD_NAMES, ReaderOptions

_GLOB_METACHARS = "*?[\\]{}"
_NEGATED_CLASS_PREFIXES = ("[!", "[^")
_BLOCK = 32


def _escape_char_class(characters: Iterable[str]) -> str:
    return "".join(
        character if character.isalnum() else f"\\{character}"
        for character in characters
    )


def _repeat_up_to(glob: str, times: int) -> str:
    return f"{{,{glob}" * times + "}" * times


_PLAIN_CHAR = f"[!{_escape_char_class(_GLOB_METACHARS)}]"
# Globs have no quantifier for character classes, so "any sequence of non-metacharacters" is unrolled to cover
# the maximum object store name length of 1,024 characters.
_PLAIN_SEQUENCE = _repeat_up_to(_PLAIN_CHAR * _BLOCK, _BLOCK) + _repeat_up_to(
    _PLAIN_CHAR, _BLOCK - 1
)


def has_glob_metachars(text: Column) -> Column:
    return text.rlike(f"[{_escape_char_class(_GLOB_METACHARS)}]")


def split_by_name(
    root: str, glob: str, patterns: Iterable[str], options: ReaderOptions
) -> list[tuple[str, dict[str, str]]]:
    """Return the glob and extra options for each source. Together they list each file matching ``glob`` once."""
    plain_source = glob, {"pathglobfilter": _plain_name_glob(options.name_filter)}
    if not options.flag(READ_ODD_NAMES, True):
        return [plain_source]
    if options.selects_files:
        return [(glob, {})]
    if options.flag("recursiveFileLookup"):
        return [
            plain_source,
            (
                glob,
                {
                    "pathglobfilter": f"{{{','.join(_metachar_name_globs(options.name_filter))}}}"
                },
            ),
        ]
    return [
        plain_source,
        (
            join_patterns(root, _metachar_file_patterns(patterns)),
            {"recursivefilelookup": "true"},
        ),
    ]


def _matching_chars(token: str, characters: Iterable[str]) -> list[str]:
    """Return the subset of ``characters`` matched by a single glob token."""
    regex = re.compile(templates.to_regex(token))
    return (
        []
        if token in ("{", ",", "}")
        else sorted(filter(regex.fullmatch, set(characters)))
    )


def _plain_name_glob(name_glob: str) -> str:
    """Restrict ``name_glob`` to names without glob metacharacters."""

    def exclude_metachars(token: str) -> str:
        if not _matching_chars(token, _GLOB_METACHARS):
            return token
        if token[0] in "*?":
            return _PLAIN_SEQUENCE if token[0] == "*" else _PLAIN_CHAR
        if token.startswith(_NEGATED_CLASS_PREFIXES):
            return _PLAIN_CHAR[:-1] + token[2:]
        # The slash never occurs in a file name; it only keeps the character class non-empty.
        return f"[/{_escape_char_class(_matching_chars(token, set(string.printable + token) - set(_GLOB_METACHARS)))}]"

    return "".join(map(exclude_metachars, templates.pieces(name_glob)))


def _metachar_name_globs(name_glob: str) -> list[str]:
    """Return globs that together cover the names that match ``name_glob`` and contain glob metacharacters."""
    globs = []
    for alternative in templates.expand_braces(name_glob, holding=("{",)):
        tokens = templates.pieces(alternative)
        for index, token in enumerate(tokens):
            if metachars := _matching_chars(token, _GLOB_METACHARS):
                replacement = (
                    f"*[{_escape_char_class(metachars)}]*"
                    if token[0] == "*"
                    else f"[{_escape_char_class(metachars)}]"
                )
                globs.append(
                    "".join([*tokens[:index], replacement, *tokens[index + 1 :]])
                )
    return globs


def _metachar_file_patterns(patterns: Iterable[str]) -> list[str]:
    """Restrict ``patterns`` to files whose names contain glob metacharacters."""
    file_patterns = set()
    metachar_globs = _metachar_name_globs("*")
    for expanded in (
        expanded
        for pattern in patterns
        for expanded in templates.expand_braces(pattern)
        if expanded
    ):
        folder, slash, name = expanded.rpartition("/")
        file_patterns.update(f"{expanded}/{glob}" for glob in metachar_globs)
        file_patterns.update(
            folder + slash + glob for glob in _metachar_name_globs(name)
        )
    return sorted(file_patterns)


def reject_metachar_paths(scan: DataFrame) -> DataFrame:
    """Fail a non-recursive scan on any path with glob metacharacters, which would produce duplicate rows."""
    uri = F.col("_metadata.file_path")
    has_metachar = uri.contains("*") | (
        uri.contains("%") & uri.rlike("%(3F|5B|5C|5D|7B|7D)")
    )
    error_message = F.concat(
        F.lit("Spark would repeat this batch, as a path has glob characters: "), uri
    )
    return scan.filter(F.assert_true(~has_metachar, error_message).isNull())
