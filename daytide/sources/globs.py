"""Combine a set of patterns into a single glob for Spark's file source."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from daytide.plans import templates
from daytide.sources.storage import Folder

# With at least this many names, listing their folder once is cheaper than looking up each name.
_LISTING_THRESHOLD = 8
_NO_MATCH_GLOB = ".none/.none"


def source_glob(root: Folder, patterns: Iterable[str]) -> str:
    """Build a single glob that lists each file matching the patterns once. Missing folders are ignored."""
    root.warn_of_unreadable_names()
    flat_patterns = sorted(
        {
            expanded
            for pattern in patterns
            for expanded in templates.expand_braces(pattern)
            if expanded
        }
    )
    if may_overlap([pattern.split("/") for pattern in flat_patterns]):
        flat_patterns = _resolve_overlaps(root, flat_patterns)
    return join_patterns(root.uri, flat_patterns)


def join_patterns(root: str, patterns: Iterable[str]) -> str:
    """Join patterns into a glob of the form ``root/{a/,b/}``.

    The trailing slashes make Hadoop look up each alternative instead of listing ``root``.
    """
    names_by_folder = defaultdict(list)
    for pattern in patterns:
        folder, slash, name = templates.escape_top_level_commas(pattern).rpartition("/")
        names_by_folder[folder + slash].append(name)
    alternatives = []
    for folder, names in names_by_folder.items():
        if len(names) < _LISTING_THRESHOLD and all(map(templates.is_literal, names)):
            alternatives += [folder + name for name in names]
        else:
            alternatives.append(f"{folder}{{{','.join(names)}}}")
    # Hadoop strips one level of escaping when it expands the outer braces.
    escaped = (
        re.sub(r"\\.", r"\\\\\g<0>", glob) for glob in alternatives or [_NO_MATCH_GLOB]
    )
    return f"{templates.escape(root)}/{{{','.join(glob + '/' for glob in escaped)}}}"


def may_overlap(patterns: list[list[str]]) -> bool:
    """Return whether any two patterns, given as path segments, could match the same file. Allows false positives."""
    if len(patterns) < 2:
        return False
    if not all(patterns):
        return True
    tails_by_head = defaultdict(list)
    for head, *tail in patterns:
        tails_by_head[head].append(tail)
    prefixes = sorted(map(templates.literal_head, tails_by_head))
    return any(b.startswith(a) for a, b in pairwise(prefixes)) or any(
        map(may_overlap, tails_by_head.values())
    )


def _resolve_overlaps(root: Folder, patterns: list[str]) -> list[str]:
    """Resolve overlapping patterns against existing folders, since Spark reads a file once per matching pattern."""

    def list_folders(glob: str) -> list[str]:
        return root.folders_matching(join_patterns(root.uri, [glob])) if glob else [""]

    names_by_parent = defaultdict(set)
    for pattern in patterns:
        parent, _, name = pattern.rpartition("/")
        names_by_parent[parent].add(templates.escape_top_level_commas(name))
    names_by_folder = defaultdict(set)
    for parent, names in names_by_parent.items():
        for folder in list_folders(parent):
            names_by_folder[folder] |= names

    resolved = []
    for folder, names in sorted(names_by_folder.items()):
        glob = f"{templates.escape(folder)}/{{{','.join(sorted(names))}}}".lstrip("/")
        parent, _, basename = folder.rpartition("/")
        parent_patterns = names_by_folder.get(parent, ()) if folder else ()
        if any(
            re.fullmatch(templates.to_regex(name), basename) for name in parent_patterns
        ):
            resolved += map(templates.escape, list_folders(glob))
        else:
            resolved.append(glob)
    return resolved
