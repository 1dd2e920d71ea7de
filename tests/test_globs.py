"""Randomized glob tests: Spark's file discovery and our listing must both agree with fnmatch."""

import random
from fnmatch import fnmatchcase
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException

from daytide import FileSource
from daytide.plans.windows import FixedPaths
from daytide.sources.odd_names import split_by_name
from daytide.sources.storage import Folder
from tests.stores import NOON, values

FOLDERS = ("a", "ab", "b", "c,d", "e f")
FILES = ("x", "x.json", "ay", "x[1].json", "a*", "_x", "a{b}")
# Maps each glob to its equivalent fnmatch patterns.
GLOBS = {
    **{
        name: [name]
        for name in (
            *FOLDERS,
            "x",
            "x.json",
            "*",
            "a*",
            "?",
            "??",
            "*.json",
            "[ab]",
            "[!a]*",
            "x*?",
        )
    },
    "**": ["*"],
    "{a,b}": ["a", "b"],
    "{a*,{b,x*}}": ["a*", "b", "x*"],
    r"x\[1\].json": ["x[[]1].json"],
    r"a\*": ["a[*]"],
    r"a[\*by]": ["a[*by]"],
}
NAME_FILTERS = {
    None: ["*"],
    "*.json": ["*.json"],
    "{x*,a?}": ["x*", "a?"],
    r"x\[1\].json": ["x[[]1].json"],
    r"a[\*x-z]": ["a[*x-z]"],
}


def matches(name, choices):
    return any(fnmatchcase(name, pattern) for pattern in choices)


def should_list_path(pattern, path, recursive):
    segments = path.split("/")
    extra_depth = len(segments) - len(pattern)
    depth_matches = extra_depth in (0, 1) or (recursive and extra_depth > 1)
    return (
        depth_matches
        and not segments[-1].startswith("_")
        and all(map(matches, segments, map(GLOBS.get, pattern)))
    )


def list_input_files(spark, root, glob, options):
    try:
        df = spark.read.options(**options).text(glob)
    except AnalysisException:
        return []
    return [unquote(uri).partition(root)[2][1:] for uri in df.inputFiles()]


@pytest.mark.parametrize("seed", range(3))
def test_all_listing_methods_match_fnmatch(spark, landing, seed, num_cases=12):
    rng = random.Random(seed)
    paths = {
        "/".join([*rng.choices(FOLDERS, k=rng.randrange(4)), rng.choice(FILES)])
        for _ in range(150)
    }
    for path in paths:
        landing.put(path, "line\n")

    for _ in range(num_cases):
        patterns = [
            rng.choices(list(GLOBS), k=rng.randint(1, 3))
            for _ in range(rng.choice([1, 2, 12]))
        ]
        recursive, name_filter = rng.random() < 0.25, rng.choice([None, *NAME_FILTERS])
        expected = sorted(
            path
            for path in paths
            if any(should_list_path(pattern, path, recursive) for pattern in patterns)
            and matches(path.rpartition("/")[2], NAME_FILTERS[name_filter])
        )
        globs = tuple(map("/".join, patterns))
        options = {"recursiveFileLookup": recursive, "pathGlobFilter": name_filter}
        source = FileSource(
            landing.root, FixedPaths(globs), "text", "line string", options
        )
        assert values(source.files(spark, NOON), "path") == expected, (globs, options)
        assert values(source.read(spark, NOON), "path") == expected, (globs, options)

        scans = split_by_name(
            Folder(spark, landing.root).uri,
            source.glob(spark, NOON),
            globs,
            source.options,
        )
        plain_paths, special_char_paths = (
            list_input_files(
                spark, landing.root, glob, source.options.for_reader() | overrides
            )
            for glob, overrides in scans
        )
        assert sorted(plain_paths + special_char_paths) == expected, (globs, options)
        assert not any(set("[*{") & set(path) for path in plain_paths), (globs, options)
