import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from daytide.llm import licenses
from daytide.llm.license_notices import LICENSE_NOTICES, read_notices
from daytide.llm.licenses import bands_needed, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    create_documents_df,
    generate_text,
    collect_rows,
)


def test_band_count_is_minimum_for_false_negative_rate():
    bands = bands_needed(1e-6)
    assert (1 - 0.5**2) ** bands <= 1e-6 < (1 - 0.5**2) ** (bands - 1)


def test_detects_every_notice_at_different_offsets(spark):
    rows = [
        (
            n,
            f"{generate_text(n, words_before)} {notice.upper().replace(' ', chr(10), 1)}. {generate_text(n, words_after)}",
            name,
        )
        for n, (name, notice) in enumerate(LICENSE_NOTICES)
        for words_before, words_after in ((0, 0), (1, 0), (2, 1), (51, 40))
    ]
    actual = collect_rows(scan_licenses(create_documents_df(spark, rows)))
    assert len(actual) == len(rows)
    assert [
        row
        for row in actual
        if row["licenses"] != [row["lang"]] or row["matches"][0]["containment"] != 1
    ] == []


def test_matches_must_meet_containment_threshold(spark):
    format_mit_notice = "Permission is hereby granted, free of charge, to {} person obtaining {} copy of this software".format
    rows = [
        (1, f"a b c {format_mit_notice('every', 'a')} d"),
        (2, format_mit_notice("every", "one")),
        (
            3,
            f"Released under {generate_text(1, 200)} under the MIT {generate_text(2, 200)} the MIT License",
        ),
        (
            4,
            f"All rights reserved. {generate_text(3, 10)} Licensed under CC BY-NC 4.0. All rights reserved.",
        ),
    ]
    actual = {
        row["doc_id"]: [tuple(match.values()) for match in row["matches"]]
        for row in collect_rows(scan_licenses(create_documents_df(spark, rows)))
    }
    assert actual == {
        1: [(3, 19, "MIT", pytest.approx(13 / 15))],
        2: [],
        3: [],
        4: [
            (0, 3, "Proprietary", 1),
            (13, 20, "CC-BY-NC-4.0", 1),
            (20, 23, "Proprietary", 1),
        ],
    }


def test_detects_adjacent_notices_with_shared_words(spark):
    rows = [
        (
            1,
            "Licensed under the Apache License, Version 2.0. Released under the MIT License.",
        )
    ]
    (actual,) = collect_rows(scan_licenses(create_documents_df(spark, rows)))
    assert [tuple(match.values()) for match in actual["matches"]] == [
        (0, 8, "Apache-2.0", 1),
        (8, 13, "MIT", 1),
    ]


def count_required_words(notice):
    """Count the words in a notice, excluding trailing words that only repeat earlier shingles."""
    shingles = list(pairwise(re.findall(r"\w+", notice.lower())))
    return max(map(shingles.index, shingles)) + 2


def test_consecutive_notices_have_correct_spans(spark):
    """Check all pairs of common notices, and pair each remaining notice with its closest variant."""
    rare_pattern = (
        r"SPDX|\.org|\A«CC |Generic|Unported|CC \S+ [23]|Library|Documentation"
    )
    common_notices = [
        (name, notice)
        for name, notice in LICENSE_NOTICES
        if not re.search(rare_pattern, notice) and len(notice) < 200
    ]
    rows, expected = [], {}
    pairs = *product(common_notices, repeat=2), *pairwise(LICENSE_NOTICES)
    for n, ((name, notice), (next_name, next_notice)) in enumerate(pairs):
        rows.append((n, f"{notice}. {next_notice}."))
        next_start = len(re.findall(r"\w+", notice))
        expected[n] = [
            (0, count_required_words(notice), name, 1),
            (next_start, next_start + count_required_words(next_notice), next_name, 1),
        ]
    actual = collect_rows(scan_licenses(create_documents_df(spark, rows)))
    assert {
        row["doc_id"]: [tuple(match.values()) for match in row["matches"]]
        for row in actual
    } == expected


def test_distinguishes_license_variants(spark):
    format_gnu_notice = "under the terms of the GNU {}General Public License as published by the Free Software Foundation{}".format
    expected = {
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": [
            "CC-BY-NC-SA-4.0"
        ],
        "(CC BY-NC-ND 3.0)": ["CC-BY-NC-ND-3.0"],
        "Licensed under CC BY-XY-SA 4.0": [],
        format_gnu_notice("", "; either version 1, or any later"): ["GPL-1.0"],
        format_gnu_notice("Lesser ", "; version 2.1"): ["LGPL-2.1"],
        format_gnu_notice("", "; either version 9"): ["GPL"],
        "made available under the terms of the Eclipse Public License 1.0": ["EPL-1.0"],
        "Licensed under the Apache License, Version 1.0": [],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
    }
    actual = collect_rows(
        scan_licenses(create_documents_df(spark, list(enumerate(expected))))
    )
    assert {row["text"]: row["licenses"] for row in actual} == expected


def match_licenses_brute_force(text, notices):
    """Return each notice's maximum containment over a sliding window, omitting scores below the threshold."""
    words, best_scores = text.split(), {}
    for name, notice in notices:
        shingles, window_size = (
            set(pairwise(notice.split())),
            len(notice.split()) * 5 // 4 + 4,
        )
        best_scores[name] = max(
            len(shingles & set(pairwise(words[i : i + window_size])))
            for i in range(len(words))
        ) / len(shingles)
    return {
        name: containment
        for name, containment in best_scores.items()
        if containment >= 0.8
    }


@pytest.mark.parametrize("broadcast_words", [licenses.BROADCAST_WORDS, 0])
def test_fuzzy_matching_agrees_with_brute_force_for_long_and_short_notices(
    spark, tmp_path, monkeypatch, broadcast_words
):
    monkeypatch.setattr(licenses, "BROADCAST_WORDS", broadcast_words)
    for size in (12, 60, 1500):
        (tmp_path / f"made-up-{size}.txt").write_text(generate_text(size, size))
    rng = random.Random(0)
    notices = read_notices(str(tmp_path))

    def apply_random_edits(notice, rate):
        words = notice.split()
        return " ".join(
            rng.choice(["", "x", f"x {word}"]) if rng.random() < rate else word
            for word in words
        )

    variants = [
        apply_random_edits(notice, percent / 100)
        for _, notice in notices
        for percent in range(0, 20, 2)
    ]
    rows = [
        (n, f"{generate_text(-n - 99, n, 'bb')} {variant} {generate_text(n, 9, 'bb')}")
        for n, variant in enumerate(variants)
    ]
    actual = collect_rows(
        scan_licenses(create_documents_df(spark, rows), notices).orderBy("doc_id")
    )
    expected = [match_licenses_brute_force(text, notices) for _, text in rows]
    assert [{match["license"] for match in row["matches"]} for row in actual] == list(
        map(set, expected)
    )
    for row, best_scores in zip(actual, expected):
        assert all(
            0.8 <= match["containment"] <= best_scores[match["license"]]
            for match in row["matches"]
        )
    assert 10 < sum(map(len, expected)) < len(rows)


def test_tie_is_reported_as_ambiguous(spark):
    notices = [(name, f"{generate_text(1, 20)} {name}") for name in ("B", "A")]
    assert collect_rows(
        scan_licenses(create_documents_df(spark, [(1, generate_text(1, 20))]), notices)
    )[0]["licenses"] == ["ambiguous(A, B)"]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, f"{generate_text(1, 20_000)} all rights reserved")] * 2,
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, rows, clashing=True).withColumn(
            "licenses", F.lit("replaced")
        )
    )
    assert_rows_preserved(actual := collect_rows(scanned_df), rows)
    assert (
        sorted(row["licenses"] for row in actual)
        == [[]] * len(EDGE_CASE_ROWS) + [["Proprietary"]] * 2
    )


def test_handles_empty_input_and_rejects_too_short_notices(spark):
    assert collect_rows(scan_licenses(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(create_documents_df(spark, []), [("X", "too short")])
