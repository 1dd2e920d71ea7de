import string

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daytide.llm.fingerprints import (
    MAX_CHUNKS,
    edit_distance,
    fingerprint_of,
    fingerprint_similarity,
    compare_fingerprints,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    create_documents_df,
    generate_text,
    collect_rows,
)


def compute_similarity(a, b):
    return compare_fingerprints(fingerprint_of(a.encode()), fingerprint_of(b.encode()))


@given(st.text("abc", max_size=40), st.text("abc", max_size=40))
def test_edit_distance_matches_dynamic_programming_reference(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                previous_row[j]
                if char_a == char_b
                else 1 + min(row[j], previous_row[j + 1])
            )
    assert edit_distance(a, b) == row[-1]


@given(st.binary(max_size=300), st.integers(1, 200))
def test_fingerprint_length_is_bounded(pattern, repeats):
    block_size, *signatures = fingerprint_of(pattern * repeats).split(":")
    assert int(block_size).bit_count() == 1 and len(signatures) == 3
    assert MAX_CHUNKS >= len(signatures[0]) >= len(signatures[1]) >= len(signatures[2])


@pytest.mark.parametrize("n_words", [40, 400, 40_000])
def test_similarity_increases_with_text_overlap(n_words):
    text = generate_text(1, n_words)
    other = generate_text(2, 2 * n_words)[: len(text)]
    scores = [
        compute_similarity(
            text, text[: len(text) * tenths // 10] + other[len(text) * tenths // 10 :]
        )
        for tenths in (3, 6, 9, 10)
    ]
    assert (
        scores == sorted(scores)
        and scores[0] > 0.25
        and scores[2] > 0.8
        and scores[3] == 1
    )
    assert (
        compute_similarity(text, "An insertion shifts all that follows. " + text) > 0.85
    )
    assert compute_similarity(text, other) == 0


def test_block_sizes_must_be_compatible():
    text = generate_text(1, 4000)
    assert (
        compute_similarity(text, text[: len(text) // 2])
        == compute_similarity(text[: len(text) // 2], text)
        > 0.5
    )
    assert compute_similarity(text, text[: len(text) // 40]) == 0


def test_last_byte_affects_fingerprint():
    text = generate_text(1, 10_000)
    assert len({fingerprint_of((text + suffix).encode()) for suffix in "abcdefgh"}) == 8


def compute_reference_signature(text, block_size):
    multiplier = 0x9E3779B97F4A7C15
    alphabet = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    signature, chunk_hash = "", 0
    for i in range(len(text)):
        rolling_hash = (
            int.from_bytes(text[max(i - 6, 0) : i + 1].rjust(7, b"\0"), "little")
            * multiplier
            % 2**64
        )
        rolling_hash = (rolling_hash ^ rolling_hash >> 29) * multiplier % 2**64
        rolling_hash ^= rolling_hash >> 32
        chunk_hash += rolling_hash
        if rolling_hash % block_size == block_size - 1 or i == len(text) - 1:
            signature = signature + alphabet[chunk_hash * multiplier % 2**64 >> 58]
            chunk_hash = 0
    return signature


@pytest.mark.parametrize("n_words", [0, 1, 30, 400])
def test_fingerprints_match_bytewise_reference(n_words):
    text, block_size = generate_text(n_words, n_words, "cc").encode(), 2
    while len(compute_reference_signature(text, block_size)) > MAX_CHUNKS:
        block_size *= 2
    signatures = (
        compute_reference_signature(text, block_size << level) for level in range(3)
    )
    assert fingerprint_of(text) == ":".join([str(block_size), *signatures])


def test_handles_edge_case_rows(spark):
    actual = collect_rows(
        with_fingerprints(
            create_documents_df(spark, EDGE_CASE_ROWS, clashing=True).withColumn(
                "fingerprint", F.lit(0)
            )
        )
    )
    assert_rows_preserved(actual, EDGE_CASE_ROWS)
    assert all(
        row["fingerprint"] == fingerprint_of((row["text"] or "").encode())
        for row in actual
    )
    assert collect_rows(with_fingerprints(create_documents_df(spark, []))) == []
    pairs_df = spark.createDataFrame(
        [("2:::", "2:::"), ("2:::", "2:abc:a:a"), (None, "2:::")], "a string, b string"
    )
    assert [
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ] == [1, 0, None]
