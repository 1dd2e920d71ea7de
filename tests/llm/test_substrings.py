import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytide.llm import queries
from daytide.llm.fm_index import FMIndex, WaveletTree
from daytide.llm.substrings import remove_repeats
from daytide.llm.substrings_sql import WORDS_WITHOUT_REPEATS
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    create_documents_df,
    generate_text,
    collect_rows,
    split_words,
)

PASSAGES = st.lists(
    st.lists(st.integers(1, 4), min_size=1, max_size=25), min_size=1, max_size=6
)


def assert_matches_brute_force(actual, rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    assert len(actual) == len(rows)
    for row in actual:
        words = split_words(row["text"])
        removed = {
            i + n
            for i, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for n in range(window)
        }
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert split_words(row["clean_text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row["clean_text"] == row["text"]


@given(
    st.lists(st.integers(0, 40), min_size=2, max_size=200).filter(
        lambda values: len(set(values)) > 1
    )
)
def test_wavelet_tree_rank_matches_prefix_counts(values):
    sequence = np.unique(values, return_inverse=True)[1]
    symbols, positions = (
        grid.ravel()
        for grid in np.meshgrid(np.unique(sequence), np.arange(len(sequence) + 1))
    )
    expected = [
        (sequence[:position] == symbol).sum()
        for symbol, position in zip(symbols, positions)
    ]
    assert WaveletTree(sequence).rank(symbols, positions).tolist() == expected


@settings(max_examples=200, deadline=None)
@given(PASSAGES, PASSAGES, st.integers(1, 3))
def test_matching_statistics(passages, patterns, min_count):
    passages = [*passages, [1, 2, 3, 4]]
    text, query = (
        np.array([symbol for seq in group for symbol in (*seq, 0)])
        for group in (passages, patterns)
    )
    duplicate_mask = np.arange(len(text)) <= len(passages[0])
    counts = Counter(
        tuple(seq[a:b])
        for seq in [*passages, passages[0]]
        for b in range(len(seq) + 1)
        for a in range(b)
    )
    expected = [
        max(
            [
                0,
                *(
                    b - a
                    for b in range(a + 1, len(pattern) + 1)
                    if counts[tuple(pattern[a:b])] >= min_count
                ),
            ]
        )
        for pattern in patterns
        for a in range(len(pattern) + 1)
    ]
    assert (
        FMIndex(text, duplicate_mask).matching_statistics(query, min_count).tolist()
        == expected
    )


def test_min_repeat_length_and_whitespace_handling(spark):
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    rows = [
        (1, f" A\t{at_threshold}\n\nB  C {below_threshold}"),
        (2, f"{below_threshold} D {at_threshold.replace(' ', chr(10))}"),
        (3, at_threshold.upper()),
    ]
    actual = {
        row["doc_id"]: row["clean_text"]
        for row in collect_rows(remove_repeats(create_documents_df(spark, rows)))
    }
    assert actual == {
        1: f" A\tB  C {below_threshold}",
        2: f"{below_threshold} D ",
        3: at_threshold.upper(),
    }


def test_handles_edge_case_rows_and_periodic_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 35),
        (2, "b " * 36),
        (3, "c d e " * 400),
        (4, f"{generate_text(4, 50)} x {generate_text(4, 50)}"),
    ]
    actual = collect_rows(
        remove_repeats(
            create_documents_df(spark, rows, clashing=True).selectExpr(
                "*", "'old' AS n_removed"
            )
        )
    )
    assert_rows_preserved(actual, rows)
    assert_matches_brute_force(actual, rows, 35)
    assert {row["doc_id"] for row in actual if row["n_removed"]} == {2, 3, 4, 907}


@pytest.mark.parametrize("window, vocabulary", [(1, 20_000), (6, 6), (12, 2)])
def test_matches_brute_force_with_small_shards_and_skewed_anchors(
    spark, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (
            n,
            " ".join(
                f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(0, 16))
            ),
        )
        for n in range(3000)
    ]
    actual = collect_rows(
        remove_repeats(
            create_documents_df(spark, rows), window, shard_words=3000, shape_sampling=1
        )
    )
    assert_matches_brute_force(actual, rows, window)
    assert (
        0
        < sum(row["n_removed"] for row in actual)
        < sum(row["n_words"] for row in actual)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(create_documents_df(spark, []))) == []


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    assert_same_rows(
        queries.words_without_repeats(spark, sample_dir),
        run_duckdb_query(sample_dir, WORDS_WITHOUT_REPEATS),
    )
