import random
from itertools import combinations

import numpy as np
import pytest

from daytide.llm import near_duplicates, queries
from daytide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from daytide.llm.one_permutation import Sketcher
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    create_documents_df,
    generate_text,
    collect_rows,
    split_words,
)


def find_components_brute_force(rows, shingle_size):
    """Compare all document pairs and return ``{doc_id: (n_shingles, component_id)}``."""
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def groups(df):
    return {
        row["doc_id"]: (row["n_shingles"], row["component_id"])
        for row in collect_rows(df)
    }


@pytest.mark.parametrize("size", [10, 200, 5000])
def test_sketches_estimate_jaccard_similarity_at_any_sparsity(size):
    sketcher = Sketcher(64)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(40):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        a, b = (
            np.frombuffer(sketcher.sketch(np.sort(subset)), np.uint8)
            for subset in (hashes[size // 10 :], hashes[: -size // 10])
        )
        estimates.append((a == b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert np.std(estimates) < 0.03


def test_similarity_threshold_transitivity_and_ascii_case_folding(spark):
    words = [f"w{n}" for n in range(400)]
    rows = [
        (1, "a b c d e f"),
        (2, "A b c\td e"),
        (3, "a b c d"),
        (4, "É"),
        (5, "é"),
        (6, "Word"),
        (7, " word\n"),
        (8, ""),
        (9, ""),
    ]
    rows += [(40 - n, " ".join(words[10 * n : 10 * n + 100])) for n in range(25)]
    actual = groups(
        cluster_near_duplicates(
            create_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
        )
    )
    assert actual == find_components_brute_force(rows, 2)
    assert [actual[n][1] for n in (2, 3, 5, 7, 9, 40)] == [1, 3, 5, 6, 9, 16]


def test_finds_edges_missed_by_star_comparisons(spark, monkeypatch):
    """With all documents in one LSH bucket, the star graph only covers edges to the bucket's centre."""
    original_sketches = near_duplicates._sketches

    def sketch_into_single_bucket(texts_df, similarity):
        return original_sketches(texts_df, similarity).selectExpr(
            "* except (bands)", "array_repeat(7L, 64) as bands"
        )

    monkeypatch.setattr(near_duplicates, "_sketches", sketch_into_single_bucket)
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 200)
    rows = [
        (3 * n + copy, f"{generate_text(n, 60)} end{copy}")
        for n in range(6)
        for copy in range(1 + n % 3)
    ]
    assert groups(
        cluster_near_duplicates(create_documents_df(spark, rows))
    ) == find_components_brute_force(rows, 5)


def test_edges_are_contracted_per_partition_then_merged_globally(spark, monkeypatch):
    original_components = near_duplicates.connected_components
    partition_centres = []

    def spy_connected_components(edges_df):
        partition_centres.extend(
            map(
                tuple,
                edges_df.selectExpr("spark_partition_id()", "centre")
                .distinct()
                .collect(),
            )
        )
        return original_components(edges_df)

    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_connected_components
    )
    chain_df = spark.range(40, numPartitions=4).selectExpr(
        "id + 1 AS node", "id AS centre"
    )
    assert sorted(
        map(tuple, near_duplicates._find_connected_components(chain_df).collect())
    ) == [(node, 0) for node in range(41)]
    assert sorted(partition_centres) == [(0, 0), (1, 10), (2, 20), (3, 30)]


def test_matches_brute_force_with_large_cluster_and_shared_passage(spark):
    rng = random.Random(0)
    passage = split_words(generate_text(0, 120))
    edited_texts = [
        " ".join(word if rng.random() > 0.01 else "x" for word in passage)
        for _ in range(150)
    ]
    rows = list(
        enumerate(
            edited_texts
            + [
                f"{' '.join(passage)} {generate_text(n, 10 + n % 40)}"
                for n in range(1, 150)
            ]
        )
    )
    assert groups(
        cluster_near_duplicates(create_documents_df(spark, rows))
    ) == find_components_brute_force(rows, 5)


def test_prunes_candidates_that_only_share_a_passage(spark, monkeypatch):
    """Texts with few unique words are linked through the shortest text. The rest are pruned before tiled comparison."""
    original_able_to_link = near_duplicates._able_to_link
    non_core_counts = []

    def spy_able_to_link(candidates_df, *args):
        remaining_df = original_able_to_link(candidates_df, *args)
        for df in (candidates_df, remaining_df):
            non_core_counts.append(
                df.filter("component != core").select("node").distinct().count()
            )
        return remaining_df

    monkeypatch.setattr(near_duplicates, "_able_to_link", spy_able_to_link)
    suffix_sizes = [60] * 150 + list(range(20, 35))
    rows = [
        (n, " ".join([generate_text(0, 300), *(f"w{n}-{i}" for i in range(size))]))
        for n, size in enumerate(suffix_sizes)
    ]
    assert groups(
        cluster_near_duplicates(create_documents_df(spark, rows))
    ) == find_components_brute_force(rows, 5)
    assert non_core_counts[0] > 140 and non_core_counts[1] <= 15


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (2, generate_text(2, 99)),
        (2, generate_text(2, 100)),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "'old' AS component_id"
    )
    assert_rows_preserved(
        actual := collect_rows(cluster_near_duplicates(docs_df)), rows
    )
    assert [
        (row["text"], row["component_id"]) for row in actual if not row["kept"]
    ] == [(generate_text(1, 60), 1)]
    deduplicated = collect_rows(drop_near_duplicates(docs_df))
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [
        0,
        1,
        2,
        900,
        901,
        902,
        903,
        904,
        905,
        907,
        908,
        908,
    ]
    assert list(deduplicated[0]) == docs_df.columns


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_near_duplicates(create_documents_df(spark, []))) == []


def test_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert groups(
        queries.near_duplicate_components(spark, sample_dir)
    ) == find_components_brute_force(rows, 2)
