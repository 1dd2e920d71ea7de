import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daytide.llm import negatives, strassen
from tests.compare import to_multiset
from tests.llm.corpora import CONFLICTING_COLUMNS

EDGE_CASE_VECTORS = [
    (1000, None, [1.0, 1.0]),
    (1005, 1, None),
    (1010, 1, [1.0, None]),
    (1015, 1, [math.nan, 9.0]),
    (1016, 2, [math.inf, 1.0]),
    (1017, 2, [-math.inf]),
    (None, 1, [5.0, 5.0]),
    (1020, 1, []),
    (1025, 2, [0.5] * 90),
    (1030, 77, [1.0, 2.0]),
    (-1035, 0, [0.25, -0.001, 3.0]),
    (-1035, 0, [0.25, -0.001, 3.0]),
    (1040, 3, [2.0**22]),
    (1041, 3, [2.0**23]),
    (1042, 4, [2.0**22]),
]


def mine_negatives(spark, rows, *configs):
    extra_columns = [*CONFLICTING_COLUMNS, "anchor", "vector", "score", "rank", "cell"]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    df = df.withColumns({name: F.lit(name) for name in extra_columns})
    return negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0, *configs)


def mine_negatives_brute_force(rows, config):
    def is_valid(vec_id, label, vector):
        return None not in (vec_id, label, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        )

    valid_rows = [
        (*row[:2], [math.floor(config.scale * x) for x in row[2]])
        for row in rows
        if is_valid(*row)
    ]
    triplets = []
    for anchor_id, label, vector in (row for row in valid_rows if row[0] % 5 == 0):
        scored = [
            (sum(a * b for a, b in zip(vector, row[2])), *row[:2]) for row in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [row for row in scored if row[2] == label and row[1] != anchor_id][
            : config.n_positives
        ]
        for positive_rank, (positive_score, positive_id, _) in enumerate(positives, 1):
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            candidates = [
                row for row in scored if row[2] != label and low <= 100 * row[0] <= high
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                candidates[: config.n_negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                        positive_rank,
                    )
                )
    return triplets


@given(
    st.lists(st.integers(0, 13), min_size=4, max_size=4),
    st.integers(1, 4),
    st.integers(0, 99),
)
@settings(deadline=None)
def test_strassen_is_exact_for_any_shape_with_integer_overflow(shape, leaf_size, seed):
    rng = np.random.default_rng(seed)
    width = min(shape[1], shape[3])
    left, right = (
        rng.integers(-(2**63), 2**63, dims) for dims in (shape[:2], shape[2:])
    )
    assert np.array_equal(
        strassen.inner_products(left, right, leaf_size),
        left[:, :width] @ right[:, :width].T,
    )


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    depths, original_multiply = [], strassen._multiply
    monkeypatch.setattr(
        strassen,
        "_multiply",
        lambda *args: depths.append(args[2]) or original_multiply(*args),
    )
    strassen.inner_products(
        np.ones((100, 128), np.int64), np.ones((999, 128), np.int64)
    )
    assert depths.count(0) == 7 * 7


def test_merged_partial_heaps_match_global_top_k():
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 6, (4, 300))
    allowed = rng.random((4, 300)) < [[0], [0.005], [0.5], [1]]
    ids = np.arange(300)
    merged = negatives.TopKHeaps(4, 3)
    for partition in (slice(200, 300), slice(0, 7), slice(7, 200)):
        heaps = negatives.TopKHeaps(4, 3)
        heaps.offer(
            np.arange(4), scores[:, partition], ids[partition], allowed[:, partition]
        )
        merged.push(*heaps.entries())
    top_ids = [
        sorted(ids[allowed[heap]], key=lambda i: (-scores[heap, i], i))[:3]
        for heap in range(4)
    ]
    assert list(zip(*merged.entries())) == [
        (heap, i, scores[heap, i]) for heap in range(4) for i in top_ids[heap]
    ]


@pytest.mark.parametrize(
    ("mining", "tiling"),
    [
        (negatives.MiningConfig(), negatives.TilingConfig()),
        (
            negatives.MiningConfig(),
            negatives.TilingConfig(
                block_anchors=40, tile_anchors=7, tile_candidates=50
            ),
        ),
        (
            negatives.MiningConfig(2, 3, 0, 100, scale=2),
            negatives.TilingConfig(block_anchors=3),
        ),
        (
            negatives.MiningConfig(),
            negatives.TilingConfig(block_anchors=14, lane_rows=60),
        ),
    ],
)
def test_triplets_match_brute_force_with_ties_and_edge_case_rows(
    spark, monkeypatch, mining, tiling
):
    monkeypatch.setattr(negatives, "_MAX_TASKS", 23)
    rng = random.Random(1)
    shared_vector = [rng.gauss(0.2, 1) for _ in range(40)]
    vectors = (
        shared_vector if n % 3 == 0 else [rng.gauss(0.2, 1) for _ in range(40)]
        for n in range(300)
    )
    rows = [
        (n, rng.choice([0, 0, 1, 2]), vector) for n, vector in enumerate(vectors)
    ] + EDGE_CASE_VECTORS
    expected = mine_negatives_brute_force(rows, mining)
    assert to_multiset(mine_negatives(spark, rows, mining, tiling)) == to_multiset(
        expected
    )
    assert {1020, 1040, -1035} < {triplet[0] for triplet in expected}


@pytest.mark.parametrize("n_rows", [0, 10**4, 10**7, 10**10])
def test_grid_cell_size_is_bounded_for_any_row_count(n_rows):
    tiling = negatives.TilingConfig()
    n_blocks, n_lanes = tiling.grid(n_rows // 100, n_rows, slots=200)
    assert (
        n_rows // 100 <= n_blocks * tiling.block_anchors
        and n_rows <= n_lanes * tiling.lane_rows
    )


def test_score_bounds_are_inclusive(spark):
    scores = {1: 30, 2: 29, 3: 90, 4: 91}
    rows = [
        (0, 0, [1 / 256]),
        (9, 0, [100 / 256]),
        *((n, 1, [score / 256]) for n, score in scores.items()),
    ]
    triplets_df = mine_negatives(spark, rows)
    assert to_multiset(triplets_df) == to_multiset(
        [(0, 9, 1, 3, 100, 90, 1), (0, 9, 2, 1, 100, 30, 1)]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 0, [1.0]), (2, 0, [1.0])],
        [(0, 0, [1.0]), (1, 0, [-1.0]), (2, 1, [-0.5])],
    ],
)
def test_no_triplets_for_empty_input_no_anchors_or_positives_scoring_below_zero(
    spark, rows
):
    assert mine_negatives(spark, rows).count() == 0
