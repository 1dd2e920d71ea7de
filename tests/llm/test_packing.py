import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from daytide.llm import packing, queries
from daytide.llm.grouping_search import Island
from daytide.llm.tokenizing import tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, collect_rows

WORD_TOKENIZER_PATH = tokenizer_file(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER_PATH)
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def assert_pieces(actual, rows, capacity):
    expected = []
    for doc_id, text in rows:
        ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    assert sorted(
        (tuple(row[name] for name in PIECE_COLUMNS) for row in actual), key=repr
    ) == sorted(expected, key=repr)


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def generate_triplet_lengths(n_bins):
    """Generate triplets of lengths that exactly fill ``n_bins`` bins of size 1,000, a hard case for greedy packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, 260, n_bins)
    return np.concatenate([first, second, 1000 - first - second])


def test_crossover_produces_valid_packings():
    island = Island(generate_triplet_lengths(30), 1000, [0])
    recipient, donor = island.founders(4)[::3]
    for _ in range(100):
        recipient = island.crossover(recipient, donor)
        loads = np.bincount(recipient, island.lengths)
        assert loads.min() > 0 and loads.max() <= 1000


def test_genetic_search_uses_fewer_bins_than_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(60)
    n_greedy_bins = Island(lengths, 1000, [0]).founders(1)[0].max() + 1
    pieces_df = spark.createDataFrame(
        [(int(length),) for length in lengths], "length long"
    )
    actual = collect_rows(
        packing.pack_pieces(pieces_df, 1000, packing.SearchConfig(generations=400))
    )
    assert sorted(row["length"] for row in actual) == sorted(lengths)
    assert 60 <= count_sequences(actual, 1000) <= n_greedy_bins - 3


def find_min_bins(lengths, capacity, loads=()):
    """Return the optimal bin count by trying each piece in every existing bin and in a new one."""
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + lengths[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        find_min_bins(lengths[1:], capacity, new_loads)
        for new_loads in candidates
        if new_loads[-1] <= capacity
    )


def test_search_is_near_optimal_on_small_pools():
    """The search is a heuristic: it usually finds the optimal bin count and otherwise uses one extra bin."""
    config = packing.SearchConfig()
    rng = np.random.default_rng(0)
    extra_bins = []
    hard_cases = [[15, 15, 20, 20, 25, 30, 35, 40], [30, 30, 30, 30, 40, 40]]
    for lengths in (*hard_cases, *np.sort(rng.integers(15, 60, (20, 8))).tolist()):
        island = Island(np.array(lengths, np.int32), 100, [0])
        population = island.evolve(
            island.founders(config.population), config.population, config.generations
        )
        extra_bins.append(
            min(len(set(assignment)) for assignment in population)
            - find_min_bins(lengths, 100)
        )
    assert set(extra_bins) <= {0, 1} and extra_bins.count(0) >= 0.9 * len(extra_bins)


def test_packs_edge_case_rows_across_multiple_pools(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "a " * n) for n in range(60, 68)),
        *[(1, "tie")] * 40,
    ]
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, rows, clashing=True),
        WORD_TOKENIZER_PATH,
        capacity=64,
    )
    actual = collect_rows(
        packing.pack_pieces(
            pieces_df.selectExpr("*", "'own' as _row", "'old' as offset"),
            64,
            packing.SearchConfig(pool_pieces=20),
        )
    )
    assert_pieces(actual, rows, 64)
    assert count_sequences(actual, 64) <= sum(row["length"] for row in actual) / 64 + 6
    assert all(
        zlib.crc32(row["ids"]) == row["ids_crc32"] and row["_row"] == "own"
        for row in actual
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        collect_rows(
            packing.pack_pieces(
                packing.split_into_pieces(
                    create_documents_df(spark, []), WORD_TOKENIZER_PATH
                )
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.createDataFrame([(0,), (None,), (5,), (2049,)], "length long")
        )


def test_packing_is_near_optimal_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    actual = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert_pieces(
        actual,
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect(),
        2048,
    )
    assert (
        count_sequences(actual, 2048) <= sum(row["length"] for row in actual) / 2048 + 2
    )
