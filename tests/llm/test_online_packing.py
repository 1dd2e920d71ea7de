import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytide.llm import queries
from daytide.llm.online_packing import (
    Packer,
    Piece,
    WindowConfig,
    assemble_sequences,
    pack_online,
)
from daytide.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_rows,
)

BYTE_TOKENIZER_PATH = tokenizer_file(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_TOKENIZER_PATH)


def encode_with_eos(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def assert_sequences_filled(pieces, config):
    """Assert that sequences are contiguous from offset 0, fit the capacity, and at most one exceeds ``max_padding``."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == end_offsets[piece["sequence_id"]] and piece["length"] > 0
        )
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert all(end <= config.capacity for end in end_offsets.values())
    assert (
        sum(end < config.capacity - config.max_padding for end in end_offsets.values())
        <= 1
    )


def pack_lengths(lengths, config):
    packer = Packer(config, 0)
    for doc_id, length in enumerate(lengths):
        packer.add(Piece(doc_id, length, 0, np.arange(length, dtype="<u4").tobytes()))
    return packer


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = pack_lengths([5, 7, 2, 6], WindowConfig(10, n_open=2, max_padding=10))
    assert [(row["doc_id"], row["offset"]) for row in packer.take().to_pylist()] == [
        (1, 0),
        (2, 7),
    ]
    packer.hand_on()
    assert sorted(packer.take()["doc_id"].to_pylist()) == [0, 3]


@given(st.lists(st.integers(1, 11), max_size=60), st.integers(1, 5))
def test_matches_bounded_best_fit_without_padding_limit(lengths, n_open):
    loads, emitted = [], []
    for length in lengths:
        candidate_loads = [load for load in loads if load + length <= 12]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        elif len(loads) == n_open:
            emitted.append(loads.pop(loads.index(max(loads))))
        load = max(candidate_loads, default=0) + length
        (emitted if load == 12 else loads).append(load)
    actual_loads = Counter()
    for row in (
        pack_lengths(lengths, WindowConfig(12, n_open, max_padding=12))
        .take()
        .to_pylist()
    ):
        assert row["length"] == row["doc_tokens"]
        actual_loads[row["sequence_id"]] += row["length"]
    assert list(actual_loads.values()) == emitted


@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 5), st.integers(0, 12))
def test_each_token_is_packed_exactly_once_for_any_config(lengths, n_open, max_padding):
    packer = pack_lengths(lengths, config := WindowConfig(12, n_open, max_padding))
    pieces = packer.take().to_pylist()
    assert sum(lengths) - sum(piece["length"] for piece in pieces) < 12 * n_open
    packer.finish()
    assert_sequences_filled(pieces := pieces + packer.take().to_pylist(), config)
    pieces.sort(key=lambda piece: (piece["doc_id"], piece["start"]))
    ids = np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4")
    assert ids.tolist() == [i for length in lengths for i in range(length)]


@pytest.mark.parametrize(
    "windows", [WindowConfig(), WindowConfig(96, n_open=3, max_padding=0, fan_in=2)]
)
def test_packs_edge_case_rows_losslessly_and_merges_partial_sequences_across_levels(
    spark, windows
):
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n, random.Random(n).randint(1, 90))) for n in range(150)
    ]
    pieces = collect_rows(
        pack_online(
            create_documents_df(spark, rows, clashing=True).repartition(7),
            BYTE_TOKENIZER_PATH,
            windows,
        )
    )
    assert_sequences_filled(pieces, windows)
    assert all(zlib.crc32(piece["ids"]) == piece["ids_crc32"] for piece in pieces)
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    encoded = [(doc_id, encode_with_eos(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_online(create_documents_df(spark, []), BYTE_TOKENIZER_PATH)
        .select("sequence_id", "ids")
        .count()
        == 0
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    placements = [(0, 2, [3]), (0, 0, [1, 2]), (1, 0, [4, 5, 6, 7])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in placements
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    actual = collect_rows(
        assemble_sequences(pieces_df, capacity=6, pad_id=9).orderBy("sequence_id")
    )
    assert [
        (row["offsets"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ] == [
        ([0, 2], [1, 2, 3, 9, 9, 9]),
        ([0], [4, 5, 6, 7]),
    ]


def test_query_covers_every_sample_document(spark, data_dir):
    pieces = collect_rows(
        queries.streamed_pieces(spark, str(data_dir / "sf0.001")).orderBy(
            "doc_id", "start"
        )
    )
    ids_by_doc = {
        row["doc_id"]: encode_with_eos(row["text"])
        for row in collect_rows(queries.read_documents(spark, data_dir / "sf0.001"))
    }
    assert_sequences_filled(pieces, WindowConfig())
    token_counts = Counter()
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][token_counts[piece["doc_id"]] :][
            : piece["length"]
        ]
        assert (piece["start"], piece["ids_crc32"]) == (
            token_counts[piece["doc_id"]],
            zlib.crc32(np.array(expected_ids, "<u4")),
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
