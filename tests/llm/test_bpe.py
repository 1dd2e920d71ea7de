import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytide.llm import bpe, queries, tokenizing
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_rows,
)

BYTES, WORDS = map(
    tokenizing.tokenizer_file, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
)
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTES)
CODEC = bpe.ByteLevelCodec(Path(BYTES).read_text())
WORD_CACHING_TOKENIZER = tokenizing.WordCachingTokenizer(Path(WORDS).read_text())

FRAGMENTS = [
    *"a1.,'é語😀Σ \n\t\u00a0\u2003\u0301\x1c\x85",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|end",
    "==",
]
TEXTS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 333])),
    max_size=60,
).map(lambda runs: "".join(fragment * repeats for fragment, repeats in runs))


def get_reference_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.sampled_from([8, 50, 300, 1000]))
def test_concatenated_chunks_match_full_text_encoding(text, leaf_bytes):
    encoded_chunks = [
        CODEC.encode(pa.array([chunk]))[0]
        for chunk in bpe.bisect_text(text.encode(), leaf_bytes)
    ]
    assert CODEC.concatenate(encoded_chunks).tolist() == get_reference_ids(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_word_cache_preserves_token_ids(texts):
    for tokenizer in (CODEC, WORD_CACHING_TOKENIZER):
        ids, offsets = tokenizer.encode(pa.array([text.encode() for text in texts]))
        expected = [
            tokenizer.library.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_concatenating_prose_reencodes_only_small_boundary_windows(monkeypatch):
    text = generate_text(1, 5000)
    encoded_chunks = [
        CODEC.encode(pa.array([chunk]))[0]
        for chunk in bpe.bisect_text(text.encode(), 4096)
    ]
    original_encode, input_sizes = CODEC.encode, []
    monkeypatch.setattr(
        CODEC,
        "encode",
        lambda texts: (input_sizes.append(texts.nbytes), original_encode(texts))[1],
    )
    assert CODEC.concatenate(encoded_chunks).tolist() == get_reference_ids(text)
    assert len(input_sizes) == len(encoded_chunks) - 1 and max(input_sizes) < 600


@pytest.mark.parametrize("leaf_bytes", [100, 32_768])
def test_edge_case_rows_round_trip(spark, leaf_bytes):
    rows = [*EDGE_CASE_ROWS, (1, "a" * 40_001), (2, "語" * 15_000)]
    actual = collect_rows(
        bpe.encode_texts(
            create_documents_df(spark, rows, clashing=True),
            BYTES,
            leaf_bytes,
            decode=True,
        )
    )
    expected = [(doc_id, get_reference_ids(text), text or "") for doc_id, text in rows]
    assert sorted((tuple(row.values()) for row in actual), key=repr) == sorted(
        expected, key=repr
    )


def test_decoding_matches_reference_tokenizer(spark):
    id_lists = [
        [],
        [50256, 13],
        get_reference_ids("😀")[:1],
        [40, 99_999, 41],
        None,
        [40, None, -5],
    ]
    actual = collect_rows(
        bpe.decode_ids(
            spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>"), BYTES
        )
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        for ids in [*id_lists[:4], [], [40]]
    ]
    assert [row["decoded"] for row in actual] == expected


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert collect_rows(bpe.encode_texts(create_documents_df(spark, []), BYTES)) == []
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(create_documents_df(spark, []), WORDS)


def test_sample_data_checksums_match_reference(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    expected = {}
    for doc in collect_rows(queries.read_documents(spark, folder)):
        ids = get_reference_ids(doc["text"])
        expected[doc["doc_id"]] = [
            len(ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (",".join(map(str, ids)), doc["text"])
            ),
        ]
    assert {
        doc_id: rest
        for doc_id, *rest in queries.token_round_trips(spark, folder).collect()
    } == expected
