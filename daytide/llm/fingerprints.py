"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes triggers a chunk boundary wherever its low bits are all
set, and each chunk contributes one character to a signature. An edit changes only the characters of
the affected chunks, so the edit distance between two signatures tracks that between their texts.

A fingerprint has the format ``block size:signature:signature:signature``, with chunks averaging
one, two and four times the block size in bytes. The block size is the smallest that covers the whole
text in at most 128 chunks, so the text is never truncated.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.llm.frames import text_bytes
from daytide.llm.words import make_text_udf

MAX_CHUNKS = 128
_CONTEXT_BYTES = 7
_NUM_SIGNATURES = 3
_MIN_COMMON_SUBSTRING_LENGTH = 4
_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _rolling_hashes(text: bytes) -> np.ndarray:
    """Hash the context window ending at each byte by reading it as an integer and mixing its bits."""
    contexts = np.ndarray(len(text), "<u8", bytes(7) + text, strides=1) >> np.uint64(
        64 - 8 * _CONTEXT_BYTES
    )
    contexts *= _HASH_MULTIPLIER
    contexts ^= contexts >> np.uint64(29)
    contexts *= _HASH_MULTIPLIER
    return contexts ^ (contexts >> np.uint64(32))


def fingerprint_of(text: bytes) -> str:
    hashes = _rolling_hashes(text)
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    block_size, signatures = 2, []
    triggers = np.flatnonzero((hashes[:-1] & np.uint64(1)).astype(bool))
    while len(signatures) < _NUM_SIGNATURES:
        if len(triggers) < MAX_CHUNKS:
            chunk_hashes = np.diff(
                prefix_sums[np.concatenate([[0], triggers + 1, [len(text)]])]
            )
            signatures.append(
                _BASE64_ALPHABET[chunk_hashes * _HASH_MULTIPLIER >> np.uint64(58)]
                .tobytes()
                .decode()
                if text
                else ""
            )
        # The trigger points for twice the block size are a subset of the current ones.
        triggers = triggers[(hashes[triggers] & np.uint64(block_size)).astype(bool)]
        block_size *= 2
    return ":".join([str(block_size >> _NUM_SIGNATURES), *signatures])


def edit_distance(a: str, b: str) -> int:
    """Return the insertion/deletion distance, using the bit-parallel longest common subsequence algorithm."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(a):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(a)) - 1
    for character in b:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(b) - len(a) + 2 * unmatched.bit_count()


def compare_fingerprints(a: str, b: str) -> float:
    """Return a similarity from 0 to 1, comparing the signatures at the smallest common block size.

    Unrelated signatures share a fifth of their characters by chance, so pairs without a common substring
    of four characters (fewer if very short) score 0, as do fingerprints without a common block size.
    """
    if a == b:
        return 1.0
    signatures_a = _signatures_by_block_size(a)
    signatures_b = _signatures_by_block_size(b)
    if not (common_sizes := signatures_a.keys() & signatures_b.keys()):
        return 0.0
    a, b = signatures_a[min(common_sizes)], signatures_b[min(common_sizes)]
    min_match_length = min(
        _MIN_COMMON_SUBSTRING_LENGTH, max(2, min(len(a), len(b)) // 4)
    )
    if not any(
        a[i : i + min_match_length] in b for i in range(len(a) - min_match_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(a, b) / (len(a) + len(b))


def _signatures_by_block_size(fingerprint: str) -> dict[int, str]:
    block_size, *signatures = fingerprint.split(":")
    return {
        int(block_size) << level: signature
        for level, signature in enumerate(signatures)
    }


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a string or binary column, treating null as empty."""
    fingerprint_udf = make_text_udf(
        lambda texts: pa.array(map(fingerprint_of, texts.to_pylist()), pa.string()),
        "string",
    )
    return fingerprint_udf(F.coalesce(text.cast("binary"), F.lit(b"")))


def fingerprint_similarity(a: Column | str, b: Column | str) -> Column:
    """Apply ``compare_fingerprints`` to two fingerprint columns, returning null if either is null."""

    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            pairs = zip(left.to_pylist(), right.to_pylist())
            yield pa.array(
                [
                    None if None in pair else compare_fingerprints(*pair)
                    for pair in pairs
                ],
                pa.float64(),
            )

    return F.arrow_udf(compare, "double")(a, b)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from each document's full text.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same value
    regardless of id. Null and empty texts get ``2:::``. No shuffle is required.
    """
    return docs.withColumn("fingerprint", fingerprint(text_bytes()))
