"""Byte-level BPE encoding and decoding, with long texts encoded by tree concatenation.

A long text is recursively split at its midpoint, regardless of word boundaries, into short leaves
that are encoded by separate tasks. Adjacent encodings are then merged pairwise up the tree: a window
around the boundary is re-encoded, doubling in size until it shares a token with each side.

The result is exact. A sequence is the BPE encoding of its text if every adjacent token pair is, and
pre-tokenizer splits depend only on nearby characters. Two encodings with the same token at the same
offset, far enough from where either was truncated, can therefore be spliced at that token.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.llm.frames import text_bytes
from daytide.llm.tokenizing import (
    BroadcastTokenizer,
    WordCachingTokenizer,
    to_id_lists,
    concat_ids,
)
from daytide.llm.words import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
)

_INITIAL_WINDOW_TOKENS = 64
_CONTEXT_BYTES = 24
_ROWS_PER_BATCH = 256
_SLICE_BYTES = 2 << 20


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class ByteLevelCodec(WordCachingTokenizer):
    """A byte-level tokenizer with a lookup table from token ids to bytes."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        char_to_byte = _build_char_to_byte_map()
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self.library.get_added_tokens_decoder().items()
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
            if token_id not in added_tokens
        }
        id_to_bytes |= added_tokens
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._sizes = np.array([len(token) for token in tokens])
        self._starts_character = np.array(
            [not token or token[0] & 0xC0 != 0x80 for token in tokens]
        )
        self._margin = _CONTEXT_BYTES + max(map(len, added_tokens.values()), default=0)

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode ids to strings. As in ``tokenizers``, unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        data, byte_offsets = flatten_bytes(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        texts = unflatten_bytes(data, byte_offsets[row_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def concatenate(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive leaves into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        midpoint = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:midpoint]), self.concatenate(leaves[midpoint:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        window_radius = _INITIAL_WINDOW_TOKENS
        while True:
            start = max(len(left) - window_radius, 0)
            stop = min(window_radius, len(right))
            while start > 0 and not self._starts_character[left[start]]:
                start -= 1
            while stop < len(right) and not self._starts_character[right[stop]]:
                stop += 1
            boundary_ids = np.concatenate([left[start:], right[:stop]])
            window_ids = self.encode(
                self.decode(boundary_ids, np.array([0, len(boundary_ids)]))
            )[0]
            # A window that covers an entire side replaces it, so that side needs no matching token.
            left_match = self._agreement(left[start:], window_ids) if start else (0, 0)
            right_match = (
                self._agreement(right[:stop][::-1], window_ids[::-1])
                if stop < len(right)
                else (0, 0)
            )
            if left_match and right_match:
                middle_ids = window_ids[
                    left_match[1] : len(window_ids) - right_match[1]
                ]
                return np.concatenate(
                    [
                        left[: start + left_match[0]],
                        middle_ids,
                        right[stop - right_match[0] :],
                    ]
                )
            window_radius *= 2

    def _agreement(
        self, side_ids: np.ndarray, window_ids: np.ndarray
    ) -> tuple[int, int] | None:
        """Return each encoding's index of the first token they share at the same byte offset, or None.

        Both must start at the same position. Tokens too close to either end of ``side_ids`` are ignored.
        """
        side_offsets = sizes_to_offsets(self._sizes[side_ids])
        window_offsets = sizes_to_offsets(self._sizes[window_ids])
        common_offsets, side_idx, window_idx = np.intersect1d(
            side_offsets[:-1],
            window_offsets[:-1],
            assume_unique=True,
            return_indices=True,
        )
        is_interior = (common_offsets >= self._margin) & (
            side_offsets[side_idx + 1] <= side_offsets[-1] - self._margin
        )
        matches = np.flatnonzero(
            is_interior & (side_ids[side_idx] == window_ids[window_idx])
        )
        return (side_idx[matches[0]], window_idx[matches[0]]) if len(matches) else None


def bisect_text(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively bisect text at UTF-8 character boundaries until no leaf exceeds ``leaf_bytes``."""
    if len(text) <= leaf_bytes:
        return [text]
    midpoint = len(text) // 2
    for _ in range(3):
        midpoint -= text[midpoint] & 0xC0 == 0x80
    return bisect_text(text[:midpoint], leaf_bytes) + bisect_text(
        text[midpoint:], leaf_bytes
    )


def encode_texts(
    docs: DataFrame, tokenizer_path: str, leaf_bytes: int = 32_768, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, plus the ``decoded`` text if ``decode`` is set.

    The ids match the ``tokenizers`` library's output without added special tokens. Texts of at most
    ``leaf_bytes`` are encoded as a single leaf in their input partition; longer ones require a shuffle.
    Null or empty texts produce no tokens and decode to an empty string. Null document ids and
    duplicate rows are preserved. No other columns are read or returned.
    """
    if leaf_bytes < 8:
        raise ValueError("leaf_bytes must be at least 8")
    broadcast_codec = _broadcast_codec(docs, tokenizer_path)
    output_schema = "doc_id long, ids array<int>" + ", decoded string" * decode

    def build_output(
        doc_ids: pa.Array, ids: np.ndarray, row_offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        decoded = (
            {"decoded": broadcast_codec.load().decode(ids, row_offsets)}
            if decode
            else {}
        )
        return {"doc_id": doc_ids, "ids": to_id_lists(ids, row_offsets), **decoded}

    def encode_short_texts(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return build_output(
            batch["doc_id"], *broadcast_codec.load().encode(batch["text"])
        )

    def split_into_leaves(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        doc_leaves = [
            bisect_text(text, leaf_bytes) for text in batch["text"].to_pylist()
        ]
        doc_keys = batch.select(["doc_id", "digest"]).take(
            np.repeat(np.arange(len(doc_leaves)), list(map(len, doc_leaves)))
        )
        leaf_indices = pa.array(
            [index for leaves in doc_leaves for index in range(len(leaves))], pa.int32()
        )
        leaf_texts = pa.array(
            [leaf for leaves in doc_leaves for leaf in leaves], pa.binary()
        )
        return {
            "doc_id": doc_keys["doc_id"],
            "digest": doc_keys["digest"],
            "leaf": leaf_indices,
            "text": leaf_texts,
        }

    def encode_leaves(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, row_offsets = broadcast_codec.load().encode(batch["text"])
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "digest", "leaf", "copies")
        }
        return {
            **passthrough_columns,
            "ids": unflatten_bytes(ids.view(np.uint8), 4 * row_offsets),
        }

    def merge_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, leaves in enumerate(batch["leaves"]):
                leaf_encodings = [
                    np.frombuffer(ids, "<u4")
                    for ids in leaves.values.field("ids").to_pylist()
                ]
                output_row = build_output(
                    batch["doc_id"][row_idx : row_idx + 1],
                    *concat_ids([broadcast_codec.load().concatenate(leaf_encodings)]),
                )
                yield from [pa.RecordBatch.from_pydict(output_row)] * batch["copies"][
                    row_idx
                ].as_py()

    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    is_long = F.length("text") > leaf_bytes
    long_texts_df = texts_df.filter(is_long).withColumn("digest", F.xxhash64("text"))
    leaves_df = map_texts(
        long_texts_df,
        split_into_leaves,
        "doc_id long, digest long, leaf int, text binary",
    )
    distinct_leaves_df = leaves_df.groupBy(leaves_df.columns).agg(
        F.count("*").alias("copies")
    )
    encoded_leaves_df = map_texts(
        distinct_leaves_df,
        encode_leaves,
        "doc_id long, digest long, leaf int, copies long, ids binary",
        _SLICE_BYTES,
    )
    grouped_leaves_df = encoded_leaves_df.groupBy("doc_id", "digest", "copies").agg(
        F.sort_array(F.collect_list(F.struct("leaf", "ids"))).alias("leaves")
    )
    return map_texts(
        texts_df.filter(~is_long), encode_short_texts, output_schema, _SLICE_BYTES
    ).unionAll(grouped_leaves_df.mapInArrow(merge_leaves, output_schema))


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ``ids`` array into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    broadcast_codec = _broadcast_codec(encoded_df, tokenizer_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _ROWS_PER_BATCH):
                chunk = id_lists[start : start + _ROWS_PER_BATCH]
                ids = chunk.flatten().fill_null(-1).to_numpy().astype("<u4")
                yield broadcast_codec.load().decode(
                    ids, sizes_to_offsets(chunk.value_lengths().fill_null(0).to_numpy())
                )

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col("ids").cast("array<int>"))
    )


def _broadcast_codec(df: DataFrame, path: str) -> BroadcastTokenizer:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_supported_options = (
        not config["normalizer"]
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
    )
    if (
        config["model"].get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE that leaves its text unchanged"
        )
    return BroadcastTokenizer(df.sparkSession, path, ByteLevelCodec)
