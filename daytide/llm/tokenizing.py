"""Run a Hugging Face ``tokenizers`` model in Spark tasks, caching the token ids of each word."""

from __future__ import annotations

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daytide.llm.words import unflatten_bytes, flatten_bytes, sizes_to_offsets

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_BATCH = 4_096
_PROBE_TEXT = "It's 12 o'clock,  isn't it? \n Ça va (très) bien . x\ty z.\nSee a.com,and so.\n\nOn"

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split text into words.

    Splits fall before a word's leading space, before a comma or period that follows a letter, and
    on both sides of an isolated newline.
    """
    inner = data[1:-1]
    spaces = np.flatnonzero(inner == ord(" ")) + 1
    punctuation = np.flatnonzero((inner == ord(",")) | (inner == ord("."))) + 1
    newlines = np.flatnonzero(inner == ord("\n")) + 1
    newlines = newlines[
        _IS_NON_SPACE_BYTE[data[newlines - 1]]
        & (data[newlines - 1] < 0x80)
        & _IS_NON_SPACE_BYTE[data[newlines + 1]]
    ]
    after_letter = (data[punctuation - 1] | 32) - np.uint8(ord("a")) < 26
    return np.concatenate(
        [
            spaces[_IS_NON_SPACE_BYTE[data[spaces + 1]]],
            punctuation[after_letter],
            newlines,
            newlines + 1,
        ]
    )


class WordCachingTokenizer:
    """Produces the same ids as the underlying tokenizer, without special tokens, truncation or padding.

    Most tokenizers never merge across word boundaries, so texts are split into words and each distinct
    word is encoded once. If splitting changes the encoding of a probe text, whole texts are encoded instead.
    """

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._by_word = not any(
            set(token.content) & set(" ,.\n")
            for token in self.library.get_added_tokens_decoder().values()
        )
        expected_ids = self.library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word &= (
            self.encode(pa.array([_PROBE_TEXT.encode()]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_find_word_boundaries(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, offsets = flatten_bytes(encoded.take(words.indices))
        return ids.view("<u4"), offsets[np.searchsorted(boundaries, text_offsets)] // 4

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(self._known) - _MAX_CACHED_WORDS * 9 // 10):
                self._known.popitem()
        encoded = list(map(self._known.get, words))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for offset in range(0, len(cache_misses), _WORDS_PER_BATCH):
            indices = cache_misses[offset : offset + _WORDS_PER_BATCH]
            texts = [words[idx].decode(errors="replace") for idx in indices]
            for idx, encoding in zip(
                indices, self.library.encode_batch_fast(texts, add_special_tokens=False)
            ):
                encoded[idx] = array("I", encoding.ids).tobytes()
                if len(words[idx]) <= _MAX_CACHED_WORD_BYTES:
                    self._known[words[idx]] = encoded[idx]
        return encoded


class BroadcastTokenizer:
    """Broadcasts a tokenizer file so that executors need no local copy. Each worker loads it once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kind: type[WordCachingTokenizer] = WordCachingTokenizer,
    ) -> None:
        self._kind = kind
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def load(self) -> WordCachingTokenizer:
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            # Each task has one core; Spark handles the parallelism.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["tokenizer"] = self._kind(worker_state["definition"])
        return worker_state["tokenizer"]


def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))
    )


def concat_ids(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.empty(0, "<u4"), *sequences]), sizes_to_offsets(
        [len(ids) for ids in sequences]
    )
