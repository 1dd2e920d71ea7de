"""Shingling and one-permutation MinHash sketches with optimal densification.

A single hash partitions a set's shingles into bins, and each bin keeps its minimum (Li, Owen and Zhang, 2012).
Each empty bin probes the others in its own random order and copies the first non-empty one
(Shrivastava, 2017). Each bin is then truncated to one byte, so a band of eight bins is one 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytide.llm.words import Words, ngram_hashes, mix64, concat_ranges, factorize_rows

BINS_PER_BAND = 8
_EMPTY_BIN = np.iinfo(np.uint64).max


def extract_shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased n-grams of ``shingle_size`` words. A shorter text is one shingle."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))


def hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's shingles, as defined by :func:`extract_shingles`."""
    words = Words(pc.ascii_lower(texts.view(pa.string())))
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, shingle_size)
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if stop - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield ngram_hashes(word_hashes[start:stop], max(stop - start, 1))


def factorize_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text's distinct shingles as collision-free ids. Return the flattened ids and per-text offsets."""
    words = Words(pc.ascii_lower(texts.view(pa.string())))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    positions = concat_ranges(words.bounds[:-1], counts)[:, None] + np.arange(
        shingle_size
    )
    ngrams = np.where(
        positions < words.bounds[text_indices + 1, None],
        words.ids().take(positions, mode="clip"),
        -1,
    )
    packed_keys = np.sort(text_indices << 32 | factorize_rows(ngrams))
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return packed_keys & 0xFFFFFFFF, np.searchsorted(
        packed_keys >> 32, np.arange(len(texts) + 1)
    )


class Sketcher:
    def __init__(self, bands: int, seed: int = 0) -> None:
        self.bins = bands * BINS_PER_BAND
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(_EMPTY_BIN, size=self.bins, dtype=np.uint64)
        # Entry [j, i] is rank * bins + j, where rank is j's position in bin i's probe order (itself first).
        priorities = rng.random((self.bins, self.bins))
        np.fill_diagonal(priorities, -1)
        probe_ranks = priorities.argsort(axis=0).argsort(axis=0)
        self._tries = (probe_ranks * self.bins + np.arange(self.bins)[:, None]).astype(
            np.uint32
        )

    def sketch(self, hashes: np.ndarray) -> bytes:
        """Return a sketch with one byte per bin. ``hashes`` must be non-empty and sorted in ascending order."""
        bins = (
            (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).astype(np.intp)
        is_bin_min = np.concatenate([[True], bins[1:] != bins[:-1]])
        non_empty_bins = bins[is_bin_min]
        min_hashes = np.zeros(self.bins, np.uint64)
        min_hashes[non_empty_bins] = hashes[is_bin_min]
        source_bins = self._tries[non_empty_bins].min(axis=0) % self.bins
        return mix64(min_hashes[source_bins] ^ self._salts).astype(np.uint8).tobytes()
