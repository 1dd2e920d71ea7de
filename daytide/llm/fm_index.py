"""A compressed full-text index of one shard, with batched pattern search.

This is an FM-index (Ferragina and Manzini, 2000): the Burrows-Wheeler transform of the text, stored in
a wavelet tree. Matching statistics are computed by backward search, falling back to the parent LCP
interval when a match cannot be extended (Ohlebusch, Gog and Kuegel, 2010). Every step is vectorized.
"""

from __future__ import annotations

import numpy as np

from daytide.llm.words import sizes_to_offsets


class RankBitVector:
    """Packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """Counts a symbol's occurrences before a position, using space close to the sequence's entropy.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols have short
    paths. Symbols must be consecutive integers starting at 0, with at least two distinct values.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.smaller = sizes_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits = []
        splits = []
        sizes = []
        children = []
        num_nodes = 0
        while len(low):
            size = self.smaller[high] - self.smaller[low]
            split = np.clip(
                np.searchsorted(self.smaller, self.smaller[low] + size // 2),
                low + 1,
                high - 1,
            )
            goes_right = sequence >= np.repeat(split.astype(sequence.dtype), size)
            # The next level holds all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            keep_mask = np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            sequence = np.concatenate(
                [np.compress(~goes_right, sequence), np.compress(goes_right, sequence)]
            )[keep_mask]
            low = low[is_internal]
            high = high[is_internal]
            num_nodes = num_nodes + len(size)
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T
            )
            for levels, level in ((bits, goes_right), (splits, split), (sizes, size)):
                levels.append(level)
        self._bits = RankBitVector(np.concatenate(bits))
        self._split = np.concatenate(splits)
        self._start = sizes_to_offsets(np.concatenate(sizes))
        self._children = np.concatenate(children).ravel()
        self._ones_before = self._bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ranks = np.empty_like(positions)
        queries = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(queries):
            goes_right = symbols >= self._split[nodes]
            ones = (
                self._bits.rank(self._start[nodes] + positions)
                - self._ones_before[nodes]
            )
            positions = np.where(goes_right, ones, positions - ones)
            nodes = self._children[2 * nodes + goes_right]
            if len(active := np.flatnonzero(nodes >= 0)) < len(nodes):
                ranks[queries] = positions
                queries = queries[active]
                symbols = symbols[active]
                positions = positions[active]
                nodes = nodes[active]
        return ranks


class LCPArray:
    """Longest common prefix (LCP) lengths of adjacent sorted suffixes, stored in a range-minimum segment tree."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._leaves = 1 << len(lengths).bit_length()
        self._tree = np.full(
            2 * self._leaves, -1, np.min_scalar_type(-int(lengths.max()) - 1)
        )
        self._tree[self._leaves + 1 : self._leaves + len(lengths)] = lengths[1:]
        level = self._leaves
        while level := level // 2:
            self._tree[level : 2 * level] = np.minimum(
                self._tree[2 * level : 4 * level : 2],
                self._tree[2 * level + 1 : 4 * level : 2],
            )

    def enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bounds of the parent LCP interval and the length of its common prefix."""
        depth = np.maximum(
            self._tree[self._leaves + low], self._tree[self._leaves + high]
        )
        return (
            self._nearest_below(low, depth, -1),
            self._nearest_below(high, depth, 1),
            depth,
        )

    def _nearest_below(
        self, positions: np.ndarray, depth: np.ndarray, direction: int
    ) -> np.ndarray:
        near_child = int(direction < 0)
        nodes = positions + self._leaves
        ascending = np.flatnonzero(self._tree[nodes] >= depth)
        while len(ascending):
            neighbors = nodes[ascending] + direction
            nodes[ascending] = neighbors = neighbors >> ((neighbors & 1) == near_child)
            ascending = ascending[self._tree[neighbors] >= depth[ascending]]
        descending = np.flatnonzero(nodes < self._leaves)
        while len(descending):
            children = 2 * nodes[descending] + near_child
            nodes[descending] = children = children + direction * (
                self._tree[children] >= depth[descending]
            )
            descending = descending[children < self._leaves]
        return nodes - self._leaves


def build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array.

    Every passage ends with a 0 terminator. Each one sorts as a distinct symbol, so no common prefix crosses it.
    """
    is_end = text == 0
    ranks = np.where(
        is_end, np.cumsum(is_end) - 1, text.astype(np.int64) + is_end.sum() - 1
    )
    suffix_array = np.argsort(ranks)
    tied = np.arange(len(text))
    keys = ranks[suffix_array]
    rank_levels = []
    while True:
        # A suffix's rank is the start index of its group. Only groups with ties need further sorting.
        is_first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_first[:-1], tied, 0)
        )
        if not len(tied := tied[~(is_first[:-1] & is_first[1:])]):
            break
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * len(text) + ranks[suffixes + (1 << len(rank_levels))]
        rank_levels.append(ranks.astype(np.int32))
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[sort_order], keys[sort_order]

    lcp = np.zeros(len(text), np.int64)
    for level in reversed(range(len(rank_levels))):
        lcp[1:] += (
            rank_levels[level][suffix_array[1:] + lcp[1:]]
            == rank_levels[level][suffix_array[:-1] + lcp[1:]]
        ) << level
    return suffix_array, lcp


class FMIndex:
    """An index of 0-terminated passages whose symbols are consecutive integers starting at 1.

    ``is_duplicated`` marks the positions of passages that represent two or more copies.
    """

    def __init__(self, text: np.ndarray, is_duplicated: np.ndarray) -> None:
        suffix_array, lcp = build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._prefixes = LCPArray(lcp)
        self._doubled = RankBitVector(is_duplicated[suffix_array])

    def matching_statistics(
        self, patterns: np.ndarray, min_count: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match from each position that occurs at least ``min_count`` times.

        ``patterns`` is encoded like the indexed text. All its passages are scanned together, right to left.
        """
        statistics = np.zeros(len(patterns), np.int32)
        positions = np.flatnonzero(patterns == 0) - 1
        low = np.zeros_like(positions)
        high = np.full_like(positions, self.size)
        length = np.zeros_like(positions)
        while len(active := np.flatnonzero(patterns[positions] != 0)):
            positions = positions[active]
            low = low[active]
            high = high[active]
            length = length[active]
            symbols = np.tile(patterns[positions], 2)
            bounds = self._transform.smaller[symbols] + self._transform.rank(
                symbols, np.concatenate([low, high])
            )
            (new_low, new_high), weighted = bounds.reshape(2, -1), (
                bounds + self._doubled.rank(bounds)
            ).reshape(2, -1)
            can_extend = weighted[1] - weighted[0] >= min_count
            to_retry = np.flatnonzero(~can_extend & (length > 0))
            low = np.where(can_extend, new_low, low)
            high = np.where(can_extend, new_high, high)
            length = length + can_extend
            statistics[positions] = length
            positions -= 1
            positions[to_retry] += 1
            low[to_retry], high[to_retry], length[to_retry] = self._prefixes.enclosing(
                low[to_retry], high[to_retry]
            )
        return statistics
