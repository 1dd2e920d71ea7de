"""Executor-side helpers that split Arrow text batches into size-bounded slices and expose them as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``slice_bytes`` bytes each. An oversized text is never split."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a non-null binary column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded slices of a DataFrame with a binary ``text`` column.

    ``func`` returns a dict of output columns, which may hold any number of rows.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]))

    return df.mapInArrow(apply, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``target_rows`` rows each, never splitting a key across batches."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        while len(buffered) > target_rows:
            keys = buffered[key].to_numpy()
            if (
                split_index := int(
                    np.searchsorted(keys, keys[target_rows - 1], "right")
                )
            ) == len(keys):
                break
            yield buffered[:split_index]
            buffered = buffered[split_index:]
    if buffered is not None and len(buffered):
        yield buffered


def take_keys(
    batch: pa.RecordBatch, indices: np.ndarray | list[int]
) -> dict[str, pa.Array]:
    """Return the document key columns (``id`` and ``digest``) at the given row indices."""
    indices = pa.array(indices, pa.int64())
    return {"id": batch["id"].take(indices), "digest": batch["digest"].take(indices)}


def make_struct_array(**fields: object) -> pa.StructArray:
    arrays = [
        value if isinstance(value, pa.Array) else pa.array(value)
        for value in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, names=list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` consecutive values."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


class Words:
    """Whitespace-tokenized texts as a flat array of words. Text i spans ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        tokens = token_lists.flatten().view(pa.binary())
        is_word = pc.binary_length(tokens).to_numpy() > 0
        self.values = tokens if is_word.all() else tokens.filter(is_word)
        self.bounds = sizes_to_offsets(is_word)[
            sizes_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        self.counts = np.diff(self.bounds)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words, assigning one integer ID per distinct word."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every window of ``size`` words within a single text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix, assigning one integer ID per distinct row."""
    width = matrix.shape[1] * matrix.itemsize
    packed = pa.Array.from_buffers(
        pa.binary(width),
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix))],
    )
    return packed.dictionary_encode().indices.to_numpy()


def interval_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking positions covered by any ``[start, stop)`` interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
