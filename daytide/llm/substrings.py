"""Exact substring deduplication: remove passages repeated in a corpus, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so the corpus is sharded by
content. Each word window is anchored by its smallest n-gram hash (its minimizer), so equal windows
have equal anchors. Consecutive windows with the same anchor form a passage, and all passages with
that anchor are routed to one shard. There they are indexed and queried against the index, and matching
statistics of at least the window length mark the repeats. Words are compared by value, not by hash.

A passage whose anchor occurs only once in the corpus cannot repeat and is pruned before the shuffle.
Identical passages are deduplicated and counted before routing. A hot anchor, one with thousands of
distinct passages, is partitioned by window instead, so shard size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.llm.fm_index import FMIndex
from daytide.llm.frames import (
    KEY,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
    salted_join,
    stored,
    stores_result,
    text_bytes,
    with_struct_fields,
)
from daytide.llm.words import (
    Words,
    interval_mask,
    ngram_hashes,
    take_keys,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_key,
)

_ANCHOR_SCHEMA = (
    f"{KEY_SCHEMA}, anchor long, start int, n_windows int, echoes boolean, shape int"
)
_PASSAGE_SCHEMA = f"{KEY_SCHEMA}, start int, route long, passage binary, words binary"
_REPEAT_SCHEMA = "passage binary, starts array<int>, stops array<int>"


@stores_result
def repeated_spans(
    docs: DataFrame,
    window: int = 35,
    shard_words: int = 400_000,
    shape_sampling: int = 16,
) -> DataFrame:
    """Return the repeated word ``spans``, as ``[start, stop)``, for each document key with a repeated window.

    Spans may overlap. ``shard_words`` limits index size and therefore task memory. An anchor is treated
    as hot from about 300 times ``shape_sampling`` distinct passages. Neither setting changes the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_keyed_texts(docs)
    runs = _runs_of_repeated_anchors(texts, window, shape_sampling)
    passages = stored(
        map_texts(
            texts.join(runs, list(KEY)),
            lambda batch: _extract_passages(batch, window),
            _PASSAGE_SCHEMA,
        ),
        "passages",
    )

    distinct_passages = passages.groupBy("route", "passage", "words").agg(
        (F.count("*") > 1).alias("doubled")
    )
    shards = distinct_passages.repartition("route").sortWithinPartitions("route")
    repeats = stored(
        shards.mapInArrow(
            lambda batches: _find_repeated_spans(batches, window, shard_words),
            _REPEAT_SCHEMA,
        ),
        "repeats",
    )

    matches = salted_join(
        passages.select(*KEY, "start", "passage"), repeats, ["passage"], (*KEY, "start")
    )
    intervals = matches.select(*KEY, "start", F.inline(F.arrays_zip("starts", "stops")))
    span = F.struct(
        (F.col("start") + F.col("starts")).alias("start"),
        (F.col("start") + F.col("stops")).alias("stop"),
    )
    return intervals.groupBy(*KEY).agg(F.collect_set(span).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 35, **search: int) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``clean_text``, the text with repeated passages removed.

    A word is removed if any window covering it also occurs at another position, in the same or another
    document, so no occurrence is kept. Duplicate rows count as repeats of each other. Whitespace after a
    removed word is also removed; everything else is unchanged. Null text stays null and has no words, and
    text shorter than one window is left intact. Input columns that share a name with an output column
    are overwritten. ``search`` is forwarded to ``repeated_spans``.
    """
    joined, repeats_col = join_on_document_key(
        docs, repeated_spans(docs, window, **search)
    )
    return with_struct_fields(
        joined, _remove_spans_column(F.col(repeats_col)["spans"])
    ).drop(repeats_col)


@stores_result
def _runs_of_repeated_anchors(
    texts: DataFrame, window: int, shape_sampling: int
) -> DataFrame:
    """Return each document key's ``runs`` of windows with a repeated anchor, flagging hot anchors as ``crowded``."""
    anchors = stored(
        map_texts(
            texts,
            lambda batch: _extract_anchors(batch, window, shape_sampling),
            _ANCHOR_SCHEMA,
        ),
        "anchors",
    )
    # Cardinality sketch: each sampled passage fingerprint (``shape``) sets one of 64 bits,
    # so the bitmap saturates only for anchors with thousands of distinct passages.
    bitmap = F.bit_or(
        F.when(F.col("shape") < 64, F.expr("shiftleft(1L, shape)")).otherwise(0)
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum(1 + F.col("echoes").cast("int")).alias("count"),
        (bitmap == -1).alias("crowded"),
    )
    repeated_anchors = anchor_stats.filter(F.col("count") > 1).drop("count")
    runs = salted_join(
        anchors.drop("echoes", "shape"), repeated_anchors, ["anchor"], (*KEY, "start")
    )
    return runs.groupBy(*KEY).agg(
        F.collect_set(F.struct("anchor", "start", "n_windows", "crowded")).alias("runs")
    )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span < size:
        shift = min(span, size - span)
        values = np.minimum(values[:-shift], values[shift:])
        span = span + shift
    return values


def _extract_anchors(
    batch: pa.RecordBatch, window: int, shape_sampling: int
) -> dict[str, object]:
    """Return runs of windows that share an anchor. Runs in periodic text are split to keep passages short."""
    words = Words(batch["text"])
    ngram_size = -(-window // 3)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    ngrams_per_window = window - ngram_size + 1
    starts, doc_idx = words.windows(window)
    minimizers = _sliding_minimum(hashes, ngrams_per_window)[starts]

    window_idx = np.arange(len(starts))
    is_new_run = np.ones(len(starts), bool)
    is_new_run[1:] = (minimizers[1:] != minimizers[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    run_starts = np.flatnonzero(
        (window_idx - np.maximum.accumulate(window_idx * is_new_run))
        % ngrams_per_window
        == 0
    )
    anchors = minimizers[run_starts]
    starts = starts[run_starts]
    doc_idx = doc_idx[run_starts]
    counts = np.diff(run_starts, append=len(window_idx))

    # Two windows in the same run can be equal only if the anchor occurs twice within that run.
    sorted_hashes = np.sort(hashes)
    is_repeated = (
        sorted_hashes.take(np.searchsorted(sorted_hashes, anchors) + 1, mode="wrap")
        == anchors
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    fingerprints = (
        prefix_sums[starts + counts + ngrams_per_window - 1] - prefix_sums[starts]
    ) % np.uint64(64 * shape_sampling)
    return {
        **take_keys(batch, doc_idx),
        "anchor": anchors.view(np.int64),
        "start": (starts - words.bounds[doc_idx]).astype(np.int32),
        "n_windows": counts.astype(np.int32),
        "echoes": is_repeated,
        "shape": np.minimum(fingerprints, 64).astype(np.int32),
    }


def _extract_passages(batch: pa.RecordBatch, window: int) -> dict[str, object]:
    """Return one passage per run, or one per window for hot anchors, each with its partition key."""
    runs = batch["runs"].flatten()
    anchors, starts, counts, is_hot = (
        field.to_numpy(zero_copy_only=False) for field in runs.flatten()
    )
    doc_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths().to_numpy())
    n_passages = np.where(is_hot, counts, 1)
    starts, sizes = concat_ranges(starts, n_passages), np.repeat(
        np.where(is_hot, 1, counts) + window - 1, n_passages
    )
    doc_idx, anchors, is_hot = (
        np.repeat(values, n_passages) for values in (doc_idx, anchors, is_hot)
    )

    words = [text.split() for text in batch["text"].to_pylist()]
    passages = [
        b" ".join(words[row][start:stop])
        for row, start, stop in zip(
            doc_idx.tolist(), starts.tolist(), (starts + sizes).tolist()
        )
    ]
    digests = [xxhash.xxh3_128_digest(passage) for passage in passages]
    return {
        **take_keys(batch, doc_idx),
        "start": starts.astype(np.int32),
        "route": np.where(
            is_hot, np.frombuffer(b"".join(digests), np.int64)[::2], anchors
        ),
        "passage": pa.array(digests, pa.binary()),
        "words": pa.array(passages, pa.binary()),
    }


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch], window: int, shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard and query it with its own passages. Each matches itself, so a repeat needs two matches."""
    for shard in rebatch_by_key(
        batches, "route", max(1, shard_words // (3 * window // 2))
    ):
        words = Words(shard["words"])
        text = np.insert(words.ids() + 1, words.bounds[1:], 0)
        is_duplicate = np.repeat(
            shard["doubled"].to_numpy(zero_copy_only=False), words.counts + 1
        )
        match_lengths = FMIndex(text, is_duplicate).matching_statistics(
            text, min_count=2
        )

        matches = np.flatnonzero(match_lengths >= window)
        edges = np.flatnonzero(
            np.diff(
                interval_mask(len(text), matches, matches + match_lengths[matches]),
                prepend=False,
            )
        )
        passage_offsets = sizes_to_offsets(words.counts + 1)
        passage_idx = np.searchsorted(passage_offsets, edges[::2], "right") - 1
        matched_rows, counts = np.unique(passage_idx, return_counts=True)
        offsets = sizes_to_offsets(counts).astype(np.int32)
        endpoints = [
            pa.ListArray.from_arrays(
                offsets,
                (edges[side::2] - passage_offsets[passage_idx]).astype(np.int32),
            )
            for side in (0, 1)
        ]
        yield pa.record_batch(
            [shard["passage"].take(matched_rows), *endpoints],
            names=["passage", "starts", "stops"],
        )


def _remove_spans_column(spans: Column) -> Column:
    def clean_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for offset in range(0, len(texts), 256):
                rows = zip(
                    texts[offset : offset + 256].to_pylist(),
                    span_lists[offset : offset + 256],
                )
                n_words, n_removed, clean_texts = zip(
                    *(_remove_spans(text, spans.values) for text, spans in rows)
                )
                fields = [
                    pa.array(n_words),
                    pa.array(n_removed),
                    pa.array(clean_texts, pa.binary()).view(pa.string()),
                ]
                yield pa.StructArray.from_arrays(
                    fields, names=["n_words", "n_removed", "clean_text"]
                )

    text = F.when(F.col("text").isNotNull(), text_bytes())
    return F.arrow_udf(
        clean_batches, "n_words long, n_removed long, clean_text string"
    ).asNondeterministic()(text, spans)


def _remove_spans(
    text: bytes | None, spans: pa.StructArray | None
) -> tuple[int, int, bytes | None]:
    if spans is None:
        return len((text or b"").split()), 0, text
    data = np.frombuffer(text, np.uint8)
    is_non_space = (data != 0x20) & (data - np.uint8(0x09) > 4)
    word_starts = np.append(
        np.flatnonzero(np.diff(is_non_space, prepend=False) & is_non_space), len(data)
    )
    is_removed = interval_mask(
        len(word_starts) - 1,
        spans.field("start").to_numpy(),
        spans.field("stop").to_numpy(),
    )
    keep_mask = np.repeat(
        np.concatenate([[True], ~is_removed]), np.diff(word_starts, prepend=0)
    )
    return len(is_removed), int(is_removed.sum()), data[keep_mask].tobytes()
