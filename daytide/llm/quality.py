"""Quality filters based on text statistics and on lines repeated across a host's documents."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.llm.frames import (
    KEY,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
    salted_join,
    unique_column_name,
    stored,
    stores_result,
    text_bytes,
    with_struct_fields,
    remove_lines,
)
from daytide.llm.words import (
    Words,
    interval_mask,
    flatten_bytes,
    take_keys,
    map_texts,
    factorize_rows,
    make_struct_array,
    make_text_udf,
)
from daytide.session import quoted

_SYMBOLS = b"#*$%&|<>"
_SPACES = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5
_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing frequent lines and rejecting documents.

    A line is removed if it appears in more than ``max_line_documents`` of its host's documents.
    On a small host, it is also removed if it appears in more than ``max_line_share`` of them and in
    at least ``min_line_documents``. A document is rejected if line removal leaves less than
    ``min_kept_share`` of its words, or fewer than ``min_words``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 20
    max_line_share: float = 0.5
    min_line_documents: int = 3
    min_kept_share: float = 0.5


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document text statistics. All counts are 0 for null or empty text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a 5-gram that occurs more than once in the text.
    """
    return with_struct_fields(
        docs, make_text_udf(_compute_statistics, _STATISTICS_SCHEMA)(text_bytes())
    )


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``clean_text``, ``n_removed_words`` and the ``kept`` flag.

    A text fails the base rules if it is too short (including null or empty) or too repetitive.
    ``clean_text`` omits lines that are frequent on the document's host. Line comparison ignores case,
    whitespace and ASCII punctuation, and treats all digits as equal. Null hosts form their own group.
    Duplicate rows count as one document, but each is returned with its result. Input columns that
    share a name with an output column are overwritten.
    """
    host_hash = F.xxhash64(F.col(quoted(host_column)).cast("string"))
    frequent_lines = _frequent_lines(
        select_keyed_texts(docs, host_hash.alias("host")), limits
    )
    removals = frequent_lines.groupBy(*KEY, "host").agg(
        F.collect_list("line_no").alias("lines"), F.sum("n_words").alias("n_words")
    )

    host_hash_col = unique_column_name(docs, "_host")
    joined, removals_col = join_on_document_key(
        with_text_statistics(docs.withColumn(host_hash_col, host_hash)),
        removals,
        host=host_hash_col,
    )
    n_words = F.col("n_words")
    n_removed = F.coalesce(F.col(removals_col)["n_words"], F.lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_words_left = n_words - n_removed < F.greatest(
        F.lit(limits.min_words), limits.min_kept_share * n_words
    )
    output_cols = {
        "base_failed": base_failed,
        "clean_text": remove_lines(F.col(removals_col)["lines"]),
        "n_removed_words": n_removed,
        "kept": ~base_failed & ~too_few_words_left,
    }
    return joined.withColumns(output_cols).drop(removals_col, host_hash_col)


@stores_result
def _frequent_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the lines to remove. Lines are shuffled only as hashes, and counts are pre-aggregated map-side."""
    lines = stored(
        map_texts(
            texts,
            _hash_lines,
            f"{KEY_SCHEMA}, host long, line_no int, line long, n_words int",
        ),
        "lines",
    )
    host_sizes = (
        lines.select("host", *KEY)
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("host_documents"))
    )
    counts = lines.groupBy("host", "line").agg(
        F.count_distinct(*KEY).alias("documents")
    )
    candidates = counts.filter(
        F.col("documents")
        >= min(limits.min_line_documents, limits.max_line_documents + 1)
    )
    doc_count = F.col("documents")
    is_frequent = (doc_count > limits.max_line_documents) | (
        doc_count > limits.max_line_share * F.col("host_documents")
    )
    frequent_lines = salted_join(
        stored(candidates, "shared-lines"), host_sizes, ["host"], ["line"]
    ).filter(is_frequent)
    return salted_join(
        lines, frequent_lines.select("host", "line"), ["host", "line"], KEY
    ).distinct()


def normalise_line(line: bytes) -> bytes:
    """Normalise a line for comparison. Punctuation-only lines keep their punctuation so they stay distinct."""
    casefolded = (
        line.lower()
        if line.isascii()
        else line.decode(errors="replace").casefold().encode()
    )
    return casefolded.translate(
        _DIGITS_TO_ZERO, _SPACES + _PUNCTUATION
    ) or casefolded.translate(None, _SPACES)


def _hash_lines(batch: pa.RecordBatch) -> dict[str, object]:
    records = [
        (row, line_no, xxhash.xxh3_64_intdigest(normalise_line(line)) >> 1, n_words)
        for row, text in enumerate(batch["text"].to_pylist())
        for line_no, line in enumerate(text.split(b"\n"))
        if (n_words := len(line.split()))
    ]
    rows, line_nos, hashes, word_counts = np.array(records, np.int64).reshape(-1, 4).T
    columns = {
        "line_no": line_nos.astype(np.int32),
        "line": hashes,
        "n_words": word_counts.astype(np.int32),
    }
    return {**take_keys(batch, rows), "host": batch["host"].take(rows), **columns}


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words, raw_texts = Words(texts), texts.to_pylist()
    ids = words.ids()
    starts, doc_idx = words.windows(_REPEAT_WINDOW)
    window_ids = factorize_rows(
        np.stack(
            [
                doc_idx.astype(ids.dtype),
                *(ids[starts + n] for n in range(_REPEAT_WINDOW)),
            ],
            axis=1,
        )
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    repeat_cumsum = np.concatenate(
        [
            [0],
            np.cumsum(
                interval_mask(len(ids), repeat_starts, repeat_starts + _REPEAT_WINDOW)
            ),
        ]
    )
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    return make_struct_array(
        n_words=words.counts,
        word_chars=[
            len(text.translate(None, _SPACES + _CONTINUATION_BYTES))
            for text in raw_texts
        ],
        n_symbols=np.diff(flatten_bytes(texts)[1])
        - [len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_doc],
        n_repeat_words=np.diff(repeat_cumsum[words.bounds]),
    )
