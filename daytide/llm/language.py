"""Language identification using a byte-level CNN trained on the corpus's own labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.llm.byte_network import ByteCNN
from daytide.llm.frames import text_bytes, with_struct_fields
from daytide.llm.words import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
    make_text_udf,
)

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteCNN | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its mean probability over the text's windows."""
        lang_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(
            texts.view(pa.string()), _LETTER
        ).to_numpy(zero_copy_only=False)
        if self.languages and has_letter.any():
            probabilities = self._shares(texts.filter(has_letter))
            lang_ids[has_letter], score[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            score=score,
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Average probabilities over each text's windows, weighted by letter count to discount digits and markup."""
        data, offsets = flatten_bytes(texts)
        window_size = self.network.window
        window_counts = -(-np.diff(offsets) // window_size)
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_ids] + window_size * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        letter_counts = np.add.reduceat(
            ((data | 32) - np.uint8(ord("a")) < 26) | (data > 127),
            starts,
            dtype=np.int32,
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(starts), _SLICE_BYTES // window_size):
            batch = slice(i, i + _SLICE_BYTES // window_size)
            windows = self.network.windows(
                data, starts[batch], offsets[text_ids[batch] + 1]
            )
            np.add.at(
                totals,
                text_ids[batch],
                self.network.probabilities(windows) * letter_counts[batch, None],
            )
        return totals / totals.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 12_000,
    excerpt_chars: int = 512,
    steps: int = 600,
    max_languages: int = 1_000,
    **network_kwargs: object,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_rows`` rows, roughly balanced across languages.

    Rows are sampled by text hash, and each contributes ``excerpt_chars`` characters from a hash-derived
    offset, so the model is independent of ids and partitioning. Rows with no label or no letters are
    ignored; if none remain, the model has no languages.
    ``network_kwargs`` is passed to ``ByteCNN``; more languages require more filters and more ``steps``.
    """
    df = labelled_df.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull())
    lang_counts = df.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not lang_counts:
        return LanguageModel((), None)

    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, max_rows / len(lang_counts) / count)
        )
    )
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
        )
        + 1
    )
    sample = (
        df.filter(uniform_hash < fractions[F.col("lang")])
        .select("lang", F.substring("text", start, excerpt_chars).alias("excerpt"))
        .filter(F.col("excerpt").rlike(_LETTER))
        .orderBy(F.xxhash64("excerpt"), "lang")
        .limit(max_rows)
        .select("lang", F.col("excerpt").cast("binary"))
        .collect()
    )
    if not sample:
        return LanguageModel((), None)

    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    network = ByteCNN(len(languages), **network_kwargs)
    data = np.frombuffer(b"".join(row.excerpt for row in sample), np.uint8)
    network.fit(
        data, sizes_to_offsets([len(row.excerpt) for row in sample]), labels, steps
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full text.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Ties are broken by language name. Rows are scored independently, without
    a shuffle, so duplicate rows and null ids need no special handling. Existing ``lang_pred`` and
    ``score`` columns are replaced.
    """
    return with_struct_fields(
        docs,
        make_text_udf(model.predict, "lang_pred string, score double", _SLICE_BYTES)(
            text_bytes()
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose detected language scores at least ``min_score``, without modifying them.

    If the model has no languages it cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").cast("string").rlike(_LETTER))
    score = make_text_udf(
        lambda texts: model.predict(texts).field("score"), "double", _SLICE_BYTES
    )(text_bytes())
    return docs.filter(score >= max(min_score, np.finfo(float).tiny))
