"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized as a Parquet table on shared storage and read by the next, so a
failure never costs more than one stage. All stages except the last preserve the input columns.
Stages that modify text update ``n_chars`` and drop documents with no remaining words.
Stage 1 drops null and empty texts, and stage 3 drops duplicate rows; empty input yields empty output.
Long texts are read in full and only split during packing. Deduplication keeps the lowest id among near
duplicates and one row per id. Other columns pass through unchanged, regardless of their names.

    spark-submit corpus_pipeline.py FOLDER_WITH_DOCUMENTS OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.llm import language, line_templates, near_duplicates, packing, substrings
from daytide.llm.frames import select_original_columns, stored
from daytide.llm.queries import WORD_TOKENIZER, read_documents
from daytide.llm.tokenizing import tokenizer_file
from daytide.session import quoted


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with no dominant language."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return _apply_text_cleaner(docs, line_templates.remove_boilerplate)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 35 or more words that are duplicated in the remaining corpus."""
    return _apply_text_cleaner(docs, substrings.remove_repeats)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2,048-token sequence."""
    return packing.pack_pieces(
        packing.split_into_pieces(docs, tokenizer_file(WORD_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_cleaner(docs: DataFrame, cleaner) -> DataFrame:
    """Apply ``cleaner`` to the text, nesting the other columns in a struct so it cannot overwrite them."""
    cleaned_df = cleaner(
        docs.select(
            "doc_id",
            "text",
            F.struct(*map(quoted, docs.drop("text").columns)).alias("others"),
        )
    )
    restored_df = cleaned_df.select("others.*", F.col("clean_text").alias("text"))
    non_blank_df = restored_df.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        non_blank_df = non_blank_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return select_original_columns(non_blank_df, docs)


if __name__ == "__main__":
    folder, output = sys.argv[1:]
    run(SparkSession.builder.getOrCreate(), folder).write.parquet(output)
