"""Queries that run each operator on a folder of corpus tables and return compact results for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.llm import (
    bpe,
    language,
    licenses,
    line_templates,
    near_duplicates,
    online_packing,
    packing,
    quality,
    substrings,
    urls,
)
from daytide.llm.tokenizing import tokenizer_file

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% split marked ``held_out`` is excluded from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_documents(spark, folder).withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    encoded = bpe.encode_texts(
        read_documents(spark, folder), tokenizer_file(BYTE_TOKENIZER), decode=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without boilerplate lines, and the number of lines removed."""
    cleaned = line_templates.remove_boilerplate(read_documents(spark, folder))
    return cleaned.select("doc_id", "n_removed_lines", "clean_text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules, using ``source`` as the host."""
    evaluated = quality.apply_quality_rules(read_documents(spark, folder))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *stat_cols, "base_failed", "kept", "n_removed_words"
    )


def words_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and checksum the remaining words."""
    cleaned = substrings.remove_repeats(read_documents(spark, folder), window=35)
    normalised_text = F.regexp_replace(
        F.coalesce("clean_text", F.lit("")),
        r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+",
        " ",
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and the locations of their notices."""
    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id", "licenses", "matches"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking documents with at least 80% word-bigram similarity."""
    config = near_duplicates.SimilarityConfig(shingle_words=2, percent=80)
    components = near_duplicates.cluster_near_duplicates(
        read_documents(spark, folder), config
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate ``URL_RULES`` for each page. Pages with no matching rule are allowed."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return urls.apply_url_rules(pages, urls.build_rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's placement after packing into 2,048-token sequences."""
    pieces = packing.split_into_pieces(
        read_documents(spark, folder), tokenizer_file(WORD_TOKENIZER)
    )
    return packing.pack_pieces(pieces.drop("ids"))


def streamed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's placement after single-pass packing into 1,024-token sequences."""
    return online_packing.pack_online(
        read_documents(spark, folder), tokenizer_file(BYTE_TOKENIZER), with_ids=False
    )
