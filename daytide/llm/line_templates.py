"""Remove boilerplate lines by mining templates with a fixed-depth parse tree, as log parsers do.

As in Drain (He et al., 2017), obviously variable fields are masked, and each line is routed to a leaf by
its token count and then its leading tokens. Drain then generalises templates one line at a time, so its
result depends on input order and each leaf needs a single task. This module uses counts instead, which
is order-independent and distributes even the largest leaf across the cluster.

A token with insufficient support always becomes ``<*>``. In a large corpus, however, variable values are
also frequent, so counts alone cannot distinguish them from constants. The remaining tokens are therefore
masked incrementally while the line meets the similarity threshold, in two orders: rarest in the leaf first,
and highest-cardinality position in the leaf first. Each step yields a candidate template for the line.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytide.llm.frames import (
    KEY,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
    salted_join,
    stored,
    stores_result,
    remove_lines,
)
from daytide.llm.words import take_keys, map_texts

WILDCARD = "<*>"
# Variable fields contain a digit, email address or URL. Non-ASCII text ends a field, as some scripts use no spaces.
_VARIABLE = re.compile(rb"[0-9@]|://")
_FIELD = re.compile(rb"[\x00-\x7f]+")
_VARIABLE_HINT_BYTES = b"0123456789@/"


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings. ``depth`` is the number of leading tokens used to route a line to a leaf.

    A template is recurring if it appears in at least ``min_documents`` distinct texts. The same threshold applies
    to token support within a leaf. A template must retain ``min_similarity`` of a line's masked tokens to match it.
    Wildcards and punctuation alone are uninformative, so ``min_worded`` of the tokens must be constant words.
    """

    depth: int = 2
    min_documents: int = 5
    min_similarity: float = 0.7
    min_worded: float = 0.3


def tokenize_and_mask(line: bytes) -> list[bytes]:
    tokens = line.split()
    if len(line.translate(None, _VARIABLE_HINT_BYTES)) == len(line):
        return tokens
    return [
        _FIELD.sub(_mask_field, token) if _VARIABLE.search(token) else token
        for token in tokens
    ]


def _mask_field(field: re.Match) -> bytes:
    return WILDCARD.encode() if _VARIABLE.search(field[0]) else field[0]


@stores_result
def boilerplate_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the document key, zero-based ``line_no`` and ``template`` of each line with a recurring template."""
    lines = _lines_in_busy_leaves(select_keyed_texts(docs), tree)
    lines = lines.withColumn("line", F.xxhash64("tokens"))
    matched_lines = salted_join(
        lines.drop("leaf", "tokens"),
        _find_recurring_templates(lines, tree),
        ["line"],
        KEY,
    )
    return matched_lines.select(*KEY, "line_no", "template")


def remove_boilerplate(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Add ``clean_text``, which omits lines matching a recurring template, and their count ``n_removed_lines``.

    Every occurrence is removed, including the first. Identical texts count as one document regardless of id,
    so duplicate rows and exact copies never create boilerplate. Lines with no letters are kept, null
    text stays null, and existing columns with the output names are replaced.
    """
    lines_to_remove = (
        boilerplate_lines(docs, tree)
        .groupBy(*KEY)
        .agg(F.collect_set("line_no").alias("lines"))
    )
    joined, result_col = join_on_document_key(docs, lines_to_remove)
    lines = F.col(result_col)["lines"]
    output_cols = {
        "clean_text": remove_lines(lines),
        "n_removed_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
    }
    return joined.withColumns(output_cols).drop(result_col)


@stores_result
def _lines_in_busy_leaves(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Parse lines and prune leaves with too few texts for a recurring template, to avoid counting their tokens."""

    def parse_batch(batch: pa.RecordBatch) -> dict[str, object]:
        locations, masked_lines = [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for line_no, line in enumerate(text.split(b"\n")):
                if tokens := tokenize_and_mask(line):
                    leaf = (
                        xxhash.xxh3_64_intdigest(
                            b" ".join(tokens[: tree.depth]), seed=len(tokens)
                        )
                        >> 1
                    )
                    locations.append((row_index, line_no, leaf))
                    masked_lines.append(b" ".join(tokens))
        row_indices, line_nos, leaves = np.array(locations, np.int64).reshape(-1, 3).T
        tokens = pa.array(masked_lines, pa.binary()).view(pa.string())
        return {
            **take_keys(batch, row_indices),
            "line_no": line_nos.astype(np.int32),
            "leaf": leaves,
            "tokens": tokens,
        }

    lines = stored(
        map_texts(
            texts, parse_batch, f"{KEY_SCHEMA}, line_no int, leaf long, tokens string"
        ),
        "parsed-lines",
    )
    leaf_counts = lines.groupBy("leaf").agg(
        F.count_distinct("digest").alias("documents")
    )
    frequent_leaves = leaf_counts.filter(
        F.col("documents") >= tree.min_documents
    ).select("leaf")
    return salted_join(lines, frequent_leaves, ["leaf"], KEY)


def _find_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``line, template`` for each distinct line with a recurring template, choosing the most frequent one."""
    ranked_lines = _with_ranks(_lines_of_frequent_tokens(lines, tree))
    candidates = stored(_generate_candidate_templates(ranked_lines, tree), "steps")
    # The sum counts a text once per line, so it is only an upper bound that prunes most templates before the exact count.
    prefiltered = (
        candidates.groupBy("shape")
        .agg(F.sum("documents").alias("n"))
        .filter(F.col("n") >= tree.min_documents)
    )
    candidates = stored(
        salted_join(candidates, prefiltered.select("shape"), ["shape"], ["line"]),
        "likely-steps",
    )
    template_hashes = candidates.groupBy("line").agg(
        F.collect_set("shape").alias("shapes")
    )
    doc_templates = salted_join(
        lines.select("line", "digest"), template_hashes, ["line"], ["digest"]
    )
    recurring = doc_templates.select(
        F.explode("shapes").alias("shape"), "digest"
    ).groupBy("shape")
    recurring = recurring.agg(F.count_distinct("digest").alias("n")).filter(
        F.col("n") >= tree.min_documents
    )

    best_templates = salted_join(candidates, recurring, ["shape"], ["line"]).groupBy(
        "line"
    )
    best_templates = best_templates.agg(
        F.max(F.struct("n", "n_kept", "order", "rank")).alias("best")
    ).join(ranked_lines, "line")
    ranks = F.get("ranks", F.col("best.order"))
    min_rank = F.col("best.rank")
    template = F.zip_with(
        "tokens",
        ranks,
        lambda token, rank: F.when(rank >= min_rank, token).otherwise(WILDCARD),
    )
    return best_templates.select("line", F.array_join(template, " ").alias("template"))


@stores_result
def _lines_of_frequent_tokens(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return distinct lines that could match a recurring template, with per-leaf token counts (null if infrequent)."""
    distinct_lines = lines.groupBy("line", "leaf", "tokens").agg(
        F.count_distinct("digest").alias("documents")
    )
    distinct_lines = stored(distinct_lines, "distinct-lines").withColumn(
        "tokens", F.split("tokens", " ")
    )
    token_rows = distinct_lines.select(
        "line", "leaf", "documents", F.posexplode("tokens").alias("position", "token")
    )
    token_rows = token_rows.select(
        "line",
        "documents",
        "position",
        F.xxhash64("leaf", "position", "token").alias("cell"),
    )
    frequent_tokens = (
        token_rows.groupBy("cell")
        .agg(F.sum("documents").alias("n"))
        .filter(F.col("n") >= tree.min_documents)
    )
    token_support = salted_join(
        token_rows.drop("documents"), frequent_tokens, ["cell"], ["line"]
    )
    token_support = token_support.groupBy("line").agg(
        F.collect_list(F.struct("position", "n")).alias("kept")
    )

    candidate_lines = distinct_lines.join(token_support, "line").filter(
        F.size("kept") >= tree.min_similarity * F.size("tokens")
    )
    rare_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), F.col("kept.position")
    )
    null_counts = F.transform(
        rare_positions,
        lambda pos: F.struct(
            pos.alias("position"), F.lit(None).cast("long").alias("n")
        ),
    )
    return candidate_lines.withColumn(
        "counts", F.sort_array(F.concat("kept", null_counts))["n"]
    ).drop("kept")


@stores_result
def _with_ranks(lines: DataFrame) -> DataFrame:
    """Add ``ranks``, each token's rank in both masking orders. Higher-ranked tokens are masked later."""
    token_rows = lines.select("leaf", F.posexplode("tokens").alias("position", "token"))
    position_stats = token_rows.groupBy("leaf", "position").agg(
        F.count_distinct("token").alias("n")
    )
    leaf_stats = position_stats.groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct("position", "n")))["n"].alias("values")
    )
    cardinality_ranks = F.zip_with(
        "counts",
        "values",
        lambda count, cardinality: F.when(count.isNotNull(), -cardinality),
    )
    ranked_lines = salted_join(lines, leaf_stats, ["leaf"], ["line"]).withColumn(
        "ranks", F.array("counts", cardinality_ranks)
    )
    return ranked_lines.drop("counts", "values")


def _generate_candidate_templates(
    ranked_lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return each line's candidate templates: the ``n_kept`` tokens at or above ``rank`` in a masking ``order``.

    ``shape`` is the template hash, computed incrementally to avoid copying a long line for every candidate.
    """
    line_cols = ["line", "leaf", "documents"]
    orderings = ranked_lines.select(
        *line_cols, "tokens", F.posexplode("ranks").alias("order", "ranks")
    )
    token_rows = orderings.select(
        *line_cols,
        "order",
        F.size("tokens").alias("size"),
        F.posexplode(F.arrays_zip("tokens", "ranks")).alias("position", "cell"),
    )
    token_rows = token_rows.withColumns(
        {"token": F.col("cell.tokens"), "rank": F.col("cell.ranks")}
    )
    rank_window = Window.partitionBy("line", "order").orderBy(F.desc("rank"))
    token_hash = F.when(
        F.col("token") != WILDCARD, F.xxhash64("position", "token")
    ).otherwise(0)
    candidates = token_rows.filter(F.col("rank").isNotNull()).withColumns(
        {
            "n_kept": F.count("*").over(rank_window),
            "n_worded": F.count_if(F.col("token").rlike(r"\p{L}")).over(rank_window),
            "shape": F.xxhash64("leaf", F.bit_xor(token_hash).over(rank_window)),
        }
    )
    with_enough_words = candidates.filter(
        F.col("n_worded") >= tree.min_worded * F.col("size")
    )
    valid_candidates = with_enough_words.filter(
        F.col("n_kept") >= tree.min_similarity * F.col("size")
    )
    return valid_candidates.select(
        "line", "documents", "order", "rank", "n_kept", "shape"
    ).distinct()
