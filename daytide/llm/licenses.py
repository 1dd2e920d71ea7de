"""Detect license notices using native DataFrame operations: MinHash LSH finds candidates, containment verifies them.

A word is a lowercased run of letters and digits, and a shingle is a word bigram. Each window contains
four shingles. Windows use a stride of two words for texts and one word for notices, so a text that quotes
a notice has a window with Jaccard similarity of at least 1/2 to one of the notice's windows, even for a
three-word notice. The number of bands is chosen so that such windows collide with high probability.

Each collision votes for a start position of the notice. Around positions with enough votes, a single sweep over
the text's shingles computes the exact containment for every start. Only positions and hashes are shuffled, and
the cost is linear in the notice length, so full license texts can be used as notices.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytide.llm.frames import (
    KEY,
    join_on_document_key,
    key_columns,
    salted_join,
    stored,
    stores_result,
)
from daytide.llm.license_notices import LICENSE_NOTICES

BROADCAST_WORDS = 30_000
"""Total word count above which notices are shuffled instead of broadcast. Does not affect results."""

_SEPARATORS = r"[^\p{L}\p{N}]+"
_WINDOW, _STRIDE, _ROWS_PER_BAND = 4, 2, 2
_MIN_SHARED_SHINGLES = 2
_BLOCK_WORDS = 32
# Safety factor: a copy with its words in order receives this many times the required votes.
_VOTE_MARGIN = 4
_SHINGLE_COLUMNS = [f"s{i}" for i in range(_WINDOW)]
_MATCHES_SCHEMA = "array<struct<start:int,stop:int,license:string,containment:double>>"
_MATCH_FIELDS = ("start", "stop", "license", "containment")


def bands_needed(miss_probability: float) -> int:
    """Return the minimum band count that misses windows of similarity 1/2 with at most ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability)
        / math.log(1 - (_MIN_SHARED_SHINGLES / _WINDOW) ** _ROWS_PER_BAND)
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add ``licenses``, the sorted license names found in each text, and the underlying ``matches``.

    A match is a word span from ``start`` up to ``stop`` that contains at least ``min_containment`` of a notice's
    distinct shingles, including all required ones (marked with « and »), and is at most 25% plus four words
    longer than the notice. Overlapping matches are ranked by matched shingles minus missing shingles, displaced
    shingles and excess words, then by required shingle count, and the best is kept. Remaining ties are reported
    as ``ambiguous(A, B)`` over the shorter span.

    A span ends at the last matching shingle not already seen in it. Both arrays are empty for null or empty
    text. Duplicate rows and null ids get no special handling. Existing columns with the output names are replaced.
    """
    if not notices or min(map(_count_words, notices)) <= _MIN_SHARED_SHINGLES:
        raise ValueError("Give notices of at least three words each")
    joined, result_col = join_on_document_key(
        docs, _matches(docs, notices, min_containment, bands_needed(miss_probability))
    )
    matches = F.coalesce(F.col(result_col)["matches"], F.array().cast(_MATCHES_SCHEMA))
    license_names = F.array_sort(F.array_distinct(matches["license"]))
    return joined.withColumns({"licenses": license_names, "matches": matches}).drop(
        result_col
    )


def _count_words(notice: tuple[str, str]) -> int:
    return len(re.findall(r"[^\W_]+", notice[1]))


@stores_result
def _matches(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]],
    min_containment: float,
    bands: int,
) -> DataFrame:
    notice_table = stored(_build_notice_table(docs.sparkSession, notices), "notices")
    notice_cols = "notice", "n_words", "n_shingles", "slack"
    shingles = notice_table.select(
        "*", F.posexplode("shingles").alias("place", "shingle")
    ).drop("words", "shingles")
    shingles = shingles.withColumn(
        "required", F.array_contains("required", F.col("shingle"))
    )
    windows = _with_windows(
        docs.select(*key_columns(), _words(F.col("text")).alias("words")), _STRIDE
    ).drop("words")
    if use_broadcast := sum(map(_count_words, notices)) <= BROADCAST_WORDS:
        # Drop windows that share no shingle with any notice. Windows that share only one need no signature.
        vocabulary = ", ".join(
            f"{row.shingle}L" for row in shingles.select("shingle").distinct().collect()
        )
        shared_count = F.expr(
            " + ".join(
                f"if({name} IN ({vocabulary}), 1, 0)" for name in _SHINGLE_COLUMNS
            )
        )
        windows = stored(
            windows.withColumn("shared", shared_count).filter(F.col("shared") > 0),
            "license-windows",
        )
    else:
        windows = stored(
            windows.withColumn("shared", F.lit(_WINDOW)), "license-windows"
        )

    def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
        return (
            df.join(F.broadcast(lookup), on)
            if use_broadcast
            else salted_join(df, lookup.hint("merge"), on, KEY)
        )

    notice_bands = _compute_band_hashes(_with_windows(notice_table, 1), bands).select(
        "band", *notice_cols, F.col("at").alias("offset")
    )
    doc_bands = _compute_band_hashes(
        windows.filter(F.col("shared") >= _MIN_SHARED_SHINGLES), bands
    ).select(*KEY, "at", "band")
    blocks = _find_candidate_blocks(
        join_lookup(doc_bands, notice_bands, ["band"]), min_containment
    )
    candidate_windows = windows.withColumn(
        "block", F.floor(F.col("at") / _BLOCK_WORDS)
    ).join(blocks, [*KEY, "block"])
    doc_shingles = candidate_windows.select(
        *KEY,
        "notice",
        "at",
        F.posexplode(F.array(_SHINGLE_COLUMNS)).alias("shift", "shingle"),
    )
    doc_shingles = doc_shingles.withColumn("at", F.col("at") + F.col("shift")).drop(
        "shift"
    )
    hits = join_lookup(doc_shingles, shingles, ["notice", "shingle"]).distinct()
    return _select_best_matches(_verify_hits(hits, min_containment))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text.cast("string")), _SEPARATORS), "")


def _shingle_hash(words: Column, at: Column) -> Column:
    """Hash the word bigram starting at position ``at``, or return null if it is out of range."""
    return F.when(
        at + 1 < F.size(words), F.xxhash64(F.get(words, at), F.get(words, at + 1))
    )


def _with_windows(tokenized: DataFrame, stride: int) -> DataFrame:
    """Explode to one row per sliding window, with its start position ``at`` and shingles ``s0``, ``s1``, etc."""
    last_start = F.greatest(F.size("words") - _WINDOW + stride - 2, F.lit(0))
    windows = tokenized.withColumn(
        "at", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    return windows.withColumns(
        {
            name: _shingle_hash(F.col("words"), F.col("at") + i)
            for i, name in enumerate(_SHINGLE_COLUMNS)
        }
    )


def _compute_band_hashes(windows: DataFrame, bands: int) -> DataFrame:
    """Return one row per window and LSH band, with the hash of the band's MinHash values."""

    def minhash(row_index: int) -> Column:
        return F.least(
            *(
                F.when(F.isnotnull(name), F.xxhash64("band", F.lit(row_index), name))
                for name in _SHINGLE_COLUMNS
            )
        )

    band_rows = windows.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    )
    return band_rows.withColumn(
        "band", F.xxhash64(*map(minhash, range(_ROWS_PER_BAND)))
    )


def _build_notice_table(
    spark: SparkSession, notices: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a table of each notice's ``words``, ordered distinct ``shingles`` and marked ``required`` shingles."""

    def hash_shingles(words: Column) -> Column:
        return F.array_compact(
            F.transform(words, lambda _, at: _shingle_hash(words, at))
        )

    rows = F.from_json(F.lit(json.dumps(list(notices))), "array<array<string>>")
    table = spark.range(1, numPartitions=1).select(
        F.posexplode(rows).alias("notice", "row")
    )
    marked_phrases = F.transform(
        F.regexp_extract_all(F.col("row")[1], F.lit("«([^»]*)»")), _words
    )
    required = F.array_distinct(F.flatten(F.transform(marked_phrases, hash_shingles)))
    table = table.withColumns(
        {
            "license": F.col("row")[0],
            "words": _words(F.col("row")[1]),
            "required": required,
        }
    )
    table = table.withColumn(
        "shingles", F.array_distinct(hash_shingles(F.col("words")))
    )
    size_cols = {
        f"n_{name}": F.size(name) for name in ("words", "shingles", "required")
    }
    return table.withColumns(
        {**size_cols, "slack": F.floor(F.size("words") / 4) + _WINDOW}
    ).drop("row")


def _find_candidate_blocks(collisions: DataFrame, min_containment: float) -> DataFrame:
    """Find the text blocks that may contain a notice, pooling votes for start positions within its ``slack``."""
    notice_start = F.col("at") - F.col("offset")
    buckets = collisions.groupBy(
        *KEY,
        "notice",
        "n_shingles",
        F.floor(notice_start / F.col("slack")).alias("lane"),
    ).agg(
        F.count_distinct("at").alias("votes"),
        F.min(notice_start - F.col("slack") - _WINDOW).alias("first"),
        F.max(notice_start + F.col("slack") + F.col("n_words")).alias("last"),
    )
    pooled_votes = F.sum("votes").over(
        Window.partitionBy(*KEY, "notice").orderBy("lane").rangeBetween(-1, 1)
    )
    # At containment c, a fraction 2c - 1 of a copy's windows retain three of their four shingles.
    min_votes = F.floor(
        F.col("n_shingles") * (2 * min_containment - 1) / _STRIDE / _VOTE_MARGIN
    )
    block = F.explode(
        F.sequence(
            F.floor(F.col("first") / _BLOCK_WORDS),
            F.floor(F.col("last") / _BLOCK_WORDS),
        )
    )
    candidates = buckets.withColumn("votes", pooled_votes).filter(
        F.col("votes") >= min_votes
    )
    return candidates.select(*KEY, "notice", block.alias("block")).distinct()


def _verify_hits(hits: DataFrame, min_containment: float) -> DataFrame:
    """Return the match, if any, starting at each position where a text shares a shingle with a notice.

    A hit counts toward the interval of start positions for which it is in range and is the first occurrence of
    its shingle. A running sum over the interval endpoints (sweep line) gives the distinct shingle count per start.
    """
    prev_position = F.lag("at", default=-1).over(
        Window.partitionBy(*KEY, "notice", "shingle").orderBy("at")
    )
    interval_start = F.greatest(
        prev_position + 1, F.col("at") + 2 - F.col("n_words") - F.col("slack")
    )
    hits = hits.repartition(*KEY, "notice").withColumn("opens", interval_start)
    events = hits.withColumn("change", F.explode(F.array(F.lit(1), F.lit(-1))))
    is_match_start = F.col("change") < 0
    sort_keys = (
        F.when(is_match_start, F.col("at")).otherwise(F.col("opens")),
        is_match_start,
    )
    preceding_window = (
        Window.partitionBy(*KEY, "notice")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = events.withColumns(
        {
            "held": F.sum("change").over(preceding_window),
            "held_required": F.sum(
                F.when(F.col("required"), F.col("change")).otherwise(0)
            ).over(preceding_window),
            "stop": F.max("at").over(preceding_window) + 2,
        }
    )
    containment = F.col("held") / F.col("n_shingles")
    n_missing = F.col("n_shingles") - F.col("held")
    n_excess = F.greatest(F.col("stop") - F.col("at") - F.col("n_words"), F.lit(0))
    # Penalize a match that starts with a shingle from late in the notice: it belongs to the preceding text.
    displacement = F.greatest(F.col("place") - n_missing, F.lit(0))
    score = F.struct(
        (F.col("held") - n_missing - n_excess - displacement).alias("fit"), "n_required"
    ).alias("score")
    verified = running_totals.filter(
        is_match_start
        & (containment >= min_containment)
        & (F.col("held_required") == F.col("n_required"))
    )
    return verified.select(
        *KEY,
        score,
        F.col("at").alias("start"),
        "stop",
        "license",
        containment.alias("containment"),
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Greedily select non-overlapping matches by descending score within each run of overlapping matches."""
    doc_window = Window.partitionBy(*KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    runs = matches.withColumn(
        "begins_run", F.col("start") >= F.coalesce(prev_max_stop, F.lit(0))
    )
    runs = runs.withColumn("run", F.count_if("begins_run").over(doc_window))
    candidate_struct = F.struct(
        "score", (F.col("start") - F.col("stop")).alias("brevity"), *_MATCH_FIELDS
    )
    runs = runs.groupBy(*KEY, "run").agg(
        F.sort_array(F.collect_list(candidate_struct), asc=False).alias("rivals")
    )

    def overlaps(a: Column, b: Column) -> Column:
        return (a["start"] < b["stop"]) & (b["start"] < a["stop"])

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        return F.when(
            F.exists(acc, lambda other: overlaps(match, other)), acc
        ).otherwise(F.array_append(acc, match))

    def format_match(match: Column) -> Column:
        def is_tied_alternative(candidate: Column) -> Column:
            conflicts = F.filter("best", lambda selected: overlaps(selected, candidate))
            return (candidate["score"] == match["score"]) & (
                conflicts == F.array(match)
            )

        license_names = F.sort_array(
            F.array_distinct(F.filter("rivals", is_tied_alternative)["license"])
        )
        ambiguous_label = F.when(
            F.size(license_names) > 1,
            F.format_string("ambiguous(%s)", F.array_join(license_names, ", ")),
        )
        return match.withField(
            "license", ambiguous_label.otherwise(match["license"])
        ).dropFields("score", "brevity")

    best_matches = runs.withColumn(
        "best", F.aggregate("rivals", F.slice("rivals", 1, 1), append_if_disjoint)
    )
    best_matches = best_matches.withColumn("best", F.transform("best", format_match))
    return best_matches.groupBy(*KEY).agg(
        F.sort_array(F.flatten(F.collect_list("best"))).alias("matches")
    )
