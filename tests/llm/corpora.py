"""Small synthetic test corpora generated from random syllables."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ["ka", "ki", "ko", "ta", "to", "na", "mi", "ru", "shi", "yo"],
    "bb": ["sch", "ung", "ein", "ber", "ä", "ü", "lich", "ß", "tz", "ge"],
    "cc": ["ра", "по", "ни", "ст", "ов", "ка", "ли", "ем", "да", "жи"],
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null, empty, blank and very long texts, unusual whitespace, a null ID, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c"),
    (903, "one"),
    (904, generate_text(904, 30_000)),
    (905, "\u00a0no\u2003break\x1c \x00 😀 e\u0301 <|endoftext|>\r\n\n  last "),
    (None, generate_text(906, 60)),
    (907, generate_text(907, 60)),
    (907, generate_text(907, 60)),
    (908, generate_text(908, 60)),
    (908, generate_text(909, 60)),
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "digest",
    "words",
    "line",
    "node",
    "found",
    "_found",
    "_id",
    "_lane",
    "_row",
    "_result",
    "a.b",
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples with optional trailing ``lang`` and ``source``."""
    extra_columns = CONFLICTING_COLUMNS * clashing
    schema = ", ".join(
        [
            "doc_id long, text string, lang string, source string",
            *(f"`{name}` string" for name in extra_columns),
        ]
    )
    return spark.createDataFrame(
        [(*row, *[None] * (4 - len(row)), *extra_columns) for row in rows], schema
    ).coalesce(3)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_preserved(actual: list[dict], input_rows: list[tuple]) -> None:
    """Assert that all input rows are preserved, including duplicates, with the conflicting columns unchanged."""
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        repr(tuple(row[:2])) for row in input_rows
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
