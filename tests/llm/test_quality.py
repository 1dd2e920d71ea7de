import random
import re
from collections import Counter

from pyspark.sql import functions as F

from daytide.llm import quality, queries
from daytide.llm.quality_sql import TEXT_STATISTICS
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    create_documents_df,
    generate_text,
    collect_rows,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_statistics_match_expected_counts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é😀 <b>\u00a0#1": (2, 8, 3, 0, 0),
        "x\nx\nx \n\n\nx": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a b": (7, 7, 0, 0, 6),
        "a b c d e x a b c\nd e": (11, 11, 0, 0, 10),
        "a b c d e": (5, 5, 0, 0, 0),
    }
    actual = collect_rows(
        quality.with_text_statistics(
            create_documents_df(spark, list(enumerate(expected))).coalesce(1)
        )
    )
    assert {
        row["text"]: tuple(row[name] for name in COUNT_COLUMNS) for row in actual
    } == expected


def test_removes_lines_by_per_host_frequency(spark):
    thresholds = quality.QualityThresholds(
        max_line_documents=4, max_line_share=0.5, min_line_documents=3
    )
    format_footer = "Copyright {}, The Big Site and all of its many friends".format
    rows = [
        (
            n,
            f"{generate_text(n, 30)}\n{format_footer(2000 + n).upper() if n else format_footer(1999)}",
            None,
            "big",
        )
        for n in range(4)
    ]
    rows += [(4, f"{format_footer(2024)}\n{generate_text(4, 8)}", None, "big")]
    rows += [
        (n, f"{generate_text(n, 30)}\nat the limit\nat the limit", None, "big")
        for n in range(5, 9)
    ]
    rows += [(n, generate_text(n, 30), None, "big") for n in range(9, 14)]
    rows += [
        (0, rows[0][1], None, "other"),
        *((n, f"menu\n{generate_text(n, 30)}", None, None) for n in range(20, 23)),
    ]
    actual = collect_rows(
        quality.apply_quality_rules(create_documents_df(spark, rows), limits=thresholds)
    )
    changed = {
        (row["doc_id"], row["source"]): row["clean_text"]
        for row in actual
        if row["clean_text"] != row["text"]
    }
    assert changed == {
        (n, "big"): generate_text(n, 8 if n == 4 else 30) for n in range(5)
    } | {(n, None): generate_text(n, 30) for n in (20, 21, 22)}
    assert [
        (row["doc_id"], row["base_failed"], row["n_removed_words"])
        for row in actual
        if not row["kept"]
    ] == [(4, False, 11)]


def test_quality_rules_match_brute_force_with_skewed_hosts(spark):
    def normalise_line(line):
        return re.sub(r"\d", "0", re.sub("[ ,]", "", line.lower()))

    def generate_line():
        text = f"{generate_text(int(rng.expovariate(0.03)), 6)}{rng.choice(['', ','])} {rng.randrange(10)}"
        return rng.choice([text, text.upper()])

    rng = random.Random(0)
    hosts = ["hot"] * 150 + [None] * 5 + [f"small{n // 4}" for n in range(80)]
    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 12))), None, host)
        for n, host in enumerate(hosts)
    ]
    doc_counts = Counter(
        (host, line)
        for _, text, _, host in rows
        for line in set(map(normalise_line, text.split("\n")))
    )
    frequent_lines = {
        key
        for key, n in doc_counts.items()
        if n > 20 or (n >= 3 and n > hosts.count(key[0]) / 2)
    }
    actual = collect_rows(
        quality.apply_quality_rules(
            create_documents_df(spark, rows).withColumn("kept", F.lit("replaced"))
        )
    )
    for row in actual:
        clean_text = "\n".join(
            line
            for line in row["text"].split("\n")
            if (row["source"], normalise_line(line)) not in frequent_lines
        )
        has_enough_words = len(clean_text.split()) >= max(
            10, len(row["text"].split()) / 2
        )
        assert (row["clean_text"], row["kept"]) == (
            clean_text,
            has_enough_words and not row["base_failed"],
        )
    assert len(actual) == len(rows) and {
        row["kept"] for row in actual if not row["base_failed"]
    } == {True, False}


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *[(1, generate_text(1, 20))] * 30]
    actual = collect_rows(
        quality.apply_quality_rules(create_documents_df(spark, rows, clashing=True))
    )
    assert_rows_preserved(actual, rows)
    assert {row["doc_id"] for row in actual if row["kept"]} == {None, 1, 904, 907, 908}
    assert all(row["clean_text"] == row["text"] for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(quality.apply_quality_rules(create_documents_df(spark, []))) == []
    )


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    actual_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        actual_df.drop("kept", "n_removed_words"),
        run_duckdb_query(sample_dir, TEXT_STATISTICS),
    )
    assert actual_df.filter("kept and base_failed").isEmpty()
