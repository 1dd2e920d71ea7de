import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daytide.llm.line_templates import (
    TemplateTree,
    boilerplate_lines,
    remove_boilerplate,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    create_documents_df,
    generate_text,
    collect_rows,
    split_words,
)

NAMES = ["ann", "bob", "cyd", "dee", "eve", "fay"]


def remove_templates_brute_force(texts, tree):
    def mask_tokens(line):
        return tuple(
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in split_words(line)
        )

    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[: tree.depth], pos, token)
            for pos, token in enumerate(tokens)
        ]

    def is_similar(ranks, min_rank):
        return sum(rank >= min_rank for rank in ranks) >= tree.min_similarity * len(
            ranks
        )

    def get_templates(tokens):
        frequencies = [
            counts[key] if counts[key] >= tree.min_documents else -math.inf
            for key in get_token_keys(tokens)
        ]
        cardinality_ranks = [
            -len(values[key[:3]]) if count > 0 else count
            for key, count in zip(get_token_keys(tokens), frequencies)
        ]
        candidates = {
            tuple(
                token if rank >= min_rank else "<*>"
                for token, rank in zip(tokens, ranks)
            )
            for ranks in (frequencies, cardinality_ranks)
            for min_rank in set(ranks) - {-math.inf}
            if is_similar(ranks, min_rank)
        }
        return {
            template
            for template in candidates
            if sum(map(str.isalpha, template)) >= tree.min_worded * len(tokens)
        }

    lines = [
        tokens
        for text in set(texts)
        for tokens in set(map(mask_tokens, text.split("\n")))
    ]
    counts = Counter(key for tokens in lines for key in get_token_keys(tokens))
    values = defaultdict(set)
    texts_by_template = defaultdict(set)
    for tokens in lines:
        if is_similar(
            [counts[key] for key in get_token_keys(tokens)], tree.min_documents
        ):
            for key in get_token_keys(tokens):
                values[key[:3]].add(key[3])
    for text in texts:
        for line in text.split("\n"):
            for template in get_templates(mask_tokens(line)):
                texts_by_template[template].add(text)
    recurring = {
        template
        for template, matches in texts_by_template.items()
        if len(matches) >= tree.min_documents
    }
    return {
        text: "\n".join(
            line
            for line in text.split("\n")
            if not get_templates(mask_tokens(line)) & recurring
        )
        for text in texts
    }


def make_word(prefix, number):
    return prefix + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_byline(author_id, forum_id, suffix="section of this site"):
    return f"Posted by {make_word('name', author_id)} in the {make_word('forum', forum_id)} {suffix}"


def test_variable_fields_become_wildcards(spark):
    rows = [
        (
            n,
            f"Posted by {name} on 2024-0{n}-01 in the main forum\n{generate_text(n, 9)}\n\nWrite to {name}@example.org",
        )
        for n, name in enumerate(NAMES)
    ]
    # Non-matches: one line in the same leaf but below the similarity threshold, and a similar line in another leaf.
    rows += [
        (7, "Posted by night trains that never reach the forum"),
        (8, "Posted by ann on 1 in the main forum too"),
    ]
    docs_df = create_documents_df(spark, rows)
    template_counts = Counter(
        (row["line_no"], row["template"])
        for row in collect_rows(boilerplate_lines(docs_df))
    )
    assert template_counts == {
        (0, "Posted by <*> on <*> in the main forum"): 6,
        (3, "Write to <*>"): 6,
    }
    actual = {
        row["doc_id"]: (row["clean_text"], row["n_removed_lines"])
        for row in collect_rows(remove_boilerplate(docs_df))
    }
    assert actual == {n: (generate_text(n, 9) + "\n", 2) for n in range(6)} | {
        n: (text, 0) for n, text in rows[6:]
    }


@pytest.mark.parametrize(
    "fields", [[(n, n) for n in range(40)], [divmod(n, 100) for n in range(10_000)]]
)
def test_two_alphabetic_fields_become_wildcards_at_any_corpus_size(spark, fields):
    rows = [
        (n, f"{make_byline(*pair)}\n{make_word('body', n)}")
        for n, pair in enumerate(fields)
    ]
    actual = Counter(
        (row["line_no"], row["template"])
        for row in collect_rows(boilerplate_lines(create_documents_df(spark, rows)))
    )
    assert actual == {(0, "Posted by <*> in the <*> section of this site"): len(rows)}


def test_detects_rare_template_sharing_leaf_with_frequent_template(spark):
    """Within the shared leaf, the rare template's constant tokens are less frequent than its field values."""
    texts = [make_byline(*divmod(n, 30)) for n in range(900)] + [
        make_byline(n, n, "corner for our guests") for n in range(6)
    ]
    docs_df = create_documents_df(
        spark, list(enumerate([*texts, make_byline(1, 2, "and then never again")]))
    )
    assert Counter(
        row["template"] for row in collect_rows(boilerplate_lines(docs_df))
    ) == {
        "Posted by <*> in the <*> section of this site": 900,
        "Posted by <*> in the <*> corner for our guests": 6,
    }


def test_keeps_lines_that_share_only_numeric_fields(spark):
    # Synthetic sentences without spaces, plus synthetic table rows.
    cjk_sentences = [
        "他在1990年出生于北京。",
        "这本书共有300页。",
        "会議は10時に始まります。",
        "彼女は猫を2匹飼っている。",
        "今天气温是25度。",
    ]
    bodies = [
        f"{line}\n{n} {n * n}.5 1{n}%\n| {n} | 7{n} |\nrow,{n},x"
        for n, line in enumerate(cjk_sentences)
    ]
    rows = [
        (n, f"Page {n} of 99\n{text}\n第{n}页，共99页") for n, text in enumerate(bodies)
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "clean_text", F.lit("replaced")
    )
    assert {
        row["doc_id"]: row["clean_text"]
        for row in collect_rows(remove_boilerplate(docs_df))
    } == dict(enumerate(bodies))


def test_matches_brute_force_with_skewed_leaf(spark):
    rng = random.Random(0)
    tree = TemplateTree(depth=1, min_documents=3, min_similarity=0.6)

    def generate_line():
        tokens = [
            rng.choice(["a", "b", "7", generate_text(rng.random(), 1)])
            for _ in range(rng.randint(0, 4))
        ]
        return " ".join(
            [rng.choice(["hot", "hot", generate_text(rng.randrange(30), 1)]), *tokens]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 5))) for _ in range(200)
    ]
    actual = collect_rows(
        remove_boilerplate(create_documents_df(spark, list(enumerate(texts))), tree)
    )
    assert {
        row["text"]: row["clean_text"] for row in actual
    } == remove_templates_brute_force(texts, tree)
    assert 50 < sum(row["n_removed_lines"] for row in actual) < 500


def test_duplicates_and_edge_case_rows_are_unchanged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "the same\ntwo lines") for n in range(9)),
        (20, "again\n" * 9),
    ]
    actual = collect_rows(
        remove_boilerplate(create_documents_df(spark, rows, clashing=True))
    )
    assert_rows_preserved(actual, rows)
    assert all(
        row["clean_text"] == row["text"] and row["n_removed_lines"] == 0
        for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_boilerplate(create_documents_df(spark, []))) == []
