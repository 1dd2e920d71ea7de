import random

from daytide.llm import queries, urls
from daytide.llm.urls_sql import URL_VERDICTS
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm.corpora import collect_rows

RULES_SCHEMA = "verdict string, host string, path string"


def create_pages_df(spark, page_urls):
    return spark.createDataFrame(list(enumerate(page_urls)), "page_id long, url string")


def test_sample_rules_produce_expected_verdicts(spark):
    expected = {
        "https://WWW.Example.com/en/A?x=/fr/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.net/fr/😀\n": ("É.net", "/fr/😀\n", "net/fr/", "block"),
        "://net/es/?u=http://com/": ("net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual_df = urls.apply_url_rules(
        create_pages_df(spark, expected),
        urls.build_rule_table(spark, queries.URL_RULES),
    )
    assert {url: tuple(rest) for _, url, *rest in actual_df.collect()} == expected


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels):
        host = ".".join(rng.choices(["a", "ab", "b"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices("x/é ", k=rng.randint(0, max_labels + 1))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(70)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(1000)]
    pages_df = create_pages_df(
        spark, [f"http://{host}{path}" for host, path in url_parts]
    )
    invalid_rules = [(None, "a", "/"), ("block", None, "/")]
    actual = collect_rows(
        urls.apply_url_rules(
            pages_df,
            spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA),
            default="review",
        )
    )
    assert len(actual) == len(url_parts)
    for row in actual:
        matching_rules = [
            (len(host + path), verdict == "block", len(host), host + path, verdict)
            for verdict, host, path in rules
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(None, "review")
        )[-2:]


def test_handles_duplicate_rows_conflicting_columns_and_empty_inputs(spark):
    rows = [(None, "http://a.net/es/" + "x" * 100_000, "old", "own", "own")] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, verdict string, _lane string, `a.b` string"
    )
    rules_df = urls.build_rule_table(spark, queries.URL_RULES)
    assert [
        (row["verdict"], row["_lane"], row["a.b"])
        for row in collect_rows(urls.apply_url_rules(pages_df, rules_df))
    ] == [("block", "own", "own")] * 2
    assert [
        row["verdict"]
        for row in collect_rows(urls.apply_url_rules(pages_df, rules_df.limit(0)))
    ] == ["allow"] * 2
    assert collect_rows(urls.apply_url_rules(pages_df.limit(0), rules_df)) == []


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir),
        run_duckdb_query(sample_dir, URL_VERDICTS),
    )
