"""Test the range join of URLs and rules against brute-force rule matching."""

import random

from lossloom.llm.url_filters import judge_urls
from lossloom.operators.small_tables import create_small_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    get_physical_plan,
    with_conflicting_columns,
)

# These URLs are synthetic.
EDGE_CASE_URLS = (
    *(
        None,
        "",
        "a.a/x",
        "://",
        "://a.a",
        "http://A.a/x",
        "http://a.a?x=/y",
        "http://a.a#/x",
    ),
    *(
        "http://a.a:80/x",
        "http://u@a.a/x",
        "http://a.a./x",
        "http://.a/x",
        "x?y=http://b.a/xy",
    ),
    *(
        "http://É.a/x\ny",
        "http://a/x\U0010ffff",
        "http://" + "b." * 5000 + "a/" + "x" * 50_000,
    ),
)


def run_url_filter(spark, pages, rules, **options):
    return judge_urls(
        with_conflicting_columns(
            create_small_table(spark, pages, "page_id long, url string")
        ),
        create_small_table(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def test_nested_rules_and_skewed_urls_match_brute_force(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (*generate_host_and_path(3, 5), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    urls = ["https://{}{}?q".format(*generate_host_and_path(4, 7)) for _ in range(1500)]
    pages = list(enumerate([*urls, *EDGE_CASE_URLS, *["http://b.a/xy"] * 800]))
    result_df = run_url_filter(spark, pages, rules, default="block")
    assert_same_rows(
        result_df,
        [
            (page_id, *brute_force.classify_url(url, rules, "block"))
            for page_id, url in pages
        ],
    )
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_edge_case_rules_and_duplicate_rows(spark):
    rules = [
        ("X.org", None, "block"),
        (None, "/", "block"),
        ("com", "/", None),
        ("net", "/", "?"),
    ]
    pages = [
        (1, "h://x.org"),
        (1, "h://x.org"),
        (None, "h://y.com/"),
        (None, "h://y.net/"),
    ]
    assert_same_rows(
        run_url_filter(spark, pages, rules),
        [
            (1, "x.org", "", "x.org", "block"),
            (1, "x.org", "", "x.org", "block"),
            (None, "y.com", "/", None, "allow"),
            (None, "y.net", "/", None, "allow"),
        ],
    )


def test_pages_differing_only_by_query_string_are_not_deduplicated(spark):
    pages = [(None, f"h://x.org/a?page={i}") for i in range(300)]
    result_df = run_url_filter(spark, pages, [("org", "/a", "block")])
    assert_same_rows(result_df, [(None, "x.org", "/a", "org/a", "block")] * 300)


def test_empty_tables(spark):
    assert run_url_filter(spark, [], [("a", "/", "block")]).collect() == []
    assert_same_rows(
        run_url_filter(spark, [(1, "h://a/")], []), [(1, "a", "/", None, "allow")]
    )
