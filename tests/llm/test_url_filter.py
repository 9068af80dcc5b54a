"""Tests for URL rules, blocklists and the Bloom filter used to prefilter lookups."""

import random

import pytest
from pyspark.sql import functions as F

from pulselake.llm.bloom import BlockedBloomFilter
from pulselake.llm.url_filter import canonical, classify_urls
from tests.builders import make_df, values
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    assert_native_plan,
    in_order,
    with_clashing_columns,
)

RULE_COLUMNS = "host STRING, path STRING, verdict STRING"
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("example.com", "/en/", "block"),
    ("WWW.example.com", "/en/", "allow"),
    ("example.org", "/shop/cart", "block"),
    ("example.org", "/shop/cart", "allow"),
    ("test", None, "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
LISTED_URLS = [
    "http://www.example.net/a/?b=2&a=1",
    "https://example.com/listed",
    "no scheme",
    None,
]
# URL: (host, path, rule, verdict)
EXPECTED_VERDICTS = {
    "https://Blog.EXAMPLE.com/en/1?x=/de/#y": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://www.example.com/en/1": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com/en": ("example.com", "/en", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "https://example.com/listed": ("example.com", "/listed", "com/", "allow"),
    "x://example.org/shop/carts://a": (
        "example.org",
        "/shop/carts://a",
        "example.org/shop/cart",
        "block",
    ),
    "https://example.org/shop/car": ("example.org", "/shop/car", None, "allow"),
    "https://É.test": ("É.test", "", "test", "block"),
    "https://example.net:443/a?a=1&utm_source=x&b=2#top": (
        "example.net:443",
        "/a",
        None,
        "block",
    ),
    "https://example.net/a?a=1": ("example.net", "/a", None, "allow"),
    f"https://{'a.' * 5000}com{'/b' * 5000}": (
        f"{'a.' * 5000}com",
        "/b" * 5000,
        "com/",
        "allow",
    ),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_urls_df(spark, urls: list):
    return make_df(spark, "url STRING", [(url,) for url in urls])


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    urls_df = with_clashing_columns(
        make_urls_df(spark, [*EXPECTED_VERDICTS] * 2), "host", "path", "rule", "verdict"
    )
    result_df = classify_urls(
        urls_df, make_df(spark, RULE_COLUMNS, RULES), make_urls_df(spark, LISTED_URLS)
    )
    expected = in_order(
        [(url, *verdict) for url, verdict in EXPECTED_VERDICTS.items()] * 2
    )
    assert values(result_df, "url", "host", "path", "rule", "verdict") == expected
    assert_clashing_columns_kept(result_df)
    assert_native_plan(result_df)


@pytest.mark.parametrize("max_filter_bytes", [64, 2**20])
def test_matches_brute_force_even_with_saturated_bloom_filter(spark, max_filter_bytes):
    rng = random.Random(0)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = {make_host_and_path(): rng.choice(["allow", "block"]) for _ in range(400)}
    host_paths = [make_host_and_path() for _ in range(500)]
    expected = []
    for host, path in host_paths:
        matches = [
            (h + p, rules[h, p])
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = min(
            matches,
            key=lambda rule: (-len(rule[0]), rule[1] != "block", rule[0]),
            default=(None, "allow"),
        )
        expected.append((host, path, *best_match))
    rules_df = make_df(
        spark, RULE_COLUMNS, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    result_df = classify_urls(
        make_urls_df(spark, [f"http://{h}{p}" for h, p in host_paths]),
        rules_df,
        max_filter_bytes=max_filter_bytes,
    )
    assert values(result_df, "host", "path", "rule", "verdict") == in_order(expected)


def test_handles_empty_input_rules_and_blocklist(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), make_df(spark, RULE_COLUMNS, RULES)
        ).collect()
        == []
    )
    result_df = classify_urls(
        make_urls_df(spark, ["http://a.test/"]),
        make_df(spark, RULE_COLUMNS, []),
        make_urls_df(spark, []),
    )
    assert values(result_df, "rule", "verdict") == [(None, "allow")]


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://a.test/x",
        "HTTPS://user:made-up@WWW.A.test.:443//x/index.html?gclid=1&#z",
        "ftp://a.test/x/",
    ]
    distinct_urls = [
        "http://a.test/X",
        "http://a.test:8080/x",
        "http://a.test/x?page=2",
        "http://wwwa.test/x",
    ]
    canonical_df = make_urls_df(spark, equivalent_urls + distinct_urls).select(
        canonical(F.col("url"))
    )
    assert len(set(values(canonical_df))) == 1 + len(distinct_urls)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, scratch):
    bloom = BlockedBloomFilter(spark.range(16_000), "id", scratch)
    hits_df = bloom.possible_hits(
        spark.range(216_000).selectExpr("int(id) AS id"), F.col("id")
    )
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 16000)", "count_if(id >= 16000)"
    ).first()
    assert true_positives == 16_000 and 0 < false_positives < 0.003 * 200_000
