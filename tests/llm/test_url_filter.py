"""Test URL rule matching and the exactness of the underlying Bloom filter cascade."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from flightlake.llm.bloom_cascade import build_cascade
from flightlake.llm.frames import create_literal_df
from flightlake.llm.production import URL_RULES
from flightlake.llm.url_filter import evaluate_urls, filter_allowed_pages
from tests.llm.corpus import CONFLICTING_COLUMNS, collect_multiset

FIELDS = "verdict string, host string, path string"

# Synthetic URLs mapped to the expected (host, path, rule, verdict).
EXPECTED = {
    "HTTP://Www.Example.NET/en/A?x=/": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/en": ("example.net", "/en", "net/", "block"),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
    "https://example.net": ("example.net", "", None, "allow"),
    "https://net/#top": ("net", "/", "net/", "block"),
    "https://planet/": ("planet", "/", None, "allow"),
    "https://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://a.example.com/de/?u=x://b.org/fr/": (
        "a.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "x://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, "net/", "block"),
}


def pages(spark, ids, urls):
    df = spark.createDataFrame(
        pa.table({"page_id": pa.array(ids, pa.int64()), "url": urls})
    )
    return df.select(
        "*", *(lit(0).alias(name) for name in (*CONFLICTING_COLUMNS, "path", "verdict"))
    )


def test_longest_matching_rule_takes_precedence(spark):
    ids = [*range(len(EXPECTED)), 0, None]
    urls = [*EXPECTED, *list(EXPECTED)[:2]]
    invalid_rules = [{"host": "planet", "path": "/"}, {"verdict": "block", "path": "/"}]
    rules_df = create_literal_df(spark, URL_RULES * 2 + invalid_rules, FIELDS)
    actual = collect_multiset(evaluate_urls(pages(spark, ids, urls), rules_df))
    assert actual == Counter(
        (page_id, *EXPECTED[url]) for page_id, url in zip(ids, urls)
    )


def test_filter_keeps_allowed_pages_and_preserves_schema(spark):
    pages_df = pages(spark, range(len(EXPECTED)), list(EXPECTED))
    allowed_df = filter_allowed_pages(
        pages_df, create_literal_df(spark, URL_RULES, FIELDS)
    )
    assert allowed_df.dtypes == pages_df.dtypes
    assert collect_multiset(allowed_df, "url") == Counter(
        (url,) for url in EXPECTED if EXPECTED[url][-1] == "allow"
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    rules_df = create_literal_df(spark, [], FIELDS)
    result_df = evaluate_urls(pages(spark, [1], ["x://a/"]), rules_df, default="block")
    assert collect_multiset(result_df) == Counter([(1, "a", "/", None, "block")])


def test_large_rule_set_matches_linear_search(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, max_parts)))
        return host, "/".join(
            ["", *rng.choices("xyz", k=rng.randint(0, max_parts - 1))]
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(200)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(2000)]
    expected = Counter()
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected[(page_id, *max(matching_rules, default=(0, "allow", None))[1:])] += 1
    rule_rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    pages_df = pages(
        spark, range(len(url_parts)), [f"x://{host}{path}" for host, path in url_parts]
    )
    result_df = evaluate_urls(pages_df, create_literal_df(spark, rule_rows, FIELDS))
    assert collect_multiset(result_df, "page_id", "verdict", "rule") == expected
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(200_000).selectExpr("string(id) AS key")
    members_df = universe_df.filter("key % 100 = 7")
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.levels) > 2
    assert sum(8 * level.hashing.words for level in cascade.levels) < 3 * 2000
    assert collect_multiset(
        universe_df.filter(cascade.contains(col("key")))
    ) == collect_multiset(members_df)
    with pytest.raises(ValueError, match="over 100 bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)
