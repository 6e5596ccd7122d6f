"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_df, physical_plan
from trophylake.llm.bloom import BloomFilter
from trophylake.llm.queries import classify_pages
from trophylake.llm.url_filter import ALLOW, BLOCK, Rule, canonical_url, classify_urls


def create_urls_df(spark, urls):
    return create_df(spark, "page_id long, url string", enumerate(urls))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(5_000), "id")
    probes_df = spark.range(105_000)
    hits_df = bloom.possible_hits(probes_df, col("id"))
    assert hits_df.where("id < 5000").count() == 5_000
    assert hits_df.count() < 5_300
    assert (
        hits_df.count() + bloom.certain_misses(probes_df, col("id")).count() == 105_000
    )


def test_url_variants_normalize_to_same_canonical_url(spark):
    cases = {
        "HTTP://me@WWW.Shop.test.:80//a//b/?z=1&utm_source=x&y=2#top": "shop.test/a/b?y=2&z=1",
        "https://shop.test/a/b?y=2&z=1&ref=feed": "shop.test/a/b?y=2&z=1",
        "https://shop.test:8080/A?reference=1": "shop.test:8080/A?reference=1",
        "https://shop.test/#a?b": "shop.test",
        "shop.test/a": None,
        None: None,
    }
    assert_rows(
        create_urls_df(spark, cases).select("url", canonical_url(col("url"))),
        cases.items(),
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
            True,
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK, False),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK, False),
        "http://example.net?/en/": ("example.net", "", None, ALLOW, False),
        "http://planet/a": ("planet", "/a", None, ALLOW, False),
        "x://É.org/fr/\n://b": ("É.org", "/fr/\n://b", "org/fr/", ALLOW, False),
        "https://www.spam.test/offer/#now": (
            "www.spam.test",
            "/offer/",
            None,
            BLOCK,
            True,
        ),
        "spam.test/offer": ("", "", None, ALLOW, False),
        "http://long.test/"
        + "a" * 100_000: ("long.test", "/" + "a" * 100_000, None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
    }
    blocklist_df = create_urls_df(
        spark,
        [
            "http://spam.test/offer",
            "http://spam.test/offer",
            "http://a.example.net/en/1?x",
            None,
            "",
        ],
    )
    assert_rows(
        classify_pages(create_urls_df(spark, cases), blocklist_df),
        [(page_id, *row) for page_id, row in enumerate(cases.values())],
    )


@pytest.mark.usefixtures("many_partitions")
def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = spark.range(6_000).selectExpr(
        "id", "concat('http://a.test/', if(id < 3000, 0, id)) AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.where("id % 2 = 0"), max_filter_blocks=1
    )
    assert_rows(
        classified_df.select("id", "is_listed"),
        [(page_id, page_id < 3000 or page_id % 2 == 0) for page_id in range(6_000)],
    )
    assert "ShuffledHashJoin" in physical_plan(classified_df)


def test_handles_duplicates_tied_rules_conflicting_columns_and_empty_inputs(spark):
    pages_df = with_conflicting_columns(
        create_df(spark, "url string", [["http://a.test/"]] * 2),
        "canonical",
        "words",
        "page",
        "verdict",
    )
    classified_df = classify_urls(
        pages_df,
        create_urls_df(spark, []),
        [Rule(ALLOW, "a.test"), Rule(BLOCK, "a.test")],
    )
    assert_rows(
        classified_df.select("canonical", "words", "page", "verdict"),
        [("mine", "mine", "mine", BLOCK)] * 2,
    )
    assert_rows(classify_urls(create_urls_df(spark, []), pages_df), [])
