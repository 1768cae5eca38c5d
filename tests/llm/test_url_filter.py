"""Tests for URL filtering. All URLs and pages are synthetic."""

import pytest

from locusloom.llm.queries import URL_RULES
from locusloom.llm.url_filter import (
    Rule,
    fit_templates,
    classify_urls,
    label_by_content,
)
from tests.llm.corpus import sort_rows, with_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, is_bad boolean"


def make_labelled_urls(prefix: str, n_pages: int, n_bad: int) -> list[tuple]:
    return [(f"https://{prefix}/{i}", i < n_bad) for i in range(n_pages)]


@pytest.fixture(scope="module")
def tree(spark):
    rows = [
        row
        for folder in "abcdefgh"
        for row in make_labelled_urls(f"shop.test/{folder}/item", 10, 1)
    ]
    rows += [
        row
        for folder in "abcdefgh"
        for row in make_labelled_urls(f"shop.test/{folder}/popup", 2, 2)
    ]
    rows += make_labelled_urls("shop.test/ads", 20, 19) + make_labelled_urls(
        "shop.test/track", 20, 20
    )
    rows += (
        make_labelled_urls("news.test/ads", 300, 3)
        + make_labelled_urls("spam.test/x", 12, 12)
        + make_labelled_urls("new.test/x", 1, 1)
    )
    rows += [("https://shop.test/ads/77", None), (None, True), (None, None)]
    return fit_templates(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    )


def test_templates_classify_unseen_urls(spark, tree):
    expected = {
        "http://shop.test/ads/999?x=1": ("/ads?and 1 more/?", "block"),
        "http://SHOP.test/track/0123456789abcdef/more": ("/ads?and 1 more/?", "block"),
        "http://shop.test/track/allowed": ("/ads?and 1 more/?", "allow"),
        "http://shop.test/z/popup/5": ("/?/popup/?", "block"),
        "http://shop.test/z/item/5": ("/?/item/?", "allow"),
        "http://shop.test/z": ("/?", "allow"),
        "http://news.test/ads/1": ("/?/?", "allow"),
        "http://spam.test/else": ("/?", "block"),
        "http://new.test/x/2": ("/?/?", "allow"),
        "http://unknown.test/ads/1": (None, "allow"),
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    classified = classify_urls(
        urls, tree, [Rule("allow", "shop.test", "/track/allowed")]
    ).collect()
    assert {row.url: (row.template, row.verdict) for row in classified} == expected


def test_purity_is_smoothed_towards_parent(tree):
    nodes = {row.template: row for row in tree.where("host = 'shop.test'").collect()}
    merged = nodes["/ads?and 1 more"]
    assert (merged.n_urls, merged.n_labelled, merged.n_bad) == (41, 40, 39)
    assert merged.purity == pytest.approx((39 + 2 * nodes[""].purity) / 42)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en" + "/x" * 20_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "http://WWW.Éxample.NET/En/?a=/en/",
            "www.Éxample.net",
            "/En/",
            "net/",
            "block",
        ),
        (
            "http://a.example.net/en/1#x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://x.org/fr/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "://example.com/de/a\nb",
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        ("x://org/fr/", "org", "/fr/", "org/fr/", "allow"),
        (
            "http://example.net" + long_path,
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    empty_tree = fit_templates(spark.createDataFrame([], LABELLED_URLS_SCHEMA))
    urls = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    )
    classified = classify_urls(urls, empty_tree, URL_RULES)
    assert sort_rows(
        classified.select("url", "host", "path", "rule", "verdict").collect()
    ) == sort_rows(expected)
    assert classify_urls(urls.limit(0), empty_tree).collect() == []


def test_derives_weak_labels_from_content(spark):
    expected = {
        "<p>Best CASINO</p>": True,
        "<a href='casino'>alphabets</a>": False,
        "a | b | c": True,
    }
    expected |= {"": False, None: None}
    pages = spark.createDataFrame([(html,) for html in expected], "html string")
    assert dict(label_by_content(pages).collect()) == expected
