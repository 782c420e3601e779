"""Tests for the URL rule trie against a linear scan of all rules. All URLs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbline.llm.queries import URL_RULES
from curbline.llm.url_filter import VERDICTS, RuleTrie, classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"
LONG_PATH = "/en/" + "a/" * 50_000
CASES = [
    (
        "https://WWW.Example.NET/en/1?x=/de/",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    (
        "http://a.example.com/de/#top",
        "a.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("ftp://org/fr/x", "org", "/fr/x", "org/fr/", "allow"),
    ("http://É.org/go/http://a.net/", "É.org", "/go/http://a.net/", None, "allow"),
    ("http://example.net?next=/en/", "example.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        f"http://example.net{LONG_PATH}",
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
hosts = st.text("ab.", max_size=4)
paths = st.text("ab/", max_size=4)


@given(
    st.lists(st.tuples(hosts, paths, st.sampled_from(VERDICTS)), max_size=30),
    hosts,
    paths,
)
def test_trie_finds_longest_matching_rule(rules, host, path):
    matches = [
        (len(domain + prefix), len(domain), verdict == "block", domain + prefix)
        for domain, prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    assert RuleTrie(rules).longest_match(host, path) == max(
        matches, default=(-1, -1, False, "")
    )


@pytest.mark.parametrize("trie_bytes", [1 << 20, 100])
def test_edge_case_urls_get_same_verdicts_with_single_or_sharded_trie(
    spark, trie_bytes
):
    pages = with_conflicting_columns(
        create_df(spark, "url string", [case[:1] for case in CASES]), "HOST"
    )
    classified = classify_urls(
        pages, create_df(spark, RULES_SCHEMA, URL_RULES), trie_bytes=trie_bytes
    )
    assert_rows_equal(
        classified.select("url", "host", "path", "rule", "verdict"), CASES
    )
    assert_rows_equal(
        classified.select("key", "_helper0").distinct(), [("mine", "mine")]
    )


def test_block_wins_ties_and_null_host_or_path_is_wildcard(spark):
    rules = [("A.io", "/", "allow"), ("a.io", "/", "block")]
    rules += [(None, "/ok", "allow"), ("io", None, None)]
    pages = create_df(
        spark, "url string", zip(["x://a.io/", "x://b.io/okay", "x://b.io/"])
    )
    classified = classify_urls(
        pages, create_df(spark, RULES_SCHEMA, rules), default="block"
    )
    expected = [("a.io/", "block"), ("/ok", "allow"), (None, "block")]
    assert_rows_equal(classified.select("rule", "verdict"), expected)
    assert "Exchange" not in get_physical_plan(classified)


def test_unknown_verdict_raises_value_error():
    with pytest.raises(ValueError, match="unknown verdict"):
        RuleTrie([("a.io", "/", "deny")])


def test_handles_empty_pages_and_rules(spark):
    pages = create_df(spark, "url string", [("x://a.net/",)])
    rules = create_df(spark, RULES_SCHEMA, URL_RULES)
    assert classify_urls(pages.limit(0), rules).isEmpty()
    assert_rows_equal(
        classify_urls(pages, rules.limit(0)).select("verdict"), [("allow",)]
    )
