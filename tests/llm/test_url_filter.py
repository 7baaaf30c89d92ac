"""Test URL allowlist and blocklist rules."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotelytics.llm.queries import URL_RULES
from quotelytics.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlTrie, apply_url_rules
from tests.llm.corpora import executed_plan, sorted_rows, with_clashing_columns

# These URLs are synthetic test data.
CASES = [
    (
        "https://A.Example.COM/en/x?q=/es/#f",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", ALLOW),
    ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com?to=/en/", "example.com", "", None, ALLOW),
    ("x://É.net/fr/a\nb://c", "É.net", "/fr/a\nb://c", "net/fr/", BLOCK),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
    (
        "http://net/es/" + "a/" * 100_000,
        "net",
        "/es/" + "a/" * 100_000,
        "net/es/",
        BLOCK,
    ),
    ("example.net/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]
HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/".__add__)
RULES = st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)


def test_urls_get_expected_verdicts_despite_column_name_collisions(spark):
    pages = with_clashing_columns(
        spark.createDataFrame([case[:1] for case in CASES], "url string")
    )
    verdicts = apply_url_rules(pages, URL_RULES)
    assert verdicts.columns == pages.columns
    actual = verdicts.select("url", "host", "path", "rule", "verdict")
    assert sorted_rows(actual) == sorted_rows(CASES)
    assert executed_plan(verdicts).count("ArrowEvalPython") == 1


@given(st.lists(RULES, max_size=25), HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    ranked = sorted(
        matching, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    )
    assert UrlTrie(rules).longest_match(host, path) == (ranked[-1] if ranked else None)


def test_handles_empty_rules_and_empty_table(spark):
    pages = spark.createDataFrame([("http://example.org/",)], "url string")
    assert apply_url_rules(pages, [], default=BLOCK).first().verdict == BLOCK
    assert apply_url_rules(pages.where("url IS NULL"), URL_RULES).collect() == []


@pytest.mark.parametrize(
    "fields", [("deny", "a"), (BLOCK, ""), (BLOCK, "a/b"), (BLOCK, "a", "b")]
)
def test_rejects_malformed_rule(fields):
    with pytest.raises(ValueError):
        UrlRule(*fields)
