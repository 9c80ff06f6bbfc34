"""Test rule-based URL classification and the template tree fallback. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from lectern.llm import queries
from lectern.llm.url_filter import classify_urls, host_has_spam_word
from tests.llm.support import pages
from tests.support.rows import assert_same_rows, create_df

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http:///es/",
    "HTTP://A.Example.ORG/es/É?x#y",
    "http://example.org",
    "http://example.org?/es/",
    "http://example.org/en/12",
    "http://example.org/en/2",
    "http://badexample.org/es/",
    "http://example.org/ES/",
    "http://org/",
    "http://a.com/de",
    "http://a.com/de/#top",
    "http://a.com:80/de/",
    "http://İ.com/fr/\nx",
    "a?b://x.com/de/://y.org/",
    "http://a.net" + "/deep" * 5000,
]


def reference_rule_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def select_rule_verdicts(verdicts_df):
    return verdicts_df.select(
        "page_id", "host", "path", "rule", when(isnotnull("rule"), col("verdict"))
    )


def test_edge_case_urls_use_longest_matching_rule(spark):
    rows = [(n or None, url, None) for n, url in enumerate(EDGE_CASE_URLS)] * 2
    verdicts_df = classify_urls(
        pages(spark, rows), host_has_spam_word(col("url")), queries.URL_RULES
    )
    assert_same_rows(
        select_rule_verdicts(verdicts_df),
        [(page_id, *reference_rule_verdict(url)) for page_id, url, _ in rows],
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}


def test_report_applies_rules_and_blocks_spam_hosts(spark, corpus):
    verdicts_df = queries.url_verdicts(spark, corpus.folder)
    assert_same_rows(
        select_rule_verdicts(verdicts_df),
        [
            (page.page_id, *reference_rule_verdict(page.url))
            for page in corpus.pages.collect()
        ],
    )
    unmatched_rows = verdicts_df.filter("rule IS NULL").collect()
    spam_rows = [
        row
        for row in unmatched_rows
        if re.search("casino|bets|pills|spam|adult", row.host)
    ]
    assert {row.verdict for row in spam_rows} == {"block"}
    assert sum(row.verdict == "block" for row in unmatched_rows) < 0.15 * len(
        unmatched_rows
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_labels_propagate_only_within_template(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    names = [
        "".join("abcdefghij"[int(digit)] for digit in f"{n:02}") for n in range(40)
    ]
    labelled_paths = [
        (f"/user/{name}/calendar/2024-{n}", True if n % 4 == 0 else None)
        for n, name in enumerate(names)
    ]
    labelled_paths += [
        (f"/user/{name}/posts", False if n % 4 == 0 else None)
        for n, name in enumerate(names)
    ]
    labelled_paths += [
        (f"/shop/{category}/{n}", n > 0)
        for category in ("hats", "toys")
        for n in range(10)
    ]
    labelled_paths += [
        (f"/wiki/{segment}/{n}", segment == "edit")
        for segment in ("edit", "page")
        for n in range(10)
    ]
    labelled_paths += [(f"/shop/help/{n}", None) for n in range(10)] + [("/", None)]
    rows = [(0, f"http://a.test{path}", label) for path, label in labelled_paths]
    rows += [(0, "http://b.test/shop/hats/1", None), (0, "http://c.test/once", True)]
    verdicts_df = classify_urls(
        create_df(spark, "page_id long, url string, bad boolean", rows), col("bad")
    )

    actual = {
        row.host + row.path: (row.template, row.verdict)
        for row in verdicts_df.collect()
    }
    assert actual["a.test/user/ab/calendar/2024-1"] == (
        "a.test/user/*/calendar/{n}-{n}",
        "block",
    )
    assert actual["a.test/user/ab/posts"] == ("a.test/user/*/posts", "allow")
    assert (
        actual["a.test/shop/hats/0"]
        == actual["a.test/shop/toys/3"]
        == ("a.test/shop/*/{n}", "block")
    )
    assert actual["a.test/shop/help/1"] == ("a.test/shop/help/{n}", "allow")
    assert actual["a.test/wiki/edit/1"] == ("a.test/wiki/edit/{n}", "block")
    assert actual["a.test/wiki/page/1"] == ("a.test/wiki/page/{n}", "allow")
    assert actual["a.test/"] == ("a.test", "allow")
    assert actual["b.test/shop/hats/1"][1] == actual["c.test/once"][1] == "allow"


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark), lit(None)).isEmpty()
