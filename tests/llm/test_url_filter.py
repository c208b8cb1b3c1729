"""Test URL rule matching and block propagation through aliases. All URLs are synthetic."""

import pytest

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.llm.queries import URL_RULES
from ledgerhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_url_rules
from ledgerhouse.llm.urls import extract_declared_aliases
from tests.llm.corpus import with_conflicting_columns
from tests.rows import assert_rows_equal, create_df


def make_pages(spark, rows):
    return create_df(spark, "url string, html string, page_id bigint", rows)


def canonical(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def refresh(url):
    return f"<META content='0; URL={url}' HTTP-EQUIV=Refresh>"


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    expected = [
        ("http://A.Net/x", "a.net", "/x", "net/", BLOCK),
        ("http://A.Net/x", "a.net", "/x", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        (
            "http://m.example.net/en/1?a#b",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://anexample.com/de/", "anexample.com", "/de/", None, ALLOW),
        ("http://example.com?/de/", "example.com", "", None, ALLOW),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
        (
            "x\n://Ä.org/fr/\nhttp://a.net/",
            "Ä.org",
            "/fr/\nhttp://a.net/",
            "org/fr/",
            ALLOW,
        ),
        ("http://tie.test/", "tie.test", "/", "tie.test/", ALLOW),
        (f"http://{long_host}/", long_host, "/", "net/", BLOCK),
        ("a.net/x", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    edge_case_rules = [
        (BLOCK, "tie.test", "/"),
        (ALLOW, "TIE.test", "/"),
        (BLOCK, None, None),
    ]
    pages_df = with_conflicting_columns(
        make_pages(spark, [row[:1] for row in expected])
    )
    verdicts_df = apply_url_rules(
        pages_df, create_url_rules(spark, [*URL_RULES, *URL_RULES, *edge_case_rules])
    )
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark):
    redirect_chain = [
        (f"http://hop.test/{hop}", refresh(f"/{hop + 1}"), BLOCK, "net/")
        for hop in range(20)
    ]
    rows = [
        *redirect_chain,
        ("https://HOP.test/20#top", canonical("//uncrawled.net/"), BLOCK, "net/"),
        ("http://spam.net/a", canonical("http://mirror.test"), BLOCK, None),
        ("http://mirror.test/", None, BLOCK, "net/"),
        ("http://mirror.test/?page=2", "", ALLOW, None),
        ("http://short.test/x", None, BLOCK, "example.com/de/"),
        ("http://shared.test/", None, ALLOW, "org/fr/"),
        ("http://thief.net/", canonical("http://shared.test/"), BLOCK, None),
        ("http://owner.org/fr/", canonical("http://shared.test/"), ALLOW, None),
        (None, canonical("http://spam.net/a"), ALLOW, None),
    ]
    redirects = [
        ("http://short.test/x", "http://example.com/de/x"),
        (None, "http://a.net/"),
    ]
    verdicts_df = apply_url_rules(
        make_pages(spark, [row[:2] for row in rows]),
        create_url_rules(spark, URL_RULES),
        create_df(spark, "source string, target string", redirects),
    )
    assert_rows_equal(
        verdicts_df.select("url", "verdict", "alias_rule"),
        [(r[0], *r[2:]) for r in rows],
    )


def test_resolves_relative_links_and_ignores_non_alias_markup(spark):
    expected_by_href = {
        "c": "https://a.test/x/y/c",
        "../../../c/./d/..": "https://a.test/c/",
        "?a=1&amp;b=2": "https://a.test/x/y/z?a=1&b=2",
        "//b.test/c#top": "https://b.test/c",
    }
    ignored_markup = f"<!-- {canonical('/old')} --><script>{refresh('/s')}</script><link rel=icon href=/i>"
    html = (
        "".join(map(canonical, expected_by_href))
        + ignored_markup
        + "<link " * 50_000
        + "<!--" * 50_000
    )
    aliases_df = extract_declared_aliases(
        make_pages(spark, [("https://a.test/x/y/z?q", html)])
    )
    assert_rows_equal(aliases_df.select("target"), zip(expected_by_href.values()))


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert apply_url_rules(
        make_pages(spark, []), create_url_rules(spark, URL_RULES)
    ).isEmpty()
    verdicts_df = apply_url_rules(
        make_pages(spark, [("http://a.net/",)]), create_url_rules(spark, [])
    )
    assert_rows_equal(verdicts_df.select("verdict"), [(ALLOW,)])
    with pytest.raises(ConfigurationError):
        create_url_rules(spark, [("ban", "net", "/")])
