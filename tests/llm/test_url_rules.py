"""Tests for URL filtering rules. All URLs are synthetic test data."""

import re

from rowloom.llm.corpus import compile_crawl_rules
from rowloom.llm.url_rules import index_rules, classify_urls, compile_pattern_rules
from rowloom.session import using_settings
from tests.llm.support import with_clashing_columns
from tests.support import FORCE_SHUFFLE_SETTINGS, to_multiset, make_df

PAGES_SCHEMA = "page_id BIGINT, url STRING"


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "allow",
            "example.net/en/",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "allow",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "block", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "block", "net/"),
        "http://example.net": ("example.net", "", "allow", None),
        "http://example.net:80/": ("example.net:80", "/", "allow", None),
        "http://É.com?to=http://a.net/": ("É.com", "", "allow", None),
        "http://a.com/example.com/de/\n": (
            "a.com",
            "/example.com/de/\n",
            "allow",
            None,
        ),
        "http://Casino-x.com/": ("casino-x.com", "/", "block", None),
        "http://casinos.com/": ("casinos.com", "/", "allow", None),
        "://org/fr/"
        + "a/" * 300_000: ("org", "/fr/" + "a/" * 300_000, "allow", "org/fr/"),
        **dict.fromkeys([None, "", "example.net/"], ("", "", "allow", None)),
    }
    rows = [(n, url) for url in cases for n in (1, 1, None)]
    pages_df = with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA))
    index_df = index_rules(compile_crawl_rules(spark), pages_df)
    classified_df = classify_urls(pages_df, index_df).drop("pattern_rule")
    assert to_multiset(classified_df) == to_multiset(
        (n, *result) for result in cases.values() for n in (1, 1, None)
    )
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert (token_by_rule["example.com/de/"], token_by_rule["^cheap^*pills^"]) == (
        "de",
        "cheap",
    )


def test_indexed_pattern_lookup_matches_brute_force(spark, rng):
    def random_text(fragments, max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(3, max_fragments)))

    def match_pattern(pattern, url):
        wildcards = {"*": ".*", "^": r"(?:^|[^a-z0-9]|\Z)"}
        return re.search(
            "".join(wildcards.get(c, re.escape(c)) for c in pattern), url, re.I
        )

    fragments = ["a", "B", "ab", "7", *"//..?\\$"]
    patterns = {
        random_text([*fragments, "*", "^"], 7): rng.choice(["allow", "block"])
        for _ in range(300)
    }
    urls = [random_text(fragments, 25) for _ in range(400)]
    rules = [*patterns.items(), (None, "block"), ("", "block"), ("*", None)]
    pages_df = make_df(spark, enumerate(urls), PAGES_SCHEMA)
    with using_settings(spark, FORCE_SHUFFLE_SETTINGS):
        compiled_df = compile_pattern_rules(
            make_df(spark, rules, "pattern STRING, verdict STRING")
        )
        classified_df = classify_urls(pages_df, index_rules(compiled_df, pages_df))
        actual = to_multiset(classified_df.select("page_id", "verdict", "pattern_rule"))
    best_matches = (
        max(
            [(len(p), v, p) for p, v in patterns.items() if match_pattern(p, url)]
            or [(0, "allow", None)]
        )
        for url in urls
    )
    assert actual == to_multiset(
        (n, *best_match[1:]) for n, best_match in enumerate(best_matches)
    )
