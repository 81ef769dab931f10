import random

import pytest

from ratelake.llm import urls
from ratelake.llm.queries import URL_RULES
from tests.llm.corpus import make_df, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string"

# Synthetic URLs with their expected host, path, matched rule and verdict.
CASES = [
    (
        "https://WWW.Example.com/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://casino.example.com/de/", "casino.example.com", "/de/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://a.net/es/://b.com/\n#", "a.net", "/es/://b.com/\n", "net/es/", "block"),
    ("http://É.NET/fr", "É.net", "/fr", None, "allow"),
    ("http://casino24.example.org/", "casino24.example.org", "/", None, "block"),
    ("http://example.org/?q=%43ASINO", "example.org", "/", None, "block"),
    (
        "http://example.org/occasinoé/essex-poker",
        "example.org",
        "/occasinoé/essex-poker",
        None,
        "allow",
    ),
    ("http://example.org/poker/poker", "example.org", "/poker/poker", None, "allow"),
    ("http://free-bets.example.org/", "free-bets.example.org", "/", None, "block"),
    ("http://cheap.example.org/free", "cheap.example.org", "/free", None, "allow"),
    (
        "http://example.org/" + "a" * 300_000 + "/xxx",
        "example.org",
        "/" + "a" * 300_000 + "/xxx",
        None,
        "block",
    ),
    ("example.com/en/casino", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_take_precedence_over_term_blocklist(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    classified_df = urls.classify_urls(
        make_df(spark, [(i, case[0]) for i, case in cases], PAGES_SCHEMA), URL_RULES
    )
    assert to_sorted_tuples(
        row[:5] for row in classified_df.collect()
    ) == to_sorted_tuples((i, *case[1:]) for i, case in cases)


def test_counts_overlapping_terms_and_blocks_on_conflicting_rules(spark):
    blocklist = urls.TermBlocklist(strict=["Big-Win"], soft={"win": 0.5, "big": 0.25})
    rules = [urls.UrlRule("block", "a.org"), urls.UrlRule("allow", "a.org")]
    pages_df = make_df(spark, [(1, "http://a.org/big-win/win")], PAGES_SCHEMA)
    result = urls.classify_urls(pages_df, rules, blocklist).first()
    assert result[3:] == ("a.org/", "block", ["big-win"], ["big", "win"], 0.75, 4)


def test_hits_and_verdicts_match_naive_substring_search(spark):
    rng = random.Random(0)
    blocklist = urls.DEFAULT_TERM_BLOCKLIST
    terms = [*blocklist.strict, *blocklist.soft]
    fragments = [*terms, *map(str.upper, terms), *"-./_7sé" * 12]
    raw_urls = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(600)
    ]

    def compute_expected(raw_url):
        url = f" {raw_url.lower()} "
        hits = [
            term
            for term in terms
            for offset in range(len(url))
            if url.startswith(term, offset)
            if not (url[offset - 1].isalpha() or url[offset + len(term)].isalpha())
        ]
        soft = {
            hit: blocklist.soft[hit] for hit in sorted(hits) if hit in blocklist.soft
        }
        strict = sorted(set(hits) - soft.keys())
        is_blocked = strict or len(soft) >= 2 and sum(soft.values()) >= 1
        return (
            "block" if is_blocked else "allow",
            strict,
            list(soft),
            sum(soft.values()),
            len(hits),
        )

    classified_df = urls.classify_urls(
        make_df(spark, list(enumerate(raw_urls)), PAGES_SCHEMA)
    ).orderBy("page_id")
    assert [row[4:] for row in classified_df.collect()] == list(
        map(compute_expected, raw_urls)
    )


def test_handles_empty_blocklist_and_empty_input(spark):
    pages_df = make_df(spark, [(1, "http://casino.org/")], PAGES_SCHEMA)
    assert (
        urls.classify_urls(pages_df, vocabulary=urls.TermBlocklist([], {}))
        .first()
        .verdict
        == "allow"
    )
    assert urls.classify_urls(make_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        urls.classify_urls(
            make_df(spark, [], PAGES_SCHEMA), [urls.UrlRule("maybe", "org")]
        )
