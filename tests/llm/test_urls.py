"""Tests for URL filtering by site rules and weighted terms, using synthetic URLs."""

from __future__ import annotations

import random
import re
from urllib.parse import urlsplit

import pytest

from tests.helpers import read_rows
from tests.llm.corpora import with_conflicting_columns
from tokenloom.llm import queries
from tokenloom.llm.url_terms import UrlVocabulary
from tokenloom.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tokenloom.sources.tables import create_literal_df


def collect_url_verdicts(spark, urls, *args):
    pages_df = create_literal_df(
        spark, [{"url": url} for url in urls], "page_id bigint, url string"
    )
    return classify_urls(
        with_conflicting_columns(pages_df, "host", "verdict"), *args
    ).collect()


def brute_force_term_search(url, vocabulary=UrlVocabulary()):
    """Return the expected strict hits, soft hits, soft weight and verdict for a URL.

    A term matches if the run of letters containing it consists entirely of vocabulary terms.
    Terms in ``vocabulary.glued`` also match as substrings of the host.
    """
    parts = urlsplit(url)
    terms = [*vocabulary.strict, *vocabulary.soft]
    location_weights = {}
    terms_pattern = f"(?:{'|'.join(terms)})*"
    for text, weight in (
        (f"{parts.query}#{parts.fragment}", 0.25),
        (parts.path, 0.5),
        (parts.netloc, 1),
    ):
        for term in (term for term in terms if term in text.lower()):
            boundary_match = re.search(
                f"(?<![a-z]){terms_pattern}{term}{terms_pattern}(?![a-z])", text.lower()
            )
            if boundary_match or (weight == 1 and term in vocabulary.glued):
                location_weights[term] = weight
    strict_hits = sorted(location_weights.keys() & vocabulary.strict)
    soft_hits = sorted(location_weights.keys() & vocabulary.soft)
    weight = sum(vocabulary.soft[term] * location_weights[term] for term in soft_hits)
    return (
        strict_hits,
        soft_hits,
        weight,
        BLOCK if strict_hits or (len(soft_hits) > 1 and weight >= 2) else ALLOW,
    )


def test_hits_and_verdicts_match_brute_force_with_vocabulary_from_table(spark):
    term_rows = [
        ("AB", None, 1.5, None),
        ("ab", False, 0.5, False),
        ("bab", False, None, False),
        ("ca", False, 3.0, True),
    ]
    term_rows += [
        ("cccb", True, None, True),
        ("bbc", True, None, False),
        ("", True, 1.0, True),
        (None, True, 1.0, True),
    ]
    terms_df = spark.createDataFrame(
        term_rows, "term string, strict boolean, weight double, glued boolean"
    )
    vocabulary = UrlVocabulary.from_table(terms_df)
    rng = random.Random(1)
    assert vocabulary.soft == {"ab": 1.5, "bab": 1, "ca": 3}
    substrings = ["ab", "bab", "ca", "cc", "b", "-", "7", "."]
    url_parts = (
        ("".join(rng.choices(substrings, k=5)) for _ in range(3)) for _ in range(3_000)
    )
    rows = collect_url_verdicts(
        spark, ["http://{}/{}?{}".format(*parts) for parts in url_parts], (), vocabulary
    )
    actual = [
        (row.strict_hits, row.soft_hits, row.soft_weight, row.verdict) for row in rows
    ]
    assert actual == [brute_force_term_search(row.url, vocabulary) for row in rows]


def test_host_terms_outweigh_path_and_query_terms(spark):
    cases = {
        "http://pornhub.com/": BLOCK,
        "http://onlinecasino.com/": BLOCK,
        "http://shop.example.com/track?src=click": ALLOW,
        "http://support.example.com/stop-spam-for-free": ALLOW,
    }
    assert {row.url: row.verdict for row in collect_url_verdicts(spark, cases)} == cases


def test_supports_rules_table_too_large_to_broadcast(spark, as_if_large):
    blocklist_df = spark.range(5_000).selectExpr(
        "'block' AS verdict", "concat('s', id, '.org') AS host", "NULL AS path"
    )
    rules_df = blocklist_df.union(
        spark.sql("VALUES ('allow', 'a.s7.org', '/ok'), ('allow', NULL, '/')")
    )
    cases = {
        "http://b.a.s7.org/ok/1": "a.s7.org/ok",
        "http://a.s7.org/": "s7.org",
        "http://xs7.org/": None,
        None: None,
    }
    assert {
        row.url: row.rule
        for row in collect_url_verdicts(spark, cases, rules_df.union(rules_df))
    } == cases


def test_rejects_oversized_vocabulary_before_collect(spark):
    terms_df = spark.range(300_000).selectExpr(
        "concat('term', id) AS term", "true strict", "1 weight", "true glued"
    )
    with pytest.raises(ValueError, match="as rules"):
        UrlVocabulary.from_table(terms_df)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/casino?x#y": (
            "www.example.net",
            "/en/casino",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://a.b.example.com/de/1#/": (
            "a.b.example.com",
            "/de/1",
            "example.com/de/",
            BLOCK,
        ),
        "x://É.org/fr/\nhttp://a.net/": (
            "É.org",
            "/fr/\nhttp://a.net/",
            "org/fr/",
            ALLOW,
        ),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = collect_url_verdicts(spark, [*cases, *cases], queries.SITE_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *cases.values()
    ] * 2


def test_terms_match_at_word_boundaries(spark):
    cases = {
        "http://best-CASINO24.com/": (["casino"], [], BLOCK),
        "http://a.com/?q=%63asino": (["casino"], [], BLOCK),
        "http://freecasinobonus.com/": (["casino"], ["bonus", "free"], BLOCK),
        "http://specialist.essex.com/alphabet/window": ([], [], ALLOW),
        "http://cheap-pills.com/": ([], ["cheap", "pills"], BLOCK),
        "http://adult.com/adult/adult-education": ([], ["adult"], ALLOW),
        "http://a.com/free/download": ([], ["download", "free"], ALLOW),
        f"http://a.com/{'free' * 100_000}x/xxx": (["xxx"], [], BLOCK),
    }
    assert [
        (row.strict_hits, row.soft_hits, row.verdict)
        for row in collect_url_verdicts(spark, cases)
    ] == [*cases.values()]


def test_tied_rules_block_and_empty_vocabulary_allows(spark):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/x/")]
    rows = collect_url_verdicts(
        spark, ["http://a.org/x/", "http://casino.com/"], rules, UrlVocabulary((), {})
    )
    assert [row.verdict for row in rows] == [BLOCK, ALLOW]


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, []) == []


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="deny"):
        collect_url_verdicts(spark, [], [UrlRule("deny", "org", "/")])


def test_query_classifies_every_page(spark, data_root):
    urls = {
        row["page_id"]: urlsplit(row["url"])
        for row in read_rows(data_root / "sf0.1", "pages")
    }
    rows = queries.url_verdicts(spark, str(data_root / "sf0.1")).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        assert (row.host, row.path) == (
            urls[row.page_id].netloc.lower(),
            urls[row.page_id].path,
        )
        host_rules = (
            rule
            for rule in queries.SITE_RULES
            if f".{row.host}".endswith(f".{rule.host}")
        )
        matching_rules = (rule for rule in host_rules if row.path.startswith(rule.path))
        assert row.rule == max(
            (rule.host + rule.path for rule in matching_rules), key=len, default=None
        )
        verdicts = {rule.host + rule.path: rule.verdict for rule in queries.SITE_RULES}
        assert row.verdict == verdicts.get(
            row.rule, brute_force_term_search(urls[row.page_id].geturl())[-1]
        )
