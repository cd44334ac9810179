"""URL verdicts on addresses made up for the tests."""

from __future__ import annotations

import pytest

from searchcredit.llm import url_filters

CASES = [
    # url, host, path, rule, verdict
    ("http://shop.EXAMPLE.net/en/1?x=/de/", "shop.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
    ("https://example.com/de", "example.com", "/de", None, "allow"),
    ("https://a.example.com/de/casino#top", "a.example.com", "/de/casino", "example.com/de/", "block"),
    ("//example.org/fr/", "", "", None, "allow"),
    ("x://y://z.org/fr/", "y:", "//z.org/fr/", None, "allow"),
    ("http://b.org/fr/casino", "b.org", "/fr/casino", "org/fr/", "allow"),
    ("http://my-casino.example.com/en/", "my-casino.example.com", "/en/", None, "block"),
    ("http://casinova.example.com/", "casinova.example.com", "/", None, "allow"),
    ("http://free.example.com/free", "free.example.com", "/free", None, "allow"),
    ("http://free-BETS.example.com/", "free-bets.example.com", "/", None, "block"),
    ("http://example.com/?free=bets", "example.com", "/", None, "allow"),
    ("http://freebets.example.com/", "freebets.example.com", "/", None, "allow"),
    ("http://ÄB.example.com/pÄ/free\nbets", "Äb.example.com", "/pÄ/free\nbets", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_and_terms(spark):
    rows = [(i, url, "own") for i, (url, *_) in enumerate(CASES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3)
    got = {r["row"]["page_id"]: r for r in url_filters.with_url_verdicts(pages).collect()}
    for i, case in enumerate(CASES):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == case[1:], case
        assert got[i]["row"]["host"] == "own"


def test_repeated_rows_long_addresses_and_an_empty_table(spark):
    long = "http://example.com/" + "a/" * 200_000 + "poker/" + "b/" * 200_000 + "jackpot"
    pages = spark.createDataFrame([(None, long)] * 2, "page_id long, url string")
    got = url_filters.with_url_verdicts(pages).collect()
    assert [(r["soft_terms"], r["verdict"]) for r in got] == [(2, "block")] * 2
    assert url_filters.with_url_verdicts(pages.where("false")).count() == 0


@pytest.mark.parametrize(("address", "counts"), [("xxx.a/xxx", (1, 0)), ("win/win-free", (0, 2)), ("xxxx", (0, 0)), ("", (0, 0))])
def test_terms_count_once_and_between_boundaries(address, counts):
    automaton = url_filters.vocabulary(["xxx"], ["win", "free"])
    assert url_filters.distinct_terms(automaton, address) == counts
