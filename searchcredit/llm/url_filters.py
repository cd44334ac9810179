"""URL filters: address rules for known sites, and a weighted vocabulary for all others.

A rule names a host with all its subdomains and the start of a path; of the
rules that fit a URL, the longest decides. URLs without a rule are judged by
their words. One Aho-Corasick automaton finds all terms of the vocabulary in
one pass over host and path. A term counts only between boundaries, so that
"essex" or "freedom" hold none. One strict term rejects a URL, and so do
several distinct soft ones, each of which is harmless alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: (verdict, host, start of the path).
RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Terms that no page worth keeping has in its address.
STRICT_TERMS = (
    "casino", "casinos", "camgirls", "escort", "escorts", "hentai", "porn", "porno", "sexcams", "slots", "viagra", "cialis",
    "warez", "xxx", "xvideos",
)
# Terms that also stand in good addresses, but rarely together.
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating", "free", "gambling", "jackpot",
    "keygen", "loan", "loans", "lottery", "nude", "payday", "pills", "poker", "popup", "prize", "promo", "replica", "sex",
    "spin", "torrent", "track", "tracker", "tracking", "win", "winner",
)
SOFT_LIMIT = 2


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(site + start).alias("rule"))).otherwise(found)
    return found


def vocabulary(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            automaton.add_word(term.lower(), (term.lower(), is_strict))
    automaton.make_automaton()
    return automaton


def distinct_terms(automaton: ahocorasick.Automaton, address: str) -> tuple[int, int]:
    """How many distinct strict and soft terms ``address`` holds between characters that are neither letters nor digits."""
    found = set()
    for last, (term, is_strict) in automaton.iter(address):
        before, after = last - len(term), last + 1
        if (before < 0 or not address[before].isalnum()) and (after == len(address) or not address[after].isalnum()):
            found.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in found)
    return strict, len(found) - strict


def term_counts(strict: Sequence[str], soft: Sequence[str]):
    """Column function: (strict, soft) counts of distinct terms in an address."""
    automatons = []  # built once in each Python worker, as it isn't sent with the function

    @F.pandas_udf("strict int, soft int")
    def counts(addresses: pd.Series) -> pd.DataFrame:
        if not automatons:
            automatons.append(vocabulary(strict, soft))
        rows = [distinct_terms(automatons[0], address.lower()) for address in addresses]
        return pd.DataFrame(rows, columns=["strict", "soft"])

    return counts


def with_url_verdicts(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[tuple[str, str, str]] = RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Each row of ``pages`` as ``row`` beside ``host``, ``path``, ``rule``, ``strict_terms``, ``soft_terms`` and ``verdict``.

    A null URL, or one without ``://``, has an empty host and path, no rule and
    no terms, and is allowed. Repeated rows and ids are judged one by one.
    Terms are looked for in the whole host and path, however long they are, but not in
    the query: its parameters say little about the page.
    """
    parts = pages.select(
        F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"),
        url_host(F.col(f"`{url}`")).alias("host"),
        url_path(F.col(f"`{url}`")).alias("path"),
    )
    judged = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "_terms", term_counts(strict, soft)(F.concat("host", "path"))
    )
    bad = (F.col("_terms.strict") > 0) | (F.col("_terms.soft") >= soft_limit)
    return judged.select(
        "row",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.col("_terms.strict").alias("strict_terms"),
        F.col("_terms.soft").alias("soft_terms"),
        F.coalesce("_rule.verdict", F.when(bad, BLOCK).otherwise(ALLOW)).alias("verdict"),
    )
