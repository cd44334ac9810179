"""Estimates against exact values, folded keywords against plain Python, and amounts and times that are easily misread."""

from __future__ import annotations

import collections
import datetime as dt
import math
import unicodedata

import pytest

from conftest import duck
from searchcredit.operators.referrers import default_registry
from searchcredit.plans import keyword_reports, pipeline, revenue, traffic, visits
from searchcredit.schema import HIT_COLUMNS

TOUCHED = "WITH " + pipeline.valid_hits_sql() + ", " + pipeline.touched_sql("valid")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf_dir, odd_dir):
    return {"sf0.01": sf_dir, "odd": odd_dir}[request.param]


def close(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


def test_daily_visitors_are_close(spark, folder):
    day = "DATE '1970-01-01' + CAST(floor(hit_time / 86400) AS INTEGER)"
    sql = f"{TOUCHED} SELECT {day} AS day, count(DISTINCT ip), count(DISTINCT CASE WHEN se_keyword IS NOT NULL THEN ip END) FROM touched WHERE hit_time IS NOT NULL GROUP BY 1"
    exact = {d.date() if isinstance(d, dt.datetime) else d: counts for d, *counts in duck(folder).execute(sql).fetchall()}
    got = {r["day"]: (r["visitors"], r["searchers"]) for r in traffic.approx_daily_visitors(spark, folder).collect()}
    assert set(got) == set(exact) and len(got) > 50
    assert all(close(g, e) for day, counts in exact.items() for g, e in zip(got[day], counts))


def test_searchers_of_each_keyword_are_close(spark, folder):
    sql = f"{TOUCHED} SELECT se_domain, se_keyword, count(DISTINCT ip) FROM touched WHERE se_keyword IS NOT NULL GROUP BY 1, 2"
    exact = {(d, k): n for d, k, n in duck(folder).execute(sql).fetchall()}
    got = {(r["se_domain"], r["se_keyword"]): r["searchers"] for r in traffic.approx_distinct_searchers(spark, folder).collect()}
    assert set(got) == set(exact) and len(got) > 20
    assert all(close(got[key], n) for key, n in exact.items())


def test_revenue_quantiles_have_close_ranks(spark, folder):
    amounts = collections.defaultdict(list)
    for engine, amount in duck(folder).execute(pipeline.attribution_sql() + "SELECT touch_domain, revenue FROM purchases WHERE attributed").fetchall():
        amounts[engine].append(float(amount))
    got = {r["se_domain"]: r for r in revenue.approx_revenue_quantiles(spark, folder).collect()}
    assert set(got) == set(amounts)
    for engine, values in amounts.items():
        assert got[engine]["n"] == len(values)
        for name, share in (("p50", 0.5), ("p90", 0.9)):
            low, high = (sum(v < got[engine][name] for v in values) + 1, sum(v <= got[engine][name] for v in values))
            rank, slack = math.ceil(share * len(values)), 0.01 * len(values)
            assert low <= high and low - slack <= rank <= high + slack


def test_keyword_variants_equal_plain_folding(spark, folder):
    groups = collections.defaultdict(lambda: [set(), 0])
    for row in keyword_reports.revenue_by_keyword(spark, folder).collect():
        folded = " ".join(unicodedata.normalize("NFKC", row["se_keyword"]).casefold().split())
        groups[row["se_domain"], folded][0].add(row["se_keyword"])
        groups[row["se_domain"], folded][1] += row["revenue"]
    got = {(r["se_domain"], r["norm_keyword"]): (r["variants"], r["revenue"]) for r in revenue.keyword_variant_groups(spark, folder).collect()}
    assert got == {key: (len(texts), total) for key, (texts, total) in groups.items()}
    assert max(n for n, _ in got.values()) > 1


def test_thirds_of_a_refunded_sale_cancel_out(spark, tmp_path):
    """Made-up hits: three searches, a sale of 10 and its refund, and a visitor with a sale that stays."""
    def hit(time, ip, **fields):
        return tuple(({"hit_time_gmt": str(time), "ip": ip} | fields).get(c, "") for c in HIT_COLUMNS) + ("raw/a/2026-03-01/hits.tsv",)

    search = lambda word: {"referrer": f"http://www.bing.com/search?q={word}"}
    sale = lambda amount: {"event_list": "1", "product_list": f"Camping;Stove;1;{amount};"}
    hits = [hit(1772323200 + i, "a", **search(word)) for i, word in enumerate(["one", "two", "three"])]
    hits += [hit(1772323300, "a", **sale(10)), hit(1772323400, "a", **sale(-10)), hit(1772323500, "b", **search("four"), **sale(7))]
    spark.createDataFrame(hits, ", ".join(f"{c} string" for c in (*HIT_COLUMNS, "source_file"))).write.parquet(f"{tmp_path}/hit_log.parquet")
    files = [("raw/a/2026-03-01/hits.tsv", list(HIT_COLUMNS))]
    spark.createDataFrame(files, "file_path string, header array<string>").write.parquet(f"{tmp_path}/raw_files.parquet")
    default_registry(spark).write.parquet(f"{tmp_path}/engine_registry.parquet")
    credits = visits.linear_touch_attribution(spark, str(tmp_path)).collect()
    assert [(r["se_keyword"], float(r["revenue"])) for r in credits] == [("four", 7.0)]
