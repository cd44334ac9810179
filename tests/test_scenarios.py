"""Attribution scenarios on hits built here, and the batch job from TSV file to report file.

Every scenario is one or two visitors' hits; the expected report lists
(domain, keyword, revenue text) in report order. Amounts use quantity 3 so
that multiplying by quantity would show.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest

from searchcredit import cli
from searchcredit.operators.referrers import default_registry
from searchcredit.plans import pipeline
from searchcredit.plans.keyword_reports import report_rows
from searchcredit.schema import HIT_COLUMNS

G = "http://www.google.com/search?hl=en&q="
B = "http://www.bing.com/search?q="
Y = "http://search.yahoo.com/search?p="
M = "http://search.msn.com/results?q="
SHOP = "http://shop.example.com/page"


def hit(ip="1.1.1.1", t=1000, referrer="", events="", products="", agent="Mozilla/5.0"):
    row = dict.fromkeys(HIT_COLUMNS, "")
    row.update(
        hit_time_gmt=str(t), date_time="2026-03-01 00:00:00", user_agent=agent, ip=ip, event_list=events,
        geo_city="city", geo_region="region", geo_country="US", pagename="page", page_url=SHOP,
        product_list=products, referrer=referrer,
    )
    return tuple(row[c] for c in HIT_COLUMNS)


def buy(amount, ip="1.1.1.1", t=2000, referrer=SHOP, events="1"):
    return hit(ip=ip, t=t, referrer=referrer, events=events, products=f"Cat;Item;3;{amount};")


SCENARIOS = {
    "a later visit to the shop keeps the search": (
        [hit(t=50, referrer=G + "garden+hose"), hit(t=60, referrer="https://news.example.org/"), buy("17.30", t=70)],
        [("google.com", "garden hose", "17.30")],
    ),
    "one list sells and refunds": (
        [hit(t=5, referrer=Y + "tent", events="1,2", products="Camp;Tent;1;80.50;,Camp;Pegs;2;-3.25;")],
        [("yahoo.com", "tent", "77.25")],
    ),
    "latest search wins": ([hit(referrer=G + "a"), hit(t=1500, referrer=B + "b"), buy(10)], [("bing.com", "b", "10.00")]),
    "domain and keyword carry apart": ([hit(referrer=G + "a"), hit(t=1500, referrer="http://www.bing.com/"), buy(10)], [("bing.com", "a", "10.00")]),
    "purchase before search": ([buy(10, t=500), hit(t=1000, referrer=G + "a")], []),
    "touch never expires": ([hit(referrer=G + "a"), buy(10), buy(5, t=10**9)], [("google.com", "a", "15.00")]),
    "unreadable time sorts last": ([buy(10, t="x"), hit(t=5, referrer=G + "a")], [("google.com", "a", "10.00")]),
    "empty address is one visitor": ([hit(ip="", referrer=G + "a"), buy(10, ip="")], [("google.com", "a", "10.00")]),
    "full refund drops group": ([buy(10, t=1000, referrer=G + "a"), buy(-10, t=3000)], []),
    "agent differs, both count": ([buy(10, referrer=G + "a"), hit(t=2000, referrer=G + "a", events="1", products="Cat;Item;3;10;", agent="Other")], [("google.com", "a", "20.00")]),
    "event tokens are exact": ([buy(10, referrer=G + "a", events="2, 1")], []),
    "first non-blank value": ([buy(10, referrer="http://www.google.com/?q=&q=b&q=c")], [("google.com", "b", "10.00")]),
    "lower-case before decoding": ([buy(10, referrer="http://www.google.com/?q=%41B")], [("google.com", "Ab", "10.00")]),
    "broken escape stays literal": ([buy(10, referrer="http://www.google.com/?q=100%+wool")], [("google.com", "100% wool", "10.00")]),
    "no public suffix logic": ([buy(10, referrer="http://www.google.co.uk/?q=a"), buy(10, t=3000, referrer="www.google.com/?q=a")], []),
    "non-numeric amount adds nothing": ([hit(referrer=M + "a", t=2000, events="1", products="C;A;3;x;,C;B;3;10;")], [("msn.com", "a", "10.00")]),
    "ranked by revenue": ([buy(90, referrer=G + "a"), buy(1000, t=3000, referrer=G + "b")], [("google.com", "b", "1000.00"), ("google.com", "a", "90.00")]),
    "same second: search first": ([buy(10, t=2000, referrer=SHOP), hit(t=2000, referrer=G + "a")], [("google.com", "a", "10.00")]),
    "nan is not a number": ([hit(referrer=G + "a", t=2000, events="1", products="C;A;3;nan;,C;B;3;10;")], [("google.com", "a", "10.00")]),
    "exact decimal zero": ([hit(referrer=G + "a", t=2000, events="1", products="C;A;3;0.1;,C;B;3;0.2;,C;C;3;-0.3;")], []),
    "leading space in referrer": ([buy(10, referrer=" " + G + "a")], [("google.com", "a", "10.00")]),
    "half-even display": ([buy("2.675", referrer=G + "a")], [("google.com", "a", "2.68")]),
}


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_scenario(spark, name):
    rows, expected = SCENARIOS[name]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HIT_COLUMNS))
    report = report_rows(pipeline.keyword_totals(df, default_registry(spark)))
    got = [(r["search_engine_domain"], r["search_keyword"], r["revenue"]) for r in report.collect()]
    assert got == expected


def _write_tsv(path, header, rows):
    with open(path, "w", newline="") as f:
        w = csv.writer(f, delimiter="\t", quotechar='"', lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow(r)


def _shop_day():
    """A day of three visitors, made up for the test: one buys twice, one returns all, one never searched."""
    return [
        hit(ip="10.0.0.7", t=10, referrer=M + "rain+boots"),
        buy("64.20", ip="10.0.0.7", t=20),
        buy("5.05", ip="10.0.0.7", t=9000),
        hit(ip="10.0.0.8", t=15, referrer=B + "umbrella", agent='"Agent, quoted"'),
        buy("31.00", ip="10.0.0.8", t=30),
        buy("-31.00", ip="10.0.0.8", t=8000),
        buy("12.00", ip="10.0.0.9", t=40),
        hit(ip="10.0.0.10", t=45, referrer=Y + "wool+hat"),
        buy("70.00", ip="10.0.0.10", t=46),
    ]


def test_batch_job_writes_ranked_report_file(spark):
    folder = tempfile.mkdtemp(prefix="report-job-")
    source = os.path.join(folder, "hits.tsv")
    # Header reordered, with an extra column: binding is by name.
    header = ["visit_num", *reversed(HIT_COLUMNS)]
    rows = [("7", *reversed(r)) for r in _shop_day()]
    _write_tsv(source, header, rows)
    out = os.path.join(folder, "out")
    os.mkdir(out)
    assert cli.main(["report", source, "--output-dir", out, "--run-date", "2026-03-05"]) == 0
    name = "[2026-03-05]_SearchKeywordPerformance.tab"
    assert os.listdir(out) == [name]
    with open(os.path.join(out, name)) as f:
        lines = f.read().split("\n")
    assert lines == [
        "Search Engine Domain\tSearch Keyword\tRevenue",
        "yahoo.com\twool hat\t70.00",
        "msn.com\train boots\t69.25",
        "",
    ]


def test_batch_job_fails_on_missing_column_and_missing_paths(spark):
    folder = tempfile.mkdtemp(prefix="report-job-")
    bad = os.path.join(folder, "bad.tsv")
    _write_tsv(bad, ["ip", "referrer"], [("1.1.1.1", G + "a")])
    assert cli.main(["report", bad, "--output-dir", folder]) == 1
    assert cli.main(["report", os.path.join(folder, "absent.tsv"), "--output-dir", folder]) == 1
    good = os.path.join(folder, "good.tsv")
    _write_tsv(good, list(HIT_COLUMNS), [hit()])
    assert cli.main(["report", good, "--output-dir", os.path.join(folder, "no-such-folder")]) == 1


def test_header_only_input_gives_header_only_report(spark):
    folder = tempfile.mkdtemp(prefix="report-job-")
    source = os.path.join(folder, "empty.tsv")
    _write_tsv(source, list(HIT_COLUMNS), [])
    assert cli.main(["report", source, "--output-dir", folder, "--run-date", str(dt.date(2026, 3, 1))]) == 0
    with open(os.path.join(folder, "[2026-03-01]_SearchKeywordPerformance.tab")) as f:
        assert f.read() == "Search Engine Domain\tSearch Keyword\tRevenue\n"


def test_referrers_lose_leading_blanks_tabs_and_line_ends(spark):
    from searchcredit.functions.referrers import stripped_referrer

    texts = {None: "", "": "", " \x00\tHTTP://A.de/ b": "http://a.de/ b", "a\tb\rc\nd ": "abcd ", "\x00": "", "!a b": "!a b", "É x": "é x"}
    rows = spark.createDataFrame([(t,) for t in texts], "referrer string")
    assert {r[0]: r[1] for r in rows.select("referrer", stripped_referrer("referrer")).collect()} == texts
