"""Segmented timeline operators against plain per-visitor computations, on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from searchcredit.operators.timeline import neighbour_values, running_aggregate
from searchcredit.operators.visits import assign_visits
from searchcredit.sources.history import ReportHistory
from searchcredit.session import new_scratch_path


def _timeline_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for visitor in ["", "a", "b", "gateway"]:
        t = 1_000_000.0
        for i in range(300 if visitor == "gateway" else 25):
            # Gaps of every size: equal times, exactly the visit gap, across segment borders.
            t += rng.choice([0, 0, 1, 1799, 1800, 1801, 3600, 7200, 90_000, 12.5])
            rows.append((visitor, t, f"p{rng.randint(0, 4)}", i, rng.choice([0, 1, 2])))
    return rows


def test_neighbours_and_running_sum_match_plain_order(spark):
    rows = _timeline_rows()
    df = spark.createDataFrame(rows, "ip string, hit_time double, page string, seq int, v int")
    order = [F.col("hit_time").asc(), F.col("seq").asc()]
    got = neighbour_values(df, ["ip"], order, F.col("page"), previous="prev", following="next")
    got = running_aggregate(got.drop("_segment"), ["ip"], order, F.col("v").cast("long"), "run")
    result = {(r["ip"], r["seq"]): (r["prev"], r["next"], r["run"]) for r in got.collect()}
    by_visitor = {}
    for r in rows:
        by_visitor.setdefault(r[0], []).append(r)
    for ip, hits in by_visitor.items():
        hits.sort(key=lambda r: (r[1], r[3]))
        total = 0
        for i, h in enumerate(hits):
            total += h[4]
            prev = hits[i - 1][2] if i else None
            nxt = hits[i + 1][2] if i + 1 < len(hits) else None
            assert result[(ip, h[3])] == (prev, nxt, total)


def test_visits_split_on_gaps_over_limit(spark):
    rows = _timeline_rows(11)
    df = spark.createDataFrame(
        [(ip, t, str(seq)) for ip, t, _p, seq, _v in rows], "ip string, hit_time double, page_url string"
    )
    got = {(r["ip"], r["page_url"]): r["visit_start"] for r in assign_visits(df).collect()}
    by_visitor = {}
    for ip, t, _p, seq, _v in rows:
        by_visitor.setdefault(ip, []).append((t, str(seq)))
    for ip, hits in by_visitor.items():
        hits.sort()
        start = None
        prev = None
        for t, key in hits:
            if prev is None or t - prev > 1800:
                start = t
            prev = t
            assert got[(ip, key)] == start


def test_visits_leave_out_unreadable_times(spark):
    df = spark.createDataFrame([("a", None, "x"), ("a", 5.0, "y")], "ip string, hit_time double, page_url string")
    assert [r["page_url"] for r in assign_visits(df).collect()] == ["y"]


def test_history_reload_replaces_only_that_day(spark):
    history = ReportHistory(spark, new_scratch_path(spark, "history-test"))
    schema = "file_day date, se_domain string, se_keyword string, revenue decimal(24,6)"
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    first = spark.createDataFrame(
        [(d1, "google.com", "a", Decimal(1)), (d1, "bing.com", "b", Decimal(2)), (d2, "google.com", "a", Decimal(5))], schema
    )
    history.merge_days(first, first.select("file_day"))
    again = spark.createDataFrame([(d1, "google.com", "a", Decimal(7))], schema)
    history.merge_days(again, again.select("file_day"))
    rows = sorted((r["file_day"], r["se_domain"], r["se_keyword"], int(r["revenue"])) for r in history.read().collect())
    assert rows == [(d1, "google.com", "a", 7), (d2, "google.com", "a", 5)]
    # A day reloaded with an empty report loses its rows; other days stay.
    empty = spark.createDataFrame([], schema)
    history.merge_days(empty, spark.createDataFrame([(d2,)], "file_day date"))
    rows = sorted((r["file_day"], r["se_domain"]) for r in history.read().collect())
    assert rows == [(d1, "google.com")]


def test_history_loads_in_any_order_equal_one_load(spark, small_dir):
    from pyspark.sql import functions as F

    from searchcredit.plans.keyword_reports import day_reports

    totals, days = day_reports(spark, small_dir)
    once = ReportHistory(spark, new_scratch_path(spark, "history-once"))
    once.merge_days(totals, days)
    split = sorted(r["file_day"] for r in days.distinct().collect())[len(days.distinct().collect()) // 2]
    staged = ReportHistory(spark, new_scratch_path(spark, "history-staged"))
    # Later days first, then every day again: the reload replaces, nothing doubles.
    staged.merge_days(totals.where(F.col("file_day") >= split), days.where(F.col("file_day") >= split))
    staged.merge_days(totals, days)
    def rows(history):
        return sorted(tuple(r) for r in history.read().collect())

    assert rows(staged) == rows(once)
