"""Forecast, propensity model and keyword-product match against brute-force versions."""

from __future__ import annotations

import decimal

import numpy as np
import regex

from searchcredit.plans import keyword_reports, models
from searchcredit.plans.traffic import valid_distinct_hits
from searchcredit.sources.tables import HitTables


def test_forecast_matches_least_squares_fit(spark, sf_dir):
    got = {(r["se_domain"], r["se_keyword"]): r for r in models.keyword_revenue_forecast(spark, sf_dir).collect()}
    rows = keyword_reports.keyword_revenue_by_day(spark, sf_dir).collect()
    # Purchases without a readable time have no day.
    daily = [r for r in rows if r["day"] is not None]
    position = {day: x for x, day in enumerate(sorted({r["day"] for r in daily}))}
    n = len(position)
    series = {(r["se_domain"], r["se_keyword"]): np.zeros(n) for r in rows}
    for r in daily:
        series[r["se_domain"], r["se_keyword"]][position[r["day"]]] += float(r["revenue"])
    assert set(series) <= set(got)
    for key, y in series.items():
        slope, intercept = np.polyfit(np.arange(n), y, 1)
        want = sum(intercept + slope * k for k in range(n, n + models.FORECAST_HORIZON_DAYS))
        assert abs(got[key]["trend_per_day"] - slope) < 1e-6 * max(1.0, abs(slope))
        assert abs(got[key]["forecast_next_week"] - want) < 1e-6 * max(1.0, abs(want))


def test_forecast_keeps_old_untimed_and_lone_keywords(spark):
    day = 86400.0
    sales = [("old", 0.0, 7), ("new", 400 * day, 3), ("new", 401 * day, 3), ("untimed", None, 5)]
    rows = [("bing.com", k, t, decimal.Decimal(v)) for k, t, v in sales]
    frame = spark.createDataFrame(rows, "se_domain string, se_keyword string, hit_time double, revenue decimal(24,6)")
    got = {r["se_keyword"]: r for r in models.forecast_revenue(frame).collect()}
    assert set(got) == {"old", "new", "untimed"}
    assert got["old"]["history_days"] == 3 and got["old"]["trend_per_day"] < 0
    assert got["untimed"]["forecast_next_week"] == 0 and got["untimed"]["history_revenue"] == 5
    one_day = models.forecast_revenue(frame.where("se_keyword = 'old'")).first()
    assert one_day["forecast_next_week"] == 49
    assert models.forecast_revenue(frame.limit(0)).count() == 0


def test_later_hits_leave_history_unchanged(spark):
    schema = "ip string, hit_time double, pagename string, event_list string, se_domain string, se_keyword string"
    early = [("a", 1.0, "home", "2", "bing.com", "tent"), ("a", 2.0, "cart", "12,1", None, None), ("b", None, "x", "1", None, None)]
    late = [("a", 10.0, "done", "1", "bing.com", "stove"), ("c", 11.0, "home", "2", None, None)]
    before = {r["ip"]: r.asDict() for r in models.visitor_history(spark.createDataFrame(early, schema), 10.0).collect()}
    after = {r["ip"]: r.asDict() for r in models.visitor_history(spark.createDataFrame(early + late, schema), 10.0).collect()}
    assert [before["a"].pop("label"), after["a"].pop("label")] == [0.0, 1.0]
    assert before["a"] == after["a"] and after["a"]["hits"] == 2 and after["a"]["purchases"] == 1
    assert after["b"]["hits"] == 0 and after["b"]["label"] == 0.0
    assert after["c"]["hits"] == 0 and after["c"]["label"] == 0.0


def test_propensity_scores_every_visitor_and_beats_chance(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = models.purchase_propensity_model(spark, sf_dir).cache()
    visitors = valid_distinct_hits(HitTables(spark, sf_dir)).select("ip").distinct().count()
    assert scored.count() == visitors == scored.select("ip").distinct().count()
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    held_out = scored.where("split = 'held_out'")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held_out)
    assert auc > 0.6


def test_keyword_product_match_tokens_and_totals(spark, small_dir):
    rows = models.keyword_product_match(spark, small_dir).collect()
    split = regex.compile(r"[^\p{L}\p{N}]+")

    def tokens(text):
        return {t for t in split.split((text or "").lower()) if t}

    totals = {}
    for r in rows:
        kw = tokens(r["se_keyword"])
        prod = tokens(" ".join(x for x in (r["category"], r["product"]) if x is not None))
        assert r["shared_tokens"] == len(kw & prod)
        assert r["matched"] == bool(kw & prod)
        assert abs(r["jaccard"] - (len(kw & prod) / len(kw | prod) if kw | prod else 0.0)) < 1e-12
        key = (r["se_domain"], r["se_keyword"])
        totals[key] = totals.get(key, 0) + r["revenue"]
    by_keyword = {
        (r["se_domain"], r["se_keyword"]): r["revenue"]
        for r in keyword_reports.revenue_by_keyword(spark, small_dir).collect()
    }
    for key, total in totals.items():
        assert total == by_keyword[key]
