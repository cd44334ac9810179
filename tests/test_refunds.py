"""Refunds matched in segments against refunds matched one after another."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from searchcredit.operators.refunds import refunded_sales
from searchcredit.plans.corrections import refund_corrected_revenue
from searchcredit.plans.keyword_reports import revenue_by_keyword
from searchcredit.plans import pipeline
from searchcredit.operators.hits import load_hits
from searchcredit.sources.tables import HitTables

PIECES = "ip string, hit_time double, category string, product string, revenue decimal(24,6), touch_domain string, touch_keyword string"


def nulls_last(touch: tuple) -> tuple:
    return tuple((part is None, part or "") for part in touch)


def taken(pieces: list[tuple]) -> Counter:
    """(amount, refund's touch, sale's touch) of each refund that finds a sale, searched one by one."""
    found = Counter()
    items = defaultdict(list)
    for ip, time, category, product, revenue, *touch in pieces:
        if time is not None and product is not None and revenue:
            items[ip, category, product, abs(revenue)].append((time, revenue < 0, tuple(touch)))
    for (*_, amount), rows in items.items():
        sales = [r for r in rows if not r[1]]
        for time, _, touch in sorted((r for r in rows if r[1]), key=lambda r: (r[0], nulls_last(r[2]))):
            open_sales = [s for s in sales if s[0] <= time]
            if open_sales:
                sale = min(open_sales, key=lambda s: (-s[0], nulls_last(s[2])))
                sales.remove(sale)
                found[amount, touch, sale[2]] += 1
    return found


def got(pieces) -> Counter:
    return Counter((r["amount"], tuple(r["refund_touch"]), tuple(r["sale_touch"])) for r in refunded_sales(pieces, seconds=10).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_random_pieces(spark, seed):
    rng = random.Random(seed)
    pick = rng.choice
    rows = [
        (pick("abc"), pick([None, *map(float, range(-20, 60))]), pick(["", "c"]), pick([None, "p", "p", "p"]),
         Decimal(pick([-2, -1, -1, 0, 1, 1, 2])), pick([None, "x", "y"]), pick([None, "k", "l"]))
        for _ in range(3000)
    ]
    assert got(spark.createDataFrame(rows, PIECES)) == taken(rows)
    assert got(spark.createDataFrame([], PIECES)) == Counter()


@pytest.mark.parametrize("scale", ["sf_dir", "odd_dir"])
def test_corrected_revenue_of_the_tables(spark, request, scale):
    folder = request.getfixturevalue(scale)
    t = HitTables(spark, folder)
    purchases = pipeline.attributed_purchases(load_hits(t.hit_log, t.raw_files), t.engine_registry)
    pieces = []
    for r in purchases.select("ip", "hit_time", "product_list", "touch_domain", "touch_keyword").collect():
        for piece in r["product_list"].split(","):
            fields = piece.split(";") + [None] * 4
            try:
                amount = Decimal((fields[3] or "").strip())
            except ArithmeticError:
                continue
            if amount.is_finite():
                pieces.append((r["ip"], r["hit_time"], fields[0], fields[1], amount, r["touch_domain"], r["touch_keyword"]))
    totals = {(r["se_domain"], r["se_keyword"]): [r["revenue"], r["revenue"], 0] for r in revenue_by_keyword(spark, folder).collect()}
    for (amount, own, sale), times in taken(pieces).items():
        if None not in own:
            totals[own][1] += amount * times
        if None not in sale:
            totals[sale][1] -= amount * times
            totals[sale][2] += times
    result = {tuple(r[:2]): list(r[2:]) for r in refund_corrected_revenue(spark, folder).collect()}
    assert result == totals
    assert any(row[2] for row in totals.values())
