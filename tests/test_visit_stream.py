"""Visits closed by a stream against visits computed over all hits, on rows made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

from searchcredit.streaming.visits import ADDRESS_GROUPS, VisitStream, joined

SCHEMA = "ip string, hit_time double, se_domain string, se_keyword string, event_list string, product_list string"


def made_up_hits(seed: int = 4) -> list[tuple]:
    rng = random.Random(seed)
    hits = []
    for visitor, count in ((None, 400), ("a", 60), ("b", 60), ("gateway", 3000)):
        time = 1_000_000.0
        for _ in range(count):
            time += rng.choice([0, 1, 700, 1800]) if visitor == "gateway" else rng.choice([0, 30.125, 1800, 1801, 9000])
            keyword = rng.choice([None, None, None, "stove"])
            bought = rng.random() < 0.3
            hits.append((visitor, time, keyword and "bing.com", keyword, "1" if bought else "2", f"Camping;Stove;1;{rng.randint(-3, 9)}.5;"))
    return hits


def expected(hits: list[tuple], until: float) -> list[tuple]:
    visits = []
    for visitor in {h[0] for h in hits}:
        own = sorted((h for h in hits if h[0] == visitor), key=lambda h: h[1])
        split = [i for i in range(1, len(own)) if own[i][1] - own[i - 1][1] > 1800]
        for start, stop in zip([0, *split], [*split, len(own)]):
            visit = own[start:stop]
            if visit[-1][1] + 1800 < until:
                searched = [h[1] for h in visit if h[3]]
                bills = [(h[1], Decimal(h[5].split(";")[3])) for h in visit if h[4] == "1"]
                attributed = sum(bill for time, bill in bills if searched and time >= min(searched))
                visits.append((visitor or "", visit[0][1], visit[-1][1], len(visit), len(searched), len(bills), sum(b for _, b in bills), attributed))
    return sorted(visits)


def test_late_hits_join_their_visits(spark, tmp_path):
    hits = made_up_hits()
    rng = random.Random(9)
    arrival = sorted(hits, key=lambda h: h[1] + rng.uniform(0, 40_000))  # up to eleven hours late
    job = VisitStream(spark, str(tmp_path), f"{tmp_path}/checkpoint", delay="12 hours")
    for start in range(0, len(arrival), 900):
        part = spark.createDataFrame([*arrival[start : start + 900], ("x", None, None, None, "1", ""), ("x", 1e300, None, None, "1", "")], SCHEMA)
        part.write.mode("append").parquet(f"{tmp_path}/clean_hits")
        job.run_available()  # each run goes on where the last one stopped
    until = max(h[1] for h in hits) - 12 * 3600
    got = sorted(map(tuple, job.visits().collect()))
    assert len(got) > 100
    assert got == expected(hits, until)


def test_a_visit_without_pause_keeps_a_small_state():
    known = []
    for time in range(0, 1_000_000, 100):
        bought = [time, time, 1, 0, 1, 5, None, 0, [[time, 5]]]
        known = joined([*known, bought], settled=time - 3600)
    assert len(known) == 1 and known[0][5] == 50_000 and len(known[0][8]) <= 37


def test_many_addresses_share_few_states(spark, tmp_path):
    hits = [(f"address {i}", 1e6 + i % 7, None, None, "2", "") for i in range(3 * ADDRESS_GROUPS)]
    spark.createDataFrame(hits, SCHEMA).write.parquet(f"{tmp_path}/clean_hits")
    query = VisitStream(spark, str(tmp_path), f"{tmp_path}/checkpoint").start(available_now=True)
    query.awaitTermination()
    states = [operator["numRowsTotal"] for progress in query.recentProgress for operator in progress["stateOperators"]]
    assert 0 < max(states) <= ADDRESS_GROUPS
