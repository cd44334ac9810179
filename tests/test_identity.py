"""Connected components and visitor identity groups against a union-find over collected pairs."""

from __future__ import annotations

import random

from searchcredit.operators.components import connected_components
from searchcredit.plans.identity import visitor_identity_components
from searchcredit.plans.traffic import valid_distinct_hits
from searchcredit.sources.tables import HitTables


def _union_find_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    # A long chain, a star, small random clusters and a self-loop.
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, j) for j in range(101, 140)]
    pairs += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(150)] + [(999, 999)]
    df = spark.createDataFrame(pairs, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    nodes = {n for p in pairs for n in p}
    want = _union_find_components(pairs, nodes)
    assert got == {n: min(m for m in nodes if want[m] == want[n]) for n in nodes}


def test_identity_groups_match_union_find(spark, small_dir):
    t = HitTables(spark, small_dir)
    hits = valid_distinct_hits(t).select("ip", "user_agent").distinct().collect()
    ips = {r["ip"] for r in hits if r["ip"]}
    links = [("i" + r["ip"], "a" + r["user_agent"]) for r in hits if r["ip"] and r["user_agent"]]
    nodes = {"i" + ip for ip in ips} | {b for _a, b in links}
    roots = _union_find_components(links, nodes)
    members = {}
    for n in nodes:
        members.setdefault(roots[n], []).append(n)
    want = {}
    for ip in ips:
        group = members[roots["i" + ip]]
        group_ips = sorted(n[1:] for n in group if n.startswith("i"))
        want[ip] = (group_ips[0], len(group_ips), sum(1 for n in group if n.startswith("a")))
    got = {r["ip"]: (r["group_ip"], r["group_size"], r["agents"]) for r in visitor_identity_components(spark, small_dir).collect()}
    assert got == want
