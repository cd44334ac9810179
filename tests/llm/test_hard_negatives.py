"""Hard negatives against a plain search over all items, on vectors made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from searchcredit.llm.hard_negatives import hard_negatives

SCHEMA = "id long, label int, vector array<int>, score string"


def expected(items: list[tuple], anchors) -> list[tuple]:
    product = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = []
    for anchor in filter(anchors, items):
        ranked = sorted((-product(anchor, other), other[0], other[1]) for other in items if other[0] != anchor[0])
        for minus, positive, _ in [r for r in ranked if r[2] == anchor[1]][:5]:
            fits = [(i, -s) for s, i, label in ranked if label != anchor[1] and 50 * -minus <= 100 * -s <= 95 * -minus]
            found += [(anchor[0], positive, k + 1, i, -minus, s) for k, (i, s) in enumerate(fits[:3])]
    return sorted(found)


def vectors(count: int, width: int, seed: int, reach: int = 20) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.randint(-reach, reach) for _ in range(width)] for _ in range(6)]
    near = lambda centre: [x + rng.randint(-reach // 4, reach // 4) for x in centre]
    return [(i, rng.randint(0, 3), near(rng.choice(centres)), "own") for i in range(count)]


@pytest.mark.parametrize("shard_rows", [37, 10_000])
def test_equals_a_plain_search(spark, shard_rows):
    items = vectors(400, 7, 3)
    items += [(1000 + i, i % 2, items[5][2], "own") for i in range(60)]  # many ties
    got = hard_negatives(spark.createDataFrame(items, SCHEMA).repartition(5), F.col("id") % 9 == 0, shard_rows=shard_rows)
    want = expected(items, lambda item: item[0] % 9 == 0)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_large_components_are_exact(spark):
    items = vectors(60, 4, 4, reach=1 << 21)
    got = hard_negatives(spark.createDataFrame(items, SCHEMA), F.col("id") < 20)
    assert sorted(map(tuple, got.collect())) == expected(items, lambda item: item[0] < 20)


def test_odd_rows(spark):
    items = [(0, 1, [4, 4], ""), (1, 1, [4], ""), (2, 2, [3], ""), (3, 2, [], ""), (4, 3, [3, 0], "")]
    odd = [(None, 1, [4, 4], ""), (5, None, [9, 9], ""), (6, 1, None, ""), (7, 1, [9, None], ""), (2, 2, [3], ""), (2, 3, [4], "")]
    got = hard_negatives(spark.createDataFrame(items + odd, SCHEMA), F.col("id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 16, 12), (0, 1, 2, 4, 16, 12)]
    assert hard_negatives(spark.createDataFrame(odd[:4], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, 1, [], ""), (2, 1, [], ""), (3, 2, [], "")], SCHEMA), F.lit(True)).count() == 2
