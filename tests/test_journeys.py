"""The value of engines against chains solved by hand and against a walk through every visitor's hits."""

from __future__ import annotations

import collections
import os

import pytest

from conftest import duck
from searchcredit.operators.journeys import CONVERTED, LOST, removal_effects
from searchcredit.plans import pipeline
from searchcredit.plans.engines import engine_removal_effect
from searchcredit.schema import HIT_COLUMNS


def test_chain_solved_by_hand():
    # Half of the journeys start with each engine; a passes half of its visitors on to b, and b converts half of its own.
    steps = [(None, "a", None, 2), (None, "b", None, 2), ("a", "b", None, 1), ("a", None, LOST, 1), ("b", None, CONVERTED, 3), ("b", None, LOST, 3)]
    assert removal_effects(steps) == pytest.approx({"a": 1 / 3, "b": 1})


def test_chain_with_a_repeated_engine():
    steps = [(None, "a", None, 4), ("a", "a", None, 4), ("a", None, CONVERTED, 1), ("a", None, LOST, 3)]
    assert removal_effects(steps) == pytest.approx({"a": 1})
    assert removal_effects([(None, "a", None, 1), ("a", None, LOST, 1)]) == {"a": None}
    assert removal_effects([]) == {}


def walked(tables_dir: str) -> dict[str, tuple[int, float, float]]:
    """Effects from journeys walked one by one; the chain is run until its probabilities settle."""
    distinct = "dist AS (SELECT DISTINCT " + ", ".join(HIT_COLUMNS) + " FROM valid), "
    sql = "WITH " + pipeline.valid_hits_sql() + ", " + distinct + pipeline.touched_sql("dist")
    hits = duck(tables_dir).execute(
        sql + " SELECT ip, se_domain, list_contains(string_split(event_list, ','), '1') AS bought FROM touched "
        "ORDER BY ip, hit_time NULLS LAST, se_domain NULLS LAST, se_keyword NULLS LAST, bought"
    )
    steps, journeys, at = collections.Counter(), collections.Counter(), {}
    for ip, engine, bought in hits.fetchall():
        path = at.setdefault(ip, [])
        if engine is not None:
            path.append(engine)
        if bought and path:
            steps.update(zip([None, *path], [*path, CONVERTED]))
            journeys.update(set(path))
            at[ip] = []
    for path in filter(None, at.values()):
        steps.update(zip([None, *path], [*path, LOST]))
        journeys.update(set(path))
    leaving = collections.Counter()
    for (source, _), count in steps.items():
        leaving[source] += count

    def converted(without=None) -> float:
        mass, reached = {None: 1.0}, 0.0
        while sum(mass.values()) > 1e-15:
            ahead = collections.Counter()
            for (source, target), count in steps.items():
                ahead[target] += mass.get(source, 0) * count / leaving[source]
            reached += ahead.pop(CONVERTED, 0)
            mass = {state: share for state, share in ahead.items() if state not in (LOST, without)}
        return reached

    effects = {engine: 1 - converted(engine) / converted() for engine in journeys}
    return {engine: (journeys[engine], effect, effect / sum(effects.values())) for engine, effect in effects.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_a_walk_through_all_hits(spark, sf_dir, scale):
    folder = os.path.join(os.path.dirname(sf_dir), scale)
    got = {r["se_domain"]: tuple(r)[1:] for r in engine_removal_effect(spark, folder).collect()}
    expected = walked(folder)
    assert set(got) == set(expected) and len(got) > 2
    for engine, values in expected.items():
        assert got[engine] == pytest.approx(values)
