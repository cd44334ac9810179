"""Journeys from search to purchase as an absorbing Markov chain.

A visitor's journey is the sequence of search engines that sent them, up to a
purchase. It ends there as converted, or as lost when no purchase follows. Each
step leads from one state to the next: the start, an engine, and one of the
two ends. A step's probability is its share of all steps that leave its state.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.operators.attribution import SEGMENT, touch_order
from searchcredit.operators.timeline import neighbour_values, running_aggregate

START, CONVERTED, LOST = "start", "converted", "lost"

#: A step: the engine that it leaves (None: the start), the engine or end that it reaches, and how often it was taken.
Step = tuple[str | None, str | None, str | None, int]


def journey_hits(hits: DataFrame) -> DataFrame:
    """Adds each hit's place in its visitor's journeys: ``before``, ``is_last`` and ``journey``.

    ``hits`` are distinct search touches and purchases with ``ip``, ``hit_time``,
    ``se_domain``, ``se_keyword``, ``is_purchase`` and their time segment. ``before``
    is the engine at which the open journey stands when the hit is made
    (null: none is open); ``journey`` numbers the journeys of a visitor.
    """
    order = [*touch_order("hit_time", "se_domain", "se_keyword"), F.col("is_purchase").asc()]
    # A purchase closes the journey, so only the hit just before tells where a journey stands.
    after = F.struct(F.when(~F.col("is_purchase"), F.col("se_domain")).alias("engine"))
    placed = neighbour_values(hits, ["ip"], order, after, previous="_before", following="_after")
    placed = placed.select("*", F.col("_before.engine").alias("before"), F.col("_after").isNull().alias("is_last"))
    purchases = F.col("is_purchase").cast("long")
    return running_aggregate(placed, ["ip"], order, purchases, "journey", inclusive=False).drop("_before", "_after", SEGMENT)


def step_counts(placed: DataFrame) -> DataFrame:
    """How often each step of the hits of :func:`journey_hits` was taken: ``source``, ``engine`` or ``end``, ``steps``."""
    engine, before = F.col("se_domain"), F.col("before")
    step = lambda source, engine, end: F.struct(source.alias("source"), engine.alias("engine"), end.alias("end"))
    none = F.lit(None).cast("string")
    open_at = F.coalesce(engine, before)
    taken = F.array_compact(
        F.array(
            F.when(engine.isNotNull(), step(before, engine, none)),
            F.when(F.col("is_purchase") & open_at.isNotNull(), step(open_at, none, F.lit(CONVERTED))),
            F.when(F.col("is_last") & ~F.col("is_purchase") & engine.isNotNull(), step(engine, none, F.lit(LOST))),
        )
    )
    return placed.select(F.explode(taken).alias("step")).groupBy("step.source", "step.engine", "step.end").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: Iterable[Step]) -> dict[str, float | None]:
    """For each engine, the share of conversions that are lost if every step to it ends its journey.

    The probability x of converting from each state solves x = Qx + r, where Q
    holds the steps between states and r those to a conversion. All values are null
    when nothing converts.
    """
    steps = list(steps)
    engines = sorted({engine for _, engine, _, _ in steps if engine is not None})
    state = {None: 0} | {engine: i for i, engine in enumerate(engines, 1)}
    between, converts, leaving = (np.zeros(shape) for shape in ((len(state), len(state)), len(state), len(state)))
    for source, engine, end, count in steps:
        leaving[state[source]] += count
        if engine is not None:
            between[state[source], state[engine]] += count
        elif end == CONVERTED:
            converts[state[source]] += count
    leaving = np.maximum(leaving, 1)
    between, converts = between / leaving[:, None], converts / leaving

    def converted(without: int | None = None) -> float:
        left = between.copy()
        if without is not None:
            left[:, without] = 0
        return float(np.linalg.solve(np.eye(len(state)) - left, converts)[0])

    whole = converted()
    return {engine: 1 - converted(state[engine]) / whole if converts.any() and whole else None for engine in engines}
