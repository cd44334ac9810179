"""Closes visits as hits arrive, and tells what each closed visit searched and bought.

A visit ends when its visitor makes no hit for 30 minutes. A watermark tells up
to when all hits have arrived; a visit that ended earlier than that is written
once and forgotten. Hits may arrive in any order within the watermark's delay.

What is known of a visit is a fragment: a few sums, the time of its first
search, and those purchases that a search still to arrive could precede.
Fragments of one visit add up in any order. So each task first joins the hits
that it has, and an address that never pauses, like a shared gateway, costs one
small state and a few fragments per batch instead of all of its hits.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from searchcredit.functions.commerce import has_event, hit_revenue
from searchcredit.operators.visits import VISIT_GAP_SECONDS
from searchcredit.schema import MONEY_TYPE
from searchcredit.streaming.file_reports import Landing, run_until_done

DELAY = "1 day"

# Last second of the year 9999. Spark has no timestamp for later hits; they belong to no visit.
LATEST = 253402300799

# Addresses share this many states: a call for each address would take longer than its visits. Checkpoints depend on this number.
ADDRESS_GROUPS = 2048

_FRAGMENT = "ip string, last double, fragment string"
VISITS = (
    "ip string, start_time double, end_time double, hits long, searches long, purchases long, "
    f"revenue {MONEY_TYPE}, attributed_revenue {MONEY_TYPE}"
)

#: start, end, hits, searches, purchases, revenue, first search (or None), attributed revenue, open purchases as (time, revenue).
#: Money is counted in millionths.
Fragment = list


def joined(fragments: Iterable[Fragment], settled: float = float("-inf"), gap: float = VISIT_GAP_SECONDS) -> list[Fragment]:
    """Fragments of one visitor joined wherever they are no more than ``gap`` seconds apart.

    A purchase counts as attributed once a search of the same visit at or before
    it is known. Purchases earlier than ``settled`` no longer wait for one.
    """
    visits: list[Fragment] = []
    for fragment in sorted(fragments, key=lambda f: f[0]):
        if not visits or fragment[0] - visits[-1][1] > gap:
            visits.append(list(fragment))
            continue
        visit = visits[-1]
        visit[1] = max(visit[1], fragment[1])
        for i in (2, 3, 4, 5, 7):
            visit[i] += fragment[i]
        visit[6] = min((t for t in (visit[6], fragment[6]) if t is not None), default=None)
        visit[8] = visit[8] + fragment[8]
    for visit in visits:
        first = visit[6]
        visit[7] += sum(revenue for time, revenue in visit[8] if first is not None and time >= first)
        visit[8] = [p for p in visit[8] if (first is None or p[0] < first) and p[0] >= settled]
    return visits


def _fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for hits in batches:
        by_visitor: dict[str, list[Fragment]] = {}
        for ip, time, search, bought, revenue in hits.itertuples(index=False):
            bill = int(revenue) if bought else 0
            fragment = [time, time, 1, int(search), int(bought), bill, time if search else None, 0, [[time, bill]] if bought else []]
            by_visitor.setdefault(ip, []).append(fragment)
        rows = [(ip, f[1], json.dumps(f)) for ip, own in by_visitor.items() for f in joined(own)]
        yield pd.DataFrame(rows, columns=["ip", "last", "fragment"])


def _close(key: tuple[int], arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Closes the visits of a group of addresses; the state holds the open ones of each address."""
    known: dict[str, list[Fragment]] = json.loads(state.get[0]) if state.exists else {}
    if not state.hasTimedOut:
        for rows in arrived:
            for ip, fragment in zip(rows["ip"], rows["fragment"]):
                known.setdefault(ip, []).append(json.loads(fragment))
    now = state.getCurrentWatermarkMs() / 1000
    closed, waiting = [], {}
    for ip, fragments in known.items():
        for visit in joined(fragments, settled=now):
            if visit[1] + VISIT_GAP_SECONDS < now:
                closed.append((ip, *visit[:5], _money(visit[5]), _money(visit[7])))
            else:
                waiting.setdefault(ip, []).append(visit)
    if waiting:
        state.update((json.dumps(waiting),))
        first_end = min(visit[1] for visits in waiting.values() for visit in visits)
        state.setTimeoutTimestamp(int(max(first_end + VISIT_GAP_SECONDS, now) * 1000) + 1)
    else:
        state.remove()
    if closed:
        yield pd.DataFrame(closed, columns=[column.split()[0] for column in VISITS.split(", ")])


def _money(millionths: int) -> Decimal:
    return Decimal(millionths).scaleb(-6)


def closed_visits(hits: DataFrame, delay: str = DELAY) -> DataFrame:
    """Streaming table of closed visits from a stream of distinct hits.

    ``hits`` need ``ip``, ``hit_time``, ``se_domain``, ``se_keyword``, ``event_list``
    and ``product_list``. ``delay`` is how long a hit may arrive after
    later ones; hits that come later still are left out, as are those without a readable time.
    """
    bought = has_event("event_list")
    facts = hits.where(F.abs("hit_time") <= LATEST).select(
        F.coalesce("ip", F.lit("")).alias("ip"),
        "hit_time",
        (F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull()).alias("search"),
        bought.alias("bought"),
        F.when(bought, hit_revenue("product_list") * 1_000_000).otherwise(0).cast("long").alias("revenue"),
    )
    fragments = facts.mapInPandas(_fragments, _FRAGMENT).withColumn("last", F.timestamp_seconds("last")).withWatermark("last", delay)
    grouped = fragments.withColumn("addresses", F.pmod(F.xxhash64("ip"), F.lit(ADDRESS_GROUPS))).groupBy("addresses")
    return grouped.applyInPandasWithState(_close, VISITS, "visits string", "append", GroupStateTimeout.EventTimeTimeout)


class VisitStream:
    """Appends closed visits to ``visits/`` beside the clean hit table, which another job keeps under the same root."""

    def __init__(self, spark: SparkSession, landing_root: str, checkpoint: str, delay: str = DELAY):
        self.spark = spark
        self.root = Landing(landing_root).root.rstrip("/")
        self.checkpoint = checkpoint
        self.delay = delay

    def start(self, available_now: bool = False, processing_time: str | None = None):
        """Starts the streaming query; ``available_now`` processes what is there, then stops."""
        stored = f"{self.root}/clean_hits"
        schema = self.spark.read.parquet(stored).schema
        hits = self.spark.readStream.schema(schema).parquet(stored)
        writer = closed_visits(hits, self.delay).writeStream.queryName("visits").outputMode("append")
        writer = writer.option("checkpointLocation", self.checkpoint).option("path", f"{self.root}/visits").format("parquet")
        if available_now or processing_time:
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self) -> None:
        run_until_done(self.start(available_now=True))

    def visits(self) -> DataFrame:
        """The visits closed so far."""
        return self.spark.read.schema(VISITS).parquet(f"{self.root}/visits")
