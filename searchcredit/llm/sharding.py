"""Shards of equal row counts that keep linked documents together.

Documents start in shards by hash. Balanced label propagation (Ugander and
Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", WSDM
2013) then moves linked documents to the shard where most of their neighbours
are, as far as the shard's quota of rows has room. Documents with equal texts
are linked. Last, unlinked documents even out the counts exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.llm.rows import matched, numbered_copies
from searchcredit.llm.storage import stored

SHARDS = 8
ROUNDS = 4

# Groups of links beyond this share of a shard's quota settle first, and in parts if no shard has room for the whole.
LARGEST_PART = 1 / 16

# Rows are numbered in portions of about this many.
PORTION_ROWS = 512

_KEY = ["doc_id", "size", "text_crc32", "text_hash"]


def text_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes and 1), ``text_crc32`` and ``text_hash``; a null text is like an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns(
        {
            "size": (F.octet_length(text) + 1).cast("long"),
            "text_crc32": F.crc32(text.cast("binary")).cast("long"),
            "text_hash": F.xxhash64(text),
        }
    )


def _settled_parts(parts: DataFrame, room: list[int]) -> DataFrame:
    """The shard of each part of the linked groups; takes the rows that it grants from ``room``.

    In each round the waiting parts of a group ask for one shard together: of
    those with room for them all the one where most of the group starts, or else
    the one with most room. Requests are granted from large groups to small ones
    while the quota lasts, and a group that asked for enough room moves as a
    whole or not at all. What is refused asks again in the next round.
    """
    waiting, granted = parts, None
    left = parts.agg(F.sum("part_rows")).first()[0] or 0
    for turn_round in range(len(room) + ROUNDS):
        free = [F.least(F.lit(r), F.col("_waiting")) for r in room]
        wishes = [F.struct(f, F.col("votes")[s], F.lit(r), F.lit(s).alias("shard")) for s, (f, r) in enumerate(zip(free, room))]
        wish = F.array_max(F.array(*(w.cast("struct<fits:long,votes:long,room:long,shard:int>") for w in wishes)))
        whole = F.col("wish.fits") == F.col("_waiting")
        asked = (
            waiting.withColumn("_waiting", F.sum("part_rows").over(Window.partitionBy("group")))
            .withColumn("wish", wish)
            .select(
                "group", "part", "part_rows", F.col("wish.shard").alias("shard"), F.col("wish.room").alias("room"),
                F.struct(
                    -F.length(F.bin("_waiting")),
                    F.pmod(F.xxhash64("group", F.lit(turn_round)), F.lit(1024)).alias("draw"),
                    F.when(whole, F.lit(-1)).otherwise(F.col("part")).alias("part"),
                ).alias("turn"),
            )
        )
        asked = stored(asked, "shard-requests")
        turns = asked.groupBy("shard", "room", "turn").agg(F.sum("part_rows").alias("rows"))
        upto = F.sum("rows").over(Window.partitionBy("shard").orderBy("turn"))
        open_turns = turns.withColumn("upto", upto).where("upto <= room").select("shard", "turn")
        won = stored(asked.join(open_turns, ["shard", "turn"]).select("group", "part", "shard", "part_rows"), "shard-grants")
        granted = won if granted is None else granted.unionByName(won)
        for row in won.groupBy("shard").agg(F.sum("part_rows").alias("rows")).collect():  # one row per shard
            room[row["shard"]] -= row["rows"]
            left -= row["rows"]
        if not left:
            break
        waiting = stored(waiting.join(won.select("group", "part"), ["group", "part"], "left_anti"), "shard-waiting")
    return granted.select("group", "part", F.col("shard").alias("settled"))


def balanced_shards(keyed: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` and ``slot`` (numbered from 0 in each shard) to rows of :func:`text_keys`.

    Shards differ by one row at most. Only the columns that :func:`text_keys` adds and ``doc_id`` are returned. Null
    and repeated ids are rows like any others; with fewer rows than shards some
    shards stay empty.
    """
    keyed = keyed.select(*_KEY)
    total = keyed.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    text = ["text_hash", "size", "text_crc32"]
    groups = keyed.groupBy(*text).agg(F.count(F.lit(1)).alias("_group_rows")).where("_group_rows > 1")
    groups = groups.withColumnsRenamed({c: f"_{c}" for c in text})
    part_rows = max(int(quotas[-1] * LARGEST_PART), 1)
    same = F.lit(True)
    for c in text:
        same &= F.col(c) == F.col(f"_{c}")
    draw = F.xxhash64("doc_id", "text_hash", F.lit(7))
    part = F.pmod(draw, F.ceil(F.col("_group_rows") / part_rows)).cast("int")
    labelled = stored(
        keyed.join(groups, same, "left")
        .withColumn("_group", F.when(F.col("_group_rows").isNotNull(), F.xxhash64(*text)))
        .withColumn("_part", part)
        .withColumn("_large", F.col("_group_rows") > part_rows)
        .withColumn("_start", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(shards)).cast("int"))
        .drop("_group_rows", *(f"_{c}" for c in text)),
        "shard-labels",
    )
    linked = labelled.where("_group is not null")
    starts = F.array(*(F.count_if(F.col("_start") == s) for s in range(shards)))
    votes = linked.groupBy(F.col("_group").alias("group")).agg(starts.alias("votes"))
    parts = linked.groupBy(F.col("_group").alias("group"), F.col("_part").alias("part"), "_large").agg(F.count(F.lit(1)).alias("part_rows"))
    parts = stored(parts.join(votes, "group"), "shard-votes")
    room = [quotas[-1]] * shards
    settled = _settled_parts(parts.where("_large"), room).unionByName(_settled_parts(parts.where("not _large"), room))

    portions = max(total // (shards * PORTION_ROWS), 1)
    placed = stored(
        labelled.join(settled, (F.col("_group") == F.col("group")) & (F.col("_part") == F.col("part")), "left")
        .withColumn("shard", F.coalesce("settled", "_start"))
        # Linked rows are numbered first, so that unlinked ones are what a full shard hands on.
        .withColumn("_loose", F.col("settled").isNull())
        .withColumn("_portion", F.pmod(draw, F.lit(portions)))
        .drop("_group", "_part", "_large", "_start", "group", "part", "settled"),
        "shard-places",
    )
    counts = placed.groupBy("shard", "_loose", "_portion").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("_loose", "_portion").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("shard").alias("_s"), F.col("_loose").alias("_l"), F.col("_portion").alias("_p"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_offset"),
    )
    loads = {r["shard"]: r["rows"] for r in placed.groupBy("shard").agg(F.count(F.lit(1)).alias("rows")).collect()}
    own = F.row_number().over(Window.partitionBy("shard", "_loose", "_portion").orderBy("doc_id", *text)) - 1
    numbered = placed.withColumn("_own", own).join(
        offsets, (F.col("shard") == F.col("_s")) & (F.col("_loose") == F.col("_l")) & (F.col("_portion") == F.col("_p"))
    )
    slot = F.col("_offset") + F.col("_own")

    # Rows beyond a quota are numbered through all shards and fill the free slots of the others in turn.
    surplus, beyond = F.lit(None).cast("long"), 0
    for s in range(shards):
        over = max(loads.get(s, 0) - quotas[s], 0)
        surplus = F.when((F.col("shard") == s) & (slot >= quotas[s]), slot - quotas[s] + beyond).otherwise(surplus)
        beyond += over
    new_shard, new_slot, taken = F.col("shard"), slot, 0
    for s in range(shards):
        gap = max(quotas[s] - loads.get(s, 0), 0)
        here = (F.col("_surplus") >= taken) & (F.col("_surplus") < taken + gap)
        new_shard = F.when(here, F.lit(s)).otherwise(new_shard)
        new_slot = F.when(here, F.col("_surplus") - taken + loads.get(s, 0)).otherwise(new_slot)
        taken += gap
    return (
        numbered.withColumn("_surplus", surplus)
        .withColumns({"slot": new_slot.cast("long"), "shard": new_shard.cast("int")})
        .drop("_loose", "_portion", "_s", "_l", "_p", "_offset", "_own", "_surplus")
    )


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, for writing with ``partitionBy("shard")``."""
    # Own column names may clash with those made here: the rows travel in a struct.
    keyed = text_keys(docs.select(F.struct("*").alias("_row"), "doc_id", "text")).drop("text")
    places = balanced_shards(stored(keyed.select(*_KEY), "text-keys"), shards)
    placed = matched(
        numbered_copies(keyed, _KEY), numbered_copies(places, _KEY).withColumnsRenamed({"shard": "_shard", "slot": "_slot"}), _KEY
    )
    return placed.select(
        *(F.col("_row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), F.col("_shard").alias("shard"), F.col("_slot").alias("slot")
    )
