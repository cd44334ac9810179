"""Mixes the sources of a corpus to target weights by entropy balancing.

Every source gets a target number of words. Among all rates at which its
documents could be taken, entropy balancing picks those closest to even ones
that meet the target: the odds of each document are tilted exponentially by its
size, with one multiplier per source. Newton's method solves the convex dual
for the multipliers, each step being one aggregation over (source, size) cells.
The rates are then rounded to whole copies. All steps are built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.llm.rows import matched, numbered_copies
from searchcredit.llm.storage import stored

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_COPIES = 2
MAX_STEPS = 40
TOLERANCE = 1e-6

# Documents of one source and size are chosen in groups of about this many.
GROUP_ROWS = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES
) -> DataFrame:
    """Target of each source, from one row per source with ``source`` and ``source_size``.

    Sources in code-point order (null last) have the repeating ``weights`` and
    share ``budget`` times all sizes; what a source can't take at
    ``most_copies`` times its size is shared by the others. One task sees one
    short row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    pattern = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn(
        "weight", F.get(pattern, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))).cast("int"))
    ).withColumn("most", (F.col("source_size") * most_copies).cast("double"))
    # Sources in the order in which a rising level fills them; the first that isn't full shows the level.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    level = (
        F.sum("source_size").over(whole) * budget
        - F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level).withColumn("full", F.col("most") < F.col("weight") * F.col("level"))
    shown = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("most") / F.col("weight")))
    return levels.withColumn("shown", shown.over(whole)).select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("weight") * F.col("shown"), F.col("most"))).alias("target"),
    )


def balancing_multipliers(cells: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` and mean size ``scale`` at which expected words meet each target.

    The dual's slope has one root per source. Newton steps that leave the
    interval known to hold it are replaced by halving that interval.
    """
    share = F.col("target") / F.col("source_size") / most_copies
    shape = cells.groupBy("source").agg((F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale"))
    state = (
        targets.where("source_size > 0")
        .join(shape.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("open", share < 1 - 1e-9)
        .select(
            "source", "source_size", "target", "scale", "open",
            F.when(F.col("open"), F.ln(share / (1 - share))).otherwise(F.lit(0.0)).alias("tilt"),
            F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"),
        )
    )
    for _ in range(MAX_STEPS):
        state = stored(state, "balancing-step")
        if state.where("open").isEmpty():
            return state
        size = F.col("size") / F.col("scale")
        chance = 1 / (1 + F.exp(-F.col("tilt") * size))
        words = F.col("n") * F.col("size") * most_copies * chance
        sums = (
            cells.withColumnRenamed("source", "_source")
            .join(state.where("open"), F.col("source").eqNullSafe(F.col("_source")))
            .groupBy(F.col("source").alias("_source"))
            .agg(F.sum(words).alias("words"), F.sum(words * size * (1 - chance)).alias("slope"))
        )
        over = F.col("words") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        met = F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")
        state = state.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "scale",
            (F.col("open") & ~F.coalesce(met, F.lit(True))).alias("open"),
            F.when(~F.col("open") | met, F.col("tilt"))
            .when((step > low) & (step < high), step)
            .otherwise((low + high) / 2)
            .alias("tilt"),
            F.when(F.col("open"), low).otherwise(F.col("low")).alias("low"),
            F.when(F.col("open"), high).otherwise(F.col("high")).alias("high"),
        )
    raise RuntimeError(f"entropy balancing did not converge in {MAX_STEPS} steps")


def _rounded(cells: DataFrame, solved: DataFrame, most_copies: int) -> DataFrame:
    """Whole copies for each (source, size) cell, so that each source's words stay next to its target."""
    full = F.col("target") >= F.col("source_size") * most_copies * (1 - 1e-9)
    chance = F.when(full, F.lit(1.0)).otherwise(1 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale"))))
    by_size = Window.partitionBy("source").orderBy(F.col("size").desc())
    cells = (
        cells.withColumnRenamed("source", "_source")
        .join(solved, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("running", F.sum(F.col("n") * most_copies * chance).over(by_size))
        .withColumn("copies", F.floor(F.col("running") + 0.5) - F.floor(F.coalesce(F.lag("running").over(by_size), F.lit(0.0)) + 0.5))
        .select("source", "size", "n", "target", F.greatest(F.lit(0), F.least("copies", F.col("n") * most_copies)).alias("copies"))
    )
    # What rounding left over goes to the one document whose size fits it best, a few times.
    whole = Window.partitionBy("source")
    for _ in range(4):
        cells = cells.withColumn("left", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
        room = F.when(F.col("left") > 0, F.col("copies") < F.col("n") * most_copies).otherwise(F.col("copies") > 0)
        miss = F.when(room, F.abs(F.abs("left") - F.col("size")))
        cells = cells.withColumn("best", F.min_by("size", miss).over(whole)).withColumn("miss", F.min(miss).over(whole))
        change = F.when((F.col("size") == F.col("best")) & (F.col("miss") < F.abs("left")), F.signum("left").cast("long"))
        cells = cells.withColumn("copies", F.col("copies") + F.coalesce(change, F.lit(0))).drop("left", "best", "miss")
    return cells


def copies_to_take(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES
) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    Rows of size 0 are taken once; they change no target. Null sources are one
    source, null and repeated ids are handled row by row, and an empty table
    gives an empty result. Equal input gives equal copies in every run.
    """
    cells = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-cells")
    totals = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = stored(source_targets(totals, weights, budget, most_copies), "source-targets")
    filled = cells.where("size > 0")
    plan = stored(_rounded(filled, balancing_multipliers(filled, targets, most_copies), most_copies), "copies-by-size")

    # A size that very many documents share is dealt out in groups, so no task gathers them all.
    dealt = (
        sized.withColumnsRenamed({"source": "_source", "size": "_size"})
        .join(
            plan.select("source", "size", "n", F.col("copies").alias("_all")),
            F.col("_source").eqNullSafe(F.col("source")) & (F.col("_size") == F.col("size")),
            "left",
        )
        .drop("source", "size")
        .withColumnsRenamed({"_source": "source", "_size": "size"})
        .withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.coalesce(F.ceil(F.col("n") / GROUP_ROWS), F.lit(1))))
    )
    counts = dealt.where("size > 0").groupBy("source", "size", "_group").agg(F.count(F.lit(1)).alias("rows"), F.first("n").alias("n"), F.first("_all").alias("all"))
    through = Window.partitionBy("source", "size").orderBy("_group")
    extra = F.col("all") % F.col("n")
    upto = F.sum("rows").over(through)
    counts = counts.select(
        F.col("source").alias("_s"), F.col("size").alias("_z"), F.col("_group").alias("_g"),
        (F.floor(upto * extra / F.col("n")) - F.floor((upto - F.col("rows")) * extra / F.col("n"))).alias("_extra"),
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "_group").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return (
        dealt.join(counts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")) & (F.col("_group") == F.col("_g")), "left")
        .withColumn("_rank", F.when(F.col("size") > 0, rank))
        .withColumn(
            "copies",
            F.when(F.col("size") == 0, F.lit(1))
            .otherwise(F.floor(F.col("_all") / F.col("n")) + F.when(F.col("_rank") <= F.col("_extra"), 1).otherwise(0))
            .cast("int"),
        )
        .drop("n", "_all", "_group", "_s", "_z", "_g", "_extra", "_rank")
        .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
        .drop("_s")
    )


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``docs`` (with ``doc_id``, ``text`` and ``source``) with each row left out, kept or repeated as the mix takes it."""
    keys = ["doc_id", "source", "_words"]
    counted = docs.withColumn("_words", word_count(F.col("text")))
    sized = stored(counted.select("doc_id", "source", F.col("_words").alias("size")), "document-sizes")
    taken = copies_to_take(sized, weights, budget).where("copies > 0").withColumnRenamed("size", "_words")
    taken = numbered_copies(taken.select(*keys, "copies"), keys).withColumnRenamed("copies", "_times")
    return (
        matched(numbered_copies(counted, keys), taken, keys)
        .withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*(f"`{c}`" for c in docs.columns))
    )
