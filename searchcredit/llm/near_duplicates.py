"""Near-duplicate documents by weighted MinHash over word shingles.

Each text is the multiset of its five-word shingles. Its signature follows the
BagMinHash idea (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted
Sets", KDD 2018): every shingle runs Poisson processes over strips of its
weight range, each point of a process falls into one register, and a register
keeps its earliest point. Two texts agree in a register with a chance equal to
their weighted Jaccard similarity. Points come in order of time, so a shingle
is done as soon as it is later than all registers of its text.

Signatures are cut into bands. Texts that share a band are candidates, and
candidates count as near duplicates only when their multisets overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.rows import likely_among
from searchcredit.llm.storage import stored
from searchcredit.llm.words import Words, grams, mix, slices
from searchcredit.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5

# Registers of the finer signatures that decide which texts of different classes are compared.
SKETCH_REGISTERS = 1024

# Larger bands are compared in parts of about this many texts.
PART_ROWS = 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text number, hash, times found); a shorter text is one shingle."""
    words = Words(column)
    hashes = words.hashes()
    windows = grams(hashes, size)
    inside = words.text[: windows.size] == words.text[size - 1 :]
    texts, values = words.text[: windows.size][inside], windows[inside]
    counts = np.diff(words.first)
    for short in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[words.first[short] : words.first[short + 1]]
        texts, values = np.append(texts, short), np.append(values, grams(own, own.size))
    key = mix(values + texts.astype(np.uint64) * _STEP)
    order = np.argsort(key)
    key = key[order]
    heads = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if key.size else np.zeros(0, np.int64)
    return texts[order][heads], values[order][heads], np.diff(np.append(heads, key.size))


def bag_signatures(texts: np.ndarray, hashes: np.ndarray, counts: np.ndarray, total: int, registers: int) -> np.ndarray:
    """Weighted MinHash signatures, one row of ``registers`` point numbers for each of ``total`` texts.

    The weight range is cut into the strips [0, 1), [1, 2), [2, 4), [4, 8) and
    so on. A strip's process is as fast as the strip is wide, and each point
    has a height in the strip; those at or above the shingle's count are not
    its own. So texts that hold a shingle 3 and 5 times share the points below 3.
    """
    best = np.full(total * registers, np.inf)
    points = np.zeros(total * registers, np.uint64)
    latest = np.full(total, np.inf)
    strips = [(0, 1)]
    while strips[-1][0] + strips[-1][1] < (counts.max() if counts.size else 0):
        low = strips[-1][0] + strips[-1][1]
        strips.append((low, low))
    for low, width in strips:
        own = np.flatnonzero(counts > low)
        text, count = texts[own], counts[own]
        state = mix(hashes[own] + np.uint64(low * int(_STEP) % 2**64))
        time = np.zeros(own.size)
        while text.size:
            state = state + _STEP
            draw = mix(state)
            time = time - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / width
            place = mix(draw ^ _STEP)
            register = text * registers + ((place >> np.uint64(40)) % np.uint64(registers)).astype(np.int64)
            height = low + (place & np.uint64(0xFFFFFFFF)) % np.uint64(width)
            wins = np.flatnonzero((height < count) & (time < best[register]))
            wins = wins[np.argsort(-time[wins], kind="stable")]  # the earliest is written last
            best[register[wins]] = time[wins]
            points[register[wins]] = draw[wins]
            open_texts = np.flatnonzero(np.bincount(text, minlength=total))
            latest[open_texts] = best.reshape(total, registers)[open_texts].max(axis=1)
            going = time < latest[text]
            text, count, state, time = text[going], count[going], state[going], time[going]
    return points.reshape(total, registers)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; equal keys mean an equal band."""
    keys = np.zeros((signatures.shape[0], bands), np.uint64)
    for row in range(rows):
        keys = mix(keys * _STEP + signatures[:, row::rows][:, :bands])
    return mix(keys + np.arange(1, bands + 1, dtype=np.uint64) * _STEP).view(np.int64)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """One bit of each register, 64 registers to a number."""
    bits = ((signatures >> np.uint64(20)) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.int64)


def _may_be_near(similarity: float) -> Column:
    """Whether the sketches ``a.sketch`` and ``b.sketch`` differ in no more registers than near duplicates do.

    The limit lies four standard deviations above the expected number, so about
    one pair in 30,000 at the very threshold is lost, as with the bands.
    """
    chance = (1 - similarity) / 2
    limit = SKETCH_REGISTERS * chance + 4 * (SKETCH_REGISTERS * chance * (1 - chance)) ** 0.5
    differing = F.lit(0)
    for i in range(SKETCH_REGISTERS // 64):
        differing += F.bit_count(F.get("a.sketch", F.lit(i)).bitwiseXOR(F.get("b.sketch", F.lit(i))))
    return differing <= limit


def _list_of(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Rows of ``values`` as lists, empty where ``filled`` is false."""
    ends = np.concatenate(([0], np.cumsum(filled * values.shape[1]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[filled].ravel()))


def _with_bands(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, hashes, counts = shingles(part.column("text"))
                signatures = bag_signatures(texts, hashes, counts, part.num_rows, bands * rows)
                filled = np.zeros(part.num_rows, bool)
                filled[texts] = True
                keys = _list_of(band_keys(signatures, bands, rows), filled)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), keys], ["doc_id", "digest", "bands"])

    return run


def _with_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            signatures = bag_signatures(*shingles(part.column("text")), part.num_rows, SKETCH_REGISTERS)
            every = np.ones(part.num_rows, bool)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _list_of(sketches(signatures), every)], ["doc_id", "sketch"])


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    rows = len(left)
    sides = [shingles(left), shingles(right)]
    text = np.concatenate([s[0] for s in sides])
    key = np.concatenate([mix(s[1] + s[0].astype(np.uint64) * _STEP) for s in sides])
    count = np.concatenate([s[2] for s in sides])
    whole = np.bincount(text, weights=count, minlength=rows)
    order = np.argsort(key)
    key, text, count = key[order], text[order], count[order]
    both = np.flatnonzero(key[1:] == key[:-1])
    shared = np.bincount(text[both], weights=np.minimum(count[both], count[both + 1]), minlength=rows)
    return shared / np.maximum(whole - shared, 1)


def _confirmed(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                near = overlaps(part.column("text"), part.column("other_text"))
                yield part.select(["src", "dst"]).append_column("similarity", pa.array(near)).filter(pa.array(near >= similarity))

    return run


def _near_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, label: str) -> DataFrame:
    """Those of ``pairs`` (src, dst) whose texts are similar enough."""
    joined = pairs.join(texts.select(F.col("doc_id").alias("src"), "text").hint("merge"), "src").join(
        texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("other_text")).hint("merge"), "dst"
    )
    found = joined.select("src", "dst", "text", "other_text").mapInArrow(
        _confirmed(similarity), "src long, dst long, similarity double"
    )
    return stored(found, label)


def shared_bands(texts: DataFrame) -> DataFrame:
    """One row (band, doc_id, members) for each band that several of ``texts`` (doc_id, bands) have.

    Like all joins here of whole texts or of a row for each band, this one is a
    merge join. Spark takes such rows for a small part of the stored table that
    they come from, and would gather millions of them in the driver to broadcast them.
    """
    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return banded.join(shared.hint("merge"), "band")


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """One row per row of ``docs`` with ``doc_id``, ``class_id`` (the class's smallest doc_id) and ``n_links``.

    ``docs`` needs ``doc_id`` and ``text``. A class holds all documents that
    are linked through chains of texts with at least ``similarity``; ``n_links``
    counts the links that were confirmed for the text. Equal texts are one text
    from the start. A group of thousands of near copies is not compared pair by
    pair: each text is compared with the group's most typical text, and only
    texts that this leaves in different classes are compared with each other.

    Classes are made of texts, not of ids: rows that repeat an id or have none
    are classed by their own texts. A class in which no row has an id has a null
    ``class_id``. Texts without a word are equal only if they are
    the same; a null text is a class of its own. Long texts are signed whole. An
    empty table gives an empty result.
    """
    signed, texts = _classed_texts(docs, similarity, bands, rows)
    return signed.join(texts, "digest", "left").select(
        "doc_id",
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row of each class of near duplicates in ``docs``: that with the smallest ``doc_id``, or any if none has an id.

    All columns are kept, and so are all rows with a null text.
    """
    signed, texts = _classed_texts(docs, similarity, bands, rows)
    chosen = texts.where("least.digest = digest").select("digest", F.col("least.doc_id").alias("doc_id"))
    same = lambda a, b: (a["digest"] == b["digest"]) & a["doc_id"].eqNullSafe(b["doc_id"])
    copies = signed.join(chosen, same(signed, chosen), "left_semi").groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    copies = stored(copies, "kept-texts")

    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _digest())
    kept = lambda condition: row.join(wanted := copies.where(condition), same(row, wanted), "left_semi")
    # Rows that share both id and text are rare, and only they need to be told apart.
    once = kept("copies = 1").select("row").unionByName(kept("copies > 1").dropDuplicates(["digest", "doc_id"]).select("row"))
    return once.unionByName(row.where("digest is null").select("row")).select("row.*")


def _digest() -> Column:
    return F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")


def _classed_texts(docs: DataFrame, similarity: float, bands: int, rows: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` as (doc_id, digest), and each distinct text as (digest, least, n_links).

    ``least`` holds the smallest doc_id of the text's class and the digest of the text that has it.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), _digest())
    signed = stored(keyed.mapInArrow(_with_bands(bands, rows), "doc_id long, digest binary, bands array<long>"), "signatures")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "digest")
    first = signed.where("digest is not null").groupBy("digest").agg(F.min(order).alias("least"), F.first("bands").alias("bands"))
    first = stored(first.withColumn("text_id", F.monotonically_increasing_id()), "distinct-texts")
    signed = signed.select("doc_id", "digest")

    # One row for each band that several distinct texts share. From here on, a text goes by its number.
    alone = first.select(F.col("text_id").alias("doc_id"), "bands")
    members = stored(shared_bands(alone), "shared-bands")

    # The most typical text of a band is the one whose bands are shared most.
    typical = members.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    hubs = (
        members.select("band", "doc_id")
        .join(typical.hint("merge"), "doc_id")
        .groupBy("band")
        .agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("top"))
        .select("band", (-F.col("top.col2")).alias("dst"))
    )
    to_hub = members.join(hubs.hint("merge"), "band").where(F.col("doc_id") != F.col("dst"))
    tested = stored(to_hub.select(F.col("doc_id").alias("src"), "dst").distinct(), "hub-pairs")
    involved = stored(tested.select(F.col("src").alias("doc_id")).union(tested.select("dst")).distinct(), "candidate-ids")
    involved = stored(first.select("digest", F.col("text_id").alias("doc_id")).join(involved, "doc_id", "left_semi"), "candidates")
    texts = likely_among(keyed.select("digest", "text"), involved, "digest").join(involved, "digest")
    texts = stored(texts.select("doc_id", "text").dropDuplicates(["doc_id"]), "candidate-texts")
    links = _near_pairs(tested, texts, similarity, "hub-links")

    # What a typical text has not joined is compared across the classes that exist by now.
    classes = stored(connected_components(links.select("src", "dst")), "hub-classes")
    open_members = (
        members.where("members > 2")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    )
    mixed = open_members.groupBy("band").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts")
    )
    mixed = mixed.where("low < high").select("band", "parts")
    open_members = stored(open_members.join(mixed.hint("merge"), "band"), "open-bands")
    # Few bytes but much work: without a fixed number, small partitions would be merged into one task.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    open_texts = texts.join(open_members.select("doc_id").distinct(), "doc_id", "left_semi").repartition(tasks, "doc_id")
    sketched = stored(open_texts.select("doc_id", "text").mapInArrow(_with_sketches, "doc_id long, sketch array<long>"), "sketches")
    described = alone.join(sketched.hint("merge"), "doc_id")
    open_members = open_members.join(described.hint("merge"), "doc_id")
    # Each part of a large band meets the whole band in a task of its own.
    own_part = open_members.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    every_part = open_members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    left = own_part.repartition(tasks, "band", "part").alias("a")
    right = every_part.repartition(tasks, "band", "part").alias("b").hint("merge")
    # A pair that shares several bands is made in the first of them only.
    first_shared = F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.band")
    same_part = (F.col("a.band") == F.col("b.band")) & (F.col("a.part") == F.col("b.part"))
    apart = same_part & (F.col("a.class_id") < F.col("b.class_id"))
    rest = (
        left.join(right, apart & _may_be_near(similarity) & first_shared)
        .select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst"))
        .distinct()
        .join(tested, ["src", "dst"], "left_anti")
        .join(tested.select(F.col("src").alias("dst"), F.col("dst").alias("src")), ["src", "dst"], "left_anti")
    )
    more = _near_pairs(rest, texts, similarity, "further-links")
    links = links.unionByName(more)
    if not more.isEmpty():
        classes = stored(connected_components(links.select("src", "dst")), "classes")

    ends = links.select(F.explode(F.array("src", "dst")).alias("text_id"))
    counts = ends.groupBy("text_id").agg(F.count(F.lit(1)).alias("n_links"))
    classed = first.join(classes.select(F.col("node").alias("text_id"), "component"), "text_id", "left").select(
        "digest", "text_id", "least", F.coalesce("component", "text_id").alias("component")
    )
    least = classed.groupBy("component").agg(F.min("least").alias("least"))
    named = classed.drop("least").join(least, "component").join(counts, "text_id", "left")
    return signed, stored(named.select("digest", "least", "n_links"), "classed-texts")
