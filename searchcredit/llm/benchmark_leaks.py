"""Benchmark items that leaked into documents, also with other numbers, names and units.

Texts are brought to templates: words in lower case without punctuation, with
typed placeholders for numbers, for names (capitalised words within a sentence)
and for units after a number. Windows of template words are looked up by hash.
Windows with the same values are copies. Where windows have other values, these
must map onto each other consistently: a question in which every 12 became a 15
is the same question, while a stray likeness of templates is not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.storage import stored
from searchcredit.llm.words import Words, grams, prefix_hash, slices, span_hash

WINDOW = 8
SHORTEST_ITEM = 4

# An item has leaked if so many of its template words, or this share of them, stand in the document.
LEAKED_WORDS = 13
LEAKED_SHARE = 0.5

# Hashes of benchmark windows that a task holds at once; a larger benchmark is searched in several blocks.
BLOCK = 1_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce ounces pound "
    "pounds ton tons l ml liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years percent cent cents dollar dollars euro euros degree degrees"
).split()

_GAPS = np.ones(256, bool)
_GAPS[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = False
_GAPS[128:] = False
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:;\n\"")] = True
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \t\r\x0b\f")] = True
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _lower(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with Latin capitals in lower case, and which bytes began a capital."""
    capital = (data >= 65) & (data <= 90)
    accented = np.zeros(data.size, bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    starts = capital.copy()
    starts[:-1] |= accented[1:]
    return np.where(capital | accented, data + 32, data).astype(np.uint8), starts


_UNIT_HASHES: list[np.ndarray] = []


def _unit_hashes() -> np.ndarray:
    if not _UNIT_HASHES:
        _UNIT_HASHES.append(np.sort(Words(pa.array([" ".join(UNITS)])).hashes()))
    return _UNIT_HASHES[0]


class Templates:
    """Template words of a slice of texts: ``word`` (hash or placeholder), ``value`` (hash of what stood there), ``slot``."""

    def __init__(self, column: pa.Array):
        words = Words(column, _GAPS)
        raw = words.data
        low, capitals = _lower(raw)
        value = span_hash(prefix_hash(low), words.start, words.end)
        padded = np.concatenate((raw, [0, 0])).astype(np.uint8)
        number = (padded[words.start] >= 48) & (padded[words.start] <= 57)
        head = np.zeros(words.start.size, bool)
        head[words.first[:-1][words.first[:-1] < head.size]] = True
        # The last byte before a word that isn't blank tells whether a sentence ended there.
        marks = np.maximum.accumulate(np.where(_BLANK[raw], -1, np.arange(raw.size))) if raw.size else np.zeros(0, int)
        before = np.where(words.start > 0, marks[np.maximum(words.start - 1, 0)], -1) if raw.size else words.start
        opens = head | (before < 0) | _SENTENCE_END[padded[before]]
        second = words.start + np.where(padded[words.start] == 0xC3, 2, 1)
        name = capitals[words.start] & ~opens & (second < words.end) & ~np.append(capitals, [False, False])[second]
        follows = lambda kind: np.concatenate(([False], kind[:-1])) & ~head
        unit = follows(number) & ~number & np.isin(value, _unit_hashes())
        # 1,000.5 is one number, and a first and last name are one name.
        gap = np.append(0, words.start[1:] - words.end[:-1]) if head.size else words.start
        joint = np.isin(padded[np.maximum(words.start - 1, 0)], list(b".,"))
        rest = (number & follows(number) & (gap == 1) & joint) | (name & follows(name) & (gap == 1))
        kept = np.flatnonzero(~rest)
        word = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, value)))
        # The value of a placeholder covers all words that it stands for.
        self.value = np.add.reduceat(value, kept) if kept.size else value[:0]
        self.word, self.text = word[kept], words.text[kept]
        self.slot = (number | unit | name)[kept]
        self.first = np.searchsorted(self.text, np.arange(words.offsets.size))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows within one text of which at least half are plain words."""
        hashes = grams(self.word, size)
        slots = np.concatenate(([0], np.cumsum(self.slot)))
        fits = (self.text[: hashes.size] == self.text[size - 1 :][: hashes.size]) & (
            2 * (slots[size:] - slots[:-size])[: hashes.size] <= size
        )
        at = np.flatnonzero(fits)
        return at, hashes[at] + np.uint64(size)


_WINDOWS = "id long, hash long, position int, size int, slots array<long>, n_words int"


def _window_rows(ids: pa.Array, templates: Templates, hits: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    rows = [(i, int(h), size) for size, at, hashes in hits for i, h in zip(at.tolist(), hashes.view(np.int64))]
    text, first = templates.text, templates.first
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array([text[i] for i, _, _ in rows], pa.int64())),
            pa.array([h for _, h, _ in rows], pa.int64()),
            pa.array([i - first[text[i]] for i, _, _ in rows], pa.int32()),
            pa.array([size for _, _, size in rows], pa.int32()),
            pa.array(
                [templates.value[i : i + s][templates.slot[i : i + s]].view(np.int64).tolist() for i, _, s in rows],
                pa.list_(pa.int64()),
            ),
            pa.array([first[text[i] + 1] - first[text[i]] for i, _, _ in rows], pa.int32()),
        ],
        ["id", "hash", "position", "size", "slots", "n_words"],
    )


def _item_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                templates = Templates(part.column("text"))
                lengths = np.diff(templates.first)
                hits = []
                for size in range(SHORTEST_ITEM, window + 1):
                    at, hashes = templates.windows(size)
                    own = lengths[templates.text[at]]
                    chosen = own >= window if size == window else own == size
                    hits.append((size, at[chosen], hashes[chosen]))
                yield _window_rows(part.column("id"), templates, hits)

    return run


def _document_windows(known: np.ndarray, sizes: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                templates = Templates(part.column("text"))
                hits = []
                for size in sizes:
                    at, hashes = templates.windows(size)
                    found = known[np.minimum(np.searchsorted(known, hashes), known.size - 1)] == hashes
                    hits.append((size, at[found], hashes[found]))
                yield _window_rows(part.column("id"), templates, hits)

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each document and benchmark item that leaked into it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``n_words`` (template words of
    the item found in the document), ``share`` of the item, and ``same_values``
    (false where numbers, names or units were replaced).

    Items shorter than ``window`` template words must occur whole; those of
    fewer than four are too common to tell and are not searched. Null and empty
    texts match nothing, rows that share an id count as one text, and rows with
    a null id are not reported. Without items or documents the result is empty.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null").mapInArrow(
            _item_windows(window), _WINDOWS
        ),
        "benchmark-windows",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    hashes = items.select("hash", "size").distinct()
    blocks = -(-hashes.count() // BLOCK)
    found = None
    for block in range(blocks):
        part = hashes.where(F.pmod("hash", F.lit(blocks)) == block).collect()  # about BLOCK rows
        known = np.sort(np.array([r["hash"] for r in part], np.int64).view(np.uint64))
        hits = texts.mapInArrow(_document_windows(known, sorted({r["size"] for r in part})), _WINDOWS)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = items.limit(0)

    pairs = found.select(F.col("id").alias("doc_id"), "hash", F.col("position").alias("at"), F.col("slots").alias("got")).join(
        items.withColumnRenamed("id", "item_id"), "hash"
    )
    # Windows on one diagonal belong to one occurrence of the item.
    place, replaced = F.struct("position", "size"), F.col("slots") != F.col("got")
    aligned = pairs.groupBy("doc_id", "item_id", (F.col("at") - F.col("position")).alias("diagonal")).agg(
        F.collect_set(F.when(~replaced, place)).alias("copied"),
        F.collect_set(F.when(replaced, place)).alias("changed"),
        F.array_distinct(F.flatten(F.collect_set(F.when(replaced, F.arrays_zip("slots", "got"))))).alias("values"),
        F.max("n_words").alias("item_words"),
    )
    covered = F.expr(
        "aggregate(windows, struct(0 as words, 0 as next), (s, w) -> struct("
        "s.words + w.position + w.size - greatest(w.position, s.next) as words, w.position + w.size as next), s -> s.words)"
    )
    consistent = F.size("values") == F.size(F.array_distinct("values.slots"))
    return (
        aligned.withColumn("changed", F.when(consistent, F.col("changed")).otherwise(F.array()))
        .withColumn("windows", F.array_sort(F.array_union("copied", "changed")))
        .where(F.size("windows") > 0)
        .groupBy("doc_id", "item_id")
        .agg(
            # Words of the item that stand in the document several times count once.
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("windows")))).alias("windows"),
            F.max("item_words").alias("item_words"),
            F.min(F.size("changed") == 0).alias("same_values"),
        )
        .withColumn("n_words", covered)
        .withColumn("share", F.col("n_words") / F.col("item_words"))
        .where((F.col("n_words") >= LEAKED_WORDS) | (F.col("share") >= LEAKED_SHARE))
        .select("doc_id", "item_id", "n_words", "share", "same_values")
    )
