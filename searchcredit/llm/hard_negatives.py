"""Hard negatives for contrastive training, found with an inverted multi-index.

Each anchor gets its best positives: the highest inner products among items of
its own label. For each positive it gets the hardest negatives: items of other
labels that score somewhat less than the positive, yet not far less.

The index follows Babenko and Lempitsky, "The Inverted Multi-Index" (CVPR
2012). Vectors are cut in two halves with a codebook each; every pair of
codewords is a cell. A codeword bounds the half score of all its items by its own
product with the anchor and the radius of its items. A heap visits an anchor's cells
in order of the summed bounds, and the search ends once no cell left can hold an
item that belongs in one of the anchor's windows. Results are therefore exact;
the codebooks only decide how much is visited.

Items are dealt into shards of equal size, whatever they look like, and each
task holds one shard. All anchors pass through every shard in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.llm.storage import stored

POSITIVES = 5
NEGATIVES = 3
#: Scores of negatives in hundredths of the positive's score.
LEAST_SCORE, MOST_SCORE = 50, 95

SHARD_ROWS = 200_000
CODEWORDS = 8
# The codebooks are fitted to at most this many items. They decide the speed of the search, not what it finds.
SAMPLE_ROWS = 10_000
ANCHOR_BLOCK = 512

_NONE = -(2**62)


@dataclass(frozen=True)
class Codebooks:
    """Codewords of the first and the second half of all vectors."""

    halves: tuple[np.ndarray, np.ndarray]

    @property
    def split(self) -> int:
        return self.halves[0].shape[1]


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words * words).sum(axis=1) - 2 * points @ words.T, axis=1)


def fit_codebooks(vectors: np.ndarray, codewords: int = CODEWORDS, steps: int = 10) -> Codebooks:
    """K-means of each half of ``vectors``, from evenly spaced starting points."""
    halves = []
    for points in np.split(vectors.astype(np.float64), [vectors.shape[1] // 2], axis=1):
        words = points[np.linspace(0, len(points) - 1, min(codewords, len(points))).astype(int)]
        for _ in range(steps):
            own = _nearest(points, words)
            words = np.stack([points[own == i].mean(axis=0) if (own == i).any() else word for i, word in enumerate(words)])
        halves.append(words)
    return Codebooks(tuple(halves))


def dense(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones are filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class MultiIndex:
    """One shard of items, in order of their cells, then ids."""

    def __init__(self, codebooks: Codebooks, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.codebooks = codebooks
        parts = np.split(vectors, [codebooks.split], axis=1)
        codes = [_nearest(p, words) for p, words in zip(parts, codebooks.halves)]
        self.radii = []
        for part, own, words in zip(parts, codes, codebooks.halves):
            radius = np.zeros(len(words))
            np.maximum.at(radius, own, np.sqrt(((part - words[own]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks.halves[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors, cell = ids[order], labels[order], vectors[order], cell[order]
        cells = len(codebooks.halves[0]) * len(codebooks.halves[1])
        self.first = np.searchsorted(cell, np.arange(cells + 1)).tolist()
        # Of equal scores the smallest id comes first: its place among all ids is part of the key that is compared.
        self.by_id = np.argsort(self.ids)
        self.tie = np.empty(ids.size, np.int64)
        self.tie[self.by_id] = np.arange(ids.size - 1, -1, -1)
        self.length = float(np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1)).max(initial=0))

    def cells(self, bounds: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[float, int]]:
        """The filled cells with the highest score that an item there can have, in descending order."""
        order = [np.argsort(-b).tolist() for b in bounds]
        half = [b[o].tolist() for b, o in zip(bounds, order)]
        heap, width = [(-half[0][0] - half[1][0], 0, 0)], len(order[1])
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < width:
                heapq.heappush(heap, (-half[0][i] - half[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (-half[0][i + 1] - half[1][0], i + 1, 0))
            cell = order[0][i] * width + order[1][j]
            if self.first[cell] < self.first[cell + 1]:
                yield -bound, cell

    def search(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, same_label: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ``most`` best items in each window of scores of each anchor, as (anchor, window, id, score).

        ``low`` and ``high`` have a row for each anchor and a column for each
        window; a window whose ``low`` is above its ``high`` is empty.
        """
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        largest = self.length * float(lengths.max(initial=0))
        if (largest + 1) * self.ids.size >= 2**62:
            raise ValueError("vectors are too long for exact integer scores")
        exact = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        items, asked = self.vectors.astype(exact), vectors.astype(exact)
        slack = 1 + 1e-9 * largest
        parts = np.split(vectors.astype(np.float64), [self.codebooks.split], axis=1)
        bounds = [
            p @ words.T + np.sqrt((p * p).sum(axis=1))[:, None] * radius
            for p, words, radius in zip(parts, self.codebooks.halves, self.radii)
        ]
        size, open_window = self.ids.size, low <= high
        best = np.full((*low.shape, most), _NONE)
        visits = [self.cells((bounds[0][a], bounds[1][a])) for a in range(ids.size)]
        going, step = np.flatnonzero(open_window.any(axis=1)).tolist(), 1
        while going:
            # Below these scores no window of the anchor can take another item.
            worst = np.where(best[:, :, 0] == _NONE, low, np.maximum(low, best[:, :, 0] // size))
            needed = np.where(open_window, worst, 2**62).min(axis=1) - slack
            wanted: dict[int, list[int]] = {}
            still = []
            for anchor in going:
                left = step
                for bound, cell in visits[anchor]:
                    if bound < needed[anchor]:
                        break
                    wanted.setdefault(cell, []).append(anchor)
                    left -= 1
                    if not left:
                        still.append(anchor)
                        break
            for cell, anchors in wanted.items():
                rows = slice(self.first[cell], self.first[cell + 1])
                score = (asked[anchors] @ items[rows].T).astype(np.int64)
                fits = (labels[anchors][:, None] == self.labels[rows]) == same_label
                fits &= ids[anchors][:, None] != self.ids[rows]
                key = np.where(fits, score * size + self.tie[rows], _NONE)
                for w in range(low.shape[1]):
                    inside = key
                    if not same_label:
                        inside = np.where((score >= low[anchors, w][:, None]) & (score <= high[anchors, w][:, None]), key, _NONE)
                    hopeful = np.flatnonzero(inside.max(axis=1) > best[anchors, w, 0])
                    if hopeful.size:
                        at = np.asarray(anchors)[hopeful]
                        merged = np.concatenate([best[at, w], inside[hopeful]], axis=1)
                        merged.partition(merged.shape[1] - most, axis=1)
                        best[at, w] = np.sort(merged[:, -most:], axis=1)
            going, step = still, step * 2
        anchor, window, _ = found = np.nonzero(best != _NONE)
        key = best[found]
        return anchor, window, self.ids[self.by_id[size - 1 - key % size]], key // size


def _visit(codebooks: Codebooks, width: int, most: int, same_label: bool) -> Callable:
    """Task over one shard, whose items come before the anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, index = [], None
        for batch in batches:
            kind = batch.column("anchor").to_numpy(zero_copy_only=False).astype(bool)
            own = batch.filter(pa.array(~kind))
            if own.num_rows:
                items.append((own.column("id").to_numpy(), own.column("label").to_numpy(), dense(own.column("vector"), width)))
            asked = batch.filter(pa.array(kind))
            for start in range(0, asked.num_rows if items or index else 0, ANCHOR_BLOCK):
                if index is None:
                    index, items = MultiIndex(codebooks, *(np.concatenate(c) for c in zip(*items))), []
                block = asked.slice(start, ANCHOR_BLOCK)
                ids = block.column("id").to_numpy()
                windows = block.column("windows")
                counts = windows.value_lengths().to_numpy(zero_copy_only=False)
                place = np.arange(max(counts.max(initial=0), 1)) < counts[:, None]
                positive, low, high = (np.zeros(place.shape, np.int64) for _ in range(3))
                low += 1  # places without a window stay empty
                for values, column in zip((positive, low, high), windows.flatten().flatten()):
                    values[place] = column.to_numpy(zero_copy_only=False)
                vectors = dense(block.column("vector"), width)
                anchor, window, other, score = index.search(ids, block.column("label").to_numpy(), vectors, low, high, most, same_label)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (ids[anchor], positive[anchor, window], other, score)], ["anchor_id", "positive_score", "id", "score"]
                )

    return run


def _best(items: DataFrame, anchors: DataFrame, shards: int, codebooks: Codebooks, width: int, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best items of each anchor and window, ranked from 1 as ``rank``."""
    columns = ["shard", "anchor", "id", "label", "vector", "windows"]
    own = items.withColumns(
        {"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "anchor": F.lit(False), "windows": F.lit(None).cast(anchors.schema["windows"].dataType)}
    )
    every = anchors.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "anchor": F.lit(True)})
    dealt = own.select(columns).unionByName(every.select(columns)).repartitionById(shards, F.col("shard")).sortWithinPartitions("anchor")
    found = dealt.mapInArrow(_visit(codebooks, width, most, same_label), "anchor_id long, positive_score long, id long, score long")
    ranked = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)


def hard_negatives(
    items: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_score: int = LEAST_SCORE,
    most_score: int = MOST_SCORE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Hard negatives of each anchor and positive of ``items`` (``id``, ``label``, ``vector`` of whole numbers).

    Anchors are the items for which ``is_anchor`` (over ``id`` and ``label``) holds. Scores are inner
    products; of equal ones the smaller id comes first. A negative scores at
    least ``least_score`` and at most ``most_score`` hundredths of the positive.
    Each result row has ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Positives without a
    negative, and anchors without a positive, have no rows.

    Rows with a null in any of the three columns or within the vector take no
    part. Of rows that repeat an id, the one with the smallest label, then
    vector, counts. Shorter vectors are read as if filled up with zeros. Other
    columns are not read, and an empty table gives an empty result. A task holds
    ``shard_rows`` items; each anchor is sent to every shard once for
    its positives and once for its negatives.
    """
    spark = items.sparkSession
    whole = items.where("id is not null and label is not null and vector is not null").where(~F.exists("vector", F.isnull))
    once = whole.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))).alias("item")
    )
    items = stored(once.select("id", "item.*"), "vectors")
    rows, width = items.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = max(-(-rows // shard_rows), min(spark.sparkContext.defaultParallelism, -(-rows // 1000)), 1)
    sample = items.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().column("vector").combine_chunks()
    codebooks = fit_codebooks(dense(sample, width)) if rows else Codebooks((np.zeros((1, 0)), np.zeros((1, 0))))

    anchors = items.where(is_anchor)
    window = lambda score, low, high: F.struct(score.cast("long").alias("positive_score"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anywhere = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(_NONE), F.lit(-_NONE))))
    near = _best(items, anywhere, shards, codebooks, width, positives, same_label=True)
    near = stored(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    hundred = F.lit(Decimal(100))  # a decimal divides without rounding
    low, high = F.ceil(score * least_score / hundred), F.floor(score * most_score / hundred)
    told = near.select("anchor_id", "positive_score").distinct().groupBy("anchor_id")
    told = told.agg(F.collect_list(window(score, low, high)).alias("windows"))
    below = anchors.join(told.withColumnRenamed("anchor_id", "id"), "id")
    hard = _best(items, below, shards, codebooks, width, negatives, same_label=False)
    hard = hard.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
