"""Removes byte strings that occurred earlier in the corpus, with merged Burrows-Wheeler orders.

Every window of the wanted length goes to a bucket by the smallest hash of the
short strings within it, so equal windows meet in one bucket. Only stretches
whose smallest hash occurs again anywhere are sent. Each group of texts is a
shard of its bucket, with a Burrows-Wheeler transform of its own. The transforms
are merged as in Holt and McMillan, "Merging of multi-string BWTs with
applications" (Bioinformatics 2014): the interleave of the shards starts out
shard after shard, and each round deals it out by the next symbols of the
transforms. That makes the prefix by which the merged suffixes are in order
longer, without sorting them anew, and those with the whole prefix in common end
up in one interval. All windows of an interval but the earliest are repeats.

A short string that very many groups hold would fill one bucket with the texts
around it. Windows with such a smallest hash are dealt out by their own hash
instead, of which each group sends one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.exchange import (
    Packet, answer, ask, ask_again, by_bucket, conclude, document_numbers, from_planes, held_earlier, planes, run_heads, text_groups,
)
from searchcredit.llm.storage import stored
from searchcredit.llm.words import prefix_hash, span_hash, utf8

REPEAT_BYTES = 100
SEED_BYTES = 40

# Windows whose seed more groups hold than this are compared by their own hashes.
COMMON_GROUPS = 64

# Bits that hold a place in a group of texts beside the upper bits of a hash.
_PLACE_BITS = 24

# Mark answers about seeds and about single windows among those about spans.
_SEEDS, _WINDOWS = b"s", b"w"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    count, span, least = values.size - width + 1, 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:count], least[width - span : width - span + count])


class _Stretches:
    """Runs of windows of a group that share their smallest seed hash."""

    def __init__(self, table: pa.Table, size: int, seed: int):
        self.width, self.windows = seed, size - seed + 1
        self.data, self.offsets = utf8(table.column("text").combine_chunks())
        self.ids, lengths = document_numbers(table), np.diff(self.offsets)
        self.prefix = prefix_hash(self.data)
        self.start = self.count = np.zeros(0, np.int64)
        self.seed = np.zeros(0, np.uint64)
        if self.data.size >= size:
            least = sliding_minimum(span_hash(self.prefix, slice(0, -seed), slice(seed, None)), size - seed + 1)
            left = np.repeat(self.offsets[1:], lengths)[: least.size] - np.arange(least.size)
            inside = left >= size
            heads = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])))
            counts = np.diff(np.append(heads, least.size))
            self.start, self.count = heads[inside[heads]], counts[inside[heads]]
            self.seed = least[self.start]
        self.text = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.hash = span_hash(self.prefix, self.start, self.start + self.count + size - 1) + self.count.astype(np.uint64)

    def hold_seed_twice(self) -> np.ndarray:
        """Whether the smallest seed stands at several places of a stretch, which may then repeat within itself."""
        places = np.arange(self.data.size - self.width + 1 if self.start.size else 0, dtype=np.uint64)
        if not places.size or places.size >> _PLACE_BITS:
            return np.ones(self.start.size, bool)
        bits, most = np.uint64(_PLACE_BITS), np.uint64((1 << _PLACE_BITS) - 1)
        hashes = span_hash(self.prefix, slice(0, -self.width), slice(self.width, None)) >> bits << bits
        first = sliding_minimum(hashes | places, self.windows)[self.start] & most
        last = most - (sliding_minimum(hashes | (most - places), self.windows)[self.start + self.count - 1] & most)
        return first != last

    def of_common_seeds(self, told: list[Packet], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which stretches have a common seed, and the place and hash of each of their windows."""
        common = np.isin(_short(self.seed, buckets), _told_seeds(told, common=True))
        count = self.count[common]
        at = np.repeat(self.start[common] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return common, at, span_hash(self.prefix, at, at + self.windows + self.width - 1)

    def first_copies(self) -> np.ndarray:
        """Whether a stretch is the earliest among equal ones of the group."""
        order = np.lexsort((self.start, self.ids[self.text], self.hash))
        first = np.zeros(order.size, bool)
        first[order[run_heads(self.hash[order])]] = True
        return first


def _short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)


def _told_seeds(told: list[Packet], common: bool) -> np.ndarray:
    """Seeds that other groups hold too: the common ones or the others."""
    known = [np.zeros(0, np.uint64)]
    for bucket, _, seeds, marks, _ in told:
        own = np.frombuffer(seeds, np.uint32).astype(np.uint64) | np.uint64(bucket << 32)
        known.append(own[np.frombuffer(marks, bool) == common])
    return np.concatenate(known)


def _seeds(size: int, seed: int, buckets: int):
    def question(table: pa.Table) -> Iterator[Packet]:
        own, keys = table.column("grp")[0].as_py(), np.unique(_short(_Stretches(table, size, seed).seed, buckets))
        for bucket, part in by_bucket(keys >> np.uint64(32)):
            yield bucket, own, keys[part].astype(np.uint32).tobytes(), b"", b""

    return question


def _seen_elsewhere(common_groups: int):
    def reply(packets: list[Packet]) -> Iterator[Packet]:
        keys = [np.frombuffer(p[2], np.uint32) for p in packets]
        _, inverse, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        groups, start = times[inverse], 0  # how many groups hold each seed, looked up once for all packets
        for packet, own in zip(packets, keys):
            held = groups[start : start + own.size]
            start += own.size
            again = held > 1
            if again.any():
                yield packet[0], packet[1], own[again].tobytes(), (held[again] > common_groups).tobytes(), b""

    return reply


def _common_windows(size: int, seed: int, buckets: int):
    def question(table: pa.Table, told: list[Packet]) -> Iterator[Packet]:
        found, own = _Stretches(table, size, seed), table.column("grp")[0].as_py()
        _, at, hashes = found.of_common_seeds(told, buckets)
        ids = found.ids[np.searchsorted(found.offsets, at, side="right") - 1]
        order = np.lexsort((ids, hashes, hashes % np.uint64(buckets)))
        hashes, ids = hashes[order], ids[order]
        heads = run_heads(hashes)
        hashes, ids = hashes[heads], ids[heads]
        for bucket, part in by_bucket(hashes % np.uint64(buckets)):
            yield bucket, own, hashes[part].tobytes(), planes(ids[part]), b""

    return question


def _repeating(size: int, seed: int, buckets: int):
    def question(table: pa.Table, told: list[Packet]) -> Iterator[Packet]:
        found, own = _Stretches(table, size, seed), table.column("grp")[0].as_py()
        keys = _short(found.seed, buckets)
        wanted = np.isin(keys, _told_seeds(told, common=False))
        _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
        twice = found.hold_seed_twice()
        wanted |= (times[inverse] > 1) | twice
        wanted &= ~np.isin(keys, _told_seeds(told, common=True))
        chosen = np.flatnonzero(wanted & found.first_copies())
        chosen = chosen[np.argsort(keys[chosen] >> np.uint64(32), kind="stable")]
        data = found.data
        for bucket, part in by_bucket(keys[chosen] >> np.uint64(32)):
            at = chosen[part]
            start, count = found.start[at], found.count[at]
            place = planes(np.concatenate((found.ids[found.text[at]], start, found.seed[at].view(np.int64))))
            texts = b"".join(data[s : s + n + size - 1].tobytes() for s, n in zip(start.tolist(), count.tolist()))
            yield bucket, own, place, planes(2 * count + twice[at]), texts

    return question


class _Shards:
    """Texts of several shards one after another, each of them a ring."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.data, self.owner = data, np.repeat(np.arange(sizes.size, dtype=np.min_scalar_type(sizes.size)), sizes)
        self.ends = np.cumsum(sizes)
        self.sizes = sizes

    def moved(self, places: np.ndarray, steps: int) -> np.ndarray:
        """``places`` so many bytes further on in their shards, or back if negative."""
        owner = self.owner[places]
        begin, size = (self.ends - self.sizes)[owner], self.sizes[owner]
        return begin + (places - begin + steps) % size

    def symbols(self) -> tuple[int, np.ndarray]:
        """For each place the rank of the bytes that start there, and their number: four, or two if ranks need over 16 bits."""
        places, fours = np.arange(self.data.size), np.zeros(self.data.size, np.uint32)
        for step in range(4):
            fours = fours << 8 | self.data[self.moved(places, step)]
        known = np.unique(fours)
        if known.size <= 1 << 16:
            return 4, np.searchsorted(known, fours).astype(np.uint16)
        return 2, (fours >> 16).astype(np.uint16)

    def suffixes(self, length: int) -> np.ndarray:
        """Shard after shard, the places of a shard ordered by the ``length`` bytes that start there.

        Ranks by a prefix and by the bytes behind it give ranks by twice that prefix.
        """
        places, known = np.arange(self.data.size), 1
        key = self.owner.astype(np.int64) << 8 | self.data
        while True:
            order = np.argsort(key)
            if known == length:
                return order
            rank = np.empty(order.size, np.int64)
            rank[order] = np.cumsum(np.append(False, key[order][1:] != key[order][:-1]))
            step = min(known, length - known)
            key = rank << 32 | rank[self.moved(places, step)]
            known += step


def common_prefix_intervals(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of ``data`` ordered by the ``length`` bytes that start there, and the number of each one's interval.

    ``data`` holds shards of the given ``sizes``. The suffixes of each shard are
    sorted once, which gives its Burrows-Wheeler transform. After that, only the
    interleave is refined: it tells from which shard each next suffix of the
    merged order comes. Suffixes are in one interval while all bytes up to then are
    equal. A shard is taken as a ring, so callers leave out places near its end.
    """
    shards = _Shards(data, sizes)
    if not data.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffixes = shards.suffixes(length)
    width, symbols = shards.symbols()
    single, wide = data[shards.moved(suffixes, -1)], symbols[shards.moved(suffixes, -width)]
    interleave, interval = shards.owner, np.zeros(data.size, np.int32)
    for transform in [single] * (length % width) + [wide] * (length // width):
        preceding = np.empty_like(transform)
        preceding[np.argsort(interleave, kind="stable")] = transform  # each shard's symbols are read in its own order
        dealt = np.argsort(preceding, kind="stable")
        interleave, preceding, interval = interleave[dealt], preceding[dealt], interval[dealt]
        differs = (preceding[1:] != preceding[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(np.append(False, differs), dtype=np.int32)
    order = np.empty_like(suffixes)
    order[np.argsort(interleave, kind="stable")] = suffixes
    return order, interval


def _repeats(size: int):
    def reply(packets: list[Packet]) -> Iterator[Packet]:
        places = [from_planes(p[2]).reshape(3, -1) for p in packets]
        ids, start, seeds = np.concatenate(places, axis=1)
        count = np.concatenate([from_planes(p[3]) for p in packets])
        count, twice = count >> 1, count & 1 > 0
        sender = np.repeat(np.arange(len(packets)), [p.shape[1] for p in places])
        group = np.array([p[1] for p in packets])[sender]
        data = np.frombuffer(b"".join(p[4] for p in packets), np.uint8)
        ends = np.cumsum(count + size - 1)
        begins = ends - count - size + 1
        # Equal stretches of several shards are merged into one; all but the earliest are repeats as a whole.
        prefix = prefix_hash(data)
        hashes = span_hash(prefix, begins, ends) + count.astype(np.uint64)
        order = np.lexsort((start, group, ids, hashes))
        first = np.zeros(order.size, bool)
        first[order[run_heads(hashes[order])]] = True
        late = np.repeat(~first, count)  # one entry for each window
        window = np.arange(late.size) - np.repeat(np.cumsum(count) - count, count)
        # Equal windows have equal seeds, so a text whose seed no other text here holds can only repeat within itself.
        _, inverse, times = np.unique(seeds[first], return_inverse=True, return_counts=True)
        ordered = first.copy()
        ordered[first] = (times[inverse] > 1) | twice[first]
        own = np.flatnonzero(ordered)
        lengths = count[own] + size - 1
        kept = np.repeat(ordered, count + size - 1)
        shards = np.bincount(sender[own], lengths).astype(np.int64)
        rank, interval = common_prefix_intervals(data[kept], shards[shards > 0], size)
        of = np.empty(rank.size, np.int32)
        of[rank] = interval
        shift = np.repeat(np.cumsum(lengths) - lengths, count[own])
        at = np.flatnonzero(np.repeat(ordered, count))
        of = of[shift + window[at]]
        stretch = np.repeat(own, count[own])
        order = np.lexsort((start[stretch] + window[at], group[stretch], ids[stretch], of))
        again = np.ones(at.size, bool)
        again[order[run_heads(of[order])]] = False
        late[at] = again
        # Neighbouring repeats of a stretch are answered as one span of windows.
        stretch = np.repeat(np.arange(count.size), count)
        heads = np.flatnonzero(late & ~(np.append(False, late[:-1]) & (window > 0)))
        stops = np.flatnonzero(late & ~(np.append(late[1:], False) & np.append(window[1:] > 0, False)))
        where, spans = start[stretch[heads]] + window[heads], stops - heads + 1
        for number, part in by_bucket(sender[stretch[heads]]):
            yield packets[number][0], packets[number][1], planes(where[part]), planes(spans[part]), b""

    return reply


def _cleaned(size: int, seed: int, buckets: int):
    def result(table: pa.Table, told: list[Packet]) -> list[pa.Array]:
        found = _Stretches(table, size, seed)
        seeds, windows, spans = ([p for p in told if p[4] == kind] for kind in (_SEEDS, _WINDOWS, b""))
        common, at, hashes = found.of_common_seeds(seeds, buckets)
        late = np.isin(hashes, np.concatenate([np.frombuffer(p[2], np.uint64) for p in windows])) if windows else np.zeros(at.size, bool)
        order = np.lexsort((at, found.ids[np.searchsorted(found.offsets, at, side="right") - 1], hashes))
        again = np.ones(at.size, bool)
        again[order[run_heads(hashes[order])]] = False
        at = at[late | again]
        copies = ~found.first_copies() & ~common
        start = np.concatenate([at, found.start[copies], *(from_planes(p[2]) for p in spans)])
        count = np.concatenate([np.ones(at.size, np.int64), found.count[copies], *(from_planes(p[3]) for p in spans)])
        edges = np.zeros(found.data.size + 1, np.int32)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + count + size - 1, -1)
        gone = np.cumsum(edges)[:-1] > 0
        total = np.append(0, np.cumsum(gone))
        head = gone.copy()
        head[1:] &= ~gone[:-1]
        inner = found.offsets[:-1][found.offsets[:-1] < gone.size]
        head[inner] = gone[inner]
        heads = np.append(0, np.cumsum(head))
        removed, spans = np.diff(total[found.offsets]), np.diff(heads[found.offsets])
        kept = []
        for i, (a, b) in enumerate(zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist())):
            text = found.data[a:b]
            kept.append((text[~gone[a:b]] if removed[i] else text).tobytes())
        return [*(pa.array(c, pa.int64()) for c in (np.diff(found.offsets), removed, spans)), pa.array(kept, pa.binary())]

    return result


def without_repeated_substrings(
    docs: DataFrame, size: int = REPEAT_BYTES, seed: int = SEED_BYTES, common_groups: int = COMMON_GROUPS
) -> DataFrame:
    """``row``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_text`` of each document.

    ``row`` holds the caller's columns other than ``text``. ``kept_text`` is
    binary, as a removed string may begin or end within a character.

    A byte is removed if it lies in ``size`` bytes that also start earlier: in a
    document with a smaller id, or before in the same one. Matches don't cross
    documents. Null texts are empty, null ids come last, and rows that share an
    id are one document in the order of their group. An empty table gives an
    empty result.
    """
    groups, buckets = text_groups(docs)
    again = stored(answer(ask(groups, _seeds(size, seed, buckets)), _seen_elsewhere(common_groups)), "repeated-seeds")
    late = answer(ask_again(groups, again, _repeating(size, seed, buckets)), _repeats(size))
    windows = answer(ask_again(groups, again, _common_windows(size, seed, buckets)), held_earlier)
    told = late.unionByName(again.withColumn("c", F.lit(_SEEDS))).unionByName(windows.withColumn("c", F.lit(_WINDOWS)))
    return conclude(groups, told, _cleaned(size, seed, buckets), "n_bytes long, n_removed long, n_spans long, kept_text binary")
