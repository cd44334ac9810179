"""Removes word passages that an earlier document holds already.

Every text is cut into non-overlapping blocks, which are indexed by hash, and
probed with every rolling window of a block's length. A block is short enough
that each passage to be found holds one. Hits in another text are extended to
the whole exact repeats around them: the passages that hold a hit are looked up
themselves, and a word goes if such a passage also starts in a document with a
smaller id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searchcredit.llm.exchange import (
    Packet, answer, ask, ask_again, by_bucket, conclude, document_numbers, from_planes, held_earlier, planes, run_heads, text_groups,
)
from searchcredit.llm.words import Words, grams, slices

PASSAGE_WORDS = 13

# A word with the space after it, the first one also with the space before it.
_SPACED_WORD = re.compile(rb"\s*\S+\s*")


class _Group:
    """Word hashes of a group of texts, the text of each word and its place there."""

    def __init__(self, table: pa.Table):
        hashes, counts = [], []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for part in slices(batch):
                words = Words(part.column("text"))
                hashes.append(words.hashes())
                counts.append(np.diff(words.first))
        self.hashes, self.counts = np.concatenate(hashes), np.concatenate(counts)
        self.text = np.repeat(np.arange(self.counts.size), self.counts)
        self.first = np.append(0, np.cumsum(self.counts))
        self.ids = document_numbers(table)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window of ``size`` words within a text."""
        hashes = grams(self.hashes, size)
        at = np.flatnonzero(self.text[: hashes.size] == self.text[size - 1 :][: hashes.size])
        return at, hashes[at]


def _short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 24 bits of each hash: enough to sort out candidates, as buckets grow in number with the texts."""
    return (hashes % np.uint64(buckets)) << np.uint64(24) | hashes >> np.uint64(40)


def _three_bytes(keys: np.ndarray) -> bytes:
    return planes(keys.astype(np.uint32))[: 3 * keys.size]


def _keys(packet: Packet) -> np.ndarray:
    own = from_planes(packet[2] + bytes(len(packet[2]) // 3), np.uint32)
    return own.astype(np.uint64) | np.uint64(packet[0] << 24)


def _probes(block: int, buckets: int):
    def question(table: pa.Table) -> Iterator[Packet]:
        group, own = _Group(table), table.column("grp")[0].as_py()
        at, hashes = group.windows(block)
        indexed = (at - group.first[group.text[at]]) % block == 0
        order = np.sort(_short(hashes, buckets) << np.uint64(1) | ~indexed)
        keys = order >> np.uint64(1)
        heads = run_heads(keys)
        keys, is_block = keys[heads], order[heads] & np.uint64(1) == 0
        for bucket, part in by_bucket(keys >> np.uint64(24)):
            yield bucket, own, _three_bytes(keys[part]), np.packbits(is_block[part]).tobytes(), b""

    return question


def _shared_blocks(packets: list[Packet]) -> Iterator[Packet]:
    """Answers each group with its windows that other groups hold too and that are a block somewhere."""
    keys = [_keys(p) for p in packets]
    block = np.concatenate([np.unpackbits(np.frombuffer(p[3], np.uint8), count=k.size) for p, k in zip(packets, keys)])
    whole = np.concatenate(keys)
    order = np.argsort(whole, kind="stable")
    heads = run_heads(whole[order])
    counts = np.diff(np.append(heads, whole.size))
    found = np.empty(whole.size, bool)
    found[order] = np.repeat((counts > 1) & (np.maximum.reduceat(block[order], heads) > 0), counts)
    start = 0
    for packet, own in zip(packets, keys):
        hits = own[found[start : start + own.size]]
        start += own.size
        if hits.size:
            yield packet[0], packet[1], _three_bytes(hits), b"", b""


def _extended(block: int, size: int, buckets: int):
    def question(table: pa.Table, told: list[Packet]) -> Iterator[Packet]:
        group, own = _Group(table), table.column("grp")[0].as_py()
        at, hashes = group.windows(block)
        keys = _short(hashes, buckets)
        known = np.sort(np.concatenate([_keys(p) for p in told])) if told else keys[:0]
        hit = known[np.minimum(np.searchsorted(known, keys), known.size - 1)] == keys if known.size else np.zeros(at.size, bool)
        # Repeats within the group, which no bucket has seen twice.
        order = np.argsort(keys, kind="stable")
        heads = run_heads(keys[order])
        if heads.size:
            hit[order] |= np.repeat(np.diff(np.append(heads, keys.size)) > 1, np.diff(np.append(heads, keys.size)))
        marks = np.zeros(group.hashes.size + 1, np.int64)
        marks[at[hit] + 1] = 1
        upto = np.cumsum(marks)
        at, hashes = group.windows(size)
        near = upto[at + size - block + 1] > upto[at]
        at, hashes = at[near], hashes[near]
        ids = group.ids[group.text[at]]
        order = np.lexsort((ids, hashes, hashes % np.uint64(buckets)))
        hashes, ids = hashes[order], ids[order]
        heads = run_heads(hashes)
        hashes, ids = hashes[heads], ids[heads]
        for bucket, part in by_bucket(hashes % np.uint64(buckets)):
            yield bucket, own, hashes[part].tobytes(), planes(ids[part]), b""

    return question


def _cleaned(size: int):
    def result(table: pa.Table, told: list[Packet]) -> list[pa.Array]:
        group = _Group(table)
        at, hashes = group.windows(size)
        ids = group.ids[group.text[at]]
        known = np.sort(np.concatenate([np.frombuffer(p[2], np.uint64) for p in told])) if told else hashes[:0]
        late = known[np.minimum(np.searchsorted(known, hashes), known.size - 1)] == hashes if known.size else np.zeros(at.size, bool)
        order = np.argsort(hashes, kind="stable")
        heads = run_heads(hashes[order])
        if heads.size:
            least = np.minimum.reduceat(ids[order], heads)
            late[order] |= np.repeat(least, np.diff(np.append(heads, at.size))) < ids[order]
        edges = np.zeros(group.hashes.size + 1, np.int64)
        np.add.at(edges, at[late], 1)
        np.add.at(edges, at[late] + size, -1)
        gone = np.cumsum(edges)[:-1] > 0
        removed = np.diff(np.append(0, np.cumsum(gone))[group.first])
        kept = table.column("text").to_pylist()
        for i in np.flatnonzero(removed).tolist():
            own = gone[group.first[i] : group.first[i + 1]].tolist()
            words = _SPACED_WORD.findall(kept[i].encode())  # splits at the same six characters
            kept[i] = b"".join(w for w, g in zip(words, own) if not g).decode()
        return [pa.array(group.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

    return result


def without_repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """``row``, ``n_words``, ``n_removed`` and ``kept_text`` of each document.

    ``row`` holds the caller's columns other than ``text``. ``kept_text`` is the
    text without the removed words and the spaces after them.

    A word is removed if it lies in ``size`` consecutive words that also start
    in a document with a smaller id. Null and empty texts have no words. Rows
    with the same id don't remove from each other, null ids come last, and an
    empty table gives an empty result.
    """
    block = (size + 1) // 2  # any passage then holds a whole block, wherever the blocks begin
    groups, buckets = text_groups(docs)
    hits = answer(ask(groups, _probes(block, buckets)), _shared_blocks)
    late = answer(ask_again(groups, hits, _extended(block, size, buckets)), held_earlier)
    return conclude(groups, late, _cleaned(size), "n_words long, n_removed long, kept_text string")
