"""Token counts of whole texts under a byte-pair vocabulary.

Texts are split into pre-tokens as the vocabulary file says. All new pre-tokens
of a slice then lie in one ragged array of symbols. In each round every
sequence merges its own lowest-ranked pair, all at the same time, until no pair
is left; what remains are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.words import slices

# Counts of pre-tokens that a Python worker remembers.
REMEMBERED = 400_000


class PairMerger:
    """Counts the tokens of pre-tokens by the merges of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair vocabularies can be counted")
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        marks = [t["content"] for t in spec["added_tokens"] if not t["normalized"]]
        self.added = re.compile("|".join(map(re.escape, sorted(marks, key=len, reverse=True)))) if marks else None
        self.vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = self.size = max(self.vocabulary.values()) + 1
        keys = np.array([self.vocabulary[a] * size + self.vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([self.vocabulary[a + b] for a, b in pairs], np.int64)
        self.counts: dict[str, int] = {}
        # Where spaces only separate pre-tokens, counts can be remembered for whole words.
        self.by_word = self._split("a b") == self._split("a") + self._split("b")

    def _split(self, text: str) -> list[str]:
        return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]

    def pieces(self, text: str) -> tuple[list[str], int]:
        """Words or pre-tokens of a text, and how many added tokens stand between them."""
        parts = self.added.split(text) if self.added else [text]
        found: list[str] = []
        for part in parts:
            if part:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                found += part.split(" ") if self.by_word else self._split(part)
        return found, len(parts) - 1

    def _learn(self, words: list[str]) -> None:
        parts = [self._split(w) if self.by_word else [w] for w in words]
        pieces = [p for own in parts for p in own]
        known, suffix = self.vocabulary, self.suffix
        symbols = [[known[c] for c in p[:-1] if c in known] + [known[p[-1] + suffix]] for p in pieces]
        owner = np.repeat(np.arange(len(pieces)), [len(s) for s in symbols])
        symbol = np.array([s for own in symbols for s in own], np.int64)
        totals = np.zeros(len(pieces), np.int64)
        while symbol.size:
            pair = symbol[:-1] * self.size + symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), self.keys.size - 1)
            usable = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(usable, self.ranks[at], self.ranks.size), self.ranks.size)
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(heads, owner.size))
            lowest = np.minimum.reduceat(rank, heads)
            done = lowest == self.ranks.size
            totals[owner[heads[done]]] = lengths[done]
            chosen = (rank == np.repeat(lowest, lengths)) & (rank < self.ranks.size)
            # In a run such as a a a the pairs overlap: every second one counts, from the left.
            places = np.arange(rank.size)
            start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), places, 0))
            chosen &= (places - start) % 2 == 0
            symbol[chosen] = self.merged[rank[chosen]]
            stays = ~np.append(False, chosen[:-1]) & ~np.repeat(done, lengths)
            symbol, owner = symbol[stays], owner[stays]
        whole = np.append(0, np.cumsum(totals))[np.append(0, np.cumsum([len(own) for own in parts])).astype(int)]
        self.counts.update(zip(words, np.diff(whole).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        split = [self.pieces(t or "") for t in texts]
        new = {p for found, _ in split for p in found if p not in self.counts}
        if new:
            self._learn(list(new))
        return [sum(map(self.counts.__getitem__, found)) + added for found, added in split]


def with_token_counts(docs: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole ``text``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file on the driver; Spark
    sends it to the executors. Special strings within a text count as the
    library counts them. Null and empty texts have no tokens, equal rows give
    equal rows, and other columns are left out.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(SparkFiles.get(name))
        for batch in batches:
            for part in slices(batch):
                counts = merger.count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), part.column("n_bytes"), pa.array(counts, pa.int64())], [key, "n_bytes", "n_tokens"]
                )

    kind = docs.schema[key].dataType.simpleString()
    bytes_of = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(key, "text", bytes_of).mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long")
