"""The prefix trie of conversations against a plain one, on chat turns made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from searchcredit.llm.conversation_trie import SEQUENCES, prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv in sorted(conversations):
        turns = conversations[conv]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return sorted(
        (
            who[0], len(node), members[node[:-1]][0] if node else -1, len(who), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends(node).encode()).hexdigest(),
        )
        for node, who in members.items()
    )  # one row for each opening


def made_up() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant"]), " ".join(["la"] * rng.randint(0, 3)))
    found = {i: [turn() for _ in range(rng.randint(1, 6))] for i in range(300)}
    found |= {500 + i: [("user", "hello"), ("assistant", "hello there")] for i in range(150)}  # one opening, many times
    found |= {900 + i: [("user", "hello"), ("assistant", "hello there"), ("user", f"text {i}")] for i in range(50)}
    found[5] = [("user", "on and on")] * 3000  # a very long conversation
    return found


def rows_of(trie) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


@pytest.mark.parametrize("range_turns", [40, 400, 100_000])
def test_equals_a_plain_trie(spark, range_turns):
    conversations = made_up()
    turns = [(conv, i, *t, "own") for conv, own in conversations.items() for i, t in enumerate(own)]
    sequences = turn_sequences(spark.createDataFrame(turns, SCHEMA).repartition(7))
    assert rows_of(prefix_trie(sequences, range_turns)) == expected(conversations)


def test_odd_rows(spark):
    turns = [(1, 2, "user", "b", ""), (1, None, None, "a", ""), (1, 2, "user", None, ""), (2, 0, "", "a", ""), (2, 0, "", "a", "")]
    sequences = turn_sequences(spark.createDataFrame([*turns, (None, 1, "user", "x", "")], SCHEMA))
    want = {1: [("", "a"), ("user", ""), ("user", "b")], 2: [("", "a"), ("", "a")]}
    assert rows_of(prefix_trie(sequences)) == expected(want)


def test_conversations_without_turns_and_an_empty_table(spark):
    none = spark.createDataFrame([(7, []), (3, [])], SEQUENCES)
    assert rows_of(prefix_trie(none)) == expected({3: [], 7: []})
    assert prefix_trie(none.where("false")).count() == 0
