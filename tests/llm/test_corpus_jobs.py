"""Corpus jobs against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from searchcredit.llm import (
    benchmark_leaks, exchange, licenses, mixing, near_duplicates, quality, queries, repeated_passages, repeated_substrings, sharding, tokens, warc,
)
from searchcredit.llm.rows import likely_among

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, near copies, repeated lines, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß日") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(40)
    texts = [text(rng.randint(60, 200)) for _ in range(30)]
    texts += [f"{text(20)} {passage}\n{text(30)}" for _ in range(6)]
    texts += [texts[0], texts[0], texts[1].replace(" ", "  ", 3), texts[2] + " end", "la " * 120, "x" * 350, "", None, " \t\n", "one"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], ["b", "a", None][i % 3], None, "own") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


GROUP_SIZES = [exchange.GROUP_BYTES, 2000]  # one group of texts, or many


@pytest.mark.parametrize("group_bytes", GROUP_SIZES)
def test_removed_passages_equal_brute_force(docs, monkeypatch, group_bytes):
    monkeypatch.setattr(exchange, "GROUP_BYTES", group_bytes)
    seen, texts = {}, [(t or "").encode().split() for t in made_up_texts()]
    for i, words in enumerate(texts):
        for k in range(len(words) - 12):
            seen.setdefault(tuple(words[k : k + 13]), i)
    got = {r["row"]["doc_id"]: r for r in repeated_passages.without_repeated_passages(docs).collect()}
    for i, words in enumerate(texts):
        gone = {j for k in range(len(words) - 12) if seen[tuple(words[k : k + 13])] < i for j in range(k, k + 13)}
        kept = [w for j, w in enumerate(words) if j not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"].encode().split()) == (len(words), len(gone), kept)
        assert gone or got[i]["kept_text"] == (made_up_texts()[i] or "")
        assert got[i]["row"].asDict() == {"doc_id": i, "lang": ["en", None][i % 2], "source": ["b", "a", None][i % 3], "n_chars": None, "size": "own"}


@pytest.mark.parametrize("size, group_bytes", [*itertools.product([100, 51], GROUP_SIZES)])
def test_removed_substrings_equal_brute_force(docs, monkeypatch, size, group_bytes):
    monkeypatch.setattr(exchange, "GROUP_BYTES", group_bytes)
    stamped = docs.withColumn("seen_at", F.lit("2024-05-06 07:08:09").cast("timestamp"))
    seen, got = set(), {r["row"]["doc_id"]: r for r in repeated_substrings.without_repeated_substrings(stamped, size).collect()}
    for i, text in enumerate(made_up_texts()):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - size + 1):
            piece = data[k : k + size]
            gone |= set(range(k, k + size)) if piece in seen else set()
            seen.add(piece)
        spans = sum(j - 1 not in gone for j in gone)
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        assert tuple(got[i])[1:] == (len(data), len(gone), spans, kept)
        assert got[i]["row"]["size"] == "own" and str(got[i]["row"]["seen_at"]) == "2024-05-06 07:08:09"


def test_a_bucket_of_seeds_answers_many_groups_in_one_pass():
    """The time of an answer follows the number of seeds, not the number of groups times that of seeds."""
    numbers = np.random.default_rng(7)
    often = numbers.integers(0, 2**32, 9000, dtype=np.uint32)
    keys = [np.unique(np.append(numbers.choice(often, 25), numbers.integers(0, 2**32, 55, dtype=np.uint32))) for _ in range(1500)]
    begun = time.process_time()
    counts = collections.Counter(np.concatenate(keys).tolist())
    counted = time.process_time()
    answers = {p[1]: p for p in repeated_substrings._seen_elsewhere(4)([(3, i, k.tobytes(), b"", b"") for i, k in enumerate(keys)])}
    assert time.process_time() - counted < 10 * (counted - begun)
    for i, own in enumerate(keys):
        again = [k for k in own.tolist() if counts[k] > 1]
        assert np.frombuffer(answers[i][2], np.uint32).tolist() == again
        assert np.frombuffer(answers[i][3], bool).tolist() == [counts[k] > 4 for k in again]


@pytest.mark.parametrize("letters, length", [(b"ab", 9), (bytes(range(256)), 6), (b"a", 5)])
def test_merged_transforms_order_the_suffixes_of_all_shards(letters, length):
    rng = random.Random(length)
    shards = [bytes(rng.choices(letters, k=rng.randint(length, 3000))) for _ in range(7)]
    order, interval = repeated_substrings.common_prefix_intervals(
        np.frombuffer(b"".join(shards), np.uint8), np.array([len(s) for s in shards]), length
    )
    prefixes = [(s + s)[i : i + length] for s in shards for i in range(len(s))]
    assert sorted(order) == list(range(len(prefixes)))
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert [sorted(set(prefixes))[i] for i in interval] == sorted(prefixes)


def test_a_common_string_is_not_sent_to_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(exchange, "GROUP_BYTES", 1000)
    rng = random.Random(3)
    own = lambda: "".join(rng.choice("abcdefgh ") for _ in range(150))
    passage = own()
    texts = [own() + passage + own() for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sent, ask_again = [], exchange.ask_again
    monkeypatch.setattr(repeated_substrings, "ask_again", lambda *a: sent.append(ask_again(*a)) or sent[-1])
    seen = set()
    got = {r["row"]["doc_id"]: r["kept_text"] for r in repeated_substrings.without_repeated_substrings(docs, common_groups=4).collect()}
    for i, text in enumerate(texts):
        pieces = [text[k : k + 100] for k in range(len(text) - 99)]
        gone = {j for k, piece in enumerate(pieces) if piece in seen for j in range(k, k + 100)}
        seen.update(pieces)
        assert got[i].decode() == "".join(c for j, c in enumerate(text) if j not in gone)
    loads = sent[0].groupBy("bucket").agg(F.sum(F.octet_length("c")).alias("load"))
    assert (loads.agg(F.max("load")).first()[0] or 0) < 1000


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [t or "" for t in made_up_texts()] + ["<|endoftext|>A <|ENDOFTEXT|>", "aaaa aaaaa", "I'LL 123", " é\x00"]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert tokens.PairMerger(path).count(texts) == want
    got = by_id(tokens.with_token_counts(docs, path))
    assert [got[i]["n_tokens"] for i in range(docs.count())] == want[:-4]


def test_quality_counts_equal_brute_force(docs):
    got = {r["row"]["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        times = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for j in range(k, k + 3)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row["kept"] <= (not row["base_failed"])


def test_near_duplicates_share_a_class(docs):
    got = {i: r["class_id"] for i, r in by_id(near_duplicates.near_duplicate_classes(docs)).items()}
    assert got[36] == got[37] == 0 and got[38] == 1 and got[39] == 2
    assert all(got[i] == i for i in range(36))


def test_weighted_signatures_are_unbiased():
    pair = pa.array(["a b c d e f g " * 6 + "h i j k l m n o", "a b c d e f g " * 3 + "h i j k l m n o p q r"])
    found = near_duplicates.shingles(pair)
    left, right = near_duplicates.bag_signatures(*found, 2, 4000)
    assert abs((left == right).mean() - near_duplicates.overlaps(pair[:1], pair[1:])[0]) < 0.03


def test_bitmaps_pass_all_ids_and_few_others(spark):
    ids = spark.range(0, 300_000, 30).select(F.col("id").alias("doc_id"))
    passed = {r["doc_id"] for r in likely_among(spark.range(300_000).select(F.col("id").alias("doc_id")), ids, "doc_id").collect()}
    assert set(range(0, 300_000, 30)) <= passed
    assert len(passed) < 60_000
    assert likely_among(ids, ids.limit(0), "doc_id").isEmpty()


def test_near_copies_of_one_text_link_only_where_similar_enough(spark, monkeypatch):
    """Made-up copies of one text whose similarities lie on both sides of the threshold."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    texts = []
    for _ in range(120):
        words = list(base)
        for place in rng.sample(range(150), 3):
            words[place] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    near = {i: set() for i in range(len(texts))}
    for i, j in itertools.combinations(range(len(texts)), 2):
        if near_duplicates.overlaps(pa.array([texts[i]]), pa.array([texts[j]]))[0] >= near_duplicates.SIMILARITY:
            near[i].add(j)
            near[j].add(i)
    expected = {}
    for i in near:
        if i not in expected:
            waiting = [i]
            while waiting:
                node = waiting.pop()
                if node not in expected:
                    expected[node] = i
                    waiting.extend(near[node])
    assert 1 < len(set(expected.values())) < len(texts)
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 7)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert got == expected


def test_leaks_with_other_numbers_and_names(spark):
    item = "A farmer named Anna sells 12 baskets of plums for 3 dollars each, how much does she earn with all 12 baskets?"
    changed = item.replace("Anna", "Berta").replace("12", "40").replace("3 dollars", "7 euros")
    mixed = item.replace("12", "40", 1)  # the second 12 stays, in 16 words that are copied as they are
    first, second = "Of 12 red and 12 blue balls we lost some", "Of 30 red and 40 blue balls we lost some"  # no number maps onto two
    rows = [(1, "Before that. " + item), (2, "x y z. " + changed), (3, "Nothing of the kind stands in here."), (4, None), (5, ""), (6, mixed), (8, second)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, first)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["same_values"] for r in benchmark_leaks.benchmark_leaks(texts, items).collect()}
    assert got == {(1, 7): True, (2, 7): False, (6, 7): False}
    assert benchmark_leaks.benchmark_leaks(texts, items.limit(0)).count() == 0


def test_a_repeated_phrase_of_an_item_counts_once(spark):
    item = "the old mill stands by the quiet river and every morning its heavy wheel turns slowly while grey herons wait for fish"
    phrase = "the old mill stands by the quiet river"
    rows = [(1, f"{phrase}. we went on. {phrase}! then again {phrase}"), (2, f"so {item} there")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = benchmark_leaks.benchmark_leaks(texts, items).collect()
    assert [(r["doc_id"], r["n_words"], r["share"]) for r in got] == [(2, len(item.split()), 1.0)]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, f"s{i % 4}" if i % 5 else None, rng.randint(0, 300)) for i in range(900)]
    got = mixing.copies_to_take(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(900))
    sums = collections.defaultdict(lambda: [0, 0, 0])
    for r in got:
        assert 0 <= r["copies"] <= 2
        sums[r["source"]][0] += r["copies"] * r["size"]
        sums[r["source"]][1:] = r["target"], r["source_size"]
    for taken, target, whole in sums.values():
        assert abs(taken - target) <= 0.01 * target and target <= 2 * whole
    assert abs(sum(s[1] for s in sums.values()) - 1.5 * sum(r[2] for r in rows)) < 1


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    """The excess of full sources is shared again and again by weight, until no source is above its limit."""
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 1, 10, 1000, 10**6]) * rng.randint(1, 9) for name in [*"bcdefgé", "B", "", None]}
    order = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None]
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}
    targets, spare, takers = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while spare > 1e-6 and takers:
        whole = sum(weights[n] for n in takers)
        for name in takers:
            targets[name] += spare * weights[name] / whole
        spare = sum(max(targets[n] - 2 * sizes[n], 0) for n in order)
        takers = {n for n in takers if targets[n] < 2 * sizes[n]}
        targets = {n: min(t, 2 * sizes[n]) for n, t in targets.items()}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(targets, rel=1e-9, abs=1e-3)


def test_shards_are_even_and_keep_equal_texts(spark):
    rows = [(i, "same" if i % 3 == 0 else f"text {i // 4}" if i % 3 == 1 else None if i == 5 else f"alone {i}", i) for i in range(803)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, size long")
    got = sharding.sharded(texts, 8).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == [(i, i) for i in range(803)]
    shards = collections.defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r["slot"])
    assert {len(s) for s in shards.values()} == {100, 101} and all(sorted(s) == list(range(len(s))) for s in shards.values())
    pairs = collections.defaultdict(set)
    for r in got:
        if r["text"] and r["text"].startswith("text"):
            pairs[r["text"]].add(r["shard"])
    assert sum(len(s) > 1 for s in pairs.values()) <= 0.05 * len(pairs)
    assert len({r["shard"] for r in got if r["text"] == "same"}) == 3  # a third of all rows


def test_a_text_of_a_tenth_of_all_rows_stays_in_one_shard(spark):
    rows = [(i, f"common {i % 10}" if i % 10 < 2 else f"alone {i}") for i in range(1600)]
    got = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    for text in ("common 0", "common 1"):
        assert len({r["shard"] for r in got if r["text"] == text}) == 1


def test_archives_round_trip_in_chunks(spark, tmp_path):
    pages = ["<p>ä</p>\r\n\r\nWARC/1.1\r\n" * 30, "short", "short", "", None, "short"]
    rows = [(i, None if i == 1 else f"http://a.example/ {i}\r\nX: y", h) for i, h in enumerate(pages)] + [(1, None, "short")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "warc")
    warc.write_warc(warc.with_revisits(table), path, chunk_bytes=100)
    chunks = warc.read_warc(spark, path, chunk_bytes=64)
    assert chunks.agg(F.max("n_bytes")).first()[0] <= 64
    held = collections.defaultdict(bytes)
    for r in chunks.where("record_type = 'response'").orderBy("record_id", "chunk").collect():
        held[r["record_id"]] += r["payload"]
    assert sorted(held.values()) == sorted(rows[i][2].encode() for i in (0, 1, 3, 6))
    assert "payload" not in warc.read_warc(spark, path, payload=False).columns
    got = sorted((r["record_type"], r["payload_bytes"], r["payload_digest"]) for r in warc.archived_payloads(chunks).collect())
    sha = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    kinds = ["response", "response", "revisit", "response", "revisit", "revisit", "response"]
    assert got == sorted((k, len((h or "").encode()), sha(h)) for k, (_, _, h) in zip(kinds, rows))


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "Under the MIT-License; the mit license and Apache\nLicense!"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "ümit license"),
        (5, "Redistribution and use in source and binary forms, with or without any modification, are permitted"),
    ]
    got = by_id(licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert tuple(got[1])[1:7] == (10, 3, 2, 8, "apache,mit", "apache,mit")
    assert got[2]["labels"] == "cc-by-nc" and got[5]["labels"] == "bsd" and got[5]["base_labels"] == ""
    assert tuple(got[3])[1:5] == (0, 0, None, None) and got[4]["n_base"] == 0


def test_license_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["MIT", "mit", "License", "license", "LICENSE", "apache", "General", "public", "ß", "日本", "x9"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", "", ". "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    got = by_id(licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [
            (k, label)
            for phrase, label in {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}.items()
            for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        places = [k for k, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        want = (len(words), len(found), min(places, default=None), max(places, default=None), labels)
        assert tuple(got[i])[1:6] == want
        assert set(labels.split(",")) - {""} <= set(got[i]["labels"].split(",")) and 0 <= got[i]["score"] <= 1


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.license_scan(none).count() == 0
    assert tokens.with_token_counts(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    pages = warc.with_revisits(spark.createDataFrame([], "page_id long, url string, html string"))
    warc.write_warc(pages, str(tmp_path / "archives"))
    assert warc.archived_payloads(warc.read_warc(spark, str(tmp_path / "archives"))).count() == 0


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([(1, "no such text stands anywhere here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, str(tmp_path))
            assert out.columns[: len(docs.columns)] == docs.columns
            out.count()


def test_digests_are_those_of_the_kept_texts(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    passages = by_id(queries.documents_without_repeated_passages(spark, str(tmp_path)))
    substrings = by_id(queries.documents_without_repeated_substrings(spark, str(tmp_path)))
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        if not passages[i]["n_removed"]:
            assert passages[i]["kept_sha256"] == hashlib.sha256(b" ".join(data.split())).hexdigest()
        if not substrings[i]["n_removed"]:
            assert substrings[i]["kept_sha256"] == hashlib.sha256(data).hexdigest()


def test_bands_of_texts_are_not_broadcast(spark, tmp_path):
    spark.range(100).selectExpr("id AS doc_id", "array(id, id % 7 + 1000) AS bands").write.parquet(f"{tmp_path}/texts")
    bands = near_duplicates.shared_bands(spark.read.parquet(f"{tmp_path}/texts"))
    assert "Broadcast" not in bands._jdf.queryExecution().executedPlan().toString()
    assert {r["members"] for r in bands.collect()} == {14, 15} and bands.count() == 100


def test_near_duplicates_of_rows_without_unique_ids(spark):
    """Made-up texts whose ids are small integers, repeat or are missing."""
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(6)]
    near = [text + " end" for text in texts]
    rows = [(i, text) for i, text in enumerate(texts)] + [(10 + i, text) for i, text in enumerate(near)]
    got = by_id(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string")))
    assert {i: r["class_id"] for i, r in got.items()} == {i: i % 10 for i in got}

    rows = [(2, texts[0]), (5, texts[0]), (5, texts[1]), (None, near[2]), (7, texts[2]), (None, texts[3]), (None, texts[3]), (None, None)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["class_id"] or -1) for r in found) == [(-1, -1)] * 3 + [(-1, 7), (2, 2), (5, 2), (5, 5), (7, 7)]


def test_pipeline_decides_by_row(spark, tmp_path):
    """Made-up documents: one of each class stays, and every leaked one goes, whatever their ids."""
    item = "the old mill stands by the quiet river and every morning its heavy wheel turns slowly while grey herons wait for fish"
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(6)]
    rows = [(2, texts[0]), (5, texts[0]), (5, texts[1]), (None, texts[2]), (None, texts[2]), (8, texts[2] + " end"), (5, texts[3]), (5, texts[3])]
    leaked = [(None, f"{item} one"), (5, f"so {texts[4]} {item}")]
    for kind in ("int", "long"):
        schema = f"doc_id {kind}, text string, _row string, lang string, source string"
        docs = spark.createDataFrame([(*row, "own", "en", "a") for row in rows + leaked], schema)
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
        assert kept.dtypes == docs.dtypes and {r["_row"] for r in kept.collect()} == {"own"}
        expected = [(-1, leaked[0][1]), (2, texts[0]), (5, texts[1]), (5, texts[3]), (5, leaked[1][1]), (8, texts[2] + " end")]
        assert sorted((r["doc_id"] or -1, r["text"]) for r in kept.collect()) == sorted(expected)
        clean = corpus_pipeline.leave_out_benchmark(spark, kept, str(tmp_path))
        assert sorted(r["doc_id"] for r in clean.collect()) == [2, 5, 5, 8]


def test_long_text_of_different_words_repeats_nothing(spark):
    words = 3_000_000
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(words)), lambda i: i.cast("string")), " ")
    docs = spark.range(1).select(text.alias("text")).union(spark.range(1).select(F.concat(text, F.lit(" 7 8 9 10"))))
    got = quality.text_counts(docs).select("n_words", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == [(words, 0), (words + 4, 8)]


def test_thresholds_move_smoothly_with_the_size_of_a_group(spark):
    """Made-up counts: a source with many symbols beside a large one without."""
    limits = []
    for size in (2, 199, 200, 201, 20_000):
        rows = spark.range(20_000 + size).select(
            F.lit("en").alias("lang"),
            F.when(F.col("id") < size, "code").otherwise("prose").alias("source"),
            F.when(F.col("id") < size, 50).otherwise(0).alias("n_symbols"),
            F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), F.lit(5).alias("n_lines"),
            *(F.lit(0).alias(c) for c in ("n_capitals", "n_repeat_words", "n_dup_lines")), F.lit(False).alias("base_failed"),
        )
        found = {r["_source"]: r["most_symbol_rate"] for r in quality.adaptive_thresholds(rows).collect()}
        limits.append(found["code"])
    assert limits == sorted(limits) and limits[0] < 0.2 and limits[-1] > 0.6
    assert limits[3] - limits[1] < 0.01


def test_shards_of_a_table_with_clashing_columns(spark, tmp_path):
    rows = [(i, f"text {i % 3}", "own", "own", "own", "own") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string, part string, settled string, shard string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_shards(spark, str(tmp_path)).collect()
    assert sorted(collections.Counter(r["shard"] for r in got).values()) == [5] * 8
