"""License notices in texts, found by votes of word windows for the same alignment.

Every window of consecutive words is joined by hash with the same windows of
license templates. A true notice matches many windows at one distance between
document and template position, its diagonal. Diagonals next to each other (a
word was added or left out) are merged, and a match counts if it covers enough
of its template. All steps are built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 4
LEAST_COVERED = 0.6
DIAGONAL_GAP = 3

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual wordings of license notices and their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "you may not use this file except in compliance with the License": "apache",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Words of ASCII digits, ASCII letters in lower case and all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(words: str, size: int) -> Column:
    parts = ", ".join(f"get({words}, i + {j})" for j in range(size))
    return F.expr(
        f"if(size({words}) < {size}, cast(array() as array<bigint>), "
        f"transform(sequence(0, size({words}) - {size}), i -> xxhash64({parts})))"
    )


def _places(words: str, phrase: str) -> Column:
    """Positions at which the words of ``phrase`` stand one after another."""
    parts = phrase.split()
    same = " and ".join(f"get({words}, i + {j}) = '{p}'" for j, p in enumerate(parts))
    return F.when(
        F.array_contains(words, parts[-1]), F.expr(f"filter(sequence(0, size({words}) - 1), i -> coalesce({same}, false))")
    ).otherwise(F.array().cast("array<int>"))


def template_windows(spark: SparkSession, templates: Mapping[str, str], size: int = WINDOW) -> DataFrame:
    texts = spark.createDataFrame([(i, t, label) for i, (t, label) in enumerate(templates.items())], "template int, text string, label string")
    worded = texts.select("template", "label", plain_words(F.col("text")).alias("w"))
    return worded.select("template", "label", F.size("w").alias("length"), F.posexplode(_windows("w", size)).alias("place", "hash"))


def license_notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, size: int = WINDOW) -> DataFrame:
    """Verified notices: ``doc_id``, ``text_hash``, ``label``, ``start`` and ``stop`` (words), and ``score``.

    ``score`` is the share of the template's words that the matched windows cover.
    """
    spots = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("w"))
        .select("doc_id", "text_hash", F.posexplode(_windows("w", size)).alias("at", "hash"))
        # The templates are a few hundred rows made from an argument.
        .join(F.broadcast(template_windows(docs.sparkSession, templates, size)), "hash")
    )
    key = ["doc_id", "text_hash", "template"]
    votes = spots.groupBy(*key, "label", "length", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), (F.max("at") + size).alias("stop")
    )
    along = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DIAGONAL_GAP, F.lit(False)).cast("int")
    merged = (
        votes.withColumn("apart", apart)
        .withColumn("match", F.sum("apart").over(along))
        .groupBy(*key, "label", "length", "match")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"), F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    covered = F.expr(
        f"aggregate(places, struct(0 as words, 0 as next), (s, p) -> struct(s.words + p + {size} - greatest(p, s.next) as words, "
        f"p + {size} as next), s -> s.words)"
    )
    return (
        merged.withColumn("score", covered / F.col("length"))
        .where((F.col("score") >= LEAST_COVERED) & (F.col("stop") - F.col("start") <= 2 * F.col("length")))
        .select("doc_id", "text_hash", "label", "start", "stop", "score")
    )


def license_scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its license labels.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where
    ``phrases`` start, ``base_labels`` whose they are. ``labels`` adds those of
    matched ``templates``; ``score`` is the best match, and 1 for a phrase. Null
    texts count as empty, and null or repeated ids are rows like any others.
    """
    found = (
        license_notices(docs, templates)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("label").alias("_labels"), F.max("score").alias("_score"))
    )
    places = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("w")).select(
        "doc_id", "text_hash", F.size("w").cast("long").alias("n_words"),
        F.array(*(F.struct(F.lit(label).alias("label"), _places("w", phrase).alias("at")) for phrase, label in phrases.items())).alias("hits"),
    )
    starts = F.flatten("hits.at")
    base = F.array_distinct(F.transform(F.filter("hits", lambda h: F.size(h["at"]) > 0), lambda h: h["label"]))
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (
        places.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
        .select(
            "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
            listed(base).alias("base_labels"),
            listed(F.array_union(base, F.coalesce("_labels", F.array().cast("array<string>")))).alias("labels"),
            F.when(F.size(starts) > 0, F.lit(1.0)).otherwise(F.least(F.coalesce("_score", F.lit(0.0)), F.lit(1.0))).alias("score"),
        )
    )
