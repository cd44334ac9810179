"""Quality rules whose thresholds follow the corpus instead of fixed cutoffs.

Every document gets a few counts of its text. A mergeable quantile sketch per
language and source describes how each measure is spread there, and a document
is rejected where a measure lies far outside of its group's usual range. So a
source of tables or code isn't held to the standard of a source of prose.
All steps are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.storage import stored
from searchcredit.llm.words import SPACES

SYMBOLS = "#*$%&|<>"

# Measures that count against a text when they are high, each with the least
# distance above the group's upper quartile at which it rejects a document.
MARGINS = {"symbol_rate": 0.15, "capital_rate": 0.25, "repeated_word_rate": 0.35, "repeated_line_rate": 0.4}

# A measure is out of range beyond the upper quartile plus so many times the distance between the quartiles.
SPREADS = 4.0

# A group counts for itself as much as for its language when it has this many documents, and more the larger it is.
EVEN_GROUP = 200

# With more bits for a window's position, too few would be left for its hash in one number.
MOST_POSITION_BITS = 16


def split_words(text: Column) -> Column:
    """The words of a text as an array; no words for null."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(F.length(inner), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(inner, r"[ \t-\r]+")
    )


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_counts(docs: DataFrame, text: str = "text", least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Adds counts of each text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_lines, base_failed.

    ``n_repeat_words`` counts the words within three-word windows that stand in
    the text twice or more. To find them, each window's hash and position are
    packed into one number, and equal hashes are neighbours once these are
    sorted; very long texts keep both numbers apart. ``base_failed`` marks texts of fewer than ``least_words`` words or
    with more than ``most_repeated`` of them in repeated windows.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_text", value).withColumn("_words", split_words(F.col("_text")))
    out = out.withColumn("n_words", F.size("_words").cast("long"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    out = (
        out.withColumn("_bits", F.length(F.bin("n_words")).cast("int"))
        .withColumn(
            "_windows",
            F.expr(
                f"if(n_words < 3 or _bits > {MOST_POSITION_BITS}, cast(array() as array<bigint>), "
                "array_sort(transform(sequence(0, cast(n_words as int) - 3), "
                "i -> shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits) | i)))"
            ),
        )
        .withColumn(
            "_long_windows",
            F.expr(
                f"if(_bits > {MOST_POSITION_BITS}, array_sort(transform(sequence(0, cast(n_words as int) - 3), "
                "i -> struct(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)) as hash, cast(i as bigint) as at))), null)"
            ),
        )
        .withColumn("_lines", lines)
        .withColumn("word_chars", _without(F.col("_text"), SPACES).cast("long"))
        .withColumn("n_symbols", (F.length("_text") - _without(F.col("_text"), SYMBOLS)).cast("long"))
        .withColumn("n_capitals", F.length(F.regexp_replace("_text", r"\P{Lu}+", "")).cast("long"))
        .drop("_words", "_text")
    )
    repeated = F.expr(
        "array_sort(transform(filter(_windows, (w, i) -> "
        "coalesce(shiftright(get(_windows, i - 1), _bits) = shiftright(w, _bits), false) or "
        "coalesce(shiftright(get(_windows, i + 1), _bits) = shiftright(w, _bits), false)), "
        "w -> w & (shiftleft(1L, _bits) - 1)))"
    )
    long_repeated = F.expr(
        "array_sort(transform(filter(_long_windows, (w, i) -> coalesce(get(_long_windows, i - 1).hash = w.hash, false) "
        "or coalesce(get(_long_windows, i + 1).hash = w.hash, false)), w -> w.at))"
    )
    covered = F.expr(
        "aggregate(_repeated, struct(0L as words, 0L as next), "
        "(s, at) -> struct(s.words + at + 3 - greatest(at, s.next) as words, at + 3 as next), s -> s.words)"
    )
    return (
        out.withColumn("_repeated", F.when(F.col("_long_windows").isNotNull(), long_repeated).otherwise(repeated))
        .withColumn("n_repeat_words", covered)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .drop("_bits", "_windows", "_long_windows", "_lines", "_repeated")
        .withColumn(
            "base_failed",
            (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")),
        )
    )


def _measures() -> dict[str, Column]:
    per = lambda count, whole: F.col(count) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbol_rate": per("n_symbols", "n_words"),
        "capital_rate": per("n_capitals", "word_chars"),
        "repeated_word_rate": per("n_repeat_words", "n_words"),
        "repeated_line_rate": per("n_dup_lines", "n_lines"),
    }


def adaptive_thresholds(
    counts: DataFrame,
    language: str = "lang",
    source: str = "source",
    margins: dict[str, float] = MARGINS,
    spreads: float = SPREADS,
    even_group: int = EVEN_GROUP,
) -> DataFrame:
    """One row per language and source with the highest value of each measure that still passes.

    Quartiles are those of the group and of its whole language, weighed by the
    number of documents in the group, so that a small source is judged by its
    language and none changes its thresholds at once as it grows.
    Sketches are built in part before the shuffle, so a source that holds much
    of the corpus is one small row from each task. Documents that fail the base
    rules don't take part.
    """
    measures = _measures()
    groups = (
        counts.where(~F.col("base_failed"))
        .groupBy(F.col(language).alias("_language"), F.col(source).alias("_source"))
        .agg(F.count(F.lit(1)).alias("_docs"), *(F.kll_sketch_agg_double(m).alias(k) for k, m in measures.items()))
    )
    groups = stored(groups, "quality-sketches")
    whole = groups.groupBy(F.col("_language").alias("_whole")).agg(
        *(F.kll_merge_agg_double(k).alias(f"_all_{k}") for k in measures)
    )
    chosen = groups.join(whole, F.col("_language").eqNullSafe(F.col("_whole")))

    def limit(name: str) -> Column:
        own = F.col("_docs") / (F.col("_docs") + even_group)
        quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        low, high = (own * quantile(name, q) + (1 - own) * quantile(f"_all_{name}", q) for q in (0.25, 0.75))
        return high + F.greatest(F.lit(spreads) * (high - low), F.lit(margins[name]))

    return chosen.select("_language", "_source", *(limit(k).alias(f"most_{k}") for k in measures))


def quality_verdicts(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without its text, with the counts of :func:`text_counts` and ``kept``.

    A document is kept if it passes the base rules and no measure exceeds the
    threshold of its language and source. Null texts count as empty and fail.
    Null languages and sources form groups of their own. Rows that are equal
    are judged alike, and an empty table gives an empty result.
    """
    names = [c for c in docs.columns if c != text]
    # Own column names may clash with the counts: the caller's columns travel in one struct.
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"),
        F.col(f"`{text}`").alias("text"),
        F.col(f"`{language}`").alias("_lang"),
        F.col(f"`{source}`").alias("_src"),
    )
    counts = stored(text_counts(packed).drop("text"), "quality-counts")
    # Stored, as sketches that are built again may differ a little.
    limits = stored(adaptive_thresholds(counts, "_lang", "_src"), "quality-thresholds")
    judged = counts.join(
        limits, F.col("_lang").eqNullSafe(F.col("_language")) & F.col("_src").eqNullSafe(F.col("_source")), "left"
    )
    fits = F.lit(True)
    for name, measure in _measures().items():
        fits &= F.coalesce(measure <= F.col(f"most_{name}"), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & fits).drop(
        "_lang", "_src", "_language", "_source", *(f"most_{k}" for k in _measures())
    )
