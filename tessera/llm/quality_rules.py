"""Rule-based quality filter with thresholds that follow each language and source.

Instead of fixed cutoffs, the filter keeps a mergeable quantile sketch of every
measure per language and source, takes the limits from its quartiles, and joins
them back to the documents.  Sketches are merged on the way, so a source with a
third of all rows costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import BLANK, read_documents, stored

WINDOW = 8
#: Measures with an upper limit, and the distance from the third quartile that is always allowed.
#: Most texts have no symbols or repeated lines, so their quartiles are often equal; word lengths always spread.
SHARES = {"symbol_share": 0.05, "dup_line_share": 0.35, "mean_word": 0.5}
FENCE = 4.0


def _windows(codes: str) -> Column:
    """One hash per window of WINDOW neighbouring word codes."""
    return F.when(
        F.size(codes) >= WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size(codes) - (WINDOW - 1)),
            lambda i: F.xxhash64(*(F.element_at(F.col(codes), i + j) for j in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _covered_words(repeats: str) -> Column:
    """Words covered by the windows that start at the sorted places ``repeats``."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        repeats, zero, lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"))
    )["n"]


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, with lang and source."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), text.alias("text"), F.split(text, BLANK).alias("parts"))
    words = parts.select("*", F.array_remove("parts", "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(BLANK.replace("[", "[^")))
    coded = words.select(
        "doc_id", "lang", "source",
        F.size("words").cast("bigint").alias("n_words"),
        (F.length("text") - F.size("parts") + 1).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    # Only texts with a repeated window sort their windows; there a repeat has an equal neighbour.
    windows = coded.withColumn("windows", _windows("codes"))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    ordered = windows.withColumn("placed", F.when(~unique, placed))

    def repeated(x: Column, at: Column) -> Column:
        return (x["h"] == F.get("placed", at - 1)["h"]) | (x["h"] == F.get("placed", at + 1)["h"])

    repeats = ordered.withColumn("repeats", F.array_sort(F.transform(F.filter("placed", repeated), lambda x: x["i"])))
    return repeats.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.coalesce(_covered_words("repeats"), F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def filter_by_quality(docs: DataFrame, fence: float = FENCE) -> DataFrame:
    """Judge every document by fixed base rules and by limits learnt per language and source.

    Needs doc_id, text, lang and source; further columns are ignored.  Returns
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 20 words, or over 30 % of them in repeated eight-word windows) and kept.  A
    measure fails above its third quartile plus ``fence`` quartile distances, or plus
    the least distance in SHARES if that is more.  A null text has no words; null
    languages and sources form groups of their own; repeated rows get equal answers.
    """
    measures = stored(text_measures(docs), "measures")
    share = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "mean_word": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }
    judged = measures.select("*", *(v.alias(k) for k, v in share.items()))
    sketches = judged.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(k).alias(k) for k in SHARES))

    def limit(name: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest((high - low) * fence, F.lit(least))).alias(f"{name}_limit")

    limits = sketches.select(F.col("lang").alias("l"), F.col("source").alias("s"), *(limit(*x) for x in SHARES.items()))
    joined = judged.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    within = F.lit(True)
    for name in SHARES:
        within = within & (F.col(name) <= F.col(f"{name}_limit"))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & within).alias("kept"), *SHARES, *(f"{k}_limit" for k in SHARES),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return filter_by_quality(read_documents(spark, folder))
