"""Audit of how the sources of a language differ in the terms they use.

Every task counts the terms of its texts in numpy: terms of up to 8 and of up to 16
bytes are packed into one and two 64-bit words, radix-sorted and counted as runs;
longer ones go to buckets of like length and are sorted as bytes.  Only the counts
are shuffled.  Shares are then compared in whole numbers, so results do not depend
on the order of any sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import map_arrays, read_documents, stored

#: Letters A-Z in lower case and everything above ASCII belong to terms; other bytes become zero.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 0 for c in range(256))
#: Keeps the first bytes of a big-endian word, by their number.
_FIRST = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)
#: Bytes of text that a task counts at once; a longer text is counted whole.
COUNTED_BYTES = 8 << 20
#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
#: Terms whose shares one task compares between sources.
BLOCK_TERMS = 4096


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by ``words``, 64-bit columns with the most significant first."""
    order = np.arange(len(words[0]), dtype=np.int32)
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if (digit != digit[0]).any():  # numpy sorts 16-bit numbers by radix
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def counted_runs(changed: np.ndarray, group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, rows and documents of each run of one term and group in sorted rows."""
    changed[1:] |= group[1:] != group[:-1]
    first = np.flatnonzero(changed)
    changed[1:] |= doc[1:] != doc[:-1]
    return first, np.diff(np.append(first, len(doc))), np.add.reduceat(changed, first, dtype=np.int64)


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(group, term, n, docs)`` of every term of texts sorted by group, as arrays, one set for each kind of length."""
    data = b"\0".join([b"", *(t.translate(_TERM_BYTES) for t in texts), bytes(16)])
    inside = np.frombuffer(data, np.uint8) != 0
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    lengths = np.flatnonzero(inside[1:] < inside[:-1]) + 1 - starts
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts).astype(np.int32)
    width, longest = 8, int(lengths.max(initial=0))
    while width < 2 * longest or width == 8:
        rows = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 8 else 0)))
        if len(rows):
            at, size, docs = starts[rows], lengths[rows], doc[rows]
            if width <= 16:
                eight = np.ndarray(len(data) - 7, ">u8", data, 0, (1,))
                words = [eight[at + i].astype(np.uint64) & _FIRST[np.clip(size - i, 0, 8)] for i in range(0, width, 8)]
                order = radix_order(words)
                words = np.stack([w[order] for w in words], 1)
                changed = np.append(True, (words[1:] != words[:-1]).any(1))
                terms = words.astype(">u8").view(f"S{width}")[:, 0]
            else:
                data += bytes(width)
                terms = np.ndarray(len(data) - width, f"S{width}", data, 0, (1,))[at]
                terms.view(np.uint8).reshape(-1, width)[np.arange(width) >= size[:, None]] = 0
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
                changed = np.append(True, terms[1:] != terms[:-1])
            docs = docs[order]
            first, n, in_docs = counted_runs(changed, groups[docs], docs)
            yield groups[docs[first]], terms[first], n, in_docs
        width *= 2


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term, and the documents that hold it."""

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        def counts(held: list[tuple]) -> Iterator[tuple]:
            held.sort(key=lambda row: row[:2])
            names = sorted({row[:2] for row in held})
            number = {name: i for i, name in enumerate(names)}
            langs, sources = (np.array(x, object) for x in zip(*names))
            for group, term, n, in_docs in count_terms([row[2] for row in held], np.array([number[row[:2]] for row in held], np.int32)):
                yield langs[group], sources[group], term.astype(object), n, in_docs

        held, size = [], 0
        for row in values:
            held.append(row)
            size += len(row[2])
            if size >= COUNTED_BYTES:
                yield from counts(held)
                held, size = [], 0
        if held:
            yield from counts(held)

    texts = docs.select("lang", "source", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    found = map_arrays(texts, run, "lang string, source string, term binary, n bigint, docs bigint", 1)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def smoothed_share(n: str, total: str) -> Column:
    """``1 + SCALE * (n + 2) div (total + 2 * terms)``, exact for any count."""
    return F.expr(f"1 + cast({n} + 2 as decimal(20, 0)) * {SCALE} div ({total} + 2 * terms)")


def summed_differences(sources: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    """``(source, item, value)`` for every two sources, over the terms in ``shares``.

    ``sources`` has source and p, the share of a term that the source lacks; ``shares``
    has source, term and p of those it has.
    """
    names = sources["source"].to_numpy()
    row = pd.Index(names).get_indexer(shares["source"])
    column, terms = pd.factorize(shares["term"])
    p = np.repeat(sources["p"].to_numpy()[:, None], len(terms), 1)
    p[row, column] = shares["p"]
    found = []
    for i in range(len(names) - 1):
        gap = p[i] - p[i + 1 :]
        value = (gap * gap // (p[i] + p[i + 1 :])).sum(1)
        found += [pd.DataFrame({"source": a, "item": b, "value": value}) for a, b in ((names[i], names[i + 1 :]), (names[i + 1 :], names[i]))]
    return pd.concat(found) if found else pd.DataFrame({"source": [], "item": [], "value": []}).astype({"value": "int64"})


def audit_sources(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare every source with the others of its language, and list the terms that mark it.

    Needs ``text``, ``lang`` and ``source``; nulls count as empty strings and further
    columns are ignored.  Terms are runs of letters A-Z, in lower case, and characters
    above ASCII; a language keeps those that ``least_documents`` of its documents hold
    (repeated rows count each).  Returns lang, source, part, item, value and rank.  Part
    ``pair`` has every other source of the language, with the squared difference of
    shares over their sum, added up over all terms.  Part ``term`` has the ``top`` terms
    that the source uses more than its language does.  No rows give no rows.
    """
    named = docs.select("text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    counts = term_counts(named)
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    terms = stored(terms.where(F.col("docs") >= least_documents).drop("docs"), "terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    each = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0), "groups")

    shares = each.join(groups, ["lang", "source"]).select("lang", "source", "term", "terms", smoothed_share("n", "total").alias("p"), smoothed_share("lang_n", "lang_total").alias("q"))
    marking = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    blocks = F.ceil(F.col("terms") / BLOCK_TERMS)
    lacking = groups.where("terms > 0").select("lang", "source", smoothed_share("0", "total").alias("p"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"))
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("block"))

    def compare(key: tuple, sources: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        return summed_differences(sources, shares).assign(lang=key[0])

    parts = lacking.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block")).applyInPandas(compare, "lang string, source string, item string, value bigint")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    return ranked(pairs).union(ranked(marking).where(F.col("rank") <= top))


def differing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ within each language."""
    return audit_sources(read_documents(spark, folder))
