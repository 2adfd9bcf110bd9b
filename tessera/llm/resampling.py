"""Selection of documents that resemble a target set, by importance resampling.

Two generative models over hashed n-grams, one of the target texts and one of all
texts, give every document a log importance weight, the log of how much likelier
the target model makes it.  Adding Gumbel noise and keeping the largest values
draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import WordCodes, map_rows, read_documents, stored, text_bytes

BUCKETS = 1 << 16
#: Runs of letters and digits, and runs of other signs.
TOKENS = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(text: str | None, codes: WordCodes) -> np.ndarray:
    """Buckets of all tokens and neighbouring token pairs, repeats included."""
    tokens = TOKENS.findall(text_bytes(text).lower())
    code = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (code[:-1] * _ODD + code[1:]) * _ODD
    return (np.concatenate([code, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences per bucket over all texts; each task sends its sums only."""

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        codes, total = WordCodes(), np.zeros(BUCKETS, np.int64)
        for (text,) in values:
            total += np.bincount(ngram_buckets(text, codes), minlength=BUCKETS)
        yield from ((int(i), int(total[i])) for i in np.flatnonzero(total))

    counts = map_rows(docs.select(F.col("text").cast("string")), run, "bucket int, n bigint", 20_000)
    result = np.zeros(BUCKETS)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows at most
        result[bucket] = n
    return result


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, log_weight)``: log of target likelihood over corpus likelihood; 0 for empty texts."""
    wanted, every = ngram_counts(target) + 1, ngram_counts(docs) + 1
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(wanted / wanted.sum()) - np.log(every / every.sum()))

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        codes = WordCodes()
        for doc_id, text in values:
            yield doc_id, float(ratio.value[ngram_buckets(text, codes)].sum())

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), run, "doc_id bigint, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """A bound that ``k`` values reach, more only by ties: counts in ever finer bins, on all values."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if k <= 0 or low is None:
        return float("inf")
    above = 0
    while True:
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = values.where(F.col(column).between(low, high))
        counts = inside.groupBy(place.alias("bin")).agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, n, least, most in sorted(counts, reverse=True):
            if above + n >= k:
                break
            above += n
        if above + n == k or least == most:
            return least
        low, high = least, most


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """Draw ``share`` of the documents by importance: doc_id, log_weight, key and kept (always true).

    Needs ``doc_id`` and ``text``, and ``text`` in ``target``; further columns are
    ignored.  The noise depends on doc_id and ``seed``, so reruns agree and rows that
    repeat a doc_id go together; ties at the bound are all drawn.  Null and empty
    texts have weight 0; no rows give no rows.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)
    keys = stored(importance_weights(docs, target).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "keys")
    bound = kth_largest(keys, "key", round(share * keys.count()))
    return keys.where(F.col("key") >= bound).withColumn("kept", F.lit(True))


def target_documents(docs: DataFrame, good: DataFrame, limit: int = 50_000) -> DataFrame:
    """The texts of about ``limit`` of the documents in ``good``, drawn by a hash of doc_id.

    The bound lets every task hold the drawn ids, so the documents are found without a
    shuffle; counts over this many texts change little when more are added.
    """
    ids = good.select("doc_id").where("doc_id is not null").distinct()
    share = min(1.0, limit / max(1, ids.count()))
    drawn = ids.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 53)) < int(share * (1 << 53)))
    return docs.join(F.broadcast(drawn), "doc_id", "left_semi")


def documents_like_good_ones(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to resemble those labelled good, as many as the share of good labels."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    return resample(docs, target_documents(docs, labels.where("quality = 1")), share)
