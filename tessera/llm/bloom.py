"""Bloom filters built by Spark and tested in its generated code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

HASHES = 4


def _places(key: Column, seed: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


class BloomFilter:
    """Passes every ``key`` of ``keys``, and few others; the filter has ``bits`` bits and travels to every task."""

    def __init__(self, keys: DataFrame, bits: int, seed: int = 0):
        self.seed, self.bits = seed, -(-bits // 64) * 64
        place = keys.select(F.explode(F.array(*_places(F.col("key"), seed, self.bits))).alias("place"))
        word, bit = F.floor(F.col("place") / 64), (F.col("place") % 64).cast("int")
        words = place.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
        every = keys.sparkSession.range(self.bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
        full = words.union(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        row = full.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("w")).select(F.col("w.bits").alias("words"))
        self.words = stored(row, "filter")

    def passes(self, key: Column) -> Column:
        words, found = self.words.scalar(), F.lit(True)
        for place in _places(key, self.seed, self.bits):
            word = F.element_at(words, (F.floor(place / 64) + 1).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found
