"""Nearest neighbours by cosine, as a join of vector blocks.

Queries and candidates are cut into blocks, and each pair of blocks is one tile of
work.  A tile multiplies int8 copies of the unit vectors; the rounding error of
each vector bounds how far such a product can be from the true cosine, so only
candidates that may still be among the nearest are computed again in double
precision.  Each query's few best per tile are merged by a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import map_rows, read_documents, stored

QUERY_BLOCK, BLOCK = 4096, 16_384
_STEP = 256  # queries multiplied at once


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 copy of each unit vector, its scale, and the length of the rounding error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def near_one(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, which changes no cosine, so that squares of its components neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def exact_cosine(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, int, float]]:
    """(query_id, vec_id, score) of the ``k`` nearest candidates of each query in one tile."""
    queries, vectors = near_one(queries), near_one(vectors)
    q, q_scale, q_error = quantised(queries)
    v, v_scale, v_error = quantised(vectors)
    v = v.astype(np.float32).T  # products of int8 values stay whole numbers in float32
    for start in range(0, len(q), _STEP):
        rows = slice(start, start + _STEP)
        near = (q[rows].astype(np.float32) @ v) * q_scale[rows, None] * v_scale
        slack = q_error[rows, None] + v_error * (1 + q_error[rows, None]) + 1e-5
        for i, (score, off) in enumerate(zip(near, slack), start):
            other = ids != query_ids[i]
            low = (score - off)[other]
            bound = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            at = np.flatnonzero(other & (score + off >= bound))
            exact = exact_cosine(queries[i], vectors[at])
            for j in np.lexsort((ids[at], -exact))[:k]:
                yield int(query_ids[i]), int(ids[at[j]]), float(exact[j])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: query_id, rank, vec_id and score.

    Both have ``vec_id`` and ``embedding``; further columns are ignored.  A query is
    not its own neighbour; ties go to the smaller vec_id.  Vectors that are null, zero
    or hold null or non-finite components, and rows without vec_id, take no part.  All
    vectors must have one length; of rows that repeat a vec_id one is used.
    """
    spark = vectors.sparkSession

    def valid(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        usable = whole & F.exists(vector, lambda x: x != 0)
        return df.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("bigint"), vector.alias("embedding")).dropDuplicates(["vec_id"])

    candidates, asked = stored(valid(vectors), "vectors"), stored(valid(queries), "queries")
    blocks, query_blocks = (-(-df.count() // size) or 1 for df, size in ((candidates, BLOCK), (asked, QUERY_BLOCK)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        # Both sides need numbers of one type, or equal ones are dealt to different tasks and never meet.
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    left = dealt(asked, "query_block", query_blocks, "block", blocks).groupBy("query_block", "block")
    right = dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block")

    def tile(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(a) and len(b):
            found = list(nearest_in_tile(a["vec_id"].to_numpy(), np.stack(a["embedding"]), b["vec_id"].to_numpy(), np.stack(b["embedding"]), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def merge(values: Iterator[tuple]) -> Iterator[tuple]:
        best: dict[int, list] = {}
        for query, vec_id, score in values:
            heap = best.setdefault(query, [])
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
        for query, heap in best.items():
            for rank, (score, vec_id) in enumerate(sorted(heap, reverse=True), 1):
                yield query, rank, -vec_id, score

    tiles = left.cogroup(right).applyInPandas(tile, "query_id bigint, vec_id bigint, score double")
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return map_rows(tiles.repartition(parts, "query_id"), merge, "query_id bigint, rank int, vec_id bigint, score double")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    vectors = read_documents(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
