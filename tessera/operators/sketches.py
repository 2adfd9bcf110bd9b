"""Cheap size estimates that size an index or a graph before it is built.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): each task
builds a sketch of fixed size, the sketches are merged, and nothing grows with the
data.  With ``lg_k = 14`` the relative standard error is about 0.8%; below a few
thousand distinct values the sketch keeps the hashed values themselves and the
estimate is exact.  Frequent terms come from mergeable frequent-items summaries, which
keep a fixed number of terms and never miss a frequent one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
# Terms that a frequent-items summary keeps, and how many merged summaries meet in the last task.
TRACKED_TERMS = 200_000
MERGE_LANES = 256


def distinct_estimate(df: DataFrame, col: str, alias: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row: estimated number of distinct non-null values of ``col``."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias(alias))


def link_graph_estimates(edges: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row: estimated distinct link targets, and estimated ranked nodes (sources with links and targets)."""
    sk = edges.agg(
        F.hll_sketch_agg("dst", lg_k).alias("dst_sketch"),
        F.hll_sketch_agg("src", lg_k).alias("src_sketch"),
    )
    return sk.select(
        F.hll_sketch_estimate("dst_sketch").cast("double").alias("n_targets_estimate"),
        F.hll_sketch_estimate(F.hll_union("dst_sketch", "src_sketch")).cast("double").alias("n_nodes_estimate"),
    )


def frequent_terms(held: DataFrame, n_docs: DataFrame, share: float = 0.05, capacity: int = TRACKED_TERMS) -> DataFrame:
    """``(term, df_estimate)`` for terms in at least ``share`` of the documents, and none far below.

    ``held`` has one row per term and document.  Tasks keep a frequent-items summary of
    at most ``capacity`` terms, whatever the vocabulary, and summaries are merged.  An
    estimate is off by 3.5 / ``capacity`` of all rows of ``held`` at most, and exact while
    the vocabulary fits in a summary; so the mean number of terms of a document times
    3.5 / ``capacity`` should stay well below ``share``.
    """
    lanes = held.select("term", F.pmod(F.spark_partition_id(), F.lit(MERGE_LANES)).alias("lane"))
    # Merged in two steps, so that no task takes in the summaries of all others.
    summaries = lanes.groupBy("lane").agg(F.expr(f"approx_top_k_accumulate(term, {capacity})").alias("summary"))
    merged = summaries.agg(F.expr(f"approx_top_k_combine(summary, {capacity})").alias("summary"))
    found = merged.select(F.inline(F.expr(f"approx_top_k_estimate(summary, {capacity})")).alias("term", "df_estimate"))
    return (
        found.crossJoin(F.broadcast(n_docs.select("n_docs")))
        .where(F.col("df_estimate") >= F.lit(share) * F.col("n_docs"))
        .select("term", "df_estimate")
    )
