"""Top-k keyword search that reads only the blocks of a stored index that can hold a winner.

Documents are put in order of their heaviest term and cut into blocks.  Beside the
index, a small table keeps each term's largest weight in every block.  Added up over
a query's words, these weights bound the score of any document in a block.  A search
first scores the k blocks with the highest bounds, which hold at least k documents, and
then only those blocks whose bound reaches the k-th best score found so far.  The answer
is the same as that of a search over the whole index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.text import ORDER_DECIMALS, keyword_search, query_table, split_query, top_k

BLOCK_DOCUMENTS = 1024


def document_blocks(index: DataFrame, size: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``(doc_id, block)``: blocks of at most ``size`` documents, heaviest first; store it before use."""
    heaviest = index.groupBy("doc_id").agg(F.max("tfidf").alias("heaviest"))
    order = [F.desc("heaviest"), F.asc("doc_id")]
    # The id holds the number of the task's range above its lower 33 bits, and below them the place in it.
    ranged = heaviest.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", F.monotonically_increasing_id().alias("id"))
    return ranged.select("doc_id", F.floor(F.col("id") / size).alias("block"))


def store_blocks(index: DataFrame, path: str, size: int = BLOCK_DOCUMENTS) -> None:
    """Store ``(term, doc_id, tfidf)`` in blocks under ``path``, with each term's largest weight per block.

    Both tables are sorted by term and block, so a search reads few of their row groups.
    """
    spark = index.sparkSession
    document_blocks(index, size).write.parquet(f"{path}/documents")
    blocked = index.join(spark.read.parquet(f"{path}/documents"), "doc_id").select("term", "block", "doc_id", "tfidf")
    blocked.repartitionByRange("term", "block", "doc_id").sortWithinPartitions("term", "block", "doc_id").write.parquet(f"{path}/postings")
    best = spark.read.parquet(f"{path}/postings").groupBy("term", "block").agg(F.max("tfidf").alias("best"))
    best.repartitionByRange("term", "block").sortWithinPartitions("term", "block").write.parquet(f"{path}/bounds")


def block_bounds(spark: SparkSession, path: str, query: str) -> DataFrame:
    """``(block, bound)``: no document of a block scores higher than its bound; blocks without a query word are left out."""
    best = spark.read.parquet(f"{path}/bounds").where(F.col("term").isin(sorted(set(split_query(query)))))
    return best.join(F.broadcast(query_table(spark, query)), "term").groupBy("block").agg(F.sum(F.col("qtf") * F.col("best")).alias("bound"))


def needed_blocks(spark: SparkSession, path: str, query: str, k: int = 10) -> DataFrame:
    """``(block, bound)`` of the blocks that may hold one of the ``k`` best documents."""
    bounds = block_bounds(spark, path, query)
    first = [r.block for r in bounds.orderBy(F.desc("bound"), "block").limit(k).collect()]
    found = top_k(keyword_search(spark.read.parquet(f"{path}/postings").where(F.col("block").isin(first)), query), k).collect()
    # With fewer than k documents every block with a query word was read, or has to be.
    least = found[-1].score - 2 * 10.0**-ORDER_DECIMALS if len(found) == k else 0.0
    return bounds.where(F.col("bound") >= least)


def best_documents(spark: SparkSession, path: str, query: str, k: int = 10) -> DataFrame:
    """``(position, doc_id, score)``: the ``k`` best documents for ``query``, from an index stored by :func:`store_blocks`."""
    blocks = needed_blocks(spark, path, query, k)
    last = blocks.agg(F.max("block")).first()[0]
    # Heavy documents come first, so the last needed block bounds what the scan reads; the join then drops the rest.
    postings = spark.read.parquet(f"{path}/postings").where(F.col("block") <= F.lit(-1 if last is None else last))
    return top_k(keyword_search(postings.join(blocks.select("block"), "block", "left_semi"), query), k)
