"""Many queries against many documents, without a row for every match.

The matches of a query log grow with its queries times the documents, and most queries
hold some common word.  Documents are therefore dealt into blocks and queries into groups.
Each block meets each group in one task, and only what is asked leaves it: the best
documents of every query, or how many it finds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path

# Terms of the documents of a block, and queries of a group: what one task holds.
BLOCK_TERMS = 4_000_000
GROUP_QUERIES = 50_000
MIN_BLOCKS = 8  # spreads a small corpus over several tasks


class Postings:
    """Rows and weights of each term in a block of documents."""

    def __init__(self, docs: pa.Table):
        sizes = pc.list_value_length(docs["term"]).to_numpy()
        coded = pc.list_flatten(docs["term"]).combine_chunks().dictionary_encode()
        codes = coded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        self.size, self.rows = len(sizes), np.repeat(np.arange(len(sizes)), sizes)[order]
        self.weights = pc.list_flatten(docs["tfidf"]).to_numpy()[order] if "tfidf" in docs.column_names else None
        self.starts = np.searchsorted(codes[order], np.arange(len(coded.dictionary) + 1))
        self.codes = {term: code for code, term in enumerate(coded.dictionary.to_pylist())}

    def of(self, words: list[str]) -> list[slice]:
        """Where the entries of each word stand; words that no document holds are left out."""
        return [slice(self.starts[c], self.starts[c + 1]) for c in map(self.codes.get, words) if c is not None]


def _meet(held: DataFrame, queries: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``find(documents, queries)`` for each block of documents and each group of ``queries``, which have a column ``words``.

    ``held`` has a row for each ``term`` and ``doc_id``.  A document lists the terms that some query
    holds and, beside them, the other columns of ``held``.
    """
    listed = [c for c in held.columns if c != "doc_id"]
    words = queries.select(F.explode("words").alias("term")).distinct()
    path = scratch_path(held.sparkSession, "searched-documents")
    held.join(words, "term", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct(*listed)).alias("held")).write.parquet(path)
    docs = held.sparkSession.read.parquet(path)
    n_terms = docs.agg(F.coalesce(F.sum(F.size("held")), F.lit(0))).first()[0]
    blocks, groups = max(MIN_BLOCKS, -(-n_terms // BLOCK_TERMS)), max(1, -(-queries.count() // GROUP_QUERIES))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), each(groups).alias("group"), "doc_id", *(F.col(f"held.{c}") for c in listed))
    asked = queries.select("*", F.pmod(F.xxhash64("words"), F.lit(groups)).alias("group"), each(blocks).alias("block"))
    sides = [side.repartition(blocks * groups, "block", "group").groupBy("block", "group") for side in (dealt, asked)]
    return sides[0].cogroup(sides[1]).applyInArrow(find, schema)


def best_scores(index: DataFrame, queries: DataFrame, k: int, decimals: int) -> DataFrame:
    """``(query_text, doc_id, score)``: the best ``k`` documents of every block for each query, among them the best of all.

    ``queries`` has ``query_text`` and its ``words``, where a repeated word counts again.  Scores
    are compared at ``decimals`` decimals, equal ones by ``doc_id``.
    """
    schema = pa.schema([("query_text", pa.string()), ("doc_id", pa.string()), ("score", pa.float64())])

    def find(docs: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(docs) or not len(asked):
            return schema.empty_table()
        docs = docs.sort_by("doc_id")
        postings = Postings(docs)
        query, row, score = [], [], []
        for number, words in enumerate(asked["words"].to_pylist()):
            total = np.zeros(postings.size)
            for at in postings.of(words):
                total[postings.rows[at]] += postings.weights[at]
            compared = total.round(decimals)
            least = np.partition(compared, -k)[-k] if k < len(compared) else 0.0
            found = np.flatnonzero((compared >= least) & (total > 0))
            found = found[np.argsort(-compared[found], kind="stable")[:k]]
            query.append(np.full(len(found), number))
            row.append(found)
            score.append(total[found])
        columns = [asked["query_text"].take(np.concatenate(query)), docs["doc_id"].take(np.concatenate(row)), np.concatenate(score)]
        return pa.table(columns, schema=schema)

    return _meet(index.select("term", "doc_id", "tfidf"), queries, find, "query_text string, doc_id string, score double")


def match_counts(held: DataFrame, queries: DataFrame) -> DataFrame:
    """``(words, n)``: how many documents hold at least one of the ``words`` of each query.

    ``held`` has the ``(term, doc_id)`` pairs of the corpus; ``queries`` are distinct lists of ``words``.
    """
    schema = pa.schema([("words", pa.list_(pa.string())), ("n", pa.int64())])

    def find(docs: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(docs) or not len(asked):
            return schema.empty_table()
        postings, counts = Postings(docs), []
        for words in asked["words"].to_pylist():
            found = np.zeros(postings.size, bool)
            for at in postings.of(words):
                found[postings.rows[at]] = True
            counts.append(np.count_nonzero(found))
        return pa.table([asked["words"].cast(schema.field("words").type), pa.array(counts, pa.int64())], schema=schema)

    counts = _meet(held.select("term", "doc_id"), queries, find, "words array<string>, n bigint")
    return counts.groupBy("words").agg(F.sum("n").alias("n"))
