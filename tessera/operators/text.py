"""Text retrieval operators: terms, counts, TF-IDF, posting lists and keyword search.

Weights follow the classic log-TF / IDF scheme with two fixed choices:

* ``tf = 1 + log10(n)`` for a term seen ``n`` times in a document;
* ``idf = log10(1 + N div df)``, where ``div`` truncates to an integer, so idf is
  never below ``log10(2)``;
* ``tfidf = tf * idf``, without length normalisation.

Search is an OR query: the query is split at single spaces (not tokenised, not
lower-cased unless asked), a word given k times counts k times, and a document's
score is the sum of its matched weights.

The term-document table is the big intermediate.  Operators keep it exploded
(one row per term and document) and join it with per-term statistics, so a hot
term such as ``the`` is one join key that adaptive execution can split, rather
than one giant array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import query_words, raw_tokens, term_of
from tessera.operators import query_blocks

# Scores are compared at this many decimals when ordering, so that sums of the
# same weights taken in another order do not swap tied documents.
ORDER_DECIMALS = 9
# Single weights carry less rounding than sums and are compared more finely.
WEIGHT_DECIMALS = 12


def tokenize(docs: DataFrame) -> DataFrame:
    """One row per token: ``(doc_id, line_pos, token_no, term)``; token_no counts within the line."""
    return docs.select(
        "doc_id", "line_pos", F.posexplode(raw_tokens("line")).alias("token_no", "token")
    ).select("doc_id", "line_pos", "token_no", term_of("token").alias("term"))


def terms(docs: DataFrame) -> DataFrame:
    """``(doc_id, term)`` for every token, without positions, for the counting operators."""
    return docs.select("doc_id", F.explode(raw_tokens("line")).alias("token")).select(
        "doc_id", term_of("token").alias("term"))


def document_slices(docs: DataFrame, mean_documents: int = 500) -> DataFrame:
    """``(doc_id, slice, term)``: the distinct terms of each document, or of each slice of a very long one.

    A slice is as long as ``mean_documents`` average documents, so there are at most
    1 / ``mean_documents`` more slices than documents, and no document is left to one task.
    Lines are dealt by slice before they are cut into terms, so terms are not shuffled.
    """
    extent = docs.groupBy("doc_id").agg(F.max("line_pos").alias("extent")).agg(F.avg(F.coalesce("extent", F.lit(0))).alias("mean_extent"))
    slice_ = F.floor(F.coalesce("line_pos", F.lit(0)) / ((F.col("mean_extent") + 1) * mean_documents))
    dealt = docs.crossJoin(F.broadcast(extent)).select("doc_id", slice_.alias("slice"), "line").repartition("doc_id", "slice")
    tokens = dealt.select("doc_id", "slice", F.explode(raw_tokens("line")).alias("token"))
    return tokens.select("doc_id", "slice", term_of("token").alias("term")).distinct()


def doc_word_count(docs: DataFrame) -> DataFrame:
    """``(term, doc_id, n)``: occurrences of each term in each document."""
    return terms(docs).groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """``(term, doc_id, tf)`` with ``tf = 1 + log10(n)``."""
    return counts.select("term", "doc_id", (F.lit(1.0) + F.log10(F.col("n"))).alias("tf"))


def corpus_size_of_docs(docs: DataFrame) -> DataFrame:
    """One row ``n_docs``: distinct documents of a corpus, empty ones included."""
    return docs.agg(F.count_distinct("doc_id").cast(T.LongType()).alias("n_docs"))


def corpus_size(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row ``n_docs``: distinct file paths over the listing and the lines."""
    paths = files.select("file_path").union(lines.select("file_path"))
    return paths.agg(F.count_distinct("file_path").cast(T.LongType()).alias("n_docs"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``(term, df)``: documents holding each term.

    Counting the ``tf`` column (never null) rather than rows keeps the pair
    count under it intact, so this branch and the weights it is joined back to
    share one term-document shuffle and the corpus is tokenised once.
    """
    return tf.groupBy("term").agg(F.count("tf").alias("df"))


def idf(tf: DataFrame, n_docs: DataFrame, integer_division: bool = True) -> DataFrame:
    """``(term, df, idf)`` with ``idf = log10(1 + N div df)`` (true division when asked).

    ``n_docs`` is a one-row table, so joining it is a broadcast of one row.
    """
    ratio = F.expr("n_docs div df") if integer_division else F.col("n_docs") / F.col("df")
    return (
        document_frequency(tf)
        .crossJoin(F.broadcast(n_docs.select("n_docs")))
        .select("term", "df", F.log10(F.lit(1.0) + ratio).alias("idf"))
    )


def tfidf(tf: DataFrame, idf_table: DataFrame) -> DataFrame:
    """``(term, doc_id, tfidf)``: every term-document pair weighted by tf * idf."""
    return tf.join(idf_table.select("term", "idf"), "term").select(
        "term", "doc_id", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def tfidf_index(docs: DataFrame, n_docs: DataFrame, only_terms: DataFrame | None = None) -> DataFrame:
    """The index ``(term, doc_id, tfidf)`` of a corpus; ``n_docs`` counts all of it.

    With ``only_terms`` (a ``term`` table) the tokens are cut to
    those terms before the counting shuffle.  Document frequencies are per term,
    so the rows kept are exactly the full index's rows for those terms.
    """
    tokens = terms(docs)
    if only_terms is not None:
        tokens = tokens.join(only_terms.select("term"), "term", "left_semi")
    tf = term_frequency(tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("n")))
    return tfidf(tf, idf(tf, n_docs))


def request_terms(requests: DataFrame, lowercase: bool = False) -> DataFrame:
    """``(term)``: the distinct words of every logged query text."""
    texts = requests.select("query_text").where(F.col("query_text").isNotNull()).distinct()
    return texts.select(F.explode(query_words("query_text", lowercase)).alias("term")).distinct()


def inverted_index(tf: DataFrame) -> DataFrame:
    """``(term, df, postings)``: postings are ``(doc_id, tf)`` structs in doc_id order.

    Each row holds every document of its term, so a hot term makes one long row;
    scoring never builds these lists and reads the exploded index instead.
    """
    return tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"),
    )


def document_token_totals(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_tokens, n_terms)`` for every document, empty ones with zeros."""
    counts = doc_word_count(docs).groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms")
    )
    lines = docs.groupBy("doc_id").agg(F.count("line_pos").alias("n_lines"))
    return lines.join(counts, "doc_id", "left").select(
        "doc_id",
        "n_lines",
        F.coalesce("n_tokens", F.lit(0)).cast(T.LongType()).alias("n_tokens"),
        F.coalesce("n_terms", F.lit(0)).cast(T.LongType()).alias("n_terms"),
    )


def top_terms_by_df(idf_table: DataFrame, k: int = 100) -> DataFrame:
    """``(position, term, df)``: the k terms in the most documents, ties by term."""
    top = idf_table.orderBy(F.desc("df"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("df"), F.asc("term"))
    return top.select(F.row_number().over(w).alias("position"), "term", "df")


def document_keywords(index: DataFrame, k: int = 10) -> DataFrame:
    """``(doc_id, position, term, tfidf)``: the k highest-weighted terms of every document, ties by term."""
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.desc(F.round("tfidf", WEIGHT_DECIMALS)), F.asc("term")]
    position = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))
    return index.withColumn("position", position).where(F.col("position") <= k).select("doc_id", "position", "term", "tfidf")


# --- keyword search -------------------------------------------------------------


def split_query(query: str, lowercase: bool = False) -> list[str]:
    """The words of a query as a Python list, split at single spaces, empty ones dropped."""
    q = query.lower() if lowercase else query
    return [w for w in q.split(" ") if w != ""]


def query_table(spark: SparkSession, query: str, lowercase: bool = False) -> DataFrame:
    """``(term, qtf)``: each distinct query word with its number of occurrences."""
    words = split_query(query, lowercase)
    counts: dict[str, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("qtf", T.LongType())])
    return spark.createDataFrame(sorted(counts.items()), schema)


def match_query(index: DataFrame, query: str, lowercase: bool = False) -> DataFrame:
    """``(term, doc_id, qtf, tfidf)``: index rows whose term is a query word.

    The word list is a literal filter, so it reaches the scan of a stored index
    and, on an index being built, cuts the rows before the counting shuffle.  The
    query table is bounded by the query length and is broadcast.
    """
    spark = index.sparkSession
    words = sorted(set(split_query(query, lowercase)))
    q = query_table(spark, query, lowercase)
    return (
        index.where(F.col("term").isin(words))
        .join(F.broadcast(q), "term")
        .select("term", "doc_id", "qtf", "tfidf")
    )


def score_matches(matches: DataFrame) -> DataFrame:
    """``(doc_id, score)``: sum of qtf * tfidf per document."""
    return matches.groupBy("doc_id").agg(F.sum(F.col("qtf") * F.col("tfidf")).alias("score"))


def keyword_search(index: DataFrame, query: str, lowercase: bool = False) -> DataFrame:
    """``(doc_id, score)`` for every document holding at least one query word."""
    return score_matches(match_query(index, query, lowercase))


def top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """``(position, doc_id, score)``: the k best documents, ties by doc_id."""
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.desc(F.round("score", ORDER_DECIMALS)), F.asc("doc_id")]
    top = scores.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "doc_id", "score")


def query_usage(held: DataFrame, requests: DataFrame) -> DataFrame:
    """``(query_text, n_requests, n_documents, unknown_words)`` of every distinct query text.

    ``held`` is a stored table of the distinct ``(term, doc_id)`` pairs of the queries' words.
    Queries with the same known words are counted once, and those with one known word
    take its document frequency, so common single words cost nothing.  The others are counted
    in blocks of documents, without listing what they find.
    """
    texts = requests.dropDuplicates(["request_id"]).where(F.col("query_text").isNotNull())
    texts = texts.groupBy("query_text").agg(F.count(F.lit(1)).alias("n_requests"))
    df = held.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    words = texts.select("query_text", F.explode(F.array_distinct(query_words("query_text"))).alias("term")).join(df, "term", "left")
    known = F.sort_array(F.collect_list(F.when(F.col("df").isNotNull(), F.col("term"))))
    unknown = F.sort_array(F.collect_list(F.when(F.col("df").isNull(), F.col("term"))))
    queries = words.groupBy("query_text").agg(known.alias("known"), unknown.alias("unknown_words"), F.max("df").alias("df"))
    sets = queries.where(F.size("known") > 1).select(F.col("known").alias("words")).distinct()
    counts = query_blocks.match_counts(held, sets).withColumnRenamed("words", "known")
    n_documents = F.coalesce("n", "df", F.lit(0)).cast(T.LongType()).alias("n_documents")
    none = F.array().cast("array<string>")
    return texts.join(queries, "query_text", "left").join(counts, "known", "left").select(
        "query_text", "n_requests", n_documents, F.coalesce("unknown_words", none).alias("unknown_words"))


def batch_search(index: DataFrame, requests: DataFrame, k: int = 10, lowercase: bool = False, in_blocks: bool = False) -> DataFrame:
    """``(request_id, rank, doc_id, score)``: the k best documents of every request.

    Requests are deduplicated by id, then scored once per distinct query text, so
    a query sent by many users costs one scoring.  The index is dealt by document,
    so where the query words are few enough to be broadcast, which adaptive execution
    finds out, every score is complete in its partition.  The top-k is a row_number
    window with a limit, which Spark cuts there before the shuffle, so no query ships
    more than k rows per task.

    That lists every match of a query and a document, which suits a few queries.  For the log
    of a whole service set ``in_blocks``: blocks of documents are then scored at once, and
    only the best ``k`` of each are listed.
    """
    reqs = requests.select("request_id", "query_text").dropDuplicates(["request_id"])
    texts = reqs.select("query_text").where(F.col("query_text").isNotNull()).distinct()
    if in_blocks:
        scores = query_blocks.best_scores(index, texts.select("query_text", query_words("query_text", lowercase).alias("words")), k, ORDER_DECIMALS)
    else:
        words = texts.select("query_text", F.explode(query_words("query_text", lowercase)).alias("term"))
        qtf = words.groupBy("query_text", "term").agg(F.count(F.lit(1)).alias("qtf"))
        scores = (
            index.select("term", "doc_id", "tfidf").repartition("doc_id").join(qtf, "term")
            .groupBy("query_text", "doc_id")
            .agg(F.sum(F.col("qtf") * F.col("tfidf")).alias("score"))
        )
    w = Window.partitionBy("query_text").orderBy(F.desc(F.round("score", ORDER_DECIMALS)), F.asc("doc_id"))
    best = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return reqs.join(best, "query_text").select("request_id", "rank", "doc_id", "score")
