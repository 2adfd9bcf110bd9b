"""End-to-end text retrieval jobs over a folder holding ``corpus_files`` and ``corpus_lines``.

Each job takes the session and the folder of tables and returns its result as a
DataFrame.  Jobs whose product is a stored output also write it: to ``out_dir``
when given, else to a fresh folder from :func:`tessera.session.output_path`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import postings, related, sketches, text
from tessera.plans.common import log, store_table
from tessera.session import output_path
from tessera.sources import term_text
from tessera.sources.corpus import corpus_from_documents, doc_id_of, read_corpus
from tessera.sources.tables import read_table
from tessera.sources.text_files import list_files, read_lines

# The query the single-query search jobs answer when none is given: a repeated
# word, a punctuation term and a capitalised word that matches nothing.
DEFAULT_QUERY = "tha ond tha , Tha"
# The query answered from the index's text files when none is given.
LAYOUT_QUERY = "tha ond ond"
# The query of the search over the shared documents table.
DOCUMENTS_QUERY = "the que für für"


def load_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(read_table(spark, folder, "corpus_files"), read_table(spark, folder, "corpus_lines"))


def load_corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    return text.corpus_size(read_table(spark, folder, "corpus_files"), read_table(spark, folder, "corpus_lines"))


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """The TF-IDF index of the whole corpus for searches that read a few words of it, N counted before anything is filtered."""
    return text.tfidf_index(load_corpus(spark, folder), load_corpus_size(spark, folder))


def weighted_counts(counts: DataFrame, n_docs: DataFrame, out: str) -> DataFrame:
    """The index of stored term counts, with the idf table stored under ``out``.

    Both sides of the join are then read from storage.  Spark can split a skewed join of
    such tables, but not one with an aggregate, so a term that most documents hold is
    weighted by many tasks.
    """
    tf = text.term_frequency(counts)
    return text.tfidf(tf, store_table(text.idf(tf, n_docs), f"{out}/idf"))


def whole_index(corpus: DataFrame, n_docs: DataFrame, out: str) -> DataFrame:
    """The index of every term of ``corpus``, with its counts and idf stored under ``out``.

    Counts are stored in order within each task's part: neighbours share most of their
    text, so whatever shuffles them later moves fewer bytes.
    """
    counts = text.doc_word_count(corpus).sortWithinPartitions("term", "doc_id")
    return weighted_counts(store_table(counts, f"{out}/counts"), n_docs, out)


def build_whole_index(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Like :func:`build_index`, for jobs that use all terms."""
    return whole_index(load_corpus(spark, folder), load_corpus_size(spark, folder), out)


def read_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and their lines, empty files as one row with a null position."""
    return load_corpus(spark, folder)


def tokenize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line: doc_id, line_pos, token_no, term."""
    return text.tokenize(load_corpus(spark, folder))


def corpus_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """The number of documents, empty files included."""
    return load_corpus_size(spark, folder)


def doc_word_count_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Term counts per document, stored and written as ``term#####doc<TAB>n`` lines.

    Rerunning with the same ``out_dir`` replaces that folder's outputs.
    """
    out = out_dir or output_path(spark, "doc-word-count")
    counts = store_table(text.doc_word_count(load_corpus(spark, folder)), f"{out}/table", replace=True)
    term_text.write_term_scores(counts, f"{out}/text", "n", replace=True)
    return counts


def term_frequency_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Log term frequencies, stored and written as ``term#####doc<TAB>tf`` lines."""
    out = out_dir or output_path(spark, "term-frequency")
    tf = text.term_frequency(text.doc_word_count(load_corpus(spark, folder)))
    tf = store_table(tf, f"{out}/table")
    term_text.write_term_scores(tf, f"{out}/text", "tf")
    return tf


def document_frequency_idf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and integer-division idf of every term."""
    tf = text.term_frequency(text.doc_word_count(load_corpus(spark, folder)))
    return text.idf(tf, load_corpus_size(spark, folder))


def store_index(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Build the index, store it as a table sorted by term and return the stored copy.

    Sorting by term clusters each term's rows into few row groups, so a search
    that filters on its words reads little of the stored index.  The range bounds
    are drawn on (term, doc_id), so a term held by most documents is split over
    several tasks instead of landing in one.
    """
    return store_sorted(build_whole_index(spark, folder, out_dir), f"{out_dir}/index")


def store_sorted(index: DataFrame, path: str) -> DataFrame:
    """Store an index in (term, doc_id) order."""
    return store_table(index.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id"), path)


def tfidf_index_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The TF-IDF index, stored as a table and written as ``term#####doc<TAB>tfidf`` lines."""
    out = out_dir or output_path(spark, "tfidf-index")
    index = store_index(spark, folder, out)
    term_text.write_term_scores(index, f"{out}/text", "tfidf")
    return index


def inverted_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posting lists with document frequency per term."""
    return text.inverted_index(text.term_frequency(text.doc_word_count(load_corpus(spark, folder))))


def document_token_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, tokens and distinct terms per document."""
    return text.document_token_totals(load_corpus(spark, folder))


def top_terms_by_df_job(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k terms held by the most documents."""
    return text.top_terms_by_df(document_frequency_idf_job(spark, folder), k)


def keyword_search_job(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY,
                       out_dir: str | None = None) -> DataFrame:
    """Score documents for one query and write ``doc_id<TAB>score`` lines in doc_id order."""
    out = out_dir or output_path(spark, "keyword-search")
    return store_scores(text.keyword_search(build_index(spark, folder), query), out)


def store_scores(scores: DataFrame, out: str) -> DataFrame:
    """Store search scores as a table and as ``doc_id<TAB>score`` lines in doc_id order."""
    stored = store_table(scores, f"{out}/table")
    term_text.write_lines(term_text.keyed_lines(stored.orderBy("doc_id"), "doc_id", F.col("score").cast("string")), f"{out}/text")
    return stored


def text_layout_search_job(spark: SparkSession, folder: str, query: str = LAYOUT_QUERY,
                           out_dir: str | None = None) -> DataFrame:
    """Write the index as ``term#####doc<TAB>tfidf`` lines and answer the query from those files alone."""
    out = out_dir or output_path(spark, "text-layout-search")
    term_text.write_term_scores(build_whole_index(spark, folder, f"{out}/tables"), f"{out}/index", "tfidf")
    index, _ = term_text.read_term_scores(spark, f"{out}/index")
    return store_scores(text.keyword_search(index.withColumnRenamed("value", "tfidf"), query), out)


def document_keywords_job(spark: SparkSession, folder: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The k terms that characterise each document best, stored as a table."""
    out = out_dir or output_path(spark, "document-keywords")
    return store_table(text.document_keywords(build_whole_index(spark, folder, out), k), f"{out}/keywords")


def related_documents_job(spark: SparkSession, folder: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The k documents most like each document, stored as a table."""
    out = out_dir or output_path(spark, "related-documents")
    index = build_whole_index(spark, folder, out)
    shared = spark.read.parquet(f"{out}/idf").where(F.col("df") > 1).select("term", F.monotonically_increasing_id().alias("term_no"))
    vectors = related.document_vectors(index, store_table(shared, f"{out}/shared_terms"))
    return store_table(related.related_documents(store_table(vectors, f"{out}/vectors"), k), f"{out}/related")


def raw_folder_index_job(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The TF-IDF index of a folder of text files, stored as a table and written as text lines.

    Every file is a document, also an empty one, except names that begin with a dot or an underscore.
    """
    out = out_dir or output_path(spark, "folder-index")
    visible = ~F.col("doc_id").rlike(r"\A[._]")
    names = list_files(spark, path).select(F.col("file_name").alias("doc_id")).where(visible)
    lines = read_lines(spark, path).select(doc_id_of("file_path").alias("doc_id"), "line").where(visible)
    index = store_sorted(whole_index(lines, text.corpus_size_of_docs(names), out), f"{out}/index")
    term_text.write_term_scores(index, f"{out}/text", "tfidf")
    return index


def match_query_job(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Index entries touched by the query, with each word's count in the query."""
    return text.match_query(build_index(spark, folder), query)


def top_k_search_job(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """The k best documents for one query."""
    return text.top_k(text.keyword_search(build_index(spark, folder), query), k)


def case_insensitive_search_job(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Keyword search with the query lower-cased first."""
    return text.keyword_search(build_index(spark, folder), query, lowercase=True)


def batch_keyword_search_job(spark: SparkSession, folder: str, k: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """Answer every logged request once with its k best documents, stored as a table.

    Only index rows of words that some request holds can score, so the index is
    built for those words alone.  N always counts the whole corpus.
    """
    out = out_dir or output_path(spark, "batch-search")
    requests = read_table(spark, folder, "search_requests")
    words = store_table(text.request_terms(requests), f"{out}/request_terms")
    index = text.tfidf_index(load_corpus(spark, folder), load_corpus_size(spark, folder), only_terms=words)
    return store_table(text.batch_search(index, requests, k, in_blocks=True), f"{out}/answers")


def search_log_report_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What users ask, how often, how many documents it finds, and which of its words no document holds, stored as a table."""
    out = out_dir or output_path(spark, "search-log")
    requests = read_table(spark, folder, "search_requests")
    words = store_table(text.request_terms(requests), f"{out}/request_terms")
    held = text.terms(load_corpus(spark, folder)).join(words, "term", "left_semi").distinct()
    return store_table(text.query_usage(store_table(held, f"{out}/held"), requests), f"{out}/report")


def write_term_scores_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the index in the text layout to a fresh folder and return the written lines."""
    out = out_dir or output_path(spark, "term-scores")
    term_text.write_term_scores(build_whole_index(spark, folder, f"{out}/tables"), f"{out}/text", "tfidf")
    return spark.read.text(f"{out}/text").select(F.col("value").alias("line"))


def read_term_scores_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the index as text, read it back, report rejected lines, return the rows."""
    out = out_dir or output_path(spark, "term-scores")
    term_text.write_term_scores(build_whole_index(spark, folder, f"{out}/tables"), f"{out}/text", "tfidf")
    rows, rejects = term_text.read_term_scores(spark, f"{out}/text")
    n_rejected = rejects.count()
    log.warning("read_term_scores: %d rejected lines in %s", n_rejected, out)
    return rows


def search_stored_index_job(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY,
                            out_dir: str | None = None) -> DataFrame:
    """Store the index once, then answer the query from the stored copy alone."""
    out = out_dir or output_path(spark, "stored-index")
    store_index(spark, folder, out)
    return search_stored(spark, f"{out}/index", query)


def blocked_search_job(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, k: int = 10,
                       out_dir: str | None = None) -> DataFrame:
    """Store the index in blocks, then answer with the k best documents from the blocks that can hold them."""
    out = out_dir or output_path(spark, "blocked-index")
    postings.store_blocks(store_table(build_whole_index(spark, folder, out), f"{out}/index"), f"{out}/blocks")
    return postings.best_documents(spark, f"{out}/blocks", query, k)


def search_stored(spark: SparkSession, index_path: str, query: str, lowercase: bool = False) -> DataFrame:
    """Keyword search over an index stored by :func:`store_index`; the corpus is not read."""
    return text.keyword_search(spark.read.parquet(index_path), query, lowercase)


def vocabulary_size_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct terms, from one sketch pass over the tokens."""
    return sketches.distinct_estimate(text.terms(load_corpus(spark, folder)), "term", "n_terms_estimate")


def frequent_terms_approx_job(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    """Terms held by about ``share`` of the documents or more, with their estimated document counts."""
    return sketches.frequent_terms(text.document_slices(load_corpus(spark, folder)), load_corpus_size(spark, folder), share)


def documents_index(docs: DataFrame) -> DataFrame:
    """TF-IDF index of a table holding one document per row (``doc_id``, ``text``)."""
    corpus = corpus_from_documents(docs)
    return text.tfidf_index(corpus, text.corpus_size_of_docs(docs.select("doc_id")))


def documents_keyword_search(docs: DataFrame, query: str = DOCUMENTS_QUERY) -> DataFrame:
    """Keyword search over a table holding one document per row."""
    return text.keyword_search(documents_index(docs), query)


def documents_keyword_search_job(spark: SparkSession, folder: str, query: str = DOCUMENTS_QUERY) -> DataFrame:
    """Keyword search over the ``documents`` table, one document per row."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return documents_keyword_search(docs, query)
