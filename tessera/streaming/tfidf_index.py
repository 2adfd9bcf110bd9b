"""A stored TF-IDF index kept consistent with a corpus whose files and lines arrive over time.

Listing rows and lines are read as one deduplicated stream.  What is stored are the
term counts and the document paths, both as runs, to which a micro-batch adds its own.  Every new document changes N, and so possibly the weight of
every term; weights are therefore applied when the index is read, from the stored
counts and without reading any text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.common import store_table
from tessera.plans.text_jobs import weighted_counts
from tessera.session import output_path, scratch_path
from tessera.streaming import doc_word_count
from tessera.streaming.common import MergingStore, run_available, stream_table
from tessera.streaming.doc_word_count import batch_counts, count_store

PATH_SCHEMA = T.StructType([T.StructField("file_path", T.StringType())])


def corpus_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Listing rows (with null position) and lines as one stream, each key once."""
    files = stream_table(spark, folder, "corpus_files", max_files, doc_word_count.BATCH_BYTES).select(
        "file_path", F.lit(None).cast(T.LongType()).alias("line_pos"), F.lit(None).cast(T.StringType()).alias("line"))
    lines = stream_table(spark, folder, "corpus_lines", max_files, doc_word_count.BATCH_BYTES).select("file_path", "line_pos", "line")
    return files.unionByName(lines).dropDuplicates(["file_path", "line_pos"])


def run_tfidf_index(spark: SparkSession, folder: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Fold in what has arrived and return the current index ``(term, doc_id, tfidf)``."""
    counts = count_store(spark, f"{state_dir}/counts")
    paths = MergingStore(spark, f"{state_dir}/paths", PATH_SCHEMA, DataFrame.distinct)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        counts.write(batch_counts(rows.where(F.col("line_pos").isNotNull())), batch_id)
        paths.write(rows.select("file_path").distinct(), batch_id)
        rows.unpersist()

    run_available(corpus_stream(spark, folder, max_files), f"{state_dir}/checkpoint", handle)
    n_docs = paths.read().agg(F.count(F.lit(1)).alias("n_docs"))
    out = scratch_path(spark, "stream-index")
    return weighted_counts(store_table(counts.read(), f"{out}/counts"), n_docs, out)


def streaming_tfidf_index_job(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """The current index; a rerun with the same ``state_dir`` folds in only what is new."""
    return run_tfidf_index(spark, folder, state_dir or output_path(spark, "stream-index"))
