"""Term counts per document kept current while corpus lines arrive.

A line delivered again with the same ``file_path`` and ``line_pos`` is dropped by
streaming deduplication, whose keys live in the checkpointed state, so it counts
once however late it comes.  Each micro-batch of new lines is tokenised and
counted, and its counts are stored beside the earlier ones as a run of their own; readers
add the runs up, and runs are merged now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.text import doc_word_count
from tessera.session import output_path
from tessera.sources.corpus import doc_id_of
from tessera.streaming.common import MergingStore, run_available, stream_table

# Lines are taken in micro-batches of about this many bytes of files, which bounds the memory of counting them.
BATCH_BYTES = 256 << 20

COUNT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("n", T.LongType()),
])


def new_lines(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The stream of corpus lines, each ``(file_path, line_pos)`` once."""
    return stream_table(spark, folder, "corpus_lines", max_files, BATCH_BYTES).dropDuplicates(["file_path", "line_pos"])


def batch_counts(lines: DataFrame) -> DataFrame:
    """Term counts of a batch of distinct lines."""
    return doc_word_count(lines.select(doc_id_of("file_path").alias("doc_id"), "line_pos", "line"))


def added_up(counts: DataFrame) -> DataFrame:
    """One row per term and document, with the sum of its counts."""
    return counts.groupBy("term", "doc_id").agg(F.sum("n").cast(T.LongType()).alias("n"))


def count_store(spark: SparkSession, root: str) -> MergingStore:
    """Current ``(term, doc_id, n)``, as sorted runs of counts that add up."""
    return MergingStore(spark, root, COUNT_SCHEMA, added_up, key=["term", "doc_id"])


def run_doc_word_count(spark: SparkSession, folder: str, state_dir: str, max_files: int | None = None) -> MergingStore:
    counts = count_store(spark, f"{state_dir}/counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.write(batch_counts(batch), batch_id)

    run_available(new_lines(spark, folder, max_files), f"{state_dir}/checkpoint", handle)
    return counts


def streaming_doc_word_count_job(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Counts over every line read so far; a rerun with the same ``state_dir`` reads only new lines."""
    return run_doc_word_count(spark, folder, state_dir or output_path(spark, "stream-counts")).read()
