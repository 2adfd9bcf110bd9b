"""Corpus readers: documents and their lines.

A corpus is a folder listing (``file_path``, ...) plus one row per line
(``file_path``, ``line_pos``, ``line``).  A document is a file; its id is the base
name of its path.  Delivered lines may repeat: rows equal in ``file_path`` and
``line_pos`` are one line.  Empty files have no lines but still are documents, so
they must count in the corpus size; they appear as one row with a null
``line_pos`` and an empty line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def doc_id_of(path: Column | str) -> Column:
    """Base name of a path: the text after its last ``/``, verbatim."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


#: Neighbouring lines of a document that one task reads.
PART_LINES = 1000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each delivered line once.

    Repeats share ``file_path`` and ``line_pos`` and are identical in every
    column, so a distinct over the three columns keeps one of each; it runs as a
    hash aggregation within the partitions of one exchange.  Runs of PART_LINES lines
    stay together there, so counts per document shrink before they are shuffled,
    and still no document is left to one task.
    """
    spark = lines.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # The exchange serves the distinct, as repeats share their part, and keeps the
    # tokenising that follows spread over many tasks.
    part = F.floor(F.col("line_pos") / PART_LINES).alias("part")
    parts = lines.select("file_path", part, "line_pos", "line").repartition(partitions, "file_path", "part")
    return parts.distinct().select("file_path", "line_pos", "line")


def corpus_paths(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct document path, from the listing and from the lines."""
    return files.select("file_path").union(lines.select("file_path")).distinct()


def read_corpus(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Documents with their lines: ``(doc_id, line_pos, line)``.

    One row per distinct line; a file without lines gives one row with
    ``line_pos`` null and ``line`` empty.  The listing's other columns play no part.
    """
    with_lines = distinct_lines(lines).select(
        doc_id_of("file_path").alias("doc_id"), "line_pos", "line"
    )
    # Partial aggregation shrinks the line side to its distinct paths before the
    # anti join shuffles it.
    line_paths = lines.select("file_path").distinct()
    empty = (
        files.select("file_path").distinct()
        .join(line_paths, "file_path", "left_anti")
        .select(
            doc_id_of("file_path").alias("doc_id"),
            F.lit(None).cast(T.LongType()).alias("line_pos"),
            F.lit("").alias("line"),
        )
    )
    return with_lines.unionByName(empty)


def corpus_from_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A corpus given as one row per document with its whole text.

    Lines are the pieces between line feeds; ``line_pos`` is the 0-based line
    number.  A null text is an empty document.
    """
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.posexplode_outer(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)).alias("line_pos", "line"),
    ).select("doc_id", F.col("line_pos").cast(T.LongType()).alias("line_pos"), "line")
