"""Explicit schemas of the raw input tables and a reader that applies them.

Reading with a declared schema keeps the plan independent of whatever a file
footer says and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORPUS_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

CORPUS_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_pos", T.LongType()),
    T.StructField("line", T.StringType()),
])

WIKI_LINES = T.StructType([
    T.StructField("dump_file", T.StringType()),
    T.StructField("line_pos", T.LongType()),
    T.StructField("line", T.StringType()),
])

CASE_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REGRESSION_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("query_text", T.StringType()),
])

SCHEMAS = {
    "corpus_files": CORPUS_FILES,
    "corpus_lines": CORPUS_LINES,
    "wiki_lines": WIKI_LINES,
    "case_lines": CASE_LINES,
    "regression_lines": REGRESSION_LINES,
    "search_requests": SEARCH_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))

