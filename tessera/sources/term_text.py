"""The plain-text layout of term-document tables and keyed lists.

A term-document row is written as ``term#####doc_id<TAB>value``; nothing is
quoted or escaped.  Terms may hold ``#``, tabs and spaces, so a reader splits each
line at its *last* tab, and the key before it at its *last* ``#####``.  Values
are written as Spark's decimal text for a double, which parses back to the same
double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = "#####"
TERM_LINE_PATTERN = r"(?s)^(.*)#####(.*)\t([^\t]*)$"


def term_score_lines(df: DataFrame, value_col: str, key_cols: tuple[str, str] = ("term", "doc_id")) -> DataFrame:
    """One ``line`` per row: key columns joined by ``#####``, a tab, the value as text."""
    first, second = key_cols
    return df.select(
        F.concat(
            F.col(first), F.lit(KEY_SEPARATOR), F.col(second).cast("string"),
            F.lit("\t"), F.col(value_col).cast("string"),
        ).alias("line")
    )


def keyed_lines(df: DataFrame, key_col: str, value: Column) -> DataFrame:
    """One ``line`` per row: key, a tab, a value expression already rendered as text."""
    return df.select(F.concat(F.col(key_col).cast("string"), F.lit("\t"), value).alias("line"))


def write_lines(lines: DataFrame, path: str, order_by: list | None = None, replace: bool = False) -> None:
    """Write a one-column ``line`` table as plain text files; an existing folder is replaced only when asked."""
    out = lines.orderBy(*order_by) if order_by else lines
    out.select("line").write.mode("overwrite" if replace else "errorifexists").text(path)


def write_term_scores(df: DataFrame, path: str, value_col: str, replace: bool = False) -> None:
    """Write ``(term, doc_id, value)`` rows in the ``term#####doc<TAB>value`` layout."""
    write_lines(term_score_lines(df, value_col), path, replace=replace)


def parse_term_score_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split text lines into ``(term, doc_id, value)`` rows and rejected lines.

    A line is rejected when it lacks a tab, lacks ``#####`` before its last tab,
    or its value is not a number.
    """
    parts = lines.select(
        "line",
        F.regexp_extract("line", TERM_LINE_PATTERN, 1).alias("term"),
        F.regexp_extract("line", TERM_LINE_PATTERN, 2).alias("doc_id"),
        F.regexp_extract("line", TERM_LINE_PATTERN, 3).alias("value_text"),
        F.col("line").rlike(TERM_LINE_PATTERN).alias("shaped"),
    ).withColumn("value", F.expr("try_cast(value_text AS DOUBLE)"))
    ok = F.col("shaped") & F.col("value").isNotNull()
    rows = parts.where(ok).select("term", "doc_id", "value")
    rejects = parts.where(~ok).select(
        "line", F.when(~F.col("shaped"), F.lit("layout")).otherwise(F.lit("value")).alias("reason")
    )
    return rows, rejects


def read_term_scores(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reload a stored term-document text output: ``(rows, rejected_lines)``."""
    lines = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
    return parse_term_score_lines(lines.select(F.col("value").alias("line")))
