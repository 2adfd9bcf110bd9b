"""Wiki dump reader: one page per line, blank lines between pages.

A line is blank when it holds no character above U+0020.  Non-blank lines are
pages ``<title>T</title> <text ...>body</text>``; those lacking either element are
malformed and set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import WIKI_LINES

# Leftmost, shortest title and text elements; '.' does not cross line breaks.
TITLE_PATTERN = r"<title>(.+?)</title>"
BODY_PATTERN = r"<text(.+?)</text>"
# Characters up to U+0020 stripped from both ends of a title.
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"
NON_BLANK_PATTERN = r"[^\x00-\x20]"


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that hold nothing above U+0020."""
    return lines.where(F.col("line").rlike(NON_BLANK_PATTERN))


def read_wiki_dump(lines: DataFrame) -> DataFrame:
    """``(dump_file, line_pos, line)`` for every non-blank dump line; repeats at other offsets are kept."""
    return non_blank_lines(lines.select(*WIKI_LINES.fieldNames()))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``title``, ``body`` and ``reason`` (null for well-formed pages)."""
    nb = non_blank_lines(lines.select(*WIKI_LINES.fieldNames()))
    has_title = F.col("line").rlike(TITLE_PATTERN)
    has_body = F.col("line").rlike(BODY_PATTERN)
    return nb.select(
        "dump_file", "line_pos", "line",
        F.regexp_replace(F.regexp_extract("line", TITLE_PATTERN, 1), EDGE_CONTROL_PATTERN, "").alias("title"),
        F.regexp_extract("line", BODY_PATTERN, 1).alias("body"),
        F.when(~has_title, F.lit("no_title")).when(~has_body, F.lit("no_body")).alias("reason"),
    )


def parse_pages(lines: DataFrame) -> DataFrame:
    """``(dump_file, line_pos, title, body)`` for every well-formed page line."""
    return classified_lines(lines).where(F.col("reason").isNull()).select("dump_file", "line_pos", "title", "body")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``(dump_file, line_pos, line, reason)`` for non-blank lines that are not pages."""
    return classified_lines(lines).where(F.col("reason").isNotNull()).select("dump_file", "line_pos", "line", "reason")
