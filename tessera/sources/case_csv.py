"""Filing-disclosure CSV lines parsed into case records.

Header lines (any line starting with ``CASE_STATUS``) and empty lines are
skipped.  A line is rejected with reason ``fields`` when it does not have
exactly ten well-quoted fields, else with reason ``wage`` when its prevailing
wage is not a decimal number.  Accepted values stay verbatim: case and spaces
count and ``NA`` is an ordinary occupation or state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.csv import fields_of, line_pattern, unquote
from tessera.sources.tables import CASE_LINES

N_FIELDS = 10
HEADER_PREFIX = "CASE_STATUS"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# 1-based positions of the fields the records keep.
STATUS, EMPLOYER, OCCUPATION, WAGE, STATE, CASE_NUMBER = 1, 2, 3, 6, 9, 10

RECORD_COLUMNS = ["source_file", "line_no", "case_number", "status", "occupation", "wage", "state"]


def classify_case_lines(lines: DataFrame) -> DataFrame:
    """Non-skipped lines with their field values and a ``reason`` that is null when accepted."""
    base = lines.select(*CASE_LINES.fieldNames()).where(
        ~F.col("line").startswith(HEADER_PREFIX) & (F.col("line") != "")
    )
    shaped = F.col("line").rlike(line_pattern(N_FIELDS))
    values = F.when(shaped, F.transform(fields_of(F.col("line")), unquote))
    parsed = base.select("source_file", "line_no", "line", values.alias("v"))

    def field(k: int):
        return F.col("v")[k - 1]

    return parsed.select(
        "source_file", "line_no", "line",
        field(CASE_NUMBER).alias("case_number"),
        field(STATUS).alias("status"),
        field(OCCUPATION).alias("occupation"),
        F.when(field(WAGE).rlike(DECIMAL_PATTERN), field(WAGE)).cast("double").alias("wage"),
        field(STATE).alias("state"),
        field(EMPLOYER).alias("employer"),
        F.when(F.col("v").isNull(), F.lit("fields"))
        .when(~field(WAGE).rlike(DECIMAL_PATTERN), F.lit("wage")).alias("reason"),
    )


def case_records(classified: DataFrame, *further: str) -> DataFrame:
    """Accepted lines as ``(source_file, line_no, case_number, status, occupation, wage, state)`` and ``further`` columns."""
    return classified.where(F.col("reason").isNull()).select(*RECORD_COLUMNS, *further)


def case_rejects(classified: DataFrame) -> DataFrame:
    """Rejected lines as ``(source_file, line_no, line, reason)``."""
    return classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def read_case_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into accepted records and the quarantine."""
    classified = classify_case_lines(lines)
    return case_records(classified), case_rejects(classified)
