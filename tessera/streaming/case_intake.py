"""Filing lines parsed into case records as they arrive, with a quarantine of rejected lines.

Parsing is stateless, so each micro-batch is classified on its own; accepted
records and rejected lines are stored per batch, once.  The records seen so far
equal the batch reader's records over the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import output_path
from tessera.sources.case_csv import case_records, case_rejects, classify_case_lines
from tessera.streaming.common import BatchStore, run_available, stream_table

RECORD_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("wage", T.DoubleType()),
    T.StructField("state", T.StringType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def run_case_intake(spark: SparkSession, folder: str, state_dir: str,
                    max_files: int | None = None) -> tuple[BatchStore, BatchStore]:
    """Process the ``case_lines`` that have arrived; returns the record and quarantine stores."""
    records = BatchStore(spark, f"{state_dir}/records", RECORD_SCHEMA)
    rejects = BatchStore(spark, f"{state_dir}/quarantine", REJECT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_case_lines(batch).persist()
        records.write(case_records(classified), batch_id)
        rejects.write(case_rejects(classified), batch_id)
        classified.unpersist()

    run_available(stream_table(spark, folder, "case_lines", max_files), f"{state_dir}/checkpoint", handle)
    return records, rejects


def streaming_case_intake_job(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Records parsed so far; a rerun with the same ``state_dir`` only reads new lines."""
    records, _ = run_case_intake(spark, folder, state_dir or output_path(spark, "case-intake"))
    return records.read()
