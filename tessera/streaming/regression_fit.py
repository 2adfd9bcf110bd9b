"""Least-squares fits kept current while numeric lines arrive.

A file's width is decided over all of its lines.  Each micro-batch stores, per file
and field count, the tally of non-empty lines and the triangular factor of its
all-numeric lines.  At read time the width of each file is chosen from the summed
tallies, and the factors of that width go to the same solver as in the batch job.
Lines with a non-numeric field, and lines that differ from the width their file has so
far, go to the quarantine as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import regression
from tessera.session import output_path
from tessera.sources.numeric_csv import DECIMAL_PATTERN
from tessera.streaming.common import BatchStore, run_available, stream_table

TALLY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("nf", T.IntegerType()),
    T.StructField("n", T.LongType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _parsed(batch: DataFrame) -> DataFrame:
    fields = F.transform(F.split("line", ",", -1), lambda f: F.trim(f))
    return batch.select("file_name", "line_no", "line", fields.alias("fields")).select(
        "*", F.size("fields").alias("nf"),
        F.forall("fields", lambda f: f.rlike(DECIMAL_PATTERN)).alias("numeric"),
    )


def file_widths(tallies: BatchStore) -> DataFrame:
    """``(file_name, width)``: the most common field count of each file over all lines so far."""
    counts = tallies.read().groupBy("file_name", "nf").agg(F.sum("n").alias("n"))
    return counts.groupBy("file_name").agg(F.max_by("nf", F.struct("n", "nf")).alias("width"))


def run_regression_fit(spark: SparkSession, folder: str, state_dir: str,
                       max_files: int | None = None) -> tuple[BatchStore, BatchStore, BatchStore]:
    tallies = BatchStore(spark, f"{state_dir}/tallies", TALLY_SCHEMA)
    factors = BatchStore(spark, f"{state_dir}/factors", regression.FACTOR_SCHEMA)
    rejects = BatchStore(spark, f"{state_dir}/quarantine", REJECT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch).persist()
        tallies.write(parsed.where(F.col("line") != "").groupBy("file_name", "nf")
                      .agg(F.count(F.lit(1)).alias("n")).select(
                          "file_name", F.col("nf").cast(T.IntegerType()), "n"), batch_id)
        numeric = parsed.where(F.col("numeric") & (F.col("line") != ""))
        values = F.transform("fields", lambda f: f.try_cast("double"))
        factors.write(regression.row_factors(numeric.select(
            "file_name", F.element_at(values, 1).alias("y"), F.slice(values, 2, F.size(values) - 1).alias("x"))), batch_id)
        judged = parsed.join(file_widths(tallies), "file_name", "left")
        wrong = ~F.col("numeric") | (F.col("line") == "") | (F.col("nf") != F.col("width"))
        rejects.write(judged.where(wrong).select("file_name", "line_no", "line"), batch_id)
        parsed.unpersist()

    run_available(stream_table(spark, folder, "regression_lines", max_files), f"{state_dir}/checkpoint", handle)
    return tallies, factors, rejects


def streaming_regression_fit_job(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Coefficients of every non-singular dataset over the lines read so far."""
    tallies, factors, _ = run_regression_fit(spark, folder, state_dir or output_path(spark, "stream-regression"))
    return regression.coefficient_rows(regression.solve_fits(factors.read(), file_widths(tallies)))
