"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import committed_attempt, new_attempt

log = logging.getLogger("tessera")


def store_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Later steps read the stored copy, so the work behind ``df`` runs once and the
    lineage is cut at a durable, shared location.  An existing folder is an
    error unless ``replace`` asks for the output to be replaced.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_once(spark: SparkSession, path: str, build) -> DataFrame:
    """The table an earlier run committed under ``path``, else ``build()`` stored there now.

    A run that stopped while writing leaves an attempt that is ignored.
    """
    found = committed_attempt(spark, path)
    return spark.read.parquet(found) if found else store_table(build(), new_attempt(path))


def fingerprint(rows: DataFrame) -> str:
    """A mark of the content of a table, the same for any order and partitioning of its rows."""
    one, two = (F.sum(F.xxhash64(*rows.columns, F.lit(seed)).cast("decimal(20,0)")) for seed in (1, 2))
    return ":".join(map(str, rows.agg(F.count(F.lit(1)), one, two).first()))


def bind_output(spark: SparkSession, out: str, source: str, rows: DataFrame) -> None:
    """Tie the output folder ``out`` to the input it was begun with, by its path and its ``rows``; refuse any other."""
    mark = fingerprint(rows)
    began = stored_once(spark, f"{out}/input", lambda: spark.createDataFrame([(source, mark)], "source string, mark string"))
    known, content = began.select("source", "mark").first()
    if known != source:
        raise ValueError(f"{out} holds results of {known}; name another folder for {source}")
    if content != mark:
        raise ValueError(f"{source} has changed since {out} was begun; name another folder for its new content")
