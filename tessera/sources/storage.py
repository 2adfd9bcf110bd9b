"""Checks on stored outputs, through the file system Spark itself uses.

Outputs that a later run may resume from are written as *attempts*:
``<root>/attempt=<id>``, each committed by Spark's success marker.  A rerun uses
a committed attempt instead of writing again, and a new attempt never touches
the folder of an earlier one, so nothing written before is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders matching ``pattern``."""
    p, fs = _fs(spark, pattern)
    return [str(s.getPath().toString()) for s in (fs.globStatus(p) or [])]


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold Spark's success marker, sorted."""
    return sorted(p.rsplit("/", 1)[0] for p in matching(spark, f"{pattern}/_SUCCESS"))


def committed_attempt(spark: SparkSession, root: str) -> str | None:
    """The committed attempt under ``root``, if any."""
    found = committed(spark, f"{root}/attempt=*")
    return found[0] if found else None


def new_attempt(root: str) -> str:
    """A fresh attempt folder under ``root``."""
    return f"{root}/attempt={uuid.uuid4().hex}"
