"""Helpers shared by the corpus operators: stored intermediate tables, cached word codes, row-wise Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.session import scratch_path

#: Characters that separate words; everything else belongs to a word.
BLANK = r"[\x20\x09-\x0D]"
#: Bytes of result texts that a task holds before it hands them on.
HELD_BYTES = 16 << 20


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    The written table cuts the lineage: later steps read it instead of computing
    it again, also after executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WordCodes(dict):
    """64-bit code of each word (bytes), computed once per distinct word.

    At ``limit`` words the cache starts anew and takes over what is still used from
    the one before, so its memory does not follow the vocabulary.
    """

    def __init__(self, code: Callable = xxhash.xxh3_64_intdigest, limit: int = 100_000):
        super().__init__()
        self.code, self.limit, self.older = code, limit, {}

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.pop(word, None)
        if value is None:
            value = self.code(word)
        self[word] = value
        return value


def text_bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns))


def map_rows(
    df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, size: int = 2000, text: int | None = None
) -> DataFrame:
    """Apply a generator over the rows of each partition, moving data in Arrow batches.

    ``rows`` gets the partition's rows as tuples and yields tuples of ``schema``.  At
    most ``size`` result rows are held at once; where they carry texts, ``text`` is the
    place of that column, and no more than about HELD_BYTES of them wait either.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), target)], schema=target)

        held: list[tuple] = []
        waiting = 0
        for row in rows(_values(batches)):
            held.append(row)
            if text is not None:
                waiting += len(row[text] or b"")
            if len(held) >= size or waiting >= HELD_BYTES:
                yield packed(held)
                held, waiting = [], 0
        if held:
            yield packed(held)

    return df.mapInArrow(run, schema)


def map_arrays(df: DataFrame, arrays: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, size: int = 50_000) -> DataFrame:
    """Like :func:`map_rows`, for many small result rows: ``arrays`` yields columns of equal length."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*held), target)], schema=target)

        held, n = [], 0
        for columns in arrays(_values(batches)):
            held.append(columns)
            n += len(columns[0])
            if n >= size:
                yield packed(held)
                held, n = [], 0
        if held:
            yield packed(held)

    return df.mapInArrow(run, schema)


def word_count(text) -> F.Column:
    """Number of words of a text column; 0 for null, all in generated code but the split itself."""
    return F.coalesce(F.size(F.array_remove(F.split(text, BLANK + "+"), "")), F.lit(0)).cast("bigint")
