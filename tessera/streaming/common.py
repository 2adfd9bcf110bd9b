"""Shared pieces of the streaming jobs: sources, a once-per-batch store, and the run loop.

Every job reads a table folder as a file stream, keeps its offsets and state
in a checkpoint folder, and writes what each micro-batch produces through
:class:`BatchStore`.  A micro-batch that is replayed after a crash writes
nothing twice: the store skips a batch that already has a committed attempt,
and readers only see committed attempts.  Runs use ``availableNow``, so a job
processes what has arrived and stops; the next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.storage import committed, is_directory, new_attempt, path_exists
from tessera.sources.tables import SCHEMAS

__all__ = ["BatchStore", "MergingStore", "path_exists", "run_available", "stream_table"]

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Stored rows that a task combines when runs are merged or read, which bounds its memory whatever the store holds.
MERGED_ROWS = 250_000


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """A file stream over ``<folder>/<name>.parquet``, a file or a folder of part files.

    A micro-batch takes at most ``max_files`` files or, when those are not given, about
    ``max_bytes`` of them; a larger file is taken alone.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


class BatchStore:
    """Parquet output kept per micro-batch: ``root/batch=<id>/attempt=<uuid>``.

    ``write`` stores a batch's rows unless that batch already has a committed
    attempt (one with Spark's success marker); ``read`` returns the rows of all
    committed attempts.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _committed(self, pattern: str) -> list[str]:
        return committed(self.spark, f"{self.root}/{pattern}")

    def has(self, batch_id: int) -> bool:
        return bool(self._committed(f"batch={batch_id}/attempt=*"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            return
        df.write.parquet(new_attempt(f"{self.root}/batch={batch_id}"))

    @staticmethod
    def _batch_of(path: str) -> int:
        return int(path.split("batch=")[1].split("/")[0])

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of every committed batch, or only of batches numbered below ``before``."""
        paths = self._committed("batch=*/attempt=*")
        if before is not None:
            paths = [p for p in paths if self._batch_of(p) < before]
        return self._load(paths)


class MergingStore(BatchStore):
    """Rows kept as sorted runs that are merged now and then: ``root/run=<first>-<last>/attempt=<uuid>``.

    Every micro-batch appends a run of its own rows, so it writes in proportion to
    itself, whatever the store holds.  After each ``fan_in`` batches their runs are merged
    into one, after ``fan_in`` squared those of all of them, and so on: a row is rewritten
    a few times in the life of the store, and a reader opens fewer than ``fan_in`` runs of
    each size.  ``merge`` combines rows of the same ``key`` (by default, equal rows); merged
    runs take the place of those they cover, which stay on disk.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], fan_in: int = 8,
                 key: list[str] | None = None):
        super().__init__(spark, root, schema)
        self.merge, self.fan_in, self.key = merge, fan_in, key or schema.names

    def runs(self, last: int | None = None) -> dict[tuple[int, int], str]:
        """Folders of the runs in use by first and last batch, up to batch ``last`` when given."""
        found: dict[tuple[int, int], str] = {}
        for path in self._committed("run=*/attempt=*"):
            first, end = map(int, path.split("run=")[1].split("/")[0].split("-"))
            if last is None or end <= last:
                found.setdefault((first, end), path)
        covered = lambda a, b: any(x <= a and b <= y and (x, y) != (a, b) for x, y in found)
        return {batches: path for batches, path in sorted(found.items()) if not covered(*batches)}

    def has(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.runs())

    def _merged(self, paths: list[str]) -> DataFrame:
        """The merged rows of some runs, dealt to as many tasks as their number asks for."""
        rows = self._load(paths)
        n_tasks = -(-rows.count() // MERGED_ROWS)
        return self.merge(rows.repartition(n_tasks, *self.key) if n_tasks > 1 else rows)

    def _store(self, rows: DataFrame, first: int, last: int) -> None:
        ranged = rows.select(*self.schema.names).repartitionByRange(*self.schema.names)
        ranged.sortWithinPartitions(*self.schema.names).write.parquet(new_attempt(f"{self.root}/run={first}-{last}"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            self._store(df, batch_id, batch_id)
        # A batch that ends several spans merges the longest; a stopped merge is made up for when its batch is replayed.
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        inside = {batches: path for batches, path in self.runs(batch_id).items() if batches[0] > batch_id - span}
        if len(inside) > 1:
            self._store(self._merged(list(inside.values())), batch_id + 1 - span, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """The merged rows of all batches, or only of those before ``before``."""
        return self._merged(list(self.runs(None if before is None else before - 1).values()))


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything that has arrived, batch by batch, then stop.

    State, such as the keys of rows already seen, is kept on the executors' disks and
    in the checkpoint, so it may outgrow their memory.
    """
    session = stream.sparkSession
    before = session.conf.get(STATE_PROVIDER_CONF)
    session.conf.set(STATE_PROVIDER_CONF, ROCKSDB)  # read when the query starts
    try:
        query = (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        session.conf.set(STATE_PROVIDER_CONF, before)
