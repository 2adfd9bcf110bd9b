"""Feature preparation for the case classifier: label, wage band, dictionary, one-hot slots.

Records carry ``case_number``, ``status``, ``occupation``, ``wage`` and ``state``
and are identified by ``(source_file, line_no)``.  Each record becomes three
categorical features: the wage band (three slots, always), the occupation and
the state.  The dictionary numbers each feature's distinct values in binary
string order, over all records before any split, so values seen only in test
rows still have a slot.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import hash_u
from tessera.session import scratch_path

POSITIVE_STATUSES = ("CERTIFIED", "CERTIFIED-WITHDRAWN")
WAGE_SPLITS = (100000.0, 180000.0)
N_WAGE_SLOTS = 3
CATEGORICAL = ("occupation", "state")
SAMPLE_SEED = "sample"
SPLIT_SEED = "split"
TRAIN_SHARE = 0.7


def label_of(status: Column) -> Column:
    """1 for exactly ``CERTIFIED`` or ``CERTIFIED-WITHDRAWN``, else 0 (case and spaces count)."""
    return F.coalesce(status.isin(*POSITIVE_STATUSES), F.lit(False)).cast(T.IntegerType())


def bucket_of(wage: Column) -> Column:
    """0 below 100000, 1 below 180000, else 2; a boundary value goes to the upper band."""
    low, high = WAGE_SPLITS
    return (F.when(wage < low, 0).when(wage < high, 1).when(wage >= high, 2)).cast(T.IntegerType())


def binarize_label(records: DataFrame) -> DataFrame:
    """``(source_file, line_no, status, label)``."""
    return records.select("source_file", "line_no", "status", label_of(F.col("status")).alias("label"))


def wage_bucket(records: DataFrame) -> DataFrame:
    """``(source_file, line_no, wage, bucket)``."""
    return records.select("source_file", "line_no", "wage", bucket_of(F.col("wage")).alias("bucket"))


def category_index(records: DataFrame) -> DataFrame:
    """``(feature, value, idx)``: distinct occupations and states numbered from 0 in binary order.

    The distinct values are sorted in ranges over all tasks and numbered within each range;
    the sizes of the ranges before it then give a range's first number.  The sorted
    values are stored in the session's checkpoint folder, so their ranges stay as they are.
    """
    values = records.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL]))
    ).distinct()
    # The id holds the number of the range above its lower 33 bits, and below them the place in the range.
    ranged = values.repartitionByRange("feature", "value").sortWithinPartitions("feature", "value")
    path = scratch_path(records.sparkSession, "categories")
    ranged.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    placed = records.sparkSession.read.parquet(path).withColumn("range", F.shiftright("id", 33))
    sizes = placed.groupBy("feature", "range").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("feature", "range", (F.coalesce(before, F.lit(0)) - F.col("first_id")).alias("shift"))
    return placed.join(starts, ["feature", "range"]).select("feature", "value", (F.col("id") + F.col("shift")).cast(T.IntegerType()).alias("idx"))


def feature_sizes(index: DataFrame) -> DataFrame:
    """One row: ``n_occupations``, ``n_states`` and the vector width ``size = 3 + O + S``."""
    sizes = index.agg(
        F.count_if(F.col("feature") == "occupation").alias("n_occupations"),
        F.count_if(F.col("feature") == "state").alias("n_states"),
    )
    return sizes.select(
        "n_occupations", "n_states",
        (F.lit(N_WAGE_SLOTS) + F.col("n_occupations") + F.col("n_states")).cast(T.IntegerType()).alias("size"),
    )


def with_features(records: DataFrame) -> DataFrame:
    """Records with ``label`` and ``bucket`` added."""
    return records.withColumn("label", label_of(F.col("status"))).withColumn("bucket", bucket_of(F.col("wage")))


def one_hot(records: DataFrame, index: DataFrame) -> DataFrame:
    """``(source_file, line_no, label, wage_slot, occupation_slot, state_slot, size)``.

    The dictionary tables are small; adaptive execution broadcasts them when their
    materialised size is under the broadcast threshold and otherwise splits
    skewed values such as a state holding a third of the rows.
    """
    sizes = feature_sizes(index)
    occ = index.where(F.col("feature") == "occupation").select(
        F.col("value").alias("occupation"), F.col("idx").alias("occupation_idx"))
    st = index.where(F.col("feature") == "state").select(
        F.col("value").alias("state"), F.col("idx").alias("state_idx"))
    return (
        with_features(records)
        .join(occ, "occupation", "left")
        .join(st, "state", "left")
        .crossJoin(F.broadcast(sizes))
        .select(
            "source_file", "line_no", "label",
            F.col("bucket").alias("wage_slot"),
            (F.lit(N_WAGE_SLOTS) + F.col("occupation_idx")).cast(T.IntegerType()).alias("occupation_slot"),
            (F.lit(N_WAGE_SLOTS) + F.col("n_occupations") + F.col("state_idx")).cast(T.IntegerType()).alias("state_slot"),
            "size",
        )
    )

SAMPLE_BINS = 16_384


def train_test_split(records: DataFrame, seed: str = SPLIT_SEED, train_share: float = TRAIN_SHARE,
                     key: str = "case_number") -> DataFrame:
    """Records with ``is_train = hash_u(seed, key) < train_share``; rows sharing a key land on one side."""
    return records.withColumn("is_train", hash_u(seed, F.col(key)) < F.lit(train_share))


def case_sample(records: DataFrame, n: int = 40000, seed: str = SAMPLE_SEED, key: str = "case_number",
                order: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """The ``n`` rows with the smallest ``hash_u(seed, key)``, ties by the ``order`` columns.

    A histogram of the draws gives a bound that at least ``n`` rows stay under, and
    only those are ordered, at most ``n`` per task.  ``records`` is read twice, so
    store it first if it is costly.
    """
    drawn = records.withColumn("_u", hash_u(seed, F.col(key)))
    place = F.coalesce(F.floor(F.col("_u") * SAMPLE_BINS), F.lit(0))
    below, bound = 0, SAMPLE_BINS
    for bin_, rows in sorted(map(tuple, drawn.groupBy(place.alias("bin")).count().collect())):  # SAMPLE_BINS rows at most
        below += rows
        if below >= n:
            bound = bin_ + 1
            break
    return drawn.where(place < bound).orderBy("_u", *order).limit(n).drop("_u")
