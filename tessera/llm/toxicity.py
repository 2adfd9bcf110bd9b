"""Toxicity scores by logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal gives each weight its own learning rate and, through its L1 term,
leaves most weights at zero, so the model is a short list of buckets and weights
that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import WordCodes, map_rows, read_documents, text_bytes

BUCKET_BITS = 20
#: Words and word beginnings whose codes a worker keeps; rarer ones are computed again.
CACHED_WORDS = 100_000
#: Letters are lower-cased; ASCII punctuation separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@dataclass(frozen=True)
class Ftrl:
    """Settings of the training: rate ``alpha / (beta + sqrt(sum of squared gradients))`` per weight, L1 and L2 terms."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 4


def features(text: str | None, codes: WordCodes) -> np.ndarray:
    """Distinct buckets of a text's words, word beginnings, word pairs and pairs with one word between.

    The beginnings (four and five bytes) stand for the inflected forms of a word.
    """
    words = text_bytes(text).translate(_LETTERS).split()
    word = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    shift = np.uint64(64 - BUCKET_BITS)
    kinds = [
        word * _ODD[0],
        np.fromiter((codes[w[:4]] for w in words), np.uint64, len(words)) * _ODD[3],
        np.fromiter((codes[w[:5]] for w in words), np.uint64, len(words)) * _ODD[3],
        (word[:-1] * _ODD[1] + word[1:]) * _ODD[0],
        (word[:-2] * _ODD[2] + word[2:]) * _ODD[0],
    ]
    return np.unique(np.concatenate(kinds) >> shift).astype(np.int32)


def fit_ftrl(rows: list[tuple[np.ndarray, int]], settings: Ftrl = Ftrl()) -> dict[int, float]:
    """Weights that are not zero, by bucket; the bias has the bucket after the last."""
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        most = np.abs(z[at]) - settings.l1
        rate = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(most > 0, -np.sign(z[at]) * most / rate, 0.0)

    order = np.random.default_rng(5)
    for _ in range(settings.epochs):
        for i in order.permutation(len(rows)):
            at, label = rows[i]
            at = np.append(at, size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    w = weights(np.arange(size + 1))
    return {int(i): float(w[i]) for i in np.flatnonzero(w)}


def train(docs: DataFrame, labels: DataFrame, limit: int = 20_000, settings: Ftrl = Ftrl()) -> dict[int, float]:
    """Fit the model on about ``limit`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and label (0 or 1); rows with nulls are left out.  The
    bound keeps training in one task; use more rows for a finer model.
    """
    labelled = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, limit / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 53)) < int(share * (1 << 53)))

    def extract(values: Iterator[tuple]) -> Iterator[tuple]:
        codes = WordCodes(limit=CACHED_WORDS)
        for doc_id, text, label in values:
            yield doc_id, features(text, codes).tobytes(), label

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            rows = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("doc_id", "found", "label")])
            # Features are read where Arrow holds them, as copies of their own would stay in the worker's memory.
            found = [np.frombuffer(x.as_buffer(), np.int32) for x in rows["found"]]
            weights = fit_ftrl(list(zip(found, rows["label"].to_pylist())), settings)
            yield pa.record_batch({"buckets": [np.array([*weights], np.int32).tobytes()], "weights": [np.array([*weights.values()]).tobytes()]})

    # The drawn labels number about ``limit`` at most, so they can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = map_rows(rows, extract, "doc_id bigint, found binary, label int", 200)
    # One row: hundreds of thousands of weights would take much more memory as rows of their own.
    buckets, weights = found.repartition(1).mapInArrow(fit, "buckets binary, weights binary").first() or (b"", b"")
    return dict(zip(np.frombuffer(buckets, np.int32).tolist(), np.frombuffer(weights).tolist()))


def packed_weights(weights: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights as arrays, which take a tenth of the memory in every worker."""
    return np.array([*weights], np.int32), np.array([*weights.values()], float)


class Scorer:
    """Scores texts with the :func:`packed_weights` of a trained model; without weights, nothing was learnt and every score is 0."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray):
        self.codes, self.weights = WordCodes(limit=CACHED_WORDS), np.zeros((1 << BUCKET_BITS) + 1)
        self.weights[buckets] = weights
        self.trained = len(weights) > 0

    def score(self, text: str | None) -> float:
        total = self.weights[-1] + self.weights[features(text, self.codes)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30)))) if self.trained else 0.0


def without_toxic(docs: DataFrame, weights: dict[int, float], limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``limit``, unchanged.

    Rows are scored and dropped in one pass, so no text is shuffled.  Every other column
    may hold anything, ``doc_id`` too; a null or empty text is scored as one without
    features, and with an empty model all rows stay.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(packed_weights(weights)), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(text.as_py()) < limit for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``(doc_id, score)`` for every row; a null or empty text gets the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(packed_weights(weights))

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        scorer = Scorer(*shared.value)
        for doc_id, text in values:
            yield doc_id, scorer.score(text)

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), run, "doc_id bigint, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_on_labels(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> dict[int, float]:
    """The model of the ``toxic`` labels outside the held-out fifth."""
    labels = read_documents(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return train(read_documents(spark, folder) if docs is None else docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (higher is likelier toxic) and predicted."""
    scores = toxicity_scores(read_documents(spark, folder), train_on_labels(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
