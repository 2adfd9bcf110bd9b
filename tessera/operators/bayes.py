"""Two Naive Bayes models over the case features, and their comparison.

*Hand-written model.*  Priors are the unsmoothed class shares of the training
rows.  Each feature value has a per-class likelihood smoothed as if it were a
two-outcome variable: ``(n + alpha) / (N_c + 2 * alpha)`` (add-one, alpha = 1),
or the m-estimate ``(n + m * q) / (N_c + m)``.  A record is scored by its prior
times the likelihoods of its three *active* values only; ties go to class 1.

*Multinomial model.*  The standard multinomial Naive Bayes with smoothing 1 on
the one-hot vectors, which always hold three ones:
``prior(c) = (N_c + 1) / (N + 2)`` and ``theta(slot, c) = (n + 1) / (3 * N_c + V)``.
This is the closed form of ``pyspark.ml.classification.NaiveBayes`` (multinomial,
smoothing 1) on those vectors; computing it from the shared counts keeps the
training in the same single aggregation.  Ties go to class 0.

Scores are sums of natural logs; two scores within 1e-12 relative count as equal.
All counts come from one aggregation of the training rows unpivoted into
``(feature, value, label)``, with map-side combining, so hot values such as a
large state collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.features import N_WAGE_SLOTS, feature_sizes, with_features

TIE_TOLERANCE = 1e-12
LABELS = (0, 1)


class MissingClassError(ValueError):
    """Raised when the training rows lack one of the two classes."""


def _feature_rows() -> Column:
    """Generator unpivoting a record (with ``bucket``) into ``(feature, value)`` rows, three per record."""
    return F.inline(F.array(
        F.struct(F.lit("wage_bucket").alias("feature"), F.col("bucket").cast("string").alias("value")),
        F.struct(F.lit("occupation").alias("feature"), F.col("occupation").alias("value")),
        F.struct(F.lit("state").alias("feature"), F.col("state").alias("value")),
    ))


def class_priors(train: DataFrame) -> DataFrame:
    """``(label, n, prior)`` for labels 0 and 1; raises unless both classes are present.

    The check reads the two-row result on the driver.
    """
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    labels = train.sparkSession.createDataFrame([(c,) for c in LABELS], "label int")
    priors = labels.join(counts, "label", "left").select(
        "label", F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("n")
    ).select("label", "n", (F.col("n") / F.sum("n").over(_whole())).alias("prior"))
    rows = priors.collect()
    missing = [r.label for r in rows if r.n == 0]
    if missing:
        raise MissingClassError(f"training rows hold no record of class {missing[0]}; both classes are needed")
    return train.sparkSession.createDataFrame([(r.label, r.n, r.prior) for r in rows],
                                              "label int, n bigint, prior double")


def _whole() -> Window:
    """A window over the whole (two-row) priors table."""
    return Window.partitionBy()


def value_slots(index: DataFrame) -> DataFrame:
    """``(feature, value, slot)`` for every dictionary entry and the three wage values."""
    sizes = feature_sizes(index)
    spark = index.sparkSession
    wage = spark.createDataFrame([("wage_bucket", str(b), b) for b in range(N_WAGE_SLOTS)],
                                 "feature string, value string, slot int")
    cats = index.crossJoin(F.broadcast(sizes)).select(
        "feature", "value",
        F.when(F.col("feature") == "occupation", F.lit(N_WAGE_SLOTS) + F.col("idx"))
        .otherwise(F.lit(N_WAGE_SLOTS) + F.col("n_occupations") + F.col("idx")).cast(T.IntegerType()).alias("slot"),
    )
    return wage.unionByName(cats)


def feature_class_counts(train: DataFrame, index: DataFrame) -> DataFrame:
    """``(feature, value, label, n)`` for every value and both labels, zeros filled in."""
    counts = (
        with_features(train).select("label", _feature_rows())
        .groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("n"))
    )
    spark = train.sparkSession
    labels = spark.createDataFrame([(c,) for c in LABELS], "label int")
    grid = value_slots(index).select("feature", "value").crossJoin(F.broadcast(labels))
    return grid.join(counts, ["feature", "value", "label"], "left").select(
        "feature", "value", "label", F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("n")
    )


def laplace_likelihoods(counts: DataFrame, priors: DataFrame, alpha: float = 1.0) -> DataFrame:
    """``(feature, value, label, n, prob)`` with ``prob = (n + alpha) / (N_c + 2 * alpha)``."""
    nc = F.broadcast(priors.select("label", F.col("n").alias("n_c")))
    return counts.join(nc, "label").select(
        "feature", "value", "label", "n",
        ((F.col("n") + F.lit(alpha)) / (F.col("n_c") + F.lit(2.0 * alpha))).alias("prob"),
    )


def m_estimate_likelihoods(counts: DataFrame, priors: DataFrame, m: float = 3.0, q: float = 0.5) -> DataFrame:
    """``(feature, value, label, n, prob)`` with ``prob = (n + m * q) / (N_c + m)``."""
    nc = F.broadcast(priors.select("label", F.col("n").alias("n_c")))
    return counts.join(nc, "label").select(
        "feature", "value", "label", "n",
        ((F.col("n") + F.lit(m * q)) / (F.col("n_c") + F.lit(m))).alias("prob"),
    )


def _greater(a: Column, b: Column) -> Column:
    """``a`` beats ``b`` by more than the relative tie tolerance."""
    return (a - b) > F.lit(TIE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))


def _per_feature_tables(table: DataFrame, value_cols: list[str]) -> dict[str, DataFrame]:
    """Split a ``(feature, value, ...)`` table into one lookup per record column."""
    out = {}
    for feature, col in (("wage_bucket", "bucket"), ("occupation", "occupation"), ("state", "state")):
        t = table.where(F.col("feature") == feature)
        sel = [F.col("value").cast(T.IntegerType()).alias(col) if col == "bucket" else F.col("value").alias(col)]
        out[col] = t.select(*sel, *[F.col(v).alias(f"{col}_{v}") for v in value_cols])
    return out


def handwritten_predict(test: DataFrame, likelihoods: DataFrame, priors: DataFrame,
                        keep: tuple[str, ...] = ("source_file", "line_no", "label")) -> DataFrame:
    """The columns ``keep`` with ``(log_yes, log_no, prediction)`` under the hand-written model.

    The likelihood table is pivoted to one row per value with both classes'
    logs, then looked up once per feature; a value with no entry counts as
    ``n = 0``.
    """
    lp = likelihoods.groupBy("feature", "value").agg(
        F.max(F.when(F.col("label") == 0, F.log("prob"))).alias("lp0"),
        F.max(F.when(F.col("label") == 1, F.log("prob"))).alias("lp1"),
    )
    pri = priors.agg(
        F.max(F.when(F.col("label") == 0, F.log("prior"))).alias("lprior0"),
        F.max(F.when(F.col("label") == 1, F.log("prior"))).alias("lprior1"),
        F.max(F.when(F.col("label") == 0, F.col("n"))).alias("n0"),
        F.max(F.when(F.col("label") == 1, F.col("n"))).alias("n1"),
    )
    tables = _per_feature_tables(lp, ["lp0", "lp1"])
    scored = with_features(test)
    for col, t in tables.items():
        scored = scored.join(F.broadcast(t) if col == "bucket" else t, col, "left")
    scored = scored.crossJoin(F.broadcast(pri))

    # A value absent from the dictionary has count 0: add-one gives 1 / (N_c + 2).
    def lp(col: str, c: int) -> Column:
        return F.coalesce(F.col(f"{col}_lp{c}"), -F.log(F.col(f"n{c}") + F.lit(2.0)))
    log_no = F.col("lprior0") + lp("bucket", 0) + lp("occupation", 0) + lp("state", 0)
    log_yes = F.col("lprior1") + lp("bucket", 1) + lp("occupation", 1) + lp("state", 1)
    return scored.select(*keep, log_yes.alias("log_yes"), log_no.alias("log_no")) \
        .withColumn("prediction", F.when(_greater(F.col("log_no"), F.col("log_yes")), 0).otherwise(1))


def multinomial_fit(counts: DataFrame, priors: DataFrame, index: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``(label, slot, log_prior, log_theta)`` for both classes and every slot 0..V-1."""
    sizes = feature_sizes(index).select("size")
    pri = priors.select("label", F.col("n").alias("n_c"), F.sum("n").over(_whole()).alias("n_total"))
    slots = value_slots(index)
    return (
        counts.join(slots, ["feature", "value"])
        .join(F.broadcast(pri), "label")
        .crossJoin(F.broadcast(sizes))
        .select(
            "label", "slot",
            F.log((F.col("n_c") + F.lit(smoothing)) / (F.col("n_total") + F.lit(2.0 * smoothing))).alias("log_prior"),
            F.log((F.col("n") + F.lit(smoothing))
                  / (F.lit(float(N_WAGE_SLOTS)) * F.col("n_c") + F.lit(smoothing) * F.col("size"))).alias("log_theta"),
        )
    )


def multinomial_predict(test_slots: DataFrame, model: DataFrame) -> DataFrame:
    """``(source_file, line_no, label, score_0, score_1, prediction)`` from one-hot slots."""
    theta = model.groupBy("slot").agg(
        F.max(F.when(F.col("label") == 0, F.col("log_theta"))).alias("t0"),
        F.max(F.when(F.col("label") == 1, F.col("log_theta"))).alias("t1"),
    )
    prior = model.agg(
        F.max(F.when(F.col("label") == 0, F.col("log_prior"))).alias("p0"),
        F.max(F.when(F.col("label") == 1, F.col("log_prior"))).alias("p1"),
    )
    scored = test_slots
    for name in ("wage_slot", "occupation_slot", "state_slot"):
        t = theta.select(F.col("slot").alias(name), F.col("t0").alias(f"{name}_t0"), F.col("t1").alias(f"{name}_t1"))
        if name == "wage_slot":  # three rows, so no test row moves for them
            t = F.broadcast(t.where(F.col(name) < N_WAGE_SLOTS))
        scored = scored.join(t, name, "left")
    scored = scored.crossJoin(F.broadcast(prior))
    s0 = F.col("p0") + F.col("wage_slot_t0") + F.col("occupation_slot_t0") + F.col("state_slot_t0")
    s1 = F.col("p1") + F.col("wage_slot_t1") + F.col("occupation_slot_t1") + F.col("state_slot_t1")
    return scored.select("source_file", "line_no", "label", s0.alias("score_0"), s1.alias("score_1")) \
        .withColumn("prediction", F.when(_greater(F.col("score_1"), F.col("score_0")), 1).otherwise(0))


def accuracy_by_label(predictions: DataFrame, model_name: str) -> DataFrame:
    """``(model, label, n, correct, accuracy)`` for labels '0', '1' and 'all'."""
    hit = (F.col("prediction") == F.col("label")).cast(T.LongType())
    by_label = predictions.groupBy(F.col("label").cast("string").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(hit).alias("correct"))
    overall = predictions.agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("correct")) \
        .select(F.lit("all").alias("label"), "n", "correct")
    spark = predictions.sparkSession
    labels = spark.createDataFrame([("0",), ("1",), ("all",)], "label string")
    return labels.join(by_label.unionByName(overall), "label", "left").select(
        F.lit(model_name).alias("model"), "label",
        F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("n"),
        F.coalesce("correct", F.lit(0)).cast(T.LongType()).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))


def model_scores(predictions: DataFrame, model_name: str, n_train: Column) -> DataFrame:
    """One row ``(model, n_train, n_test, correct, accuracy)``."""
    hit = (F.col("prediction") == F.col("label")).cast(T.LongType())
    return predictions.agg(F.count(F.lit(1)).alias("n_test"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")) \
        .select(F.lit(model_name).alias("model"), n_train.alias("n_train"), "n_test", "correct",
                F.try_divide(F.col("correct").cast("double"), F.col("n_test")).alias("accuracy"))
