"""End-to-end classifier jobs over a folder holding ``case_lines``.

The comparison job parses the export once into a stored record table, builds
the dictionary over all records, splits them by a hash of the case number, fits
both Naive Bayes models on the training rows and scores them, with the majority
rule as the floor, on the same test rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bayes, features
from tessera.plans.common import store_table
from tessera.session import output_path, scratch_path
from tessera.sources import case_csv
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_csv_lines

SAMPLE_SIZE = 40000


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_lines")


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    return case_csv.case_records(case_csv.classify_case_lines(load_lines(spark, folder)))


@dataclass
class ClassifierRun:
    """The pieces of one classifier run, all lazy DataFrames except the checked priors."""

    index: DataFrame
    train: DataFrame
    test: DataFrame
    priors: DataFrame
    counts: DataFrame

    def likelihoods(self) -> DataFrame:
        return bayes.laplace_likelihoods(self.counts, self.priors)

    def handwritten(self) -> DataFrame:
        return bayes.handwritten_predict(self.test, self.likelihoods(), self.priors)

    def multinomial_model(self) -> DataFrame:
        return bayes.multinomial_fit(self.counts, self.priors, self.index)

    def multinomial(self) -> DataFrame:
        return bayes.multinomial_predict(features.one_hot(self.test, self.index), self.multinomial_model())

    def majority(self) -> DataFrame:
        """Every test row predicted as the class with more training rows (1 on a tie)."""
        n = {r.label: r.n for r in self.priors.collect()}
        winner = 1 if n.get(1, 0) >= n.get(0, 0) else 0
        return features.with_features(self.test).select(
            "source_file", "line_no", "label", F.lit(winner).alias("prediction"))

    def n_train(self):
        return F.lit(int(self.priors.agg(F.sum("n")).first()[0])).cast("bigint")


def prepare(records: DataFrame) -> ClassifierRun:
    """Dictionary over all records, hash split, checked priors and the feature counts."""
    index = features.category_index(records)
    split = features.train_test_split(features.with_features(records))
    train = split.where(F.col("is_train"))
    test = split.where(~F.col("is_train"))
    priors = bayes.class_priors(train)
    return ClassifierRun(index, train, test, priors, bayes.feature_class_counts(train, index))


def compare_classifiers(records: DataFrame) -> DataFrame:
    """``(model, n_train, n_test, correct, accuracy)`` for handwritten, multinomial and majority."""
    run = prepare(records)
    n_train = run.n_train()
    return (
        bayes.model_scores(run.handwritten(), "handwritten", n_train)
        .unionByName(bayes.model_scores(run.multinomial(), "multinomial", n_train))
        .unionByName(bayes.model_scores(run.majority(), "majority", n_train))
    )


def _stored_records(lines: DataFrame, out: str, *further: str) -> DataFrame:
    """Parse once: all lines stored at ``out/classified``, rejects at ``out/quarantine``; returns the accepted records."""
    classified = case_csv.classify_case_lines(lines)
    # The raw line is kept only for rejected lines, the quarantine's content.
    stored = store_table(
        classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), f"{out}/classified")
    case_csv.case_rejects(stored).write.parquet(f"{out}/quarantine")
    return case_csv.case_records(stored, *further)


def parsed_once(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records, stored so that jobs with several branches parse the export once."""
    return store_table(load_records(spark, folder), scratch_path(spark, "records"))


def _run(spark: SparkSession, folder: str) -> ClassifierRun:
    return prepare(parsed_once(spark, folder))


def read_case_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted case records."""
    return load_records(spark, folder)


def case_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected export lines with the reason."""
    return case_csv.case_rejects(case_csv.classify_case_lines(load_lines(spark, folder)))


def binarize_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every record."""
    return features.binarize_label(load_records(spark, folder))


def wage_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wage band of every record."""
    return features.wage_bucket(load_records(spark, folder))


def category_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary of occupations and states."""
    return features.category_index(load_records(spark, folder))


def one_hot_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slots of every record."""
    records = parsed_once(spark, folder)
    return features.one_hot(records, features.category_index(records))


def case_sample_job(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """The reproducible sample of at most n records."""
    return features.case_sample(parsed_once(spark, folder), n).select("source_file", "line_no", "case_number")


def train_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test side of every record."""
    return features.train_test_split(load_records(spark, folder)).select(
        "source_file", "line_no", "case_number", "is_train")


def class_priors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed class priors of the training rows."""
    return _run(spark, folder).priors


def feature_class_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per feature value and class."""
    return _run(spark, folder).counts


def laplace_likelihoods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add-one smoothed likelihoods."""
    return _run(spark, folder).likelihoods()


def m_estimate_likelihoods_job(spark: SparkSession, folder: str) -> DataFrame:
    """m-estimate smoothed likelihoods."""
    run = _run(spark, folder)
    return bayes.m_estimate_likelihoods(run.counts, run.priors)


def handwritten_nb_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-written model scores of every test record."""
    return _run(spark, folder).handwritten()


def multinomial_nb_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial model: log prior and log theta per class and slot."""
    return _run(spark, folder).multinomial_model()


def multinomial_nb_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial model scores of every test record."""
    return _run(spark, folder).multinomial()


def prediction_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each model overall and by true class."""
    run = _run(spark, folder)
    return bayes.accuracy_by_label(run.handwritten(), "handwritten").unionByName(
        bayes.accuracy_by_label(run.multinomial(), "multinomial"))


def nb_classifier_comparison_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Both models and the majority rule on all records, stored as a table."""
    out = out_dir or output_path(spark, "classifier")
    records = _stored_records(load_lines(spark, folder), out)
    return store_table(compare_classifiers(records), f"{out}/comparison")


def raw_export_classifier_job(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The comparison of :func:`nb_classifier_comparison_job` over a folder of raw export files of any size."""
    out = out_dir or output_path(spark, "export-classifier")
    records = _stored_records(read_csv_lines(spark, path, "source_file"), out)
    return store_table(compare_classifiers(records), f"{out}/comparison")


def certified_chances(records: DataFrame, decided: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``records`` with p_certified and prediction, by the hand-written model of all ``decided`` records."""
    trained = features.with_features(decided)
    priors = bayes.class_priors(trained)
    counts = bayes.feature_class_counts(trained, features.category_index(trained))
    scores = bayes.handwritten_predict(records, bayes.laplace_likelihoods(counts, priors), priors, keep)
    certified = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("log_no") - F.col("log_yes")))
    return scores.select(*keep, certified.alias("p_certified"), "prediction")


def pending_case_scoring_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How likely each pending filing is to be certified, by the hand-written model of all decided ones."""
    out = out_dir or output_path(spark, "pending-cases")
    records = _stored_records(load_lines(spark, folder), out)
    pending = F.col("status").startswith("PENDING")
    scores = certified_chances(records.where(pending), records.where(~pending), "source_file", "line_no", "case_number")
    return store_table(scores, f"{out}/scores")


def employer_outcomes_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Certified filings of each employer beside the number that wages, occupations and states let expect, stored as a table."""
    out = out_dir or output_path(spark, "employers")
    decided = _stored_records(load_lines(spark, folder), out, "employer").where(~F.col("status").startswith("PENDING"))
    scored = certified_chances(decided, decided, "employer", "label")
    report = scored.groupBy("employer").agg(
        F.count(F.lit(1)).alias("n_filings"), F.sum("label").cast("bigint").alias("n_certified"), F.sum("p_certified").alias("n_expected"))
    return store_table(report, f"{out}/report")


def nb_comparison_on_sample_job(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE,
                                out_dir: str | None = None) -> DataFrame:
    """The comparison on a reproducible sample of n records, everything rebuilt from the sample."""
    out = out_dir or output_path(spark, "classifier-sample")
    records = _stored_records(load_lines(spark, folder), out)
    sample = store_table(features.case_sample(records, n), f"{out}/sample")
    return store_table(compare_classifiers(sample), f"{out}/comparison")
