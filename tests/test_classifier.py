from __future__ import annotations

import collections
import hashlib
import math

import pytest
from sqlcheck import assert_matches_sql, rows

from tessera.functions.hashing import hash_u
from tessera.operators import bayes, features
from tessera.plans import classifier_jobs, classifier_sql
from tessera.sources import case_csv

WAGE_OF_BUCKET = {0: 50000.0, 1: 150000.0, 2: 200000.0}
TRAIN = [(1, 0, "eng", "CA"), (1, 1, "eng", "NY"), (1, 2, "eng", "CA"), (1, 1, "law", "CA"),
         (0, 0, "law", "TX"), (0, 0, "law", "NY")]
TEST = [(1, 1, "eng", "CA"), (0, 0, "law", "TX"), (0, 0, "art", "NY"), (0, 0, "eng", "TX")]
# (hand-written class 1, class 0, multinomial class 1, class 0) joint scores of each test row.
EXPECTED = [(4 / 27, 1 / 192, 10 / 3087, 1 / 9000), (1 / 81, 3 / 32, 5 / 18522, 1 / 500),
            (1 / 81, 1 / 32, 5 / 18522, 1 / 1500), (2 / 81, 1 / 32, 5 / 9261, 1 / 1500)]


def records(spark, data, source):
    out = [(source, i, f"{source}-{i}", "CERTIFIED" if label else "DENIED", occ, WAGE_OF_BUCKET[b], st)
           for i, (label, b, occ, st) in enumerate(data)]
    return spark.createDataFrame(out, ", ".join(f"{c} {t}" for c, t in zip(
        case_csv.RECORD_COLUMNS, ["string", "long", "string", "string", "string", "double", "string"])))


def fixture_models(spark):
    train = features.with_features(records(spark, TRAIN, "train"))
    test = features.with_features(records(spark, TEST, "test"))
    index = features.category_index(train.unionByName(test))
    priors = bayes.class_priors(train)
    counts = bayes.feature_class_counts(train, index)
    hand = bayes.handwritten_predict(test, bayes.laplace_likelihoods(counts, priors), priors)
    model = bayes.multinomial_fit(counts, priors, index)
    multi = bayes.multinomial_predict(features.one_hot(test, index), model)
    return index, counts, priors, hand, model, multi


def test_fixture_scores(spark):
    index, _, _, hand, _, multi = fixture_models(spark)
    assert features.feature_sizes(index).first().size == 9
    h = {r.line_no: r for r in hand.collect()}
    m = {r.line_no: r for r in multi.collect()}
    for i, (h1, h0, m1, m0) in enumerate(EXPECTED):
        assert math.exp(h[i].log_yes) == pytest.approx(h1, rel=1e-12)
        assert math.exp(h[i].log_no) == pytest.approx(h0, rel=1e-12)
        assert math.exp(m[i].score_1) == pytest.approx(m1, rel=1e-12)
        assert math.exp(m[i].score_0) == pytest.approx(m0, rel=1e-12)
        want = 1 if i == 0 else 0
        assert h[i].prediction == want and m[i].prediction == want


def test_multinomial_matches_library(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import SparseVector

    index, counts, priors, _, model, _ = fixture_models(spark)
    train = features.with_features(records(spark, TRAIN, "train"))
    slots = features.one_hot(train, index).collect()
    vec = spark.createDataFrame(
        [(float(r.label), SparseVector(r.size, sorted([r.wage_slot, r.occupation_slot, r.state_slot]), [1.0] * 3))
         for r in slots], ["label", "features"])
    lib = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(vec)
    theta = {(r.label, r.slot): r.log_theta for r in model.collect()}
    prior = {r.label: r.log_prior for r in model.collect()}
    for c in (0, 1):
        assert prior[c] == pytest.approx(lib.pi[c], rel=1e-12)
        for s in range(9):
            assert theta[(c, s)] == pytest.approx(lib.theta[c, s], rel=1e-12)


def test_tie_goes_to_one_for_handwritten_and_zero_for_multinomial(spark):
    data = [(1, 0, "a", "x"), (0, 0, "a", "x")]
    train = features.with_features(records(spark, data, "t"))
    index = features.category_index(train)
    priors = bayes.class_priors(train)
    counts = bayes.feature_class_counts(train, index)
    hand = bayes.handwritten_predict(train, bayes.laplace_likelihoods(counts, priors), priors)
    multi = bayes.multinomial_predict(features.one_hot(train, index), bayes.multinomial_fit(counts, priors, index))
    assert {r.prediction for r in hand.collect()} == {1}
    assert {r.prediction for r in multi.collect()} == {0}


def test_missing_class_fails_clearly(spark):
    train = features.with_features(records(spark, [(1, 0, "a", "x")], "t"))
    with pytest.raises(bayes.MissingClassError):
        bayes.class_priors(train)


def test_case_line_parsing(spark):
    header = "CASE_STATUS,EMPLOYER_NAME,SOC_NAME,JOB_TITLE,FULL_TIME_POSITION,PREVAILING_WAGE,YEAR,WORKSITE_CITY,WORKSITE_STATE,CASE_NUMBER"
    # Lines made up for the test, in the export's layout.
    lines = [
        header,
        'CERTIFIED,"ACME, INC.",ENGINEERS,"LEAD ""A""",Y,100000,2016,X,CA,C-1',
        "WITHDRAWN,B,NA,T,Y,180000,2016,X,na,C-2",
        "CERTIFIED ,B,law,T,Y,99999.99,2016,X,NY,C-3",
        "DENIED,B,ENG,T,Y,NA,2016,X,NY,C-4",
        "",
        header,
        "CERTIFIED,TRUNCATED,ENG",
        'CERTIFIED,"OPEN,ENG,T,Y,1,2016,X,NY,C-5',
        "Certified,B,ENG,T,Y,1.5e5,2016,X,NY,C-6",
        "CERTIFIED,B,ENG,T,Y,,2016,X,NY,C-7",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)],
                               "source_file string, line_no long, line string")
    recs, rejects = case_csv.read_case_lines(df)
    got = {r.line_no: (r.case_number, r.status, r.occupation, r.wage, r.state) for r in recs.collect()}
    assert got == {2: ("C-1", "CERTIFIED", "ENGINEERS", 100000.0, "CA"), 3: ("C-2", "WITHDRAWN", "NA", 180000.0, "na"),
                   4: ("C-3", "CERTIFIED ", "law", 99999.99, "NY"), 10: ("C-6", "Certified", "ENG", 150000.0, "NY")}
    assert rows(rejects, "line_no", "reason") == [(5, "wage"), (8, "fields"), (9, "fields"), (11, "wage")]
    labels = {r.line_no: r.label for r in features.binarize_label(recs).collect()}
    assert labels == {2: 1, 3: 0, 4: 0, 10: 0}
    buckets = {r.line_no: r.bucket for r in features.wage_bucket(recs).collect()}
    assert buckets == {2: 1, 3: 2, 4: 0, 10: 1}


def py_hash_u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_hash_split_is_reproducible(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(300)], "k string")
    got = {r.k: r.u for r in df.select("k", hash_u("split", df.k).alias("u")).collect()}
    assert got == pytest.approx({f"k{i}": py_hash_u("split", f"k{i}") for i in range(300)}, abs=0)
    recs = records(spark, [(1, 0, "a", "x")] * 200, "s")
    a = rows(features.train_test_split(recs), "line_no", "is_train")
    b = rows(features.train_test_split(recs.repartition(7)), "line_no", "is_train")
    assert a == b
    share = sum(t for _, t in a) / len(a)
    assert 0.55 < share < 0.85


def test_sample_is_exact(spark):
    recs = records(spark, [(1, 0, "a", "x")] * 500, "s")
    got = [(r.source_file, r.line_no) for r in features.case_sample(recs, 37).collect()]
    want = sorted(((py_hash_u("sample", f"s-{i}"), "s", i) for i in range(500)))[:37]
    assert sorted(got) == sorted(("s", i) for _, _, i in want)
    assert features.case_sample(recs, 1000).count() == 500


QUERIES = ["read_case_csv", "case_line_rejects", "binarize_label", "wage_bucket", "category_index",
           "one_hot_features", "case_sample", "train_test_split", "class_priors", "feature_class_counts",
           "laplace_likelihoods", "m_estimate_likelihoods", "handwritten_nb_predict", "multinomial_nb_fit",
           "multinomial_nb_predict", "prediction_accuracy", "nb_classifier_comparison", "nb_comparison_on_sample",
           "pending_case_scoring"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    job = getattr(classifier_jobs, f"{name}_job")
    assert_matches_sql(job(spark, folder), folder, getattr(classifier_sql, f"{name.upper()}_SQL"))


def test_empty_fields_and_odd_line_ends(spark):
    # Made-up filing lines, with an empty status, employer or case number and stray line ends.
    record = '{},B,"LAW, TAX",T,Y,{},2016,X,CA,{}'
    lines = [
        record.format("", "150000", "C-1"), record.format("DENIED", "1.5", ""), record.format("DENIED", "", "C-3"),
        record.format("DENIED", "7\r", "C-4"), record.format("DENIED", "7\u0085", "C-5"), record.format("DENIED", "7", "C-6") + "\r",
    ]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, line_no bigint, line string")
    records, rejects = case_csv.read_case_lines(df)
    got = {r.line_no: (r.status, r.occupation, r.wage, r.state, r.case_number) for r in records.collect()}
    assert got == {
        0: ("", "LAW, TAX", 150000.0, "CA", "C-1"), 1: ("DENIED", "LAW, TAX", 1.5, "CA", ""), 5: ("DENIED", "LAW, TAX", 7.0, "CA", "C-6\r"),
    }
    assert {r.line_no: r.reason for r in rejects.collect()} == {2: "wage", 3: "wage", 4: "wage"}


def test_dictionary_is_numbered_over_many_ranges(spark):
    values = [f"{i * 7919 % 5000:x}" for i in range(5000)] + ["É", " a", "NA", "NA"]
    records = spark.createDataFrame([(v, v[:1]) for v in values], "occupation string, state string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = features.category_index(records).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    for feature, known in (("occupation", set(values)), ("state", {v[:1] for v in values})):
        want = {v: i for i, v in enumerate(sorted(known, key=str.encode))}
        assert {r.value: r.idx for r in found if r.feature == feature} == want


def test_employer_outcomes_add_up(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    report = classifier_jobs.employer_outcomes_job(spark, folder, scratch).collect()
    lines = spark.read.parquet(f"{scratch}/classified").where("reason is null and not startswith(status, 'PENDING')").collect()
    wages = lambda w: 0 if w < 100000 else 1 if w < 180000 else 2
    cases = [(r.employer, r.status in ("CERTIFIED", "CERTIFIED-WITHDRAWN"), ("w", wages(r.wage)), ("o", r.occupation), ("s", r.state)) for r in lines]
    size = collections.Counter(c[1] for c in cases)
    seen = collections.Counter((c[1], value) for c in cases for value in c[2:])
    want = collections.defaultdict(lambda: [0, 0, 0.0])
    for employer, label, *values in cases:
        yes, no = (size[c] / len(cases) * math.prod((seen[c, v] + 1) / (size[c] + 2) for v in values) for c in (True, False))
        for i, n in enumerate((1, label, yes / (yes + no))):
            want[employer][i] += n
    assert {r.employer: tuple(r)[1:3] for r in report} == {e: tuple(v[:2]) for e, v in want.items()}
    assert all(r.n_expected == pytest.approx(want[r.employer][2], rel=1e-9) for r in report)
