from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_matches_sql, rows

from tessera.operators import postings, query_blocks, sketches, text
from tessera.plans import text_jobs, text_sql
from tessera.sources import term_text
from tessera.sources.corpus import distinct_lines, read_corpus

GOLDEN_COUNTS = {
    "d1": {"alpha": 1, "beta": 1, "gamma": 2, "delta": 4},
    "d2": {"alpha": 37, "beta": 42, "gamma": 44, "delta": 54},
    "d3": {"alpha": 1, "beta": 1},
    "d4": {"other": 3},
    "d5": {"words": 1},
    "d6": {"here": 2},
    "d7": {"filler": 1},
}


def corpus_tables(spark, counts, empty=("d8",), folder="corpus"):
    files = [(f"{folder}/{d}", d, None) for d in [*counts, *empty]]
    lines, pos = [], 0
    for d, words in counts.items():
        for w, n in words.items():
            for _ in range(n):
                lines.append((f"{folder}/{d}", pos, f"{w} "))
                pos += 10
    f = spark.createDataFrame(files, "file_path string, file_name string, modified_at timestamp")
    ln = spark.createDataFrame(lines, "file_path string, line_pos long, line string")
    return f, ln


def golden_index(spark):
    files, lines = corpus_tables(spark, GOLDEN_COUNTS)
    return text.tfidf_index(read_corpus(files, lines), text.corpus_size(files, lines))


def scores(df):
    return {r.doc_id: r.score for r in df.collect()}


def test_search_golden(spark):
    index = golden_index(spark)
    s1 = scores(text.keyword_search(index, "alpha beta"))
    assert s1 == pytest.approx({"d1": 0.9542425094393249, "d2": 2.4769516218371557, "d3": 0.9542425094393249},
                               rel=1e-12)
    s2 = scores(text.keyword_search(index, "gamma delta"))
    assert s2 == pytest.approx({"d1": 2.029172820795612, "d2": 3.757555406896782}, rel=1e-12)


def test_query_is_not_lowercased_and_repeats_count(spark):
    index = golden_index(spark)
    assert text.keyword_search(index, "Alpha").count() == 0
    single = scores(text.keyword_search(index, "alpha"))
    double = scores(text.keyword_search(index, "alpha  alpha"))
    assert double == pytest.approx({k: 2 * v for k, v in single.items()}, rel=1e-15)
    assert scores(text.keyword_search(index, "Alpha", lowercase=True)) == pytest.approx(single)
    assert text.keyword_search(index, "   ").count() == 0


def test_empty_file_counts_in_n(spark):
    files, lines = corpus_tables(spark, GOLDEN_COUNTS)
    assert text.corpus_size(files, lines).first().n_docs == 8
    idf = {r.term: r for r in text.idf(text.term_frequency(text.doc_word_count(read_corpus(files, lines))),
                                      text.corpus_size(files, lines)).collect()}
    assert idf["alpha"].df == 3
    assert idf["alpha"].idf == pytest.approx(math.log10(1 + 8 // 3))


def test_read_corpus_dedupes_and_keeps_empty_files(spark):
    files = spark.createDataFrame(
        [("c/a b+c.txt", "a b+c.txt", None), ("c/Ж.txt", "Ж.txt", None), ("c/empty.txt", "empty.txt", None)],
        "file_path string, file_name string, modified_at timestamp")
    lines = spark.createDataFrame(
        [("c/a b+c.txt", 0, "x y\r"), ("c/a b+c.txt", 0, "x y\r"), ("c/Ж.txt", 0, "z"), ("c/only-lines.txt", 0, "w")],
        "file_path string, line_pos long, line string")
    got = rows(read_corpus(files, lines))
    assert got == sorted([("a b+c.txt", 0, "x y\r"), ("Ж.txt", 0, "z"), ("only-lines.txt", 0, "w"),
                          ("empty.txt", None, "")], key=lambda r: (r[0], r[1] or 0))
    assert text.corpus_size(files, lines).first().n_docs == 4


def test_term_scores_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("#", "d#1", 1.0), ("a\tb", "doc x", 0.1 + 0.2), ("x=1", "d", 1e-300), ("end#####", "d", 2.5)],
        "term string, doc_id string, tfidf double")
    term_text.write_term_scores(df, f"{scratch}/t", "tfidf")
    back, rejects = term_text.read_term_scores(spark, f"{scratch}/t")
    assert rejects.count() == 0
    assert rows(back) == rows(df)


def test_rejected_term_lines(spark):
    lines = spark.createDataFrame([("no tab here",), ("term\t1.0",), ("t#####d\tnot-a-number",), ("t#####d\t2",)],
                                  "line string")
    ok, bad = term_text.parse_term_score_lines(lines)
    assert rows(ok) == [("t", "d", 2.0)]
    assert rows(bad, "reason") == [("layout",), ("layout",), ("value",)]


def test_top_k_ties_by_doc_id(spark):
    s = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "doc_id string, score double")
    assert rows(text.top_k(s, 3)) == [(1, "c", 2.0), (2, "a", 1.0), (3, "b", 1.0)]


def test_batch_search_matches_single_queries(spark):
    index = golden_index(spark)
    reqs = spark.createDataFrame(
        [(1, "alpha beta"), (1, "alpha beta"), (2, "gamma delta"), (3, None), (4, ""), (5, "alpha beta")],
        "request_id long, query_text string")
    got = {}
    for r in text.batch_search(index, reqs, k=2).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.doc_id))
    top_ab = [(r.position, r.doc_id) for r in text.top_k(text.keyword_search(index, "alpha beta"), 2).collect()]
    assert sorted(got[1]) == sorted(top_ab) == sorted(got[5])
    assert sorted(got[2]) == [(1, "d2"), (2, "d1")]
    assert 3 not in got and 4 not in got


def test_a_query_log_is_answered_in_blocks_without_listing_its_matches(spark, monkeypatch):
    monkeypatch.setattr(query_blocks, "BLOCK_TERMS", 400)
    monkeypatch.setattr(query_blocks, "GROUP_QUERIES", 40)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(30)]
    held = {(w, f"d{d:03d}"): rng.choice([0.5, 1.0, 1.25, 2.0]) for d in range(300) for w in rng.sample(words, 15)}
    index = spark.createDataFrame([(*key, weight) for key, weight in held.items()], "term string, doc_id string, tfidf double")
    queries = sorted({" ".join(rng.choices([*words, "unknown"], k=rng.randint(1, 4))) for _ in range(100)})
    reqs = spark.createDataFrame([*enumerate(queries), (0, queries[0]), (1000, None), (1001, "")], "request_id long, query_text string")
    got = rows(text.batch_search(index, reqs, 3, in_blocks=True))
    assert got == rows(text.batch_search(index, reqs, 3))

    asked = spark.createDataFrame([(q, q.split(" ")) for q in queries], "query_text string, words array<string>")
    found = query_blocks.best_scores(index, asked, 3, text.ORDER_DECIMALS)
    matches = {q: len({d for w, d in held if w in q.split(" ")}) for q in queries}
    assert found.count() <= 3 * 12 * len(queries) < sum(matches.values()) / 4
    usage = text.query_usage(index.select("term", "doc_id"), reqs.where("query_text <> ''")).collect()
    assert {r.query_text: r.n_documents for r in usage} == matches


def test_inverted_index_and_totals(spark):
    files, lines = corpus_tables(spark, GOLDEN_COUNTS)
    docs = read_corpus(files, lines)
    inv = {r.term: r for r in text.inverted_index(text.term_frequency(text.doc_word_count(docs))).collect()}
    assert [p.doc_id for p in inv["alpha"].postings] == ["d1", "d2", "d3"]
    assert inv["alpha"].df == 3
    totals = {r.doc_id: r for r in text.document_token_totals(docs).collect()}
    assert totals["d8"].n_tokens == 0 and totals["d8"].n_lines == 0
    assert totals["d2"].n_tokens == 37 + 42 + 44 + 54 and totals["d2"].n_terms == 4


def test_sketch_estimates(spark):
    df = spark.createDataFrame([(f"t{i % 700}",) for i in range(5000)], "term string")
    assert sketches.distinct_estimate(df, "term", "n").first().n == 700.0
    big = spark.range(200000).selectExpr("cast(id as string) as term")
    est = sketches.distinct_estimate(big, "term", "n").first().n
    assert abs(est - 200000) / 200000 < 0.05


def test_frequent_terms(spark):
    files, lines = corpus_tables(spark, GOLDEN_COUNTS)
    held = text.document_slices(read_corpus(files, lines))
    got = rows(sketches.frequent_terms(held, text.corpus_size(files, lines), 0.25))
    assert got == [("alpha", 3), ("beta", 3), ("delta", 2), ("gamma", 2)]


def test_frequent_terms_of_a_vocabulary_larger_than_the_summary(spark):
    n_docs, capacity = 20_000, 2000
    # Term k stands in every k-th document, and each document has five terms of its own: 100,000 rare ones.
    held = spark.range(n_docs).selectExpr("id as doc_id", "explode(concat(filter(sequence(1, 40), k -> id % k = 0), transform(sequence(1, 5), k -> id * 10L + k + 1000))) as term")
    held = held.selectExpr("doc_id", "cast(term as string) as term").repartition(16)
    error = 3.5 * held.count() / capacity
    found = {r.term: r.df_estimate for r in sketches.frequent_terms(held, spark.createDataFrame([(n_docs,)], "n_docs long"), 0.05, capacity).collect()}
    true = {str(k): -(-n_docs // k) for k in range(1, 41)}
    assert {t for t, df in true.items() if df >= 0.05 * n_docs} <= found.keys()
    assert all(abs(n - true.get(t, 1)) <= error and true.get(t, 1) >= 0.04 * n_docs for t, n in found.items())


def test_long_documents_are_cut_into_few_slices(spark):
    lengths = {"long": 3000, **{f"d{i}": 2 for i in range(400)}}
    docs = spark.createDataFrame([(d, i, f"the w{i % 7}") for d, n in lengths.items() for i in range(n)], "doc_id string, line_pos long, line string")
    slices = text.document_slices(docs, mean_documents=50)
    assert 1 < slices.where("doc_id = 'long'").select("slice").distinct().count() <= 400 / 50 + 1
    assert slices.where("term = 'the'").count() <= 401 * (1 + 1 / 50)


def test_blocked_search_finds_the_same_and_reads_less(spark, scratch):
    rng = random.Random(4)
    rows_ = [(t, f"d{d:04d}", rng.paretovariate(2.0)) for d in range(4000) for t in {"the", *rng.choices("abcdefgh", k=3)}]
    index = spark.createDataFrame(rows_, "term string, doc_id string, tfidf double")
    postings.store_blocks(index, scratch, size=20)
    for query, k in (("a b", 5), ("the", 10), ("the a a", 3), ("h nothing", 1), ("nothing", 4), ("", 2), ("c", 5000)):
        want = rows(text.top_k(text.keyword_search(index, query), k))
        got = rows(postings.best_documents(spark, scratch, query, k))
        assert [r[:2] for r in got] == [r[:2] for r in want] and [r[2] for r in got] == pytest.approx([r[2] for r in want])
    every = postings.block_bounds(spark, scratch, "the a").count()
    assert every >= 200 and postings.needed_blocks(spark, scratch, "the a", 10).count() < every / 4


QUERIES = [
    ("read_corpus", text_jobs.read_corpus_job), ("tokenize", text_jobs.tokenize_job),
    ("doc_word_count", text_jobs.doc_word_count_job), ("term_frequency", text_jobs.term_frequency_job),
    ("corpus_size", text_jobs.corpus_size_job), ("document_frequency_idf", text_jobs.document_frequency_idf_job),
    ("tfidf_index", text_jobs.tfidf_index_job), ("inverted_index", text_jobs.inverted_index_job),
    ("document_token_totals", text_jobs.document_token_totals_job), ("top_terms_by_df", text_jobs.top_terms_by_df_job),
    ("keyword_search", text_jobs.keyword_search_job), ("match_query", text_jobs.match_query_job),
    ("batch_keyword_search", text_jobs.batch_keyword_search_job), ("top_k_search", text_jobs.top_k_search_job),
    ("case_insensitive_search", text_jobs.case_insensitive_search_job),
    ("read_term_scores", text_jobs.read_term_scores_job), ("search_stored_index", text_jobs.search_stored_index_job),
    ("documents_keyword_search", text_jobs.documents_keyword_search_job),
    ("text_layout_search", text_jobs.text_layout_search_job), ("document_keywords", text_jobs.document_keywords_job),
    ("related_documents", text_jobs.related_documents_job),
    ("search_log_report", text_jobs.search_log_report_job), ("top_k_search", text_jobs.blocked_search_job),
]


@pytest.mark.parametrize("name,job", QUERIES, ids=[job.__name__ for _, job in QUERIES])
def test_matches_reference_sql(spark, data_dir, name, job):
    folder = f"{data_dir}/sf0.001"
    assert_matches_sql(job(spark, folder), folder, getattr(text_sql, f"{name.upper()}_SQL"))


def test_text_layout_answers_equal_the_tables_and_are_listed_by_document(spark, data_dir, scratch):
    folder, query = f"{data_dir}/sf0.001", "tha  , tha"
    found = rows(text_jobs.text_layout_search_job(spark, folder, query, scratch + "/out"))
    want = rows(text_jobs.search_stored_index_job(spark, folder, query))
    assert [r[0] for r in found] == [r[0] for r in want]
    assert [r[1] for r in found] == pytest.approx([r[1] for r in want], rel=1e-12)
    assert [r.value for r in spark.read.text(scratch + "/out/text").collect()] == [f"{d}\t{s}" for d, s in found]
    assert text_jobs.text_layout_search_job(spark, folder, " ").isEmpty()


def test_keywords_break_ties_by_term(spark):
    index = spark.createDataFrame([("b", "d", 1.0), ("a", "d", 1.0 + 1e-15), ("B", "d", 1.0), ("z", "d", 2.0), ("q", "e", 0.5)],
                                  "term string, doc_id string, tfidf double")
    assert rows(text.document_keywords(index, 3), "doc_id", "position", "term") == [
        ("d", 1, "z"), ("d", 2, "B"), ("d", 3, "a"), ("e", 1, "q")]
    with pytest.raises(ValueError):
        text.document_keywords(index, 0)


def test_lines_of_a_document_stay_together_in_runs(spark):
    lines = spark.range(6000).selectExpr("concat('c/d', id % 30) as file_path", "id div 30 as line_pos", "'some words' as line")
    long = spark.range(9000).selectExpr("'c/long' as file_path", "id as line_pos", "'more words' as line")
    kept = distinct_lines(lines.union(lines).union(long))
    assert kept.count() == 15_000
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = kept.withColumn("task", F.spark_partition_id()).groupBy("file_path").agg(F.size(F.collect_set("task")).alias("n"))
        tasks = {r.file_path: r.n for r in placed.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks.pop("c/long") > 1 and set(tasks.values()) == {1}


def test_stored_counts_are_in_order(spark, scratch):
    docs = spark.range(500).selectExpr("concat('d', id % 7) as doc_id", "id as line_pos", "concat('w', id % 90, ' the') as line")
    text_jobs.whole_index(docs, text.corpus_size_of_docs(docs), scratch)
    files = list(Path(scratch, "counts").glob("*.parquet"))
    stored = [[(r["term"], r["doc_id"]) for r in pq.read_table(file).to_pylist()] for file in files]
    assert sum(map(len, stored)) == 507 and all(keys == sorted(keys) for keys in stored)
