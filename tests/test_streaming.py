"""Streaming jobs: a table arrives as part files in two deliveries; the second run
resumes from the checkpoint and the final results equal the batch jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sqlcheck import rows

from tessera.operators import graph, text
from tessera.plans import classifier_jobs, link_jobs, text_jobs
from tessera.streaming import case_intake, common, doc_word_count, link_index, tfidf_index
from tessera.streaming.common import MergingStore


def deliver(src_folder, dst_folder, name, part, n_parts, repeat_rows=0):
    """Write the ``part``-th slice of a table as a new part file; optionally repeat some earlier rows."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    n = table.num_rows
    lo, hi = n * part // n_parts, n * (part + 1) // n_parts
    piece = table.slice(lo, hi - lo)
    if repeat_rows and lo:
        piece = pa.concat_tables([piece, table.slice(0, min(repeat_rows, lo))])
    os.makedirs(f"{dst_folder}/{name}.parquet", exist_ok=True)
    pq.write_table(piece, f"{dst_folder}/{name}.parquet/part-{part:03d}.parquet")


@pytest.fixture()
def small(data_dir):
    return f"{data_dir}/sf0.001"


def two_runs(small, scratch, names, run, repeat_rows=0):
    feed, state = f"{scratch}/feed", f"{scratch}/state"
    for name in names:
        deliver(small, feed, name, 0, 2)
    run(feed, state)
    for name in names:
        deliver(small, feed, name, 1, 2, repeat_rows)
    return run(feed, state)


def test_case_intake_resumes(spark, small, scratch):
    def run(feed, state):
        return case_intake.streaming_case_intake_job(spark, feed, state)
    got = two_runs(small, scratch, ["case_lines"], run)
    assert rows(got) == rows(classifier_jobs.read_case_csv_job(spark, small))
    _, rejects = case_intake.run_case_intake(spark, f"{scratch}/feed", f"{scratch}/state")
    assert rows(rejects.read()) == rows(classifier_jobs.case_line_rejects_job(spark, small))


def test_doc_word_count_counts_repeats_once(spark, small, scratch):
    def run(feed, state):
        return doc_word_count.streaming_doc_word_count_job(spark, feed, state)
    got = two_runs(small, scratch, ["corpus_lines"], run, repeat_rows=50)
    assert rows(got) == rows(text.doc_word_count(text_jobs.load_corpus(spark, small)))


def test_a_batch_writes_in_proportion_to_itself(spark, scratch):
    store = doc_word_count.count_store(spark, f"{scratch}/counts")
    schema = doc_word_count.COUNT_SCHEMA
    spread = lambda doc, n: spark.createDataFrame([(f"t{i}", doc, 1) for i in range(n)], schema)

    def written():
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(store.root) for f in files if f.endswith(".parquet"))

    store.write(spread("long", 60_000), 0)
    whole = written()
    for batch in range(1, 7):
        store.write(spread(f"d{batch}", 300), batch)  # terms from all over the store
        store.write(spread("other", 300), batch)  # a replayed batch adds nothing
    assert written() < 1.3 * whole and len(store.runs()) == 7
    store.write(spread("long", 300), 7)
    assert list(store.runs()) == [(0, 7)]
    got = {(r.term, r.doc_id): r.n for r in store.read().collect()}
    assert len(got) == 60_000 + 6 * 300 and got["t7", "long"] == 2 and got["t300", "long"] == 1 and got["t7", "d6"] == 1
    before = {(r.term, r.doc_id) for r in store.read(before=0).collect()}
    assert not before


def test_runs_of_all_sizes_are_merged_once(spark, scratch):
    store = MergingStore(spark, f"{scratch}/runs", doc_word_count.COUNT_SCHEMA, doc_word_count.added_up, fan_in=2)
    for batch in range(11):
        store.write(spark.createDataFrame([("t", "d", 1), (f"t{batch}", "d", 1)], store.schema), batch)
    assert list(store.runs()) == [(0, 7), (8, 9), (10, 10)]
    assert {r.term: r.n for r in store.read().collect()} == {"t": 11, **{f"t{i}": 1 for i in range(11)}}


def test_large_deliveries_are_counted_in_several_batches(spark, small, scratch, monkeypatch):
    for part in range(4):
        deliver(small, f"{scratch}/feed", "corpus_lines", part, 4)
    monkeypatch.setattr(doc_word_count, "BATCH_BYTES", 1)
    counts = doc_word_count.run_doc_word_count(spark, f"{scratch}/feed", f"{scratch}/state")
    assert len(counts.runs()) == 4
    assert rows(counts.read()) == rows(text.doc_word_count(text_jobs.load_corpus(spark, small)))


def test_a_large_corpus_is_indexed_in_several_batches(spark, small, scratch, monkeypatch):
    for part in range(4):
        for name in ("corpus_files", "corpus_lines"):
            deliver(small, f"{scratch}/feed", name, part, 4)
    monkeypatch.setattr(doc_word_count, "BATCH_BYTES", 1)
    got = tfidf_index.run_tfidf_index(spark, f"{scratch}/feed", f"{scratch}/index")
    assert len(doc_word_count.count_store(spark, f"{scratch}/index/counts").runs()) == 4
    assert got.count() == text_jobs.build_index(spark, small).count()


def test_a_large_store_is_merged_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "MERGED_ROWS", 500)
    store = doc_word_count.count_store(spark, f"{scratch}/counts")
    for batch in range(2):
        store.write(spark.range(10_000).selectExpr("concat('t', id) AS term", "'d' AS doc_id", "1L AS n"), batch)
    got = store.read()
    in_task = got.groupBy(F.spark_partition_id()).count().collect()
    assert len(in_task) == 40 and max(r["count"] for r in in_task) < 500
    assert got.where("n = 2").count() == 10_000


def test_tfidf_index_consistent(spark, small, scratch):
    def run(feed, state):
        return tfidf_index.streaming_tfidf_index_job(spark, feed, state)
    got = two_runs(small, scratch, ["corpus_files", "corpus_lines"], run, repeat_rows=20)
    want = {(r.term, r.doc_id): r.tfidf for r in text_jobs.build_index(spark, small).collect()}
    have = {(r.term, r.doc_id): r.tfidf for r in got.collect()}
    assert have.keys() == want.keys()
    assert all(abs(have[k] - want[k]) <= 1e-12 * max(1.0, abs(want[k])) for k in want)


def test_link_index_current(spark, small, scratch):
    def run(feed, state):
        return link_index.streaming_link_index_job(spark, feed, state)
    got = two_runs(small, scratch, ["wiki_lines"], run)
    want = graph.inlink_index(link_jobs.load_links(spark, small))
    assert rows(got) == rows(want)
