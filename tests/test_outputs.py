"""Stored outputs: reruns reuse or replace them as each job promises, and never remove them otherwise."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from sqlcheck import rows

from tessera.operators import graph
from tessera.plans import link_jobs, text_jobs
from tessera.sources import storage
from tessera.sources.storage import committed_attempt


def test_pagerank_rerun_reuses_state(spark, data_dir, scratch):
    folder, out = f"{data_dir}/sf0.001", f"{scratch}/pr"
    first = rows(link_jobs.pagerank_job(spark, folder, out_dir=out))
    lines_before = sorted(os.listdir(f"{out}/lines"))
    second = rows(link_jobs.pagerank_job(spark, folder, out_dir=out))
    assert first == second
    assert sorted(os.listdir(f"{out}/lines")) == lines_before
    assert len(storage.committed(spark, f"{out}/rounds/round_*/attempt=*")) == 10


def test_half_written_round_is_ignored_not_removed(spark, data_dir, scratch):
    folder, out = f"{data_dir}/sf0.001", f"{scratch}/pr"
    link_jobs.pagerank_job(spark, folder, out_dir=out, iterations=3)
    # A folder left by a stopped run: a round attempt without a success marker.
    partial = f"{out}/rounds/round_4/attempt=stopped"
    os.makedirs(partial)
    with open(f"{partial}/part-0.parquet", "wb") as f:
        f.write(b"incomplete")
    resumed = rows(link_jobs.pagerank_job(spark, folder, out_dir=out))
    fresh = rows(link_jobs.pagerank_job(spark, folder, out_dir=f"{scratch}/fresh"))
    assert [r[0] for r in resumed] == [r[0] for r in fresh]
    assert [r[1] for r in resumed] == pytest.approx([r[1] for r in fresh], rel=1e-12)
    assert os.path.exists(f"{partial}/part-0.parquet")


def test_counts_are_replaced_and_other_outputs_refused(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    n = text_jobs.doc_word_count_job(spark, folder, out_dir=f"{scratch}/dwc").count()
    assert text_jobs.doc_word_count_job(spark, folder, out_dir=f"{scratch}/dwc").count() == n
    text_jobs.tfidf_index_job(spark, folder, out_dir=f"{scratch}/ti")
    with pytest.raises(AnalysisException):
        text_jobs.tfidf_index_job(spark, folder, out_dir=f"{scratch}/ti")


def test_stopped_pagerank_is_finished_and_bound_to_its_input(spark, data_dir, scratch):
    folder, out = f"{data_dir}/sf0.001", f"{scratch}/ranks"
    for part in ("lines", "quarantine", "ranked/rounds_2"):  # what a run leaves that stops while writing
        os.makedirs(f"{out}/{part}/attempt=stopped/_temporary")
    for rounds in (2, 3):
        ranks = {r.node: r["rank"] for r in link_jobs.pagerank_job(spark, folder, out, iterations=rounds).collect()}
        listed = spark.read.text(committed_attempt(spark, f"{out}/ranked/rounds_{rounds}")).collect()
        assert {k: float(v) for k, v in (r.value.rsplit("\t", 1) for r in listed)} == ranks
    with pytest.raises(ValueError):
        link_jobs.pagerank_job(spark, f"{data_dir}/sf0.01", out)


def test_changed_dump_in_the_same_folder_is_refused(spark, scratch):
    def deliver(*links):
        rows_ = [("d", i, f"<title>{a}</title> <text>[[{b}]]</text>") for i, (a, b) in enumerate(links)]
        table = spark.createDataFrame(rows_, "dump_file string, line_pos long, line string")
        table.repartition(3).write.mode("overwrite").parquet(f"{scratch}/wiki_lines.parquet")

    deliver("ab", "ba", "cb")
    ranks = rows(link_jobs.pagerank_job(spark, scratch, f"{scratch}/out", iterations=2))
    deliver("ab", "ba", "cb")  # the same lines in other files
    assert rows(link_jobs.pagerank_job(spark, scratch, f"{scratch}/out", iterations=2)) == ranks
    deliver("ab", "ba", "ca")
    with pytest.raises(ValueError, match="changed"):
        link_jobs.pagerank_job(spark, scratch, f"{scratch}/out")


def test_ranks_tie_relative_to_their_size(spark):
    ranks = spark.createDataFrame([("b", 5000.000000001), ("a", 5000.0), ("c", 5000.1)], "node string, rank double")
    assert [r.node for r in graph.rank_listing(ranks).collect()] == ["c", "a", "b"]


def test_ranks_in_two_runs_equal_one_run(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    want = dict(rows(link_jobs.pagerank_job(spark, folder)))
    assert dict(rows(link_jobs.resumed_pagerank_job(spark, folder, 4, f"{scratch}/two"))) == pytest.approx(want, rel=1e-12)
    assert len(storage.committed(spark, f"{scratch}/two/rounds/round_*/attempt=*")) == 10
    assert os.listdir(f"{scratch}/two/ranked") == ["rounds_10"]
    with pytest.raises(ValueError):
        link_jobs.resumed_pagerank_job(spark, folder, 10)
