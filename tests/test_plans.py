"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from tessera.operators import graph, text
from tessera.plans import classifier_jobs, link_jobs, text_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_in_text_graph_or_classifier_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    dfs = [
        text_jobs.build_index(spark, folder),
        text.batch_search(text_jobs.build_index(spark, folder), spark.read.parquet(f"{folder}/search_requests.parquet")),
        link_jobs.inlink_counts_job(spark, folder),
        graph.pagerank_step(link_jobs.load_links(spark, folder), link_jobs.page_count_job(spark, folder)),
        classifier_jobs.prediction_accuracy_job(spark, folder),
    ]
    for df in dfs:
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES), p


def test_stored_index_search_pushes_words_to_the_scan(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    text_jobs.store_index(spark, folder, scratch)
    p = plan(text_jobs.search_stored(spark, f"{scratch}/index", "tha ond"))
    pushed = [line for line in p.splitlines() if line.startswith("PushedFilters")]
    assert any("In(term, [ond,tha])" in line for line in pushed), p
    assert "ReadSchema: struct<term:string,doc_id:string,tfidf:double>" in p


def test_query_words_filter_before_counting_shuffle(spark, data_dir):
    p = plan(text.keyword_search(text_jobs.build_index(spark, f"{data_dir}/sf0.001"), "tha ond"))
    # The word filter sits on the exploded tokens, ahead of the partial count.
    assert "Condition : lower(token" in p and ") IN (ond,tha)" in p


def test_batch_search_cuts_top_k_before_shuffle(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    p = plan(text.batch_search(text_jobs.build_index(spark, folder),
                               spark.read.parquet(f"{folder}/search_requests.parquet")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_rank_round_shuffles_only_ranks(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = link_jobs.load_links(spark, folder)
        graph.pagerank(links, link_jobs.page_count_job(spark, folder), f"{scratch}/r", iterations=1)
        edges = graph.stored_edges(spark, f"{scratch}/r", int(spark.conf.get("spark.sql.shuffle.partitions")))
        ranks = spark.read.parquet(f"{scratch}/r/round_1/attempt=*")
        p = plan(graph.rank_round(edges, ranks))
        scan = p.index("Bucketed: true")
        assert scan > 0
        tree = p.split("\n\n")[0]
        # One exchange brings the ranks to the edges' buckets, one serves the final sum.
        assert tree.count("Exchange") == 2, tree
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_index_build_tokenises_once(spark, data_dir):
    # After a run, the adaptive plan shows the term-document shuffle reused by the
    # document-frequency branch, and a single tokenising step.
    df = text.keyword_search(text_jobs.build_index(spark, f"{data_dir}/sf0.001"), "tha ond")
    df.collect()
    p = plan(df)
    final = p.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert final.count("Generate (") == 1, final
    assert "ReusedExchange" in final


def test_request_words_cut_tokens_before_counting(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    words = spark.createDataFrame([("tha",), ("ond",)], "term string")
    index = text.tfidf_index(text_jobs.load_corpus(spark, folder), text_jobs.load_corpus_size(spark, folder),
                             only_terms=words)
    p = plan(index)
    assert "LeftSemi" in p
    assert {r.term for r in index.select("term").distinct().collect()} <= {"tha", "ond"}


def test_batch_search_cuts_to_the_best_before_scores_move(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    answers = text.batch_search(text_jobs.build_index(spark, folder), spark.read.parquet(f"{folder}/search_requests.parquet"))
    answers.collect()
    final = answers._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scored = final.index("sum((cast(qtf")
    # Plans read upwards: above the scores come the partial cut and only then an exchange.
    above = final[:scored]
    assert above.rindex("row_number(), 10, Partial") > above.rindex("Exchange hashpartitioning")


def test_search_log_report_counts_documents_in_blocks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    requests = spark.createDataFrame([(1, "tha ond"), (2, "ond wes")], "request_id long, query_text string")
    held = text.terms(text_jobs.load_corpus(spark, folder)).distinct()
    # No row for each query and document it finds: those pairs grow with the square of the tables.
    assert "FlatMapCoGroupsInArrow" in plan(text.query_usage(held, requests))


def test_weighting_splits_a_term_that_most_documents_hold(spark, scratch):
    docs = spark.range(60_000).selectExpr("sha2(cast(id as string), 256) as doc_id", "0L as line_pos", "concat('the w', id % 3000) as line")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.files.maxPartitionBytes": "128k", "spark.sql.files.openCostInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        index = text_jobs.whole_index(docs, text.corpus_size_of_docs(docs), scratch)
        assert len(index.collect()) == 120_000
        final = index._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in final, final
