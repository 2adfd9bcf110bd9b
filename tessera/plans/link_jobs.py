"""End-to-end link-graph jobs over a folder holding ``wiki_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, sketches, text
from tessera.plans.common import bind_output, log, store_table, stored_once
from tessera.session import output_path
from tessera.sources import wiki
from tessera.sources.corpus import doc_id_of
from tessera.sources.storage import committed_attempt, new_attempt
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_lines

# The query of the page search when none is given.
PAGE_QUERY = "river village"


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wiki_lines")


def load_pages(spark: SparkSession, folder: str) -> DataFrame:
    return wiki.parse_pages(load_lines(spark, folder))


def load_links(spark: SparkSession, folder: str) -> DataFrame:
    return graph.extract_links(load_pages(spark, folder))


def read_wiki_dump_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank dump lines."""
    return wiki.read_wiki_dump(load_lines(spark, folder))


def parse_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Title and raw body of every well-formed page line."""
    return load_pages(spark, folder)


def wiki_malformed_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines that are not pages, with the reason."""
    return wiki.malformed_lines(load_lines(spark, folder))


def extract_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per link occurrence."""
    return load_links(spark, folder)


def stored_pages(lines: DataFrame, out: str) -> DataFrame:
    """Parse the dump once into ``out/lines``; write the quarantine from it and return the pages.

    The raw line is kept only for malformed lines, the quarantine's content.
    A rerun with the same ``out`` reuses the stored lines instead of parsing again.
    """
    spark = lines.sparkSession

    def classified():
        return wiki.classified_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))

    stored = stored_once(spark, f"{out}/lines", classified)
    stored_once(spark, f"{out}/quarantine", lambda: stored.where(F.col("reason").isNotNull())
                .select("dump_file", "line_pos", "line", "reason"))
    return stored.where(F.col("reason").isNull()).select("dump_file", "line_pos", "title", "body")


def wiki_link_index_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """In-link index, stored and written as ``dst<TAB>src#####src...`` lines."""
    out = out_dir or output_path(spark, "link-index")
    index = store_table(graph.inlink_index(graph.extract_links(stored_pages(load_lines(spark, folder), out))), f"{out}/table")
    index.select(F.concat("dst", F.lit("\t"), F.array_join("sources", "#####")).alias("line")) \
        .write.text(f"{out}/text")
    return index


def inlink_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links, distinct sources and page flag per target."""
    return graph.inlink_counts(load_pages(spark, folder))


def missing_link_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Targets without a page of their own."""
    return graph.missing_link_targets(load_pages(spark, folder))


def page_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """N: well-formed page lines."""
    return graph.page_count(load_pages(spark, folder))


def init_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Starting rank and ordered out-links of every title."""
    pages = load_pages(spark, folder)
    return graph.init_ranks(pages, graph.extract_links(pages), graph.page_count(pages))


def rank_contributions_job(spark: SparkSession, folder: str) -> DataFrame:
    """First-round messages along each distinct link pair."""
    pages = load_pages(spark, folder)
    return graph.rank_contributions(graph.extract_links(pages), graph.page_count(pages))


def pagerank_step_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after one round."""
    pages = load_pages(spark, folder)
    return graph.pagerank_step(graph.extract_links(pages), graph.page_count(pages))


def run_pagerank(spark: SparkSession, pages: DataFrame, out: str, iterations: int = graph.ITERATIONS, listed: bool = True) -> DataFrame:
    """Rank with resumable rounds under ``out/rounds`` and write the ranked list, if it is to be ``listed``.

    ``pages`` should be a stored table, as it is read for the links and for N.
    """
    links = graph.extract_links(pages)
    ranks = graph.pagerank(links, graph.page_count(pages), f"{out}/rounds", iterations)
    listing = f"{out}/ranked/rounds_{iterations}"
    if listed and committed_attempt(spark, listing) is None:
        graph.ranked_lines(ranks).write.text(new_attempt(listing))
    return ranks


def pagerank_job(spark: SparkSession, folder: str, out_dir: str | None = None,
                 iterations: int = graph.ITERATIONS, listed: bool = True) -> DataFrame:
    """Ten rounds of PageRank over the dump; malformed lines are quarantined.

    A rerun with the same ``out_dir`` resumes after the last finished round, and is
    refused if the dump's lines have changed.  The listing lies under
    ``ranked/rounds_<n>``; ``listed`` leaves it out for runs that others will finish.
    """
    out = out_dir or output_path(spark, "pagerank")
    lines = load_lines(spark, folder)
    bind_output(spark, out, folder, lines.select("dump_file", "line"))
    ranks = run_pagerank(spark, stored_pages(lines, out), out, iterations, listed)
    log.info("pagerank: ranks in %s/rounds, listing in %s/ranked", out, out)
    return ranks


def resumed_pagerank_job(spark: SparkSession, folder: str, first_rounds: int = 3, out_dir: str | None = None) -> DataFrame:
    """The ranks of :func:`pagerank_job` in two runs: the second goes on from the rounds that the first stored."""
    if not 1 <= first_rounds < graph.ITERATIONS:
        raise ValueError(f"first_rounds must lie between 1 and {graph.ITERATIONS - 1}")
    out = out_dir or output_path(spark, "pagerank-resumed")
    pagerank_job(spark, folder, out, first_rounds, listed=False)
    return pagerank_job(spark, folder, out)


def raw_dump_pagerank_job(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Rank the pages of a folder of raw dump files of any size; malformed lines are quarantined."""
    out = out_dir or output_path(spark, "dump-pagerank")
    lines = read_lines(spark, path).select(doc_id_of("file_path").alias("dump_file"), F.col("part_start").alias("line_pos"), "line")
    bind_output(spark, out, path, lines.select("dump_file", "line"))
    return run_pagerank(spark, stored_pages(lines, out), out)


def wiki_page_search_job(spark: SparkSession, folder: str, query: str = PAGE_QUERY, out_dir: str | None = None) -> DataFrame:
    """Pages that hold a query word, with their text score and their link rank (null if the page has none)."""
    out = out_dir or output_path(spark, "page-search")
    lines = load_lines(spark, folder)
    bind_output(spark, out, folder, lines.select("dump_file", "line"))
    pages = stored_pages(lines, out)
    texts = pages.select(F.col("title").alias("doc_id"), F.col("body").alias("line"))
    scores = text.keyword_search(text.tfidf_index(texts, text.corpus_size_of_docs(texts)), query)
    ranks = run_pagerank(spark, pages, out).withColumnRenamed("node", "doc_id")
    return scores.join(ranks, "doc_id", "left").select(F.col("doc_id").alias("title"), "score", "rank")


def category_top_pages_job(spark: SparkSession, folder: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The k highest-ranked pages of every category, stored as a table; malformed lines are quarantined."""
    out = out_dir or output_path(spark, "category-pages")
    lines = load_lines(spark, folder)
    bind_output(spark, out, folder, lines.select("dump_file", "line"))
    pages = stored_pages(lines, out)
    return store_table(graph.category_listing(graph.extract_links(pages), run_pagerank(spark, pages, out), k), f"{out}/categories_{k}")


def rank_listing_top100_job(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred best-ranked nodes."""
    return graph.rank_listing(pagerank_job(spark, folder), 100)


def distinct_link_targets_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct targets and of ranked nodes."""
    return sketches.link_graph_estimates(load_links(spark, folder))
