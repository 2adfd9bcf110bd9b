from __future__ import annotations

import pytest
from sqlcheck import assert_matches_sql, rows

from tessera.operators import graph
from tessera.plans import graph_sql, link_jobs
from tessera.sources import wiki


def dump(spark, pages, blank_between=True):
    lines, pos = [], 0
    for title, links in pages:
        body = "".join(f"[[{link}]]" for link in links)
        lines.append(("dump.xml", pos, f"<title>{title}</title> <text>{body}</text>"))
        pos += 100
        if blank_between:
            lines.append(("dump.xml", pos, " \t"))
            pos += 100
    return spark.createDataFrame(lines, "dump_file string, line_pos long, line string")


def ranks_after(spark, lines, iterations, state_dir):
    pages = wiki.parse_pages(lines)
    out = graph.pagerank(graph.extract_links(pages), graph.page_count(pages), state_dir, iterations)
    return {r.node: r.rank for r in out.collect()}


# Two pages that mirror each other (a tie), a self-link, a page without links and one without pages.
MIRRORED = [("hub", ["left", "right", "hub"]), ("left", ["hub", "sea"]), ("right", ["hub", "sea"]), ("quiet", [])]
CHAIN = [(f"c{i}", [f"c{j}" for j in range(i + 1, 6)] or ["c0", "c0", "c3"]) for i in range(6)]
EDGES = [("A", ["B", "B", "Red|x"]), ("B", ["A", "B", "C"]), ("C", []), ("D", []), ("E", ["F"])]


def plain_ranks(pages, rounds):
    """The ranks by the rule itself, link by link."""
    links = [(title, link, len(out)) for title, out in pages for link in out]
    ranks = {title: 1 / len(pages) for title, _ in pages}
    for _ in range(rounds):
        ranks = {node: 0.15 + 0.85 * sum(ranks.get(a, 0.0) / n for a, b, n in links if b == node) for link in links for node in link[:2]}
    return ranks


@pytest.mark.parametrize("pages", [MIRRORED, CHAIN, EDGES])
@pytest.mark.parametrize("blank_between", [True, False])
def test_ranks_follow_the_rule(spark, scratch, pages, blank_between):
    lines = dump(spark, pages, blank_between)
    for rounds in (1, 10):
        ranks = ranks_after(spark, lines, rounds, f"{scratch}/{rounds}")
        assert ranks == pytest.approx(plain_ranks(pages, rounds), rel=1e-12)
    if pages is MIRRORED:
        assert ranks["left"] == ranks["right"] and "quiet" not in ranks


def test_edge_cases(spark, scratch):
    ten = ranks_after(spark, dump(spark, EDGES), 10, f"{scratch}/e")
    assert ten == pytest.approx({"A": 0.269397706, "B": 0.421912018, "C": 0.269397706, "E": 0.15,
                                 "F": 0.2775, "Red|x": 0.226257156}, abs=5e-9)
    assert "D" not in ten
    assert ten["E"] == 0.15


def test_resume_after_stop(spark, scratch):
    lines = dump(spark, CHAIN)
    state = f"{scratch}/resume"
    ranks_after(spark, lines, 4, state)
    resumed = ranks_after(spark, lines, 10, state)
    fresh = ranks_after(spark, lines, 10, f"{scratch}/fresh")
    assert resumed == pytest.approx(fresh, rel=1e-15)
    with pytest.raises(ValueError):
        pages = wiki.parse_pages(lines)
        graph.pagerank(graph.extract_links(pages), graph.page_count(pages), state, 10, damping=0.5)


def test_links_and_pages(spark):
    lines = spark.createDataFrame([
        ("d", 0, "<title> \tT1 </title> <text a='1'>x [[F:x|see [[y]] z]] [[]] [[A#History]] [[A|b]] [[T1]]</text>"),
        ("d", 1, "<title></title> <text>[[A]]</text>"),
        ("d", 2, "<title>Cut</title> <text>[[A]]"),
        ("d", 3, "\x01 \t"),
        ("d", 4, "<page>no title</page>"),
    ], "dump_file string, line_pos long, line string")
    pages = wiki.parse_pages(lines)
    assert rows(pages, "title", "body") == [("T1", " a='1'>x [[F:x|see [[y]] z]] [[]] [[A#History]] [[A|b]] [[T1]]")]
    assert rows(wiki.malformed_lines(lines), "line_pos", "reason") == [(1, "no_title"), (2, "no_body"),
                                                                       (4, "no_title")]
    links = graph.extract_links(pages)
    assert [r.dst for r in links.orderBy("pos").collect()] == ["F:x|see y", "A#History", "A|b", "T1"]


def test_inlink_index_and_counts(spark):
    lines = dump(spark, EDGES)
    pages = wiki.parse_pages(lines)
    links = graph.extract_links(pages)
    index = {r.dst: r.sources for r in graph.inlink_index(links).collect()}
    assert index["B"] == ["A", "A", "B"]
    counts = {r.dst: (r.n_links, r.n_sources, r.is_page) for r in graph.inlink_counts(pages).collect()}
    assert counts["B"] == (3, 2, True) and counts["F"] == (1, 1, False)
    assert "D" not in counts and "E" not in counts
    missing = rows(graph.missing_link_targets(pages))
    assert missing == [("F", 1, 1), ("Red|x", 1, 1)]
    init = {r.node: (r.out_degree, r.out_links) for r in graph.init_ranks(pages, links, graph.page_count(pages)).collect()}
    assert init["A"] == (3, ["B", "B", "Red|x"]) and init["D"] == (0, [])


def test_rank_listing_top_k(spark):
    ranks = spark.createDataFrame([("b", 0.15), ("a", 0.15), ("c", 2.0)], "node string, rank double")
    assert rows(graph.rank_listing(ranks, 2)) == [(1, "c", 2.0), (2, "a", 0.15)]


QUERIES = ["read_wiki_dump", "parse_pages", "wiki_malformed_lines", "extract_links", "wiki_link_index",
           "inlink_counts", "missing_link_targets", "page_count", "init_ranks", "rank_contributions",
           "pagerank_step", "pagerank", "rank_listing_top100", "wiki_page_search", "category_top_pages"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    job = getattr(link_jobs, f"{name}_job")
    assert_matches_sql(job(spark, folder), folder, getattr(graph_sql, f"{name.upper()}_SQL"))


def test_edge_buckets_follow_the_links(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = spark.range(1000).selectExpr("cast(id as string) as src", "'x' as dst")
    assert graph.edge_buckets(links) == least
    assert graph.edge_buckets(links, links_per_bucket=7) == 143
    assert graph.edge_buckets(links.limit(0)) == least
