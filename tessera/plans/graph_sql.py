"""DuckDB SQL stating the results of the link jobs over ``wiki_lines``.

Java's ``.`` stops at any line terminator (LF, CR, U+0085, U+2028, U+2029), so
the patterns spell that class out for DuckDB's engine.  PageRank is unrolled
into one CTE per round.
"""

from __future__ import annotations

from tessera.operators.graph import DAMPING, ITERATIONS, RANK_ORDER_DECIMALS
from tessera.plans.link_jobs import PAGE_QUERY
from tessera.plans.text_sql import index_ctes, query_cte

_SIZE = "pow(10, floor(log10(rank)))"
_RANK_ORDER = f"round(rank / {_SIZE}, {RANK_ORDER_DECIMALS}) * {_SIZE}"

_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_TITLE = rf"<title>({_ANY}+?)</title>"
_BODY = rf"<text({_ANY}+?)</text>"
_LINK = rf"\[\[{_ANY}*?\]\]"

PAGE_CTES = rf"""
nb AS (SELECT dump_file, line_pos, line FROM wiki_lines WHERE regexp_matches(line, '[^\x00-\x20]')),
cls AS (
  SELECT dump_file, line_pos, line,
         regexp_matches(line, '{_TITLE}') AS has_title,
         regexp_matches(line, '{_BODY}') AS has_body,
         regexp_replace(regexp_extract(line, '{_TITLE}', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         regexp_extract(line, '{_BODY}', 1) AS body
  FROM nb
),
pages AS (SELECT dump_file, line_pos, title, body FROM cls WHERE has_title AND has_body),
titles AS (SELECT DISTINCT title FROM pages),
link_lists AS (
  SELECT dump_file, line_pos, title,
         list_filter(list_transform(regexp_extract_all(body, '{_LINK}'),
                                    lambda m: replace(replace(m, '[[', ''), ']]', '')), lambda x: x <> '') AS ls
  FROM pages
),
links AS (
  SELECT dump_file, line_pos, (generate_subscripts(ls, 1) - 1)::INT AS pos, title AS src, unnest(ls) AS dst
  FROM link_lists
),
page_count AS (SELECT count(*)::BIGINT AS n_pages FROM pages)"""


def pagerank_ctes(iterations: int = ITERATIONS, damping: float = DAMPING) -> str:
    """CTEs ``e``, ``r0`` .. ``r<iterations>`` over CTEs ``links(src, dst)`` and ``page_count(n_pages)``."""
    d = repr(damping)
    t = repr(round(1.0 - damping, 12))
    parts = [
        "e AS (SELECT src, dst, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS w "
        "FROM links GROUP BY src, dst)",
        "r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE / (SELECT n_pages FROM page_count) AS rank FROM e)",
    ]
    for k in range(1, iterations + 1):
        parts.append(
            f"r{k} AS (SELECT node, {t}::DOUBLE + {d}::DOUBLE * sum(c) AS rank FROM ("
            f"SELECT e.dst AS node, e.w * r.rank AS c FROM e JOIN r{k - 1} r ON e.src = r.node "
            f"UNION ALL SELECT DISTINCT src AS node, 0.0::DOUBLE AS c FROM e) GROUP BY node)"
        )
    return ",\n".join(parts)


READ_WIKI_DUMP_SQL = f"WITH {PAGE_CTES} SELECT dump_file, line_pos, line FROM nb"

PARSE_PAGES_SQL = f"WITH {PAGE_CTES} SELECT dump_file, line_pos, title, body FROM pages"

WIKI_MALFORMED_LINES_SQL = f"""WITH {PAGE_CTES}
SELECT dump_file, line_pos, line, CASE WHEN NOT has_title THEN 'no_title' ELSE 'no_body' END AS reason
FROM cls WHERE NOT (has_title AND has_body)"""

EXTRACT_LINKS_SQL = f"WITH {PAGE_CTES} SELECT dump_file, line_pos, pos, src, dst FROM links"

WIKI_LINK_INDEX_SQL = f"WITH {PAGE_CTES} SELECT dst, list(src ORDER BY src) AS sources FROM links GROUP BY dst"

INLINK_COUNTS_SQL = f"""WITH {PAGE_CTES}
SELECT dst, count(*)::BIGINT AS n_links, count(DISTINCT src)::BIGINT AS n_sources,
       dst IN (SELECT title FROM titles) AS is_page
FROM links GROUP BY dst"""

MISSING_LINK_TARGETS_SQL = f"""WITH {PAGE_CTES}
SELECT dst, count(*)::BIGINT AS n_links, count(DISTINCT src)::BIGINT AS n_sources
FROM links WHERE dst NOT IN (SELECT title FROM titles) GROUP BY dst"""

PAGE_COUNT_SQL = f"WITH {PAGE_CTES} SELECT n_pages FROM page_count"

INIT_RANKS_SQL = f"""WITH {PAGE_CTES}
SELECT t.title AS node, 1.0::DOUBLE / max(pc.n_pages) AS rank, count(l.dst)::BIGINT AS out_degree,
       coalesce(list(l.dst ORDER BY l.dump_file, l.line_pos, l.pos) FILTER (WHERE l.dst IS NOT NULL),
                []::VARCHAR[]) AS out_links
FROM titles t CROSS JOIN page_count pc LEFT JOIN links l ON l.src = t.title
GROUP BY t.title"""

RANK_CONTRIBUTIONS_SQL = f"""WITH {PAGE_CTES},
pairs AS (SELECT src, dst, count(*)::BIGINT AS n_links FROM links GROUP BY src, dst)
SELECT src, dst, n_links,
       n_links * (1.0::DOUBLE / (SELECT n_pages FROM page_count)) / sum(n_links) OVER (PARTITION BY src) AS contribution
FROM pairs"""

PAGERANK_STEP_SQL = f"WITH {PAGE_CTES},\n{pagerank_ctes(1)}\nSELECT node, rank FROM r1"

PAGERANK_SQL = f"WITH {PAGE_CTES},\n{pagerank_ctes()}\nSELECT node, rank FROM r{ITERATIONS}"

RANK_LISTING_TOP100_SQL = f"""WITH {PAGE_CTES},
{pagerank_ctes()}
SELECT (row_number() OVER (ORDER BY {_RANK_ORDER} DESC, node))::INT AS position, node, rank
FROM r{ITERATIONS} ORDER BY {_RANK_ORDER} DESC, node LIMIT 100"""

WIKI_PAGE_SEARCH_SQL = f"""WITH {PAGE_CTES},
{pagerank_ctes()},
texts AS (SELECT title AS doc_id, body AS line FROM pages),
n_docs AS (SELECT count(*)::BIGINT AS n_docs FROM titles),
{index_ctes('texts')},
{query_cte(PAGE_QUERY)},
scores AS (SELECT doc_id, sum(qtf * tfidf) AS score FROM tfidf JOIN q USING (term) GROUP BY doc_id)
SELECT doc_id AS title, score, rank FROM scores LEFT JOIN r{ITERATIONS} ON node = doc_id"""

CATEGORY_TOP_PAGES_SQL = f"""WITH {PAGE_CTES},
{pagerank_ctes()},
members AS (SELECT DISTINCT split_part(dst, '|', 1) AS category, src AS node FROM links WHERE starts_with(split_part(dst, '|', 1), 'Category:')),
placed AS (
  SELECT category, node, rank, row_number() OVER (PARTITION BY category ORDER BY {_RANK_ORDER} DESC, node) AS position
  FROM members JOIN r{ITERATIONS} USING (node)
)
SELECT category, position::INT AS position, node AS title, rank FROM placed WHERE position <= 10"""
