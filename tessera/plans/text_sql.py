"""DuckDB SQL stating the results of the text jobs over the raw tables.

The statements restate the rules independently of the Spark plans: documents
from the listing and the distinct lines, tokens by the word-run rule, counts,
log term frequency, integer-division idf and TF-IDF.  DuckDB's ``lower`` uses
the simple case mapping, so two full-mapping rules are applied before it: the
dotted capital I becomes ``i`` with a combining dot, and a capital sigma ending
a word becomes the final sigma.
"""

from __future__ import annotations

from tessera.plans.text_jobs import DEFAULT_QUERY, DOCUMENTS_QUERY, LAYOUT_QUERY

_WORD_RUN = r"[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*"

_LOWER = (
    "lower(regexp_replace(replace({x}, 'İ', 'i̇'), '(\\p{{L}}\\p{{Mn}}*)Σ(\\p{{Mn}}*)$', '\\1ς\\2'))"
)


def _terms_of(line: str) -> str:
    split = (
        f"list_filter(regexp_split_to_array(regexp_replace({line}, '{_WORD_RUN}', "
        f"chr(10) || '\\1' || chr(10), 'g'), '[\\r\\n]'), lambda x: x <> '')"
    )
    return f"list_transform({split}, lambda t: {_LOWER.format(x='t')})"


CORPUS_CTES = f"""
lines AS (SELECT DISTINCT file_path, line_pos, line FROM corpus_lines),
docs AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS doc_id, line_pos, line FROM lines
  UNION ALL
  SELECT regexp_extract(file_path, '[^/]*$') AS doc_id, CAST(NULL AS BIGINT) AS line_pos, '' AS line
  FROM (SELECT DISTINCT file_path FROM corpus_files
        WHERE file_path NOT IN (SELECT file_path FROM corpus_lines))
),
n_docs AS (
  SELECT count(DISTINCT file_path)::BIGINT AS n_docs
  FROM (SELECT file_path FROM corpus_files UNION ALL SELECT file_path FROM corpus_lines)
),
line_terms AS (SELECT doc_id, line_pos, {_terms_of('line')} AS ts FROM docs),
toks AS (
  SELECT doc_id, line_pos, (generate_subscripts(ts, 1) - 1)::INT AS token_no, unnest(ts) AS term
  FROM line_terms
)"""

INDEX_CTES = CORPUS_CTES + """,
counts AS (SELECT term, doc_id, count(*)::BIGINT AS n FROM toks GROUP BY term, doc_id),
tf AS (SELECT term, doc_id, 1 + log10(n) AS tf FROM counts),
idf AS (
  SELECT term, count(*)::BIGINT AS df, log10(1 + (max(n_docs) // count(*))) AS idf
  FROM tf, n_docs GROUP BY term
),
tfidf AS (SELECT term, doc_id, tf * idf AS tfidf FROM tf JOIN idf USING (term))"""


def index_ctes(lines: str) -> str:
    """CTEs up to ``tfidf(term, doc_id, tfidf)`` over CTEs ``lines(doc_id, line)`` and ``n_docs(n_docs)``."""
    return f"""toks AS (SELECT doc_id, unnest({_terms_of('line')}) AS term FROM {lines}),
counts AS (SELECT term, doc_id, count(*)::BIGINT AS n FROM toks GROUP BY term, doc_id),
tf AS (SELECT term, doc_id, 1 + log10(n) AS tf FROM counts),
idf AS (SELECT term, log10(1 + (max(n_docs) // count(*))) AS idf FROM tf, n_docs GROUP BY term),
tfidf AS (SELECT term, doc_id, tf * idf AS tfidf FROM tf JOIN idf USING (term))"""


def query_cte(query: str, lowercase: bool = False) -> str:
    q = query.replace("'", "''")
    src = f"lower('{q}')" if lowercase else f"'{q}'"
    return f"""q AS (
  SELECT w AS term, count(*)::BIGINT AS qtf
  FROM (SELECT unnest(string_split({src}, ' ')) AS w) WHERE w <> '' GROUP BY w
)"""


READ_CORPUS_SQL = f"WITH {CORPUS_CTES} SELECT doc_id, line_pos, line FROM docs"

TOKENIZE_SQL = f"WITH {CORPUS_CTES} SELECT doc_id, line_pos, token_no, term FROM toks"

CORPUS_SIZE_SQL = f"WITH {CORPUS_CTES} SELECT n_docs FROM n_docs"

DOC_WORD_COUNT_SQL = f"WITH {INDEX_CTES} SELECT term, doc_id, n FROM counts"

TERM_FREQUENCY_SQL = f"WITH {INDEX_CTES} SELECT term, doc_id, tf FROM tf"

DOCUMENT_FREQUENCY_IDF_SQL = f"WITH {INDEX_CTES} SELECT term, df, idf FROM idf"

TFIDF_INDEX_SQL = f"WITH {INDEX_CTES} SELECT term, doc_id, tfidf FROM tfidf"

INVERTED_INDEX_SQL = f"""WITH {INDEX_CTES}
SELECT term, count(*)::BIGINT AS df,
       list({{'doc_id': doc_id, 'tf': tf}} ORDER BY doc_id) AS postings
FROM tf GROUP BY term"""

DOCUMENT_TOKEN_TOTALS_SQL = f"""WITH {INDEX_CTES},
per_doc AS (SELECT doc_id, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms FROM counts GROUP BY doc_id)
SELECT d.doc_id, count(d.line_pos)::BIGINT AS n_lines,
       coalesce(max(p.n_tokens), 0)::BIGINT AS n_tokens, coalesce(max(p.n_terms), 0)::BIGINT AS n_terms
FROM docs d LEFT JOIN per_doc p USING (doc_id) GROUP BY d.doc_id"""

TOP_TERMS_BY_DF_SQL = f"""WITH {INDEX_CTES}
SELECT (row_number() OVER (ORDER BY df DESC, term))::INT AS position, term, df
FROM idf ORDER BY df DESC, term LIMIT 100"""

KEYWORD_SEARCH_SQL = f"""WITH {INDEX_CTES}, {query_cte(DEFAULT_QUERY)}
SELECT doc_id, sum(qtf * tfidf) AS score FROM tfidf JOIN q USING (term) GROUP BY doc_id"""

CASE_INSENSITIVE_SEARCH_SQL = f"""WITH {INDEX_CTES}, {query_cte(DEFAULT_QUERY, lowercase=True)}
SELECT doc_id, sum(qtf * tfidf) AS score FROM tfidf JOIN q USING (term) GROUP BY doc_id"""

MATCH_QUERY_SQL = f"""WITH {INDEX_CTES}, {query_cte(DEFAULT_QUERY)}
SELECT term, doc_id, qtf, tfidf FROM tfidf JOIN q USING (term)"""

TOP_K_SEARCH_SQL = f"""WITH {INDEX_CTES}, {query_cte(DEFAULT_QUERY)},
s AS (SELECT doc_id, sum(qtf * tfidf) AS score FROM tfidf JOIN q USING (term) GROUP BY doc_id)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, doc_id))::INT AS position, doc_id, score
FROM s ORDER BY round(score, 9) DESC, doc_id LIMIT 10"""

BATCH_KEYWORD_SEARCH_SQL = f"""WITH {INDEX_CTES},
reqs AS (SELECT DISTINCT request_id, query_text FROM search_requests WHERE query_text IS NOT NULL),
words AS (
  SELECT request_id, w AS term, count(*)::BIGINT AS qtf
  FROM (SELECT request_id, unnest(string_split(query_text, ' ')) AS w FROM reqs)
  WHERE w <> '' GROUP BY request_id, w
),
scores AS (
  SELECT request_id, doc_id, sum(qtf * tfidf) AS score
  FROM words JOIN tfidf USING (term) GROUP BY request_id, doc_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, doc_id) AS rank
  FROM scores
)
SELECT request_id, rank::INT AS rank, doc_id, score FROM ranked WHERE rank <= 10"""

READ_TERM_SCORES_SQL = f"WITH {INDEX_CTES} SELECT term, doc_id, tfidf AS value FROM tfidf"

TEXT_LAYOUT_SEARCH_SQL = f"""WITH {INDEX_CTES}, {query_cte(LAYOUT_QUERY)}
SELECT doc_id, sum(qtf * tfidf) AS score FROM tfidf JOIN q USING (term) GROUP BY doc_id"""

DOCUMENT_KEYWORDS_SQL = f"""WITH {INDEX_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 12) DESC, term) AS position FROM tfidf
)
SELECT doc_id, position::INT AS position, term, tfidf FROM ranked WHERE position <= 10"""

RELATED_DOCUMENTS_SQL = f"""WITH {INDEX_CTES},
lengths AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS length FROM tfidf GROUP BY doc_id),
products AS (
  SELECT a.doc_id, b.doc_id AS other_doc_id, sum(a.tfidf * b.tfidf) AS product
  FROM tfidf a JOIN tfidf b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id
),
cosines AS (
  SELECT p.doc_id, other_doc_id, least(product / (a.length * b.length), 1.0) AS similarity
  FROM products p JOIN lengths a ON p.doc_id = a.doc_id JOIN lengths b ON p.other_doc_id = b.doc_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(similarity, 12) DESC, other_doc_id) AS position FROM cosines
)
SELECT doc_id, position::INT AS position, other_doc_id, similarity FROM ranked WHERE position <= 5"""

SEARCH_STORED_INDEX_SQL = KEYWORD_SEARCH_SQL

DOCUMENTS_KEYWORD_SEARCH_SQL = f"""WITH
lines AS (
  SELECT doc_id, (generate_subscripts(ls, 1) - 1)::BIGINT AS line_pos, unnest(ls) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS ls FROM documents)
),
n_docs AS (SELECT count(DISTINCT doc_id)::BIGINT AS n_docs FROM documents),
{index_ctes('lines')},
{query_cte(DOCUMENTS_QUERY)}
SELECT doc_id, sum(qtf * tfidf) AS score FROM tfidf JOIN q USING (term) GROUP BY doc_id"""

SEARCH_LOG_REPORT_SQL = f"""WITH {INDEX_CTES},
texts AS (
  SELECT query_text, count(*)::BIGINT AS n_requests
  FROM (SELECT DISTINCT request_id, query_text FROM search_requests WHERE query_text IS NOT NULL) GROUP BY query_text
),
words AS (SELECT DISTINCT query_text, w AS term FROM (SELECT query_text, unnest(string_split(query_text, ' ')) AS w FROM texts) WHERE w <> ''),
found AS (SELECT query_text, count(DISTINCT doc_id)::BIGINT AS n FROM words JOIN counts USING (term) GROUP BY query_text),
missing AS (SELECT query_text, list(term ORDER BY term) AS unknown FROM words WHERE term NOT IN (SELECT term FROM counts) GROUP BY query_text)
SELECT query_text, n_requests, coalesce(n, 0) AS n_documents, coalesce(unknown, []::VARCHAR[]) AS unknown_words
FROM texts LEFT JOIN found USING (query_text) LEFT JOIN missing USING (query_text)"""
