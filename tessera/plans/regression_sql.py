"""DuckDB SQL stating the line classification and the cross-product sums of the regression jobs."""

from __future__ import annotations

# A number has a digit, at most one point and perhaps a sign and an exponent.
NUMBER = r"^[-+]?(\d+|\d+\.\d*|\.\d+)([eE][-+]?\d+)?$"

LINE_CTES = f"""
base AS (
  SELECT file_name, line_no, line, list_transform(string_split(line, ','), lambda f: trim(f, ' ')) AS fields
  FROM regression_lines
),
field_counts AS (
  SELECT file_name, len(string_split(line, ',')) AS nf, count(*) AS n
  FROM regression_lines WHERE line <> '' GROUP BY file_name, nf
),
widths AS (
  SELECT file_name, nf AS width FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, nf DESC) AS rk FROM field_counts
  ) WHERE rk = 1
),
cls AS (
  SELECT b.file_name, b.line_no, b.line, b.fields,
         CASE WHEN b.line = '' OR w.width IS NULL OR len(b.fields) <> w.width THEN 'width'
              WHEN NOT list_aggregate(list_transform(b.fields, lambda f: regexp_matches(f, '{NUMBER}')),
                                      'bool_and') THEN 'number' END AS reason
  FROM base b LEFT JOIN widths w USING (file_name)
),
valid AS (
  SELECT file_name, line_no, CAST(fields[1] AS DOUBLE) AS y,
         list_transform(fields[2:], lambda f: CAST(f AS DOUBLE)) AS x
  FROM cls WHERE reason IS NULL
),
design AS (SELECT file_name, line_no, y, list_concat([1.0::DOUBLE], x) AS features FROM valid)"""

READ_LABELED_CSV_SQL = f"WITH {LINE_CTES} SELECT file_name, line_no, y, x FROM valid"

REGRESSION_REJECTED_LINES_SQL = f"WITH {LINE_CTES} SELECT file_name, line_no, line, reason FROM cls WHERE reason IS NOT NULL"

DESIGN_MATRIX_SQL = f"WITH {LINE_CTES} SELECT file_name, line_no, y, features FROM design"

GRAM_MATRIX_SQL = f"""WITH {LINE_CTES},
d1 AS (SELECT file_name, features, unnest(range(len(features)))::INT AS i FROM design),
d2 AS (SELECT file_name, features, i, unnest(range(len(features)))::INT AS j FROM d1)
SELECT file_name, i, j, sum(features[i + 1] * features[j + 1]) AS value FROM d2 GROUP BY file_name, i, j"""

MOMENT_VECTOR_SQL = f"""WITH {LINE_CTES},
d1 AS (SELECT file_name, features, y, unnest(range(len(features)))::INT AS i FROM design)
SELECT file_name, i, sum(features[i + 1] * y) AS value FROM d1 GROUP BY file_name, i"""
