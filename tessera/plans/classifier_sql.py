"""DuckDB SQL stating the results of the classifier jobs over ``case_lines``.

:func:`classifier_ctes` states the whole model chain over any CTE named
``records`` (source_file, line_no, case_number, status, occupation, wage,
state), so the same statements check records parsed from export lines and
records derived from other tables.
"""

from __future__ import annotations

from tessera.operators.bayes import TIE_TOLERANCE
from tessera.operators.features import SAMPLE_SEED, SPLIT_SEED, TRAIN_SHARE
from tessera.sources.case_csv import DECIMAL_PATTERN

_FIELD = r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
_LINE10 = rf"^{_FIELD}(?:,{_FIELD}){{9}}$"

PARSE_CTES = rf"""
base AS (
  SELECT source_file, line_no, line FROM case_lines
  WHERE NOT starts_with(line, 'CASE_STATUS') AND line <> ''
),
parsed AS (
  SELECT source_file, line_no, line,
         CASE WHEN regexp_matches(line, '{_LINE10}') THEN
           list_transform(regexp_extract_all(',' || line, ',({_FIELD})', 1),
             lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)
         END AS v
  FROM base
),
cls AS (
  SELECT source_file, line_no, line, v[10] AS case_number, v[1] AS status, v[3] AS occupation,
         CASE WHEN regexp_matches(v[6], '{DECIMAL_PATTERN}') THEN CAST(v[6] AS DOUBLE) END AS wage,
         v[9] AS state,
         CASE WHEN v IS NULL THEN 'fields' WHEN NOT regexp_matches(v[6], '{DECIMAL_PATTERN}') THEN 'wage' END AS reason
  FROM parsed
),
records AS (
  SELECT source_file, line_no, case_number, status, occupation, wage, state FROM cls WHERE reason IS NULL
)"""


def hash_u(seed: str, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


def classifier_ctes() -> str:
    """The model chain over a CTE ``records``."""
    tol = repr(TIE_TOLERANCE)
    return f"""
feat AS (
  SELECT *, (CASE WHEN status IN ('CERTIFIED', 'CERTIFIED-WITHDRAWN') THEN 1 ELSE 0 END)::INT AS label,
         (CASE WHEN wage < 100000 THEN 0 WHEN wage < 180000 THEN 1 ELSE 2 END)::INT AS bucket,
         {hash_u(SPLIT_SEED, 'case_number')} < {TRAIN_SHARE} AS is_train
  FROM records
),
dict AS (
  SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS idx
  FROM (SELECT DISTINCT 'occupation' AS feature, occupation AS value FROM records
        UNION SELECT DISTINCT 'state', state FROM records)
),
sizes AS (
  SELECT count(*) FILTER (WHERE feature = 'occupation') AS n_occ,
         count(*) FILTER (WHERE feature = 'state') AS n_state,
         (3 + count(*))::INT AS size FROM dict
),
slots AS (
  SELECT 'wage_bucket' AS feature, CAST(b AS VARCHAR) AS value, b::INT AS slot FROM range(3) t(b)
  UNION ALL
  SELECT feature, value, (CASE WHEN feature = 'occupation' THEN 3 + idx ELSE 3 + n_occ + idx END)::INT
  FROM dict, sizes
),
train AS (SELECT * FROM feat WHERE is_train),
test AS (SELECT * FROM feat WHERE NOT is_train),
priors AS (
  SELECT l.label, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () AS prior
  FROM (SELECT unnest([0, 1])::INT AS label) l
  LEFT JOIN (SELECT label, count(*) AS n FROM train GROUP BY label) c USING (label)
),
train_values AS (
  SELECT 'wage_bucket' AS feature, CAST(bucket AS VARCHAR) AS value, label FROM train
  UNION ALL SELECT 'occupation', occupation, label FROM train
  UNION ALL SELECT 'state', state, label FROM train
),
counts AS (
  SELECT s.feature, s.value, l.label, count(t.label)::BIGINT AS n
  FROM slots s CROSS JOIN (SELECT unnest([0, 1])::INT AS label) l
  LEFT JOIN train_values t ON t.feature = s.feature AND t.value = s.value AND t.label = l.label
  GROUP BY s.feature, s.value, l.label
),
laplace AS (
  SELECT c.feature, c.value, c.label, c.n, (c.n + 1.0) / (p.n + 2.0) AS prob
  FROM counts c JOIN priors p USING (label)
),
m_estimate AS (
  SELECT c.feature, c.value, c.label, c.n, (c.n + 1.5) / (p.n + 3.0) AS prob
  FROM counts c JOIN priors p USING (label)
),
lp AS (
  SELECT feature, value, max(ln(prob)) FILTER (WHERE label = 0) AS lp0,
         max(ln(prob)) FILTER (WHERE label = 1) AS lp1
  FROM laplace GROUP BY feature, value
),
hand AS (
  SELECT t.source_file, t.line_no, t.label,
         (SELECT ln(prior) FROM priors WHERE label = 1) + w.lp1 + o.lp1 + s.lp1 AS log_yes,
         (SELECT ln(prior) FROM priors WHERE label = 0) + w.lp0 + o.lp0 + s.lp0 AS log_no
  FROM test t
  JOIN lp w ON w.feature = 'wage_bucket' AND w.value = CAST(t.bucket AS VARCHAR)
  JOIN lp o ON o.feature = 'occupation' AND o.value = t.occupation
  JOIN lp s ON s.feature = 'state' AND s.value = t.state
),
hand_pred AS (
  SELECT *, (CASE WHEN log_no - log_yes > {tol} * greatest(abs(log_no), abs(log_yes)) THEN 0 ELSE 1 END)::INT
         AS prediction
  FROM hand
),
multi_model AS (
  SELECT c.label, s.slot,
         ln((p.n + 1.0) / ((SELECT sum(n) FROM priors) + 2.0)) AS log_prior,
         ln((c.n + 1.0) / (3.0 * p.n + (SELECT size FROM sizes))) AS log_theta
  FROM counts c JOIN slots s USING (feature, value) JOIN priors p USING (label)
),
theta AS (
  SELECT slot, max(log_theta) FILTER (WHERE label = 0) AS t0, max(log_theta) FILTER (WHERE label = 1) AS t1,
         max(log_prior) FILTER (WHERE label = 0) AS p0, max(log_prior) FILTER (WHERE label = 1) AS p1
  FROM multi_model GROUP BY slot
),
test_slots AS (
  SELECT t.source_file, t.line_no, t.label, t.bucket AS wage_slot, o.slot AS occupation_slot, s.slot AS state_slot,
         (SELECT size FROM sizes) AS size
  FROM test t
  JOIN slots o ON o.feature = 'occupation' AND o.value = t.occupation
  JOIN slots s ON s.feature = 'state' AND s.value = t.state
),
multi AS (
  SELECT x.source_file, x.line_no, x.label,
         a.p0 + a.t0 + b.t0 + c.t0 AS score_0, a.p1 + a.t1 + b.t1 + c.t1 AS score_1
  FROM test_slots x JOIN theta a ON a.slot = x.wage_slot JOIN theta b ON b.slot = x.occupation_slot
  JOIN theta c ON c.slot = x.state_slot
),
multi_pred AS (
  SELECT *, (CASE WHEN score_1 - score_0 > {tol} * greatest(abs(score_0), abs(score_1)) THEN 1 ELSE 0 END)::INT
         AS prediction
  FROM multi
),
majority AS (
  SELECT source_file, line_no, label,
         (CASE WHEN (SELECT n FROM priors WHERE label = 1) >= (SELECT n FROM priors WHERE label = 0)
               THEN 1 ELSE 0 END)::INT AS prediction
  FROM test
),
scores AS (
  SELECT 'handwritten' AS model, source_file, line_no, label, prediction FROM hand_pred
  UNION ALL SELECT 'multinomial', source_file, line_no, label, prediction FROM multi_pred
  UNION ALL SELECT 'majority', source_file, line_no, label, prediction FROM majority
),
comparison AS (
  SELECT model, (SELECT sum(n) FROM priors)::BIGINT AS n_train, count(*)::BIGINT AS n_test,
         sum(CASE WHEN prediction = label THEN 1 ELSE 0 END)::BIGINT AS correct,
         sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
  FROM scores GROUP BY model
)"""


def _with(records_ctes: str, tail: str) -> str:
    return f"WITH {records_ctes},{classifier_ctes()}\n{tail}"


READ_CASE_CSV_SQL = f"WITH {PARSE_CTES} SELECT * FROM records"

CASE_LINE_REJECTS_SQL = f"WITH {PARSE_CTES} SELECT source_file, line_no, line, reason FROM cls WHERE reason IS NOT NULL"

BINARIZE_LABEL_SQL = _with(PARSE_CTES, "SELECT source_file, line_no, status, label FROM feat")

WAGE_BUCKET_SQL = _with(PARSE_CTES, "SELECT source_file, line_no, wage, bucket FROM feat")

CATEGORY_INDEX_SQL = _with(PARSE_CTES, "SELECT feature, value, idx FROM dict")

ONE_HOT_FEATURES_SQL = _with(PARSE_CTES, """SELECT f.source_file, f.line_no, f.label, f.bucket AS wage_slot,
       o.slot AS occupation_slot, s.slot AS state_slot, (SELECT size FROM sizes) AS size
FROM feat f JOIN slots o ON o.feature = 'occupation' AND o.value = f.occupation
JOIN slots s ON s.feature = 'state' AND s.value = f.state""")

CASE_SAMPLE_SQL = f"""WITH {PARSE_CTES}
SELECT source_file, line_no, case_number FROM (
  SELECT *, row_number() OVER (ORDER BY {hash_u(SAMPLE_SEED, 'case_number')}, source_file, line_no) AS rk
  FROM records
) WHERE rk <= 40000"""

TRAIN_TEST_SPLIT_SQL = _with(PARSE_CTES, "SELECT source_file, line_no, case_number, is_train FROM feat")

CLASS_PRIORS_SQL = _with(PARSE_CTES, "SELECT label, n, prior FROM priors")

FEATURE_CLASS_COUNTS_SQL = _with(PARSE_CTES, "SELECT feature, value, label, n FROM counts")

LAPLACE_LIKELIHOODS_SQL = _with(PARSE_CTES, "SELECT feature, value, label, n, prob FROM laplace")

M_ESTIMATE_LIKELIHOODS_SQL = _with(PARSE_CTES, "SELECT feature, value, label, n, prob FROM m_estimate")

HANDWRITTEN_NB_PREDICT_SQL = _with(
    PARSE_CTES, "SELECT source_file, line_no, label, log_yes, log_no, prediction FROM hand_pred")

MULTINOMIAL_NB_FIT_SQL = _with(PARSE_CTES, "SELECT label, slot, log_prior, log_theta FROM multi_model")

MULTINOMIAL_NB_PREDICT_SQL = _with(
    PARSE_CTES, "SELECT source_file, line_no, label, score_0, score_1, prediction FROM multi_pred")

PREDICTION_ACCURACY_SQL = _with(PARSE_CTES, """SELECT m.model, l.label,
       count(s.line_no)::BIGINT AS n,
       coalesce(sum(CASE WHEN s.prediction = s.label THEN 1 ELSE 0 END), 0)::BIGINT AS correct,
       sum(CASE WHEN s.prediction = s.label THEN 1 ELSE 0 END) / nullif(count(s.line_no), 0) AS accuracy
FROM (SELECT unnest(['handwritten', 'multinomial']) AS model) m
CROSS JOIN (SELECT unnest(['0', '1', 'all']) AS label) l
LEFT JOIN scores s ON s.model = m.model AND (l.label = 'all' OR CAST(s.label AS VARCHAR) = l.label)
GROUP BY m.model, l.label""")

NB_CLASSIFIER_COMPARISON_SQL = _with(PARSE_CTES, "SELECT model, n_train, n_test, correct, accuracy FROM comparison")

_SAMPLED_RECORDS = PARSE_CTES.replace("\nrecords AS (", "\nall_records AS (") + f""",
records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY {hash_u(SAMPLE_SEED, 'case_number')}, source_file, line_no) AS rk
    FROM all_records
  ) WHERE rk <= 40000
)"""

NB_COMPARISON_ON_SAMPLE_SQL = _with(
    _SAMPLED_RECORDS, "SELECT model, n_train, n_test, correct, accuracy FROM comparison")

PENDING_CASE_SCORING_SQL = f"""WITH {PARSE_CTES},
feat AS (
  SELECT *, (status IN ('CERTIFIED', 'CERTIFIED-WITHDRAWN'))::INT AS label,
         (CASE WHEN wage < 100000 THEN 0 WHEN wage < 180000 THEN 1 ELSE 2 END)::VARCHAR AS bucket
  FROM records
),
decided AS (SELECT * FROM feat WHERE NOT starts_with(status, 'PENDING')),
classes AS (SELECT label, count(*) AS n_c, count(*) / (SELECT count(*) FROM decided) AS prior FROM decided GROUP BY label),
seen AS (
  SELECT feature, value, label, count(*) AS n
  FROM (SELECT label, 'bucket' AS feature, bucket AS value FROM decided
        UNION ALL SELECT label, 'occupation', occupation FROM decided
        UNION ALL SELECT label, 'state', state FROM decided) GROUP BY ALL
),
scores AS (
  SELECT f.source_file, f.line_no, f.case_number, c.label,
         c.prior * (coalesce(b.n, 0) + 1) / (n_c + 2) * (coalesce(o.n, 0) + 1) / (n_c + 2) * (coalesce(s.n, 0) + 1) / (n_c + 2) AS s
  FROM feat f CROSS JOIN classes c
  LEFT JOIN seen b ON b.feature = 'bucket' AND b.value = f.bucket AND b.label = c.label
  LEFT JOIN seen o ON o.feature = 'occupation' AND o.value = f.occupation AND o.label = c.label
  LEFT JOIN seen s ON s.feature = 'state' AND s.value = f.state AND s.label = c.label
  WHERE starts_with(f.status, 'PENDING')
),
wide AS (
  SELECT source_file, line_no, case_number, max(s) FILTER (WHERE label = 1) AS s1, max(s) FILTER (WHERE label = 0) AS s0
  FROM scores GROUP BY source_file, line_no, case_number
)
SELECT source_file, line_no, case_number, s1 / (s0 + s1) AS p_certified,
       (s1 >= s0 * (1 - {TIE_TOLERANCE!r}))::INT AS prediction FROM wide"""
