"""Reference SQL (DuckDB dialect) for the LIBSVM parsing and naive Bayes jobs.

The naive Bayes statements spell the model out relationally (parameter table,
dot products by join, arg-max by ranking), independently of the jobs' inline
expressions.
"""

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Every line parsed: fields split on spaces/tabs after trimming; first failing check names the error.
_PARSED = r"""
width AS (SELECT max(line_no) AS v FROM feature_terms),
trimmed AS (
  SELECT path, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s FROM libsvm_lines
),
fields AS (
  SELECT path, line_no, s, string_split_regex(s, '[ \t]+') AS f FROM trimmed
),
pieces AS (
  SELECT path, line_no, s, f[1] AS head, f[2:] AS cells, w.v AS v,
         list_transform(f[2:], lambda c: TRY_CAST(split_part(c, ':', 1) AS BIGINT)) AS idx,
         list_transform(f[2:], lambda c: TRY_CAST(split_part(c, ':', 2) AS DOUBLE)) AS vals
  FROM fields, width w
),
checked AS (
  SELECT *, CASE
    WHEN s = '' THEN 'blank'
    WHEN NOT regexp_full_match(head, '""" + _NUMBER + r"""')
      OR TRY_CAST(head AS DOUBLE) NOT IN (SELECT label::DOUBLE FROM topics) THEN 'label'
    WHEN NOT coalesce(list_bool_and(list_transform(cells, lambda c: regexp_full_match(c, '[0-9]+:""" + _NUMBER + r"""'))), true)
      THEN 'cell'
    WHEN NOT coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1 AND i <= v)), true) THEN 'range'
    WHEN NOT coalesce(list_bool_and(list_transform(range(1, len(idx)), lambda k: idx[k + 1] > idx[k])), true) THEN 'order'
  END AS error
  FROM pieces
),
parsed AS (
  SELECT path, line_no, error IS NULL AS valid, error,
         CASE WHEN error IS NULL THEN TRY_CAST(head AS DOUBLE)::INT END AS label,
         CASE WHEN error IS NULL THEN list_transform(idx, lambda i: i::INT) END AS indices,
         CASE WHEN error IS NULL THEN vals END AS vals
  FROM checked
)"""

PARSE_LIBSVM_LINES_SQL = f"""
WITH {_PARSED}
SELECT path, line_no, valid, error, label, indices, vals FROM parsed
"""

LIBSVM_MATRIX_PROFILE_SQL = f"""
WITH {_PARSED},
nz AS (SELECT path, label, list_filter(vals, lambda x: x <> 0) AS nzv FROM parsed WHERE valid)
SELECT path, label, count(*)::BIGINT AS n_rows, sum(len(nzv))::BIGINT AS n_cells,
       max(list_max(nzv)) AS max_value, sum(len(nzv)) / count(*) AS mean_cells
FROM nz GROUP BY path, label
"""

CONFLICTING_LABEL_VECTORS_SQL = f"""
WITH {_PARSED},
vec AS (
  SELECT label, array_to_string(list_transform(
           list_filter(list_zip(indices, vals), lambda c: c[2] <> 0),
           lambda c: c[1]::VARCHAR || ':' || CASE WHEN c[2] = floor(c[2]) THEN c[2]::HUGEINT::VARCHAR
                                             ELSE c[2]::VARCHAR END), ' ') AS cells
  FROM parsed WHERE valid AND starts_with(path, 'classify_input/')
)
SELECT coalesce(cells, '') AS cells, list(DISTINCT label ORDER BY label) AS labels, count(*)::BIGINT AS n_rows
FROM vec GROUP BY coalesce(cells, '') HAVING count(DISTINCT label) >= 2
"""


def _naive_bayes(train_filter: str) -> str:
    """CTEs fitting naive Bayes (λ = 1) on the valid training lines passing `train_filter`."""
    return f"""
lines AS (
  SELECT path, line_no, label, indices, vals,
         ('0x' || substr(md5('42:' || path || ':' || line_no::VARCHAR), 1, 8))::BIGINT % 10000 < 8000 AS is_train
  FROM parsed WHERE valid AND starts_with(path, 'classify_input/')
),
train AS (SELECT * FROM lines WHERE {train_filter}),
classes AS (SELECT label, count(*) AS rows_c FROM train GROUP BY label),
tcells AS (SELECT label, unnest(indices) AS i, unnest(vals) AS x FROM train),
sums AS (SELECT label, i, sum(x) AS s FROM tcells GROUP BY label, i),
totals AS (SELECT c.label, coalesce(sum(t.x), 0) AS total FROM classes c LEFT JOIN tcells t ON t.label = c.label
           GROUP BY c.label),
params AS (
  SELECT c.label, j::INT AS feature_index,
         ln((c.rows_c + 1) / ((SELECT count(*) FROM train) + (SELECT count(*) FROM classes))) AS log_prior,
         ln((coalesce(s.s, 0) + 1) / (t.total + w.v)) AS log_likelihood
  FROM classes c JOIN totals t ON t.label = c.label CROSS JOIN width w CROSS JOIN range(1, w.v + 1) r(j)
  LEFT JOIN sums s ON s.label = c.label AND s.i = j
)"""


def _scores(rows: str) -> str:
    """CTEs scoring `rows` (path, line_no, label, indices, vals) with `params`."""
    return f"""
to_score AS ({rows}),
scells AS (SELECT path, line_no, unnest(indices) AS i, unnest(vals) AS x FROM to_score),
dots AS (
  SELECT s.path, s.line_no, p.label AS cls, sum(s.x * p.log_likelihood) AS d
  FROM scells s JOIN params p ON p.feature_index = s.i GROUP BY ALL
),
priors AS (SELECT DISTINCT label AS cls, log_prior FROM params),
scores AS (
  SELECT t.path, t.line_no, t.label, pr.cls, pr.log_prior + coalesce(d.d, 0) AS score
  FROM to_score t CROSS JOIN priors pr
  LEFT JOIN dots d ON d.path = t.path AND d.line_no = t.line_no AND d.cls = pr.cls
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, line_no ORDER BY score DESC, cls) AS rk,
         exp(score - max(score) OVER (PARTITION BY path, line_no)) AS e
  FROM scores
),
predictions AS (
  SELECT path, line_no, any_value(label) AS label, min(cls) FILTER (WHERE rk = 1) AS prediction,
         list(e / 1.0 ORDER BY cls) AS es
  FROM ranked GROUP BY path, line_no
)"""


NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH {_PARSED}, {_naive_bayes('true')}
SELECT label::INT AS label, feature_index, log_prior, log_likelihood FROM params
"""

_HOLDOUT = f"""
WITH {_PARSED}, {_naive_bayes('is_train')},
{_scores('SELECT path, line_no, label, indices, vals FROM lines WHERE NOT is_train')}"""

EVALUATE_NAIVE_BAYES_SQL = _HOLDOUT + """
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       CASE WHEN count(*) > 0 THEN n_correct / n END AS accuracy
FROM predictions
"""

CONFUSION_MATRIX_NAIVE_BAYES_SQL = _HOLDOUT + """
SELECT label::INT AS label, prediction::INT AS prediction, count(*)::BIGINT AS n FROM predictions GROUP BY ALL
"""

NAIVE_BAYES_TOP_FEATURES_SQL = f"""
WITH {_PARSED}, {_naive_bayes('true')},
frozen AS (
  SELECT trim(term) AS term, max(line_no)::INT AS feature_index FROM feature_terms
  WHERE trim(term) <> '' GROUP BY trim(term)
),
ranked AS (
  SELECT label, feature_index, log_likelihood,
         row_number() OVER (PARTITION BY label ORDER BY log_likelihood DESC, feature_index) AS rank
  FROM params QUALIFY rank <= 10
)
SELECT r.label::INT AS label, r.rank::INT AS rank, t.class_name, r.feature_index, f.term, r.log_likelihood
FROM ranked r JOIN topics t ON t.label = r.label LEFT JOIN frozen f ON f.feature_index = r.feature_index
"""

CLASSIFY_NAIVE_BAYES_SQL = f"""
WITH {_PARSED}, {_naive_bayes('true')},
{_scores("SELECT path, line_no, label, indices, vals FROM parsed WHERE valid AND starts_with(path, 'fileclassify/')")}
SELECT p.path, p.line_no, p.prediction::INT AS prediction, t.class_name,
       list_transform(p.es, lambda x: x / list_sum(p.es)) AS probability
FROM predictions p JOIN topics t ON t.label = p.prediction
"""
