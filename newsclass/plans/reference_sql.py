"""Reference SQL (DuckDB dialect) stating what the corpus and vocabulary jobs return.

Each constant is a complete query over views named like the input tables. Tests
run them in DuckDB and compare with the Spark jobs; they restate the rules
independently (relational set logic instead of the jobs' inline expressions).
"""

def _tokens_from(source: str) -> str:
    """Tokens of every document of `source`, with 1-based position: lower-case, then
    maximal runs of letters, number characters and underscores."""
    return r"""
tok_arrays AS (
  SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+') AS toks
  FROM """ + source + r"""
),
tokens AS (
  SELECT doc_id, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos
  FROM tok_arrays WHERE len(toks) > 0
)"""


_TOKENS = _tokens_from("articles")

# Lemma of every distinct token: candidates are the token, its exception lemmas, or
# (without exceptions) the plural rules; the shortest candidate in the lexicon wins.
_LEMMAS = r"""
dtok AS (SELECT DISTINCT token FROM tokens),
exc AS (SELECT DISTINCT token, lemma FROM noun_exceptions),
cands AS (
  SELECT token, token AS cand, 0 AS ord FROM dtok
  UNION ALL SELECT d.token, e.lemma, 1 FROM dtok d JOIN exc e ON d.token = e.token
  UNION ALL SELECT token, cand, ord FROM (
    SELECT token, left(token, length(token) - 1) AS cand, 2 AS ord FROM dtok WHERE ends_with(token, 's')
    UNION ALL SELECT token, left(token, length(token) - 3) || 's', 3 FROM dtok WHERE ends_with(token, 'ses')
    UNION ALL SELECT token, left(token, length(token) - 3) || 'f', 4 FROM dtok WHERE ends_with(token, 'ves')
    UNION ALL SELECT token, left(token, length(token) - 3) || 'x', 5 FROM dtok WHERE ends_with(token, 'xes')
    UNION ALL SELECT token, left(token, length(token) - 3) || 'z', 6 FROM dtok WHERE ends_with(token, 'zes')
    UNION ALL SELECT token, left(token, length(token) - 4) || 'ch', 7 FROM dtok WHERE ends_with(token, 'ches')
    UNION ALL SELECT token, left(token, length(token) - 4) || 'sh', 8 FROM dtok WHERE ends_with(token, 'shes')
    UNION ALL SELECT token, left(token, length(token) - 3) || 'man', 9 FROM dtok WHERE ends_with(token, 'men')
    UNION ALL SELECT token, left(token, length(token) - 3) || 'y', 10 FROM dtok WHERE ends_with(token, 'ies')
  ) r WHERE token NOT IN (SELECT token FROM exc)
),
kept AS (
  SELECT token, cand, row_number() OVER (PARTITION BY token ORDER BY length(cand), ord, cand) AS rn
  FROM cands WHERE cand IN (SELECT lemma FROM noun_lexicon)
),
lemmas AS (
  SELECT d.token, coalesce(k.cand, d.token) AS lemma
  FROM dtok d LEFT JOIN (SELECT token, cand FROM kept WHERE rn = 1) k ON d.token = k.token
),
occ AS (SELECT t.doc_id, t.pos, t.token, l.lemma FROM tokens t JOIN lemmas l ON t.token = l.token)"""

# Class of each article: folder name trimmed and case-folded, matching exactly one topic.
def _classes_of(source: str) -> str:
    return r"""
topic_keys AS (
  SELECT k, min(label) AS label FROM (
    SELECT lower(class_dir) AS k, label FROM topics UNION SELECT lower(class_name), label FROM topics
  ) GROUP BY k HAVING count(DISTINCT label) = 1
),
resolved AS (
  SELECT a.doc_id, tk.label FROM """ + source + r""" a
  JOIN topic_keys tk ON tk.k = lower(trim(a.class_dir))
)"""


_CLASSES = _classes_of("articles")

_CONTENT = r"""
content AS (
  SELECT doc_id, pos, lemma AS term FROM occ
  WHERE regexp_full_match(lemma, '\p{L}{3,}') AND lemma NOT IN (SELECT word FROM stop_words)
),
counts AS (
  SELECT r.label, c.term, count(*) AS n FROM content c JOIN resolved r ON c.doc_id = r.doc_id
  GROUP BY r.label, c.term
),
top AS (
  SELECT label, term, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rank
  FROM counts QUALIFY rank <= 40
)"""

TOP_TERMS_PER_CLASS_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}
SELECT t.label::INT AS label, tp.class_name, t.rank::INT AS rank, t.term, t.n::BIGINT AS n
FROM top t JOIN topics tp ON tp.label = t.label
"""

# Articles of both crawls; of those with the same page the latest.
STREAM_TOP_TERMS_SQL = f"""
WITH counting AS (
  SELECT * FROM (SELECT * FROM articles UNION ALL SELECT * FROM recrawled_articles)
  QUALIFY source_url IS NULL OR row_number() OVER (PARTITION BY source_url ORDER BY added_at DESC, doc_id DESC) = 1
), {_tokens_from("counting")}, {_LEMMAS}, {_classes_of("counting")}, {_CONTENT}
SELECT t.label::INT AS label, tp.class_name, t.rank::INT AS rank, t.term, t.n::BIGINT AS n
FROM top t JOIN topics tp ON tp.label = t.label
"""

# Terms of both crawls by month; every version of a page counts.
TOP_TERMS_BY_MONTH_SQL = f"""
WITH arrived AS (SELECT * FROM articles UNION ALL SELECT * FROM recrawled_articles), {_tokens_from("arrived")}, {_LEMMAS}, {_classes_of("arrived")}, {_CONTENT},
monthly AS (
  SELECT date_trunc('month', a.added_at)::DATE AS month, r.label, c.term, count(*) AS n_est
  FROM content c JOIN resolved r ON r.doc_id = c.doc_id JOIN arrived a ON a.doc_id = c.doc_id GROUP BY ALL
)
SELECT m.month, m.label::INT AS label, tp.class_name, row_number() OVER (PARTITION BY m.month, m.label ORDER BY m.n_est DESC, m.term)::INT AS rank,
       m.term, m.n_est::BIGINT AS n_est
FROM monthly m JOIN topics tp ON tp.label = m.label QUALIFY rank <= 40
"""

CLASS_TERM_COUNTS_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}
SELECT label::INT AS label, term, n::BIGINT AS n FROM counts
"""

LEMMATIZE_TOKENS_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}
SELECT token, lemma FROM lemmas
"""

TOKEN_OCCURRENCES_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}
SELECT doc_id, pos::INT AS pos, token, lemma FROM occ
"""

CONTENT_TERMS_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}
SELECT doc_id, pos::INT AS pos, term FROM content
"""

BUILD_VOCABULARY_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}
SELECT term, (row_number() OVER (ORDER BY term))::INT AS feature_index, count(*)::INT AS n_classes
FROM top GROUP BY term
"""

# Built vocabulary, numbered by term.
_VOCAB = r"""
vocab AS (SELECT term, (row_number() OVER (ORDER BY term))::INT AS feature_index FROM (SELECT DISTINCT term FROM top))"""

# Frozen vocabulary file: trimmed non-empty terms, a repeated term keeps its largest line.
_FROZEN = r"""
frozen AS (
  SELECT trim(term) AS term, max(line_no)::INT AS feature_index FROM feature_terms
  WHERE trim(term) <> '' GROUP BY trim(term)
),
width AS (SELECT max(line_no)::INT AS v FROM feature_terms)"""

_CORPUS_CELLS = r"""
hits AS (
  SELECT o.doc_id, o.pos, o.lemma AS term, v.feature_index FROM occ o
  JOIN vocab v ON v.term = o.lemma JOIN resolved r ON r.doc_id = o.doc_id
),
cells AS (SELECT doc_id, feature_index, count(*) AS n FROM hits GROUP BY doc_id, feature_index)"""

MATCH_VOCABULARY_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}, {_VOCAB}, {_CORPUS_CELLS}
SELECT doc_id, pos::INT AS pos, term, feature_index::INT AS feature_index FROM hits
"""

DOCUMENT_TERM_COUNTS_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}, {_VOCAB}, {_CORPUS_CELLS}
SELECT doc_id, feature_index::INT AS feature_index, n::BIGINT AS n FROM cells
"""

BUILD_TRAINING_SET_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}, {_VOCAB}, {_CORPUS_CELLS}
SELECT c.doc_id, r.label::INT AS label, count(*)::INT AS n_terms,
       r.label::VARCHAR || ' ' || string_agg(c.feature_index::VARCHAR || ':' || c.n::VARCHAR, ' '
                                             ORDER BY c.feature_index) AS line
FROM cells c JOIN resolved r ON r.doc_id = c.doc_id GROUP BY c.doc_id, r.label
"""

EMPTY_VECTOR_DOCUMENTS_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}, {_VOCAB}, {_CORPUS_CELLS}
SELECT r.label::INT AS label, count(*)::BIGINT AS n_docs,
       count(*) FILTER (WHERE r.doc_id NOT IN (SELECT doc_id FROM cells))::BIGINT AS n_empty,
       n_empty / n_docs AS share_empty
FROM resolved r GROUP BY r.label
"""

VOCABULARY_DIFF_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}, {_VOCAB}, {_FROZEN}
SELECT coalesce(b.term, f.term) AS term, b.feature_index AS built_index, f.feature_index AS frozen_index,
       CASE WHEN b.term IS NOT NULL AND f.term IS NOT NULL THEN 'both'
            WHEN b.term IS NOT NULL THEN 'built_only' ELSE 'frozen_only' END AS status
FROM vocab b FULL OUTER JOIN frozen f ON b.term = f.term
"""

LOAD_VOCABULARY_SQL = f"""
WITH {_FROZEN}
SELECT term, feature_index FROM frozen
"""

# Incoming documents: one per doc_id, counted against the frozen vocabulary.
_INCOMING_CELLS = r"""
docs AS (SELECT DISTINCT doc_id FROM incoming_documents),
inc_hits AS (
  SELECT o.doc_id, f.feature_index FROM occ o JOIN frozen f ON f.term = o.lemma
),
inc_cells AS (SELECT doc_id, feature_index, count(*) AS n FROM inc_hits GROUP BY doc_id, feature_index),
grid AS (
  SELECT d.doc_id, i AS feature_index FROM docs d, width w, range(1, w.v + 1) t(i)
),
dense AS (
  SELECT g.doc_id, g.feature_index, coalesce(c.n, 0) AS n FROM grid g
  LEFT JOIN inc_cells c ON c.doc_id = g.doc_id AND c.feature_index = g.feature_index
)"""

_INCOMING = (_tokens_from("(SELECT DISTINCT doc_id, text FROM incoming_documents)") + ", " + _LEMMAS
             + ", " + _FROZEN + ", " + _INCOMING_CELLS)

DENSE_TERM_COUNTS_SQL = f"""
WITH {_INCOMING}
SELECT doc_id, feature_index::INT AS feature_index, n::BIGINT AS n FROM dense
"""

FEATURIZE_UNSEEN_SQL = f"""
WITH {_INCOMING}
SELECT doc_id, '1 ' || string_agg(feature_index::VARCHAR || ':' || n::VARCHAR, ' ' ORDER BY feature_index) AS line
FROM dense GROUP BY doc_id
"""

SPARSE_DOCUMENT_VECTORS_SQL = f"""
WITH {_INCOMING}
SELECT d.doc_id, (SELECT v FROM width) AS size,
       coalesce(list(c.feature_index::INT ORDER BY c.feature_index) FILTER (WHERE c.n > 0), []::INT[]) AS indices,
       coalesce(list(c.n::BIGINT ORDER BY c.feature_index) FILTER (WHERE c.n > 0), []::BIGINT[]) AS counts
FROM docs d LEFT JOIN inc_cells c ON c.doc_id = d.doc_id GROUP BY d.doc_id
"""

SPLIT_CORPUS_SQL = f"""
WITH {_CLASSES}
SELECT doc_id, label::INT AS label,
       CASE WHEN ('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 10000 < 8000
            THEN 'train' ELSE 'test' END AS split
FROM resolved
"""

LOAD_LABELLED_CORPUS_SQL = f"""
WITH {_CLASSES}
SELECT a.doc_id, r.label::INT AS label, t.class_name, r.label IS NOT NULL AS valid, coalesce(a.text, '') AS text
FROM articles a LEFT JOIN resolved r ON r.doc_id = a.doc_id LEFT JOIN topics t ON t.label = r.label
"""

DUPLICATE_ARTICLES_SQL = f"""
WITH {_CLASSES}
SELECT min(a.doc_id) AS first_doc_id, list(a.doc_id ORDER BY a.doc_id) AS doc_ids, count(*)::BIGINT AS n_docs,
       coalesce(list(DISTINCT r.label::INT ORDER BY r.label::INT) FILTER (WHERE r.label IS NOT NULL), []::INT[]) AS labels,
       count(DISTINCT r.label) > 1 AS conflicting
FROM articles a LEFT JOIN resolved r ON r.doc_id = a.doc_id
WHERE a.text IS NOT NULL AND a.text <> ''
GROUP BY a.text HAVING count(*) >= 2
"""

DOCUMENT_TOKEN_STATS_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}
SELECT a.doc_id, length(coalesce(a.text, ''))::BIGINT AS n_chars,
       coalesce((SELECT count(*) FROM tokens t WHERE t.doc_id = a.doc_id), 0)::BIGINT AS n_tokens,
       coalesce((SELECT count(*) FROM content c WHERE c.doc_id = a.doc_id), 0)::BIGINT AS n_content,
       coalesce((SELECT count(DISTINCT term) FROM content c WHERE c.doc_id = a.doc_id), 0)::BIGINT
         AS n_distinct_content
FROM articles a
"""

CLASS_BALANCE_SQL = f"""
WITH {_TOKENS}, {_LEMMAS}, {_CLASSES}, {_CONTENT}
SELECT r.label::INT AS label,
       CASE WHEN ('0x' || substr(md5('42:' || r.doc_id::VARCHAR), 1, 8))::BIGINT % 10000 < 8000
            THEN 'train' ELSE 'test' END AS split,
       t.class_name, count(*)::BIGINT AS n_docs,
       count(*) FILTER (WHERE r.doc_id NOT IN (SELECT doc_id FROM content))::BIGINT AS n_no_content
FROM resolved r JOIN topics t ON t.label = r.label GROUP BY 1, 2, 3
"""

ARTICLE_LINES_SQL = r"""
WITH parts AS (
  SELECT doc_id, string_split_regex(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS ls
  FROM articles WHERE text IS NOT NULL AND text <> ''
)
SELECT doc_id, generate_subscripts(ls, 1)::INT AS line_no, unnest(ls) AS line FROM parts
"""

TOKENIZE_ARTICLES_SQL = r"""
SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+') AS tokens FROM articles
"""

# Corpus-trained naive Bayes scoring incoming documents: tokens of both tables (tagged by
# source), vocabulary from the corpus, parameters, then scores of every incoming doc_id.
_TEXT_NAIVE_BAYES = r"""
tok_arrays AS (
  SELECT 'a' AS src, doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+') AS toks FROM articles
  UNION ALL
  SELECT 'i', doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+')
  FROM (SELECT DISTINCT doc_id, text FROM incoming_documents)
),
tokens AS (
  SELECT src, doc_id, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM tok_arrays WHERE len(toks) > 0
), """ + _LEMMAS + """,
occs AS (SELECT t.src, t.doc_id, t.pos, l.lemma FROM tokens t JOIN lemmas l ON t.token = l.token), """ + _CLASSES + r""",
corpus_content AS (
  SELECT o.doc_id, o.lemma AS term FROM occs o
  WHERE o.src = 'a' AND regexp_full_match(o.lemma, '\p{L}{3,}') AND o.lemma NOT IN (SELECT word FROM stop_words)
),
class_counts AS (
  SELECT r.label, c.term, count(*) AS n FROM corpus_content c JOIN resolved r ON c.doc_id = r.doc_id GROUP BY 1, 2
),
top_terms AS (
  SELECT label, term FROM class_counts
  QUALIFY row_number() OVER (PARTITION BY label ORDER BY n DESC, term) <= 40
),
vocab AS (SELECT term, row_number() OVER (ORDER BY term) AS feature_index FROM (SELECT DISTINCT term FROM top_terms)),
vw AS (SELECT count(*) AS v FROM vocab),
acells AS (
  SELECT r.doc_id, r.label, v.feature_index AS i, count(*) AS n
  FROM occs o JOIN vocab v ON v.term = o.lemma JOIN resolved r ON r.doc_id = o.doc_id
  WHERE o.src = 'a' GROUP BY 1, 2, 3
),
train AS (SELECT DISTINCT doc_id, label FROM acells),
classes AS (SELECT label, count(*) AS rows_c FROM train GROUP BY label),
sums AS (SELECT label, i, sum(n) AS s FROM acells GROUP BY 1, 2),
totals AS (SELECT label, sum(s) AS total FROM sums GROUP BY label),
params AS (
  SELECT c.label, j AS feature_index,
         ln((c.rows_c + 1) / ((SELECT count(*) FROM train) + (SELECT count(*) FROM classes))) AS log_prior,
         ln((coalesce(s.s, 0) + 1) / (t.total + w.v)) AS log_likelihood
  FROM classes c JOIN totals t ON t.label = c.label CROSS JOIN vw w CROSS JOIN range(1, w.v + 1) r(j)
  LEFT JOIN sums s ON s.label = c.label AND s.i = j
),
icells AS (
  SELECT o.doc_id, v.feature_index AS i, count(*) AS x FROM occs o JOIN vocab v ON v.term = o.lemma
  WHERE o.src = 'i' GROUP BY 1, 2
),
idocs AS (SELECT DISTINCT doc_id FROM incoming_documents),
dots AS (SELECT c.doc_id, p.label AS cls, sum(c.x * p.log_likelihood) AS d FROM icells c
         JOIN params p ON p.feature_index = c.i GROUP BY ALL),
priors AS (SELECT DISTINCT label AS cls, log_prior FROM params),
scores AS (
  SELECT d.doc_id, pr.cls, pr.log_prior + coalesce(dt.d, 0) AS score FROM idocs d CROSS JOIN priors pr
  LEFT JOIN dots dt ON dt.doc_id = d.doc_id AND dt.cls = pr.cls
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, cls) AS rk,
         exp(score - max(score) OVER (PARTITION BY doc_id)) AS e
  FROM scores
),
preds AS (
  SELECT doc_id, min(cls) FILTER (WHERE rk = 1) AS prediction, list(e ORDER BY cls) AS es FROM ranked GROUP BY doc_id
),
result AS (
  SELECT p.doc_id, p.prediction::INT AS prediction, t.class_name,
         list_transform(p.es, lambda x: x / list_sum(p.es)) AS probability
  FROM preds p JOIN topics t ON t.label = p.prediction
)"""

CLASSIFY_INCOMING_NAIVE_BAYES_SQL = f"""
WITH {_TEXT_NAIVE_BAYES}
SELECT doc_id, prediction, class_name, probability FROM result
"""

# Naive Bayes over all content terms of the corpus. Ids of articles begin with 'a', those of incoming documents with 'i'.
CLASSIFY_INCOMING_ALL_TERMS_SQL = f"""
WITH everything AS (
  SELECT 'a' || doc_id AS doc_id, text, class_dir FROM articles
  UNION ALL SELECT DISTINCT 'i' || doc_id, text, NULL FROM incoming_documents
), {_tokens_from("everything")}, {_LEMMAS}, {_classes_of("everything")}, {_CONTENT},
learned AS (SELECT r.label, count(DISTINCT c.doc_id) AS docs, count(*) AS total FROM content c JOIN resolved r ON r.doc_id = c.doc_id GROUP BY r.label),
classes AS (
  SELECT label, ln((docs + 1) / (sum(docs) OVER () + count(*) OVER ())) AS log_prior, ln(total + (SELECT count(DISTINCT term) FROM counts)) AS log_total FROM learned
),
known AS (SELECT doc_id, term, count(*) AS x FROM content WHERE doc_id LIKE 'i%' AND term IN (SELECT term FROM counts) GROUP BY ALL),
dots AS (
  SELECT k.doc_id, c.label, sum(k.x * (ln(coalesce(n.n, 0) + 1) - c.log_total)) AS d
  FROM known k CROSS JOIN classes c LEFT JOIN counts n ON n.label = c.label AND n.term = k.term GROUP BY ALL
),
scores AS (
  SELECT i.doc_id, c.label, c.log_prior + coalesce(d.d, 0) AS score
  FROM (SELECT DISTINCT doc_id FROM incoming_documents) i CROSS JOIN classes c LEFT JOIN dots d ON d.doc_id = 'i' || i.doc_id AND d.label = c.label
),
shares AS (SELECT *, exp(score - max(score) OVER (PARTITION BY doc_id)) AS e FROM scores)
SELECT s.doc_id, arg_max(s.label, s.score)::INT AS prediction, arg_max(t.class_name, s.score) AS class_name, list(s.e / total ORDER BY s.label) AS probability
FROM (SELECT *, sum(e) OVER (PARTITION BY doc_id) AS total FROM shares) s JOIN topics t ON t.label = s.label GROUP BY s.doc_id
"""

EXPLAIN_PREDICTIONS_SQL = f"""
WITH {_TEXT_NAIVE_BAYES},
duels AS (
  SELECT doc_id, min(cls) FILTER (WHERE rk = 1) AS prediction, min(cls) FILTER (WHERE rk = 2) AS rival FROM ranked GROUP BY doc_id
)
SELECT d.doc_id, v.term, d.prediction::INT AS prediction, d.rival::INT AS rival, c.x::BIGINT AS n,
       c.x * (a.log_likelihood - b.log_likelihood) AS weight
FROM duels d JOIN icells c ON c.doc_id = d.doc_id JOIN vocab v ON v.feature_index = c.i
JOIN params a ON a.label = d.prediction AND a.feature_index = c.i JOIN params b ON b.label = d.rival AND b.feature_index = c.i
"""

PREVIEW_PREDICTIONS_SQL = f"""
WITH {_TEXT_NAIVE_BAYES}
SELECT doc_id, prediction, class_name FROM result ORDER BY doc_id LIMIT 20
"""

STREAM_CLASSIFY_INCOMING_SQL = f"""
WITH {_TEXT_NAIVE_BAYES},
arrivals AS (SELECT DISTINCT doc_id, received_at FROM incoming_documents)
SELECT r.doc_id, a.received_at, r.prediction, r.class_name, r.probability
FROM result r JOIN arrivals a ON a.doc_id = r.doc_id
"""

STREAM_ACCURACY_DAILY_SQL = f"""
WITH {_TEXT_NAIVE_BAYES},
reviewed AS (
  SELECT v.doc_id, k.label FROM document_reviews v JOIN topic_keys k ON k.k = lower(trim(v.topic))
  QUALIFY row_number() OVER (PARTITION BY v.doc_id ORDER BY v.reviewed_at DESC, v.review_id DESC) = 1
),
arrivals AS (SELECT DISTINCT doc_id, received_at::DATE AS day FROM incoming_documents)
SELECT a.day, count(*)::BIGINT AS n, count(*) FILTER (WHERE r.prediction = v.label)::BIGINT AS n_correct,
       n_correct / n AS accuracy
FROM result r JOIN arrivals a ON a.doc_id = r.doc_id JOIN reviewed v ON v.doc_id = r.doc_id GROUP BY a.day
"""


def _holdout_from_text(is_train: str) -> str:
    """Hold-out from text: `is_train` splits the articles, vocabulary from training-side articles
    only, naive Bayes on training rows with a hit, predictions for test rows with a hit."""
    return (_TOKENS + ", " + _LEMMAS + ", " + _CLASSES + ", sides AS (SELECT doc_id, " + is_train
            + " AS is_train FROM articles)," + _HOLDOUT_STEPS)


_HOLDOUT_STEPS = r"""
train_content AS (
  SELECT o.doc_id, o.lemma AS term FROM occ o JOIN sides s ON s.doc_id = o.doc_id
  WHERE s.is_train AND regexp_full_match(o.lemma, '\p{L}{3,}') AND o.lemma NOT IN (SELECT word FROM stop_words)
),
class_counts AS (
  SELECT r.label, c.term, count(*) AS n FROM train_content c JOIN resolved r ON c.doc_id = r.doc_id GROUP BY 1, 2
),
top_terms AS (
  SELECT label, term FROM class_counts
  QUALIFY row_number() OVER (PARTITION BY label ORDER BY n DESC, term) <= 40
),
vocab AS (SELECT term, row_number() OVER (ORDER BY term) AS feature_index FROM (SELECT DISTINCT term FROM top_terms)),
vw AS (SELECT count(*) AS v FROM vocab),
cells AS (
  SELECT r.doc_id, r.label, s.is_train, v.feature_index AS i, count(*) AS n
  FROM occ o JOIN vocab v ON v.term = o.lemma JOIN resolved r ON r.doc_id = o.doc_id JOIN sides s ON s.doc_id = o.doc_id
  GROUP BY 1, 2, 3, 4
),
train AS (SELECT DISTINCT doc_id, label FROM cells WHERE is_train),
classes AS (SELECT label, count(*) AS rows_c FROM train GROUP BY label),
sums AS (SELECT label, i, sum(n) AS s FROM cells WHERE is_train GROUP BY 1, 2),
totals AS (SELECT label, sum(s) AS total FROM sums GROUP BY label),
params AS (
  SELECT c.label, j AS feature_index,
         ln((c.rows_c + 1) / ((SELECT count(*) FROM train) + (SELECT count(*) FROM classes))) AS log_prior,
         ln((coalesce(s.s, 0) + 1) / (t.total + w.v)) AS log_likelihood
  FROM classes c JOIN totals t ON t.label = c.label CROSS JOIN vw w CROSS JOIN range(1, w.v + 1) r(j)
  LEFT JOIN sums s ON s.label = c.label AND s.i = j
),
test AS (SELECT DISTINCT doc_id, label FROM cells WHERE NOT is_train),
dots AS (SELECT c.doc_id, p.label AS cls, sum(c.n * p.log_likelihood) AS d FROM cells c
         JOIN params p ON p.feature_index = c.i WHERE NOT c.is_train GROUP BY ALL),
priors AS (SELECT DISTINCT label AS cls, log_prior FROM params),
scores AS (
  SELECT t.doc_id, t.label, pr.cls, pr.log_prior + coalesce(d.d, 0) AS score FROM test t CROSS JOIN priors pr
  LEFT JOIN dots d ON d.doc_id = t.doc_id AND d.cls = pr.cls
),
preds AS (
  SELECT doc_id, label, cls AS prediction FROM scores
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, cls) = 1
)"""

_HOLDOUT_TEXT_NAIVE_BAYES = _holdout_from_text(
    "('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 10000 < 8000")

EVALUATE_NAIVE_BAYES_FROM_TEXT_SQL = f"""
WITH {_HOLDOUT_TEXT_NAIVE_BAYES}
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       CASE WHEN count(*) > 0 THEN n_correct / n END AS accuracy
FROM preds
"""

MISPREDICTED_ARTICLES_SQL = f"""
WITH {_HOLDOUT_TEXT_NAIVE_BAYES}
SELECT p.doc_id, p.label::INT AS label, p.prediction::INT AS prediction, a.class_name, b.class_name AS predicted_class
FROM preds p JOIN topics a ON a.label = p.label JOIN topics b ON b.label = p.prediction
WHERE p.prediction <> p.label
"""

AUDIT_CORPUS_LABELS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH {_holdout_from_text(f"('0x' || substr(md5(coalesce(text, '')), 1, 8))::BIGINT % 5 <> {fold}")}
  SELECT p.doc_id, {fold} AS fold, p.label::INT AS label, a.class_name, p.prediction::INT AS prediction,
         b.class_name AS predicted_class, best.score - own.score AS margin
  FROM preds p JOIN topics a ON a.label = p.label JOIN topics b ON b.label = p.prediction
  JOIN scores best ON best.doc_id = p.doc_id AND best.cls = p.prediction
  LEFT JOIN scores own ON own.doc_id = p.doc_id AND own.cls = p.label
  WHERE p.prediction <> p.label
)""" for fold in range(5))

DEDUPE_INCOMING_DOCUMENTS_SQL = """
SELECT doc_id, any_value(name) AS name, any_value(text) AS text, any_value(submitted_at) AS submitted_at,
       any_value(received_at) AS received_at, count(*)::BIGINT AS n_copies
FROM incoming_documents GROUP BY doc_id
"""
