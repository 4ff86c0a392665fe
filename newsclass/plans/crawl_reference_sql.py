"""Reference SQL (DuckDB dialect) for the crawl jobs over responses and the fetch log.

HTML paragraph extraction has no statement here; it is checked against an
independent HTML-parser implementation in the tests instead.
"""

# Usable responses: status 200, JSON object body with an array at response.docs,
# the earliest request per (term, window, page).
_USABLE = r"""
valid AS (
  SELECT *, json_array_length(body, '$.response.docs') AS n_docs FROM search_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.response.docs') = 'ARRAY'
),
usable AS (
  SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY search_term, begin_date, end_date, page ORDER BY requested_at, response_id) = 1
),
elements AS (
  SELECT response_id, search_term, page, body, unnest(range(n_docs::BIGINT)) AS i FROM usable
),
hits AS (
  SELECT response_id, (i + 1)::INT AS ordinal, search_term, page,
         json_extract_string(body, '$.response.docs[' || i || '].web_url') AS url
  FROM elements WHERE json_type(body, '$.response.docs[' || i || '].web_url') = 'VARCHAR'
)"""

_FETCHES = r"""
fetches AS (SELECT DISTINCT fetch_id, url, fetched_at, status, html IS NOT NULL AS has_html FROM fetched_pages),
latest AS (
  SELECT url, count(DISTINCT fetch_id) AS n_fetches,
         arg_max(fetch_id, (fetched_at, fetch_id)) AS last_fetch_id,
         max(fetched_at) AS last_fetched_at,
         arg_max(status, (fetched_at, fetch_id)) AS last_status,
         arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE status = 200 AND has_html) AS ok_fetch_id
  FROM fetches GROUP BY url
)"""

OK_SEARCH_RESPONSES_SQL = """
SELECT * FROM search_responses WHERE status = 200
"""

USABLE_SEARCH_RESPONSES_SQL = f"""
WITH {_USABLE}
SELECT response_id, search_term, begin_date, end_date, page, requested_at, n_docs::INT AS n_docs FROM usable
"""

EXTRACT_RESULT_URLS_SQL = f"""
WITH {_USABLE}
SELECT response_id, ordinal, search_term, page, url FROM hits
"""

TAG_ARTICLE_SPLITS_SQL = f"""
WITH {_USABLE}
SELECT h.response_id, h.ordinal, t.class_name, CASE WHEN h.page < 8 THEN 'Train' ELSE 'Test' END AS split,
       t.class_name || '_' || split || '_' || h.page::VARCHAR || h.ordinal::VARCHAR || '.txt' AS doc_name
FROM hits h LEFT JOIN topics t ON t.search_term = h.search_term
"""

LATEST_PAGE_PER_URL_SQL = f"""
WITH {_FETCHES}
SELECT url, n_fetches::BIGINT AS n_fetches, last_fetch_id, last_fetched_at, last_status, ok_fetch_id FROM latest
"""

ATTACH_PAGES_SQL = f"""
WITH {_USABLE}, {_FETCHES},
pages AS (SELECT DISTINCT fetch_id, html FROM fetched_pages WHERE status = 200 AND html IS NOT NULL)
SELECT h.response_id, h.ordinal, h.url, l.ok_fetch_id AS fetch_id, p.html
FROM hits h LEFT JOIN latest l ON l.url = h.url LEFT JOIN pages p ON p.fetch_id = l.ok_fetch_id
"""

UNFETCHED_HITS_SQL = f"""
WITH {_USABLE}, {_FETCHES}
SELECT h.url, count(*)::BIGINT AS n_hits, list(DISTINCT h.search_term ORDER BY h.search_term) AS search_terms,
       any_value(l.last_status) AS last_status
FROM hits h LEFT JOIN latest l ON l.url = h.url
WHERE l.ok_fetch_id IS NULL GROUP BY h.url
"""

URLS_IN_SEVERAL_TOPICS_SQL = f"""
WITH {_USABLE}
SELECT url, list(DISTINCT search_term ORDER BY search_term) AS search_terms, count(*)::BIGINT AS n_hits
FROM hits GROUP BY url HAVING count(DISTINCT search_term) >= 2
"""

CRAWL_STATUS_SUMMARY_SQL = f"""
WITH {_USABLE}, {_FETCHES},
req AS (
  SELECT search_term, count(*) AS n_requests, count(*) FILTER (WHERE status = 200) AS n_ok,
         count(*) FILTER (WHERE status = 200 AND response_id NOT IN (SELECT response_id FROM valid)) AS n_invalid
  FROM search_responses GROUP BY search_term
)
SELECT r.search_term, r.n_requests::BIGINT AS n_requests, r.n_ok::BIGINT AS n_ok, r.n_invalid::BIGINT AS n_invalid,
       (SELECT count(*) FROM usable u WHERE u.search_term = r.search_term)::BIGINT AS n_usable,
       (SELECT count(*) FROM hits h WHERE h.search_term = r.search_term)::BIGINT AS n_hits,
       (SELECT count(DISTINCT url) FROM hits h WHERE h.search_term = r.search_term)::BIGINT AS n_urls,
       (SELECT count(DISTINCT h.url) FROM hits h JOIN latest l ON l.url = h.url
        WHERE h.search_term = r.search_term AND l.ok_fetch_id IS NOT NULL)::BIGINT AS n_urls_fetched
FROM req r
"""

# The download that each hit's page came from when the search was made; texts have no statement.
PAGES_AS_SEARCHED_SQL = f"""
WITH {_USABLE},
asked AS (SELECT h.response_id, h.ordinal, h.url, u.requested_at FROM hits h JOIN usable u USING (response_id))
SELECT a.response_id, a.ordinal, a.url, arg_max(p.fetch_id, (p.fetched_at, p.fetch_id)) AS fetch_id
FROM asked a LEFT JOIN fetched_pages p
  ON p.url = a.url AND p.fetched_at <= a.requested_at AND p.status = 200 AND p.html IS NOT NULL
GROUP BY a.response_id, a.ordinal, a.url
"""
