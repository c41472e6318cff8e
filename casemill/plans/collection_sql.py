"""DuckDB reference queries for the collection jobs, over views named after the input tables."""

SUCCEEDED = "coalesce(status = 200 AND response_data <> '', false)"

OUTCOME = f"""
    CASE WHEN {SUCCEEDED} THEN 'ok' WHEN status = 404 THEN 'not_found'
         WHEN status = 502 THEN 'retryable' ELSE 'error' END
"""

COMPLETE_PAGE_HITS = """
    SELECT row_number() OVER (ORDER BY page_seq, pos) - 1 AS hit_no, page_seq, pos, hit.*
    FROM (
        SELECT page_seq, (generate_subscripts(results, 1) - 1)::INT AS pos, unnest(results) AS hit
        FROM search_pages
    )
"""

NUMBERED_HITS = f"SELECT * EXCLUDE (meta, opinions) FROM ({COMPLETE_PAGE_HITS})"

EARLIEST_BODIES = f"""
    SELECT case_id, response_data FROM fetch_attempts WHERE {SUCCEEDED}
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY attempted_at, attempt_id) = 1
"""

FRESH_LOG = f"""
    SELECT row_number() OVER (ORDER BY first_hit) - 1 AS seq, case_id, response_data
    FROM (
        SELECT cluster_id::VARCHAR AS case_id, min(hit_no) AS first_hit
        FROM ({COMPLETE_PAGE_HITS}) GROUP BY 1
    ) JOIN ({EARLIEST_BODIES}) USING (case_id)
"""

PENDING_CASES = """
    SELECT cluster_id::VARCHAR AS case_id,
           'https://records.example/opinions/' || cluster_id AS url,
           min(hit_seq) AS first_hit_seq
    FROM search_hits
    WHERE cluster_id IS NOT NULL
      AND NOT EXISTS (FROM response_log log WHERE log.case_id = cluster_id::VARCHAR)
    GROUP BY cluster_id
"""

RESUMED_LOG = f"""
    SELECT seq, case_id, response_data, false AS is_new FROM response_log
    UNION ALL
    SELECT NULL, case_id, response_data, true
    FROM ({PENDING_CASES}) JOIN ({EARLIEST_BODIES}) USING (case_id)
"""

PAGE_FLAGS = """
    SELECT page_seq, crawl_id, coalesce(len(results), 0)::INT AS n_results,
           results IS NULL AS missing_results, next_url IS NULL AS is_last,
           EXISTS (
               FROM search_pages o WHERE o.crawl_id = p.crawl_id AND o.url = p.next_url
           ) AS next_saved,
           EXISTS (
               FROM search_pages o
               WHERE o.crawl_id = p.crawl_id AND o.url = p.url AND o.page_seq < p.page_seq
           ) AS is_repeat
    FROM search_pages p
"""

CRAWL_WALKS = """
    WITH RECURSIVE firsts AS (
        SELECT *, coalesce(len(results), 0) AS n FROM search_pages
        QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY page_seq) = 1
    ), walk AS (
        SELECT crawl_id, 0 AS page_no, page_seq, 0::BIGINT AS hits_before,
               n, next_url, [url] AS seen
        FROM firsts QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY page_seq) = 1
        UNION ALL
        SELECT w.crawl_id, w.page_no + 1, f.page_seq, w.hits_before + w.n, f.n, f.next_url,
               list_append(w.seen, f.url)
        FROM walk w JOIN firsts f ON f.crawl_id = w.crawl_id AND f.url = w.next_url
        WHERE NOT list_contains(w.seen, f.url)
    )
    SELECT crawl_id, page_no, page_seq, hits_before FROM walk
"""

CRAWL_STOP_REASONS = f"""
    WITH visited AS (
        SELECT crawl_id, list(url) AS urls, last(next_url ORDER BY page_no) AS link,
               flatten(list(list_transform(results, lambda hit: hit.cluster_id))) AS cases
        FROM ({CRAWL_WALKS}) JOIN search_pages USING (crawl_id, page_seq) GROUP BY crawl_id
    ), saved AS (SELECT crawl_id, count(DISTINCT url) AS n FROM search_pages GROUP BY crawl_id)
    SELECT crawl_id,
           CASE WHEN link IS NULL THEN 'complete' WHEN list_contains(urls, link) THEN 'loop'
                ELSE 'broken' END AS ending,
           CASE WHEN ending = 'broken' THEN link END AS resume_url,
           len(urls) AS pages_reached, n - len(urls) AS pages_stranded,
           len(list_distinct(cases)) AS n_cases
    FROM visited JOIN saved USING (crawl_id)
"""

ATTEMPT_OUTCOMES = f"""
    SELECT DISTINCT attempt_id, case_id, coalesce(case_id <> '', false) AS valid_id,
           {OUTCOME} AS outcome
    FROM fetch_attempts
"""

PENDING_OUTCOMES = f"""
    SELECT case_id,
           CASE WHEN count(attempt_id) = 0 THEN 'unattempted' WHEN bool_or({SUCCEEDED}) THEN 'ok'
                ELSE last({OUTCOME} ORDER BY attempted_at, attempt_id) END AS outcome,
           count(DISTINCT attempt_id) AS n_attempts, max(attempted_at) AS last_attempted_at
    FROM ({PENDING_CASES}) LEFT JOIN fetch_attempts USING (case_id) GROUP BY case_id
"""

RETRY_STREAKS = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER history AS place,
               lead({SUCCEEDED}, 1, false) OVER history AS next_succeeds
        FROM (SELECT DISTINCT * FROM fetch_attempts WHERE case_id <> '')
        WINDOW history AS (PARTITION BY case_id ORDER BY attempted_at, attempt_id)
    ), failures AS (
        SELECT *, place - row_number() OVER (PARTITION BY case_id ORDER BY place) AS streak
        FROM ordered WHERE status = 502
    )
    SELECT case_id, min_by(attempt_id, place) AS first_attempt_id, min(attempted_at) AS started_at,
           max(attempted_at) AS ended_at, count(*) AS n_failures, count(*) > 5 AS exhausted,
           max_by(next_succeeds, place) AS recovered
    FROM failures GROUP BY case_id, streak
"""

BODY_HISTORY = f"""
    SELECT seq, attempt_id, attempted_at, case_id, response_data
    FROM (
        FROM response_log
        UNION ALL BY NAME
        FROM fetch_attempts WHERE {SUCCEEDED} AND case_id <> ''
    )
"""
