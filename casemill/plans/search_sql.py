"""DuckDB reference queries for the search jobs, over views named after the input tables."""

from casemill.plans.terms_sql import TOKEN_LISTS, TOKENS

COPY_NEAR_RIGHT = f"""
    WITH placed AS ({TOKENS})
    SELECT case_id, a.pos AS copy_pos, b.pos AS right_pos,
           array_to_string(
               tokens[greatest(least(a.pos, b.pos) - 2, 1) : greatest(a.pos, b.pos) + 4], ' '
           ) AS context
    FROM placed a JOIN placed b USING (case_id) JOIN ({TOKEN_LISTS}) USING (case_id)
    WHERE a.token = 'copy' AND b.token = 'right' AND b.pos - a.pos IN (-1, 1, 2, 3)
"""

COPYRIGHT_OPINIONS = f"""
    SELECT case_id, bool_or(token = 'copyright') AS by_term,
           bool_or(case_id IN (SELECT case_id FROM ({COPY_NEAR_RIGHT}))) AS by_proximity,
           count(*) FILTER (starts_with(token, 'infring')) AS n_prefix
    FROM ({TOKENS}) JOIN case_archive USING (case_id) WHERE record_type = 'o'
    GROUP BY case_id HAVING n_prefix > 0 AND (by_term OR by_proximity)
"""

PREFIX_TOKENS = f"""
    SELECT prefix, token, count(*) AS term_freq, count(DISTINCT case_id) AS doc_freq
    FROM (SELECT DISTINCT lower(prefix) AS prefix FROM saved_searches WHERE prefix <> '')
    JOIN ({TOKENS}) ON starts_with(token, prefix) GROUP BY prefix, token
"""

SAVED_SEARCH_MATCHES = f"""
    WITH placed AS MATERIALIZED ({TOKENS}), clauses AS (
        SELECT search_id, case_id, 'term' AS clause
        FROM saved_searches JOIN placed ON token = lower(term)
        UNION
        SELECT search_id, a.case_id, 'near'
        FROM (
            SELECT *, unnest(range(pos + 1 - slop, pos + 2 + slop)) AS wanted
            FROM saved_searches JOIN placed ON token = lower(near_first)
        ) a JOIN placed b ON b.case_id = a.case_id AND b.pos = wanted AND b.pos <> a.pos
        WHERE b.token = lower(near_second)
        UNION
        SELECT search_id, case_id, 'prefix'
        FROM saved_searches JOIN placed ON starts_with(token, lower(prefix))
    )
    SELECT search_id, case_id, bool_or(clause = 'term') AS by_term,
           bool_or(clause = 'near') AS by_proximity
    FROM clauses JOIN saved_searches s USING (search_id) JOIN case_archive c USING (case_id)
    WHERE s.record_type IS NULL OR s.record_type = c.record_type
    GROUP BY search_id, case_id
    HAVING (by_term OR by_proximity) AND bool_or(clause = 'prefix' OR prefix IS NULL)
"""
