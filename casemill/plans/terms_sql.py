"""DuckDB reference queries for the term jobs, over views named after the input tables."""

from casemill.plans.corpus_sql import words

TOKEN_LISTS = f"""
    SELECT case_id, {words("lower(coalesce(opinion_text, ''))")} AS tokens,
           len(tokens)::INT AS n_tokens
    FROM case_archive
"""

TOKENS = f"""
    SELECT case_id, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token
    FROM ({TOKEN_LISTS})
"""

LEMMAS = f"""
    WITH counted AS (SELECT token, count(*) AS n FROM ({TOKENS}) GROUP BY token),
    suffixes(ending, base) AS (
        VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
               ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
    ), candidates AS (
        SELECT token, token AS lemma FROM counted
        UNION SELECT token, lemma FROM counted JOIN noun_exceptions ON token = form
        UNION SELECT token, left(token, length(token) - length(ending)) || base
        FROM counted JOIN suffixes ON ends_with(token, ending)
        WHERE token NOT IN (SELECT form FROM noun_exceptions)
    ), shortest AS (
        SELECT token, first(lemma ORDER BY length(lemma), lemma <> token, lemma) AS known
        FROM candidates WHERE lemma IN (SELECT lemma FROM noun_lexicon) GROUP BY token
    )
    SELECT token, coalesce(known, token) AS lemma, n FROM counted LEFT JOIN shortest USING (token)
"""

_LEMMATIZED = (
    f"SELECT case_id, pos, lemma FROM ({TOKENS}) JOIN ({LEMMAS}) USING (token)"
)

TERMS = f"""
    SELECT case_id, pos, lemma AS term FROM ({_LEMMATIZED})
    WHERE length(lemma) >= 3 AND lemma NOT IN (SELECT word FROM stop_terms)
"""

TERM_LISTS = f"""
    SELECT case_id, coalesce(list(term ORDER BY pos) FILTER (term IS NOT NULL), []) AS terms,
           count(term)::INT AS n_terms
    FROM case_archive LEFT JOIN ({TERMS}) USING (case_id) GROUP BY case_id
"""

STOP_WORD_COUNTS = f"""
    SELECT word, lists, count(case_id) AS n_removed, count(DISTINCT case_id) AS n_cases
    FROM (
        SELECT word, string_agg(DISTINCT list_name, ', ' ORDER BY list_name) AS lists
        FROM stop_terms GROUP BY word
    ) LEFT JOIN ({_LEMMATIZED}) ON lemma = word GROUP BY word, lists
"""

TERM_FREQUENCIES = f"""
    SELECT term, count(*) AS term_freq, count(DISTINCT case_id) AS doc_freq
    FROM ({TERMS}) GROUP BY term
"""

DICTIONARY = f"""
    SELECT term, (row_number() OVER (ORDER BY term_freq DESC, term) - 1)::INT AS term_id,
           term_freq, doc_freq
    FROM ({TERM_FREQUENCIES})
"""

BAGS_OF_WORDS = f"""
    SELECT case_id, term, term_id, count(*) AS n
    FROM ({TERMS}) JOIN ({DICTIONARY}) USING (term) GROUP BY ALL
"""

COURTS = "SELECT case_id, nullif(court_id, '') AS court_id FROM case_archive"

COURT_TOP_TERMS = f"""
    WITH counted AS (
        SELECT court_id, term, count(*) AS term_freq, count(DISTINCT case_id) / n AS case_share
        FROM (SELECT *, count(*) OVER (PARTITION BY court_id) AS n FROM ({COURTS}))
        JOIN ({TERMS}) USING (case_id) GROUP BY court_id, n, term
    )
    SELECT court_id, (row_number() OVER (
               PARTITION BY court_id ORDER BY term_freq DESC, term
           ))::INT AS term_rank, term, term_freq, case_share
    FROM counted QUALIFY term_rank <= 10
"""

EXACT_VOCABULARY_SIZES = f"""
    SELECT CASE WHEN grouping(court_id) = 1 THEN 'all' ELSE 'court' END AS scope, court_id,
           count(DISTINCT case_id) AS n_cases, count(term) AS n_occurrences,
           count(DISTINCT term) AS distinct_terms
    FROM ({COURTS}) LEFT JOIN ({TERMS}) USING (case_id) GROUP BY ROLLUP (court_id)
"""
