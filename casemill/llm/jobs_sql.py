"""DuckDB SQL equivalents of selected jobs, over views named after the input tables."""

import string

_LOWER = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERM = (
    rf"unnest(regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"
)

BEST_DOCUMENTS_PER_ITEM = f"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, {_TERM} AS term FROM documents) GROUP BY ALL
    ), lengths AS (SELECT doc_id, sum(tf) AS n_terms FROM counts GROUP BY ALL),
    corpus AS (SELECT count(*) AS n_docs, sum(n_terms) AS all_terms FROM lengths),
    factors AS (SELECT doc_id, 50 + 50 * n_terms * n_docs // all_terms AS m FROM lengths, corpus),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM counts, corpus GROUP BY term, n_docs
    ), scores AS (
        SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
        FROM (SELECT DISTINCT * FROM (SELECT item_id, {_TERM} AS term FROM benchmark))
        JOIN counts USING (term) JOIN weights USING (term) JOIN factors USING (doc_id)
        GROUP BY ALL
    )
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
           doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
