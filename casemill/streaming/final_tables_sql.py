"""DuckDB reference queries that compute the streaming jobs' final output from the input tables."""

from casemill.plans.collection_sql import OUTCOME
from casemill.plans.corpus_sql import MERGED_CORPUS, PARSED_TEXTS
from casemill.plans.labelling_sql import SAVED_MODEL, inferred_labels_sql

WORK_LIST = """
    SELECT case_id, 'https://records.example/opinions/' || case_id AS url, count(*) AS n_hits,
           min(page_seq) AS first_page_seq, max(fetched_at) AS last_seen_at
    FROM (
        SELECT page_seq, fetched_at, hit.cluster_id::VARCHAR AS case_id
        FROM (SELECT *, unnest(results) AS hit FROM search_pages)
    ) ANTI JOIN response_log USING (case_id)
    WHERE case_id IS NOT NULL GROUP BY case_id
"""

HOURLY_OUTCOMES = f"""
    SELECT to_timestamp(floor(epoch(attempted_at) / 3600) * 3600) AS hour_start,
           {OUTCOME} AS outcome, count(DISTINCT attempt_id) AS n_attempts
    FROM fetch_attempts GROUP BY ALL
"""

ROUTED_RESPONSES = f"""
    SELECT seq, case_id,
           CASE WHEN corrupt THEN 'corrupt' WHEN opinion_text IS NULL THEN 'missing'
                ELSE 'text' END AS route,
           opinion_text
    FROM ({PARSED_TEXTS})
"""

CURRENT_CORPUS = f"SELECT * EXCLUDE (response_data) FROM ({MERGED_CORPUS})"

CASE_LABELS = f"SELECT * EXCLUDE (label) FROM ({inferred_labels_sql(SAVED_MODEL)})"
