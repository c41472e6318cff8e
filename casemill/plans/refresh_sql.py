"""DuckDB reference query for the refresh: a full rebuild, compared with the initial corpus."""

from casemill.plans.collection_sql import SUCCEEDED, COMPLETE_PAGE_HITS
from casemill.plans.corpus_sql import MERGED_CORPUS, merge_corpus_sql

REFRESHED_CORPUS = f"""
    WITH all_bodies AS (
        SELECT [0, seq] AS seq, case_id, response_data FROM response_log
        UNION ALL
        SELECT [1, epoch_us(attempted_at), attempt_id], case_id, response_data
        FROM fetch_attempts WHERE {SUCCEEDED}
    ), all_hits AS (
        SELECT * REPLACE ([0, hit_seq] AS hit_seq) FROM search_hits
        UNION ALL BY NAME
        SELECT *, [1, hit_no] AS hit_seq FROM ({COMPLETE_PAGE_HITS})
    ), earlier AS (
        SELECT * EXCLUDE (response_data) FROM ({MERGED_CORPUS})
    ), later AS (
        SELECT * EXCLUDE (response_data) FROM ({merge_corpus_sql("all_bodies", "all_hits")})
    )
    SELECT case_id,
           CASE WHEN case_id NOT IN (SELECT case_id FROM earlier) THEN 'inserted'
                WHEN case_id IN (SELECT case_id FROM (FROM later EXCEPT FROM earlier))
                THEN 'updated' ELSE 'unchanged' END AS change_kind,
           * EXCLUDE (case_id)
    FROM later
"""
