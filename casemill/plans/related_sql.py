"""DuckDB reference query for ``related_cases`` with zero slack, using an all-pairs comparison."""

from casemill.plans.labelling_sql import CLUSTER_SCORES

CLOSEST_CASES = f"""
    WITH units AS MATERIALIZED (
        SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY case_id)) AS unit
        FROM ({CLUSTER_SCORES}) WHERE score > 0
    ), cases AS (SELECT DISTINCT case_id, label FROM units), products AS (
        SELECT a.case_id, b.case_id AS related_case_id, sum(a.unit * b.unit) AS product
        FROM units a JOIN units b USING (label, cluster_id) GROUP BY ALL
    ), pairs AS (
        SELECT *, coalesce(product, 0) AS cosine
        FROM cases JOIN cases others(related_case_id, label) USING (label)
        LEFT JOIN products USING (case_id, related_case_id) WHERE case_id <> related_case_id
    )
    SELECT case_id, (row_number() OVER (
               PARTITION BY case_id ORDER BY round(cosine, 9) DESC, related_case_id
           ))::INT AS match_rank, label, related_case_id, cosine
    FROM pairs QUALIFY match_rank <= 10
"""
