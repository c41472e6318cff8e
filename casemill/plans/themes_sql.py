"""DuckDB reference queries for the cluster reports, over views named after the input tables."""

from casemill.plans.corpus_sql import LONG_TEXTS
from casemill.plans.labelling_sql import CLUSTER_SCORES, RANKED_SCORES, TOP_CLUSTERS
from casemill.plans.search_sql import COPYRIGHT_OPINIONS
from casemill.plans.terms_sql import COURTS

COURT_SHARES = f"""
    SELECT label, court_id, cluster_id, count(*) AS n_cases, count(*) FILTER (place = 1) AS n_top,
           avg(score) AS mean_score, avg(score) / nullif(any_value(overall), 0) AS lift
    FROM (
        SELECT *, avg(score) OVER (PARTITION BY label, cluster_id) AS overall
        FROM ({RANKED_SCORES}) JOIN ({COURTS}) USING (case_id)
    ) GROUP BY label, court_id, cluster_id
"""

YEARLY_TRENDS = f"""
    SELECT label, cluster_id, year_filed, count(*) AS n_cases, avg(score) AS mean_score,
           any_value(recent) AS five_year_score
    FROM (
        SELECT *, avg(score) OVER (
            PARTITION BY label, cluster_id ORDER BY year_filed RANGE 4 PRECEDING
        ) AS recent
        FROM ({CLUSTER_SCORES}) JOIN (
            SELECT case_id, TRY_CAST(date_filed[:4] AS INT) AS year_filed
            FROM case_archive WHERE regexp_full_match(date_filed[:4], '[0-9]{{4}}')
        ) USING (case_id)
    ) GROUP BY label, cluster_id, year_filed
"""

EXEMPLARS = f"""
    SELECT label, cluster_id, (row_number() OVER (
               PARTITION BY label, cluster_id ORDER BY score DESC, case_id
           ))::INT AS case_rank, case_id, case_name, score
    FROM ({CLUSTER_SCORES}) JOIN ({LONG_TEXTS}) USING (case_id) JOIN case_archive USING (case_id)
    WHERE score > 0 QUALIFY case_rank <= 10
"""

CO_OCCURRENCE = f"""
    WITH leads AS MATERIALIZED (
        SELECT case_id, label, cluster_id, count(*) OVER (PARTITION BY label, cluster_id) AS n,
               count(DISTINCT case_id) OVER (PARTITION BY label) AS n_cases
        FROM ({RANKED_SCORES}) WHERE place <= 3 AND score > 0
    )
    SELECT label, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b, count(*) * a.n_cases / (a.n * b.n) AS lift
    FROM leads a JOIN leads b USING (case_id, label) WHERE a.cluster_id < b.cluster_id
    GROUP BY label, a.cluster_id, b.cluster_id, a.n, b.n, a.n_cases
"""

SEARCH_MATCH_SHARES = f"""
    SELECT label, top_cluster, count(*) AS n_cases, count(n_prefix) AS n_matching,
           n_matching / n_cases AS match_share
    FROM case_archive LEFT JOIN ({TOP_CLUSTERS}) USING (case_id)
    LEFT JOIN ({COPYRIGHT_OPINIONS}) USING (case_id)
    WHERE record_type = 'o' GROUP BY label, top_cluster
"""
