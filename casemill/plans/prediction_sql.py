"""DuckDB reference query for ``held_out_perplexity``, over views named after the input tables."""

from casemill.plans.labelling_sql import mixtures_sql
from casemill.plans.models_sql import DISTRIBUTIONS
from casemill.plans.terms_sql import TERMS

PERPLEXITIES = f"""
    WITH halves AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY pos) % 2 = 1 AS is_seen
        FROM ({TERMS})
    ), predicted AS (
        SELECT label, case_id, sum(mixture.probability * topic.probability) AS chance
        FROM halves JOIN ({DISTRIBUTIONS}) topic USING (term)
        JOIN ({mixtures_sql("saved_models", "FROM halves WHERE is_seen")}) mixture
            USING (label, case_id, topic_id)
        WHERE NOT is_seen GROUP BY label, case_id, pos
    )
    SELECT label, count(DISTINCT case_id) AS n_cases, count(chance) AS n_predicted,
           (SELECT count(*) FROM halves WHERE NOT is_seen) - count(chance) AS n_skipped,
           exp(-avg(ln(chance))) AS perplexity
    FROM saved_models LEFT JOIN predicted USING (label) GROUP BY label
"""
