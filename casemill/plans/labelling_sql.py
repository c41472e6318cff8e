"""DuckDB reference queries for the labelling jobs, over views named after the input tables."""

from casemill.plans.coherence_sql import MODEL_RANKING
from casemill.plans.corpus_sql import DOC_IDS
from casemill.plans.models_sql import (
    ALPHA_VALUES,
    CLUSTER_TOP_TERMS,
    CLUSTERS,
    DISTRIBUTIONS,
)
from casemill.plans.terms_sql import TERMS

SAVED_MODEL = (
    "SELECT 'K30_alpha0.5_beta0.01' AS label, 30 AS num_topics, '0.5' AS alpha"
)

# Approximate digamma(g): evaluate the asymptotic series at g + 10, then apply the recurrence.
_DIGAMMA = f"""
    ln(g + 10) - 1 / (2 * (g + 10)) - 1 / (12 * (g + 10) ^ 2) + 1 / (120 * (g + 10) ^ 4)
    - 1 / (252 * (g + 10) ^ 6) + 1 / (240 * (g + 10) ^ 8) - 1 / (132 * (g + 10) ^ 10)
    - {" - ".join(f"1 / (g + {step})" for step in range(10))}
"""


def mixtures_sql(models_table: str, terms_query: str = TERMS) -> str:
    """Build SQL to infer each case's topic mixture from ``terms_query``, once per model."""
    return f"""
        WITH RECURSIVE weights AS MATERIALIZED (
            SELECT label, topic_id, term, probability AS w,
                   ({ALPHA_VALUES})[topic_id + 1] AS smoothing
            FROM ({DISTRIBUTIONS}) JOIN {models_table} USING (label)
        ), topics AS MATERIALIZED (SELECT DISTINCT label, topic_id, smoothing FROM weights),
        entries AS MATERIALIZED (
            SELECT label, case_id, term, topic_id, w, count(*) AS n
            FROM ({terms_query}) JOIN weights USING (term) GROUP BY ALL
        ), masses(step, label, case_id, topic_id, smoothing, g) AS (
            SELECT 0, label, case_id, topic_id, smoothing, 1::DOUBLE
            FROM (SELECT DISTINCT label, case_id FROM entries) JOIN topics USING (label)
            UNION ALL
            SELECT step + 1, label, case_id, topic_id, smoothing, smoothing + coalesce(explained, 0)
            FROM masses LEFT JOIN (
                SELECT label, case_id, topic_id, sum(part) AS explained FROM (
                    SELECT *,
                           n * w * e / sum(w * e) OVER (PARTITION BY label, case_id, term) AS part
                    FROM entries JOIN (
                        SELECT label, case_id, topic_id, exp({_DIGAMMA}) AS e FROM masses
                    ) USING (label, case_id, topic_id)
                ) GROUP BY ALL
            ) USING (label, case_id, topic_id) WHERE step < 50
        )
        SELECT label, case_id, topic_id,
               g / sum(g) OVER (PARTITION BY label, case_id) AS probability
        FROM masses WHERE step = 50
    """


def inferred_labels_sql(model_query: str) -> str:
    """Build SQL for each case's top cluster. ``model_query`` must return at most one model."""
    return f"""
        WITH model AS MATERIALIZED ({model_query}), best AS (
            SELECT case_id, label, cluster_id, sum(probability) AS top_score
            FROM ({mixtures_sql("model")}) JOIN ({CLUSTERS}) USING (label, topic_id)
            GROUP BY case_id, label, cluster_id
            QUALIFY row_number() OVER (
                PARTITION BY case_id ORDER BY round(top_score, 9) DESC, cluster_id
            ) = 1
        )
        SELECT case_id, label, cluster_id AS top_cluster, top_score,
               array_to_string(best_terms, ', ') AS top_cluster_terms
        FROM (SELECT case_id, label FROM case_archive, model)
        LEFT JOIN best USING (case_id, label)
        LEFT JOIN ({CLUSTER_TOP_TERMS}) USING (label, cluster_id)
    """


INFERRED_MIXTURES = (
    f"SELECT * EXCLUDE (label) FROM ({mixtures_sql(f'({SAVED_MODEL})')})"
)

BEST_MODEL_LABELS = inferred_labels_sql(
    f"SELECT * FROM ({MODEL_RANKING}) WHERE is_best"
)

TOPIC_SCORES = """
    SELECT case_id, label, (generate_subscripts(scores, 1) - 1)::INT AS topic_id,
           unnest(scores) AS score
    FROM topic_mixtures
"""

CLUSTER_SCORES = f"""
    SELECT case_id, label, cluster_id,
           total / coalesce(nullif(sum(total) OVER (PARTITION BY case_id), 0), 1) AS score
    FROM (
        SELECT case_id, label, cluster_id, sum(score) AS total
        FROM ({TOPIC_SCORES}) JOIN ({CLUSTERS}) USING (label, topic_id)
        WHERE score IS NOT NULL GROUP BY ALL
    )
"""

RANKED_SCORES = f"""
    SELECT *,
           (row_number() OVER (PARTITION BY case_id ORDER BY score DESC, cluster_id))::INT AS place
    FROM ({CLUSTER_SCORES})
"""

TOP_CLUSTERS = f"""
    SELECT case_id, label, cluster_id AS top_cluster, score AS top_score
    FROM ({RANKED_SCORES}) WHERE place = 1
"""

TOP_THREE_CLUSTERS = f"""
    SELECT case_id, label, place AS cluster_rank, cluster_id AS related_cluster,
           score AS relevance_score
    FROM ({RANKED_SCORES}) WHERE place <= 3
"""

LABELLED_CORPUS = f"""
    SELECT * FROM ({DOC_IDS}) LEFT JOIN (
        SELECT case_id, label, min_by(cluster_id, place) AS top_cluster, max(score) AS top_score,
               array_to_string(min_by(best_terms, place), ', ') AS top_cluster_terms,
               string_agg(
                   printf('#%d (%.2f): %s', cluster_id, score, array_to_string(best_terms, ', ')),
                   '; ' ORDER BY place
               ) AS top_3_clusters_summary
        FROM ({RANKED_SCORES}) JOIN ({CLUSTER_TOP_TERMS}) USING (label, cluster_id)
        WHERE place <= 3 GROUP BY case_id, label
    ) USING (case_id)
"""
