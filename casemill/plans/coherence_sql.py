"""DuckDB reference queries for the coherence jobs, enumerating every sliding window."""

from casemill.plans.models_sql import CLUSTER_TOP_TERMS, CLUSTERS, RANKED_WEIGHTS
from casemill.plans.terms_sql import TERM_LISTS

_WINDOW_TERMS = f"""
    WITH lists AS MATERIALIZED (SELECT *, greatest(n_terms - 109, 1) AS n FROM ({TERM_LISTS}))
    SELECT DISTINCT case_id, unnest(range(greatest(pos - 109, 1), least(pos, n) + 1)) AS start,
           term, (SELECT sum(n)::BIGINT FROM lists) AS total_windows
    FROM (SELECT case_id, n, generate_subscripts(terms, 1) AS pos, unnest(terms) AS term FROM lists)
"""

TERM_WINDOWS = f"""
    SELECT term, count(*) AS n_windows, total_windows, n_windows / total_windows AS probability
    FROM ({_WINDOW_TERMS}) GROUP BY term, total_windows
"""

_TOP_TOPIC_TERMS = (
    f"SELECT label, topic_id, term FROM ({RANKED_WEIGHTS}) WHERE place <= 20"
)

_ASSOCIATIONS = f"""
    WITH leaders AS MATERIALIZED ({_TOP_TOPIC_TERMS}),
    held AS MATERIALIZED (FROM ({_WINDOW_TERMS}) WHERE term IN (SELECT term FROM leaders)),
    singles AS (SELECT term, count(*) AS n, total_windows FROM held GROUP BY ALL),
    wanted AS (
        SELECT DISTINCT a.term AS term_a, b.term AS term_b
        FROM leaders a JOIN leaders b USING (label, topic_id)
    ), met AS (
        SELECT a.term AS term_a, b.term AS term_b, count(*) AS n
        FROM held a JOIN held b USING (case_id, start) GROUP BY ALL
    )
    SELECT term_a, term_b, a.n AS n_a, b.n AS n_b, coalesce(met.n, 0) AS n_both,
           ln((n_both / a.total_windows + 1e-12) / (n_a / a.total_windows * n_b / a.total_windows))
           / -ln(n_both / a.total_windows + 1e-12) AS npmi
    FROM wanted JOIN singles a ON a.term = term_a JOIN singles b ON b.term = term_b
    LEFT JOIN met USING (term_a, term_b)
"""

PAIR_WINDOWS = f"SELECT * FROM ({_ASSOCIATIONS}) WHERE term_a < term_b"

TOPIC_COHERENCE = f"""
    WITH members AS MATERIALIZED ({_TOP_TOPIC_TERMS}), cells AS (
        SELECT label, topic_id, term_a, npmi,
               sum(npmi) OVER (PARTITION BY label, topic_id, term_b) AS summed
        FROM members a JOIN members b USING (label, topic_id)
        JOIN ({_ASSOCIATIONS}) ON term_a = a.term AND term_b = b.term
    ), cosines AS (
        SELECT label, topic_id, term_a,
               sum(npmi * summed)
               / nullif(sqrt(sum(npmi * npmi) * sum(summed * summed)), 0) AS cosine
        FROM cells GROUP BY ALL
    )
    SELECT label, topic_id, count(term_a)::INT AS n_terms,
           CASE WHEN count(cosine) = count(term_a) THEN avg(cosine) END AS topic_coherence
    FROM (SELECT DISTINCT label, topic_id FROM members) LEFT JOIN cosines USING (label, topic_id)
    GROUP BY label, topic_id
"""


def _ranking_sql(scores_table: str) -> str:
    return f"""
        SELECT * EXCLUDE (saved_at), coalesce(model_rank = 1, false) AS is_best FROM (
            SELECT *, CASE WHEN coherence IS NOT NULL THEN row_number() OVER (
                ORDER BY round(coherence, 9) DESC NULLS LAST, saved_at, label
            ) END::INT AS model_rank
            FROM saved_models LEFT JOIN (
                SELECT label, avg(topic_coherence) AS coherence FROM {scores_table} GROUP BY label
            ) USING (label)
        )
    """


MODEL_RANKING = _ranking_sql(f"({TOPIC_COHERENCE})")

PARAMETER_SUMMARY = f"""
    SELECT parameter, setting, count(*) AS n_models, avg(coherence) AS mean_coherence,
           min(coherence) AS min_coherence, max(coherence) AS max_coherence,
           min_by(label, model_rank) AS best_label
    FROM (
        SELECT *, unnest(['num_topics', 'alpha', 'beta']) AS parameter,
               unnest([num_topics::VARCHAR, alpha, beta]) AS setting
        FROM ({MODEL_RANKING}) WHERE coherence IS NOT NULL
    ) GROUP BY parameter, setting
"""

BEST_MODEL_CLUSTERS = f"""
    WITH scores AS MATERIALIZED ({TOPIC_COHERENCE})
    SELECT label, cluster_id, list(topic_id ORDER BY topic_id) AS topic_ids,
           count(*)::INT AS num_topics, avg(topic_coherence) AS average_topic_coherence,
           array_to_string(best_terms, '; ') AS top_terms
    FROM ({CLUSTERS}) JOIN scores USING (label, topic_id)
    JOIN ({CLUSTER_TOP_TERMS}) USING (label, cluster_id)
    WHERE label IN (SELECT label FROM ({_ranking_sql("scores")}) WHERE is_best)
    GROUP BY label, cluster_id, best_terms
"""
