"""DuckDB reference queries for the saved-model jobs, over views named after the input tables."""

from casemill.plans.terms_sql import TERM_FREQUENCIES, TERMS

ALPHA_VALUES = """
    list_transform(range(num_topics), lambda topic: CASE alpha
        WHEN 'symmetric' THEN 1 / num_topics
        WHEN 'asymmetric' THEN 1 / (topic + sqrt(num_topics)) / list_sum(
            list_transform(range(num_topics), lambda other: 1 / (other + sqrt(num_topics)))
        )
        ELSE TRY_CAST(alpha AS DOUBLE) END)
"""

GRID = f"""
    WITH points AS (
        SELECT i::INT AS grid_index, [10, 20, 30, 40][i // 20 + 1] AS num_topics,
               ['symmetric', 'asymmetric', '0.01', '0.1', '0.5'][i // 4 % 5 + 1] AS alpha,
               ['symmetric', '0.01', '0.1', '0.5'][i % 4 + 1] AS beta,
               format('K{{}}_alpha{{}}_beta{{}}', num_topics, alpha, beta) AS label
        FROM range(80) numbers(i)
    )
    SELECT grid_index, label, num_topics, alpha, beta, {ALPHA_VALUES} AS alpha_values,
           coalesce(TRY_CAST(beta AS DOUBLE), 1 / num_topics) AS beta_value,
           label IN (SELECT label FROM saved_models) AS is_saved
    FROM points
"""

DISTRIBUTIONS = """
    SELECT label, topic_id, term,
           weight / sum(weight) OVER (PARTITION BY label, topic_id) AS probability
    FROM topic_weights WHERE weight > 0
"""

RANKED_WEIGHTS = """
    SELECT *, row_number() OVER (PARTITION BY label, topic_id ORDER BY weight DESC, term) AS place
    FROM topic_weights WHERE weight > 0
"""

TOP_TERMS = f"""
    SELECT label, topic_id, string_agg(term, '; ' ORDER BY place) FILTER (place <= 10) AS top_terms,
           sum(weight) FILTER (place <= 10) / sum(weight) AS top_share, count(*) AS n_terms
    FROM ({RANKED_WEIGHTS}) GROUP BY label, topic_id
"""

VOCABULARY_COVERAGE = f"""
    SELECT label, count(DISTINCT known.term) AS model_terms,
           count(DISTINCT used.term) AS shared_terms,
           count(case_id) AS known_occurrences, count(DISTINCT case_id) AS n_scored,
           (SELECT count(*) FROM case_archive) - n_scored AS n_skipped
    FROM (SELECT DISTINCT label, term FROM topic_weights WHERE weight > 0) known
    LEFT JOIN ({TERMS}) used ON used.term = known.term GROUP BY label
"""

SHARED_TOP_TERMS = f"""
    SELECT label, term, count(*) AS n_topics, count(*) / model_topics AS topic_share,
           doc_freq / (SELECT count(*) FROM case_archive) AS case_share
    FROM (
        SELECT *, count(DISTINCT topic_id) OVER (PARTITION BY label) AS model_topics
        FROM ({RANKED_WEIGHTS})
    ) JOIN ({TERM_FREQUENCIES}) USING (term)
    WHERE place <= 10 GROUP BY label, term, model_topics, doc_freq HAVING n_topics > 1
"""

_ALL_COSINES = """
    WITH unit AS (
        SELECT label, topic_id, term,
               weight / sqrt(sum(weight * weight) OVER (PARTITION BY label, topic_id)) AS x
        FROM topic_weights WHERE weight > 0
    ), topics AS (SELECT DISTINCT label, topic_id FROM unit)
    SELECT label, topic_id, other_label, other_topic_id, sum(product) AS cosine
    FROM (
        SELECT a.label, a.topic_id, b.label, b.topic_id, a.x * b.x
        FROM unit a JOIN unit b USING (term)
        UNION ALL
        SELECT *, 0 FROM topics a, topics b
    ) products(label, topic_id, other_label, other_topic_id, product) GROUP BY ALL
"""

COSINES = f"""
    SELECT label, topic_id AS topic_a, other_topic_id AS topic_b, cosine
    FROM ({_ALL_COSINES}) WHERE label = other_label
"""

CROSS_MODEL_MATCHES = f"""
    SELECT *, cosine > 0.7 AS recurs FROM ({_ALL_COSINES}) WHERE label <> other_label
    QUALIFY row_number() OVER (
        PARTITION BY label, topic_id, other_label ORDER BY round(cosine, 9) DESC, other_topic_id
    ) = 1
"""

# One row per linkage step and topic, with its cluster's lowest topic id and that step's merge.
_LINKAGE = f"""
    WITH RECURSIVE cosines AS MATERIALIZED ({COSINES}),
    steps(label, step, topic_id, lowest, left_topic, right_topic, similarity) AS (
        SELECT label, 0, topic_a, topic_a, NULL::INT, NULL::INT, 1::DOUBLE
        FROM cosines WHERE topic_a = topic_b
        UNION ALL
        SELECT label, step + 1, topic_id, if(lowest = high, low, lowest), low, high, mean
        FROM steps JOIN (
            SELECT c.label, a.lowest AS low, b.lowest AS high, avg(cosine) AS mean
            FROM cosines c
            JOIN steps a ON a.label = c.label AND a.topic_id = topic_a
            JOIN steps b ON b.label = c.label AND b.topic_id = topic_b
            WHERE a.lowest < b.lowest GROUP BY c.label, a.lowest, b.lowest
            QUALIFY row_number() OVER (
                PARTITION BY c.label ORDER BY round(mean, 12) DESC, low, high
            ) = 1
        ) USING (label)
    )
    FROM steps
"""

MERGE_TREE = f"""
    SELECT label, step, left_topic, right_topic, similarity, count(*)::INT AS merged_size
    FROM ({_LINKAGE}) WHERE lowest = left_topic GROUP BY ALL
"""

CLUSTER_COUNTS = f"""
    SELECT label, threshold, count(*) AS n_clusters, max(size)::INT AS largest_cluster
    FROM (
        SELECT label, threshold, lowest, count(*) AS size FROM (
            SELECT label, tenths / 10 AS threshold, topic_id, min(lowest) AS lowest
            FROM ({_LINKAGE}) JOIN range(1, 10) cuts(tenths) ON round(similarity, 12) > tenths / 10
            GROUP BY ALL
        ) GROUP BY ALL
    ) GROUP BY label, threshold HAVING sum(size) > 1
"""

CLUSTERS = f"""
    SELECT label, topic_id,
           (dense_rank() OVER (PARTITION BY label ORDER BY lowest) - 1)::INT AS cluster_id,
           (count(*) OVER (PARTITION BY label, lowest))::INT AS cluster_size
    FROM (
        SELECT label, topic_id, min(lowest) AS lowest
        FROM ({_LINKAGE}) WHERE similarity > 0.7 GROUP BY ALL
    )
"""

CLUSTER_TERM_SCORES = f"""
    SELECT label, cluster_id, term, sum(probability) / cluster_size AS score
    FROM ({DISTRIBUTIONS}) JOIN ({CLUSTERS}) USING (label, topic_id)
    GROUP BY label, cluster_id, cluster_size, term
"""

CLUSTER_TOP_TERMS = f"""
    SELECT label, cluster_id, list(term ORDER BY round(score, 14) DESC, term)[:10] AS best_terms
    FROM ({CLUSTER_TERM_SCORES}) GROUP BY label, cluster_id
"""
