"""DuckDB reference queries for the corpus jobs, over views named after the input tables."""

from casemill.plans.collection_sql import FRESH_LOG, COMPLETE_PAGE_HITS

METADATA_COLUMNS = (
    "case_name",
    "court_id",
    "date_filed",
    "cite_count",
    "published",
    "citations",
    "meta",
)


def words(text_col: str) -> str:
    """Return a SQL expression that tokenizes ``text_col`` into a list of words."""
    return rf"regexp_extract_all({text_col}, '[\p{{L}}\p{{N}}_]+')"


def _join_values_sql(values: str, separator: str) -> str:
    return f"list_aggregate({values}, 'string_agg', '{separator}')"


def _concat_distinct_sql(column: str, order: str) -> str:
    values = f"list({column} ORDER BY {order}) FILTER ({column} <> '')"
    distinct_values = f"list_filter({values}, lambda value, place: list_position({values}, value) = place)"
    return f"{_join_values_sql(distinct_values, '; ')} AS {column}"


def _body_fields_sql(log: str) -> str:
    return f"""
        SELECT * EXCLUDE (body), body IS NULL AS corrupt, body ->> field AS content
        FROM (
            SELECT *, CASE WHEN json_type(TRY_CAST(response_data AS JSON)) = 'OBJECT'
                           THEN TRY_CAST(response_data AS JSON) END AS body
            FROM {log}
        ) JOIN ({TEXT_FIELDS}) ON true
    """


def parse_log_sql(log: str) -> str:
    """Return a query that extracts the opinion text from each response body in ``log``."""
    return f"""
        SELECT seq, case_id, response_data, corrupt,
               min_by(field, priority) FILTER (content <> '') AS source_field,
               regexp_replace(
                   min_by(content, priority) FILTER (content <> ''), '<[^>]*>', '', 'g'
               ) AS opinion_text
        FROM ({_body_fields_sql(log)}) GROUP BY ALL
    """


def _flatten_hits_sql(hits: str) -> str:
    meta_values = """
        [meta.indexed_on, meta.score.relevance::VARCHAR, upper(meta.score.boosted::VARCHAR)]
        || coalesce(meta.areas, [])
    """
    return f"""
        SELECT hit_seq, cluster_id::VARCHAR AS case_id, case_name, court_id, date_filed,
               cite_count::VARCHAR AS cite_count, upper(published::VARCHAR) AS published,
               {_join_values_sql("citations", ", ")} AS citations, {_join_values_sql(meta_values, ", ")} AS meta
        FROM {hits}
    """


def _case_metadata_sql(hits: str) -> str:
    agg_exprs = ", ".join(
        _concat_distinct_sql(column, "hit_seq") for column in METADATA_COLUMNS
    )
    return f"SELECT case_id, {agg_exprs} FROM ({_flatten_hits_sql(hits)}) WHERE case_id <> '' GROUP BY case_id"


def merge_corpus_sql(log: str, hits: str) -> str:
    """Return the corpus query for a log ordered by ``seq`` and hits ordered by ``hit_seq``."""
    return merge_parsed_corpus_sql(f"({parse_log_sql(log)})", hits)


def merge_parsed_corpus_sql(parsed_log: str, hits: str) -> str:
    """Like ``merge_corpus_sql``, but for a log that already has ``opinion_text``."""
    return f"""
        SELECT * FROM (
            SELECT case_id, {_concat_distinct_sql("response_data", "seq")},
                   {_concat_distinct_sql("opinion_text", "seq")}
            FROM {parsed_log} WHERE case_id <> '' GROUP BY case_id
        ) LEFT JOIN ({_case_metadata_sql(hits)}) USING (case_id)
        WHERE len({words("opinion_text")}) >= 10
    """


TEXT_FIELDS = """
    FROM (VALUES ('plain_text', 1), ('html', 2), ('html_lawbox', 3), ('html_columbia', 4),
                 ('html_anon_2020', 5), ('xml_harvard', 6)) fields(field, priority)
"""

PARSED_TEXTS = (
    f"SELECT * EXCLUDE (response_data) FROM ({parse_log_sql('response_log')})"
)

FIELD_PROFILE = f"""
    SELECT field, priority, count(content) AS n_present,
           count(*) FILTER (content <> '') AS n_filled, count(*) FILTER (chosen) AS n_chosen,
           coalesce(sum(length(content)) FILTER (chosen), 0)::BIGINT AS chosen_chars
    FROM ({TEXT_FIELDS}) LEFT JOIN (
        SELECT *, priority = min(priority) FILTER (content <> '') OVER (PARTITION BY seq) AS chosen
        FROM ({_body_fields_sql("response_log")})
    ) USING (field, priority) GROUP BY field, priority
"""

BODY_IDS = """
    SELECT case_id, count(*) FILTER (id = case_id) AS n_matching,
           count(*) FILTER (id <> case_id) AS n_other, count(*) - count(id) AS n_unnamed,
           min_by(id, seq) FILTER (id <> case_id) AS first_other_id
    FROM (SELECT *, TRY_CAST(response_data AS JSON) ->> 'id' AS id FROM response_log)
    WHERE case_id <> '' GROUP BY case_id
"""

STRIPPED_PAGES = f"""
    SELECT page_id, regexp_replace(html, '<[^>]*>', '', 'g') AS text,
           coalesce(len({words("text")}), 0) AS n_words
    FROM pages
"""

FLAT_HITS = _flatten_hits_sql("search_hits")

_OPINION_LEAF_VALUES = """
    flatten(list_transform(opinions, lambda o:
        [o.snippet, upper(o.per_curiam::VARCHAR)] || coalesce(o.cites::VARCHAR[], [])
    ))
"""

FLAT_OPINIONS = f"""
    SELECT hit_seq, cluster_id::VARCHAR AS case_id, coalesce(len(opinions), 0)::INT AS n_opinions,
           {_join_values_sql(_OPINION_LEAF_VALUES, ",")} AS opinions
    FROM search_hits
"""

DUPLICATE_KEYS = """
    SELECT source, count(n) AS n_first, coalesce(sum(n - 1), 0)::BIGINT AS n_duplicate,
           coalesce(sum(n) FILTER (coalesce(case_id, '') = ''), 0)::BIGINT AS n_invalid,
           coalesce(max(n), 0) AS max_rows
    FROM (VALUES ('response_log'), ('search_hits')) sources(source) LEFT JOIN (
        SELECT 'response_log' AS source, case_id, count(*) AS n FROM response_log GROUP BY case_id
        UNION ALL
        SELECT 'search_hits', cluster_id::VARCHAR, count(*) FROM search_hits GROUP BY cluster_id
    ) USING (source) GROUP BY source
"""

CASE_METADATA = _case_metadata_sql("search_hits")

METADATA_CONFLICTS = f"""
    WITH cells AS (
        SELECT *, count(*) OVER (PARTITION BY case_id, column_name, cell) AS n
        FROM (UNPIVOT ({FLAT_HITS}) ON {", ".join(METADATA_COLUMNS)} INTO NAME column_name VALUE cell)
        WHERE case_id IS NOT NULL AND cell <> ''
    )
    SELECT case_id, column_name, count(DISTINCT cell) AS n_values,
           min_by(cell, hit_seq) AS earliest_value, max_by(cell, hit_seq) AS latest_value,
           first(cell ORDER BY n DESC, hit_seq) AS commonest_value
    FROM cells GROUP BY case_id, column_name HAVING n_values > 1
"""

MERGED_CORPUS = merge_corpus_sql("response_log", "search_hits")

MERGE_OUTCOMES = f"""
    SELECT case_id, coalesce(responses, 0) AS n_responses, coalesce(hits, 0) AS n_hits,
           len({words("opinion_text")}) AS n_words,
           CASE WHEN n_responses = 0 THEN 'no_response' WHEN n_words IS NULL THEN 'no_text'
                WHEN n_words < 10 THEN 'short' ELSE 'kept' END AS fate
    FROM (
        SELECT case_id, count(*) AS responses, {_concat_distinct_sql("opinion_text", "seq")}
        FROM ({PARSED_TEXTS}) WHERE case_id <> '' GROUP BY case_id
    ) FULL JOIN (
        SELECT cluster_id::VARCHAR AS case_id, count(*) AS hits
        FROM search_hits WHERE cluster_id IS NOT NULL GROUP BY cluster_id
    ) USING (case_id)
"""

COURT_FUNNEL = f"""
    SELECT court_id, count(*) AS n_listed, count(*) FILTER (fate <> 'no_response') AS n_stored,
           count(*) FILTER (fate IN ('short', 'kept')) AS n_with_text,
           count(*) FILTER (fate = 'kept') AS n_kept, n_kept / n_listed AS kept_share
    FROM (
        SELECT cluster_id::VARCHAR AS case_id,
               min_by(court_id, hit_seq) FILTER (court_id <> '') AS court_id
        FROM search_hits GROUP BY cluster_id
    ) JOIN ({MERGE_OUTCOMES}) USING (case_id) GROUP BY court_id
"""

LONG_TEXTS = f"""
    SELECT case_id, len({words("opinion_text")}) AS n_words FROM case_archive WHERE n_words >= 10
"""

DOC_IDS = """
    SELECT case_id, row_number() OVER (ORDER BY case_id::VARCHAR) - 1 AS doc_id FROM case_archive
"""

CORPUS_FROM_PAGES = f"""
    SELECT * EXCLUDE (response_data)
    FROM ({merge_corpus_sql(f"({FRESH_LOG})", f"(SELECT *, hit_no AS hit_seq FROM ({COMPLETE_PAGE_HITS}))")})
"""
