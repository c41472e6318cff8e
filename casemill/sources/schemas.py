"""Input table schemas. If a table has a single-column primary key, it is the first column."""

HIT_FIELDS = """
    cluster_id bigint, case_name string, court_id string, date_filed string, cite_count int,
    published boolean, citations array<string>,
    meta struct<
        indexed_on string, score struct<relevance int, boosted boolean>, areas array<string>
    >,
    opinions array<struct<snippet string, per_curiam boolean, cites array<bigint>>>
"""

INPUT_SCHEMAS = {
    "search_pages": f"""
        page_seq bigint, crawl_id bigint, url string, next_url string, fetched_at timestamp,
        results array<struct<{HIT_FIELDS}>>
    """,
    "search_hits": f"hit_seq bigint, {HIT_FIELDS}",
    "fetch_attempts": """
        attempt_id bigint, case_id string, attempted_at timestamp, status int, response_data string
    """,
    "response_log": "seq bigint, case_id string, response_data string",
    "case_archive": """
        case_id bigint, record_type string, court_id string, case_name string, date_filed string,
        opinion_text string
    """,
    "saved_models": "label string, num_topics int, alpha string, beta string, saved_at timestamp",
    "topic_weights": "label string, topic_id int, term string, weight double",
    "topic_mixtures": "case_id bigint, label string, scores array<double>",
    "saved_searches": """
        search_id bigint, record_type string, term string, near_first string, near_second string,
        slop int, prefix string
    """,
    "noun_lexicon": "lemma string",
    "noun_exceptions": "form string, lemma string",
    "stop_terms": "word string, list_name string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "pages": "page_id bigint, url string, html string",
}
