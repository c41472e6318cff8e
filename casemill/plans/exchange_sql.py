"""DuckDB reference queries for the export round trips, over views named after the input tables."""

HITS_JSON_ROUND_TRIP = "SELECT * FROM search_hits"

ARCHIVE_CSV_ROUND_TRIP = """
    SELECT case_id,
           nullif(nullif(record_type, ''), 'NA') AS record_type,
           nullif(nullif(court_id, ''), 'NA') AS court_id,
           nullif(nullif(case_name, ''), 'NA') AS case_name,
           nullif(nullif(date_filed, ''), 'NA') AS date_filed,
           nullif(nullif(opinion_text, ''), 'NA') AS opinion_text
    FROM case_archive
"""
