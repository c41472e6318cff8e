"""Ingest JSON and CSV files from a fetcher or an earlier study into input tables.

Each import writes its table to ``out_dir``, which other jobs can then use as their ``data_dir``.
Rows are numbered by file name, then by position within the file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from casemill.functions.nested import column_named
from casemill.operators import fetches
from casemill.operators.ordering import number_rows
from casemill.plans import job
from casemill.runtime import checkpoint
from casemill.sources import files
from casemill.sources.formats import (
    read_csv,
    read_json_arrays,
    read_small_json_files,
    write_csv,
)
from casemill.sources.inputs import read_table, require_columns
from casemill.sources.outputs import OutputFolder
from casemill.sources.schemas import HIT_FIELDS, INPUT_SCHEMAS

SAVED_PAGE_SCHEMA = (
    f"crawl_id bigint, url string, next string, results array<struct<{HIT_FIELDS}>>"
)
# Appended files are named <last original log file><marker><sequence number>.csv.
_RESUMED_FILE_MARKER = ".resumed-"


@job
def import_search_pages(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Import ``search_pages`` from JSON pages with ``results``, ``next`` and ``url`` fields."""
    pages = read_small_json_files(
        spark, source, SAVED_PAGE_SCHEMA, more_fields=True
    ).withColumns(
        {
            "crawl_id": coalesce("crawl_id", lit(0)),
            "url": coalesce("url", "_metadata.file_path"),
            "next_url": col("next"),
            "fetched_at": col("_metadata.file_modification_time"),
        }
    )
    return _save_with_declared_schema(
        _number_rows_in_file_order(pages, "page_seq").drop("next"),
        out_dir,
        "search_pages",
    )


@job
def import_search_hits(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Import ``search_hits`` from JSON arrays of hits, preserving all fields."""
    return _save_with_declared_schema(
        read_hit_files(spark, source), out_dir, "search_hits"
    )


@job
def import_response_log(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Import ``response_log`` from CSV with ``case_id`` and ``response_data`` in the header."""
    return _save_with_declared_schema(
        read_log_files(spark, source), out_dir, "response_log"
    )


@job
def import_case_archive(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Import ``case_archive`` from CSV with ``opinion_text`` in the header, e.g. an exported corpus.

    ``case_id`` is set to the row number. Any existing ``case_id`` is preserved as ``source_id``.
    """
    cases = require_columns(read_csv(spark, source, numbered="_number"), "opinion_text")
    numbered = cases.withColumnsRenamed({"case_id": "source_id", "_number": "case_id"})
    return _save_with_declared_schema(numbered, out_dir, "case_archive")


@job
def resume_csv_log(
    spark: SparkSession,
    hits: str,
    log_dir: str,
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Resume an interrupted collection by appending to the fetcher's CSV log. Idempotent.

    ``hits`` is the path to JSON arrays of hits, and ``log_dir`` holds CSV files with headers. The
    earliest fetched body of each listed case missing from the log is appended in hit order. Returns
    the updated log with ``row_no`` and an ``is_new`` flag for records added by this run.
    """
    log = read_log_files(spark, log_dir, numbered=None)
    logged_ids = checkpoint(log.select("case_id"))
    numbered = read_json_arrays(spark, hits, "cluster_id bigint", "hit_no")
    pending = fetches.not_logged(fetches.listed_cases(numbered, "hit_no"), logged_ids)
    bodies = fetches.earliest_bodies(read_table(spark, data_dir, "fetch_attempts"))
    pending = checkpoint(pending.join(bodies.drop("attempt_id"), "case_id", "left"))

    matched = pending.filter(col("response_data").isNotNull())
    if not matched.isEmpty():
        new_records = matched.orderBy("first_hit").drop("first_hit")
        missing_columns = dict.fromkeys(
            log.drop(*new_records.columns).columns, lit(None).cast("string")
        )
        _append_csv(
            log_dir,
            new_records.withColumns(missing_columns).select(
                *map(column_named, log.columns)
            ),
        )
    without_body = pending.filter(col("response_data").isNull()).drop("response_data")
    OutputFolder(spark, out_dir).save("cases_without_body", without_body)

    is_new = (col("row_no") >= logged_ids.count()).alias("is_new")
    updated_log = read_log_files(spark, log_dir, "row_no")
    return updated_log.select("row_no", "case_id", "response_data", is_new)


def read_hit_files(spark: SparkSession, source: str) -> DataFrame:
    """Read JSON arrays of hits, preserving all fields and adding a ``hit_seq`` row number."""
    return read_json_arrays(spark, source, HIT_FIELDS, "hit_seq", more_fields=True)


def read_log_files(
    spark: SparkSession, source: str, numbered: str | None = "seq"
) -> DataFrame:
    """Read a response log from CSV files with headers, preserving all columns."""
    return require_columns(
        read_csv(spark, source, numbered=numbered), "case_id", "response_data"
    )


def _append_csv(target_dir: str, rows: DataFrame) -> None:
    """Append ordered rows as CSV files whose names sort after those already in ``target_dir``.

    Staged files are moved in one at a time, in order, so an interruption leaves a valid partial log.
    """
    spark = rows.sparkSession
    staging_dir = f"{files.create_temp_dir(spark, target_dir, hidden=True)}/records"
    write_csv(rows, staging_dir)
    existing_files = files.find(spark, f"{target_dir}/[!._]*")
    stem, _, last_seq = (
        existing_files[-1].removesuffix(".csv").partition(_RESUMED_FILE_MARKER)
    )
    stem = stem if last_seq else existing_files[-1]
    for seq, part_file in enumerate(
        files.find(spark, f"{staging_dir}/part-*"), int(last_seq or 0) + 1
    ):
        files.rename(spark, part_file, f"{stem}{_RESUMED_FILE_MARKER}{seq:09d}.csv")


def _number_rows_in_file_order(rows: DataFrame, name: str) -> DataFrame:
    """Number rows by file path and position. Each file must be read sequentially by a single task."""
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_row": monotonically_increasing_id(),
    }
    return number_rows(
        checkpoint(rows.withColumns(sort_keys)), list(sort_keys), name
    ).drop(*sort_keys)


def _save_with_declared_schema(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Save the table with declared columns first (null-filled if missing), then any extra columns."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    missing_columns = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in rows.columns
    }
    columns = map(column_named, dict.fromkeys([*schema.names, *rows.columns]))
    table = rows.withColumns(missing_columns).select(*columns)
    return OutputFolder(rows.sparkSession, out_dir).save(name, table)
