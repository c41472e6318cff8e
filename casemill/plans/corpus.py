"""Build the corpus from stored response bodies and nested search hits, one clean row per case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from casemill.functions.nested import stringify
from casemill.functions.text import is_non_empty, strip_tags, word_count
from casemill.operators import corpus
from casemill.operators.collapse import collapse_by_key, find_conflicts
from casemill.operators.extraction import audit_body_ids, extract_texts, profile_fields
from casemill.plans import job
from casemill.plans.collection import new_log_rows, numbered_hits
from casemill.runtime import (
    empty_table,
    run_in_parallel,
    repartition_if_small,
    checkpoint_to_parquet,
)
from casemill.sources.inputs import (
    read_archive,
    read_validated,
    read_hits,
    read_repartitioned,
    read_table,
)
from casemill.sources.outputs import OutputFolder
from casemill.sources.schemas import INPUT_SCHEMAS

PARSE_DIAGNOSTIC_COLUMNS = ["corrupt", "source_field"]


@job
def parse_opinion_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the opinion text from each stored JSON response and strip the markup."""
    out = OutputFolder(spark, out_dir)
    parsed = out.save(
        "parsed_log", extract_texts(read_repartitioned(spark, data_dir, "response_log"))
    )
    run_in_parallel(
        spark,
        lambda: out.export("parsed_log_csv", parsed.drop(*PARSE_DIAGNOSTIC_COLUMNS)),
        lambda: out.save("responses_without_text", corpus.select_missing_text(parsed)),
    )
    return parsed.drop("response_data")


@job
def response_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which text fields the response bodies contain and which one supplies the opinion."""
    return profile_fields(read_repartitioned(spark, data_dir, "response_log"))


@job
def response_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that body IDs match ``case_id``, since a mismatch joins text to the wrong metadata."""
    return audit_body_ids(read_repartitioned(spark, data_dir, "response_log"))


@job
def strip_page_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the markup from raw web pages that have no JSON wrapper, and count their words."""
    pages = read_repartitioned(spark, data_dir, "pages")
    texts = pages.select("page_id", strip_tags("html").alias("text"))
    return texts.withColumn("n_words", coalesce(word_count("text"), lit(0)))


@job
def flatten_hit_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested hits of any schema into rows of string columns."""
    return corpus.flatten_hits(read_hits(spark, data_dir), "hit_seq")


@job
def flatten_hit_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each hit's nested opinion excerpts into a single string."""
    hits = read_table(spark, data_dir, "search_hits")
    return hits.select(
        "hit_seq",
        col("cluster_id").cast("string").alias("case_id"),
        coalesce(array_size("opinions"), lit(0)).alias("n_opinions"),
        stringify(col("opinions"), hits.schema["opinions"].dataType, ",").alias(
            "opinions"
        ),
    )


@job
def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, duplicate and invalid join keys in the response log and search hits."""
    log = read_table(spark, data_dir, "response_log")
    return corpus.report_duplicates(log, read_table(spark, data_dir, "search_hits"))


@job
def collapse_metadata_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits into one row per case, keeping every distinct value."""
    return corpus.aggregate_hits_by_case(read_hits(spark, data_dir), "hit_seq")


@job
def metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cases and columns where duplicate hits have conflicting values."""
    return find_conflicts(flatten_hit_metadata(spark, data_dir), "case_id", "hit_seq")


@job
def merge_texts_and_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the corpus from the response log and search hits, and quarantine invalid records."""
    out = OutputFolder(spark, out_dir, "merged_corpus")
    log = read_table(spark, data_dir, "response_log")
    hits = read_hits(spark, data_dir)
    cases = merge_and_report(out, log, hits)
    saved_corpus, _ = run_in_parallel(
        spark,
        lambda: out.save("corpus", cases),
        lambda: out.export("corpus_csv", cases),
    )
    return saved_corpus


@job
def case_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each case's merge outcome: kept, too short, missing text or missing response."""
    return _load_merge_outcomes(spark, data_dir).drop("court_id")


@job
def collection_funnel_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per court, the listed cases that were stored, had text and reached the corpus."""
    return corpus.compute_funnel_by_court(_load_merge_outcomes(spark, data_dir))


@job
def drop_short_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter the archive to texts of at least ten words, and save records without text separately."""
    out = OutputFolder(spark, out_dir)
    cases = read_archive(spark, data_dir)
    filtered = corpus.drop_short(repartition_if_small(cases, "case_id"))
    with_word_counts = filtered.withColumn("n_words", word_count("opinion_text"))
    valid_cases, _ = run_in_parallel(
        spark,
        lambda: out.save("kept_records", with_word_counts),
        lambda: out.save("records_without_text", corpus.select_missing_text(cases)),
    )
    return valid_cases.select("case_id", "n_words")


@job
def number_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign archived cases the consecutive document IDs used in the score files."""
    return corpus.assign_doc_ids(read_table(spark, data_dir, "case_archive"))


@job
def pages_to_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the corpus from saved pages and fetch attempts, skipping completed stages on restart."""
    return build_corpus_from_pages(study_from_pages(spark, data_dir, out_dir), data_dir)


def study_from_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> OutputFolder:
    """Return the output folder for stages derived from the saved pages and fetch attempts."""
    out = OutputFolder(spark, out_dir, "study_from_pages")
    return out.built_from(data_dir, "search_pages", "fetch_attempts")


def build_corpus_from_pages(out: OutputFolder, data_dir: str) -> DataFrame:
    """Run the hits, response log, parsed texts and corpus stages, skipping any already in ``out``."""
    pages = read_validated(out.spark, data_dir, "search_pages")
    attempts = read_validated(out.spark, data_dir, "fetch_attempts")

    hits = out.stage("hits", lambda: numbered_hits(pages)).drop("page_seq", "pos")
    empty_log = empty_table(out.spark, INPUT_SCHEMAS["response_log"])
    log = out.stage("response_log", lambda: new_log_rows(empty_log, hits, attempts))
    parsed = out.stage("parsed_texts", lambda: extract_texts(log).drop("response_data"))
    return out.stage("corpus", lambda: _clean_cases(out, parsed, hits, "hit_no"))


def merge_and_report(out: OutputFolder, log: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge the log and hits into a corpus, reporting invalid rows and duplicate keys in ``out``."""
    cases, *_ = run_in_parallel(
        out.spark,
        lambda: _clean_cases(out, repartition_if_small(log, "seq"), hits, "hit_seq"),
        lambda: out.save("invalid_responses", log.filter(~is_non_empty("case_id"))),
        lambda: out.save("invalid_hits", hits.filter(col("cluster_id").isNull())),
        lambda: out.export("duplicate_keys_csv", corpus.report_duplicates(log, hits)),
    )
    return cases


def with_texts(log: DataFrame) -> DataFrame:
    """Add ``opinion_text`` extracted from each response body, unless the column already exists."""
    return (
        log
        if "opinion_text" in log.columns
        else extract_texts(log).drop(*PARSE_DIAGNOSTIC_COLUMNS)
    )


def _clean_cases(
    out: OutputFolder, log: DataFrame, hits: DataFrame, order: str
) -> DataFrame:
    """Aggregate and join both inputs by case, save cases with missing text and drop short texts."""
    texts, metadata = run_in_parallel(
        out.spark,
        lambda: collapse_by_key(
            log.drop(*PARSE_DIAGNOSTIC_COLUMNS), "case_id", "seq", with_texts
        ),
        lambda: corpus.aggregate_hits_by_case(hits, order),
    )
    merged = checkpoint_to_parquet(corpus.merge_cases(texts, metadata))
    out.save("cases_without_text", corpus.select_missing_text(merged))
    return corpus.drop_short(merged)


def _load_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = extract_texts(read_repartitioned(spark, data_dir, "response_log"))
    return corpus.classify_merge_outcomes(
        parsed, read_table(spark, data_dir, "search_hits")
    )
