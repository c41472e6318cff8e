"""Streaming jobs that ingest search pages and fetch results during data collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, timestamp_seconds

from casemill.functions.responses import record_url
from casemill.operators.fetches import attempt_outcomes, earliest_bodies, not_logged
from casemill.operators.lookups import filter_by_keys
from casemill.operators.pages import page_hits
from casemill.plans import job
from casemill.runtime import checkpoint
from casemill.settings import RECORD_BASE_URL
from casemill.sources.inputs import read_stream, read_table
from casemill.sources.outputs import OutputFolder
from casemill.sources.saved import IMPORTED
from casemill.streaming.runner import for_each_batch

SECONDS_PER_HOUR = 3600


class IncrementalResponseLog:
    """A response log that deduplicates by case, at a cost that scales with batch rather than log size.

    Response bodies are append-only. Existing cases are looked up in a sorted table of case ids.
    Unlike streaming state, that table does not need to be reloaded when a job restarts.
    """

    _COLUMNS = "seq bigint, case_id string, attempt_id bigint, response_data string"
    _IDS_PER_PAGE = 128

    def __init__(self, out: OutputFolder):
        self.responses = out.table("response_log", self._COLUMNS)
        self.ids = out.sorted_table(
            "logged_ids", "case_id string", "case_id", self._IDS_PER_PAGE
        )

    def start_from(self, log_df: DataFrame) -> None:
        """Import an existing log unchanged, unless it has already been imported."""
        self._store(log_df, IMPORTED)

    def add(self, attempts_df: DataFrame, tag: str) -> None:
        """Append the earliest response body for each case that is not yet in the log."""
        bodies_df = checkpoint(earliest_bodies(attempts_df))
        logged_ids_df = filter_by_keys(self.ids.read(), bodies_df.select("case_id"))
        self._store(not_logged(bodies_df, logged_ids_df), tag)

    def _store(self, rows: DataFrame, tag: str) -> None:
        # Derive the ids from the committed rows so the tables agree after a crash between writes.
        self.responses.append(rows, tag)
        self.ids.append(
            self.responses.read_tagged(tag).select("case_id").distinct(), tag
        )


@job
def stream_ingest_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each newly fetched case once to a copy of the response log. Return the added rows."""
    out = OutputFolder(spark, out_dir, "streamed_log")
    response_log = IncrementalResponseLog(out)
    response_log.start_from(read_table(spark, data_dir, "response_log", optional=True))
    for_each_batch(
        read_stream(spark, data_dir, "fetch_attempts"), out, "ingest", response_log.add
    )
    return (
        response_log.responses.read().filter(col("attempt_id").isNotNull()).drop("seq")
    )


@job
def stream_fetch_work_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = RECORD_BASE_URL,
) -> DataFrame:
    """Incrementally update the list of cases to fetch. Late-arriving pages are never dropped."""
    out = OutputFolder(spark, out_dir, "streamed_work_list")
    hits_df = page_hits(read_stream(spark, data_dir, "search_pages"), "fetched_at")
    cases_df = (
        hits_df.filter(col("cluster_id").isNotNull())
        .groupBy(col("cluster_id").cast("string").alias("case_id"))
        .agg(
            count("*").alias("n_hits"),
            F.min("page_seq").alias("first_page_seq"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    url = record_url(base_url, "case_id").alias("url")
    cases_df = cases_df.select(
        "case_id", url, "n_hits", "first_page_seq", "last_seen_at"
    )
    work_list = out.keyed_table("work_list", cases_df.schema, ["case_id"])
    log_df = read_table(spark, data_dir, "response_log", optional=True)

    def upsert_pending_cases(updates_df: DataFrame, _: str) -> None:
        # Omit the tag so that a replayed batch runs again, which Spark needs to rebuild its state.
        work_list.upsert(not_logged(updates_df, log_df))

    for_each_batch(cases_df, out, "work_list", upsert_pending_cases, "update")
    return work_list.read()


@job
def stream_fetch_outcomes_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count distinct fetch attempts by outcome and UTC hour, allowing unbounded lateness.

    A watermark would bound lateness, so deduplication uses a saved table instead of streaming
    state. Duplicates of an attempt share its hour, so a batch reads only the hours that it spans.
    """
    out = OutputFolder(spark, out_dir)
    key_columns = ["hour_start", "outcome"]
    seen_table = out.table(
        "seen_attempts", "attempt_id bigint, hour bigint, outcome string"
    )
    counts_table = out.keyed_table(
        "hourly_outcomes",
        "hour_start timestamp, outcome string, n_attempts bigint",
        key_columns,
    )
    hour = floor(col("attempted_at").cast("bigint") / SECONDS_PER_HOUR).alias("hour")
    hour_start = timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start")

    def update_counts(attempts_df: DataFrame, tag: str) -> None:
        batch_df = attempt_outcomes(attempts_df).select("attempt_id", hour, "outcome")
        if seen_table.exists():
            batch_df = _filter_new_attempts(checkpoint(batch_df), seen_table.read())
        seen_table.append(batch_df.sortWithinPartitions("hour"), tag)
        deltas_df = seen_table.read_tagged(tag).groupBy(hour_start, "outcome").count()
        total = col("count") + coalesce("n_attempts", lit(0))
        updates_df = deltas_df.join(counts_table.read(), key_columns, "left").select(
            *key_columns, total.alias("n_attempts")
        )
        counts_table.upsert(updates_df, tag)

    for_each_batch(
        read_stream(spark, data_dir, "fetch_attempts"), out, "hourly", update_counts
    )
    return counts_table.read()


def _filter_new_attempts(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return attempts not in ``seen_df``. Literal hour bounds enable Parquet predicate pushdown."""
    min_hour, max_hour = batch_df.agg(F.min("hour"), F.max("hour")).first()
    return batch_df.join(
        seen_df.filter(col("hour").between(min_hour, max_hour)),
        "attempt_id",
        "left_anti",
    )
