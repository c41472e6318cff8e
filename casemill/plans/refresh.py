"""Incrementally update a saved corpus with new response bodies and search hits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, lit, unix_micros
from pyspark.sql.types import StringType, StructField, StructType

from casemill.operators.changes import (
    extract_corpus_cells,
    mark_new_cells,
    compute_row_digests,
    with_change_type,
)
from casemill.operators.collapse import join_cells
from casemill.operators.corpus import drop_short
from casemill.operators.fetches import successful_attempts
from casemill.operators.lookups import filter_by_keys
from casemill.operators.pages import page_hits
from casemill.plans import job
from casemill.runtime import checkpoint
from casemill.sources.inputs import read_table
from casemill.sources.outputs import OutputFolder

START = "start"


class IncrementalCorpus:
    """A corpus table and the distinct cell values needed to rebuild any of its rows.

    Concatenated values cannot be split again, and cases below the minimum length have no row yet,
    so the values are stored in a separate table sorted by case. Each batch reads values and
    upserts rows only for the affected cases.
    """

    _CELLS_PER_PAGE = 32

    def __init__(
        self, out: OutputFolder, cell_schema: StructType, columns: Sequence[str]
    ):
        corpus_schema = StructType(
            [StructField(name, StringType()) for name in ("case_id", *columns)]
        )
        self.columns = columns
        self.cases = out.keyed_table("corpus", corpus_schema, ["case_id"])
        self.cells = out.sorted_table(
            "corpus_cells", cell_schema, "case_id", self._CELLS_PER_PAGE
        )

    def add(self, batch: DataFrame, tag: str | None = None) -> None:
        """Idempotently merge a batch from ``extract_corpus_cells`` into the corpus."""
        existing_cells = batch.limit(0)
        if self.cells.exists():
            batch = checkpoint(batch)
            existing_cells = filter_by_keys(self.cells.read(), batch.select("case_id"))
        cells = checkpoint(mark_new_cells(existing_cells, batch))
        rebuilt_cases = join_cells(
            cells, "case_id", self.columns, bool_or("is_new").alias("_changed")
        )
        # Write the cells last: if the job fails between writes, a retry still sees them as new.
        self.cases.upsert(
            drop_short(rebuilt_cases.filter("_changed").drop("_changed")), tag
        )
        self.cells.append(cells.filter("is_new").drop("is_new"), tag)


@job
def refresh_corpus_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the initial corpus from the response log and hits, then upsert newer bodies and hits."""
    initial_cells, columns = extract_corpus_cells(
        _with_generation_order(read_table(spark, data_dir, "response_log"), 0, "seq"),
        _with_generation_order(
            read_table(spark, data_dir, "search_hits"), 0, "hit_seq"
        ),
    )
    successful_fetches = successful_attempts(
        read_table(spark, data_dir, "fetch_attempts")
    )
    incremental_cells, _ = extract_corpus_cells(
        _with_generation_order(
            successful_fetches, 1, unix_micros("attempted_at"), "attempt_id"
        ),
        _with_generation_order(
            page_hits(read_table(spark, data_dir, "search_pages")), 1, "page_seq", "pos"
        ),
    )

    out = OutputFolder(spark, out_dir, "refreshed_corpus")
    corpus = IncrementalCorpus(out, initial_cells.schema, columns)
    initial_digests = out.table("starting_digests", "case_id string, digest string")
    if not initial_digests.exists():
        corpus.add(initial_cells, START)
        initial_digests.replace(compute_row_digests(corpus.cases.read()))
    corpus.add(incremental_cells)
    refreshed = with_change_type(corpus.cases.read(), initial_digests.read())
    return refreshed.select("case_id", "change_kind", *columns)


def _with_generation_order(
    rows: DataFrame, generation: int, *order: Column | str
) -> DataFrame:
    """Replace the ``order`` columns with a ``place`` sort key: generation first, then ``order``."""
    sort_key = array(lit(generation), *order).cast("array<bigint>")
    return rows.withColumn("place", sort_key).drop(*order)
