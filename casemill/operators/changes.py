"""Change detection between a corpus and a new batch of response bodies and search hits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_json, when

from casemill.functions.nested import column_named
from casemill.operators.collapse import filled_cells, value_columns
from casemill.operators.corpus import flatten_hits
from casemill.operators.extraction import extract_texts


def extract_corpus_cells(
    responses: DataFrame, hits: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Unpivot responses and hits ordered by ``place``, returning the cells and column names."""
    metadata = flatten_hits(hits, "place")
    metadata_columns = value_columns(metadata, "case_id", "place")
    text_cells = filled_cells(
        extract_texts(responses), "case_id", "place", ["opinion_text"]
    )
    cells = text_cells.unionByName(
        filled_cells(metadata, "case_id", "place", metadata_columns)
    )
    return cells, ["opinion_text", *metadata_columns]


def mark_new_cells(existing_cells: DataFrame, batch_cells: DataFrame) -> DataFrame:
    """Union and deduplicate cells. Set ``is_new`` if the batch adds one or lowers its ``seen``."""
    combined = existing_cells.withColumn("seen_before", col("seen"))
    combined = combined.unionByName(batch_cells, allowMissingColumns=True)
    return combined.groupBy("case_id", "column_name", "value").agg(
        F.min("seen").alias("seen"),
        (~F.min("seen").eqNullSafe(F.min("seen_before"))).alias("is_new"),
    )


def compute_row_digests(df: DataFrame) -> DataFrame:
    """Return each ``case_id`` with a SHA-256 ``digest`` of its entire row."""
    return df.select("case_id", _row_digest(df).alias("digest"))


def with_change_type(df: DataFrame, previous_digests: DataFrame) -> DataFrame:
    """Mark each case as ``inserted``, ``updated`` or ``unchanged``.

    Rows are compared against ``previous_digests``, an earlier result of ``compute_row_digests``.
    """
    change_type = (
        when(col("old_digest").isNull(), "inserted")
        .when(col("old_digest") == _row_digest(df), "unchanged")
        .otherwise("updated")
    )
    joined = df.join(
        previous_digests.withColumnRenamed("digest", "old_digest"), "case_id", "left"
    )
    return joined.withColumn("change_kind", change_type).drop("old_digest")


def _row_digest(df: DataFrame) -> Column:
    return sha2(to_json(struct(*map(column_named, df.columns))), 256)
