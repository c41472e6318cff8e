"""Parallel splitting of large CSV and JSON files into records.

Spark reads a multiline file in a single task, because a parser starting mid-file cannot tell
whether a newline or brace is inside quotes. This module uses the text reader to get byte-range
splits and parses each speculatively under both assumptions (Ge et al., 2019). A prefix sum of
quotes, nesting depth and records over the splits then selects the correct parse. Only a few
counters per split and the few records that span split boundaries are shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from casemill.kernels.record_bounds import (
    SPLIT_SCHEMA,
    SEGMENT_SCHEMA,
    Syntax,
    cut_stretches,
    true_starts,
)
from casemill.operators.lookups import lookup_join
from casemill.operators.ordering import with_preceding_sum
from casemill.runtime import get_core_count, checkpoint_to_parquet

# Up to this size, reading a file in a single task is faster than splitting it.
SMALL_FILE_BYTES = 16 * 2**20


class MalformedFileError(ValueError):
    """A file ends within a record, or its braces do not match."""


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the max partition size or the per-core share of the input."""
    listing = spark.read.load(path, "binaryFile")
    max_file_bytes, total_bytes = (
        listing.agg(F.max("length"), F.sum("length")).fillna(0).first()
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max_file_bytes > min(
        max_partition_bytes, max(SMALL_FILE_BYTES, total_bytes / get_core_count(spark))
    )


def split_records(
    spark: SparkSession, path: str, syntax: Syntax, n_headers: int = 0
) -> DataFrame:
    """Return one row per record, with its ``text`` including the leading separator.

    ``number`` is a 0-based index across all files in file name order, and is null for the first
    ``n_headers`` records of each file. Each row also has its ``file``, the file's ``opening`` and
    an ``is_last`` flag for the file's final record. Files are read once, eagerly, and checkpointed
    so that a retry cannot produce different split boundaries.
    """
    chunks = spark.read.text(path, lineSep=syntax.separator).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("value").cast("binary").alias("piece"),
    )
    segments = checkpoint_to_parquet(
        chunks.mapInArrow(partial(cut_stretches, syntax=syntax), SEGMENT_SCHEMA)
    )
    splits = _resolve_split_starts(segments.filter("is_end"), n_headers)

    joined = lookup_join(segments.filter(~col("is_end")), splits, ["file", "start"])
    state = when(col("starts_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    at_record_level = state["level"] == col("true_level")
    record_number = col("before") + when(at_record_level, state["count"]).otherwise(0)
    parts = joined.withColumns(
        {"in_file": record_number, "is_whole": at_record_level & state["is_whole"]}
    )
    parts = parts.filter(col("in_file") > 0).withColumn(
        "text", col("text").cast("string")
    )

    group_cols = ["file", "in_file", "opening", "n_records", "earlier"]
    sorted_texts = sort_array(collect_list(struct("start", "place", "text")))["text"]
    grouped_fragments = parts.filter(~col("is_whole")).groupBy(group_cols)
    reassembled = grouped_fragments.agg(array_join(sorted_texts, "").alias("text"))
    data_index = col("in_file") - n_headers - 1
    return reassembled.union(
        parts.filter("is_whole").select(reassembled.columns)
    ).select(
        "text",
        when(data_index >= 0, col("earlier") + data_index).alias("number"),
        "file",
        "opening",
        (col("in_file") == col("n_records")).alias("is_last"),
    )


def _resolve_split_starts(split_ends: DataFrame, n_headers: int) -> DataFrame:
    """Resolve each split's initial parser state and count the data records in ``earlier`` files.

    The prefix sum has three levels: within a split, across a file's splits, and across files. A
    terabyte has only about 8,000 splits, so one task per file is enough for the second level.
    """
    observation = Observation()
    first_error = F.min(concat("file", lit(" "), "fault")).alias("fault")
    splits = split_ends.groupBy("file").applyInArrow(true_starts, SPLIT_SCHEMA)
    splits = splits.observe(
        observation, first_error, count_if("ends_file").alias("n_files")
    )
    splits = checkpoint_to_parquet(splits.drop("fault"))
    if observation.get["fault"]:
        raise MalformedFileError(observation.get["fault"])
    if observation.get["n_files"] <= 1:
        return splits.withColumn("earlier", lit(0))
    n_data_rows = when(col("ends_file"), greatest(col("n_records") - n_headers, lit(0)))
    return with_preceding_sum(splits, ["file", "start"], n_data_rows, "earlier")
