"""Shared helpers for document operators: building join keys and applying kernels to texts.

A document is a row with ``doc_id`` and ``text``. Ids should be unique, but nothing relies on it:
results are joined back on the id and a hash of the text, so rows with a null or duplicate id keep
their own results, and duplicate rows get identical results. Other columns are ignored, or passed
through unchanged by the functions that return documents.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from casemill.llm.kernels.arrays import slice_by_size, text_bytes

# Bytes of text per kernel call, chosen so that its working arrays roughly fit in the CPU cache.
BATCH_BYTES = 2**20
# Matches the type that keys have when read from Parquet. Otherwise a join with checkpointed keys
# would add a cast and reshuffle rows that are already partitioned by key.
_KEY_TYPE = "struct<doc_id bigint, content bigint>"


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_key(*extra_cols: str) -> Column:
    """Build a non-null join key from the id and a hash of the text and ``extra_cols``."""
    content_hash = xxhash64(*(xxhash64(name) for name in ("text", *extra_cols)))
    return (
        struct(doc_id(), content_hash.alias("content")).cast(_KEY_TYPE).alias("doc_key")
    )


def keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_key`` and the full ``row``, nested in a struct to avoid name collisions."""
    return docs.select(doc_key(*extra_cols), struct("*").alias("row"))


def map_texts(kernel: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``kernel`` to the ``text`` column in batches of about 1 MB, never splitting a text."""

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        sizes = text_bytes(texts)[1]
        return pa.concat_arrays(
            [kernel(texts[batch]) for batch in slice_by_size(sizes, BATCH_BYTES)]
        )

    return apply_kernel(col("text").cast("string"))
