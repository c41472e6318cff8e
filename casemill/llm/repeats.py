"""Exact substring deduplication (Lee et al., 2022) without building a suffix array.

Only the first ``width`` bytes of a suffix determine whether it starts a duplicate. Suffixes are
therefore sorted with a most-significant-digit radix sort limited to that depth, and the groups that
remain tied are exactly the duplicate windows.

Spark runs the first radix pass. Its digit is chosen so that adjacent suffixes share it and are
shuffled together. It is also wide enough to rule out nearly all unique text, whose bytes are then
never shuffled to a bucket. Each bucket runs the remaining passes on the raw bytes, so hashes are
used only for partitioning.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casemill.llm.blocks import BLOCK_BYTES, Blocks
from casemill.llm.documents import doc_id
from casemill.llm.kernels.repeats import (
    count_first_digits,
    find_later_windows,
    find_shared_digits,
    merge_segments,
    merge_first_digits,
    merge_tied_suffixes,
    pack_segments,
    remove_windows,
    send_tied_suffixes,
)
from casemill.runtime import checkpoint_to_parquet

WINDOW_BYTES = 100
# A first digit with more suffixes than this is a hot key and is spread across all buckets.
HOT_SUFFIXES = 2**20
# Texts longer than this are split across multiple blocks.
SEGMENT_BYTES = BLOCK_BYTES

_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, texts binary, segment bigint"
)
_DIGITS_SCHEMA = (
    "bucket bigint, block_id bigint, digits array<bigint>, counts array<int>"
)
_MERGED_DIGITS_SCHEMA = (
    "bucket bigint, block_id bigint, digits array<bigint>, counts array<bigint>"
)
_SHARED_DIGITS_SCHEMA = "block_id bigint, digits array<bigint>, is_hot array<boolean>"
_TIED_SUFFIXES_SCHEMA = """
    bucket bigint, block_id bigint, digits array<bigint>, doc_ids array<bigint>,
    starts array<int>, counts array<int>, segments array<binary>
"""
_REPEAT_STARTS_SCHEMA = "block_id bigint, starts array<int>, counts array<int>"
_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary
"""


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_suffixes: int = HOT_SUFFIXES,
) -> DataFrame:
    """Remove every window of ``width`` UTF-8 bytes that duplicates an earlier window.

    Windows are ordered by document id, then by offset. They never cross document boundaries, may
    overlap, and are all compared against the original input. ``block_bytes`` and ``hot_suffixes``
    affect only performance.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    ``start, end`` byte offsets, and the ``kept`` bytes. A span boundary may split a multi-byte
    character. Null texts are treated as empty, and texts are never truncated. Null ids sort last.
    Rows with the same id are processed in stored order, so one of a set of duplicate rows keeps its
    text. Empty input returns no rows.
    """
    if width < 1:
        raise ValueError("A window needs at least one byte")
    texts = docs.select(doc_id(), col("text").cast("string"))
    segment_kwargs = {
        "width": width,
        "segment_bytes": max(SEGMENT_BYTES, block_bytes, width),
    }
    blocks = Blocks(
        texts, partial(pack_segments, **segment_kwargs), _BLOCKS_SCHEMA, block_bytes
    )
    radix_kwargs = {"width": width, "hop": blocks.first_hop}

    digit_counts = blocks.map(
        partial(count_first_digits, **radix_kwargs), _DIGITS_SCHEMA
    )
    find_shared = partial(find_shared_digits, hot_suffixes=hot_suffixes)
    shared_digits = blocks.exchange(
        digit_counts,
        merge_first_digits,
        _MERGED_DIGITS_SCHEMA,
        find_shared,
        _SHARED_DIGITS_SCHEMA,
    )

    tied_suffixes = blocks.map_with(
        shared_digits,
        partial(send_tied_suffixes, **radix_kwargs),
        _TIED_SUFFIXES_SCHEMA,
    )
    find_duplicates = partial(find_later_windows, width=width)
    duplicates = blocks.exchange(
        tied_suffixes,
        merge_tied_suffixes,
        _TIED_SUFFIXES_SCHEMA,
        find_duplicates,
        _REPEAT_STARTS_SCHEMA,
    )
    remove_duplicates = partial(remove_windows, width=width)
    deduped = blocks.map_with(
        duplicates,
        remove_duplicates,
        f"{_RESULT_SCHEMA}, block_id bigint, segment bigint",
    )

    is_segment = col("segment").isNotNull()
    if blocks.rows.filter(is_segment).count() == 0:
        return deduped.drop("block_id", "segment")
    deduped = checkpoint_to_parquet(deduped)
    segments_by_doc = deduped.filter(is_segment).groupBy(
        col("block_id") - col("segment")
    )
    reassembled = segments_by_doc.applyInArrow(
        lambda rows: merge_segments(rows, **segment_kwargs), _RESULT_SCHEMA
    )
    return deduped.filter(~is_segment).drop("block_id", "segment").union(reassembled)
