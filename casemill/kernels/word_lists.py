"""Vectorized dictionary lookups on Arrow batches of word lists."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_bounds(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)])


def as_lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def index_in(words: pa.Array, vocab: pa.Array) -> pa.Array:
    """Return the index of each word's first occurrence in ``vocab``, or null if it is absent.

    Only the batch's distinct words go into a hash table, so the table does not grow with ``vocab``.
    """
    encoded = words.dictionary_encode()
    hits = _true_indices(pc.is_in(vocab, value_set=encoded.dictionary))
    return hits.take(pc.index_in(encoded.dictionary, value_set=vocab.take(hits))).take(
        encoded.indices
    )


def replace_words(lists: pa.Array, table: pa.Table, default: int | None) -> pa.Array:
    """Replace each word in the table's first column by the value in its second.

    Unmatched words become ``default``, or are left unchanged if that is None.
    """
    words = lists.flatten()
    vocab, replacements = map(_as_array, table.columns)
    mapped = replacements.take(index_in(words, vocab))
    filled = (
        pc.coalesce(mapped, words) if default is None else mapped.fill_null(default)
    )
    return as_lists(filled, list_bounds(lists))


def drop_words(lists: pa.Array, stop_words: pa.Array, min_length: int) -> pa.Array:
    """Drop ``stop_words`` and words shorter than ``min_length`` code points."""
    words = lists.flatten()
    long_enough = pc.greater_equal(pc.utf8_length(words), min_length)
    keep_mask = pc.and_(long_enough, index_in(words, stop_words).is_null())
    prefix_counts = np.concatenate(
        [[0], np.cumsum(keep_mask.to_numpy(zero_copy_only=False))]
    )
    return as_lists(words.filter(keep_mask), prefix_counts[list_bounds(lists)])


def _as_array(column: pa.ChunkedArray) -> pa.Array:
    """Convert to an array, avoiding the copy ``combine_chunks`` makes even of a single chunk."""
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def _true_indices(mask: pa.Array) -> pa.Array:
    """Return the indices of true values, using run-end encoding to avoid unpacking the rest."""
    runs = pc.run_end_encode(mask)
    ends = runs.run_ends.to_numpy()
    sizes = np.diff(ends, prepend=0) * runs.values.to_numpy(zero_copy_only=False)
    return pa.array(
        np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum()), pa.int32()
    )
