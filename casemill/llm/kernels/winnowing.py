"""Compute winnowing fingerprints for a batch of texts, with the context needed to extend matches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemill.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    as_lists,
    lengths_to_bounds,
    eight_byte_view,
    concat_ranges,
    run_start_mask,
    mix64,
    window_minima,
    window_start_mask,
)
from casemill.llm.kernels.words import (
    NOT_ALPHANUMERIC,
    Words,
    overlapping_words,
    split_words,
)

BLOOM_FILTER_BITS = 2**27


class WindowShape(NamedTuple):
    """Window and n-gram sizes in words. A window's fingerprint is its minimum n-gram hash."""

    window: int
    gram: int


def item_fingerprints(texts: pa.Array, shape: WindowShape) -> pa.Array:
    """Return ``n_words`` and ``fingerprints``. An item shorter than the window is one n-gram."""
    words = split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
    hashes = _word_hashes(words)
    window_sizes = np.repeat(np.minimum(words.counts, shape.window), words.counts)
    fingerprints = []
    for item_shape in shapes_for(np.unique(words.counts).tolist(), shape):
        positions, values = _winnow(hashes, words.counts, item_shape)
        mask = window_sizes[positions] == item_shape.window
        fingerprints.append((item_shape, positions[mask], values[mask]))
    return _group_by_text(words.counts, _with_context(words, fingerprints))


def document_fingerprints(
    texts: pa.Array, shapes: list[WindowShape], bloom_filter: np.ndarray
) -> pa.Array:
    """Return ``n_words`` and the ``fingerprints`` of any shape that pass the Bloom filter."""
    n_words = np.zeros(len(texts), np.int64)
    batches = []
    overlap = max(shape.window for shape in shapes) - 1
    for text_range, word_offset, words in overlapping_words(
        texts, NOT_ALPHANUMERIC, overlap
    ):
        hashes, fingerprints = _word_hashes(words), []
        for shape in shapes:
            positions, values = _winnow(hashes, words.counts, shape)
            bits = values % BLOOM_FILTER_BITS
            mask = (bloom_filter[bits >> 6] >> (bits & 63)) & 1 == 1
            fingerprints.append((shape, positions[mask], values[mask]))
        n_words[text_range] = words.counts
        n_words[text_range.start] += word_offset
        batches.append(
            _with_context(words, fingerprints, text_range.start, word_offset)
        )
    return _group_by_text(n_words, pa.concat_batches(batches))


def shapes_for(item_lengths: list[int], shape: WindowShape) -> list[WindowShape]:
    """Return ``shape`` plus one shape for each nonzero item length shorter than its window."""
    return [
        shape,
        *(
            WindowShape(length, length)
            for length in item_lengths
            if 0 < length < shape.window
        ),
    ]


def _word_hashes(words: Words) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. Matches are verified later."""
    view = eight_byte_view(words.data)
    starts = lengths_to_bounds(words.lengths)[:-1]
    shifts = (8 * np.maximum(8 - words.lengths, 0)).astype(np.uint64)
    head = view[starts] >> shifts
    tail = view[starts + np.maximum(words.lengths - 8, 0)] >> shifts
    return mix64(head * GOLDEN_GAMMA + tail + words.lengths.astype(np.uint64))


def _winnow(
    hashes: np.ndarray, counts: np.ndarray, shape: WindowShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the minimum n-gram hash in each window within a text."""
    n_grams = max(len(hashes) - shape.gram + 1, 0)
    gram_hashes = np.full(n_grams, shape.window, np.uint64)
    for offset in range(shape.gram):
        gram_hashes = gram_hashes * GOLDEN_GAMMA + hashes[offset : offset + n_grams]
    gram_hashes = mix64(gram_hashes)
    min_positions = window_minima(gram_hashes, shape.window - shape.gram + 1)
    min_positions = min_positions[
        window_start_mask(counts, shape.window)[: len(min_positions)]
    ]
    positions = min_positions[run_start_mask(min_positions)]
    return positions, gram_hashes[positions]


def _with_context(
    words: Words,
    fingerprints: list[tuple[WindowShape, np.ndarray, np.ndarray]],
    text_offset: int = 0,
    word_offset: int = 0,
) -> pa.RecordBatch:
    """Add the words of all windows containing each fingerprint, and their offset (``place``)."""
    shapes, positions, values = zip(*fingerprints)
    order = np.argsort(np.concatenate(positions), kind="stable")
    window, gram = np.repeat(shapes, [len(group) for group in positions], axis=0)[
        order
    ].T
    positions, values = np.concatenate(positions)[order], np.concatenate(values)[order]

    bounds = lengths_to_bounds(words.counts)
    strings = words.strings()
    text_indices = np.searchsorted(bounds, positions, side="right") - 1
    starts = np.maximum(positions + gram - window, bounds[text_indices])
    sizes = np.minimum(positions + window, bounds[text_indices + 1]) - starts
    fields = {
        "text": text_indices + text_offset,
        "fingerprint": values.view(np.int64),
        "window": window,
        "place": starts - bounds[text_indices] + word_offset * (text_indices == 0),
        "context": as_lists(strings.take(concat_ranges(starts, sizes)), sizes),
    }
    return pa.record_batch(fields)


def _group_by_text(n_words: np.ndarray, fingerprints: pa.RecordBatch) -> pa.Array:
    sizes = np.bincount(fingerprints["text"], minlength=len(n_words))
    lists = as_lists(fingerprints.drop_columns("text").to_struct_array(), sizes)
    return pa.record_batch(
        {"n_words": n_words, "fingerprints": lists}
    ).to_struct_array()
