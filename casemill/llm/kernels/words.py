"""Vectorized word tokenization for batches of texts.

All separators are ASCII, so tokenization operates on UTF-8 bytes and never splits a character.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemill.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    lengths_to_bounds,
    eight_byte_view,
    group_ids,
    concat_ranges,
    mix64,
    text_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Kernels use many times their input size in memory, so they process text in cache-sized slices.
SLICE_BYTES = 2**19


class Words(NamedTuple):
    """Concatenated word bytes, the byte length of each word, and the word count of each text."""

    data: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words of all texts as a flat string array."""
        return as_binary(self.data, self.lengths).view(pa.string())


def is_one_of(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``values``."""
    table = bytes(code in values for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, cuts: np.ndarray | None = None
) -> Words:
    """Split texts on ``separators`` and at ``cuts``, which are offsets in ``text_bytes(texts)``."""
    data, sizes = text_bytes(texts)
    text_bounds = lengths_to_bounds(sizes)
    in_word = ~is_one_of(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    if cuts is not None:
        continues_word[cuts] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(
        data[in_word], ends - starts + 1, np.diff(np.searchsorted(starts, text_bounds))
    )


def word_slices(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> Iterator[tuple[slice, pa.Array]]:
    """Slice the batch at word boundaries, yielding each slice's text index range and segments.

    Concatenating the words of a text's segments gives the words of that text. Slices are zero-copy.
    """
    data, sizes = text_bytes(texts)
    bounds = lengths_to_bounds(sizes)
    separator_re = re.compile(b"[%s]" % re.escape(separators))
    first = start = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds[1:-1], start + SLICE_BYTES))
        match = separator_re.search(data, start + SLICE_BYTES, bounds[last + 1])
        end = match.start() if match else bounds[last + 1]
        lengths = np.diff(bounds[first : last + 2].clip(start, end))
        yield slice(first, last + 1), as_binary(data[start:end], lengths).view(
            pa.string()
        )
        first, start = last if match else last + 1, end


def count_words(texts: pa.Array) -> pa.Array:
    """Count the whitespace-separated words in each text."""
    counts = np.zeros(len(texts), np.int64)
    for text_range, segments in word_slices(texts):
        counts[text_range] += split_words(segments).counts
    return pa.array(counts)


def numbered_words(
    texts: pa.Array, tokenize: Callable[[pa.Array], Words] = split_words
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return per-text word counts, word IDs assigned in first-seen order, and the vocabulary."""
    counts = np.zeros(len(texts), np.int64)
    strings = []
    for text_range, segments in word_slices(texts):
        words = tokenize(segments)
        counts[text_range] += words.counts
        strings.append(words.strings())
    return counts, *group_ids(pa.concat_arrays(strings))


def overlapping_words(
    texts: pa.Array, separators: bytes, overlap: int
) -> Iterator[tuple[slice, int, Words]]:
    """Yield the text range, word offset and ASCII-lowercased words of each ``word_slices`` slice.

    When a text spans slices, its last ``overlap`` words are repeated in the next slice, so each
    window of ``overlap + 1`` words falls in exactly one slice. The word offset is the number of
    words in the slice's first text that precede the yielded words.
    """
    last_text, word_offset, tail = -1, 0, None
    for text_range, segments in word_slices(texts, separators):
        words = split_words(pc.ascii_lower(segments), separators)
        if text_range.start == last_text:
            words = Words(*map(np.append, tail, words[:2]), words.counts)
            words.counts[0] += len(tail[1])
        else:
            word_offset = 0
        yield text_range, word_offset, words
        lengths = words.lengths[len(words.lengths) - min(overlap, words.counts[-1]) :]
        last_text = text_range.stop - 1
        tail = (words.data[len(words.data) - lengths.sum() :], lengths)
        word_offset = (
            word_offset * (len(segments) == 1) + int(words.counts[-1]) - len(lengths)
        )


def hash_words(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per word by summing its 8-byte chunks, each mixed with its position."""
    n_chunks = (lengths + 7) // 8
    starts = 8 * concat_ranges(0, n_chunks) + np.repeat(
        lengths_to_bounds(lengths)[:-1], n_chunks
    )
    remaining = (np.repeat(lengths_to_bounds(lengths)[1:], n_chunks) - starts).astype(
        np.uint64
    )
    values = eight_byte_view(data)[starts] >> 8 * (8 - np.minimum(remaining, 8))
    prefix_sums = np.pad(
        np.cumsum(mix64(mix64(values) + remaining * GOLDEN_GAMMA)), (1, 0)
    )
    return np.diff(prefix_sums[lengths_to_bounds(n_chunks)])
