"""Most-significant-digit (MSD) radix sort of suffixes by a fixed-width prefix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    lengths_to_bounds,
    eight_byte_view,
    group_ids,
    concat_ranges,
    run_start_mask,
    mix64,
    sums,
    text_bytes,
    window_minima,
    window_start_mask,
)

ANCHOR_BYTES = 32
_BATCH_WINDOWS = 2**16


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes within a text that share the same first digit."""

    starts: np.ndarray
    counts: np.ndarray
    digits: np.ndarray
    # Whether the anchor repeats within the run. Only such runs can contain two equal windows.
    periodic: np.ndarray


def first_digit_runs(data: np.ndarray, lengths: np.ndarray, width: int) -> SuffixRuns:
    """Return the run-length encoded first digits of all suffixes of at least ``width`` bytes.

    The first digit is the hash of the window's anchor (minimizer): its smallest fixed-size substring
    in a pseudo-random order. Equal windows have equal anchors, and adjacent ones usually share one.
    """
    anchor_size = max(1, min(ANCHOR_BYTES, width // 3))
    gram_size = min(anchor_size, 8)
    view = eight_byte_view(data)
    is_window_start = window_start_mask(lengths, width)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[lengths_to_bounds(lengths)] = True

    batches = [SuffixRuns(*np.zeros((3, 0), np.int64), np.zeros(0, bool))]
    for start in range(0, len(data) - width + 1, _BATCH_WINDOWS):
        end = min(start + _BATCH_WINDOWS, len(data) - width + 1)
        grams = view[start : end + width - gram_size] >> (64 - 8 * gram_size)
        ranks = (
            grams[: len(grams) - anchor_size + gram_size] * GOLDEN_GAMMA
            + grams[anchor_size - gram_size :]
            + 1
        ) * MIX_MULTIPLIERS[0]
        anchors = window_minima(ranks, width - anchor_size + 1)
        run_starts = np.flatnonzero(
            run_start_mask(anchors, is_window_start[start:end])
            | is_text_start[start:end]
        )
        counts = np.diff(run_starts, append=end - start)
        is_valid = is_window_start[start + run_starts]
        run_starts = run_starts[is_valid]
        counts = counts[is_valid]
        digits = hash_substrings(view, start + anchors[run_starts], anchor_size)
        batches.append(
            _merge_adjacent_runs(start + run_starts, counts, digits, is_text_start)
        )
    return SuffixRuns(*map(np.concatenate, zip(*batches)))


def hash_substrings(view: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a signed hash of the ``size`` bytes at each start offset in an ``eight_byte_view``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        excess_bits = 8 * max(offset + 8 - size, 0)
        hashes = mix64(hashes + GOLDEN_GAMMA + (view[starts + offset] >> excess_bits))
    return hashes.view(np.int64)


def first_occurrences(segments: pa.Array) -> np.ndarray:
    """Return a mask of the first occurrence of each distinct segment."""
    return run_start_mask(np.maximum.accumulate(group_ids(segments)[0]))


def duplicate_window_mask(
    segments: pa.Array, digits: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier one, across all segments in order.

    ``digits`` holds each segment's first digit, which is shared by all of its windows.
    """
    is_first = first_occurrences(segments)
    is_duplicate = np.repeat(~is_first, text_bytes(segments)[1] - width + 1)
    data, sizes = text_bytes(segments.filter(is_first))
    suffixes = concat_ranges(lengths_to_bounds(sizes)[:-1], sizes - width + 1)
    groups = np.repeat(group_ids(digits[is_first])[0], sizes - width + 1).astype(
        np.uint64
    )
    is_duplicate_start = np.zeros(len(data), bool)
    is_duplicate_start[
        _find_duplicate_suffixes(eight_byte_view(data), suffixes, groups, width)
    ] = True
    is_duplicate[~is_duplicate] = is_duplicate_start[suffixes]
    return is_duplicate


def _merge_adjacent_runs(
    starts: np.ndarray,
    counts: np.ndarray,
    digits: np.ndarray,
    is_text_start: np.ndarray,
) -> SuffixRuns:
    """Merge adjacent runs with the same digit. Periodic text produces one such run per period."""
    group_starts = np.flatnonzero(run_start_mask(digits) | is_text_start[starts])
    n_merged = np.diff(group_starts, append=len(starts))
    return SuffixRuns(
        starts[group_starts], sums(counts, n_merged), digits[group_starts], n_merged > 1
    )


def _find_duplicate_suffixes(
    view: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, width: int
) -> np.ndarray:
    """Return the suffixes whose first ``width`` bytes match an earlier suffix in the same group.

    Each pass sorts the groups by their next digit, splits them where it changes and drops singleton
    groups. The sort is stable, so each group starts with its earliest suffix.
    """
    depth = 0
    while depth < width and len(suffixes):
        # Use as many bytes per digit as fit in the sort key alongside the group id.
        digit_bytes = min((63 - int(groups.max()).bit_length()) // 8, width - depth)
        keys = (groups << 8 * digit_bytes) | (
            view[depth:][suffixes] >> (64 - 8 * digit_bytes)
        )
        order = np.argsort(keys, kind="stable")
        is_start = run_start_mask(keys[order])
        is_tied = ~(is_start & np.append(is_start[1:], True))
        suffixes = suffixes[order[is_tied]]
        groups = np.cumsum(is_start[is_tied], dtype=np.uint64)
        depth += digit_bytes
    return suffixes[~run_start_mask(groups)]
