"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 2000), with random access.

The most frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each round
replaces many pairs at once, preferring the more frequent where two overlap, so it takes only a few
array passes. Rounds continue until no pair is frequent enough for a rule. Later rounds are cheap:
the boundary inside a rare pair can never become that of a frequent pair, so rare pairs are pruned.
"""

from typing import NamedTuple

import numpy as np

from casemill.llm.kernels.arrays import lengths_to_bounds, run_start_mask, mix64

# Storing a rule takes as much space as up to four symbols, so it must save more than that.
MIN_USES = 5
# The sparse index stores one token offset per this many symbols.
INDEX_INTERVAL = 256
_RARE_RANK = np.int32(2**31 - 1)


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below ``first_rule`` are token ids; the rest expand to pairs."""

    first_rule: np.ndarray
    rules: np.ndarray
    # The number of tokens that each rule expands to.
    rule_lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Compress ``ids`` into a grammar in which no adjacent pair occurs ``MIN_USES`` times."""
    first_rule = int(ids.max(initial=0)) + 1
    symbols = ids.astype("<u4")
    keep_symbol = np.ones(len(ids), bool)
    rules = [np.zeros((0, 2), "<u4")]
    rule_lengths = np.zeros(0, np.uint32)
    # Candidate pairs: their left and right symbols, the position of the left symbol, and whether
    # the right symbol starts the next pair. A symbol is stored at the position of its last token.
    lefts = symbols[:-1].copy()
    rights = symbols[1:].copy()
    positions, overlaps = np.arange(len(lefts), dtype=np.int32), np.ones(
        len(lefts), bool
    )

    while len(positions):
        next_symbol = first_rule + len(rule_lengths)
        is_replaceable = _replaceable_mask(lefts, rights, overlaps)
        ranks = _ranks(lefts, rights, is_replaceable, next_symbol.bit_length())
        keep_pair = ranks < _RARE_RANK
        overlaps &= keep_pair & np.append(keep_pair[1:], False)
        selected, rule_ids = _select_pairs(
            ranks, is_replaceable & keep_pair, overlaps[:-1]
        )

        representatives = np.zeros(rule_ids.max(initial=-1) + 1, np.int64)
        representatives[rule_ids] = selected
        rules.append(
            np.stack([lefts[representatives], rights[representatives]], axis=1)
        )
        child_lengths = _lengths(rules[-1], first_rule, rule_lengths)
        rule_lengths = np.append(
            rule_lengths, child_lengths.sum(axis=1, dtype=np.uint32)
        )

        merged = np.uint32(next_symbol + rule_ids)
        left_ends = np.int64(positions.take(selected))
        (
            keep_symbol[left_ends],
            symbols[left_ends + child_lengths[:, 1].take(rule_ids)],
        ) = (False, merged)
        with_next, with_prev = (
            np.flatnonzero(overlaps.take(selected - lag)) for lag in (0, 1)
        )
        lefts[selected[with_next] + 1], rights[selected[with_prev] - 1] = (
            merged[with_next],
            merged[with_prev],
        )
        overlaps[selected[with_prev] - 1], keep_pair[selected] = (
            overlaps.take(selected[with_prev]),
            False,
        )
        remaining = np.flatnonzero(keep_pair)
        pairs = (lefts, rights, positions, overlaps)
        lefts, rights, positions, overlaps = (
            column.take(remaining) for column in pairs
        )

    symbols = symbols.take(np.flatnonzero(keep_symbol))
    offsets = np.uint32(
        lengths_to_bounds(_lengths(symbols, first_rule, rule_lengths))[
            :-1:INDEX_INTERVAL
        ]
    )
    return Grammar(
        np.int64(first_rule), np.concatenate(rules), rule_lengths, symbols, offsets
    )


def expand(grammar: Grammar, start: int, end: int) -> np.ndarray:
    """Decompress the ids in ``[start, end)``, expanding only symbols that overlap that range."""
    first_rule, rules, rule_lengths, symbols, offsets = grammar
    ids = np.empty(end - start, "<u4")
    if start == end:
        return ids
    low = np.searchsorted(offsets, start, side="right") - 1
    high = np.searchsorted(offsets, end)
    symbols = symbols[low * INDEX_INTERVAL : high * INDEX_INTERVAL]
    positions = lengths_to_bounds(_lengths(symbols, first_rule, rule_lengths))[:-1] + (
        int(offsets[low]) - start
    )
    lefts, rights = rules.T.copy()
    left_lengths = _lengths(lefts, first_rule, rule_lengths)
    while len(symbols):
        terminals = np.flatnonzero(
            (symbols < first_rule) & (positions >= 0) & (positions < len(ids))
        )
        ids[positions[terminals]] = symbols[terminals]
        nonterminals = np.flatnonzero(symbols >= first_rule)
        rule_ids = symbols[nonterminals] - first_rule
        positions = positions[nonterminals]
        in_range = (positions + rule_lengths[rule_ids] > 0) & (positions < len(ids))
        rule_ids = rule_ids[in_range]
        positions = positions[in_range]
        symbols = np.concatenate([lefts[rule_ids], rights[rule_ids]])
        positions = np.concatenate([positions, positions + left_lengths[rule_ids]])
    return ids


def _lengths(
    symbols: np.ndarray, first_rule: int, rule_lengths: np.ndarray
) -> np.ndarray:
    """Return the number of tokens that each symbol expands to."""
    max_token_id = symbols.dtype.type(first_rule - 1)
    return np.insert(rule_lengths, 0, 1).take(
        np.maximum(symbols, max_token_id) - max_token_id
    )


def _replaceable_mask(
    lefts: np.ndarray, rights: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Flag replaceable pairs. In a run of identical symbols, only every second pair qualifies."""
    in_run = np.flatnonzero(
        overlaps[:-1] & (lefts[:-1] == lefts[1:]) & (lefts == rights)[1:]
    )
    run_starts = np.maximum.accumulate(
        in_run * run_start_mask(in_run - np.arange(len(in_run)))
    )
    is_replaceable = np.ones(len(lefts), bool)
    is_replaceable[in_run[(in_run - run_starts) % 2 == 0] + 1] = False
    return is_replaceable


def _ranks(
    lefts: np.ndarray, rights: np.ndarray, is_replaceable: np.ndarray, bits: int
) -> np.ndarray:
    """Rank pairs by replaceable occurrences. Pairs with too few for a rule get ``_RARE_RANK``."""
    keys = np.left_shift(lefts, bits, dtype=np.uint64)
    keys |= rights
    excluded = np.sort(keys[np.flatnonzero(~is_replaceable)])
    order = _sort_in_place(keys, 2 * bits)
    # Only count runs of at least MIN_USES equal keys.
    is_long = np.pad(keys[MIN_USES - 1 :] == keys[: 1 - MIN_USES], 1)
    runs = np.flatnonzero(is_long[1:] != is_long[:-1]).reshape(-1, 2) + [
        0,
        MIN_USES - 1,
    ]
    frequent_keys = keys[runs[:, 0]]
    n_excluded = excluded.searchsorted(frequent_keys, "right") - excluded.searchsorted(
        frequent_keys
    )
    counts = runs[:, 1] - runs[:, 0] - n_excluded
    # Break ties by hash, so that a repeated passage shrinks throughout rather than from one end.
    tiebreakers = (mix64(frequent_keys) >> 32).view(np.int64)
    ranked_runs = np.argsort(tiebreakers - (counts << 32))[
        : np.count_nonzero(counts >= MIN_USES)
    ]

    # In sorted order, segments of rare pairs alternate with runs of frequent pairs.
    segment_ranks = np.full(runs.size + 1, _RARE_RANK)
    ranks = np.empty(len(keys), np.int32)
    segment_ranks[2 * ranked_runs + 1] = np.arange(len(ranked_runs))
    ranks[order] = np.repeat(
        segment_ranks, np.diff(runs.ravel(), prepend=0, append=len(keys))
    )
    return ranks


def _sort_in_place(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Sort ``keys`` in place and return their original indices. Fastest if both fit in 64 bits."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        order = np.argsort(keys)
        keys.sort()
        return order
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    order = keys.view(np.int64) & 2**index_bits - 1
    keys >>= index_bits
    return order


def _select_pairs(
    ranks: np.ndarray, is_replaceable: np.ndarray, overlaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs to replace and their rule ids within this round.

    Overlaps resolve to the more frequent pair. Pairs then below ``MIN_USES`` are skipped.
    """
    conflicts = overlaps & is_replaceable[:-1] & is_replaceable[1:]
    outranks_next = ranks[:-1] < ranks[1:]
    is_candidate = is_replaceable.copy()
    is_candidate[1:] &= ~(conflicts & outranks_next)
    is_candidate[:-1] &= ~conflicts | outranks_next
    candidates = np.flatnonzero(is_candidate)
    ranks = np.int64(ranks.take(candidates))
    is_frequent = np.bincount(ranks) >= MIN_USES
    selected = np.flatnonzero(is_frequent.take(ranks))
    return candidates.take(selected), (np.cumsum(is_frequent) - 1).take(
        ranks.take(selected)
    )
