"""Compute SimHash fingerprints for a batch of texts, and self-join them using binary tries."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from casemill.llm.kernels.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_start_mask,
    sums,
)
from casemill.llm.kernels.words import WHITE_SPACE, Words, overlapping_words

SEED = 42
# Node pairs expanded per batch. The stack holds at most about 130 times as many.
_BATCH_PAIRS = 2**15
# Leaf limits for the self-join: per subtrie, and per batch of subtries.
TRIE_LEAVES = 2**13
_BATCH_LEAVES = 2**14

# Leaf indices grouped by subtrie, and a mask of the first leaf of each subtrie.
Subtries = tuple[np.ndarray, np.ndarray]


class Tries(NamedTuple):
    """Path-compressed binary tries. Nodes are numbered bottom-up from the sorted leaves."""

    children: np.ndarray
    first_leaf: np.ndarray
    last_leaf: np.ndarray
    # A node's height is 1 plus the bit at which it branches, and 0 for a leaf.
    height: np.ndarray
    # Masks of the bits that are set, or clear, in every leaf below a node, including its prefix.
    ones: np.ndarray
    zeros: np.ndarray


def simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    # One column per text. Rows 0-63 count the shingles with that bit set, and row 64 is the total.
    votes = np.zeros((65, len(texts)), np.int64)
    for text_slice, n_before, words in overlapping_words(
        texts, WHITE_SPACE, shingle_words - 1
    ):
        batch_votes = np.array(_count_bit_votes(words, shingle_words))
        if n_before:
            # A continuation with fewer than shingle_words words does not count as its own shingle.
            batch_votes[:, 0] = votes[:, text_slice.start] + batch_votes[:, 0] * (
                words.counts[0] >= shingle_words
            )
        votes[:, text_slice] = batch_votes
    is_set = np.int64(2 * votes[:64] > votes[64])
    return pa.array(np.bitwise_or.reduce(is_set << np.arange(64)[:, None]))


def link_subtries(rows: pa.Table, max_distance: int) -> pa.Table:
    """Self-join the distinct ``fingerprint`` values in each subtrie, keyed by ``fixed, path``.

    Returns edges ``a, b``, at most one per input row, that form the same connected components as
    all pairs within Hamming distance ``max_distance``.
    """
    fixed, path, leaves = (
        rows[name].to_numpy().view(np.uint64)
        for name in ("fixed", "path", "fingerprint")
    )
    order = np.lexsort((leaves, path, fixed))
    leaves, leaf_ids = np.unique(leaves, return_inverse=True)
    subtries = leaf_ids[order], run_start_mask(fixed[order], path[order])
    roots = _union_close_pairs(leaves, np.arange(len(leaves)), [subtries], max_distance)
    non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
    return pa.table(
        {
            "a": leaves[non_roots].view(np.int64),
            "b": leaves[roots[non_roots]].view(np.int64),
        }
    )


def _count_bit_votes(words: Words, shingle_words: int) -> list[np.ndarray]:
    text = np.insert(
        words.data, lengths_to_bounds(words.lengths)[1:], ord(" ")
    ).tobytes()
    word_starts = lengths_to_bounds(words.lengths + 1)

    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - width + 1, 0)
    first_words = concat_ranges(lengths_to_bounds(words.counts)[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(width, n_shingles)] - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (digest(text[a:b], SEED) for a, b in spans), np.uint64, len(first_words)
    )
    signed_hashes = hashes.view(np.int64)
    return [
        *(sums((signed_hashes >> bit) & 1, n_shingles) for bit in range(64)),
        n_shingles,
    ]


def _union_close_pairs(
    leaves: np.ndarray, roots: np.ndarray, tries: Iterable[Subtries], max_distance: int
) -> np.ndarray:
    """Update the union-find ``roots`` with all near-duplicate pairs of sorted leaves in each subtrie.

    Small subtries are joined first. Connected leaves need not be compared again, which often lets a
    large, dense subtrie be skipped. The remaining ones are split recursively on their varying bits.
    """
    deferred = []
    max_leaves = max(TRIE_LEAVES, 2 ** (max_distance + 1))
    for members, is_start in tries:
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(members))
        is_unresolved = (
            sums(roots[members] != np.repeat(roots[members[starts]], sizes), sizes) > 0
        )
        small, large = (
            np.flatnonzero(is_unresolved & mask)
            for mask in (sizes <= max_leaves, sizes > max_leaves)
        )
        deferred.append([members[starts[i] : starts[i] + sizes[i]] for i in large])

        edges = []
        batch_ids = lengths_to_bounds(sizes[small])[:-1] // _BATCH_LEAVES
        for batch in np.split(small, np.flatnonzero(run_start_mask(batch_ids)))[1:]:
            positions = concat_ranges(starts[batch], sizes[batch])
            leaf_ids, batch_tries = members[positions], _build_tries(
                leaves[members[positions]], is_start[positions]
            )
            edges.append(
                (
                    leaf_ids,
                    leaf_ids[
                        _self_join(
                            batch_tries, _local_roots(roots[leaf_ids]), max_distance
                        )
                    ],
                )
            )
        roots = _union_all_pairs(roots, edges)

    for subtries in deferred:
        edges = []
        for leaf_ids in (leaf_ids for leaf_ids in subtries if np.ptp(roots[leaf_ids])):
            splits = _split_by_varying_bits(leaves[leaf_ids], max_distance + 1)
            subtrie_roots = _union_close_pairs(
                leaves[leaf_ids], _local_roots(roots[leaf_ids]), splits, max_distance
            )
            edges.append((leaf_ids, leaf_ids[subtrie_roots]))
        roots = _union_all_pairs(roots, edges)
    return roots


def _split_by_varying_bits(leaves: np.ndarray, n_masks: int) -> Iterator[Subtries]:
    """Assign the bits to masks of roughly equal selectivity, and partition the leaves by each."""
    bit_freqs = np.array(
        [np.count_nonzero(leaves & 1 << bit) for bit in range(64)]
    ) / len(leaves)
    match_probs = bit_freqs**2 + (1 - bit_freqs) ** 2
    masks = np.zeros(n_masks, np.uint64)
    collision_probs = np.ones(n_masks)
    for bit in np.argsort(match_probs, kind="stable").tolist():
        least_selective = collision_probs.argmax()
        masks[least_selective] |= 1 << bit
        collision_probs[least_selective] *= match_probs[bit]
    for mask in masks:
        order = np.argsort(leaves & mask, kind="stable")
        yield order, run_start_mask(leaves[order] & mask)


def _local_roots(roots: np.ndarray) -> np.ndarray:
    """Reindex a subset's roots so that each element points to its component's first local member."""
    _, first_indices, component_ids = np.unique(
        roots, return_index=True, return_inverse=True
    )
    return first_indices[component_ids]


def _union_all_pairs(
    roots: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    return _union_pairs(roots, *np.hstack(pairs)) if pairs else roots


def _build_tries(leaves: np.ndarray, is_trie_start: np.ndarray) -> Tries:
    """Build tries bottom-up from bit 0, merging adjacent leaves at their highest differing bit."""
    n_leaves = len(leaves)
    n_nodes = 2 * n_leaves - int(is_trie_start.sum())
    children = np.zeros((2, n_nodes), np.int64)
    height = np.zeros(n_nodes, np.int8)
    first = np.arange(n_nodes)
    last = np.arange(n_nodes)
    ones = np.resize(leaves, n_nodes)
    zeros = np.resize(~leaves, n_nodes)

    differences = np.where(is_trie_start[1:], 0, leaves[1:] ^ leaves[:-1])
    # Maps the first and last leaf of each subtree built so far to its root.
    subtree_roots = np.arange(n_leaves)
    next_node = n_leaves
    for bit in range(64):
        splits = np.flatnonzero(differences >> bit == 1)
        left = subtree_roots[splits]
        right = subtree_roots[splits + 1]
        parents = next_node + np.arange(len(splits))
        children[:, parents], height[parents] = (left, right), bit + 1
        first[parents], last[parents] = first[left], last[right]
        ones[parents], zeros[parents] = (
            ones[left] & ones[right],
            zeros[left] & zeros[right],
        )
        subtree_roots[first[parents]] = subtree_roots[last[parents]] = parents
        next_node += len(splits)
    return Tries(children, first, last, height, ones, zeros)


def _self_join(tries: Tries, roots: np.ndarray, max_distance: int) -> np.ndarray:
    """Union near-duplicate pairs into ``roots``, mapping each leaf to its component's first leaf.

    Node pairs are traversed depth first. A pair is pruned once it differs in more than
    ``max_distance`` bits, or when all its leaves are already connected, which keeps dense clusters
    cheap.
    """
    children, first, last, height, ones, zeros = tries
    run_ids = np.cumsum(run_start_mask(roots))
    stack = [tuple(children[:, len(roots) :])]
    while stack:
        a, b = stack.pop()
        while stack and len(a) < _BATCH_PAIRS:
            a, b = map(np.concatenate, zip((a, b), stack.pop()))
        if len(a) > _BATCH_PAIRS:
            stack.append((a[_BATCH_PAIRS:], b[_BATCH_PAIRS:]))
            a, b = a[:_BATCH_PAIRS], b[:_BATCH_PAIRS]

        is_candidate = (
            np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b]) <= max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        is_unresolved = roots[first[a]] != roots[first[b]]
        is_unresolved |= (run_ids[first[a]] != run_ids[last[a]]) | (
            run_ids[first[b]] != run_ids[last[b]]
        )
        a, b = a[is_unresolved], b[is_unresolved]

        # Node ids increase with height, so expand the node with the larger id.
        higher, lower = np.maximum(a, b), np.minimum(a, b)
        is_leaf_pair = height[higher] == 0
        if is_leaf_pair.any():
            roots = _union_pairs(roots, higher[is_leaf_pair], lower[is_leaf_pair])
            run_ids = np.cumsum(run_start_mask(roots))
        if not is_leaf_pair.all():
            child_nodes = children[:, higher[~is_leaf_pair]].ravel()
            stack.append((child_nodes, np.tile(lower[~is_leaf_pair], 2)))
    return roots


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair, compressing paths so that every element points to its component's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
