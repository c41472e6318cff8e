"""Branch-and-bound top-k search over FP-trees of documents (Han, Pei and Yin, 2000).

Each document is represented by the query terms it contains, most frequent first, so that documents
share long prefixes. Each node stores the maximum count of every term and the minimum length factor
in its subtree. Scores increase with term count and decrease with length factor, so a node's score
is an upper bound for all of its documents, and is exact at a leaf.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemill.llm.kernels.arrays import (
    as_lists,
    lengths_to_bounds,
    list_lengths,
    segment_ids,
    concat_ranges,
    run_start_mask,
    sums,
)
from casemill.llm.kernels.words import NOT_ALPHANUMERIC, overlapping_words, split_words

# Approximate number of terms, including duplicates, in each group of items that share trees.
GROUP_TERMS = 2**13
# Approximate size of a tree's document-term matrix (documents times terms).
TREE_CELLS = 2**24
_BATCH_NODES = 2**10
_MAX_ID = np.iinfo(np.int64).max


class BM25Params(NamedTuple):
    """Fixed-point BM25 parameters: ``saturation`` is k1 in tenths, ``length_share`` is b in percent."""

    saturation: int = 20
    length_share: int = 50


class Queries(NamedTuple):
    """The concatenated query terms of a block of items, with corpus statistics per distinct term."""

    terms: np.ndarray
    n_terms: np.ndarray
    doc_freqs: np.ndarray
    corpus_docs: int
    corpus_terms: int
    scoring: BM25Params
    top: int


class TermTree(NamedTuple):
    """A path-compressed FP-tree. Nodes are numbered bottom-up: documents first, root last."""

    children: np.ndarray
    child_bounds: np.ndarray
    max_counts: np.ndarray
    min_factors: np.ndarray
    min_ids: np.ndarray


def term_lists(texts: pa.Array) -> pa.Array:
    """Tokenize each text into a list of terms."""
    words = split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
    return as_lists(words.strings(), words.counts)


def restricted_vectors(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return each text's ``length`` in terms, and its in-vocabulary ``terms`` with ``counts``."""
    lengths = np.zeros(len(texts), np.int64)
    cells = []
    for text_slice, _, words in overlapping_words(texts, NOT_ALPHANUMERIC, 0):
        lengths[text_slice] += words.counts
        terms = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
        doc_term_keys = ((segment_ids(words.counts) + text_slice.start) << 32 | terms)[
            terms >= 0
        ]
        cells.append(np.unique(doc_term_keys, return_counts=True))
    slice_keys, counts = np.hstack(cells)
    cells, inverse = np.unique(slice_keys, return_inverse=True)
    counts = np.bincount(inverse, counts)
    n_distinct_terms = np.bincount(cells >> 32, minlength=len(texts))
    vectors = {
        "length": lengths,
        "terms": as_lists(cells.astype(np.int32), n_distinct_terms),
        "counts": as_lists(counts.astype(np.int32), n_distinct_terms),
    }
    return pa.record_batch(vectors).to_struct_array()


def best_documents(
    vectors: Iterable[pa.RecordBatch], queries: Queries
) -> Iterator[pa.RecordBatch]:
    """Yield ``item, doc_id, score`` for each item's top-k documents among one task's vectors."""
    groups = lengths_to_bounds(queries.n_terms)[:-1] // GROUP_TERMS
    searches = [
        TopKSearch(queries, np.flatnonzero(groups == group))
        for group in np.unique(groups)
    ]
    for batch in vectors:
        for search in searches:
            for start in range(0, batch.num_rows, search.tree_docs):
                search.add(batch[start : start + search.tree_docs])
    yield from (search.results() for search in searches)


def build_tree(
    counts: np.ndarray, length_factors: np.ndarray, doc_ids: np.ndarray
) -> TermTree:
    """Build a tree from a document-term matrix whose most frequent terms come first."""
    order, prefix_lengths = _sorted_paths(counts > 0)
    # The stack holds (depth, children so far) for each open node on the path to the last document.
    stack, child_lists = [], []
    for node, depth in zip(order.tolist(), [*prefix_lengths.tolist(), -1], strict=True):
        while stack and stack[-1][0] > depth:
            child_lists.append([*stack.pop()[1], node])
            node = len(counts) + len(child_lists) - 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)

    max_counts = np.pad(counts, ((0, len(child_lists)), (0, 0)))
    minima = np.pad(
        np.stack([length_factors, doc_ids], axis=1), ((0, len(child_lists)), (0, 0))
    )
    for node, child_ids in enumerate(child_lists, start=len(counts)):
        max_counts[node], minima[node] = max_counts[child_ids].max(axis=0), minima[
            child_ids
        ].min(axis=0)
    n_children = np.pad([len(child_ids) for child_ids in child_lists], (len(counts), 0))
    children = np.fromiter(chain.from_iterable(child_lists), np.int64)
    return TermTree(
        children, lengths_to_bounds(n_children.astype(np.int64)), max_counts, *minima.T
    )


class TopKSearch:
    """Tracks the top-k documents for a group of items and uses them to prune subsequent trees."""

    def __init__(self, queries: Queries, items: np.ndarray):
        self._queries = queries
        self._items = items
        self._n_terms = queries.n_terms[items]
        self._term_bounds = lengths_to_bounds(self._n_terms)
        terms = queries.terms[
            concat_ranges(lengths_to_bounds(queries.n_terms)[items], self._n_terms)
        ]
        self._vocabulary, inverse = np.unique(terms, return_inverse=True)
        self._ranks = np.argsort(
            np.argsort(-queries.doc_freqs[self._vocabulary], kind="stable")
        )
        self._columns = self._ranks[inverse]
        idf_ratios = (2 * queries.corpus_docs + 2) / (2 * queries.doc_freqs[terms] + 1)
        self._weights = np.floor(1000 * np.log(idf_ratios)).astype(np.int64)
        self.tree_docs = max(TREE_CELLS // len(self._vocabulary), 1)
        self.nodes_scored = 0

        # The rows are the result's sort keys: item, negated score, doc id and a null-id flag.
        self._best = np.empty((4, 0), np.int64)
        # Each item's score threshold, and the largest doc id accepted on a tie with that threshold.
        self._floors = np.ones(len(items), np.int64)
        self._last_ids = np.full(len(items), _MAX_ID)

    def add(self, vectors: pa.RecordBatch) -> None:
        """Build a tree of these documents and search the subtrees that may improve an item's top k."""
        counts = self._counts(vectors)
        doc_ids = vectors["doc_id"]
        length_factors = self._length_factors(vectors["length"].to_numpy())
        tree = build_tree(counts, length_factors, doc_ids.fill_null(_MAX_ID).to_numpy())
        is_null_id = np.asarray(doc_ids.is_null())
        stack = []

        def visit(items: np.ndarray, nodes: np.ndarray) -> None:
            upper_bounds = self._score(tree, items, nodes)
            candidates = self._promising(tree, np.stack([items, nodes, upper_bounds]))
            is_leaf = candidates[1] < len(counts)
            if is_leaf.any():
                items, docs, scores = candidates[:, is_leaf]
                self._keep(
                    np.stack([items, -scores, tree.min_ids[docs], is_null_id[docs]])
                )
            # Visit the highest bound-to-threshold ratios first, so that thresholds rise early.
            internal = candidates[:, ~is_leaf]
            internal = internal[:, np.argsort(internal[2] / self._floors[internal[0]])]
            ends = range(internal.shape[1], 0, -_BATCH_NODES)
            stack.extend(
                internal[:, max(end - _BATCH_NODES, 0) : end] for end in reversed(ends)
            )

        visit(
            np.arange(len(self._items)),
            np.full(len(self._items), len(tree.min_ids) - 1),
        )
        while stack:
            items, nodes, _ = self._promising(tree, stack.pop())
            n_children = tree.child_bounds[nodes + 1] - tree.child_bounds[nodes]
            children = tree.children[
                concat_ranges(tree.child_bounds[nodes], n_children)
            ]
            items, step = np.repeat(items, n_children), 8 * _BATCH_NODES
            for start in range(0, len(children), step):
                visit(items[start : start + step], children[start : start + step])

    def results(self) -> pa.RecordBatch:
        """Return ``item, doc_id, score`` for the current top-k documents."""
        items, neg_scores, doc_ids, is_null_id = self._best
        ids = pa.array(doc_ids, mask=is_null_id > 0)
        return pa.record_batch(
            {"item": self._items[items], "doc_id": ids, "score": -neg_scores}
        )

    def _counts(self, vectors: pa.RecordBatch) -> np.ndarray:
        terms, counts = (
            vectors[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        columns = np.full(len(self._queries.doc_freqs), -1, np.int32)
        columns[self._vocabulary] = self._ranks
        columns = columns.take(terms)
        docs = segment_ids(list_lengths(vectors["terms"]))
        shape = (vectors.num_rows, len(self._ranks))
        in_vocabulary = columns >= 0
        matrix = np.zeros(shape, np.min_scalar_type(counts.max(initial=0)))
        matrix[docs[in_vocabulary], columns[in_vocabulary]] = counts[in_vocabulary]
        return matrix

    def _length_factors(self, lengths: np.ndarray) -> np.ndarray:
        """Return length normalization factors (100 at the mean length). Python ints avoid overflow."""
        queries = self._queries
        b_percent = self._queries.scoring.length_share
        scaled_lengths = (
            lengths.astype(object)
            * (b_percent * queries.corpus_docs)
            // queries.corpus_terms
        )
        return 100 - b_percent + scaled_lengths.astype(np.int64)

    def _score(
        self, tree: TermTree, items: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        n_terms = self._n_terms[items]
        term_indices = concat_ranges(self._term_bounds[items], n_terms)
        pair_ids = segment_ids(n_terms)
        cells = np.repeat(nodes * len(self._ranks), n_terms) + self._columns.take(
            term_indices
        )
        counts = tree.max_counts.take(cells)
        nonzero = np.flatnonzero(counts)
        counts = counts.take(nonzero).astype(np.int64)
        term_indices = term_indices[nonzero]
        pair_ids = pair_ids[nonzero]
        norms = self._queries.scoring.saturation * tree.min_factors[nodes]
        term_scores = self._weights[term_indices] * (
            10**9 * counts // (1000 * counts + norms.take(pair_ids))
        )
        return sums(term_scores, np.bincount(pair_ids, minlength=len(items)))

    def _promising(self, tree: TermTree, candidates: np.ndarray) -> np.ndarray:
        items, nodes, upper_bounds = candidates
        loses_tiebreak = tree.min_ids[nodes] > self._last_ids[items]
        return candidates[:, upper_bounds >= self._floors[items] + loses_tiebreak]

    def _keep(self, hits: np.ndarray) -> None:
        is_affected = np.isin(self._best[0], hits[0])
        merged = np.hstack([self._best[:, is_affected], hits])
        merged = merged[:, np.lexsort(merged[::-1])]
        positions = np.arange(merged.shape[1])
        ranks = (
            positions - np.maximum.accumulate(positions * run_start_mask(merged[0])) + 1
        )
        items, neg_scores, doc_ids, _ = merged[:, ranks == self._queries.top]
        self._best = np.hstack(
            [self._best[:, ~is_affected], merged[:, ranks <= self._queries.top]]
        )
        self._floors[items], self._last_ids[items] = -neg_scores, doc_ids


def _sorted_paths(has_term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices sorted by path, and each adjacent pair's common prefix length in terms."""
    bits = np.packbits(has_term, axis=1)
    order = np.argsort(bits.view(f"V{bits.shape[1]}")[:, 0], kind="stable")
    bits = np.pad(bits[order], ((0, 0), (0, 1)))
    differences = bits[1:] ^ bits[:-1]
    differences[:, -1] = 1
    first_diff_byte = (differences > 0).argmax(axis=1)[:, None]
    # In the first differing byte, the bits above the first mismatch are part of the common prefix.
    n_suffix_bits = np.frexp(np.take_along_axis(differences, first_diff_byte, axis=1))[
        1
    ]
    partial_byte_counts = np.bitwise_count(
        np.take_along_axis(bits[1:], first_diff_byte, axis=1) >> n_suffix_bits
    )
    full_byte_counts = np.bitwise_count(bits[1:]) * (
        np.arange(bits.shape[1]) < first_diff_byte
    )
    return (
        order,
        full_byte_counts.sum(axis=1, dtype=np.int64) + partial_byte_counts[:, 0],
    )
