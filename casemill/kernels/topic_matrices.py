"""Compute per-batch partial aggregates over a model's terms for Spark to combine."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRODUCTS_SCHEMA = (
    "label string, topic_id int, other_label string, other_topic_id int, dot double"
)
CANDIDATES_SCHEMA = "label string, topic_id int, term string, weight double"


def partial_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-zero partial dot products between topics. Each term's rows must be contiguous."""
    for batch in _rebatch_by_term(batches):
        labels = batch["label"]
        topic_ids = batch["topic_id"]
        model_ids = labels.dictionary_encode().indices.to_numpy().astype(np.int64)
        topic_keys = (model_ids << 32) + topic_ids.to_numpy()
        _, first_idx, topic_idx = np.unique(
            topic_keys, return_index=True, return_inverse=True
        )
        rows_per_term = np.diff(_run_bounds(batch["term"]))
        dense = np.zeros((len(rows_per_term), len(first_idx)))
        dense[np.repeat(np.arange(len(dense)), rows_per_term), topic_idx] = batch[
            "weight"
        ]
        products = dense.T @ dense
        left, right = np.nonzero(products)
        yield pa.record_batch(
            {
                "label": labels.take(first_idx[left]),
                "topic_id": topic_ids.take(first_idx[left]),
                "other_label": labels.take(first_idx[right]),
                "other_topic_id": topic_ids.take(first_idx[right]),
                "dot": products[left, right],
            }
        )


def heavy_candidates(
    batches: Iterable[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Yield each topic's candidate top ``n`` terms from dense ``label, term, weights`` rows."""
    for batch in batches:
        for start, end in pairwise(_run_bounds(batch["label"])):
            rows = batch[start:end]
            weights = rows["weights"].flatten().to_numpy().reshape(rows.num_rows, -1)
            term_idx, topic_ids = _top_n_cells(
                weights, pc.sort_indices(rows["term"]).to_numpy(), n
            )
            yield pa.record_batch(
                {
                    "label": rows["label"].take(term_idx),
                    "topic_id": topic_ids.astype(np.int32),
                    "term": rows["term"].take(term_idx),
                    "weight": weights[term_idx, topic_ids].astype(np.float64),
                }
            )


def _top_n_cells(
    weights: np.ndarray, tie_order: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return indices of weights above each column's ``n``-th largest, plus the first ``n`` ties."""
    topic_weights = weights.take(tie_order, axis=0).T.copy()
    thresholds = np.sort(topic_weights)[:, [max(len(weights) - n, 0)]]
    topic_ids, positions = np.nonzero(topic_weights >= thresholds)
    is_tied = topic_weights[topic_ids, positions] == thresholds[topic_ids, 0]
    ties_before = np.cumsum(is_tied) - is_tied
    keep_mask = ~is_tied | (
        ties_before - ties_before[np.searchsorted(topic_ids, topic_ids)] < n
    )
    return tie_order[positions[keep_mask]], topic_ids[keep_mask]


def _run_bounds(values: pa.Array) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.pad(pc.run_end_encode(values).run_ends.to_numpy(), (1, 0))


def _rebatch_by_term(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that all rows for a term are in the same batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_term_start = _run_bounds(rows["term"])[-2]
        pending = [rows[last_term_start:]]
        if last_term_start:
            yield rows[:last_term_start]
    yield from pending
