"""Average-linkage clustering of one model's topics.

The number of topics is set by configuration and does not grow with the data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

COSINES_SCHEMA = "label string, topic_a int, topic_b int, cosine double"
CLUSTERS_SCHEMA = "label string, topic_id int, cluster_id int, cluster_size int"
MERGES_SCHEMA = """
    label string, step int, left_topic int, right_topic int, similarity double, merged_size int
"""

# Treat similarities within this tolerance as equal, since summation order causes rounding error.
FLOAT_TOLERANCE = 1e-12


def cosine_table(products: pa.Table) -> pa.Table:
    """Compute the cosine similarity of every ordered pair of topics."""
    topic_ids, cosines = _cosine_matrix(products)
    topic_a = np.repeat(topic_ids, len(topic_ids))
    topic_b = np.tile(topic_ids, len(topic_ids))
    return _labelled_table(
        products, topic_a=topic_a, topic_b=topic_b, cosine=cosines.ravel()
    )


def merge_table(products: pa.Table) -> pa.Table:
    """Return the full dendrogram, with one row per merge until a single cluster remains."""
    topic_ids, cosines = _cosine_matrix(products)
    left, right, similarity, size = (
        np.array(list(_iter_merges(cosines))).reshape(-1, 4).T
    )
    return _labelled_table(
        products,
        step=np.arange(1, len(topic_ids), dtype=np.int32),
        left_topic=topic_ids[left.astype(int)],
        right_topic=topic_ids[right.astype(int)],
        similarity=np.minimum.accumulate(similarity),
        merged_size=size.astype(np.int32),
    )


def cluster_table(products: pa.Table, threshold: float) -> pa.Table:
    """Merge clusters while similarity exceeds ``threshold`` and number them by lowest topic ID."""
    topic_ids, cosines = _cosine_matrix(products)
    roots = np.arange(len(topic_ids))
    for left, right, similarity, _ in _iter_merges(cosines):
        if similarity <= threshold + FLOAT_TOLERANCE:
            break
        roots[roots == right] = left
    _, ids, sizes = map(
        np.int32, np.unique(roots, return_inverse=True, return_counts=True)
    )
    return _labelled_table(
        products, topic_id=topic_ids, cluster_id=ids, cluster_size=sizes[ids]
    )


def _cosine_matrix(products: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    topic_ids, row_idx = np.unique(products["topic_id"], return_inverse=True)
    gram_matrix = np.zeros((len(topic_ids), len(topic_ids)))
    gram_matrix[row_idx, np.searchsorted(topic_ids, products["other_topic_id"])] = (
        products["dot"]
    )
    norms = np.sqrt(gram_matrix.diagonal())
    upper_triangle = np.triu(np.minimum(gram_matrix / np.outer(norms, norms), 1), k=1)
    return topic_ids, upper_triangle + upper_triangle.T + np.eye(len(topic_ids))


def _iter_merges(cosines: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
    """Yield ``(left, right, similarity, size)`` for each merge.

    A cluster is identified by the row index of its lowest topic ID.
    """
    linkage = cosines.copy()
    sizes = np.ones(len(cosines), int)
    np.fill_diagonal(linkage, -np.inf)
    for _ in range(len(linkage) - 1):
        left, right = divmod(
            np.argmax(linkage >= linkage.max() - FLOAT_TOLERANCE), len(linkage)
        )
        merged_size = sizes[left] + sizes[right]
        yield left, right, linkage[left, right], merged_size
        weighted_mean = (
            sizes[left] * linkage[left] + sizes[right] * linkage[right]
        ) / merged_size
        linkage[left, :] = linkage[:, left] = weighted_mean
        linkage[right, :] = linkage[:, right] = -np.inf
        sizes[left] = merged_size


def _labelled_table(products: pa.Table, **columns: np.ndarray) -> pa.Table:
    table = pa.table(columns)
    return table.add_column(
        0, "label", pa.repeat(products["label"][0].as_py(), table.num_rows)
    )
