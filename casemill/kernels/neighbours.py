"""Build one level of a k-d tree over unit vectors and find nearest neighbours within a leaf."""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Splits(NamedTuple):
    """An ordered sequence of axis-aligned splits.

    Split ``i`` moves vectors above ``bounds[i]`` on ``axes[i]`` from cell ``cells[i]`` to cell
    ``i + 1``.
    """

    cells: np.ndarray
    axes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Splits":
        """Read the splits from a single-row table."""
        return cls(*(np.array(table[name][0].as_py()) for name in cls._fields))


def plan_splits(sample: pa.Table, n_cells: int) -> pa.Table:
    """Plan splits by repeatedly bisecting the most populated cell in a sample of distinct vectors.

    Each split uses the midpoint of the highest-variance axis. The median would fall among a theme's
    many near-zero scores and separate similar vectors.
    """
    vectors = _vector_matrix(sample.sort_by("id"))
    cell_vectors = [vectors]
    size_heap = [(-len(vectors), 0)]
    splits = []
    while len(cell_vectors) < n_cells and size_heap[0][0] < -1:
        cell = heapq.heappop(size_heap)[1]
        members = cell_vectors[cell]
        low = members.min(axis=0)
        high = members.max(axis=0)
        axis = int(np.argmax(np.where(high > low, members.var(axis=0), -1)))
        bound = min((low[axis] + high[axis]) / 2, np.nextafter(high[axis], -np.inf))
        cell_vectors[cell] = members[members[:, axis] <= bound]
        cell_vectors.append(members[members[:, axis] > bound])
        splits.append((cell, axis, float(bound)))
        for child in (cell, len(splits)):
            heapq.heappush(size_heap, (-len(cell_vectors[child]), child))
    columns = {
        name: [values]
        for name, values in zip(Splits._fields, zip(*splits), strict=True)
    }
    return pa.table({"cell": sample["cell"][:1], **columns})


def descend(rows: pa.Table, plan: pa.Table) -> pa.Table:
    """Replicate each row to every child of its ``cell`` within squared distance ``reach``."""
    vectors = _vector_matrix(rows)
    sq_radii = rows["reach"].to_numpy()
    splits = Splits.of(plan)
    # For each child cell, track the rows in range, their squared distances and its bounding box.
    children = [(np.arange(len(vectors)), np.zeros(len(vectors)))]
    boxes = [np.tile([[-np.inf], [np.inf]], vectors.shape[1])]
    for cell, axis, bound in zip(*splits, strict=True):
        row_idx, sq_dists = children[cell]
        values, (low, high) = vectors[row_idx, axis], boxes[cell][:, axis]
        far_sq_dists = (
            sq_dists - (values - values.clip(low, high)) ** 2 + (values - bound) ** 2
        )
        sides = []
        for on_side in (values <= bound, values > bound):
            in_range = on_side | (far_sq_dists <= sq_radii[row_idx])
            sides.append(
                (row_idx[in_range], np.where(on_side, sq_dists, far_sq_dists)[in_range])
            )
        children[cell] = sides[0]
        children.append(sides[1])
        boxes.append(boxes[cell].copy())
        boxes[cell][1, axis] = boxes[-1][0, axis] = bound

    cell_paths = pa.array(f"{rows['cell'][0]}/{i}" for i in range(len(children)))
    cells = cell_paths.take(
        np.repeat(np.arange(len(children)), [len(idx) for idx, _ in children])
    )
    replicated_rows = rows.take(np.concatenate([idx for idx, _ in children]))
    return replicated_rows.drop_columns("cell").append_column("cell", cells)


def closest(queries: pa.Table, points: pa.Table, n: int, tie_decimals: int) -> pa.Table:
    """Return ``id, match, cosine`` for each query's ``n`` nearest neighbours in a leaf.

    Candidates come from the ``ids`` column of ``points``. If ``queries`` has a ``worst`` column
    (the lowest cosine among ``n`` earlier matches), results below it are filtered out.
    """
    queries = queries.sort_by("id")
    points = points.sort_by("id")
    ids = points["ids"].combine_chunks()
    candidate_ids = ids.flatten().to_numpy()
    id_order = np.argsort(candidate_ids, kind="stable")
    cosines = (_vector_matrix(queries) @ _vector_matrix(points).T).clip(-1, 1)
    cosines = cosines[:, ids.value_parent_indices().to_numpy()[id_order]]

    sort_keys = np.arange(len(id_order)) - np.rint(
        cosines * 10.0**tie_decimals
    ) * len(id_order)
    top_idx = np.argpartition(sort_keys, min(n, len(id_order)) - 1, axis=1)[:, :n]
    neighbours = pa.table(
        {
            "id": np.repeat(queries["id"].to_numpy(), top_idx.shape[1]),
            "match": candidate_ids[id_order][top_idx].ravel(),
            "cosine": np.take_along_axis(cosines, top_idx, axis=1).ravel(),
        }
    )
    if "worst" not in queries.column_names:
        return neighbours
    # Allow a margin to retain matches that may tie with ``worst`` after rounding.
    min_cosine = (
        np.repeat(queries["worst"].to_numpy(), top_idx.shape[1])
        - 2 * 10.0**-tie_decimals
    )
    return neighbours.filter(neighbours["cosine"].to_numpy() >= min_cosine)


def _vector_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )
