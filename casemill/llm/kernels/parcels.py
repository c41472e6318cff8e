"""Pack small records into one row of list columns per shuffle key."""

from bisect import bisect_left
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemill.llm.kernels.arrays import as_lists, list_lengths, run_start_mask


class ShuffleHop(NamedTuple):
    """One hop of a multi-stage shuffle that routes records with equal hashes to the same bucket.

    Block and bucket ids are treated as numbers in base ``n_partners``. A record's target bucket is
    its sender's id, with the digit of place value ``stride`` replaced by that digit of its hash.
    """

    n_partners: int
    stride: int

    def partners(self, hashes: np.ndarray) -> np.ndarray:
        """Return this hop's digit of each 64-bit hash, in the narrowest dtype for fast sorting."""
        digits = hashes.view(np.uint64) // self.stride % self.n_partners
        return digits.astype(np.min_scalar_type(self.n_partners))

    def send(
        self, sender_id: int, hashes: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        """Pack records into one row per target ``bucket``, with the sender as ``block_id``."""
        packed = pack_by_target(
            "bucket", self.partners(hashes), block_id=sender_id, **columns
        )
        base_bucket = (
            sender_id - sender_id // self.stride % self.n_partners * self.stride
        )
        return packed.set_column(
            0, "bucket", [base_bucket + packed["bucket"].to_numpy() * self.stride]
        )


class ForwardedHop(NamedTuple):
    """The hop a bucket used to forward its records, and the responses it received."""

    hop: ShuffleHop
    answers: pa.Table


def plan_hops(n_blocks: int, max_partners: int) -> list[ShuffleHop]:
    """Plan a shuffle across all blocks, minimizing the number of hops and then the fan-out."""
    n_hops = next(n for n in count(1) if max_partners**n >= n_blocks)
    n_partners = bisect_left(
        range(max_partners), n_blocks, key=lambda base: base**n_hops
    )
    return [ShuffleHop(n_partners, n_partners**hop_idx) for hop_idx in range(n_hops)]


def pack_by_target(
    key: str, targets: np.ndarray, **columns: np.ndarray | pa.Array | int
) -> pa.Table:
    """Group records into one row per target, sorted by target and preserving record order.

    Arrays become list columns, and integers become constant columns.
    """
    order = np.argsort(targets, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(targets[order]))
    group_sizes = np.diff(group_starts, append=len(order))

    def pack_column(values: np.ndarray | pa.Array | int) -> np.ndarray | pa.Array:
        if isinstance(values, int):
            return np.full(len(group_starts), values, np.int64)
        return as_lists(values.take(order), group_sizes)

    packed = {name: pack_column(values) for name, values in columns.items()}
    return pa.table({key: targets[order[group_starts]].astype(np.int64)} | packed)


def flatten_column(table: pa.Table, name: str) -> pa.Array:
    """Flatten a list column into a single array, in row order."""
    return pc.list_flatten(table[name].combine_chunks())


def repeat_per_record(table: pa.Table, name: str, list_column: str) -> np.ndarray:
    """Repeat each value of a scalar column once per element of ``list_column`` in its row."""
    return np.repeat(table[name].to_numpy(), list_lengths(table[list_column]))
