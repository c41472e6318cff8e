"""Kernels for each stage of substring deduplication, run on document blocks and suffix buckets.

Positions are byte offsets within a block. Documents in a block are sorted by id, so a smaller
position means an earlier occurrence.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from casemill.llm.kernels.arrays import (
    as_binary,
    as_lists,
    lengths_to_bounds,
    eight_byte_view,
    group_ids,
    concat_ranges,
    run_start_mask,
    sums,
    text_bytes,
)
from casemill.llm.kernels.parcels import (
    ShuffleHop,
    ForwardedHop,
    pack_by_target,
    repeat_per_record,
    flatten_column,
)
from casemill.llm.kernels.radix import (
    first_digit_runs,
    first_occurrences,
    hash_substrings,
    duplicate_window_mask,
)

_NO_ID = np.iinfo(np.int64).max


def pack_texts(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Pack documents into a one-row block of ``doc_ids``, ``lengths`` and compressed ``texts``."""
    docs = docs.sort_by("doc_id")
    data, lengths = text_bytes(docs["text"])
    n_docs = np.array([docs.num_rows])
    block = {
        "doc_ids": as_lists(docs["doc_id"], n_docs),
        "lengths": as_lists(lengths, n_docs),
    }
    return pa.record_batch(block | {"texts": [zstandard.compress(data)]})


def pack_segments(
    docs: pa.RecordBatch, width: int, segment_bytes: int
) -> pa.RecordBatch:
    """Pack like ``pack_texts``, but split an oversized last text into one block per ``segment``.

    Segments are emitted in order and overlap so that each window falls in exactly one of them.
    """
    data = text_bytes(docs["text"][-1:])[0]
    blocks = []
    starts = range(0, len(data) - width + 1, segment_bytes)
    unsplit_docs, starts = (docs[:-1], starts) if len(starts) > 1 else (docs, [])
    if unsplit_docs.num_rows:
        blocks.append(
            pack_texts(unsplit_docs).append_column("segment", pa.nulls(1, pa.int64()))
        )
    for segment_idx, start in enumerate(starts):
        chunk = data[start : start + segment_bytes + width - 1]
        segment = pa.record_batch(
            {"doc_id": docs["doc_id"][-1:], "text": [chunk.tobytes()]}
        )
        blocks.append(
            pack_texts(segment).append_column("segment", pa.array([segment_idx]))
        )
    return pa.concat_batches(blocks)


def count_first_digits(block: pa.Table, width: int, hop: ShuffleHop) -> pa.Table:
    """Count the block's suffixes per first digit and partition the counts by bucket."""
    runs = first_digit_runs(*_unpack(block), width)
    ids, digits = group_ids(runs.digits)
    counts = np.bincount(ids, runs.counts).astype(np.int32)
    return hop.send(
        block["block_id"][0].as_py(), digits.to_numpy(), digits=digits, counts=counts
    )


def merge_first_digits(parcels: pa.Table, hop: ShuffleHop) -> pa.Table:
    """Sum this bucket's counts per first digit and forward the totals to the next hop."""
    ids, digits = group_ids(flatten_column(parcels, "digits"))
    counts = np.bincount(ids, flatten_column(parcels, "counts").to_numpy()).astype(
        np.int64
    )
    return hop.send(
        parcels["bucket"][0].as_py(), digits.to_numpy(), digits=digits, counts=counts
    )


def find_shared_digits(
    parcels: pa.Table, onward: ForwardedHop | None, hot_suffixes: int
) -> pa.Table:
    """Return each sender's first digits that also occur elsewhere, flagging the hot keys."""
    ids, digits = group_ids(flatten_column(parcels, "digits"))
    is_shared = np.bincount(ids) > 1
    is_hot = (
        np.bincount(ids, flatten_column(parcels, "counts").to_numpy()) > hot_suffixes
    )
    if onward is not None:
        is_shared_globally, is_hot_globally = _look_up_digits(digits, onward.answers)
        is_shared = is_shared | is_shared_globally
        is_hot = is_hot | is_hot_globally
    senders = repeat_per_record(parcels, "block_id", "digits")[is_shared[ids]]
    shared_ids = ids[is_shared[ids]]
    return pack_by_target(
        "block_id", senders, digits=digits.take(shared_ids), is_hot=is_hot[shared_ids]
    )


def send_tied_suffixes(
    block: pa.Table, shared: pa.Table, width: int, hop: ShuffleHop
) -> pa.Table:
    """Partition the runs that tie on their first digit by bucket, with one text segment per run.

    Runs that duplicate an earlier run in the block are already resolved and are sent with a null
    segment. Suffixes with a hot digit are deduplicated locally, and each first occurrence is sent
    individually, with the hash of its full window as the digit.
    """
    data, lengths = _unpack(block)
    text = data.tobytes()
    block_id = block["block_id"][0].as_py()
    runs = first_digit_runs(data, lengths, width)
    ids, (is_shared, is_hot) = group_ids(runs.digits)[0], _look_up_digits(
        runs.digits, shared
    )
    is_tied = (np.bincount(ids)[ids] > 1) | runs.periodic | is_shared

    def extract_segments(starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        spans = zip(starts.tolist(), (starts + counts + width - 1).tolist())
        return pa.array(
            (text[start:end] for start, end in spans), pa.binary(), size=len(starts)
        )

    def pack_runs(
        starts: np.ndarray, counts: np.ndarray, digits: np.ndarray | None
    ) -> pa.Table:
        if digits is None:
            digits = starts + block_id
            segments = pa.nulls(len(starts), pa.binary())
        else:
            segments = extract_segments(starts, counts)
        doc_indices = (
            np.searchsorted(lengths_to_bounds(lengths), starts, side="right") - 1
        )
        return hop.send(
            block_id,
            digits,
            digits=digits,
            doc_ids=flatten_column(block, "doc_ids")
            .fill_null(_NO_ID)
            .take(doc_indices),
            starts=starts.astype(np.int32),
            counts=counts.astype(np.int32),
            segments=segments,
        )

    starts, counts, digits, _ = (column[is_tied & ~is_hot] for column in runs)
    is_first = first_occurrences(extract_segments(starts, counts))
    outputs = [pack_runs(starts[is_first], counts[is_first], digits[is_first])]
    outputs.append(
        pack_runs(*_merge_ranges(starts[~is_first], counts[~is_first]), None)
    )

    starts, counts, digits, _ = (column[is_hot] for column in runs)
    is_duplicate = duplicate_window_mask(
        extract_segments(starts, counts), digits, width
    )
    positions = concat_ranges(starts, counts)
    window_hashes = hash_substrings(
        eight_byte_view(data), positions[~is_duplicate], width
    )
    ones = np.ones(len(positions), np.int64)
    outputs.append(
        pack_runs(positions[~is_duplicate], ones[~is_duplicate], window_hashes)
    )
    outputs.append(
        pack_runs(*_merge_ranges(positions[is_duplicate], ones[is_duplicate]), None)
    )
    return pa.concat_tables(outputs)


def merge_tied_suffixes(parcels: pa.Table, hop: ShuffleHop) -> pa.Table:
    """Forward the earliest copy of each run to the next hop, renumbering suffixes sequentially."""
    run_indices = _earliest_runs(parcels)
    names = ("digits", "doc_ids", "starts", "counts", "segments")
    columns = {name: flatten_column(parcels, name).take(run_indices) for name in names}
    columns["starts"] = lengths_to_bounds(columns["counts"].to_numpy())[:-1].astype(
        np.int32
    )
    return hop.send(
        parcels["bucket"][0].as_py(), columns["digits"].to_numpy(), **columns
    )


def find_later_windows(
    parcels: pa.Table, onward: ForwardedHop | None, width: int
) -> pa.Table:
    """Return each sender's ranges of suffixes whose window duplicates an earlier one."""
    names = ("digits", "starts", "counts")
    digits, starts, counts = (
        flatten_column(parcels, name).to_numpy() for name in names
    )
    if onward is None:
        order = _unresolved_runs(parcels)
        is_duplicate = duplicate_window_mask(
            flatten_column(parcels, "segments").take(order), digits[order], width
        )
    else:
        order = _earliest_runs(parcels)
        is_duplicate = _coverage_mask(onward.answers, counts[order].sum(), width=1)

    block_ids = repeat_per_record(parcels, "block_id", "starts")
    is_resolved = np.ones(len(starts), bool)
    is_resolved[order] = False
    run_indices, offsets, sizes = _marked_spans(is_duplicate, counts[order])
    positions = starts[order[run_indices]] + offsets
    return pack_by_target(
        "block_id",
        np.concatenate([block_ids[is_resolved], block_ids[order[run_indices]]]),
        starts=np.concatenate([starts[is_resolved], positions], dtype=np.int32),
        counts=np.concatenate([counts[is_resolved], sizes], dtype=np.int32),
    )


def remove_windows(block: pa.Table, later: pa.Table, width: int) -> pa.Table:
    """Remove the ``later`` windows and return each document's removed spans and remaining text."""
    data, lengths = _unpack(block)
    is_removed = _coverage_mask(later, len(data), width)
    doc_indices, offsets, sizes = _marked_spans(is_removed, lengths)
    n_spans = np.bincount(doc_indices, minlength=len(lengths))
    spans = pa.record_batch({"start": offsets, "end": offsets + sizes})
    return pa.table(
        {
            "doc_id": flatten_column(block, "doc_ids"),
            "n_bytes": lengths,
            "spans": as_lists(spans.to_struct_array(), n_spans),
            "kept": as_binary(data[~is_removed], lengths - sums(sizes, n_spans)),
            "block_id": pa.repeat(block["block_id"][0], len(lengths)),
            "segment": pa.repeat(block["segment"][0], len(lengths)),
        }
    )


def merge_segments(rows: pa.Table, width: int, segment_bytes: int) -> pa.Table:
    """Merge per-segment results into one document. A span may extend into the next segment."""
    rows = rows.sort_by("segment")
    chunks = []
    starts = []
    ends = []
    carryover = 0
    for segment_idx, (spans, text) in enumerate(
        zip(rows["spans"], rows["kept"], strict=True)
    ):
        local_starts, local_ends = (
            column.to_numpy() for column in spans.values.flatten()
        )
        text = text.as_py()[local_starts.min(initial=carryover) :]
        carryover = local_ends.max(initial=segment_bytes) - segment_bytes
        chunks.append(
            text[: len(text) - (width - 1 - carryover)]
            if segment_idx + 1 < len(rows)
            else text
        )
        starts.append(local_starts + segment_idx * segment_bytes)
        ends.append(local_ends + segment_idx * segment_bytes)

    starts = np.concatenate(starts)
    ends = np.concatenate(ends)
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    spans = pa.record_batch(
        {"start": np.delete(starts, overlaps + 1), "end": np.delete(ends, overlaps)}
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"][:1],
            "n_bytes": [(len(rows) - 1) * segment_bytes + rows["n_bytes"][-1].as_py()],
            "spans": as_lists(spans.to_struct_array(), np.array([len(spans)])),
            "kept": [b"".join(chunks)],
        }
    )


def _unpack(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data = zstandard.decompress(block["texts"][0].as_buffer())
    return np.frombuffer(data, np.uint8), flatten_column(block, "lengths").to_numpy()


def _look_up_digits(
    digits: np.ndarray | pa.Array, shared: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the digits listed in ``shared``, and those it flags as hot."""
    shared_digits = flatten_column(shared, "digits")
    hot_digits = shared_digits.filter(flatten_column(shared, "is_hot"))
    return np.asarray(pc.is_in(digits, shared_digits)), np.asarray(
        pc.is_in(digits, hot_digits)
    )


def _unresolved_runs(parcels: pa.Table) -> np.ndarray:
    """Return the indices of a bucket's unresolved runs, earliest first."""
    doc_ids, starts = (
        flatten_column(parcels, name).to_numpy() for name in ("doc_ids", "starts")
    )
    order = np.lexsort(
        (starts, repeat_per_record(parcels, "block_id", "starts"), doc_ids)
    )
    return order[np.asarray(flatten_column(parcels, "segments").is_valid())[order]]


def _earliest_runs(parcels: pa.Table) -> np.ndarray:
    """Deduplicate ``_unresolved_runs`` by segment, keeping the earliest occurrence."""
    order = _unresolved_runs(parcels)
    return order[first_occurrences(flatten_column(parcels, "segments").take(order))]


def _coverage_mask(later: pa.Table, n_positions: int, width: int) -> np.ndarray:
    """Return a mask of positions covered by a window of ``width`` starting in a ``later`` range."""
    starts, counts = (
        flatten_column(later, name).to_numpy() for name in ("starts", "counts")
    )
    deltas = np.zeros(n_positions + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, starts + counts + (width - 1), -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _merge_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge contiguous ranges. The input must be in ascending order."""
    group_starts = np.flatnonzero(
        run_start_mask(starts - lengths_to_bounds(counts)[:-1])
    )
    return starts[group_starts], sums(counts, np.diff(group_starts, append=len(starts)))


def _marked_spans(mask: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split ``mask`` by ``lengths`` and return each maximal True span's slice index, offset and size."""
    bounds = lengths_to_bounds(lengths)
    is_span_start = run_start_mask(mask)
    is_span_start[bounds[:-1][lengths > 0]] = True
    starts = np.flatnonzero(is_span_start)
    sizes = np.diff(starts, append=len(is_span_start))[mask[starts]]
    starts = starts[mask[starts]]
    slice_indices = np.searchsorted(bounds, starts, side="right") - 1
    return slice_indices, starts - bounds[slice_indices], sizes
