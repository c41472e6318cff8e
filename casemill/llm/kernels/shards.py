"""Encode and decode shards: uncompressed NumPy ``.npz`` archives of a grammar and its documents.

A shard stores ``doc_ids``, ``has_id``, ``doc_lengths`` (in tokens), and the ``Grammar`` arrays under
keys such as ``0/rules``. Only shards with a very long document need more than one grammar. Symbols
are bit-packed: ``symbols`` and ``rules`` hold the low 16 bits, and ``high_symbols`` and
``high_rules`` hold one packed bit plane for each additional bit.
"""

import io
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from casemill.llm.kernels.arrays import as_binary, lengths_to_bounds, slice_by_size
from casemill.llm.kernels.grammar import Grammar, compress, expand

# Maximum tokens per grammar. Bounds memory use during compression and expansion.
GRAMMAR_TOKENS = 2**22
_DOWNCAST_FIELDS = ("symbols", "rules")
_DECODE_BATCH_BYTES = 2**20


def build_shard(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray
) -> dict[str, int | bytes]:
    """Encode the documents' concatenated token ``ids`` and return ``content`` with size metrics."""
    arrays, buffer, n_rules = {}, io.BytesIO(), 0
    bounds = np.append(np.arange(0, len(ids), GRAMMAR_TOKENS), len(ids))
    for grammar_idx, (start, end) in enumerate(pairwise(bounds)):
        grammar = compress(ids[start:end])
        arrays |= {
            f"{grammar_idx}/{name}": values
            for name, values in _downcast_grammar(grammar).items()
        }
        n_rules += len(grammar.rules)
    np.savez(
        buffer,
        doc_ids=doc_ids.fill_null(0).to_numpy(),
        has_id=np.asarray(doc_ids.is_valid()),
        doc_lengths=lengths.astype(np.uint32),
        grammar_bounds=bounds,
        **arrays,
    )
    sizes = {"n_tokens": len(ids), "n_docs": len(lengths), "n_rules": n_rules}
    return sizes | {"n_bytes": buffer.tell(), "content": buffer.getvalue()}


def decode_documents(content: pa.Buffer, start: int) -> Iterator[pa.RecordBatch]:
    """Yield ``doc_id, start, n_tokens, ids`` batches for the shard at token offset ``start``."""
    with np.load(pa.BufferReader(content)) as shard:
        lengths = shard["doc_lengths"].astype(np.int64)
        doc_ids = pa.array(shard["doc_ids"], mask=~shard["has_id"])
        bounds = lengths_to_bounds(lengths)
        read_span = _span_reader(shard)
        for doc_slice in slice_by_size(4 * lengths, _DECODE_BATCH_BYTES):
            ids = read_span(bounds[doc_slice.start], bounds[doc_slice.stop])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_slice],
                    "start": start + bounds[doc_slice],
                    "n_tokens": lengths[doc_slice],
                    "ids": as_binary(
                        ids.view(np.uint8), ids.itemsize * lengths[doc_slice]
                    ),
                }
            )


def decode_span(content: pa.Buffer, start: int, end: int) -> bytes:
    """Decode the token ids in ``[start, end)``. Offsets are relative to the shard."""
    with np.load(pa.BufferReader(content)) as shard:
        return _span_reader(shard)(start, end).tobytes()


def _span_reader(shard: np.lib.npyio.NpzFile) -> Callable[[int, int], np.ndarray]:
    bounds = shard["grammar_bounds"]
    get_grammar = lru_cache(1)(partial(_load_grammar, shard))

    def read_span(start: int, end: int) -> np.ndarray:
        ids = np.empty(end - start, "<u4")
        for grammar_idx, (low, high) in enumerate(pairwise(bounds.clip(start, end))):
            if low < high:
                offset = bounds[grammar_idx]
                ids[low - start : high - start] = expand(
                    get_grammar(grammar_idx), low - offset, high - offset
                )
        return ids

    return read_span


def _downcast_grammar(grammar: Grammar) -> dict[str, np.ndarray]:
    arrays = grammar._asdict()
    for name in _DOWNCAST_FIELDS:
        values = arrays[name]
        high_bits = range(16, int(values.max(initial=0)).bit_length())
        arrays[f"high_{name}"] = np.uint8(
            [np.packbits(values >> bit & 1 > 0) for bit in high_bits]
        )
        arrays[name] = values.astype("<u2")
    return arrays


def _load_grammar(shard: np.lib.npyio.NpzFile, number: int) -> Grammar:
    arrays = {name: shard[f"{number}/{name}"] for name in Grammar._fields}
    for name in _DOWNCAST_FIELDS:
        arrays[name] = values = arrays[name].astype("<u4")
        for bit, packed in enumerate(shard[f"{number}/high_{name}"], start=16):
            is_set = np.unpackbits(packed, count=values.size).reshape(values.shape)
            values |= np.uint32(is_set) << bit
    return Grammar(**arrays)
