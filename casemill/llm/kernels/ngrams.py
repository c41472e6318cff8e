"""N-gram counting for a block of documents, and lookup of the corpus-wide counts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from casemill.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    as_lists,
    lengths_to_bounds,
    group_ids,
    list_lengths,
    segment_ids,
    slice_by_size,
    run_start_mask,
    mix64,
    text_bytes,
)
from casemill.llm.kernels.parcels import ShuffleHop, ForwardedHop, flatten_column
from casemill.llm.kernels.words import hash_words, split_words

_TEXT_START = 1
_SPACE = ord(" ")
_BATCH_TOKENS = 2**14


class CorpusStats(NamedTuple):
    """The model order, the shuffle hop used to send block counts, and training set totals."""

    order: int
    hop: ShuffleHop
    n_docs: int
    n_tokens: int
    n_words: int


class Tokens(NamedTuple):
    """A block's vocabulary and word hashes, each token's word id, and each text's length."""

    words: pa.Array
    hashes: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray


class HashGroups(NamedTuple):
    """Hashes grouped by value: a stable sort order, a run-start mask and the distinct hashes."""

    order: np.ndarray
    heads: np.ndarray
    distinct: np.ndarray


class NgramCounts(NamedTuple):
    """Training set counts of the n-gram ending at each token, and of its context.

    Both arrays have one row per n, starting at 1, and one column per token.
    """

    grams: np.ndarray
    contexts: np.ndarray


def pack_tokens(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Pack documents into one block row, with a ``words`` vocabulary that ``tokens`` indexes into.

    The end-of-text token is the empty word, which is the last vocabulary entry.
    """
    words = split_words(pc.ascii_lower(docs["text"]))
    ids, vocab = group_ids(words.strings())
    ids = np.insert(ids, lengths_to_bounds(words.counts)[1:], len(vocab)).astype("<i4")
    word_bytes, sizes = text_bytes(vocab)
    delimited = np.insert(word_bytes, lengths_to_bounds(sizes)[1:], _SPACE)
    n_docs = np.array([docs.num_rows])
    return pa.record_batch(
        {
            "doc_ids": as_lists(docs["doc_id"], n_docs),
            "held_out": as_lists(docs["held_out"], n_docs),
            "lengths": as_lists(words.counts + 1, n_docs),
            "words": [zstandard.compress(delimited)],
            # Bytes of the same significance compress better together.
            "tokens": [
                zstandard.compress(ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
            ],
        }
    )


def send_counts(block: pa.Table, n: int, hop: ShuffleHop) -> pa.Table:
    """Partition the block's n-grams into buckets, with their counts in its training texts.

    Unigrams are keyed by their bytes, and longer n-grams by a 64-bit hash.
    """
    tokens = _unpack(block)
    order, is_run_start, hashes = _group_grams(tokens, n)
    return hop.send(
        block["block_id"][0].as_py(),
        hashes,
        grams=tokens.words if n == 1 else hashes.view(np.int64),
        counts=_run_totals(is_training(block)[order], is_run_start).astype(np.int32),
    )


def merge_counts(parcels: pa.Table, hop: ShuffleHop, n: int) -> pa.Table:
    """Sum this bucket's counts by n-gram and partition them for the next shuffle hop."""
    _, grams, totals = _merge(parcels, n)
    return hop.send(
        parcels["bucket"][0].as_py(), _hashes(grams, n), grams=grams, counts=totals
    )


def total_counts(parcels: pa.Table, onward: ForwardedHop | None, n: int) -> pa.Table:
    """Return the corpus counts of each sender's n-grams, in the order they were sent.

    Summing ``n_distinct`` over all rows gives the number of distinct n-grams in the training set.
    """
    (order, is_run_start, _), grams, totals = _merge(parcels, n)
    n_distinct = np.count_nonzero(totals)
    if onward is not None:
        totals = _align_totals(_hashes(grams, n), *onward)
        n_distinct = onward.answers["n_distinct"].to_numpy().sum()
    record_totals = np.empty(len(order), np.int64)
    record_totals[order] = np.repeat(totals, _run_lengths(is_run_start))
    return pa.table(
        {
            "block_id": parcels["block_id"],
            "n": np.full(parcels.num_rows, n),
            "bucket": parcels["bucket"],
            "totals": as_lists(record_totals, list_lengths(parcels["counts"])),
            "n_distinct": n_distinct * (np.arange(parcels.num_rows) == 0),
        }
    )


def is_training(block: pa.Table) -> np.ndarray:
    """Flag the tokens that belong to training documents."""
    return np.repeat(
        ~np.asarray(flatten_column(block, "held_out")),
        flatten_column(block, "lengths").to_numpy(),
    )


def corpus_counts(
    block: pa.Table, answers: pa.Table, corpus: CorpusStats
) -> Iterator[tuple[slice, NgramCounts, NgramCounts]]:
    """Yield each token's counts in the full training set, and with its own document left out.

    Each result covers one slice of the block's documents.
    """
    tokens = _unpack(block)
    train_mask = is_training(block)
    docs = segment_ids(tokens.lengths).astype(np.int32)
    bounds = lengths_to_bounds(tokens.lengths)
    full_counts, doc_counts = (
        np.empty((corpus.order, len(docs)), dtype) for dtype in (np.int64, np.int32)
    )
    for n in range(1, corpus.order + 1):
        order, is_run_start, hashes = _group_grams(tokens, n)
        totals = _align_totals(
            hashes, corpus.hop, answers.filter(pc.equal(answers["n"], n))
        )
        full_counts[n - 1][order] = np.repeat(totals, _run_lengths(is_run_start))
        doc_run_lengths = _run_lengths(is_run_start | run_start_mask(docs[order]))
        doc_counts[n - 1][order] = np.repeat(doc_run_lengths, doc_run_lengths)

    for batch in slice_by_size(tokens.lengths, _BATCH_TOKENS):
        span = slice(bounds[batch.start], bounds[batch.stop])
        lengths = tokens.lengths[batch]
        is_train_doc = train_mask[bounds[batch]]
        counts = _with_contexts(
            full_counts[:, span], lengths, corpus.n_docs, corpus.n_tokens
        )
        leave_one_out = full_counts[:, span] - doc_counts[:, span] * train_mask[span]
        n_other_tokens = np.repeat(corpus.n_tokens - lengths * is_train_doc, lengths)
        yield batch, counts, _with_contexts(
            leave_one_out, lengths, corpus.n_docs - is_train_doc, n_other_tokens
        )


def _merge(parcels: pa.Table, n: int) -> tuple[HashGroups, pa.Array, np.ndarray]:
    """Group a bucket's records by n-gram. Return the groups, distinct n-grams and summed counts."""
    grams = flatten_column(parcels, "grams")
    counts = flatten_column(parcels, "counts").to_numpy()
    keys = group_ids(grams)[0].astype(np.int64) << 32 if n == 1 else grams.to_numpy()
    order, is_run_start, _ = groups = _group(keys.view(np.uint64))
    return (
        groups,
        grams.take(order[is_run_start]),
        _run_totals(counts[order], is_run_start),
    )


def _hashes(grams: pa.Array, n: int) -> np.ndarray:
    return hash_words(*text_bytes(grams)) if n == 1 else grams.to_numpy()


def _align_totals(
    hashes: np.ndarray, hop: ShuffleHop, responses: pa.Table
) -> np.ndarray:
    """Reorder the totals in ``responses`` to match the ``hashes`` sent through ``hop``."""
    totals = np.empty(len(hashes), np.int64)
    received = flatten_column(responses.sort_by("bucket"), "totals")
    totals[np.argsort(hop.partners(hashes), kind="stable")] = received
    return totals


def _with_contexts(
    counts: np.ndarray,
    lengths: np.ndarray,
    n_docs: np.ndarray | int,
    n_tokens: np.ndarray | int,
) -> NgramCounts:
    """Add context counts. A context is the previous token's (n-1)-gram, or the start of a text."""
    contexts = np.empty_like(counts)
    contexts[1:, 1:] = counts[:-1, :-1]
    contexts[1:, lengths_to_bounds(lengths)[:-1]] = n_docs
    contexts[0] = n_tokens
    return NgramCounts(counts, contexts)


def _unpack(block: pa.Table) -> Tokens:
    delimited, byte_planes = (
        np.frombuffer(zstandard.decompress(block[name][0].as_buffer()), np.uint8)
        for name in ("words", "tokens")
    )
    sizes = (
        np.diff(np.flatnonzero(delimited == _SPACE), prepend=-1, append=len(delimited))
        - 1
    )
    word_bytes = delimited[delimited != _SPACE]
    ids = byte_planes.reshape(4, -1).T.copy().view("<i4").ravel()
    lengths = flatten_column(block, "lengths").to_numpy()
    return Tokens(
        as_binary(word_bytes, sizes), hash_words(word_bytes, sizes), ids, lengths
    )


def _group_grams(tokens: Tokens, n: int) -> HashGroups:
    """Group tokens by the n-gram ending at each one, with a hash for each distinct n-gram."""
    if n == 1:
        return _group(tokens.ids.astype(np.uint64) << 32)._replace(
            distinct=tokens.hashes
        )
    hashes = word_hashes = tokens.hashes.take(tokens.ids)
    for _ in range(n - 1):
        contexts = np.roll(hashes, 1)
        contexts[lengths_to_bounds(tokens.lengths)[:-1]] = _TEXT_START
        hashes = mix64(contexts * GOLDEN_GAMMA + word_hashes)
    return _group(hashes)


def _group(hashes: np.ndarray) -> HashGroups:
    """Group equal hashes by sorting.

    Sorting the upper 32 bits packed with the index is fast and leaves the hashes nearly sorted, so
    any follow-up argsort is cheap.
    """
    order = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = (order & (2**32 - 1)).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    is_run_start = run_start_mask(sorted_hashes)
    return HashGroups(order, is_run_start, sorted_hashes[is_run_start])


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def _run_totals(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_bounds(values)[np.append(is_run_start, True)])
