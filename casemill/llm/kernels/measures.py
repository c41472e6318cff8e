"""Text metrics used by the quality rules, computed for a batch of texts."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemill.llm.kernels.arrays import (
    lengths_to_bounds,
    group_ids,
    list_lengths,
    segment_ids,
    pair_ids,
    sums,
    text_bytes,
    window_start_mask,
)
from casemill.llm.kernels.words import is_one_of, numbered_words

SYMBOLS = b"#*$%&|<>"
BULLET = r"^[-*•‣◦]\s"
ELLIPSES = ("...", "…")
LOT_WINDOWS = 2**20

# Metric names and what each one counts.
MEASURES = {
    "n_words": "runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_repeat_words": "words in a window of three that the text holds more than once",
    "n_top_word": "occurrences of the commonest word",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with capitals and no small letters",
    "n_blocked_words": "words of the block list, whatever their capitals and punctuation",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}


def measure_texts(texts: pa.Array, blocked_words: Sequence[str]) -> pa.Array:
    """Return a struct of all ``MEASURES`` for each text."""
    metrics = _word_measures(texts, blocked_words) | _line_measures(texts)
    return pa.record_batch({name: metrics[name] for name in MEASURES}).to_struct_array()


def _word_measures(
    texts: pa.Array, blocked_words: Sequence[str]
) -> dict[str, np.ndarray]:
    counts, ids, vocab = numbered_words(texts)
    # Assign an id to each distinct (text, word) pair.
    text_word_ids = pair_ids(segment_ids(counts), ids) if len(texts) > 1 else ids
    term_freqs = np.bincount(text_word_ids)
    pair_to_word = np.zeros(len(term_freqs), np.int32)
    pair_to_word[text_word_ids] = ids
    # Ids follow first appearance, so each text's first word starts its contiguous range of ids.
    n_distinct = np.diff(
        np.append(text_word_ids, np.int32(len(term_freqs)))[lengths_to_bounds(counts)]
    )

    def sum_per_text(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return sums(np.asarray(vocab_values)[pair_to_word] * term_freqs, n_distinct)

    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, segment_ids(n_distinct), term_freqs)
    word_bytes, lengths = text_bytes(vocab)
    normalized = pc.utf8_lower(pc.ascii_trim(vocab, string.punctuation))
    return {
        "n_words": counts,
        "word_chars": sum_per_text(pc.utf8_length(vocab)),
        "n_symbols": sum_per_text(sums(is_one_of(word_bytes, SYMBOLS), lengths)),
        "n_repeat_words": sums(_in_repeated_triple(text_word_ids, counts), counts),
        "n_top_word": max_term_freq,
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocab, r"\pL")),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocab)),
        "n_blocked_words": sum_per_text(
            pc.is_in(normalized, pa.array(blocked_words, pa.string()))
        ),
    }


def _in_repeated_triple(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Flag words that belong to a repeated trigram. ``ids`` must be disjoint across texts.

    Equal trigrams hash to the same bucket, so very long texts are processed one bucket at a time.
    """
    covered = np.zeros(len(ids), bool)
    n_buckets = len(ids) // LOT_WINDOWS + 1
    buckets = np.where(
        window_start_mask(counts, 3)[:-2],
        (ids[:-2] ^ ids[1:-1] ^ ids[2:]) % n_buckets,
        -1,
    )
    for bucket in range(n_buckets):
        starts = np.flatnonzero(buckets == bucket)
        trigrams = pair_ids(pair_ids(ids[starts], ids[starts + 1]), ids[starts + 2])
        repeated = starts[(np.bincount(trigrams) > 1)[trigrams]]
        for offset in range(3):
            covered[repeated + offset] = True
    return covered


def _line_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    counts = list_lengths(lines)
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    text_line_ids = pair_ids(segment_ids(counts), group_ids(lines.flatten())[0])
    is_duplicate = np.ones(len(text_line_ids), bool)
    is_duplicate[np.unique(text_line_ids, return_index=True)[1]] = False
    flags = {
        "n_lines": has_word,
        "n_dup_lines": has_word & is_duplicate,
        "n_bullet_lines": pc.match_substring_regex(trimmed, BULLET),
        "n_ellipsis_lines": pc.or_(
            *(pc.ends_with(trimmed, suffix) for suffix in ELLIPSES)
        ),
    }
    return {name: sums(np.asarray(flag), counts) for name, flag in flags.items()}
