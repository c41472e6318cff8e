"""Batch text encoding with the ``tokenizers`` library."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casemill.llm.kernels.arrays import (
    lengths_to_bounds,
    slice_by_size,
    concat_ranges,
    sums,
    text_bytes,
)
from casemill.llm.kernels.words import Words, is_one_of, numbered_words, split_words

# The cache retains the first words seen, which tend to be the most frequent.
CACHED_WORDS = 2**19
_BATCH_BYTES = 2**17
_BATCH_WORDS = 2**9
_BATCH_OCCURRENCES = 2**15
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Punctuation, excluding characters that join letters to what follows or occur in special tokens.
_SPLIT_PUNCTUATION = string.punctuation.encode().translate(None, b"'_|<>[]")
# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530
# Detects tokenizers that depend on whitespace or other context and so cannot encode word by word.
_PROBE_TEXT = " It's New  York,\tof the\r\nUSA.\v\fÉté \u0301x ΟΔΟΣ İß a.b etc., e.g. 3.14 Why?! So...\n\n"


class Encoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Some tokenizers drop whitespace and split at punctuation. Their output is the concatenation of
    per-word ids, so each distinct word is encoded only once, which is many times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _normalized_letters(self._tokenizer)
        self._words, (self._ids, self._lengths) = pa.array([], pa.string()), _flatten(
            []
        )
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        punctuated = " ".join(
            f"a{char}b{char * 2}'s" for char in _SPLIT_PUNCTUATION.decode()
        )
        probe = pa.array(
            [_PROBE_TEXT, punctuated, *(f"a{t}. {t} {t.upper()}" for t in added)]
        )
        self.by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Nulls have no tokens."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        return _flatten(
            [encoding.ids for encoding in encode(batch, add_special_tokens=False)]
            for batch in _batches(texts.fill_null(""))
        )

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode letter-only words directly with the model, as they need no pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        unchanged = "".join(
            letter for code, letter in char_map.items() if letter == chr(code)
        )
        normalized = np.asarray(words).tolist()
        for i in np.flatnonzero(
            pc.binary_length(pc.utf8_ltrim(words, unchanged))
        ).tolist():
            normalized[i] = normalized[i].translate(char_map)
        batches = (
            list(map(tokenize, batch)) for batch in batched(normalized, _BATCH_WORDS)
        )
        return _flatten(batches, attrgetter("id"))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, word_ids, vocab = numbered_words(texts, _split_at_punctuation)
        entries = self._entries(vocab)
        starts, lengths = (
            lengths_to_bounds(self._lengths)[entries],
            self._lengths[entries],
        )
        # A compact copy for this batch improves cache locality for the per-occurrence lookups.
        ids, starts = self._ids.take(concat_ranges(starts, lengths)), lengths_to_bounds(
            lengths
        )
        chunks = np.array_split(word_ids, len(word_ids) // _BATCH_OCCURRENCES + 1)
        encoded = [
            ids.take(concat_ranges(starts.take(chunk), lengths.take(chunk)))
            for chunk in chunks
        ]
        return np.concatenate(encoded), sums(lengths.take(word_ids), counts)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        self._words, self._lengths = (
            self._words[:CACHED_WORDS],
            self._lengths[:CACHED_WORDS],
        )
        self._ids = self._ids[: self._lengths.sum()]
        entries = np.full(len(words) + 1, -1)
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        entries[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(entries[:-1] < 0)
        trimmed = pc.utf8_trim(words.take(misses), "".join(map(chr, self._spelling)))
        is_alpha = pc.binary_length(trimmed).to_numpy() == 0
        for mask, encode in (
            (is_alpha, self._encode_letters),
            (~is_alpha, self._encode_whole),
        ):
            new_indices = misses[mask]
            entries[new_indices] = len(self._words) + np.arange(len(new_indices))
            ids, lengths = encode(words.take(new_indices))
            self._words = pa.concat_arrays([self._words, words.take(new_indices)])
            self._ids, self._lengths = np.append(self._ids, ids), np.append(
                self._lengths, lengths
            )
        return entries[:-1]


def _split_at_punctuation(texts: pa.Array) -> Words:
    data = text_bytes(texts)[0]
    punct_offsets = np.flatnonzero(is_one_of(data, _SPLIT_PUNCTUATION))
    return split_words(
        texts, cuts=punct_offsets[is_one_of(data[punct_offsets - 1], _LETTERS)]
    )


def _normalized_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its normalized form, if it yields exactly one pre-token."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    char_map = {}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        if len(parts) == 1:
            char_map[ord(letter)] = parts[0][0]
    return char_map


def _batches(texts: pa.Array) -> Iterator[list[str]]:
    sizes = text_bytes(texts)[1]
    return (
        np.asarray(texts[rows]).tolist() for rows in slice_by_size(sizes, _BATCH_BYTES)
    )


def _flatten(
    batches: Iterable[list[list]], get_id: Callable = int
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten batches of token lists into concatenated ids and the length of each list."""
    ids = [np.zeros(0, np.uint32)]
    lengths = [np.zeros(0, np.int32)]
    for token_lists in batches:
        ids.append(
            np.fromiter(map(get_id, chain.from_iterable(token_lists)), np.uint32)
        )
        lengths.append(np.fromiter(map(len, token_lists), np.int32))
    return np.concatenate(ids), np.concatenate(lengths)
