"""Interval join of token spans to section spans for a batch of documents."""

import base64
import re
from collections.abc import Buffer
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken

from casemill.llm.kernels.arrays import (
    lengths_to_bounds,
    list_lengths,
    segment_ids,
    concat_ranges,
    run_start_mask,
    text_bytes,
)

# The split pattern of the 50k byte-level vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Match the part of a very long Unicode whitespace run that SPLIT_PATTERN treats as one pre-token.
# Such a run would overflow the stack of the tokenizer's regex engine.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_RUN_CHARS = 100_000
_LONG_RUN = rf"(?<!{_SPACE})({_SPACE}{{{_LONG_RUN_CHARS},}})(?={_SPACE}|\Z)"
_WORD_END = re.compile(rb"[!-~](?=[ \n])")
PART_BYTES = 2**18

# Rules for assigning a token that overlaps several sections. Each returns the sections' sort keys.
BOUNDARY_RULES = {
    "first": lambda sections, overlaps: (sections,),
    "last": lambda sections, overlaps: (-sections,),
    "majority": lambda sections, overlaps: (sections, -overlaps),
}


class ByteTokenizer:
    """A byte-level BPE tokenizer. Tokens cover the text exactly, so sizes determine offsets."""

    def __init__(self, rank_file: bytes, pattern: str):
        entries = map(bytes.split, rank_file.splitlines())
        self._ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in entries
        }
        self._splitting = self._encoding(pattern)
        self._knows_cuts = pattern == SPLIT_PATTERN
        sizes = [len(token) for token in ranks]
        self._sizes = np.zeros(max(ranks.values()) + 1, np.min_scalar_type(max(sizes)))
        self._sizes[list(ranks.values())] = sizes

    def token_sizes(self, text: Buffer) -> np.ndarray:
        """Return each token's size in bytes. Invalid UTF-8 bytes are read as question marks.

        Long texts are tokenized in chunks whose boundaries match those of the split pattern.
        """
        text, sizes = memoryview(text), []
        if len(text) < _LONG_RUN_CHARS or not self._knows_cuts:
            return self._sizes_in(_sanitize_utf8(text), self._splitting)
        while text:
            end = (
                match.end()
                if (match := _WORD_END.search(text, PART_BYTES))
                else len(text)
            )
            # re.split returns the captured whitespace runs at odd indices.
            for i, part in enumerate(re.split(_LONG_RUN, _sanitize_utf8(text[:end]))):
                sizes.append(
                    self._sizes_in(part, self._unsplit if i % 2 else self._splitting)
                )
            text = text[end:]
        return np.concatenate(sizes)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "sections", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _sizes_in(self, text: str, encoding: tiktoken.Encoding) -> np.ndarray:
        return self._sizes[encoding.encode_to_numpy(text, disallowed_special=())]


def count_section_tokens(
    docs: pa.RecordBatch, tokenizer: ByteTokenizer, boundary_rule: str
) -> pa.RecordBatch:
    """Tokenize each document's ``sections`` as one text and count each token in one section."""
    n_sections = list_lengths(docs["sections"])
    sections = docs["sections"].flatten()
    data, sizes = text_bytes(sections.field("text"))
    section_bounds = lengths_to_bounds(sizes)
    first_section = lengths_to_bounds(n_sections)
    texts = np.split(data, section_bounds[first_section[1:-1]])
    token_bounds = lengths_to_bounds(
        np.concatenate([tokenizer.token_sizes(text) for text in texts])
    )
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    # Token and section spans are both sorted, so the interval join is a merge of their bounds.
    tokens_before = np.searchsorted(token_bounds, section_bounds)
    crossing = np.unique(
        tokens_before[token_bounds[tokens_before] > section_bounds] - 1
    )
    starts = token_bounds[crossing]
    ends = token_bounds[crossing + 1]
    start_sections = np.searchsorted(section_bounds, starts, side="right") - 1
    n_spanned = np.searchsorted(section_bounds, ends) - start_sections
    token = segment_ids(n_spanned)
    section = concat_ranges(start_sections, n_spanned)
    token = token[sizes[section] > 0]
    section = section[sizes[section] > 0]
    # A character counts toward the overlap if the token contains any of its bytes.
    overlap_start = (
        to_char_offsets(np.maximum(starts[token], section_bounds[section]) + 1) - 1
    )
    overlaps = (
        to_char_offsets(np.minimum(ends[token], section_bounds[section + 1]))
        - overlap_start
    )
    order = np.lexsort((*BOUNDARY_RULES[boundary_rule](section, overlaps), token))
    assigned = section[order][run_start_mask(token[order])]

    def count_by_section(section_indices: np.ndarray) -> np.ndarray:
        return np.bincount(section_indices, minlength=len(sections))

    doc = segment_ids(n_sections)
    char_bounds = to_char_offsets(section_bounds)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc),
            "section_no": np.arange(len(sections)) - first_section[doc],
            "section": sections.field("name"),
            "char_start": char_bounds[:-1] - char_bounds[first_section[doc]],
            "char_end": char_bounds[1:] - char_bounds[first_section[doc]],
            "n_tokens": np.diff(tokens_before)
            - count_by_section(start_sections)
            + count_by_section(assigned),
            "n_crossing": count_by_section(section),
            "doc_tokens": np.diff(tokens_before[first_section])[doc],
        }
    )


def _sanitize_utf8(text: Buffer) -> str:
    return str(text, errors="surrogateescape").encode(errors="replace").decode()
