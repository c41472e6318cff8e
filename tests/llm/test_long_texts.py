"""Check that kernels return the same results whether a text is processed whole or in slices."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.kernels import measures, words
from casemill.llm.kernels.encoding import Encoder
from casemill.llm.kernels.simhash import simhashes
from casemill.llm.kernels.term_trees import restricted_vectors
from casemill.llm.kernels.winnowing import (
    BLOOM_FILTER_BITS,
    WindowShape,
    document_fingerprints,
)
from casemill.llm.token_shards import TOKENIZER_FILE
from casemill.llm.vocabularies import read_vocabulary
from tests.llm.corpora import make_prose

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "cd", "é", "a-very-long-word", " ", " ", ",", "\n", " " * 9]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
    min_size=1,
    max_size=5,
)
MATCH_ALL_SIEVE = np.full(BLOOM_FILTER_BITS // 64, 2**64 - 1, np.uint64)


def windows(texts):
    """Return each text's word count and the set of windows around its fingerprints."""

    def iter_windows(fp):
        for offset in range(len(fp["context"]) - fp["window"] + 1):
            yield fp["place"] + offset, *fp["context"][offset : offset + fp["window"]]

    winnowed = document_fingerprints(
        texts, [WindowShape(5, 2), WindowShape(2, 2)], MATCH_ALL_SIEVE
    ).to_pylist()
    return [
        (
            doc["n_words"],
            {window for fp in doc["fingerprints"] for window in iter_windows(fp)},
        )
        for doc in winnowed
    ]


@pytest.fixture(scope="module")
def kernels():
    encoder = Encoder(read_vocabulary(TOKENIZER_FILE))
    return [
        lambda texts: words.count_words(texts).to_pylist(),
        lambda texts: simhashes(texts, 4).to_pylist(),
        lambda texts: restricted_vectors(
            texts, pa.array(["a", "b", "word"])
        ).to_pylist(),
        lambda texts: [part.tolist() for part in encoder.encode(texts)],
        lambda texts: measures.measure_texts(texts, ["cd"]).to_pylist(),
        windows,
    ]


@settings(max_examples=150)
@given(TEXTS, st.integers(1, 30))
def test_results_are_independent_of_slice_size(kernels, texts, slice_bytes):
    texts = pa.array(texts, pa.string())
    unsliced_results = [kernel(texts) for kernel in kernels]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "SLICE_BYTES", slice_bytes)
        patch.setattr(measures, "LOT_WINDOWS", slice_bytes)
        assert [kernel(texts) for kernel in kernels] == unsliced_results


def test_peak_memory_does_not_scale_with_text_length(kernels, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 20_000)

    def measure_peak_bytes(n_copies):
        texts = pa.array([make_prose(1, 5000) * n_copies])
        tracemalloc.start()
        for kernel in kernels[:3]:
            kernel(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(40) < 1.5 * measure_peak_bytes(2)
