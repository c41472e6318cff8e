import zipfile
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemill.llm.kernels import encoding, shards
from casemill.llm.kernels.encoding import Encoder
from casemill.llm.kernels.grammar import MIN_USES, compress, expand
from casemill.llm.kernels.shards import build_shard, decode_documents, decode_span
from casemill.llm.token_shards import (
    TOKENIZER_FILE,
    read_catalogue,
    read_documents,
    read_span,
    write_shards,
)
from casemill.llm.vocabularies import read_vocabulary
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    make_prose,
)
from tests.support import measure_io_bytes

RNG = np.random.default_rng(7)
SEQUENCES = {
    "one id": [5],
    "one long run": [0] * 5001,
    "short runs": np.repeat(RNG.integers(0, 3, 900), RNG.integers(1, 7, 900)),
    "no repeats": np.arange(3000),
    "a repeated passage": np.tile(RNG.integers(0, 49_408, 700), 30),
    "more rules than 16 bits hold": np.append(RNG.zipf(1.2, 400_000) % 500, 63_000),
    "wide ids": RNG.zipf(1.5, 20_000) % 50 * 80_000_000,
}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_buffer(read_vocabulary(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "out"
    write_shards(
        make_documents(spark, make_edge_case_rows()), str(path), shard_bytes=5000
    )
    return path


@pytest.mark.parametrize("name", SEQUENCES)
def test_grammar_round_trips_arbitrary_spans(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    grammar = compress(ids)
    for start, end in [(0, len(ids)), *np.sort(RNG.integers(0, len(ids) + 1, (25, 2)))]:
        assert np.array_equal(expand(grammar, start, end), ids[start:end])


@pytest.mark.parametrize("name", SEQUENCES)
def test_compression_replaces_all_frequent_pairs(name):
    symbols = compress(np.array(SEQUENCES[name], np.uint32)).symbols.tolist()
    pair_counts = Counter((a, b) for a, b in pairwise(symbols) if a != b)
    for symbol, run in groupby(symbols):
        pair_counts[symbol, symbol] += len(list(run)) // 2
    assert max(pair_counts.values()) < MIN_USES


@pytest.mark.parametrize("name", SEQUENCES)
def test_multi_grammar_shard_is_lossless(name, monkeypatch):
    ids = np.array(SEQUENCES[name], "<u4")
    monkeypatch.setattr(shards, "GRAMMAR_TOKENS", len(ids) // 3 + 1)
    content = pa.py_buffer(
        build_shard(pa.array([7]), ids, np.array([len(ids)]))["content"]
    )
    assert next(decode_documents(content, 0))["ids"].to_pylist() == [ids.tobytes()]
    assert (
        decode_span(content, len(ids) // 4, len(ids) - 1)
        == ids[len(ids) // 4 : -1].tobytes()
    )


def test_nested_rules_compress_repetitive_ids():
    grammar = compress(np.array(SEQUENCES["a repeated passage"], np.uint32))
    assert grammar.rule_lengths.max() >= 700
    assert grammar.symbols.size + grammar.rules.size < 1600
    assert compress(np.array([3, 4, 9, 3, 4, 8] * 5, np.uint32)).rules[0].tolist() == [
        3,
        4,
    ]


@settings(max_examples=300)
@given(st.lists(st.text("aBsJ'.,!-*/)1é́̌İΣßяʰ \n \x1c漢") | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.by_word
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_character_encoding_matches_tokenizer_before_and_after_cache_eviction(
    tokenizer, encoder, monkeypatch
):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 10)
    text = " ".join(f"a{char} {char}a {char * 2}." for char in map(chr, range(0x600)))
    for _ in range(2):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_whitespace_sensitive_tokenizer_uses_full_text_encoding():
    tokenizer_json = read_vocabulary("byte_bpe_50k.json")
    text = make_prose(1, 100)
    encoder = Encoder(tokenizer_json)
    assert not encoder.by_word
    expected = Tokenizer.from_buffer(tokenizer_json).encode(text).ids
    assert encoder.encode(pa.array([text, None]))[0].tolist() == expected


def test_edge_case_documents_round_trip_in_id_order(spark, tokenizer, folder):
    rows = read_documents(spark, str(folder)).orderBy("start").collect()
    actual = Counter((row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in rows)
    assert actual == Counter(
        (row[0], *tokenizer.encode(row[1] or "").ids, 1)
        for row in make_edge_case_rows()
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert read_catalogue(spark, str(folder)).count() > 5


def test_reads_span_across_shards(spark, folder):
    def concat_token_bytes(df):
        return b"".join(row.ids for row in df.orderBy("start").collect())

    stream = concat_token_bytes(read_documents(spark, str(folder)))
    for start, end in [(3000, 5000), (7, 8), (9, 9), (len(stream) // 4 - 4000, 10**9)]:
        assert (
            concat_token_bytes(read_span(spark, str(folder), start, end))
            == stream[4 * start : 4 * end]
        )


def test_corrupted_shard_fails_crc_check(folder):
    contents = pq.read_table(folder / "shards")["content"].to_pylist()
    # Flip one bit to simulate corruption.
    corrupted = bytearray(max(contents, key=len))
    corrupted[len(corrupted) // 2] ^= 1
    with pytest.raises(zipfile.BadZipFile, match="CRC"):
        list(decode_documents(pa.py_buffer(corrupted), 0))


def test_writes_one_file_per_task_and_prunes_shards_on_span_read(spark, tmp_path):
    docs = make_numbered_documents(
        spark, *(make_prose(seed, 20_000) for seed in range(48))
    )
    write_shards(docs, str(tmp_path), shard_bytes=1)
    file_sizes = [file.stat().st_size for file in tmp_path.glob("shards/part-*")]
    assert len(file_sizes) == 4 and read_catalogue(spark, str(tmp_path)).count() == 48
    span = read_span(spark, str(tmp_path), 200_000, 200_010)
    assert measure_io_bytes(spark, span.collect)[0] < min(file_sizes) / 2


def test_empty_input(spark, tmp_path):
    write_shards(make_numbered_documents(spark), str(tmp_path / "out"))
    assert read_documents(spark, str(tmp_path / "out")).isEmpty()
