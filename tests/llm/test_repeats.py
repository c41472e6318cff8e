from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from casemill.llm.kernels.parcels import ShuffleHop, flatten_column
from casemill.llm.kernels.repeats import (
    count_first_digits,
    find_shared_digits,
    pack_texts,
    send_tied_suffixes,
)
from casemill.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    make_prose,
    positions_to_spans,
)


def brute_force_remove_repeats(rows, width):
    seen = set()
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        yield doc_id, len(data), positions_to_spans(removed), deduplicated


def test_windows_can_overlap_but_do_not_cross_documents(spark):
    result = remove_duplicate_substrings(
        make_numbered_documents(spark, "abcdab", "cdxabcdy", "aaaaaa", "bcd"), width=4
    )
    assert sorted(row_multiset(result, "*")) == [
        (0, 6, (), b"abcdab"),
        (1, 8, ((3, 7),), b"cdxy"),
        (2, 6, ((1, 6),), b"a"),
        (3, 3, (), b"bcd"),
    ]


@pytest.mark.parametrize(
    "block_bytes, hot_suffixes", [(2**22, 2**20), (3000, 2**20), (3000, 60)]
)
def test_edge_cases_match_brute_force_regardless_of_partitioning(
    spark, block_bytes, hot_suffixes
):
    line = "".join(Random(1).choices("abcdefghij", k=100))
    rows = make_edge_case_rows() + [
        (60, f"<{line}>", None),
        (61, f"[{line[1:]}]", None),
        (62, line, None),
    ]
    rows += [
        (63, make_prose(102, 60_000)[60_000:140_000], None),
        (64, "ab" * 100_000, None),
    ]
    result = remove_duplicate_substrings(
        make_documents(spark, rows), 100, block_bytes, hot_suffixes
    )
    assert row_multiset(result, "*") == Counter(brute_force_remove_repeats(rows, 100))


def make_spliced_rows(seed):
    rng, texts = Random(seed), ["ab" * 80, "a" * 150]
    for _ in range(80):
        source_texts = rng.sample(texts, 2)
        parts = [
            text[rng.randrange(60) :][: rng.randrange(200)] for text in source_texts
        ]
        texts.append("".join(rng.choices("abé", k=rng.randrange(40))).join(parts))
    return list(zip(rng.sample(range(500), len(texts)), texts, texts))


@pytest.mark.parametrize(
    "width, hot_suffixes", [(1, 10**6), (13, 50), (29, 10**6), (100, 300)]
)
def test_spliced_texts_match_brute_force(spark, width, hot_suffixes):
    rows = make_spliced_rows(width)
    result = remove_duplicate_substrings(
        make_documents(spark, rows), width, 1500, hot_suffixes
    )
    assert row_multiset(result, "*") == Counter(brute_force_remove_repeats(rows, width))


@pytest.mark.parametrize(
    "width, hot_suffixes, max_partners", [(29, 10**6, 8), (100, 300, 3)]
)
def test_multi_hop_shuffle_matches_brute_force(
    spark, monkeypatch, width, hot_suffixes, max_partners
):
    monkeypatch.setattr("casemill.llm.blocks.MAX_PARTNERS", max_partners)
    rows = make_spliced_rows(width)
    rows += [
        rows[5],
        (None, rows[9][1], None),
        (900, None, None),
        (901, make_prose(1, 300), None),
    ]
    result = remove_duplicate_substrings(
        make_documents(spark, rows), width, 1000, hot_suffixes
    )
    assert row_multiset(result, "*") == Counter(brute_force_remove_repeats(rows, width))


@pytest.mark.parametrize("width", [1, 29])
def test_segmented_long_texts_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr("casemill.llm.repeats.SEGMENT_BYTES", 1)
    texts = [text for _, text, _ in make_spliced_rows(width)]
    rows = [(n % 7 or None, "".join(texts[n::11]), None) for n in range(11)] + [
        (3, "ab", None)
    ]
    rows += [
        (9, make_prose(1, 200), None),
        (9, make_prose(1, 200), None),
        (8, None, None),
    ]
    ordered_df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    result = remove_duplicate_substrings(ordered_df, width, block_bytes=200)
    assert row_multiset(result, "*") == Counter(brute_force_remove_repeats(rows, width))


def test_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(make_numbered_documents(spark)).isEmpty()
    assert row_multiset(
        remove_duplicate_substrings(make_numbered_documents(spark, None)), "*"
    ) == {(0, 0, (), b""): 1}


def get_first_block_tied_suffixes(texts_by_block, hot_suffixes):
    blocks = []
    for block_id, texts in enumerate(texts_by_block):
        docs = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        blocks.append(
            pa.table(pack_texts(docs)).append_column("block_id", [[block_id]])
        )
    digit_counts = pa.concat_tables(
        count_first_digits(block, 100, ShuffleHop(1, 1)) for block in blocks
    )
    shared_digits = find_shared_digits(digit_counts, None, hot_suffixes)
    return send_tied_suffixes(blocks[0], shared_digits[:1], 100, ShuffleHop(16, 1))


def test_first_digit_pass_prunes_unique_text():
    assert not flatten_column(
        get_first_block_tied_suffixes(
            [[make_prose(1, 5000)], [make_prose(2, 5000)]], 10**6
        ),
        "segments",
    )


def test_boilerplate_line_does_not_skew_buckets():
    texts = [
        f"{make_prose(seed, 30)}{make_prose(0, 12)}{make_prose(seed + 1000, 30)}"
        for seed in range(1, 400)
    ]
    tied_suffixes = get_first_block_tied_suffixes(
        [texts[:200], texts[200:]], hot_suffixes=500
    )
    bucket_sizes = np.bincount(
        tied_suffixes["bucket"].to_numpy(),
        list(map(sum, tied_suffixes["counts"].to_pylist())),
    )
    assert bucket_sizes.max() < 2 * bucket_sizes.mean()
