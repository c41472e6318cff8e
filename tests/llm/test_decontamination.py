import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from casemill.llm.decontamination import (
    drop_contaminated,
    find_benchmark_spans,
    match_windows,
)
from casemill.llm.kernels.winnowing import WindowShape, item_fingerprints
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    make_prose,
    positions_to_spans,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids")


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window=10):
    window_index = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - window, 0) + bool(item_words)):
            window_index.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text, _ in rows:
        doc_words = words(text)
        hits = set()
        item_ids = set()
        for size in set(map(len, window_index)):
            for start in range(len(doc_words) - size + 1):
                if ids := window_index.get(tuple(doc_words[start : start + size])):
                    hits.update(range(start, start + size))
                    item_ids |= ids - {None}
        yield doc_id, len(doc_words), len(hits), positions_to_spans(hits), tuple(
            sorted(item_ids)
        )


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_matches_ten_word_overlap_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = make_numbered_documents(
        spark, f"x y {item[4:].upper().replace(' ', ', ')}! z", item[8:], "a Short one"
    )
    result = find_benchmark_spans(
        docs, make_benchmark(spark, [(7, item), (8, "short ONE")])
    )
    assert sorted(row_multiset(result, *COLUMNS)) == [
        (0, 13, 10, ((2, 12),), (7,)),
        (1, 9, 0, (), ()),
        (2, 3, 2, ((1, 3),), (8,)),
    ]


@pytest.mark.parametrize("window, gram", [(10, 5), (10, 1), (6, 6)])
def test_finds_all_windows_despite_hash_ties(spark, window, gram):
    rng = Random(window + gram)

    def make_text(n_words):
        # The two long words differ only in the middle, so that their hashes collide.
        choices = ["a", "a", "12345678x12345678", "12345678y12345678"]
        return " ".join(rng.choices(choices, k=n_words))

    rows = [(doc_id, make_text(rng.randrange(80)), "a") for doc_id in range(80)]
    items = [(item_id, make_text(rng.randrange(5, 30))) for item_id in range(25)]
    result = find_benchmark_spans(
        make_documents(spark, rows), make_benchmark(spark, items), window, gram
    )
    assert row_multiset(result, *COLUMNS) == Counter(
        brute_force_contamination(rows, items, window)
    )


def test_edge_case_documents_and_items_match_brute_force(spark, either_size):
    rows = make_edge_case_rows()
    items = [
        (1, make_prose(100, 30)),
        (1, make_prose(103, 12)),
        (2, None),
        (3, "!?"),
        (4, "漢字 😀😀"),
    ]
    items += [
        (None, make_prose(105, 20)),
        (5, make_prose(102, 60_000)[-200:]),
        (6, "eggs spam and " * 9),
    ] * 2
    docs = make_documents(spark, rows)
    expected = list(brute_force_contamination(rows, items))
    assert row_multiset(
        find_benchmark_spans(docs, make_benchmark(spark, items)), *COLUMNS
    ) == Counter(expected)

    clean_docs = drop_contaminated(docs, make_benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    uncontaminated_rows = [
        row for row, overlap in zip(rows, expected) if not overlap[2]
    ]
    assert row_multiset(clean_docs, "doc_id", "text", "source") == Counter(
        uncontaminated_rows
    )


def test_shared_boilerplate_does_not_multiply_hits(spark):
    line = "Read the following passage with care and then answer the question below it"
    rows = [
        (n, f"{make_prose(n, 9)} {line} {make_prose(n % 20, 5)}", "a")
        for n in range(60)
    ]
    items = [
        (n, f"{line} {make_prose(n if n < 10 else -n - 99, 20)}") for n in range(2000)
    ]
    docs = make_documents(spark, rows)
    n_hits_small, n_hits_large = (
        match_windows(docs, make_benchmark(spark, items[:n])).hits.count()
        for n in (10, 2000)
    )
    assert n_hits_large < 1.2 * n_hits_small
    result = find_benchmark_spans(docs, make_benchmark(spark, items))
    assert row_multiset(result, *COLUMNS) == Counter(
        brute_force_contamination(rows, items)
    )


def test_empty_tables(spark):
    assert find_benchmark_spans(
        make_numbered_documents(spark), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    result = find_benchmark_spans(
        make_numbered_documents(spark, "a b", None), make_benchmark(spark, [])
    )
    assert sorted(row_multiset(result, *COLUMNS)) == [
        (0, 2, 0, (), ()),
        (1, 0, 0, (), ()),
    ]


def test_winnowing_selects_about_two_in_seven_ngrams():
    winnowed = item_fingerprints(pa.array([make_prose(1, 7000)]), WindowShape(10, 5))
    assert 1800 < len(winnowed[0]["fingerprints"]) < 2200
