from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from casemill.llm.kernels.attribution import ByteTokenizer
from casemill.llm.token_counts import (
    RANK_FILE,
    SPLIT_PATTERN,
    attribute_tokens,
    field_sections,
    line_sections,
)
from casemill.llm.vocabularies import read_vocabulary
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    make_prose,
)


@pytest.fixture(scope="module")
def other_library():
    """Reference Hugging Face tokenizer with the same vocabulary and built-in token offsets."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def brute_force_token_counts(tokenizer, sections, rule):
    bounds = list(pairwise(accumulate(map(len, sections), initial=0)))
    offsets = tokenizer.encode("".join(sections)).offsets
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in offsets:
        overlaps = [min(end, high) - max(start, low) for low, high in bounds]
        section_indices = [
            index for index, overlap in enumerate(overlaps) if overlap > 0
        ]
        section_by_rule = {
            "first": section_indices[0],
            "last": section_indices[-1],
            "majority": overlaps.index(max(overlaps)),
        }
        token_counts[section_by_rule[rule]] += 1
        crossing_counts.update(section_indices if len(section_indices) > 1 else [])
    return [
        (n, *span, token_counts[n], crossing_counts[n], len(offsets))
        for n, span in enumerate(bounds)
    ]


@pytest.mark.parametrize("rule", ["first", "last", "majority"])
def test_attribution_matches_brute_force_for_random_section_boundaries(
    spark, other_library, rule
):
    rng, rows = Random(1), []
    for doc_id in range(30):
        text = f"{make_prose(doc_id, 25)} information 漢字😀 données\n\n  international"
        boundaries = sorted(
            [0, len(text), *rng.choices(range(len(text) + 1), k=3 * doc_id)]
        )
        rows.append(
            (doc_id, [("part", text[low:high]) for low, high in pairwise(boundaries)])
        )
    docs = spark.createDataFrame(
        rows, "doc_id int, parts array<struct<kind string, body string>>"
    )
    expected = Counter(
        (doc_id, *row)
        for doc_id, sections in rows
        for row in brute_force_token_counts(
            other_library, [text for _, text in sections], rule
        )
    )
    result = attribute_tokens(docs, col("parts"), rule)
    assert row_multiset(result, *result.drop("section").columns) == expected


def test_line_token_counts_sum_to_document_totals_for_edge_cases(spark, other_library):
    rows, expected = make_edge_case_rows(), Counter()
    for doc_id, text, _ in rows:
        expected[doc_id] += len(other_library.encode(text or ""))
    lines = attribute_tokens(make_documents(spark, rows), line_sections())
    assert dict(lines.groupBy("doc_id").sum("n_tokens").collect()) == dict(expected)
    assert lines.filter("section_no = 0").count() == len(rows)


@pytest.mark.parametrize(
    "rule, counts", [("first", [1, 1, 0]), ("majority", [1, 0, 1])]
)
def test_attributes_tokens_to_fields_and_separator(spark, rule, counts):
    docs = make_documents(spark, [(1, "world", "Hello"), (2, None, None)])
    result = attribute_tokens(
        docs, field_sections("source", "text", separator=" "), rule
    )
    rows = sorted(row_multiset(result, "doc_id", "section_no", "section", "n_tokens"))
    assert [row[2] for row in rows] == ["source", "separator", "text"] * 2
    assert [row[3] for row in rows] == [*counts, 0, 1, 0]


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert attribute_tokens(make_numbered_documents(spark), line_sections()).isEmpty()
    with pytest.raises(ValueError, match="majority"):
        attribute_tokens(make_numbered_documents(spark), line_sections(), "nearest")


def test_tokens_cover_invalid_utf8_and_long_whitespace_runs():
    tokenizer = ByteTokenizer(read_vocabulary(RANK_FILE), SPLIT_PATTERN)
    for text in (b"broken on purpose \xff\xc3 \xe6\xbc", b" " * 1_200_000 + b"end"):
        assert tokenizer.token_sizes(text).sum() == len(text)


@pytest.mark.parametrize("space", ["\n", " ", "\u2003\n"])
def test_long_whitespace_runs_match_full_text_tokenization(other_library, space):
    tokenizer = ByteTokenizer(read_vocabulary(RANK_FILE), SPLIT_PATTERN)
    run = space * (600_001 // len(space.encode()))
    text = f"x {run}y{run[:100_002]}\x1c {run[:100_003]}"
    expected = [len(token) for token in other_library.encode(text).tokens]
    assert tokenizer.token_sizes(text.encode()).tolist() == expected
