"""Tests for column expressions. All malformed JSON in this module is synthetic."""

import json
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DataType, StructType

from casemill.functions.nested import stringify
from casemill.functions.responses import parse_response
from casemill.functions.scores import summary_entry
from casemill.functions.text import (
    has_min_words,
    leading_year,
    strip_tags,
    tokenize,
    word_count,
)
from casemill.settings import ModelSpec
from tests.support import evaluate, collect_sorted_tuples


def table_strategy(value_strategy):
    return st.lists(value_strategy, min_size=60, max_size=60)


TEXTS = st.text("aZ_9²½ßİΣάЖ法𝐚🙂́ ­'-. \n<>$\\", max_size=25)


@given(table_strategy(TEXTS))
def test_tokenize_extracts_lowercase_words(spark, texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert evaluate(spark, tokenize("value"), texts) == expected


def test_tokenize_returns_empty_array_for_null(spark):
    assert evaluate(spark, tokenize("value"), [None]) == [[]]


@given(table_strategy(TEXTS), st.integers(0, 4))
def test_word_count_and_has_min_words_match_python_regex(spark, texts, min_words):
    counts = [len(re.findall(r"\w+", text)) for text in texts]
    assert evaluate(spark, word_count("value"), texts) == counts
    assert evaluate(spark, has_min_words("value", min_words), texts) == [
        n >= min_words for n in counts
    ]


@given(table_strategy(TEXTS))
def test_strip_tags_matches_non_greedily_across_lines(spark, texts):
    expected = [re.sub("(?s)<.*?>", "", text) for text in texts]
    assert evaluate(spark, strip_tags("value"), texts) == expected


def test_strip_tags_handles_many_unclosed_brackets(spark):
    text = "a < b " * 300_000
    assert evaluate(spark, strip_tags("value"), ["<p>" + text]) == [text]


def test_leading_year_requires_four_leading_ascii_digits(spark):
    dates = [
        "1999",
        "2001-05-06; 2003-01-01",
        "05/06/2001",
        " 2001",
        "NA",
        "",
        None,
        "٢٠٠١",
    ]
    assert evaluate(spark, leading_year("value"), dates) == [1999, 2001, *[None] * 6]


@st.composite
def damaged_bodies(draw):
    body = json.dumps({"id": [1, {"html": "x"}], "html": draw(TEXTS), "n": -1.5})
    start = draw(st.integers(0, len(body)) | st.just(len(body)))
    replacement = draw(st.text('{}[]",:\\ \n1x', max_size=3))
    return (
        body[:start]
        + replacement
        + body[start + draw(st.sampled_from([0, 0, 1, 2, 999])) :]
    )


@given(table_strategy(damaged_bodies()))
def test_parse_response_accepts_only_a_single_json_object(spark, bodies):
    def parse_strict(body):
        try:
            parsed = json.loads(body)
        except ValueError:
            return None
        if not isinstance(parsed, dict):
            return None
        # UTF-8 cannot encode a lone surrogate, so it is replaced with a question mark.
        return {
            "html": parsed.get("html")
            and parsed["html"].encode(errors="replace").decode()
        }

    bodies = [
        *bodies,
        '{},{"_seal":"1"}]}',
        '{}],"other":[{}',
        '{"html":"a"},',
        '{"html":"a",}',
    ]
    assert evaluate(spark, parse_response("value", ["html"]), bodies) == [
        *map(parse_strict, bodies)
    ]


@pytest.mark.parametrize(
    ("kind", "value", "expected"),
    [
        ("bigint", 2**62 + 1, "4611686018427387905"),
        ("boolean", False, "FALSE"),
        ("array<string>", ["a", "", None, "a"], "a, , a"),
        ("array<string>", [""], ""),
        ("array<array<int>>", [[], None, [None]], None),
        ("map<string, array<int>>", [("x", [1, 2]), ("y", None)], "1, 2"),
        (
            "struct<n int, `a.b` array<string>, ok boolean>",
            {"n": 1, "a.b": ["x", "y"], "ok": True},
            "1, x, y, TRUE",
        ),
    ],
)
def test_stringify_flattens_nested_values(spark, kind, value, expected):
    flattened = stringify(col("value"), DataType.fromDDL(kind))
    assert evaluate(spark, flattened, [value, None], kind) == [expected, None]


def test_stringify_returns_null_for_empty_struct(spark):
    assert evaluate(spark, stringify(struct(), StructType()), ["any"]) == [None]


def test_summary_entry_matches_python_float_formatting(spark):
    scores = [n / 1000 for n in range(1001)] + [n / 64 for n in range(65)]
    entries = evaluate(
        spark, summary_entry(lit(7), col("value"), lit("a")), scores, "double"
    )
    assert entries == [f"#7 ({score:.2f}): a" for score in scores]


def test_model_spec_resolves_priors_per_topic():
    spec = ModelSpec(4, "asymmetric", "symmetric")
    assert spec.alpha_values == pytest.approx([30 / 77, 20 / 77, 15 / 77, 12 / 77])
    assert (spec.beta_value, spec.label) == (0.25, "K4_alphaasymmetric_betasymmetric")


@pytest.mark.parametrize(
    "point", [(0, 1, 1), (2, 0, 1), (2, 1, "asymmetric"), (2, "nan", 1)]
)
def test_model_spec_rejects_invalid_hyperparameters(point):
    with pytest.raises(ValueError):
        ModelSpec(*point)
