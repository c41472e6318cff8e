"""Preprocess text into ordered term lists for topic models.

Spark has no hash lookup for array elements, and exploding, joining and regrouping would shuffle
every token in the corpus. Word lists within the broadcast limit are therefore applied to each row's
``terms`` with an Arrow UDF. Larger lists fall back to a join, which gives the same result.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from casemill.functions.text import tokenize
from casemill.kernels.word_lists import drop_words, replace_words
from casemill.operators.lookups import collect_if_small
from casemill.runtime import limit_arrow_batch_size, run_in_parallel

MIN_TERM_LENGTH = 3

# Regular English plural rules, mapping each inflected suffix to its base form suffix.
NOUN_SUFFIXES = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

# Transforms the ``terms`` column of a DataFrame whose other columns form a unique key.
TermTransform = Callable[[DataFrame], DataFrame]


def build_lemma_lookup(lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Build a ``token, lemma`` lookup table of every possible token that differs from its lemma.

    The lemma is the shortest lexicon entry among the token and its listed exceptions or, if it has
    none, its suffix rewrites. The rules are applied to the lexicon in reverse, so the table's
    contents and size are independent of the corpus.
    """
    lemma = col("lemma")
    token = col("token")
    base_suffix = col("base")
    # The identity rule makes every lexicon entry a candidate lemma for itself.
    rules = from_json(lit(json.dumps({"": ""} | NOUN_SUFFIXES)), "map<string, string>")
    inflected = concat(left(lemma, length(lemma) - length(base_suffix)), "ending")
    regular = (
        lexicon.select(lemma, explode(rules).alias("ending", "base"))
        .filter(lemma.endswith(base_suffix))
        .select(inflected.alias("token"), lemma, lit(False).alias("listed"))
    )
    # Exceptions bypass the suffix rules even if none of their lemmas are in the lexicon.
    lexicon_lemma = when(lemma.isin(lexicon.select(lemma)), lemma)
    irregular = exceptions.select("form", lexicon_lemma, lit(True))

    candidate = when(lemma.isNotNull(), struct(length(lemma), lemma != token, lemma))
    best_irregular = F.min(when(col("listed") | (lemma == token), candidate))
    best_candidate = when(bool_or("listed"), best_irregular).otherwise(F.min(candidate))
    lemmas = (
        regular.union(irregular)
        .groupBy(token)
        .agg(best_candidate["lemma"].alias("lemma"))
    )
    return lemmas.filter(lemma != token)


def make_term_replacer(lookup: DataFrame, default: int | None = None) -> TermTransform:
    """Return a transform that maps terms from the first column of ``lookup`` to its second.

    Keys must be unique. Unmatched terms become ``default``, or are unchanged if it is None.
    """
    lookup = lookup.toDF("term", "replacement")
    collected = collect_if_small(lookup)
    if collected is None:
        fallback = col("term") if default is None else lit(default)
        return _JoinTermRewriter(lookup, coalesce("replacement", fallback))

    limit_arrow_batch_size(lookup.sparkSession)
    broadcast_lookup = lookup.sparkSession.sparkContext.broadcast(
        collected.combine_chunks()
    )

    @arrow_udf(ArrayType(lookup.schema["replacement"].dataType))
    def replace_terms(terms: pa.Array) -> pa.Array:
        return replace_words(terms, broadcast_lookup.value, default)

    return lambda rows: rows.withColumn("terms", replace_terms("terms"))


def make_term_filter(
    stop_terms: DataFrame, min_length: int = MIN_TERM_LENGTH
) -> TermTransform:
    """Return a transform that drops terms in ``stop_terms.word`` or shorter than ``min_length``.

    Order and duplicates are preserved.
    """
    stop_words = stop_terms.select(col("word").alias("term"))
    collected = collect_if_small(stop_words)
    if collected is None:
        is_valid = col("stopped").isNull() & (length("term") >= min_length)
        lookup = stop_words.distinct().withColumn("stopped", lit(True))
        return _JoinTermRewriter(lookup, when(is_valid, col("term")))

    limit_arrow_batch_size(stop_terms.sparkSession)
    broadcast_stop_words = stop_terms.sparkSession.sparkContext.broadcast(
        collected["term"].combine_chunks()
    )

    @arrow_udf("array<string>")
    def filter_terms(terms: pa.Array) -> pa.Array:
        return drop_words(terms, broadcast_stop_words.value, min_length)

    return lambda rows: rows.withColumn("terms", filter_terms("terms"))


class Preprocessor:
    """Tokenizes, lemmatizes and filters texts. The word lists are prepared once and reused."""

    def __init__(self, stop_terms: DataFrame, lemma_lookup: DataFrame | None = None):
        """Pass ``lemma_lookup`` from ``build_lemma_lookup``, or None to skip lemmatization."""
        builders = [lambda: make_term_filter(stop_terms)]
        if lemma_lookup is not None:
            builders.insert(0, lambda: make_term_replacer(lemma_lookup))
        self._steps = run_in_parallel(stop_terms.sparkSession, *builders)

    @property
    def stays_in_rows(self) -> bool:
        """Whether all steps avoid joins and can therefore run directly on a streaming DataFrame."""
        return not any(isinstance(step, _JoinTermRewriter) for step in self._steps)

    def term_lists(self, rows: DataFrame, text_col: str, *key_cols: str) -> DataFrame:
        """Return ``key_cols``, which must form a unique key, and the ``terms`` of ``text_col``."""
        terms_df = rows.select(*key_cols, tokenize(text_col).alias("terms"))
        for step in self._steps:
            terms_df = step(terms_df)
        return terms_df


class _JoinTermRewriter(NamedTuple):
    """Joins each ``term`` to ``table`` and replaces it with ``rewritten``, dropping nulls."""

    table: DataFrame
    rewritten: Column

    def __call__(self, rows: DataFrame) -> DataFrame:
        table, rewritten = self
        key_cols = [name for name in rows.columns if name != "terms"]
        exploded = rows.select(
            *key_cols, posexplode_outer("terms").alias("_pos", "term")
        )
        joined = exploded.join(table, "term", "left")
        is_valid = col("term").isNotNull() & rewritten.isNotNull()
        indexed_terms = collect_list(
            when(is_valid, struct("_pos", rewritten.alias("term")))
        )
        terms_df = joined.groupBy(key_cols).agg(
            sort_array(indexed_terms)["term"].alias("terms")
        )
        return terms_df.select(rows.columns)
