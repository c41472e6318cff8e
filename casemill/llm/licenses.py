"""Detect licenses by sentence matching (German, Manabe and Inoue, 2010).

A document's legal sentences are normalized and mapped to the IDs of known license sentences.
Ordered rules are then matched against that short ID sequence. This ignores line wrapping, comment
markers and copyright holder names while distinguishing licenses that differ by a single clause.
Non-legal sentences appear as gaps in the sequence, and negated statements have a dedicated ID.

Everything is implemented as per-row column expressions.
"""

import operator
import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from casemill.functions.nested import let_binding
from casemill.llm.documents import doc_id
from casemill.llm.license_rules import (
    CUES,
    NEGATION,
    LEGAL_WORDING,
    PREAMBLE,
    RULES,
    SENTENCES,
    STATEMENTS,
    TERMS,
    LicenseRule,
)
from casemill.runtime import evaluate_once

# Sentence IDs for unrecognized legal wording, negated statements and non-legal sentences.
UNKNOWN = "UNKNOWN"
DENIED = "DENIED"
GAP = "GAP"

# Split sentences at terminal punctuation (except "v." for "version"), at lines containing only
# comment markers, and before lines that start like a license notice.
SENTENCE_END = (
    r"""[.!?](?<!\b[Vv]\.)["')\]]*+\s"""
    r"|\n[ \t\r*#/;=-]*+(?:\n|(?=Licen[sc]ed? ?[u:]|Released under|SPDX-|This \w+ is ))"
)
# Numbers and single words between license clauses do not count as sentences.
TWO_WORDS = r"\p{L}{2}[^\p{L}]++\p{L}{2}|[^\x00-\x7f]{8}"
# Regex replacements, applied in order, that normalize a lowercase sentence.
NORMALIZATION = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r"(?:\bversion +|\bv *|(?<=gpl)v?)(?=\d)", " "),
    (" {2,}", " "),
    (r"(?<= \d)(?= |$)(?! clause)", ".0"),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = CUES,
    negatable_ids: Collection[str] = tuple(STATEMENTS),
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``terms`` and ``sentence_ids`` for each row of ``docs``.

    ``licenses`` lists distinct licenses in order of appearance, by SPDX identifier where available.
    ``terms`` is the most restrictive of their ``TERMS``. It is ``unknown`` if the text has legal
    sentences but no recognized license, or has a negated statement and no license at least as
    restrictive as copyleft. It is ``none`` if there are no legal sentences, as for null and empty
    texts.

    Each row is scanned in full and independently, with no shuffle. Null IDs and duplicate rows are
    preserved, and empty input returns no rows.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))

    def classify_sentence(sentence: Column) -> Column:
        legal_ids = let_binding(
            _normalize(sentence),
            lambda s: _identify_sentences(s, sentence_patterns, negatable_ids),
        )
        gap_id = when(sentence.rlike(TWO_WORDS), f"{GAP} ")
        return coalesce(when(has_keyword(sentence), legal_ids), gap_id)

    sentence_ids = transform(
        transform(split("text", SENTENCE_END), lower), classify_sentence
    )
    sequence = when(
        let_binding(lower("text"), has_keyword), array_join(sentence_ids, "")
    )
    collapsed = regexp_replace(sequence, f"(?:{GAP} )++", f"{GAP} ")
    trimmed = regexp_replace(collapsed, f"^{GAP} |{GAP} $", "")
    classified = evaluate_once(
        docs.select(doc_id(), "text"), "ids", coalesce(trimmed, lit(""))
    )

    has_ids = col("ids") != ""
    matched = col("matched")
    rule_matches = when(has_ids, _apply_rules(col("ids"), rules)).otherwise("")
    terms_cases = [when(matched.contains(f"={terms} "), terms) for terms in TERMS]
    terms_cases.insert(
        TERMS.index("copyleft"), when(matched.contains(f" {DENIED} "), "unknown")
    )
    return evaluate_once(classified.drop("text"), "matched", rule_matches).select(
        "doc_id",
        array_distinct(regexp_extract_all(matched, lit(r" (\S+)="))).alias("licenses"),
        coalesce(*terms_cases[::-1], when(has_ids, "unknown").otherwise("none")).alias(
            "terms"
        ),
        regexp_extract_all("ids", lit(r"\S+"), 0).alias("sentence_ids"),
    )


def _normalize(sentence: Column) -> Column:
    for pattern, replacement in NORMALIZATION:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _identify_sentences(
    sentence: Column, patterns: Mapping[str, str], negatable_ids: Collection[str]
) -> Column:
    """Return the matching sentence IDs in order, each followed by a space, or null if none match.

    Missing punctuation can merge sentences, so one input may match several patterns.
    """

    def match_pattern(name: str, pattern: str) -> Column:
        identifier = lit(name)
        start = regexp_instr(sentence, lit(pattern))
        if re.search(r"(?<!\\)\((?!\?)", pattern):
            version = regexp_extract(sentence, pattern, 1)
            identifier = rtrim(concat(lit(f"{name}-"), version), lit("-"))
        end = start + length(regexp_extract(sentence, pattern, 0)) - 1
        if name in negatable_ids:
            identifier = when(left(sentence, end).rlike(NEGATION), DENIED).otherwise(
                identifier
            )
        return when(
            sentence.rlike(pattern), struct(end.alias("end"), identifier.alias("id"))
        )

    def format_ids(ids: Column) -> Column:
        joined_ids = when(size(ids) > 0, concat(array_join(ids, " "), lit(" ")))
        return joined_ids.when(sentence.rlike(LEGAL_WORDING), f"{UNKNOWN} ")

    matches = F.filter(
        array(*(match_pattern(*entry) for entry in patterns.items())), isnotnull
    )
    return let_binding(sort_array(matches)["id"], format_ids)


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's matches in the ID sequence with ``license=terms``."""
    sequence = concat(lit(" "), sequence)
    for rule in rules:
        replacement = f"{rule.license.replace('#', '$1')}={rule.terms} "
        sequence = regexp_replace(
            sequence, f"(?<= )(?:{PREAMBLE} )*{_rule_pattern(rule)}", replacement
        )
    return sequence


def _rule_pattern(rule: LicenseRule) -> str:
    """Build a regex that matches the rule's sequence of sentence IDs.

    Gaps are allowed between a license's sentences because headings and periods in names create
    them. No gap is allowed after an "all rights reserved" notice.
    """
    tokens, pattern, gap = rule.sentences.replace("#", r"([\d.]+)").split(), "", ""
    for token, next_token in zip(tokens, [*tokens[1:], None], strict=True):
        if token == "...":
            pattern += rf"(?:(?!{next_token} |ALL_RIGHTS |\w+_TITLE)[^ =]+ )*+"
        elif token.endswith("?"):
            pattern += f"(?:{token[:-1]} )?"
        else:
            pattern = f"{pattern}{gap}{token} "
            gap = f"(?:{GAP} )?"
    return pattern
