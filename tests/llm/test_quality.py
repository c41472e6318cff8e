import re
import string
from collections import Counter

import pytest

from casemill.llm.kernels.measures import MEASURES
from casemill.llm.quality import (
    BASE_POLICY,
    POLICIES,
    RULES,
    STANDARD_POLICY,
    Rule,
    ablations,
    build_ledger,
    filter_by_policy,
    ledger_with_rows,
)
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    make_prose,
)

CLEAN_TEXT = make_prose(1, 200)
BLOCKED_WORDS = ["idiot", "stupid", "Loser", "trash"]
# Synthetic low-quality and abusive texts, keyed by the rule each one is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(2, 49),
    "repeated_phrases": make_prose(3, 30) * 3,
    "repeated_lines": CLEAN_TEXT + "Read more\n" * 6,
    "one_word_dominates": " spam ".join(CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "$ "),
    "few_letters": CLEAN_TEXT + " ".join(map(str, range(1000, 1100))),
    "shouting": CLEAN_TEXT.upper(),
    "odd_word_length": CLEAN_TEXT.replace(" ", "andsoonandon "),
    "mostly_bullets": "\n".join(f"• {make_prose(seed, 8)}" for seed in range(20)),
    "cut_off_lines": CLEAN_TEXT.replace(".\n", "...\n"),
    "abusive": CLEAN_TEXT + "You Idiot, you stupid fool, you LOSER!",
    "too_long": make_prose(4, 100_001),
    "any_blocked_word": CLEAN_TEXT + "Take out the trash.",
}


def compute_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [index for index, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated = {start + offset for start in starts for offset in range(3)}
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_all_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = list(
        filter(None, (line.strip(" \t\v\f\r") for line in (text or "").split("\n")))
    )
    base_names = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    blocklist = {word.lower() for word in BLOCKED_WORDS}
    return dict(zip(base_names, compute_base_metrics(text))) | {
        "n_top_word": max(Counter(words).values(), default=0),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_capital_words": sum(map(str.isupper, words)),
        "n_blocked_words": sum(
            word.strip(string.punctuation).lower() in blocklist for word in words
        ),
        "n_lines": len(lines),
        "n_bullet_lines": sum(
            line[0] in "-*•‣◦" and line[1:2] in (" ", "\t") for line in lines
        ),
        "n_ellipsis_lines": sum(line.endswith(("...", "…")) for line in lines),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    docs = make_numbered_documents(spark, *LOW_QUALITY_TEXTS.values(), CLEAN_TEXT)
    return spark.createDataFrame(
        build_ledger(docs, blocked_words=BLOCKED_WORDS).toArrow()
    )


def test_metrics_match_reference_for_edge_case_documents(spark):
    rows = make_edge_case_rows() + [
        (60, "a a a a", None),
        (61, "x\n \nx\r\nx\n \n#x y\nx", None),
    ]
    rows += [(62, text, None) for text in LOW_QUALITY_TEXTS.values()]
    expected = Counter(
        (row[0], *map(compute_all_metrics(row[1]).get, MEASURES)) for row in rows
    )
    ledger = build_ledger(make_documents(spark, rows), blocked_words=BLOCKED_WORDS)
    assert row_multiset(ledger, "doc_id", *MEASURES) == expected


def test_each_rule_sets_its_failure_bit_and_clean_text_passes(ledger):
    failure_bits = dict(ledger.select("doc_id", "failure_bits").collect())
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    assert [
        rule.name for rule in RULES if not failure_bits[rule.bit] >> rule.bit & 1
    ] == []
    assert failure_bits[len(LOW_QUALITY_TEXTS)] == 0


def test_released_policy_masks_are_unchanged():
    masks = {policy.version: policy.mask for policy in POLICIES}
    assert masks == {
        "base-1": 0x3,
        "standard-1": 0x7FF,
        "standard-2": 0x3FF,
        "strict-1": 0x1FFF,
    }


def test_ablations_match_filtering_without_each_rule(ledger):
    rows, expected = ledger.collect(), Counter()
    for policy in POLICIES:
        accepted = [row for row in rows if not row.failure_bits & policy.mask]
        for rule in policy.rules:
            ablated_mask = policy.mask & ~(1 << rule.bit)
            passing = (row for row in rows if not row.failure_bits & ablated_mask)
            recovered_sizes = [row.n_words for row in passing if row not in accepted]
            n_failed = sum(row.failure_bits >> rule.bit & 1 for row in rows)
            expected[
                policy.version,
                rule.name,
                len(accepted),
                n_failed,
                len(recovered_sizes),
                sum(recovered_sizes),
            ] += 1
    assert row_multiset(ablations(ledger), "*") == expected


def test_filter_preserves_columns_and_computes_metrics_once(spark):
    def passes_base_policy(text):
        n_words, *_, n_repeat_words = compute_base_metrics(text)
        return n_words >= 50 and 2 * n_repeat_words <= n_words

    docs = make_documents(spark, make_edge_case_rows())
    filtered_df = filter_by_policy(ledger_with_rows(docs), BASE_POLICY)
    assert filtered_df.columns == docs.columns
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count("over_texts(")
        == 1
    )
    expected = Counter(
        (*row, "extra") for row in make_edge_case_rows() if passes_base_policy(row[1])
    )
    assert row_multiset(filtered_df, "doc_id", "text", "source", "n_words") == expected


def test_handles_empty_input_and_rejects_duplicate_rule_bits(spark):
    assert ablations(build_ledger(make_numbered_documents(spark))).isEmpty()
    assert filter_by_policy(
        ledger_with_rows(make_numbered_documents(spark)), STANDARD_POLICY
    ).isEmpty()
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(make_numbered_documents(spark), [*RULES, Rule(0, "again", "true")])
