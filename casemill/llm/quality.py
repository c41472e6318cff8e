"""Document quality rules, with results stored in a ledger of failure bitmasks.

A single pass over the texts computes all metrics and sets one bit per failed rule. A policy is a
versioned mask over those bits, so applying a different policy or measuring each rule's impact only
requires the ledger, without rescanning the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from casemill.llm.documents import doc_id, map_texts
from casemill.llm.kernels.measures import MEASURES, measure_texts


@dataclass(frozen=True)
class Rule:
    """A quality rule, where ``fails`` is a SQL predicate over ``MEASURES``.

    Persisted ledgers depend on ``bit``, so its meaning must not change.
    """

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A set of rules used to reject documents. A released ``version`` must not be modified."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def passes(self) -> Column:
        """Return a predicate matching ledger rows that pass every rule in this policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "repeated_lines", "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(3, "one_word_dominates", "n_top_word > 1 AND 100 * n_top_word > 30 * n_words"),
    Rule(4, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(5, "few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule(6, "shouting", "100 * n_capital_words > 30 * n_words"),
    Rule(7, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(8, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "abusive", "n_blocked_words > 1 AND 100 * n_blocked_words > n_words"),
    Rule(11, "too_long", "n_words > 100000"),
    Rule(12, "any_blocked_word", "n_blocked_words > 0"),
)

BASE_POLICY = Policy("base-1", RULES[:2])
STANDARD_POLICY = Policy("standard-2", RULES[:10])
# These policies also use a blocklist, which the caller supplies for the corpus's languages.
LISTING_POLICY = Policy("standard-1", RULES[:11])
STRICT_POLICY = Policy("strict-1", RULES[:13])
POLICIES = (BASE_POLICY, STANDARD_POLICY, LISTING_POLICY, STRICT_POLICY)


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, all ``MEASURES`` and ``failure_bits`` for each row of ``docs``.

    Each row is evaluated independently and in full, with no shuffle, so null ids and duplicate rows
    are preserved. Null and empty texts score 0 on every metric and fail as too short. Empty input
    returns no rows.
    """
    return ledger_with_rows(docs, rules, blocked_words).drop("row")


def ledger_with_rows(
    docs: DataFrame, rules: Sequence[Rule] = RULES, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Return the ``build_ledger`` columns plus the original document as a ``row`` struct."""
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    blocklist = [word.lower() for word in blocked_words]
    fields = ", ".join(f"{name} bigint" for name in MEASURES)
    measures = map_texts(
        lambda texts: measure_texts(texts, blocklist), f"struct<{fields}>"
    )
    doc_measures = docs.select(
        doc_id(), measures.alias("measures"), struct("*").alias("row")
    )
    failures = (when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules)
    failure_bits = sum(failures, lit(0).cast("bigint"))
    return doc_measures.select("doc_id", "measures.*", "row").withColumn(
        "failure_bits", failure_bits
    )


def filter_by_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the original documents in a ``ledger_with_rows`` result that pass ``policy``."""
    return ledger.filter(policy.passes()).select("row.*")


def ablations(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """Report rejections and the effect of removing the rule, for each ``policy`` and ``rule``.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` counts those that fail only
    that rule within the policy, and ``words_regained`` is their total word count. ``n_kept`` counts
    the documents that pass the full policy. An empty ledger returns no rows.
    """
    failure_patterns = ledger.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("bigint").alias("bit"),
            col("failure_bits").bitwiseAND(policy.mask).alias("failed"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failed_bits = col("failed")
    rule_bit = col("bit")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        failure_patterns.select("docs", "words", inline(array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("docs", failed_bits == 0).alias("n_kept"),
            sum_if("docs", failed_bits.bitwiseAND(rule_bit) != 0).alias("n_failed"),
            sum_if("docs", failed_bits == rule_bit).alias("n_regained"),
            sum_if("words", failed_bits == rule_bit).alias("words_regained"),
        )
    )
