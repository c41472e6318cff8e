"""URL filtering with allow and block rules, falling back to scores from the host link graph.

Hosts whose pages are mostly allowed or mostly blocked by the rules become seeds. Trust propagates
from allowed seeds along links (Gyöngyi, Garcia-Molina and Pedersen, 2004), because good hosts
rarely link to bad ones. Distrust propagates from blocked seeds along reversed links (Krishnan and
Raj, 2006), because a host controls its outbound links but not its inbound links. The implementation
uses only DataFrame operations.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from casemill.llm.link_graph import DAMPING, TOLERANCE, personalized_pagerank
from casemill.operators.lookups import lookup_join
from casemill.runtime import run_in_parallel, checkpoint_to_parquet

ALLOW = "allow"
BLOCK = "block"
# Threshold for flagging a host, as a fraction of one blocked seed's distrust.
MIN_DISTRUST = 0.01

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of each link not marked nofollow. Comments and scripts are matched to skip them.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a(?=\s)(?![^<>]*?\srel\s*+=[^<>=]*?\bnofollow\b)"
    r"""[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]*+))"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small collection of rules to the DataFrame that ``classify_urls`` expects."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_entries = entries.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Allow or block ``page_id, url, html`` rows using any number of ``verdict, host, path`` rules.

    The host follows the first ``://`` and is ASCII-lowercased. The path runs from the end of the
    host to any ``?`` or ``#``. The longest matching rule applies; ties prefer ``block``, then the
    longer host. If no rule matches, a page is blocked when its host's distrust exceeds both its
    trust and ``min_distrust``.

    Returns ``page_id, host, path``, the ``rule`` or null, the ``verdict``, and the host's ``trust``
    and ``distrust``. A URL that is null or lacks ``://`` has an empty host and path and is allowed.
    Null or empty ``html`` has no links, and HTML is scanned in full regardless of length. Null ids
    and duplicate rows are preserved, other columns are ignored, and empty input returns no rows. A
    null rule path is treated as empty, rules without a host are ignored, and an unknown verdict
    raises an error.
    """
    parsed_pages = checkpoint_to_parquet(
        pages.select(
            "page_id", *_parse_host_and_path("url"), _extract_linked_hosts("html")
        )
    )
    best_rules = _match_best_rules(
        parsed_pages.select("host", "path").distinct(), rules
    )
    pages_with_rules = checkpoint_to_parquet(
        lookup_join(parsed_pages.drop("targets"), best_rules, ["host", "path"], "left")
    )

    links = parsed_pages.select("host", explode("targets")).filter(col("host") != "")

    def propagate_scores(verdict: str, *edge_columns: str) -> DataFrame:
        return personalized_pagerank(
            links.toDF(*edge_columns),
            _select_seed_hosts(pages_with_rules, verdict),
            damping,
            tolerance,
        )

    trust_scores, distrust_scores = run_in_parallel(
        pages.sparkSession,
        lambda: propagate_scores(ALLOW, "source", "target").toDF("host", "trust"),
        lambda: propagate_scores(BLOCK, "target", "source").toDF("host", "distrust"),
    )
    scored_pages = lookup_join(
        pages_with_rules,
        trust_scores.join(distrust_scores, "host", "full"),
        ["host"],
        "left",
    )
    is_suspect = col("distrust") > greatest("trust", lit(min_distrust))
    verdict = coalesce("verdict", when(is_suspect, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    output_columns = ["page_id", "host", "path", "rule", verdict, "trust", "distrust"]
    return scored_pages.fillna(0.0, ["trust", "distrust"]).select(output_columns)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path(url_column: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url_column, lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _extract_linked_hosts(html_column: str) -> Column:
    hosts = array_remove(regexp_extract_all(html_column, lit(_LINK_PATTERN)), "")
    return transform(array_distinct(hosts), _lower_ascii).alias("targets")


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct host and path with a match.

    Each URL is expanded to its domain suffixes, and its path is truncated to each prefix length in
    that domain's rules. Both joins are equi-joins, regardless of how many rules a domain has.
    """
    verdict_error = raise_error(lit(f"A rule's verdict is {ALLOW} or {BLOCK}"))
    rules = rules.filter(col("host") != "").select(
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
            verdict_error
        ),
        _lower_ascii(col("host")),
        coalesce("path", lit("")),
    )
    rules = checkpoint_to_parquet(rules.toDF("verdict", "domain", "prefix").distinct())
    max_labels = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1

    depth = explode(
        sequence(lit(1), least(_count_host_labels("host"), lit(max_labels)))
    )
    domain = expr("substring_index(host, '.', -depth)")
    domains = urls.withColumn("depth", depth).withColumn("domain", domain)
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    candidates = lookup_join(domains, prefix_lengths, ["domain"]).withColumn(
        "prefix", left("path", "length")
    )
    matches = lookup_join(candidates, rules, ["domain", "prefix"])

    rule = concat("domain", "prefix").alias("rule")
    best_match = F.max(struct(length(rule), "verdict", length("domain"), rule))
    best_rules = matches.groupBy("host", "path").agg(best_match.alias("best"))
    return best_rules.select("host", "path", "best.rule", "best.verdict")


def _count_host_labels(host_column: str) -> Column:
    return regexp_count(host_column, lit(r"\.")) + 1


def _select_seed_hosts(pages_with_rules: DataFrame, verdict: str) -> DataFrame:
    """Return the hosts where the rules assign ``verdict`` to a majority of pages."""
    is_majority = 2 * count_if(col("verdict") == verdict) > count("*")
    return (
        pages_with_rules.groupBy("host")
        .agg(is_majority.alias("is_most"))
        .filter("is_most")
    )
