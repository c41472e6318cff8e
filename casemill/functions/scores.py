"""Row-level expressions that aggregate a case's topic scores into ranked topic clusters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    format_number,
    format_string,
    get,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

from casemill.functions.nested import let_binding

# Computed scores that match to this many decimal places are treated as ties.
TIE_DECIMALS = 9


def tie_key(score: Column | str, decimals: int = TIE_DECIMALS) -> Column:
    """Return a rounded sort key that ignores floating-point error caused by summation order."""
    value = col(score) if isinstance(score, str) else score
    return rint(value * 10.0**decimals)


def cluster_scores(topic_scores: Column | str, clusters: Column | str) -> Column:
    """Sum topic scores by cluster and normalize them to sum to 1, unless all are 0.

    ``clusters`` is an array of ``(cluster_id, topic_ids)``. Returns an array of
    ``(cluster_id, score)``, omitting clusters with no scored topics.
    """

    def add_topic_score(acc: Column, topic_id: Column) -> Column:
        score = get(topic_scores, topic_id)
        return coalesce(acc + score, acc, score)

    def sum_cluster(cluster: Column) -> Column:
        total = aggregate(
            cluster["topic_ids"], lit(None).cast("double"), add_topic_score
        )
        return _score_struct(cluster["cluster_id"], total)

    def normalize(sums: Column) -> Column:
        def divide_by(total: Column) -> Column:
            divisor = when(total == 0, 1.0).otherwise(total)
            return transform(
                sums, lambda x: _score_struct(x["cluster_id"], x["score"] / divisor)
            )

        return aggregate(sums, lit(0.0), lambda acc, x: acc + x["score"], divide_by)

    sums = F.filter(transform(clusters, sum_cluster), lambda x: x["score"].isNotNull())
    return let_binding(sums, normalize)


def sort_by_score_desc(scores: Column | str, tie_decimals: int | None = None) -> Column:
    """Sort an array of ``(cluster_id, score)`` by descending score, then ascending cluster ID."""

    def add_sort_key(entry: Column) -> Column:
        score = (
            entry["score"]
            if tie_decimals is None
            else tie_key(entry["score"], tie_decimals)
        )
        return struct((-score).alias("place"), entry.alias("entry"))

    return sort_array(transform(scores, add_sort_key))["entry"]


def summary_entry(cluster_id: Column, score: Column, terms: Column) -> Column:
    """Format a cluster for a case summary, such as ``#7 (0.42): song, music``.

    ``format_number`` applies half-even rounding to the exact binary value; ``format_string``
    doesn't.
    """
    return format_string("#%s (%s): %s", cluster_id, format_number(score, 2), terms)


def _score_struct(cluster_id: Column, score: Column) -> Column:
    return struct(cluster_id.alias("cluster_id"), score.alias("score"))
