"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Document sampling rates minimize the word-weighted relative entropy to the original corpus, subject
to two sets of constraints. Each source must supply its target word count. Each document length
band should also keep its share, so that upweighting a source of short texts does not skew the whole
mix towards short documents. The band constraints are soft, since they may conflict with the targets.

The solution is an exponential tilt, ``min(cap, exp(source multiplier + band multiplier))``. The
multipliers are found by minimizing the convex dual with Newton's method. Source multipliers are
solved on the executors, so each iteration collects one small matrix regardless of the source count.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    count,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from casemill.llm.documents import doc_key, keyed_rows, map_texts
from casemill.llm.kernels.arrays import as_lists
from casemill.llm.kernels.balancing import dual_terms, round_copies, tilted_rates
from casemill.llm.kernels.words import count_words
from casemill.operators.lookups import lookup_join
from casemill.operators.ordering import number_rows
from casemill.runtime import checkpoint_to_parquet

MAX_COPIES = 3
# Length band b contains documents with word counts in [2^b, 2^(b+1)).
N_BANDS = 32
# Missing a band's target share by this fraction scales its sampling rates by a factor of e.
BAND_SOFTNESS = 0.1
NEWTON_TOLERANCE = 1e-9
NEWTON_ITERATIONS = 100
# Salt each source into buckets of about this many documents for rounding, to avoid task skew.
LOT_DOCUMENTS = 2**12

_PLAN_SCHEMA = """
    doc_key struct<doc_id bigint, content bigint>, source string, size bigint, n_rows bigint,
    source_size bigint, target double, rate double, copies bigint
"""


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin in code point order, null last."""
    sources = docs.select(col("source").cast("string")).distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "number")
    weight = lit([float(weight) for weight in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that the mix matches the ``source, weight`` table.

    The mix has ``budget`` times the corpus word count, with words split on ASCII whitespace. Each
    source is capped at ``max_copies`` times its size, and any excess is redistributed by weight.
    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Null and empty texts have size 0 and get no copies.
    Texts are never truncated, either for counting or for sampling.

    Returns ``doc_key, source, size, n_rows, source_size, target, rate, copies``. Rows with the same
    id, text and source share one plan entry covering ``n_rows`` rows, each sampled ``copies`` times.
    The plan is deterministic for a given input and ``seed``, regardless of row order or
    partitioning. Empty input produces an empty plan.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and one copy must be allowed"
        )
    word_count = map_texts(count_words, "bigint")
    doc_sizes = docs.select(doc_key("source"), _source_key(), word_count.alias("size"))
    unique_docs = checkpoint_to_parquet(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("n_rows"))
    )
    unique_docs = unique_docs.withColumn("band", length(F.bin("size")) - 1)

    sources = _with_targets(
        checkpoint_to_parquet(_source_profiles(unique_docs, weights)),
        budget,
        max_copies,
    )
    multipliers = _solve_band_multipliers(sources.select("words", "target"), max_copies)

    @arrow_udf("array<double>")
    def compute_band_rates(words: pa.Array, target: pa.Array) -> pa.Array:
        rates = tilted_rates(
            pa.record_batch({"words": words, "target": target}), multipliers, max_copies
        )
        # Round away floating-point differences caused by the order of partial sums.
        return as_lists(rates.ravel().round(10), np.full(len(rates), N_BANDS))

    sources = sources.withColumn("rates", compute_band_rates("words", "target")).drop(
        "words", "weight"
    )
    return _round_to_copies(lookup_join(unique_docs, sources, ["source_key"]), seed)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` as planned by ``plan_mix``, preserving its columns and id."""
    copy_counts = plan.filter(col("copies") > 0).select("doc_key", "copies")
    sampled = keyed_rows(docs, "source").join(copy_counts, "doc_key")
    return sampled.select(inline(array_repeat("row", col("copies").cast("int"))))


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _source_profiles(unique_docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate each source's size, unique document count, weight and ``words`` per band."""
    band_stats = unique_docs.groupBy("source_key", "band").agg(
        F.sum(col("size") * col("n_rows")).alias("words"), count("*").alias("n_units")
    )
    band_words = (when(col("band") == band, col("words")) for band in range(N_BANDS))
    sources = band_stats.groupBy("source_key").agg(
        F.sum("words").alias("source_size"),
        F.sum("n_units").alias("n_units"),
        array(*(F.sum(words.otherwise(0)) for words in band_words)).alias("words"),
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = sources.join(source_weights, "source_key", "left")
    return weighted.withColumn("weight", greatest("weight", lit(0.0)))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` word counts by water-filling, so uncapped sources absorb any shortfall."""
    limit = col("source_size") * float(max_copies)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, limit))
        level = next_level


def _solve_band_multipliers(sources: DataFrame, cap: int) -> np.ndarray:
    """Solve for the band multipliers with damped Newton steps, one Spark job per trial point."""
    multipliers = np.zeros(N_BANDS)
    band_sums = (F.sum(col("words")[band]) for band in range(N_BANDS))
    total_target, *band_words = sources.agg(F.sum("target"), *band_sums).first()
    if not total_target:
        return multipliers
    band_targets = total_target * np.array(band_words, np.float64) / sum(band_words)
    ridge = BAND_SOFTNESS * band_targets + 1

    best_loss, step = np.inf, np.zeros(N_BANDS)
    for _ in range(NEWTON_ITERATIONS):
        trial = multipliers + step
        loss, sampled_words, hessian = np.split(
            _sum_dual_terms(sources, trial, cap), [1, N_BANDS + 1]
        )
        loss = loss[0] - band_targets @ trial + ridge @ trial**2 / 2
        if loss > best_loss:
            step /= 2
            continue
        best_loss, multipliers = loss, trial
        gradient = sampled_words - band_targets + ridge * multipliers
        step = -np.linalg.solve(hessian.reshape(N_BANDS, -1) + np.diag(ridge), gradient)
        if -gradient @ step <= NEWTON_TOLERANCE * total_target:
            return multipliers
        step /= max(1.0, np.abs(step).max() / 2)
    raise RuntimeError(f"Balancing did not converge in {NEWTON_ITERATIONS} iterations")


def _sum_dual_terms(
    sources: DataFrame, multipliers: np.ndarray, cap: int
) -> np.ndarray:
    def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = dual_terms(batch, multipliers, cap)
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    partial_sums = sources.mapInArrow(compute_terms, "place bigint, value double")
    totals = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("place")["value"].to_numpy()


def _round_to_copies(unique_docs: DataFrame, seed: int) -> DataFrame:
    doc_rates = unique_docs.select(
        "doc_key",
        "source_key.source",
        "size",
        "n_rows",
        "source_size",
        "target",
        when(col("size") > 0, col("rates")[col("band")]).otherwise(0.0).alias("rate"),
        xxhash64("doc_key", lit(seed)).alias("draw"),
        pmod(xxhash64("doc_key"), ceil(col("n_units") / LOT_DOCUMENTS)).alias("lot"),
    )

    def round_bucket(rows: pa.Table) -> pa.Table:
        words = rows["size"].to_numpy() * rows["n_rows"].to_numpy()
        hashes = rows["draw"].to_numpy()
        # The low 32 bits of the hash break ties on size; the high 32 bits are the random draw.
        order = np.lexsort((hashes, hashes % 2**32, -words))
        rates = rows["rate"].to_numpy()[order]
        copies = round_copies(rates, words[order], hashes[order] / 2**64 + 0.5)
        return (
            rows.drop_columns(["draw", "lot"])
            .take(order)
            .append_column("copies", [copies])
        )

    return doc_rates.groupBy("source", "lot").applyInArrow(round_bucket, _PLAN_SCHEMA)
