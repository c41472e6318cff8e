"""Detect benchmark contamination in training documents by winnowing.

Each window of words is fingerprinted by its minimum n-gram hash (Schleimer, Wilkerson and Aiken,
2003), so two texts that share a window also share a fingerprint inside it. Document and benchmark
fingerprints are joined, and each match is extended in both directions to the full windows that also
occur in the benchmark. No shared window is missed, and hash collisions cause no false positives.

The benchmark side of both joins is deduplicated, so a line shared by thousands of items costs no
more per document than a line in a single item.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from casemill.llm.documents import doc_key, keyed_rows, map_texts
from casemill.llm.kernels.winnowing import (
    BLOOM_FILTER_BITS,
    WindowShape,
    document_fingerprints,
    item_fingerprints,
    shapes_for,
)
from casemill.operators.lookups import lookup_join
from casemill.runtime import evaluate_once, checkpoint_to_parquet

WINDOW_WORDS = 10
GRAM_WORDS = 5

_FINGERPRINTS_TYPE = """struct<n_words bigint, fingerprints array<struct<
    fingerprint bigint, window bigint, place bigint, context array<string>
>>>"""


class Matches(NamedTuple):
    """Per-document ``n_words``, matched windows (``hits``), and window-item pairs (``holders``)."""

    documents: DataFrame
    hits: DataFrame
    holders: DataFrame


def find_benchmark_spans(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = GRAM_WORDS,
    describe: Callable[[Column], Column] = lambda item_ids: item_ids,
) -> DataFrame:
    """Find where each document shares ``window`` consecutive words with an item ``item_id, text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than a window must match in full. ``ngram_size`` affects only performance.

    Returns for each row of ``docs``: ``doc_key``, ``doc_id``, ``n_words``, ``n_hit``, the maximal
    ``spans`` of matched words as zero-based, end-exclusive ``start, end``, and the sorted distinct
    ``item_ids``. Null and empty texts have no words and no matches, and an empty benchmark matches
    nothing. An item with a null id produces matches but is not listed. Texts are never truncated,
    and an empty table returns no rows.

    Item ids are aggregated once per distinct set of windows. At that stage ``describe`` may replace
    them with a shorter summary, such as a digest.
    """
    documents, hits, window_items = match_windows(docs, items, window, ngram_size)
    merged = checkpoint_to_parquet(_merge_hits(hits))
    window_sets = merged.select(
        "set_key", explode("window_ids").alias("window_id")
    ).distinct()
    item_ids = sort_array(collect_set("item_id"))
    items_by_set = (
        window_sets.join(window_items, "window_id")
        .groupBy("set_key")
        .agg(item_ids.alias("item_ids"))
    )
    empty_item_ids = describe(array().cast(items_by_set.schema["item_ids"].dataType))
    items_by_set = checkpoint_to_parquet(
        items_by_set.withColumn("item_ids", describe(col("item_ids")))
    )
    merged = checkpoint_to_parquet(
        merged.join(items_by_set, "set_key").drop("set_key", "window_ids")
    )
    return documents.join(merged, "doc_key", "left").select(
        "doc_key",
        "doc_key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", empty_item_ids).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_benchmark_spans`` match, keeping all columns."""
    contaminated = match_windows(docs, items, window).hits.select("doc_key").distinct()
    return lookup_join(keyed_rows(docs), contaminated, ["doc_key"], "left_anti").select(
        "row.*"
    )


def match_windows(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    ngram_size: int = GRAM_WORDS,
) -> Matches:
    """Winnow both sides, join on fingerprint, and extend matches to windows found in any item."""
    if min(window, ngram_size) < 1:
        raise ValueError("Windows and grams need at least one word")
    shape = WindowShape(window, min(ngram_size, window))
    item_fingerprints_col = map_texts(
        lambda texts: item_fingerprints(texts, shape), _FINGERPRINTS_TYPE
    )
    index = checkpoint_to_parquet(
        items.select("item_id", inline(item_fingerprints_col["fingerprints"]))
    )

    shapes = shapes_for(
        [row.window for row in index.select("window").distinct().collect()], shape
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))
    doc_fingerprints_col = map_texts(
        lambda texts: document_fingerprints(texts, shapes, bloom_filter.value),
        _FINGERPRINTS_TYPE,
    )
    winnowed = checkpoint_to_parquet(
        docs.select(doc_key(), doc_fingerprints_col.alias("found")).select(
            "doc_key", "found.*"
        )
    )

    fingerprints = winnowed.select("doc_key", inline("fingerprints"))
    candidates = lookup_join(
        fingerprints, index.select("fingerprint").distinct(), ["fingerprint"]
    )
    window_items = _expand_to_windows(index).select("words", "item_id").distinct()
    windows = window_items.select("words").distinct()
    windows = checkpoint_to_parquet(
        windows.withColumn("window_id", monotonically_increasing_id())
    )
    hits = lookup_join(_expand_to_windows(candidates), windows, ["words"])
    return Matches(
        winnowed.drop("fingerprints"), hits, window_items.join(windows, "words")
    )


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a fixed-size (16 MB) Bloom filter with one bit set per benchmark fingerprint.

    It filters out nearly all corpus fingerprints before the join. A larger benchmark only raises
    the false positive rate.
    """
    bit = pmod("fingerprint", lit(BLOOM_FILTER_BITS))
    cells = index.select(
        shiftright(bit, 6).alias("cell"), (bit % 64).cast("int").alias("bit")
    )
    bitmasks = (
        cells.groupBy("cell").agg(expr("bit_or(shiftleft(1L, bit)) AS bits")).toArrow()
    )
    bloom_filter = np.zeros(BLOOM_FILTER_BITS // 64, np.uint64)
    bloom_filter[bitmasks["cell"].to_numpy()] = (
        bitmasks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into the windows around its n-gram, as ``words, first, last``."""
    width = col("window").cast("int")
    offset = col("step")
    offsets = explode(sequence(lit(0), size("context") - width))
    window_cols = {
        "words": array_join(F.slice("context", offset + 1, width), " "),
        "first": col("place") + offset,
        "last": col("place") + offset + width - 1,
    }
    return fingerprints.withColumn("step", offsets).withColumns(window_cols)


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits into one row per matched document. Row size is bounded by document size."""
    doc_hits = hits.groupBy("doc_key").agg(
        collect_set(struct("first", "last")).alias("stretches"),
        sort_array(collect_set("window_id")).alias("window_ids"),
    )
    positions = flatten(
        transform("stretches", lambda hit: sequence(hit["first"], hit["last"]))
    )
    doc_hits = evaluate_once(doc_hits, "places", sort_array(array_distinct(positions)))

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "places", lambda pos, i: ~get("places", i + step).eqNullSafe(pos + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    spans = zip_with(find_boundaries(-1), find_boundaries(1), make_span).alias("spans")
    set_key = sha2(col("window_ids").cast("string"), 256).alias("set_key")
    return doc_hits.select(
        "doc_key", size("places").alias("n_hit"), spans, "window_ids", set_key
    )
