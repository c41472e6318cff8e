"""Exact top-k BM25 document retrieval for a set of queries.

A single scan reduces each text to its length and query term frequencies, and corpus statistics are
computed from those vectors. Each task then builds FP-trees over its vectors and searches them with
branch and bound, so only each task's top results per item are shuffled. Common terms become edges
near the root rather than posting lists, which avoids hot keys.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    lit,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casemill.llm.documents import doc_id, map_texts
from casemill.llm.kernels.arrays import group_ids, list_lengths
from casemill.llm.kernels.term_trees import (
    Queries,
    BM25Params,
    best_documents,
    restricted_vectors,
    term_lists,
)
from casemill.operators.lookups import collect_if_small
from casemill.operators.ordering import top_per_group
from casemill.runtime import checkpoint_to_parquet

TOP_DOCUMENTS = 50
BM25 = BM25Params()
# Maximum fan-in when merging per-task top-k results.
MAX_MERGED_TASKS = 1024


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = TOP_DOCUMENTS,
    params: BM25Params = BM25,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the ``top_k`` matches of each ``item_id, text``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let N be
    the number of documents with terms, L their total term count, and n one document's term count.
    That document's length normalization factor is m = 100 - b + b*n*N div L. A term with document
    frequency df has the IDF weight floor(1000*ln((2N + 2) / (2df + 1))). The score is the sum, over
    the item's distinct terms, of that weight times 10^9*tf div (1000*tf + k*m), where k and b come
    from ``params``.

    Only positive scores are ranked. Ties are broken by ascending ``doc_id``, nulls last, and
    duplicate documents are counted and ranked separately. Rows with the same ``item_id``, including
    null, form one item. Null and empty texts have no terms and match nothing, and empty input
    returns no rows. Texts are never truncated, and other columns are ignored.
    """
    if top_k < 1 or params.saturation < 0 or not 0 <= params.length_share <= 100:
        raise ValueError(f"Cannot rank the top {top_k} by {params}")
    terms = items.select(
        "item_id", map_texts(term_lists, "array<string>").alias("terms")
    )
    terms = terms.select("item_id", explode_outer("terms").alias("term"))
    queries = terms.groupBy("item_id").agg(collect_set("term").alias("terms"))
    blocks = _blocks(queries.where(size("terms") > 0))
    return reduce(
        DataFrame.union, (_search_block(docs, block, top_k, params) for block in blocks)
    )


def _blocks(
    queries: DataFrame, n_blocks: int = 1, block_id: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition queries until each block is small enough to collect or one item.

    Each block costs one scan of the corpus.
    """
    block_queries = queries.where(pmod(xxhash64("item_id"), lit(n_blocks)) == block_id)
    if (block := collect_if_small(block_queries)) is not None:
        yield block
    elif block_queries.count() == 1:
        yield block_queries.toArrow()
    else:
        for child_id in (block_id, block_id + n_blocks):
            yield from filter(len, _blocks(queries, 2 * n_blocks, child_id))


def _search_block(
    docs: DataFrame, block: pa.Table, top_k: int, params: BM25Params
) -> DataFrame:
    spark = docs.sparkSession
    query_terms = block["terms"].combine_chunks()
    term_ids, vocabulary = group_ids(query_terms.flatten())
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    vector = map_texts(
        lambda texts: restricted_vectors(texts, broadcast_vocabulary.value),
        "struct<length bigint, terms array<int>, counts array<int>>",
    )
    observation = Observation()
    has_terms = col("length") > 0
    vectors = docs.select(doc_id(), vector.alias("vector")).select("doc_id", "vector.*")
    metrics = count_if(has_terms).alias("docs"), F.sum("length").alias("terms")
    vectors = checkpoint_to_parquet(vectors.observe(observation, *metrics)).where(
        has_terms
    )

    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"]
    corpus_stats = doc_freqs, observation.get["docs"], observation.get["terms"]
    queries = Queries(term_ids, list_lengths(query_terms), *corpus_stats, params, top_k)
    item_ids = block["item_id"].combine_chunks()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for top_docs in best_documents(batches, queries):
            yield top_docs.set_column(0, "item_id", item_ids.take(top_docs["item"]))

    schema = pa.schema(
        {"item_id": item_ids.type, "doc_id": pa.int64(), "score": pa.int64()}
    )
    return _merge_top_results(
        vectors.mapInArrow(search_partition, from_arrow_schema(schema)), top_k
    )


def _merge_top_results(candidates: DataFrame, top_k: int) -> DataFrame:
    """Merge per-task top-k results with a tree reduction to limit the fan-in for each item."""
    order = [desc("score"), asc_nulls_last("doc_id")]
    n_lists = candidates.rdd.getNumPartitions()
    candidates = candidates.withColumn("list", spark_partition_id())
    while n_lists > MAX_MERGED_TASKS:
        candidates = candidates.withColumn(
            "list", floor(col("list") / MAX_MERGED_TASKS)
        )
        candidates = top_per_group(
            candidates, ["item_id", "list"], order, top_k, "rank"
        )
        n_lists = math.ceil(n_lists / MAX_MERGED_TASKS)
    ranked = top_per_group(candidates, ["item_id"], order, top_k, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")
