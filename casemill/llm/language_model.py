"""Score documents with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the relative frequencies of its
1- to n-grams. The mixture weights depend on context frequency. They are fitted by expectation
maximization on leave-one-out counts: each training document in turn is removed from the counts and
predicted from the rest.

No n-grams are pruned, and the model stays distributed. Per-block counts are shuffled to hash
buckets, and the corpus totals are returned to each block. Only the weights, a few hundred numbers,
are collected to the driver.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, count, inline, lit

from casemill.llm.blocks import BLOCK_BYTES, Blocks
from casemill.llm.documents import doc_id
from casemill.llm.kernels.interpolation import (
    uniform_weights,
    fit_weights,
    held_out_patterns,
    score_block,
)
from casemill.llm.kernels.ngrams import (
    CorpusStats,
    merge_counts,
    pack_tokens,
    send_counts,
    total_counts,
)

ORDER = 3
MAX_ORDER = 5

_BLOCKS_SCHEMA = """
    doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>,
    words binary, tokens binary
"""
_TOTALS_SCHEMA = (
    "block_id bigint, n bigint, bucket bigint, totals array<bigint>, n_distinct bigint"
)
_PATTERNS_SCHEMA = "context_class bigint, pattern bigint, n_tokens bigint"
_WEIGHTS_SCHEMA = "context_class bigint, weights array<double>"
_SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double, deleted_score double
"""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    Out-of-vocabulary words map to a single unknown token.

    Returns for each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (in-vocabulary tokens), ``train_tokens``, and three log10 probabilities of the text.
    ``base_score`` uses unigrams with add-one smoothing and ``score`` uses the interpolated model.
    ``deleted_score`` excludes the row's own counts, so it and the derived ``perplexity`` are
    comparable between training and held-out documents.

    A null or empty text has only the end-of-text token, and texts are never truncated. A null
    ``held_out`` is treated as false. Rows are not deduplicated. Scores are 0 when there is no
    training data, and empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order is between 1 and {MAX_ORDER}, not {order}")
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(doc_id(), is_held_out, col("text").cast("string"))
    blocks = Blocks(texts, pack_tokens, _BLOCKS_SCHEMA, block_bytes)

    # Higher orders shuffle the most data, so run them before other results take up space.
    totals = [_corpus_totals(blocks, n) for n in range(order, 0, -1)]
    sizes = blocks.rows.select(inline(arrays_zip("held_out", "lengths")))
    n_docs, n_tokens = (
        sizes.filter(~col("held_out")).agg(count("*"), F.sum("lengths")).first()
    )
    vocab_size = totals[-1].agg(F.sum("n_distinct")).first()[0]
    corpus = CorpusStats(
        order, blocks.first_hop, n_docs, n_tokens or 0, vocab_size or 0
    )

    all_totals = reduce(DataFrame.unionByName, totals)
    score_fn = partial(
        score_block, corpus=corpus, weights=_learn_weights(blocks, all_totals, corpus)
    )
    scores = blocks.map_with(all_totals, score_fn, _SCORES_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10, -col("deleted_score") / col("n_tokens"))
    )


def _corpus_totals(blocks: Blocks, n: int) -> DataFrame:
    grams_type = "array<binary>" if n == 1 else "array<bigint>"
    key_schema = f"bucket bigint, block_id bigint, grams {grams_type}"
    counts = blocks.map(
        partial(send_counts, n=n, hop=blocks.first_hop),
        f"{key_schema}, counts array<int>",
    )
    merge_fn = partial(merge_counts, n=n)
    total_fn = partial(total_counts, n=n)
    return blocks.exchange(
        counts,
        merge_fn,
        f"{key_schema}, counts array<bigint>",
        total_fn,
        _TOTALS_SCHEMA,
    )


def _learn_weights(
    blocks: Blocks, answers: DataFrame, corpus: CorpusStats
) -> np.ndarray:
    """Fit one row of weights per context class. EM needs only the token count per pattern."""
    patterns = (
        blocks.map_with(
            answers, partial(held_out_patterns, corpus=corpus), _PATTERNS_SCHEMA
        )
        .groupBy("context_class", "pattern")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("bucket", col("context_class"))
    )
    fitted = blocks.per_bucket(
        patterns, partial(fit_weights, order=corpus.order), _WEIGHTS_SCHEMA
    )
    weights = uniform_weights(corpus.order)
    for row in fitted.collect():
        weights[row.context_class] = row.weights
    return weights
