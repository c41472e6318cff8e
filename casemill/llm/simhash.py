"""Near-duplicate detection with SimHash (Charikar, 2002), using self-joins on binary tries.

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit
masks. The single large trie is therefore replaced by ``d + 1`` tries, each of which first requires
an exact match on one mask. The resulting subtries are independent and are distributed across Spark
tasks. Each task recursively splits large subtries in the same way, skipping fingerprints that are
already connected. Spark itself only splits subtries with millions of leaves. No pair within the
distance is missed.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from casemill.llm.components import connected_components
from casemill.llm.documents import doc_key, keyed_rows, map_texts
from casemill.llm.kernels.simhash import link_subtries, simhashes
from casemill.operators.ordering import top_per_group
from casemill.runtime import get_core_count, checkpoint_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# A task needs about 200 bytes of memory per leaf.
SUBTRIE_LEAVES = 2**21
# Small subtries are processed in batches of about this many leaves.
_BUNDLE_LEAVES = 2**15
_SUBTRIE_KEY = ["fixed", "path"]


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(lambda texts: simhashes(texts, shingle_words), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``fingerprint`` and the near-duplicate group of each row.

    Groups are the connected components of fingerprints linked within Hamming distance
    ``max_distance``. ``component_id`` is the group's smallest id, or null if all ids are null.
    ``is_first`` flags the row with that id, with ties broken by text hash; exact duplicates of that
    row are flagged too. Texts without words form one group. Texts are never truncated, and empty
    input returns no rows.
    """
    fingerprints = checkpoint_to_parquet(_compute_fingerprints(docs, shingle_words))
    representatives = checkpoint_to_parquet(
        _find_group_representatives(fingerprints, max_distance).select(
            "fingerprint", "leader"
        )
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("leader") == col("doc_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each ``find_near_duplicate_groups`` group, with all columns."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = representatives.filter(
        col("leader") == col("doc_key")
    ).select("doc_key")
    # Rows with the same id and text may differ in other columns, so hash those to break ties.
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    deduped = top_per_group(keyed_rows(docs), ["doc_key"], [tiebreaker], 1, "repeat")
    return deduped.join(representative_keys, "doc_key").select("row.*")


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    subtrie_leaves: int = SUBTRIE_LEAVES,
) -> DataFrame:
    """Return edges ``a, b`` that connect near duplicates among distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance``, without
    enumerating those pairs. ``subtrie_leaves`` affects only performance.
    """
    if not 0 <= max_distance <= 12:
        raise ValueError(f"A distance of {max_distance} bits is outside 0 to 12")
    n_masks = max_distance + 1
    # A subtrie above this size has at least one varying bit per mask, so splitting terminates.
    max_leaves = max(subtrie_leaves, 2**n_masks)
    pending = fingerprints.select("fingerprint", _initial_bit_masks(n_masks))
    leaf_dfs, n_leaves = [], 0
    while True:
        leaves = pending.select("fingerprint", explode("sets").alias("fixed"))
        leaves = leaves.withColumn("path", col("fingerprint").bitwiseAND(col("fixed")))
        if leaf_dfs:
            # Deduplicate, since different parent subtries can produce the same child.
            leaves = checkpoint_to_parquet(leaves.distinct())
        varying_mask = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        subtrie_stats = checkpoint_to_parquet(
            leaves.groupBy(_SUBTRIE_KEY).agg(count("*").alias("count"), varying_mask)
        )
        total_size, largest_size = subtrie_stats.agg(
            F.sum("count"), F.max("count")
        ).first()
        n_leaves += total_size or 0
        if (largest_size or 0) <= max_leaves:
            leaf_dfs.append(leaves)
            break
        oversized = subtrie_stats.filter(col("count") > max_leaves).select(
            *_SUBTRIE_KEY, _refined_bit_masks(n_masks)
        )
        leaf_dfs.append(leaves.join(oversized, _SUBTRIE_KEY, "left_anti"))
        pending = leaves.join(oversized, _SUBTRIE_KEY)

    n_batches = max(
        math.ceil(n_leaves / _BUNDLE_LEAVES), get_core_count(fingerprints.sparkSession)
    )
    batch_id = pmod(xxhash64(*_SUBTRIE_KEY), lit(n_batches))
    batches = (
        reduce(DataFrame.unionByName, leaf_dfs)
        .withColumn("bundle", batch_id)
        .groupBy("bundle")
    )
    return batches.applyInArrow(
        lambda rows: link_subtries(rows, max_distance), "a long, b long"
    )


def with_component_representative(members: DataFrame) -> DataFrame:
    """Add the minimum ``first`` per ``component`` as ``first_linked``, tolerating heavy skew."""
    representatives = members.groupBy("component").agg(
        F.min("first").alias("first_linked")
    )
    return members.join(checkpoint_to_parquet(representatives), "component")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(doc_key(), simhash(shingle_words).alias("fingerprint"))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``fingerprint`` with its first ``doc_key`` and its group's first, ``leader``."""
    sort_key = struct(col("doc_key.doc_id").isNull().alias("no_id"), "doc_key")
    # Deduplicate fingerprints so each is searched once, however many documents share it.
    deduped = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(build_similarity_edges(deduped, max_distance))
    members = checkpoint_to_parquet(
        deduped.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = with_component_representative(members).select(
        "fingerprint", "first_linked"
    )

    representative_key = coalesce("first_linked", "first")["doc_key"].alias("leader")
    joined = deduped.join(representatives, "fingerprint", "left")
    return joined.select("fingerprint", "first.doc_key", representative_key)


def _initial_bit_masks(n_masks: int) -> Column:
    """Assign the 64 bits round-robin to ``n_masks`` masks."""
    masks = (
        sum(1 << bit for bit in range(mask_index, 64, n_masks))
        for mask_index in range(n_masks)
    )
    signed_masks = [mask - 2**64 if mask >= 2**63 else mask for mask in masks]
    return lit(signed_masks).cast("array<bigint>").alias("sets")


def _refined_bit_masks(n_masks: int) -> Column:
    """Assign the ``varying`` bits round-robin to ``n_masks`` masks, each ORed with ``fixed``."""
    bits = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_mask(mask_index: int) -> Column:
        assigned_bits = F.filter(varying_bits, lambda _, i: i % n_masks == mask_index)
        return aggregate(
            assigned_bits, col("fixed"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(n_masks))).alias("sets")
