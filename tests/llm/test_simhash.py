from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from casemill.llm.components import connected_components
from casemill.llm.kernels import simhash as kernel
from casemill.llm.kernels.simhash import link_subtries
from casemill.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_component_representative,
)
from casemill.runtime import checkpoint_to_parquet
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    make_prose,
)
from tests.support import max_rows_per_partition


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bits = (bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes))
    return signed(sum(1 << bit for bit in bits))


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_close_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints).view(np.uint64)
    pair_indices = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(fingerprints[a], fingerprints[b]) for a, b in pair_indices]


def make_clustered_values(seed, n_values, free_bits):
    """Flip a few bits of earlier fingerprints to get Hamming distances near the threshold."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(n_values):
        flipped_bits = rng.sample(free_bits, rng.randint(1, 7))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("free_bits", [range(64), range(0, 64, 3)])
@pytest.mark.parametrize("most", [8192, 40])
def test_trie_join_components_match_brute_force(seed, free_bits, most, monkeypatch):
    monkeypatch.setattr(kernel, "TRIE_LEAVES", most)
    fingerprints = make_clustered_values(seed, 700, free_bits)
    zeros = [0] * len(fingerprints)
    edges = link_subtries(
        pa.table({"fixed": zeros, "path": zeros, "fingerprint": fingerprints}), seed
    )
    assert edges.num_rows < len(fingerprints)
    pairs = zip(*edges.to_pydict().values())
    assert groups(fingerprints, pairs) == groups(
        fingerprints, brute_force_close_pairs(fingerprints, seed)
    )


@pytest.mark.parametrize(
    "distance, subtrie_leaves", [(4, 8192), (4, 32), (2, 8), (0, 8192)]
)
def test_splitting_large_subtries_preserves_components(spark, distance, subtrie_leaves):
    fingerprints = make_clustered_values(distance, 500, range(20, 64))
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = build_similarity_edges(df, distance, subtrie_leaves).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


def test_templated_pages_are_shuffled_once_per_bit_mask(spark):
    rng = np.random.default_rng(0)
    bit_weights = rng.standard_normal((200_000, 64)) + 3 * rng.standard_normal(64)
    fingerprints = np.unique(np.packbits(bit_weights > 0, axis=1).view(np.int64))
    assert (
        np.unique_counts(fingerprints & 0x1084210842108421).counts.max()
        > kernel.TRIE_LEAVES
    )
    edges = build_similarity_edges(
        checkpoint_to_parquet(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
        )
    )
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate") == plan.count("Exchange") == plan.count("Scan") == 1


def test_skewed_component_join_is_split_across_tasks(spark, splitting_skew):
    members = spark.range(9000).selectExpr(
        "id AS first", "if(id % 2 = 0, 0, id % 99) AS component"
    )
    assert max_rows_per_partition(with_component_representative(members)) < 3000


def test_connected_components_of_chain_star_and_pairs(spark):
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 200)]
    edges += [(n, n + 1) for n in range(1000, 1040, 2)] * 2
    result = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in result) == sorted(nodes)
    assert groups(nodes, result) == groups(nodes, edges)
    assert len({row.component for row in result}) == 22


def test_groups_and_deduplicates_edge_case_documents(spark, either_size):
    rows = make_edge_case_rows() + [
        (60 + n, f"{make_prose(107, 400)} end {n}", "a") for n in range(8)
    ]
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    components = groups(fingerprints, brute_force_close_pairs(fingerprints, 4))

    def get_component_id(value):
        ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[value]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = make_documents(spark, rows)
    actual = row_multiset(
        find_near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
    )
    assert actual == Counter(
        (row[0], value, get_component_id(value))
        for row, value in zip(rows, fingerprints)
    )
    assert max(map(len, components.values())) > 2

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        row
        for row, value in zip(rows, fingerprints)
        if row[0] == get_component_id(value)
    }
    assert row_multiset(deduplicated_df, "doc_id", "text", "source") == Counter(
        representatives
    )


def test_ranking_and_join_share_one_text_shuffle(spark, as_if_large):
    deduplicated_df = drop_near_duplicates(
        make_numbered_documents(
            spark, make_prose(1, 60), make_prose(1, 60), make_prose(2, 60)
        )
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    # Expect one shuffle for the texts and one for the keys of the retained documents.
    assert sum("doc_key" in line or "doc_id" in line for line in shuffles) == 2


def test_empty_input(spark):
    assert drop_near_duplicates(make_numbered_documents(spark)).isEmpty()
