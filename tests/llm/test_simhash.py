"""Test SimHash fingerprints, anchors and connected components against brute-force references."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from shoprec.llm import anchors, queries, simhash
from shoprec.llm.components import EDGE_SCHEMA, connected_components
from shoprec.llm.tables import SCHEMAS
from shoprec.session import create_local_df
from tests.llm.support import (
    MANY_PARTITIONS_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import settings, collect_sorted_tuples


def reference_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("n", [1, 3, 5])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, n):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(0, 700)]
    df = documents(spark, texts).withColumn("bits", simhash.fingerprint("text", n))
    assert collect_by_doc_id(df, "bits") == [
        signed(reference_fingerprint(text, n)) for text in texts
    ]


def test_fingerprint_is_replicated_to_all_codewords_within_two_bits(spark):
    def is_codeword(bits):
        return not np.bitwise_xor.reduce(
            [0, *(p for p in range(1, 32) if bits >> p - 1 & 1)]
        )

    fingerprints = [
        0,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(5)),
    ]
    flip_masks = {0, *(1 << i | 1 << j for i in range(31) for j in range(31))}
    expected = {
        (signed(bits), 2 * codeword + part, mask.bit_count() <= 1)
        for bits in fingerprints
        for part in (0, 1)
        for mask in flip_masks
        if is_codeword(codeword := (bits >> 31 * part) % 2**31 ^ mask)
    }
    df = create_local_df(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint bigint"
    )
    assert sorted(collect_sorted_tuples(anchors.replicate_to_anchors(df, 3))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(1, 4096), (3, 4096), (3, 3), (5, 4096)]
)
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    fingerprints = {
        signed(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
        for center in centers
        for _ in range(14)
    }
    df = create_local_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        edges = collect_sorted_tuples(
            anchors.find_near_duplicate_edges(df, max_distance, tile_rows)
        )
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert len(near_pairs) > 50
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_connected_components_handles_chains_and_hubs_spanning_tasks(
    spark, tiny_limits
):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [*pairwise(nodes[:100]), *((nodes[100], leaf) for leaf in nodes[101:])]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        actual = collect_sorted_tuples(
            connected_components(edges_df, links_per_task=40)
        )
    expected = reference_connected_components(nodes, edges).items()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_simhash_groups_query_matches_brute_force(spark, shop):
    rows = read_input_rows(shop, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    roots = reference_connected_components(fingerprints, near_pairs)
    actual_df = queries.simhash_groups(spark, shop).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sorted(collect_sorted_tuples(actual_df)) == [
        (i, f"{fingerprints[i]:016x}", roots[i]) for i in sorted(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text, second_text, third_text = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (7, text),
        (5, text + " end"),
        (5, text + " end"),
        (None, text),
        (5, second_text),
    ]
    rows += [(None, third_text), (9, ""), (8, None)]
    df = create_local_df(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    df = with_conflicting_columns(df)
    groups_df = simhash.near_duplicate_groups(df).drop("fingerprint")
    expected = [
        (7, 5, 4),
        (5, 5, 4),
        (5, 5, 4),
        (None, 5, 4),
        (5, 5, 1),
        (None, None, 1),
    ]
    assert sorted(collect_sorted_tuples(groups_df), key=repr) == sorted(
        [*expected, (9, 8, 2), (8, 8, 2)], key=repr
    )

    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected_rows = [
        (5, text + " end"),
        (5, second_text),
        (None, third_text),
        (8, None),
    ]
    assert sorted(
        collect_sorted_tuples(deduplicated_df.select("doc_id", "text")), key=repr
    ) == sorted(expected_rows, key=repr)
