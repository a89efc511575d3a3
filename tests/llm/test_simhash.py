import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhall.llm import queries
from tallyhall.llm.popcount_join import Grids, find_spanning_edges
from tallyhall.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import sort_rows, make_edge_case_rows, generate_text, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_components(fingerprints, max_distance=4):
    items = fingerprints.items()
    edges = [
        (a, b)
        for a, x in items
        for b, y in items
        if a < b and ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def flip_random_bits(rng, bits, n_flips):
    return (
        bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
    ) % 2**64 - 2**63


@pytest.mark.parametrize(
    "grids",
    [Grids(4, 2, 4), Grids(4, 2, 6), Grids(4, 4, 5), Grids(3, 8, 4), Grids(1, 2, 1)],
)
def test_range_join_finds_all_pairs_at_max_distance_and_none_beyond(
    spark, folder, grids
):
    rng, fingerprints = random.Random(1), set()
    for i in range(400):
        bits = rng.getrandbits(64)
        fingerprints |= {
            flip_random_bits(rng, bits, 0),
            flip_random_bits(rng, bits, grids.max_distance + (i % 4 == 0)),
        }
    edges_df = find_spanning_edges(
        table(spark, [(value,) for value in fingerprints], "fingerprint long"),
        grids,
        folder,
    )
    expected = reference_components(
        {value: value for value in fingerprints}, grids.max_distance
    )
    assert find_connected_components(fingerprints, edges_df.collect()) == expected


def test_tiling_dense_cluster_preserves_connected_components(spark, folder):
    rng = random.Random(2)
    fingerprints = {
        flip_random_bits(rng, 0x0123456789ABCDEF, rng.randrange(8)) for _ in range(700)
    }
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(
        fingerprints_df, Grids(4, 2, 4), folder, tile_rows=16
    ).collect()
    assert find_connected_components(fingerprints, edges) == reference_components(
        {value: value for value in fingerprints}
    )
    assert len(edges) <= 4 * len(fingerprints)


def test_grid_block_count_increases_with_input_size():
    assert (
        Grids.cheapest(1000, 4, 2).blocks
        < Grids.cheapest(10**7, 4, 2).blocks
        < Grids.cheapest(10**10, 4, 2).blocks
    )


def test_edge_case_rows_are_fingerprinted_and_grouped(spark):
    rows = make_edge_case_rows()
    groups = find_near_duplicate_groups(
        table(spark, rows).withColumn("fingerprint", F.lit("old"))
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.component_size)
        for row in groups
    ]
    components = [(901, 4)] * 3 + [
        (None, 1),
        (901, 4),
        (904, 2),
        (904, 2),
        (904, 1),
        (-905, 1),
        (906, 1),
    ]
    expected = [
        (doc_id, reference_fingerprint(text), *group)
        for (doc_id, text), group in zip(rows, components)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text("copied", 2000)
    rows = [
        *make_edge_case_rows(),
        (3, text),
        (2, text.replace("a", "A")),
        (5, f"{text} more"),
        (None, text),
    ]
    docs = table(spark, rows).withColumns(
        {name: F.lit(name) for name in ("document", "row", "copy_no")}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        zip([2, 901, None, 904, 904, -905, 906])
    )


def test_deduplication_shuffles_text_once(spark, explain):
    plan = explain(
        drop_near_duplicates(table(spark, [(1, "a"), (2, "a")]), max_distance=0)
    )
    assert len(re.findall(r"\) Exchange\nInput .*row#", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_corpus_components_match_brute_force(spark, medium_dataset):
    docs = queries.read_table(spark, medium_dataset, "documents").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert sort_rows(
        row[:3] for row in queries.simhash_components(spark, medium_dataset).collect()
    ) == sort_rows(expected)
