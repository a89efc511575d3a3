import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhall.llm import queries
from tallyhall.llm.packing import (
    attention_costs,
    best_fit_decreasing,
    pack_documents,
    build_sequences,
)
from tests.llm.corpus import sort_rows, table

TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long"
COSTS = attention_costs([16, 32, 64], break_even=512)


def split_into_chunks(rows, max_length):
    return [
        (
            doc_id,
            start // max_length,
            start,
            min(max(tokens or 0, 0) - start, max_length),
        )
        for doc_id, tokens in rows
        for start in range(0, max(tokens or 0, 1), max_length)
    ]


def assert_valid_packing(placements, rows, lengths):
    """Assert that each token is placed once and each sequence has minimal capacity; return the padding ratio."""
    assert sort_rows(row[:4] for row in placements.collect()) == sort_rows(
        split_into_chunks(rows, max(lengths))
    )
    sequences = build_sequences(placements).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        used_tokens = 0
        for chunk in sequence.pieces:
            assert chunk.offset == used_tokens
            used_tokens += chunk.n_tokens
        assert sequence.capacity == min(
            length for length in lengths if length >= used_tokens
        )
    return sum(sequence.padding for sequence in sequences) / sum(
        sequence.capacity for sequence in sequences
    )


def test_best_fit_picks_tightest_bin_and_shrinks_last_bin():
    assert best_fit_decreasing([12, 9, 9, 2], {20: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 9, 18],
        [20, 20],
    )
    assert best_fit_decreasing([7, 7, 7], {8: 8, 20: 9})[2] == [20, 8]


def test_new_bin_uses_length_with_lowest_cost_per_token():
    assert best_fit_decreasing([4] * 8, {8: 8, 16: 20})[2] == [8] * 4
    assert best_fit_decreasing([4] * 8, {8: 8, 16: 12})[2] == [16] * 2
    assert best_fit_decreasing([5] * 6, {8: 8, 16: 17})[2] == [16] * 2


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64)))
def test_no_bin_overflows(sizes):
    sizes.sort(reverse=True)
    bins, offsets, capacities = best_fit_decreasing(sizes, COSTS)
    assert all(
        offset + size <= capacities[bin_id]
        for size, bin_id, offset in zip(sizes, bins, offsets)
    )


def test_sharded_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(3, 1))) for doc_id in range(3000)]
    placements = pack_documents(
        table(spark, rows, TOKEN_COUNT_SCHEMA), COSTS, shard_pieces=500
    )
    assert assert_valid_packing(placements, rows, COSTS) < 0.01
    repacked_df = pack_documents(
        table(spark, rows[::-1], TOKEN_COUNT_SCHEMA, partitions=1),
        COSTS,
        shard_pieces=500,
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(placements.collect())


def test_handles_edge_case_counts_column_collisions_and_duplicate_skew(spark):
    rows = [
        (1, None),
        (2, 0),
        (3, -4),
        (None, 5),
        (4, 64),
        (5, 65),
        (6, 6400),
        *[(7, 3)] * 1000,
    ]
    docs = table(spark, rows, TOKEN_COUNT_SCHEMA).withColumns(
        {"shard": F.lit("old"), "count": F.lit("old")}
    )
    placements = pack_documents(docs, COSTS, shard_pieces=50)
    assert_valid_packing(placements, rows, COSTS)
    assert sorted(
        row.doc_id for row in placements.filter("sequence_id IS NULL").collect()
    ) == [1, 2, 3]
    assert (
        max(
            Counter(
                row.sequence_id >> 32
                for row in placements.filter("n_tokens > 0").collect()
            ).values()
        )
        < 150
    )


def test_empty_input_returns_no_rows_and_empty_costs_raise(spark):
    assert pack_documents(table(spark, [], TOKEN_COUNT_SCHEMA), COSTS).collect() == []
    with pytest.raises(ValueError, match="sequence length"):
        pack_documents(table(spark, [], TOKEN_COUNT_SCHEMA), {})


def test_corpus_is_fully_packed_with_low_padding(spark, medium_dataset):
    counts = (
        queries.document_token_counts(spark, medium_dataset)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert (
        assert_valid_packing(
            queries.sequence_placements(spark, medium_dataset),
            counts,
            queries.SEQUENCE_LENGTHS,
        )
        < 0.02
    )
