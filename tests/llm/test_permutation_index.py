import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhall.llm import queries
from tallyhall.llm.permutation_index import PermutationIndex, Pivots
from tests.llm.corpus import sort_rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, matrix, query_ids, k):
    scores = matrix[query_ids] @ matrix.T
    scores[np.arange(len(query_ids)), query_ids] = -math.inf
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row)[:k]
    }
    assert len(results) == len(expected)
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], abs=1e-9)
        for row in results
    )
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_inverted_index_computes_footrule_distance_between_pivot_rankings():
    directions, vectors, query_vectors = np.random.default_rng(0).normal(
        size=(3, 30, 8)
    )
    pivots = Pivots(directions, posted=5, probed=9)

    def compute_truncated_ranks(rows, prefix_length):
        ranks = np.argsort(np.argsort(-rows @ directions.T))
        return np.where(ranks < prefix_length, ranks, 9)

    expected = np.abs(
        compute_truncated_ranks(query_vectors, 9)[:, None]
        - compute_truncated_ranks(vectors, 5)
    ).sum(axis=2)
    assert (pivots.footrules(pivots.postings(vectors), query_vectors) == expected).all()


@pytest.mark.parametrize(
    "kind", ["unit", "any length", "off centre", "a third near copies"]
)
def test_recall_across_multiple_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(9000, 64)) + (kind == "off centre")
    if kind == "a third near copies":
        matrix[::3] = matrix[0] + 0.05 * matrix[::3]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix *= (
        rng.lognormal(0, 0.3, (len(matrix), 1))
        if kind in ("any length", "off centre")
        else 1
    )
    vectors = table(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    index = PermutationIndex.build(vectors, shard_rows=4500)
    results = index.search(
        vectors.filter("vec_id % 50 = 0"), 20, block_rows=100
    ).collect()
    assert 0.9 <= compute_recall(results, matrix, np.arange(0, len(matrix), 50), 20)


def test_handles_invalid_vectors_ties_and_column_collisions(spark, folder):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = table(
        spark, rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA
    ).withColumn("shard", F.lit("old"))
    index = PermutationIndex.build(vectors).stored(f"{folder}/index")
    result_df = index.search(vectors.filter("vec_id = 0 OR vec_id >= 10"), 20)
    assert sort_rows(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert index.recall(vectors, 2) == 1


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors = table(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(3000)], VECTOR_SCHEMA
    )
    result_df = PermutationIndex.build(vectors, shard_rows=1000).search(
        vectors.filter("vec_id = 1"), 3
    )
    assert sort_rows(result_df.collect()) == [
        (1, 1, 0, 5.0),
        (1, 2, 2, 5.0),
        (1, 3, 3, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = table(spark, rows, VECTOR_SCHEMA)
    assert PermutationIndex.build(vectors).search(vectors, 20).collect() == []


def test_recall_on_corpus(spark, medium_dataset):
    rows = (
        queries.read_table(spark, medium_dataset, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    result_df = queries.nearest_neighbours(spark, medium_dataset)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df.collect(),
            np.array([row.embedding for row in rows]),
            np.arange(0, len(rows), 20),
            20,
        )
        >= 0.9
    )
