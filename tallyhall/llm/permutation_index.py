"""Approximate inner-product search with a permutation index, based on Amato and Savino's MI-File (2008).

Each vector is represented by a ranked list of its nearest *pivots*, and added to each pivot's posting list
along with that pivot's position. A query scans the posting lists of its own nearest pivots to compute the
Spearman footrule distance between the two rankings. The top candidates are then reranked on the original vectors.

The index is split into shards of bounded size, each with its own posting lists, so a hot pivot or dense cluster
cannot skew a task. Query blocks are replicated to every shard, and each shard emits only its top ``k`` per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.storage import materialize
from tallyhall.llm import arrays
from tallyhall.llm.samples import sample_by_hash

# Arrays stored per shard: the distinct vectors, the ids of each vector, and all posting lists concatenated.
_SHARD_DTYPES = {
    "vectors": np.float64,
    "ids": np.int64,
    "id_bounds": np.int64,
    "members": np.int32,
    "positions": np.int16,
    "pivot_bounds": np.int64,
}
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MIN_CANDIDATES_PER_RESULT = 20
_MARGIN_STD_ERRORS = 2
_SAMPLES_PER_PIVOT = 4
_VECTOR_BATCH_SIZE = 256


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return rows.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )


@dataclass(frozen=True)
class Pivots:
    """Pivot unit vectors, and the number of nearest pivots used per indexed vector (``posted``) and query (``probed``)."""

    directions: np.ndarray
    posted: int
    probed: int

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each vector's ``count`` nearest pivots by cosine similarity, nearest first."""
        batches = _split_into_batches(_l2_normalise(vectors))
        return np.vstack(
            [
                np.argsort(-batch @ self.directions.T)[:, :count].astype(np.int32)
                for batch in batches
            ]
        )

    def postings(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Build the posting lists: for each pivot, the vectors that rank it and its position in their rankings."""
        pivot_ids = self.nearest(vectors, self.posted).ravel()
        members, positions = np.divmod(
            np.argsort(pivot_ids, kind="stable"), self.posted
        )
        bounds = arrays.lengths_to_bounds(
            np.bincount(pivot_ids, minlength=len(self.directions))
        )
        return {"members": members, "positions": positions, "pivot_bounds": bounds}

    def footrules(
        self, postings: dict[str, np.ndarray], queries: np.ndarray
    ) -> np.ndarray:
        """Return the (queries, vectors) matrix of footrule distances, with unranked pivots at position ``probed``."""
        # With w = probed - position, or 0 if unranked, |w - v| = w + v - 2 min(w, v). The first two terms
        # sum to a constant, and the last is 0 outside the posting lists of the query's pivots.
        dtype = np.min_scalar_type(self.posted * self.probed)
        weights = np.arange(self.probed, 0, -1)
        query_weights = np.zeros((len(self.directions), len(queries)), dtype)
        query_weights[
            self.nearest(queries, self.probed), np.arange(len(queries))[:, None]
        ] = weights
        posting_weights = weights[: self.posted, None].astype(dtype)
        overlap = np.zeros(
            (len(postings["members"]) // self.posted, len(queries)), dtype
        )
        for pivot in np.flatnonzero(query_weights.any(axis=1)):
            posting_slice = slice(*postings["pivot_bounds"][pivot : pivot + 2])
            members = postings["members"][posting_slice]
            positions = postings["positions"][posting_slice]
            sums = overlap.take(members, axis=0)
            sums += np.minimum(posting_weights, query_weights[pivot]).take(
                positions, axis=0
            )
            overlap[members] = sums
        return int(weights.sum() + weights[: self.posted].sum()) - 2 * overlap.T.astype(
            np.int32, order="C"
        )

    def calibration(self) -> tuple[float, float]:
        """Return the footrule distance that corresponds to a cosine of 0, and the footrule's standard error.

        Both are estimated from a linear fit of the pivots' pairwise footrule distances and cosines.
        """
        footrules = self.footrules(
            self.postings(self.directions), self.directions
        ).ravel()
        cosines = (self.directions @ self.directions.T).ravel()
        covariance = np.mean((footrules - footrules.mean()) * cosines)
        if covariance > -1e-9:
            return float(self.probed**2 + 2), 0.0
        orthogonal_distances = footrules - cosines * footrules.var() / covariance
        return float(orthogonal_distances.mean()), float(orthogonal_distances.std())


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded permutation index, made up of the pivots and a DataFrame with one row per shard."""

    pivots: Pivots
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 1024,
        posted: int = 96,
        probed: int = 256,
        shard_rows: int = 8192,
    ) -> "PermutationIndex":
        """Index the rows that pass ``filter_valid_vectors``, dropping duplicates and ignoring other columns.

        Pivots are selected by farthest-first traversal of a sample of at most ``4 * pivots`` rows, so a cluster
        of near-duplicates contributes only one. Vectors whose dimension differs from the most common one are
        excluded, since their inner product with the others is undefined.
        """
        rows = materialize(filter_valid_vectors(vectors).distinct())
        dim_counts = rows.groupBy(F.size("embedding").alias("size")).count()
        dim, row_count = dim_counts.orderBy(F.desc("count"), "size").first() or (1, 0)
        rows = rows.filter(F.size("embedding") == dim)
        sample = sample_by_hash(
            rows, _SAMPLES_PER_PIVOT * pivots, row_count, "vec_id", "embedding"
        ).toArrow()
        directions = (
            _farthest_first_traversal(_l2_normalise(_to_matrix(sample, dim)), pivots)
            if row_count
            else np.ones((1, 1))
        )
        probed = min(probed, math.ceil(len(directions) / 2))
        selected_pivots = Pivots(directions, min(posted, probed), probed)

        shard_count = max(math.ceil(row_count / shard_rows), 1)
        sharded = rows.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shard_count))
        )
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in _SHARD_DTYPES)]
        )
        shards = sharded.groupBy("shard").applyInArrow(
            lambda shard: _index_shard(selected_pivots, shard), schema
        )
        return cls(selected_pivots, shards, shard_count)

    def stored(self, path: str) -> "PermutationIndex":
        """Return this index with its shards materialized at ``path``, for reuse across searches."""
        return PermutationIndex(
            self.pivots, materialize(self.shards, path), self.shard_count
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.05,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

        Rows with the query's own id are excluded, and ties are broken by lower id. Queries are filtered like
        indexed rows, and queries with the same id share one ranking. An empty query set or index returns no rows.
        Each shard reranks ``rerank_share`` of its vectors, with a minimum of 20 per result; 1 gives an exact search.
        It also reranks every vector within the footrule's error margin of its ``k``-th best, with no upper limit.
        """
        valid_queries = (
            filter_valid_vectors(queries)
            .filter(F.size("embedding") == self.pivots.directions.shape[1])
            .distinct()
        )
        block_count = max(math.ceil(valid_queries.count() / block_rows), 1)
        query_blocks = valid_queries.withColumn(
            "block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(block_count))
        )
        query_blocks = query_blocks.withColumn(
            "shard", _explode_range(self.shard_count)
        ).groupBy("shard", "block")
        shard_replicas = self.shards.withColumn(
            "block", _explode_range(block_count)
        ).groupBy("shard", "block")
        search_args = (self.pivots, self.pivots.calibration(), k, rerank_share)
        results = query_blocks.cogroup(shard_replicas).applyInArrow(
            lambda block, shard: _search_shard(*search_args, block, shard),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )

    def recall(
        self, queries: DataFrame, k: int, rerank_share: float = 0.05
    ) -> float | None:
        """Return the recall@k of ``search`` against brute-force search, or None if there are no true neighbours."""
        approximate = self.search(queries, k, rerank_share).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        joined = self.search(queries, k, 1.0).join(
            approximate.distinct(), ["query_id", "vec_id"], "left"
        )
        return joined.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    return rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, math.ceil(len(vectors) / _VECTOR_BATCH_SIZE))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _farthest_first_traversal(directions: np.ndarray, count: int) -> np.ndarray:
    directions = np.unique(directions, axis=0)
    selected = []
    max_similarity = np.full(len(directions), -np.inf)
    for _ in range(min(count, len(directions))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, directions @ directions[selected[-1]]
        )
        max_similarity[selected[-1]] = np.inf
    return directions[selected]


def _index_shard(pivots: Pivots, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows, pivots.directions.shape[1])
    # Deduplicate vectors so each is indexed once. Distinct vectors stay ordered by their lowest id.
    codes, distinct = arrays.encode(
        arrays.from_bytes(matrix, np.arange(len(matrix) + 1))
    )
    vectors = arrays.unpack_values(distinct, np.float64).reshape(len(distinct), -1)
    shard_arrays = pivots.postings(vectors) | {
        "vectors": vectors,
        "ids": rows["vec_id"].to_numpy()[np.argsort(codes, kind="stable")],
        "id_bounds": arrays.lengths_to_bounds(np.bincount(codes)),
    }
    serialised = {
        name: [shard_arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_DTYPES.items()
    }
    return pa.table({"shard": rows["shard"][:1], **serialised})


def _search_shard(
    pivots: Pivots,
    calibration: tuple[float, float],
    k: int,
    rerank_share: float,
    queries: pa.Table,
    shard_table: pa.Table,
) -> pa.Table:
    if not len(queries) or not len(shard_table):
        return _RESULT_SCHEMA.empty_table()
    shard = {
        name: arrays.unpack_values(shard_table[name], dtype)
        for name, dtype in _SHARD_DTYPES.items()
    }
    query_matrix = _to_matrix(queries, pivots.directions.shape[1])
    vectors = shard["vectors"].reshape(-1, query_matrix.shape[1])
    norms = np.linalg.norm(vectors, axis=1)
    id_counts = np.minimum(np.diff(shard["id_bounds"]), k + 1)
    rerank_count = min(
        max(math.ceil(rerank_share * len(vectors)), _MIN_CANDIDATES_PER_RESULT * k),
        len(vectors),
    )
    orthogonal_distance, std_error = calibration

    results = []
    distances = (
        row
        for batch in _split_into_batches(query_matrix)
        for row in pivots.footrules(shard, batch)
    )
    for query_id, query, footrules in zip(
        queries["vec_id"].to_pylist(), query_matrix, distances
    ):
        # The footrule is a proxy for the angle. Scaling it by the norm has no effect on unit vectors.
        estimates = (footrules - orthogonal_distance) * norms
        kth_estimate, rerank_cutoff = np.partition(
            estimates, ranks := [min(k, rerank_count - 1), rerank_count - 1]
        )[ranks]
        candidates = np.flatnonzero(
            estimates
            <= np.maximum(
                rerank_cutoff, kth_estimate + _MARGIN_STD_ERRORS * std_error * norms
            )
        )
        scores = np.repeat(
            (vectors[candidates] * query).cumsum(axis=1)[:, -1], id_counts[candidates]
        )
        ids = shard["ids"][
            arrays.concat_ranges(shard["id_bounds"][candidates], id_counts[candidates])
        ]
        ids, scores = _top_k(ids[ids != query_id], scores[ids != query_id], k)
        results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = ~(scores < np.partition(scores, -k)[-k])
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
