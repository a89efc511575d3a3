"""Find edges between 64-bit fingerprints within a Hamming distance, using a range join on popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance.

A single grid over all axes would have too many neighbouring cells to probe. The axes are therefore split into
blocks, and for distance ``d`` there is one grid for each way to exclude ``d - 1`` blocks. Points within
range differ in at most ``d`` blocks, so the grid that excludes the last ``d - 1`` of those puts them in the
same or adjacent cells. Each point is assigned to its own cell and probes the cells one step below it.
Candidate pairs are filtered by Manhattan distance and then verified by exact Hamming distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.core.joins import join_lookup
from tallyhall.core.storage import materialize
from tallyhall.functions.basics import evaluate_once
from tallyhall.llm import arrays

_FINGERPRINT_BITS = 64
_COMPARISONS_PER_SHUFFLED_ROW = 100
_MAX_GRIDS = 500
_MIN_BATCH_ROWS = 200_000


@dataclass(frozen=True)
class Grids:
    """A set of grids that co-locates every pair of points within ``max_distance``, for any number of ``blocks``."""

    max_distance: int
    segment_bits: int
    blocks: int

    @classmethod
    def cheapest(cls, num_points: int, max_distance: int, segment_bits: int) -> "Grids":
        """Return the lowest-cost grids. More blocks mean more shuffle but smaller cells, which pays off at scale."""
        if (
            _FINGERPRINT_BITS % segment_bits
            or not 0 < max_distance <= _FINGERPRINT_BITS // segment_bits
        ):
            raise ValueError(
                "Segments must divide 64 bits and be at least as many as the distance"
            )
        candidates = [
            cls(max_distance, segment_bits, blocks)
            for blocks in range(max_distance, _FINGERPRINT_BITS // segment_bits + 1)
            if math.comb(blocks, max_distance - 1) <= _MAX_GRIDS
        ]
        return min(candidates, key=lambda grids: grids._cost(num_points))

    def point(self, fingerprint: Column) -> Column:
        """Replace each segment of the fingerprint with its popcount, encoded in unary.

        With this encoding, the Manhattan distance between two points is the popcount of their XOR.
        """
        coordinates = []
        for shift in range(0, _FINGERPRINT_BITS, self.segment_bits):
            popcount = F.bit_count(
                fingerprint.bitwiseAND(_long_literal(self._segment(shift)))
            )
            unary = F.call_function("shiftleft", _long_literal(1), popcount) - 1
            coordinates.append(F.shiftleft(unary, shift))
        return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)

    def cells(self, points: DataFrame) -> DataFrame:
        """Emit each point's own ``cell`` in every grid, plus probe rows (``visitor``) for the cells one step below."""
        moves_sql = ", ".join(
            f"struct({', '.join(f'{_to_signed(mask)}L' for mask in move)})"
            for move in self._moves()
        )
        exploded = points.select(
            "*",
            F.inline(F.expr(f"array({moves_sql})")).alias(
                "axes", "step", "from_step_up"
            ),
        )
        point, step = F.col("point"), F.col("step")
        cell = F.xxhash64("axes", point.bitwiseXOR(step).bitwiseAND(F.col("axes")))
        valid_moves = exploded.filter(point.bitwiseAND(F.col("from_step_up")) == step)
        return valid_moves.select(
            *points.columns, cell.alias("cell"), (step != 0).alias("visitor")
        )

    def _moves(self) -> Iterator[tuple[int, int, int]]:
        """Yield bitmasks for a grid's axes, the bit that a step clears, and its segment from that bit upwards."""
        shifts = range(0, _FINGERPRINT_BITS, self.segment_bits)
        block_by_shift = {
            shift: axis % self.blocks for axis, shift in enumerate(shifts)
        }
        for excluded_blocks in combinations(range(self.blocks), self.max_distance - 1):
            axes_mask = sum(
                self._segment(shift)
                for shift in shifts
                if block_by_shift[shift] not in excluded_blocks
            )
            yield axes_mask, 0, 0
            for shift in shifts:
                if block_by_shift[shift] < min(excluded_blocks, default=self.blocks):
                    for bit in range(shift, shift + self.segment_bits):
                        yield axes_mask, 1 << bit, self._segment(shift) >> bit << bit

    def _segment(self, shift: int) -> int:
        return ((1 << self.segment_bits) - 1) << shift

    def _cost(self, num_points: int) -> float:
        """Estimate the cost per random point, in units of shuffled rows."""
        bits = self.segment_bits
        collision_probability = math.comb(2 * bits, bits) / 4**bits
        return sum(
            ((1 - 0.5**bits) / bits if step else 1)
            * (
                1
                + num_points
                * collision_probability ** (axes_mask.bit_count() // bits)
                / _COMPARISONS_PER_SHUFFLED_ROW
            )
            for axes_mask, step, _ in self._moves()
        )


def find_spanning_edges(
    fingerprints: DataFrame, grids: Grids, scratch_dir: str, tile_rows: int = 1024
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values with the same connectivity as all in-range pairs.

    Each task reduces its pairs to a spanning forest, so the output for a dense cluster is linear in its
    size. Cells with more than ``tile_rows`` rows are split into tiles and compared across several tasks.
    The returned DataFrame reads from ``scratch_dir``.
    """
    points = fingerprints.select(
        "fingerprint", evaluate_once(grids.point(F.col("fingerprint"))).alias("point")
    )
    cells = _split_skewed_cells(grids.cells(points), tile_rows, scratch_dir)
    partitioned = cells.repartition("cell").sortWithinPartitions("cell", "visitor")
    return partitioned.mapInArrow(
        partial(_find_cell_edges, max_distance=grids.max_distance),
        "one long, other long",
    )


def _split_skewed_cells(
    cells: DataFrame, tile_rows: int, scratch_dir: str
) -> DataFrame:
    """Salt each skewed cell into buckets and replace it with one cell per pair of buckets."""
    bucket_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    skewed_cells = materialize(
        bucket_counts.filter("parts > 1"), f"{scratch_dir}/crowded_cells"
    )
    joined = join_lookup(cells, skewed_cells, "cell", ["fingerprint"], "left")
    replicated = joined.withColumn(
        "partner", F.explode_outer(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    bucket = F.pmod(F.xxhash64("fingerprint"), "parts")
    tile = F.xxhash64("cell", F.least(bucket, "partner"), F.greatest(bucket, "partner"))
    return replicated.withColumn("cell", tile).select(*cells.columns)


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in arrays.rebatch_by_key(batches, "cell", _MIN_BATCH_ROWS):
        fingerprints = table["fingerprint"].to_numpy()
        points = table["point"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bounds = arrays.run_bounds(table["cell"].to_numpy())
        cell_end = np.repeat(bounds[1:], np.diff(bounds))
        # Non-probe rows sort first within a cell, and each is compared with every later row in that cell.
        left = right = np.flatnonzero(~table["visitor"].to_numpy())
        while (has_next := right + 1 < cell_end[left]).any():
            left, right = left[has_next], right[has_next] + 1
            matches = np.flatnonzero(
                _hamming_distance(points, left, right) <= max_distance
            )
            matches = matches[
                _hamming_distance(fingerprints, left[matches], right[matches])
                <= max_distance
            ]
            roots = _union_roots(
                roots, node_indices[left[matches]], node_indices[right[matches]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"one": nodes[non_roots], "other": nodes[roots[non_roots]]}
        )


def _hamming_distance(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.bitwise_count((values[left] ^ values[right]).view(np.uint64))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to the given node pairs and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)


def _long_literal(bits: int) -> Column:
    return F.lit(_to_signed(bits)).cast("long")
