"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

Only documents longer than the maximum sequence length are split. The pieces are hash-partitioned into shards
of bounded size, and each shard is packed in descending order of piece size. Each piece goes into the sequence,
of any length, where it leaves the least free space. If it fits in none, a new sequence is opened at the length
with the lowest cost per token it can still be filled with. Finally, each sequence is resized to the cheapest
length that fits its contents. Only ids and counts are shuffled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.core.joins import join_lookup
from tallyhall.core.storage import materialize, scratch_folder

_PIECE_COLUMNS = ("doc_id", "piece_no", "first_token", "n_tokens")
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long" for name in (*_PIECE_COLUMNS, "sequence_id", "capacity", "offset")
)


def attention_costs(
    lengths: Iterable[int], break_even: int = 32_768
) -> dict[int, float]:
    """Return the training-step cost of each length, assuming attention doubles the cost at ``break_even`` tokens."""
    return {length: length * (1 + length / break_even) for length in lengths}


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float],
    tokens_col: str = "n_tokens",
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack every token exactly once into sequences, where ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``doc_id``, zero-based ``piece_no``, its ``first_token`` in the document and
    ``n_tokens``, followed by the ``sequence_id``, that sequence's ``capacity`` and the piece's ``offset`` in it.
    A row with a null, zero or negative token count yields one 0-token piece with null placement columns.
    Duplicate rows and null ids are packed like any others, and ties in size are broken by id. Other columns are
    ignored, and empty input returns no rows. Each task packs about ``shard_pieces`` pieces.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and all must be positive"
        )
    with scratch_folder(docs.sparkSession, "packing") as scratch_dir:
        pieces = _split_into_pieces(docs, tokens_col, max(costs)).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        sharded = _assign_shards(
            materialize(pieces, f"{scratch_dir}/pieces"), shard_pieces, scratch_dir
        )
        placements = sharded.groupBy("shard").applyInArrow(
            lambda shard: _pack_shard(costs, shard), _PLACEMENT_SCHEMA
        )
        return materialize(placements)


def build_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered ``pieces`` and ``padding``. Array size is bounded by capacity."""
    return (
        placements.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id", "capacity")
        .agg(
            (F.col("capacity") - F.sum("n_tokens")).alias("padding"),
            F.sort_array(F.collect_list(F.struct("offset", *_PIECE_COLUMNS))).alias(
                "pieces"
            ),
        )
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset, and each bin's capacity. ``sizes`` must be positive and sorted descending."""
    open_bins, loads, bins, offsets = [], [], [], []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = _choose_bin_capacity(costs, size, sizes[-1], remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space - size >= sizes[-1]:
            insort(open_bins, (free_space - size, bin_id))
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    return (
        bins,
        offsets,
        [
            next(length for length in lengths_by_cost if length >= load)
            for load in loads
        ],
    )


def _choose_bin_capacity(
    costs: Mapping[int, float], size: int, min_size: int, remaining_tokens: int
) -> int:
    def cost_per_token(length: int) -> float:
        # Remaining pieces range from min_size to size, which bounds how full the bin can get.
        max_fill = min(
            length, remaining_tokens, size * (1 + (length - size) // min_size)
        )
        return costs[length] / max_fill

    return min(
        (length for length in sorted(costs, reverse=True) if length >= size),
        key=cost_per_token,
    )


def _split_into_pieces(docs: DataFrame, tokens_col: str, max_length: int) -> DataFrame:
    count = F.col("count")
    token_counts = docs.select(
        F.col("doc_id").cast("long"),
        F.greatest(F.col(tokens_col).cast("long"), F.lit(0)).alias("count"),
    )
    last_piece_no = F.greatest(F.ceil(count / max_length) - 1, F.lit(0))
    pieces = token_counts.withColumn(
        "piece_no", F.explode(F.sequence(F.lit(0), last_piece_no))
    )
    first_token = F.col("piece_no") * max_length
    return pieces.select(
        "doc_id",
        "piece_no",
        first_token,
        F.least(count - first_token, F.lit(max_length)),
    ).toDF(*_PIECE_COLUMNS)


def _assign_shards(pieces: DataFrame, shard_pieces: int, scratch_dir: str) -> DataFrame:
    """Shard by content hash so packing is reproducible. Shards skewed by duplicate rows are salted by row number."""
    shard_count = max(math.ceil(pieces.count() / shard_pieces), 1)
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(shard_count))
    )
    split_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / (2 * shard_pieces)).alias("parts")
    )
    joined = join_lookup(
        sharded, materialize(split_counts, f"{scratch_dir}/splits"), "shard", ["row_no"]
    )
    salted_shard = F.col("shard") + shard_count * F.pmod(F.xxhash64("row_no"), "parts")
    return joined.select(*_PIECE_COLUMNS, salted_shard.alias("shard"))


def _pack_shard(costs: Mapping[int, float], pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece_no", "ascending")]
    )
    bins, offsets, capacities = best_fit_decreasing(
        [size for size in pieces["n_tokens"].to_pylist() if size], costs
    )
    bins = np.array(bins, np.int64)
    placement_columns = {
        "sequence_id": pieces["shard"][0].as_py() << 32 | bins,
        "capacity": np.array(capacities, np.int64)[bins],
        "offset": offsets,
    }
    placements = pieces.select(_PIECE_COLUMNS)
    null_padding = pa.nulls(len(pieces) - len(bins), pa.int64())
    for name, values in placement_columns.items():
        placements = placements.append_column(
            name, pa.concat_arrays([pa.array(values, pa.int64()), null_padding])
        )
    return placements
