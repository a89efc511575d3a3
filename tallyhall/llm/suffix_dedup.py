"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

A *window* is ``min_bytes`` consecutive bytes. Sorting one suffix per window would shuffle the corpus
dozens of times over, so the suffix array is sparse: each window selects a content-defined *anchor*
(a minimizer), which adjacent windows share. Equal windows select the same anchor at the same offset,
so no match is missed. Documents are partitioned into *shards*, and anchors by hash into *buckets*:

1. Shards emit their anchor hashes, and buckets return those that occur in multiple documents.
2. Shards sort the suffixes at those anchors and send each bucket a front-coded run.
3. Buckets merge the runs with a loser tree. The resulting longest common prefix (LCP) lengths, and the
   few bytes before each anchor, determine exactly which windows are equal.
4. Shards remove the windows that also occur in a document with a lower id.

Hashes are only used for partitioning and filtering; every match is verified on the bytes. Texts are
shuffled once, and all three shard stages reuse that shuffle. A shard sends a passage once, however many
of its documents contain it. There are two mitigations for skew. A hot anchor, too frequent for one bucket,
is replaced by the suffixes of all its windows, which are partitioned by their full content. A row that
is duplicated often enough to skew a shard is collapsed and shuffled with a count.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.core.joins import flag_possible_matches
from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.functions.basics import total
from tallyhall.llm import arrays
from tallyhall.llm.arrays import (
    compress_ragged,
    decompress_values,
    pack_ragged,
    unpack_values,
)
from tallyhall.llm.suffix_merge import (
    common_prefix_lengths,
    merge_runs,
    argsort_strings,
    tail_mask,
)

_SHARD_BYTES_RANGE = (8 << 20, 64 << 20)
_TEXT_BYTES_PER_RUN = 4096
_ROW_OVERHEAD_BYTES = 64
_SKEW_THRESHOLD_FRACTION = 0.25
_MAX_REACH = 22
_POSITION_BITS = 16
_WINDOW_BATCH_SIZE = 1 << (_POSITION_BITS - 1)
_SUFFIX_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BUCKET_HASHES_SCHEMA = "bucket long, shard long, hashes binary, documents binary"
_SHARED_KEYS_SCHEMA = "shard long, keys binary, crowded binary"
_RUNS_SCHEMA = (
    "bucket long, shard long, size long, shared binary, tails binary, before binary, "
    "offsets binary, positions binary, doc_ids binary, repeats binary"
)
_REPEATS_SCHEMA = "shard long, repeats binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, copies long"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int | None = None,
    hot_key_threshold: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` window that also occurs in a document with a lower id.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets,
    end exclusive) and the ``kept`` bytes, which may not be valid UTF-8. Null text is treated as empty. Rows
    with the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. All duplicate rows are preserved. Other columns are ignored, and empty input gives empty output.

    Each task holds about ``shard_bytes`` of text, or one longer document, and needs roughly ten times that
    in memory. An anchor that occurs in more than ``hot_key_threshold`` documents is spread over all buckets.
    Neither setting affects the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    sharded, num_shards = assign_shards(texts, shard_bytes)
    stages = _DedupStages(min_bytes, num_shards, hot_key_threshold)

    def group_by_shard():
        # Fresh attribute ids avoid an ambiguous self-join when cogrouping with messages derived from the shards.
        return sharded.toDF(*sharded.columns).groupBy("shard")

    def apply_per_bucket(messages: DataFrame, stage, schema: str) -> DataFrame:
        return messages.groupBy("bucket").applyInArrow(
            lambda received: stage(received), schema
        )

    def apply_per_shard(messages: DataFrame, stage, schema: str) -> DataFrame:
        cogrouped = group_by_shard().cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, received: stage(rows, received), schema
        )

    anchor_hashes = group_by_shard().applyInArrow(
        lambda rows: stages.announce_anchors(rows), _BUCKET_HASHES_SCHEMA
    )
    shared_keys = apply_per_bucket(
        anchor_hashes, stages.find_shared, _SHARED_KEYS_SCHEMA
    )
    runs = apply_per_shard(shared_keys, stages.sort_suffixes, _RUNS_SCHEMA)
    repeats = apply_per_bucket(runs, stages.merge_suffixes, _REPEATS_SCHEMA)
    deduplicated = apply_per_shard(repeats, stages.cut_repeats, _RESULT_SCHEMA)
    return deduplicated.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


def assign_shards(
    texts: DataFrame, shard_bytes: int | None = None
) -> tuple[DataFrame, int]:
    """Hash-partition the texts into shards.

    Returns the rows (``doc_id``, ``text``, ``copies``, ``shard``) and the number of shards. ``copies`` is
    the number of input rows that each row represents.
    """
    spark = texts.sparkSession
    hashed = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    row_stats = hashed.groupBy("row_hash").agg(
        F.count("*").alias("rows"), F.sum(_estimate_row_bytes()).alias("bytes")
    )
    with scratch_folder(spark, "passages") as scratch:
        row_stats = materialize(row_stats, f"{scratch}/weights")
        total_bytes = row_stats.agg(total(F.col("bytes"))).first()[0]
        # Every shard sends a run to every bucket. Scaling shards with the square root of the corpus keeps runs long.
        shard_bytes = shard_bytes or int(
            np.clip(math.isqrt(total_bytes * _TEXT_BYTES_PER_RUN), *_SHARD_BYTES_RANGE)
        )
        is_skewed = (F.col("rows") > 1) & (
            F.col("bytes") > _SKEW_THRESHOLD_FRACTION * shard_bytes
        )
        skewed_keys = materialize(row_stats.filter(is_skewed).select("row_hash"))
    num_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    shard = F.pmod("row_hash", F.lit(num_shards)).alias("shard")
    return (
        _collapse_duplicates(hashed, skewed_keys, shard_bytes).select(
            "doc_id", "text", "copies", shard
        ),
        num_shards,
    )


def _collapse_duplicates(
    df: DataFrame, skewed_keys: DataFrame, shard_bytes: int
) -> DataFrame:
    """Collapse skewed duplicates to one salted row per shard-sized chunk of ``copies``, so many tasks write them."""
    uncollapsed = df.withColumn("copies", F.lit(1).cast("long"))
    if skewed_keys.isEmpty():
        return uncollapsed
    flagged = flag_possible_matches(uncollapsed, skewed_keys, "swells")
    counts = (
        flagged.filter("swells").groupBy(*df.columns).agg(F.count("*").alias("rows"))
    )
    chunk_size = F.ceil(shard_bytes / _estimate_row_bytes())
    chunks = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("rows") - 1, chunk_size))
    )
    chunks = chunks.withColumns(
        {
            "copies": F.least(chunk_size, F.col("rows") - F.col("first")),
            "row_hash": F.xxhash64("row_hash", "first"),
        }
    )
    return (
        flagged.filter("NOT swells")
        .select(*uncollapsed.columns)
        .union(chunks.select(*uncollapsed.columns))
    )


def _estimate_row_bytes() -> Column:
    return F.octet_length("text") + _ROW_OVERHEAD_BYTES


class _Shard:
    """The concatenated texts of a shard, sorted so that byte positions are the same in every stage."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.copies = rows["copies"]
        self.data, self.bounds = arrays.to_ragged_bytes(rows["text"])
        self._named = self.doc_ids.drop_null().to_numpy()
        self.named_bytes = self.bounds[len(self._named)]
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        self._eight_bytes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self._named[self.row_at(positions)]

    def hash_short(self, positions: np.ndarray | slice, length: int) -> np.ndarray:
        """Hash the first ``min(length, 8)`` bytes at each position."""
        return (
            self._eight_bytes[positions] << np.uint64(8 * max(8 - length, 0))
        ) * _HASH_MULTIPLIER

    def hash(self, positions: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, length, 8):
            hashes += self.hash_short(positions + offset, length - offset)
            hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
        return hashes ^ hashes >> 29


class _Anchors(NamedTuple):
    """Anchors as parallel arrays. Each covers the windows starting ``nearest`` to ``farthest`` bytes before it."""

    position: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Anchors":
        return _Anchors(*(field[indexer] for field in self))


@dataclass(frozen=True)
class _DedupStages:
    """The per-shard and per-bucket functions for each stage of the deduplication.

    A *key* packs a bucket number into its high bits and a hash into its low 32 bits. A *repeat* is a pair of
    32-bit integers: an anchor's position in its shard, and a bitmask of the offsets before it at which a
    duplicate window starts. ``crowd`` is the document count above which an anchor is a hot key.
    """

    window: int
    buckets: int
    crowd: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor in its window. At least ``window - reach`` bytes follow the anchor."""
        return min(self.window // 2, _MAX_REACH)

    def announce_anchors(self, rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        anchors = self._anchors(shard)
        order = np.argsort(anchors.key, kind="stable")
        keys = anchors.key[order]
        keys = keys[
            arrays.run_bounds(keys, shard.doc_id_at(anchors.position)[order])[:-1]
        ]
        key_bounds = arrays.run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        bounds = arrays.run_bounds(keys >> 32)
        return pa.table(
            {
                "bucket": keys[bounds[:-1]] >> 32,
                "shard": np.full(len(bounds) - 1, shard.number),
                "hashes": pack_ragged(keys.astype(np.uint32), bounds),
                "documents": pack_ragged(np.diff(key_bounds).astype(np.uint32), bounds),
            }
        )

    def find_shared(self, anchor_hashes: pa.Table) -> pa.Table:
        hashes = unpack_values(anchor_hashes["hashes"], np.uint32)
        codes = arrays.encode(hashes)[0]
        doc_counts = np.bincount(
            codes, unpack_values(anchor_hashes["documents"], np.uint32)
        )[codes]
        shared = np.flatnonzero(doc_counts > 1)
        bounds = np.searchsorted(
            shared,
            arrays.to_ragged_bytes(anchor_hashes["hashes"])[1] // hashes.itemsize,
        )
        keys = anchor_hashes["bucket"][0].as_py() << 32 | hashes[shared].astype(
            np.int64
        )
        columns = {
            "keys": pack_ragged(keys, bounds),
            "crowded": pack_ragged(doc_counts[shared] > self.crowd, bounds),
        }
        return pa.table({"shard": anchor_hashes["shard"], **columns}).filter(
            np.diff(bounds) > 0
        )

    def sort_suffixes(self, rows: pa.Table, shared_keys: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        keys = unpack_values(shared_keys["keys"], np.int64)
        anchors = self._anchors(shard)
        anchors = anchors.take(arrays.is_in(anchors.key, keys))
        is_hot_key = arrays.is_in(
            anchors.key, keys[unpack_values(shared_keys["crowded"], bool)]
        )
        window_anchors = self._one_per_window(shard, anchors.take(is_hot_key))
        anchors = _Anchors(
            *map(np.concatenate, zip(anchors.take(~is_hot_key), window_anchors))
        )
        padded = np.pad(shard.data, (self.reach, self.window))
        starts = range(0, max(len(anchors.key), 1), _SUFFIX_BATCH_SIZE)
        batches = (
            anchors.take(slice(start, start + _SUFFIX_BATCH_SIZE)) for start in starts
        )
        return pa.concat_tables(self._runs(shard, padded, batch) for batch in batches)

    def merge_suffixes(self, runs: pa.Table) -> pa.Table:
        bounds = arrays.lengths_to_bounds(runs["size"].to_numpy())
        min_offsets, max_offsets = (
            unpack_values(runs["offsets"], np.uint8).reshape(-1, 2).T.astype(np.int64)
        )
        run_lcp = unpack_values(runs["shared"], np.min_scalar_type(self.window))
        tails = np.zeros((len(run_lcp), self.window), np.uint8)
        tails[tail_mask(run_lcp, self.window - min_offsets, self.window)] = (
            decompress_values(runs["tails"], np.uint8)
        )
        left_context = np.zeros((len(run_lcp), self.reach), np.uint8)
        left_context[self._needed_before(max_offsets)] = decompress_values(
            runs["before"], np.uint8
        )

        order, lcp = merge_runs(bounds, run_lcp, tails)
        doc_ids = decompress_values(runs["doc_ids"], np.int64)[order]
        masks = np.zeros(len(order), np.uint32)
        masks[order] = self._repeated_windows(
            lcp, left_context[order], min_offsets[order], max_offsets[order], doc_ids
        )
        matches = np.flatnonzero(masks)
        repeats = np.column_stack(
            [unpack_values(runs["positions"], np.uint32)[matches], masks[matches]]
        )
        result = pa.table(
            {
                "shard": runs["shard"],
                "repeats": pack_ragged(repeats, np.searchsorted(matches, bounds)),
            }
        )
        return pa.concat_tables(
            [result, runs.select(result.column_names).cast(result.schema)]
        )

    def cut_repeats(self, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        positions, masks = unpack_values(repeats["repeats"], np.uint32).reshape(-1, 2).T
        is_start = np.zeros(len(shard.data), bool)
        for offset in range(self.reach + 1):
            is_start[positions[masks >> offset & 1 == 1] - offset] = True
        continues_run = np.append(is_start, False) & np.append(False, is_start)
        continues_run[shard.bounds] = False
        first = np.flatnonzero(is_start & ~continues_run[:-1])
        last = np.flatnonzero(is_start & ~continues_run[1:])
        row = shard.row_at(first)
        ends = last + self.window

        # Merge overlapping or adjacent runs of windows within a document into a single span.
        groups = arrays.run_bounds(np.cumsum(first > np.roll(ends, 1)), row)
        starts = first[groups[:-1]]
        ends = ends[groups[1:] - 1]
        row = row[groups[:-1]]
        span_bounds = np.searchsorted(row, np.arange(len(shard.bounds)))
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
        )
        kept_bytes = shard.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        spans = pa.StructArray.from_arrays(
            [starts - shard.bounds[row], ends - shard.bounds[row]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_bytes": np.diff(shard.bounds),
                "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
                "kept": pack_ragged(
                    kept_bytes,
                    shard.bounds - arrays.lengths_to_bounds(ends - starts)[span_bounds],
                ),
                "copies": shard.copies,
            }
        )

    def _anchors(self, shard: _Shard) -> _Anchors:
        """Find the minimizer of each window within a document: the leftmost lowest-hash position within ``reach``."""
        batches = [np.empty((3, 0), np.int64)]
        num_windows = shard.named_bytes - self.window + 1
        for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
            stop = min(start + _WINDOW_BATCH_SIZE, num_windows) + self.reach
            hashes = shard.hash_short(slice(start, stop), self.window - self.reach)
            minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                stop - start, dtype=np.uint64
            )
            covered = 0
            while step := min(covered + 1, self.reach - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            bounds = arrays.run_bounds(minima)
            batch_positions = (minima[bounds[:-1]] % (1 << _POSITION_BITS)).astype(
                np.int64
            )
            batches.append(
                start + np.stack([batch_positions, bounds[:-1], bounds[1:] - 1])
            )
        position, first, last = np.concatenate(batches, axis=1)
        row = shard.row_at(position)
        first = np.maximum(first, shard.bounds[row])
        last = np.minimum(last, shard.bounds[row + 1] - self.window)
        keys = self._keys(shard, position, self.window - self.reach)
        return _Anchors(position, position - last, position - first, keys).take(
            first <= last
        )

    def _one_per_window(self, shard: _Shard, anchors: _Anchors) -> _Anchors:
        starts = arrays.concat_ranges(
            anchors.position - anchors.farthest, anchors.farthest - anchors.nearest + 1
        )
        zero_offsets = np.zeros_like(starts)
        return _Anchors(
            starts, zero_offsets, zero_offsets, self._keys(shard, starts, self.window)
        )

    def _keys(self, shard: _Shard, positions: np.ndarray, length: int) -> np.ndarray:
        return (shard.hash(positions, length) % np.uint64(self.buckets << 32)).astype(
            np.int64
        )

    def _needed_before(self, max_offsets: np.ndarray) -> np.ndarray:
        return np.arange(self.reach, 0, -1) <= max_offsets[:, None]

    def _runs(self, shard: _Shard, padded: np.ndarray, anchors: _Anchors) -> pa.Table:
        """Build one sorted, front-coded run per bucket, along with the repeats resolved locally in the shard."""
        context = sliding_window_view(padded, self.reach + self.window)[
            anchors.position
        ]
        left_context = context[:, : self.reach]
        suffixes = context[:, self.reach :]
        left_context *= self._needed_before(anchors.farthest)
        suffixes *= np.arange(self.window) < self.window - anchors.nearest[:, None]
        offsets = np.column_stack([anchors.nearest, anchors.farthest]).astype(np.uint8)
        buckets = anchors.key >> 32
        records = np.hstack(
            [
                buckets.astype(">u4").view(np.uint8).reshape(-1, 4),
                suffixes,
                left_context,
                offsets,
            ]
        )
        order = argsort_strings(records)

        # Among equal records, shuffle only those with the lowest id; the others are already known duplicates.
        records = records[order]
        doc_ids = shard.doc_id_at(anchors.position)
        group_bounds = arrays.run_bounds(
            np.cumsum((records != np.roll(records, 1, axis=0)).any(axis=1))
        )
        is_repeat = _exceeds_group_min(doc_ids[order], group_bounds)
        to_send = order[~is_repeat]
        duplicates = anchors.take(order[is_repeat])
        window_masks = (2 << duplicates.farthest) - (1 << duplicates.nearest)
        repeats = np.column_stack([duplicates.position, window_masks]).astype(np.uint32)

        bounds = arrays.run_bounds(buckets[to_send])
        run_buckets = buckets[to_send[bounds[:-1]]]
        anchors = anchors.take(to_send)
        suffixes = suffixes[to_send]
        run_lcp = common_prefix_lengths(suffixes, bounds[:-1])
        is_tail = tail_mask(run_lcp, self.window - anchors.nearest, self.window)
        left_context = left_context[to_send][self._needed_before(anchors.farthest)]
        return pa.table(
            {
                "bucket": run_buckets,
                "shard": np.full(len(run_buckets), shard.number),
                "size": np.diff(bounds),
                "shared": pack_ragged(
                    run_lcp.astype(np.min_scalar_type(self.window)), bounds
                ),
                "tails": compress_ragged(
                    suffixes[is_tail],
                    arrays.lengths_to_bounds(is_tail.sum(axis=1))[bounds],
                ),
                "before": compress_ragged(
                    left_context, arrays.lengths_to_bounds(anchors.farthest)[bounds]
                ),
                "offsets": pack_ragged(offsets[to_send], bounds),
                "positions": pack_ragged(anchors.position.astype(np.uint32), bounds),
                "doc_ids": compress_ragged(doc_ids[to_send], bounds),
                "repeats": pack_ragged(
                    repeats,
                    np.searchsorted(duplicates.key >> 32, [*run_buckets, self.buckets]),
                ),
            }
        )

    def _repeated_windows(
        self, lcp, left_context, min_offsets, max_offsets, doc_ids
    ) -> np.ndarray:
        """Return, for each suffix in merged order, a bitmask of its windows that also occur under a lower id."""
        reversed_context = left_context[:, ::-1]
        left_order = argsort_strings(reversed_context)
        left_lcp = common_prefix_lengths(reversed_context[left_order])
        left_rank = np.argsort(left_order)
        masks = np.zeros(len(lcp), np.uint32)
        for offset in range(self.reach + 1):
            # Two windows at this offset are equal if `offset` bytes match left of the anchor and the rest to its right.
            indices = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            right_group = np.cumsum(lcp < self.window - offset)[indices]
            left_group = np.cumsum(left_lcp < offset)[left_rank[indices]]
            window_key = right_group * (len(lcp) + 1) + left_group
            order = np.argsort(window_key, kind="stable")
            indices = indices[order]
            masks[
                indices[
                    _exceeds_group_min(
                        doc_ids[indices], arrays.run_bounds(window_key[order])
                    )
                ]
            ] |= (1 << offset)
        return masks


def _exceeds_group_min(doc_ids: np.ndarray, group_bounds: np.ndarray) -> np.ndarray:
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )
