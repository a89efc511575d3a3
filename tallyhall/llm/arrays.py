"""NumPy and Arrow helpers for code that runs on executors.

A *ragged* array is stored as flat values plus ``bounds`` (offsets): item ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flat value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows with identical keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning the zero-based codes and the dictionary."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``numpy.isin``, but by hashing rather than sorting."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def to_ragged_bytes(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array, treating nulls as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array of any dtype to one binary value per item. The values may be rows of a matrix."""
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.py_buffer(bounds.astype(np.int64) * byte_width)
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )


def pack_ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into a Spark ``binary`` column, so shuffles move blocks instead of individual values."""
    return from_bytes(values, bounds).cast(pa.binary())


def unpack_values(column: pa.ChunkedArray, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Unpack all rows of a packed column into one flat array."""
    return np.require(to_ragged_bytes(column)[0].view(dtype), requirements="A")


def compress_ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Apply ``pack_ragged`` and compress with zstd, since Spark's default shuffle codec has no entropy coding."""
    return pa.array(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            pack_ragged(values, bounds).to_pylist(),
        ),
        pa.binary(),
    )


def decompress_values(
    column: pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Decompress all rows of a compressed column into one flat array."""
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, column.to_pylist())),
        dtype,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables, keeping all rows of a key in the same table."""
    buffered_batches, num_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            table = pa.Table.from_batches(buffered_batches)
            split_index = run_bounds(table[key].to_numpy())[-2]
            if split_index:
                yield table.slice(0, split_index)
                buffered_batches = table.slice(split_index).to_batches()
                num_rows = num_rows - split_index
    if num_rows:
        yield pa.Table.from_batches(buffered_batches)
