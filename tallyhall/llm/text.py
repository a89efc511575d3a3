"""Word tokenisation and helpers for applying vectorised UDFs to text columns."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.basics import as_column
from tallyhall.llm import arrays

# Only ASCII whitespace separates words.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

_SPACE_BYTE = ord(" ")
_HASH_SEED = 42


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> Column:
    """Build a document join key that handles null and duplicate ids.

    Rows share a key only if they have the same id and text. Keys sort by id, with nulls last.
    """
    doc_id, text = as_column(doc_id), as_column(text)
    # Match the type read back from Parquet. Any other type would add a cast to joins and force another shuffle.
    parquet_type = "struct<unnamed: boolean, doc_id: long, hash: long>"
    return F.struct(doc_id.isNull(), doc_id, F.xxhash64(text)).cast(parquet_type)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` as an Arrow UDF to small batches of whole texts, to limit its memory use.

    Nulls are passed to ``func`` as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slice_bounds = arrays.run_bounds(
            arrays.to_ragged_bytes(texts)[1][1:] // slice_bytes
        )
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in pairwise(slice_bounds)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(
        F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``, using the same seed as Spark's ``xxhash64``."""
    slices = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, slices, repeat(_HASH_SEED)), np.uint64, len(starts)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, each followed by one space so that n-grams are slices of ``data``."""

    data: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split the texts into words. ``lower`` lowercases ASCII letters only."""
        data, bounds = arrays.to_ragged_bytes(texts)
        data = np.insert(data, bounds[1:], _SPACE_BYTE)
        is_space = (data == _SPACE_BYTE) | ((data >= ord("\t")) & (data <= ord("\r")))
        is_word_end = is_space & ~np.roll(is_space, 1)
        text_bounds = np.searchsorted(
            np.flatnonzero(is_word_end), bounds + np.arange(len(bounds))
        )
        data = np.where(is_space, np.uint8(_SPACE_BYTE), data)[is_word_end | ~is_space]
        if lower:
            data[(data >= ord("A")) & (data <= ord("Z"))] += ord("a") - ord("A")
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == _SPACE_BYTE) + 1]),
            text_bounds,
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.text_bounds)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning a code per word and the distinct words with their trailing space."""
        return arrays.encode(arrays.from_bytes(self.data, self.bounds))
