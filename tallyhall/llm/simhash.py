"""SimHash near-duplicate detection: fingerprint, match by Hamming distance, and find connected components.

Texts are read once to compute their fingerprints. Fingerprints are deduplicated before the search, so
any number of exact duplicates costs only a single point in the join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.grouping import with_group_aggregates
from tallyhall.core.joins import join_lookup
from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.llm import arrays
from tallyhall.llm.popcount_join import Grids, find_spanning_edges
from tallyhall.llm.text import Words, hash_slices, document_key, apply_text_udf
from tallyhall.operators.components import connected_components


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in the XXH64 of more than half of the word shingles.

    ASCII letters are lower-cased and repeated shingles count each time. A text with fewer than ``shingle_words``
    words forms a single shingle; a null text or one with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_bits: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Fingerprints match if they differ in at most ``max_distance`` bits, and ``component_id`` is the lowest id
    in the connected component. Null and empty texts are matched like any others. Duplicate rows are preserved
    and counted. Rows with a null id are grouped too; ``component_id`` is null only if every id in the group is
    null. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    return _group_documents(docs, shingle_words, max_distance, segment_bits).select(
        "document.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_bits: int = 2,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns regardless of name.

    The row with the lowest id is kept, with null ids ordered last. Ties on id are broken by a hash of
    the text, and only one copy of duplicate rows is kept.
    """
    grouped = _group_documents(docs, shingle_words, max_distance, segment_bits)
    canonical_keys = (
        grouped.filter(F.col("document") == F.col("first"))
        .select("document")
        .distinct()
    )
    keyed_rows = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduped = keyed_rows.withColumn("copy_no", row_number).filter("copy_no = 1")
    # The window and the join share the same partitioning, so the texts are shuffled only once.
    return deduped.join(canonical_keys.hint("merge"), "document").select("row.*")


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return each ``document`` key with its fingerprint, and its component's lowest key (``first``) and size."""
    fingerprinted = docs.select(
        document_key().alias("document"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    with scratch_folder(docs.sparkSession, "simhash") as scratch_dir:
        fingerprinted = materialize(fingerprinted, f"{scratch_dir}/documents")
        members = materialize(
            with_components(fingerprinted, max_distance, segment_bits, scratch_dir)
        )
    aggregates = (
        F.min("document").alias("first"),
        F.count("*").alias("component_size"),
    )
    return with_group_aggregates(members, "component", "document", *aggregates)


def with_components(
    df: DataFrame, max_distance: int, segment_bits: int, scratch_dir: str
) -> DataFrame:
    """Add ``component``, the lowest ``fingerprint`` in the connected component. The result reads ``scratch_dir``."""
    if max_distance == 0:
        return df.withColumn("component", F.col("fingerprint"))
    fingerprints = materialize(
        df.select("fingerprint").distinct(), f"{scratch_dir}/fingerprints"
    )
    edges = find_spanning_edges(
        fingerprints,
        Grids.cheapest(fingerprints.count(), max_distance, segment_bits),
        scratch_dir,
    )
    components = connected_components(
        edges, f"{scratch_dir}/components"
    ).withColumnRenamed("node", "fingerprint")
    joined = join_lookup(df, components, "fingerprint", df.columns, "left")
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, lower=True)
    word_counts = words.counts()
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(words.text_bounds[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    hashes = hash_slices(
        words.data, words.bounds[shingle_starts], words.bounds[shingle_ends] - 1
    )

    has_shingles = shingle_counts > 0
    text_offsets = arrays.lengths_to_bounds(shingle_counts)[:-1][has_shingles]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        set_bit_counts = np.add.reduceat(hashes >> bit & 1, text_offsets)
        fingerprints[has_shingles] |= (
            2 * set_bit_counts > shingle_counts[has_shingles]
        ).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))
