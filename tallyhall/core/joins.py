"""Join helpers that check a side's size before broadcasting it and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyhall.core.grouping import salt_column
from tallyhall.core.storage import estimate_size_bytes, materialize

BROADCAST_LIMIT_BYTES = 32 << 20

_ROW_BYTES = 32
_FIELD_BYTES = 8
_LIST_COMPRESSION_RATIO = 8
_BITMAP_WORDS = 1 << 19


def is_small(rows: DataFrame) -> bool:
    """Return whether the decoded rows are small enough to broadcast.

    Parquet can compress millions of rows into a few megabytes, so the on-disk size can only rule out
    a broadcast. If that check passes, a short job estimates the decoded size.
    """
    if estimate_size_bytes(rows) > BROADCAST_LIMIT_BYTES:
        return False
    row_bytes = _ROW_BYTES + _estimate_decoded_bytes(F.struct("*"), rows.schema)
    limited_df = rows.coalesce(1).limit(BROADCAST_LIMIT_BYTES // _ROW_BYTES + 1)
    return (limited_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup if it is small; otherwise leave it to a shuffle join."""
    return F.broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def materialize_lookup(lookup_df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a derived lookup of data-dependent size, and broadcast it if it is small."""
    return broadcast_if_small(materialize(lookup_df, path))


def prepare_static_lookup(lookup_df: DataFrame) -> DataFrame:
    """Prepare a lookup built from reference data that does not grow with vote volume, such as candidates.

    Such data has no long runs to compress, so a small on-disk size is enough to broadcast it without a job.
    """
    can_broadcast = (
        estimate_size_bytes(lookup_df) * _LIST_COMPRESSION_RATIO
        <= BROADCAST_LIMIT_BYTES
    )
    return F.broadcast(lookup_df) if can_broadcast else materialize_lookup(lookup_df)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed rows to a materialized lookup that is unique on ``key``.

    A small lookup is broadcast. Otherwise the rows are salted on ``salt_by``, and each lookup row is
    replicated only for the salts present for its key. This does not rely on adaptive query execution.
    """
    if is_small(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    salted_df = rows.withColumn("join_salt", salt_column(rows.sparkSession, *salt_by))
    salted_lookup_df = (
        salted_df.select(key, "join_salt").distinct().join(lookup_df, key)
    )
    return salted_df.join(salted_lookup_df, [key, "join_salt"], how).drop("join_salt")


def flag_possible_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column that is true for all rows matching ``keys``, plus some false positives.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), so the broadcast is bounded
    and the rows are not shuffled. The false positive rate is about 3% per million keys. Matching is null-safe.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap_df = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    joined_df = rows.join(
        F.broadcast(bitmap_df), word_index == F.col("filter_word"), "left"
    )
    return joined_df.withColumn(
        flag, F.zeroifnull("filter_bits").bitwiseAND(bit_mask) != 0
    ).drop(*bitmap_df.columns)


def filter_possible_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``flag_possible_matches`` as an approximate semi-join. Callers must tolerate false positives."""
    return (
        flag_possible_matches(rows, keys, "may_match")
        .filter("may_match")
        .drop("may_match")
    )


def _estimate_decoded_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_decoded_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(0),
        )
    field_bytes = F.lit(_FIELD_BYTES).cast("long")
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            field_bytes,
            lambda acc, x: acc + _estimate_decoded_bytes(x, kind.elementType),
        )
        return F.coalesce(array_bytes, field_bytes)
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(field_bytes + F.octet_length(value), field_bytes)
    return field_bytes
