"""Helpers for per-key deduplication, ranking and aggregation on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SALTS_PER_PARTITION = 8


def salt_column(spark: SparkSession, *salt_by: Column | str) -> Column:
    """Return a deterministic salt that spreads a key's rows across all shuffle partitions."""
    num_salts = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return F.pmod(F.xxhash64(*salt_by), F.lit(num_salts))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls sort lowest.

    Columns in ``max_cols`` instead take their maximum over all rows for the key.
    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *max_cols)
    ]
    max_exprs = (F.max(name).alias(name) for name in max_cols)
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("latest"), *max_exprs
    )
    return latest_df.select(*keys, "latest.*", *max_cols).select(*df.columns)


def top_by_votes(item_col: str, votes_col: str) -> Column:
    """Return an aggregate that selects the item with the most votes, breaking ties by lowest item."""
    return F.min_by(item_col, F.struct(-F.col(votes_col), item_col))


def with_rank(
    df: DataFrame, *order_by: Column | str, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number within each ``per`` group.

    Each group is sorted in a single task, so aggregate or limit the input first.
    """
    return df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )


def top_n_rows(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``limit`` rows with their ``place``. Each task emits at most ``limit`` rows."""
    return with_rank(df.orderBy(*order_by).limit(limit), *order_by)


def cross_join_distinct(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Cross join with the distinct values of a low-cardinality column, such as candidates or blocks."""
    distinct_values = values_df.agg(F.collect_set(column)).scalar()
    return df.withColumn(column, distinct_values).withColumn(column, F.explode(column))


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add aggregates computed over all rows with the same non-null ``key``, like a window function.

    A window or plain join would shuffle a hot key into a single task. Instead, rows are salted on
    ``salt_by``, and each key's aggregates are replicated only for the salts present in its rows.
    """
    salted_df = df.withColumn("salt", salt_column(df.sparkSession, salt_by))
    aggregated_df = salted_df.groupBy(key).agg(
        *aggregates, F.collect_set("salt").alias("salt")
    )
    return salted_df.join(
        aggregated_df.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def with_running_max(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str, span: int
) -> DataFrame:
    """Add ``running_max``, the per-key maximum of ``value_col`` up to and including the current position.

    A window partitioned only by key would sort a hot key in a single task. Instead, rows are bucketed
    into ``span`` consecutive integer positions, and each bucket is combined with the maximum of all
    preceding buckets. Keys must not be null.
    """
    df = df.withColumn("span_no", F.expr(f"{position_col} div {span}"))
    preceding_window = Window.partitionBy(*keys).orderBy("span_no")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_max_df = (
        df.groupBy(*keys, "span_no")
        .agg(F.max(value_col).alias("span_max"))
        .select(
            *keys, "span_no", F.max("span_max").over(preceding_window).alias("carried")
        )
    )
    running_window = Window.partitionBy(*keys, "span_no").orderBy(position_col)
    return (
        df.withColumn("running_max", F.max(value_col).over(running_window))
        .join(preceding_max_df, [*keys, "span_no"])
        .withColumn("running_max", F.greatest("running_max", "carried"))
        .drop("span_no", "carried")
    )
