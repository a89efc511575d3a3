"""Key lookups and previews for keyed tables, ranked by the layout's sort order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.core.grouping import top_n_rows, with_rank
from tallyhall.core.joins import prepare_static_lookup
from tallyhall.core.tables import KeyedLayout
from tallyhall.functions.basics import is_non_empty

_KEY_COLUMNS = ("key_1", "key_2", "key_3")


def lookup_by_key(
    table: DataFrame, layout: KeyedLayout, value: str, limit: int | None = None
) -> DataFrame:
    """Return the rows whose first key column equals ``value``, with their rank in ``place``.

    Pass a ``limit`` unless the value is known to match few rows, such as a department code.
    """
    matches = table.filter(F.col(layout.keys[0]) == value)
    sort_cols = layout.order()[1:]
    ranked = (
        with_rank(matches, *sort_cols)
        if limit is None
        else top_n_rows(matches, limit, *sort_cols)
    )
    return ranked.select("place", *table.columns)


def batch_lookup(
    table: DataFrame, layout: KeyedLayout, requests: DataFrame, limit: int | None = None
) -> DataFrame:
    """Look up each non-empty value in the single-column ``requests`` DataFrame.

    Like ``lookup_by_key``, but adds ``request`` and ``matching_rows`` columns. Each task emits at most
    ``limit`` rows per request, regardless of how many match.
    """
    key = layout.keys[0]
    matches = table.join(
        prepare_static_lookup(requests.toDF(key).filter(is_non_empty(key))), key, "semi"
    )
    ranked = with_rank(matches, *layout.order()[1:], per=[key])
    limited = ranked if limit is None else ranked.filter(F.col("place") <= limit)
    with_counts = limited.join(
        matches.groupBy(key).agg(F.count("*").alias("matching_rows")), key
    )
    return with_counts.select(
        F.col(key).alias("request"), "place", *table.columns, "matching_rows"
    )


def preview_rows(table: DataFrame, layout: KeyedLayout, limit: int = 20) -> DataFrame:
    """Return the first rows of a table in the ``batch_lookup`` output schema, with an empty ``request``."""
    row_count = table.agg(F.count("*")).scalar().alias("matching_rows")
    return top_n_rows(table, limit, *layout.order()).select(
        F.lit("").alias("request"), "place", *table.columns, row_count
    )


def preview(
    name: str, table: DataFrame, layout: KeyedLayout, limit: int = 20
) -> DataFrame:
    """Return the first rows of a count table and its ``row_count``, in a schema shared by all tables.

    The table's last column is assumed to hold the count.
    """
    key_columns = dict(zip(_KEY_COLUMNS, map(F.col, layout.keys)))
    return preview_rows(table, layout, limit).select(
        F.lit(name).alias("table_name"),
        "place",
        *(
            key_columns.get(key_name, F.lit(None)).cast("string").alias(key_name)
            for key_name in _KEY_COLUMNS
        ),
        F.col(table.columns[-1]).alias("votes_count"),
        F.col("matching_rows").alias("row_count"),
    )
