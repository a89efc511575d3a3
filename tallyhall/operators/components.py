"""Distributed connected components for graphs too large for one machine.

Each iteration points every node at its minimum neighbour, applies a few rounds of pointer jumping, and
replaces each edge's endpoints with their ancestors. This is the connect, shortcut and alter scheme of Liu
and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019). The iteration count
grows with the logarithm of the component size rather than with its diameter. Neighbours are only
aggregated to their minimum, and joins are broadcast or salted, so nodes may have arbitrarily high degree.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.core.joins import is_small, join_lookup
from tallyhall.core.storage import materialize, scratch_folder

_POINTER_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame, path: str | None = None) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the minimum node in that component.

    ``edges`` must have two columns of the same orderable type. Nodes with only self-loops are excluded.
    The result is materialized at ``path``, or in the shared folder by default.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        for iteration in itertools.count():
            oriented_edges = materialize(
                _orient_edges(edges), f"{scratch_dir}/{iteration}/edges"
            )
            if _is_star_forest(oriented_edges):
                break
            edges = _contract_edges(oriented_edges, f"{scratch_dir}/{iteration}")
        roots = oriented_edges.select("low", "low").distinct()
        return materialize(oriented_edges.union(roots).toDF("node", "component"), path)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its ``high`` to its ``low`` endpoint, and deduplicate."""
    src, dst = edges.columns
    non_loop_edges = edges.filter(F.col(src) != F.col(dst))
    return non_loop_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    ).distinct()


def _contract_edges(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Move edges closer to each component's minimum node while preserving the components."""
    # The edge count is an upper bound on the pointer count.
    can_broadcast = is_small(edges)
    scratch_paths = (f"{scratch_dir}/{index}" for index in itertools.count())

    def materialize_if_large(df: DataFrame) -> DataFrame:
        # A salted join reads its input twice, which would double the work with each chained join.
        return df if can_broadcast else materialize(df, next(scratch_paths))

    def follow_pointers(df: DataFrame, endpoint: str, pointers: DataFrame) -> DataFrame:
        """Replace each row's ``endpoint`` node with its pointer target, if it has one."""
        pointers = pointers.toDF(endpoint, "target")
        if can_broadcast:
            joined = df.join(F.broadcast(pointers), endpoint, "left")
        else:
            joined = join_lookup(df, pointers, endpoint, df.columns, "left")
        return joined.withColumn(endpoint, F.coalesce("target", endpoint)).select(
            *df.columns
        )

    ancestors = parents = materialize_if_large(
        edges.groupBy("high").agg(F.min("low").alias("low"))
    )
    for _ in range(_POINTER_JUMPS_PER_PASS):
        ancestors = materialize_if_large(follow_pointers(ancestors, "low", parents))
    relabelled = materialize_if_large(
        follow_pointers(edges.withColumn("origin", F.col("high")), "high", ancestors)
    )
    # Emit an edge between the two ancestors, and another linking the original high node to its ancestor.
    return follow_pointers(relabelled, "low", ancestors).select(
        "high", F.explode(F.array("low", "origin"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("has_lower")
    )
    return nodes.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
