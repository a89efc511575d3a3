"""Geospatial analysis of results: commune boundary checks, block strongholds and smoothed vote shares."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.grouping import top_by_votes
from tallyhall.core.joins import prepare_static_lookup, is_small
from tallyhall.core.storage import checkpoint, materialize
from tallyhall.core.tables import empty_frame
from tallyhall.functions.basics import total
from tallyhall.operators import lookups, spatial
from tallyhall.operators.components import connected_components
from tallyhall.operators.results import city_block_votes
from tallyhall.schemas import DOUBLE, LONG, TEXT, struct

NEIGHBOUR_RADIUS_KM = 10.0

_SMOOTHED_SCHEMA = struct(city_code=TEXT, block=TEXT, votes=LONG, share=DOUBLE)


class _BlockColumns(NamedTuple):
    """A political block, the names of its per-commune vote and share columns, and its national share."""

    name: str
    votes: str
    share: str
    national_share: float


def check_commune_boundaries(
    communes: DataFrame, shapes: DataFrame, city_minute: DataFrame
) -> DataFrame:
    """Check whether each commune's centre lies within the department its votes are attributed to."""
    latest_communes = lookups.latest_communes(communes, "code_departement", "centre")
    polygon_matches = spatial.join_points_to_polygons(
        latest_communes, "city_code", "centre", shapes
    )
    located = (
        polygon_matches.join(
            prepare_static_lookup(shapes.select("feature_no", "code")), "feature_no"
        )
        .groupBy("city_code")
        .agg(
            F.min_by("code", "feature_no").alias("located_code"),
            F.count("*").alias("features"),
        )
    )
    votes = city_minute.groupBy("city_code").agg(F.sum("votes_count").alias("votes"))
    verdict = (
        F.when(~spatial.is_finite(F.col("centre")), "no_centre")
        .when(F.isnull("features"), "off_map")
        .when(F.col("located_code") == F.col("code_departement"), "agrees")
        .otherwise("differs")
    )
    joined = latest_communes.join(located, "city_code", "left").join(
        votes, "city_code", "left"
    )
    return joined.select(
        F.col("city_code").alias("code"),
        "code_departement",
        "located_code",
        verdict.alias("verdict"),
        F.zeroifnull("votes").alias("votes"),
    )


def find_strongholds(
    valid_votes: DataFrame,
    candidates: DataFrame,
    communes: DataFrame,
    distance_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Group communes with the same leading block into connected components of neighbours within ``distance_km``."""
    by_city = city_block_votes(valid_votes, candidates).groupBy("city_code")
    leaders = by_city.agg(top_by_votes("block", "votes").alias("block")).join(
        _geolocated_communes(communes), "city_code"
    )
    neighbourhoods = spatial.find_neighbourhoods(
        leaders, "city_code", "centre", distance_km, per=["block"]
    )

    # All communes in a grid cell are neighbours, so components can be computed at the cell level.
    components = connected_components(
        neighbourhoods.reach.select("cell", "group_cell")
    ).toDF("cell", "area")
    members = neighbourhoods.points.join(components, "cell", "left").withColumn(
        "stronghold_id", F.coalesce("area", "cell")
    )
    size = F.count("*").over(Window.partitionBy("stronghold_id"))
    return members.select(
        "city_code", "block", "stronghold_id", size.alias("stronghold_size")
    )


def compute_smoothed_shares(
    city_minute: DataFrame,
    candidates: DataFrame,
    communes: DataFrame,
    distance_km: float = NEIGHBOUR_RADIUS_KM,
    prior_votes: float = 5.0,
    num_iterations: int = 10,
) -> DataFrame:
    """Compute block shares per commune, smoothing communes with few votes toward their neighbours.

    Shares are initialized to the national shares. Each iteration adds ``prior_votes`` pseudo-counts to a
    commune's own votes, split by its neighbours' mean shares, or by the national shares if it has none.
    """
    grouped = lookups.with_block(city_minute, candidates).groupBy("city_code", "block")
    counts = materialize(
        grouped.agg(total(F.greatest("votes_count", F.lit(0))).alias("votes"))
    )
    # The candidate list bounds the number of blocks. Pivoting them to columns keeps each iteration at one row per edge.
    national_votes = dict(
        counts.groupBy("block").sum("votes").orderBy("block").collect()
    )
    total_votes = sum(national_votes.values())
    if not total_votes:
        return empty_frame(city_minute.sparkSession, _SMOOTHED_SCHEMA)
    blocks = [
        _BlockColumns(
            name, f"votes_{index}", f"share_{index}", national_votes[name] / total_votes
        )
        for index, name in enumerate(national_votes)
    ]

    pivoted_votes = counts.groupBy("city_code").agg(
        *(
            F.sum(F.when(F.col("block") == block.name, F.col("votes"))).alias(
                block.votes
            )
            for block in blocks
        )
    )
    commune_votes = (
        _geolocated_communes(communes)
        .join(pivoted_votes, "city_code", "left")
        .fillna(0)
    )
    neighbourhoods = spatial.find_neighbourhoods(
        commune_votes, "entry_no", "centre", distance_km
    )
    adjacency = materialize(neighbourhoods.reach.select("site", "group", "size"))

    shares = neighbourhoods.points.drop("centre").withColumns(
        {b.share: F.lit(b.national_share) for b in blocks}
    )
    # There are at most two groups per commune.
    can_broadcast = is_small(neighbourhoods.points)
    for _ in range(num_iterations):
        group_shares = _sum_shares_by_group(shares, blocks)
        neighbour_groups = adjacency.join(
            F.broadcast(group_shares) if can_broadcast else group_shares,
            ["group", "size"],
        )
        shares = checkpoint(
            _run_smoothing_step(shares, neighbour_groups, blocks, prior_votes)
        )
    block_structs = (
        F.struct(
            F.lit(name).alias("block"),
            F.col(votes_col).alias("votes"),
            F.col(share_col).alias("share"),
        )
        for name, votes_col, share_col, _ in blocks
    )
    return shares.select("city_code", F.inline(F.array(*block_structs)))


def _geolocated_communes(communes: DataFrame) -> DataFrame:
    return lookups.latest_communes(communes, "centre").filter(
        spatial.has_valid_coordinates(F.col("centre"))
    )


def _sum_shares_by_group(shares: DataFrame, blocks: list[_BlockColumns]) -> DataFrame:
    """Sum the commune shares per grid cell and per site."""
    group_structs = (
        F.struct(F.col(level).alias("group"), F.col(f"{level}_size").alias("size"))
        for level in ("cell", "site")
    )
    members = shares.select("*", F.inline(F.array_distinct(F.array(*group_structs))))
    return members.groupBy("group", "size").agg(
        *(F.sum(block.share).alias(block.share) for block in blocks)
    )


def _run_smoothing_step(
    shares: DataFrame,
    neighbour_groups: DataFrame,
    blocks: list[_BlockColumns],
    prior_votes: float,
) -> DataFrame:
    """Run one iteration. A commune's neighbours are all other members of the groups in range of its site."""
    neighbour_totals = neighbour_groups.groupBy("site").agg(
        (F.sum("size") - 1).alias("neighbours"),
        F.struct(*(F.sum(block.share).alias(block.share) for block in blocks)).alias(
            "nearby"
        ),
    )
    total_weight = sum(F.col(block.votes) for block in blocks) + prior_votes

    def compute_next_share(block: _BlockColumns) -> Column:
        mean = F.try_divide(
            F.col("nearby")[block.share] - F.col(block.share), "neighbours"
        )
        return (
            F.col(block.votes)
            + prior_votes * F.coalesce(mean, F.lit(block.national_share))
        ) / total_weight

    updated = shares.join(neighbour_totals, "site").withColumns(
        {block.share: compute_next_share(block) for block in blocks}
    )
    return updated.select(*shares.columns)
