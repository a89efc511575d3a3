"""Grid-based spatial joins: distance self-joins and point-in-polygon joins.

The points are locations, such as communes, whose count does not grow with vote volume.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.joins import prepare_static_lookup
from tallyhall.core.storage import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")

# A cell is small enough that all its points are within the search radius of each other. A tile is a
# larger cube of whole cells, and a site's search radius overlaps at most two tiles along each axis.
_CELLS_PER_RADIUS = 4
_RADII_PER_TILE = 2

_BANDS_PER_DEGREE = 20


@dataclass(frozen=True)
class Neighbourhoods:
    """The result of a radius search, stored as groups of points rather than individual pairs.

    A *site* is all points with the same coordinates, and a *cell* is all points in one grid cube.
    Each group is identified by its lowest point id together with its size. ``points`` is the input
    with ``site``, ``site_size``, ``cell`` and ``cell_size`` added.

    Each row of ``reach`` links a ``site`` in ``cell`` to a ``group`` of ``size`` points in
    ``group_cell``, all within the search radius of the site. A site's groups cover each of its
    neighbours exactly once, including the site's own points.
    """

    points: DataFrame
    reach: DataFrame


def has_valid_coordinates(point: Column) -> Column:
    """Return whether the struct's ``lon`` and ``lat`` are within their valid ranges."""
    return point.lon.between(-180, 180) & point.lat.between(-90, 90)


def find_neighbourhoods(
    points: DataFrame,
    id_column: str,
    position_column: str,
    distance_km: float,
    per: Sequence[str] = (),
) -> Neighbourhoods:
    """Find the points that share the ``per`` columns and are within a great-circle distance of each other.

    Points are indexed on a 3D grid, so the poles and the antimeridian need no special handling. Each
    site is compared with a bounded number of nearby cells, and with individual sites only in cells
    partly within its radius. A dense cluster therefore costs one row per nearby site, not one per pair.
    """
    projected = points.withColumns(
        _to_scaled_cartesian(F.col(position_column), distance_km)
    )
    grid_columns = {
        f"cube_{axis}": F.floor(F.col(axis) * _CELLS_PER_RADIUS) for axis in _AXES
    }
    projected = projected.withColumns(grid_columns)
    for group, keys in (
        ("cell", [*per, *grid_columns]),
        ("site", [*per, *grid_columns, *_AXES]),
    ):
        window = Window.partitionBy(*keys)
        projected = projected.withColumns(
            {
                group: F.min(id_column).over(window),
                f"{group}_size": F.count("*").over(window),
            }
        )
    indexed_points = materialize(projected.drop(*grid_columns))
    sites = indexed_points.filter(F.col(id_column) == F.col("site"))
    return Neighbourhoods(
        indexed_points.drop(*_AXES), _find_neighbour_groups(sites, per)
    )


def join_points_to_polygons(
    points: DataFrame, id_column: str, position_column: str, shapes: DataFrame
) -> DataFrame:
    """Return the point id and ``feature_no`` for each polygon containing a point, using the even-odd rule.

    Coordinates are treated as planar. Each point is tested only against edges in its latitude band.
    """
    x = F.col(position_column).lon
    y = F.col(position_column).lat
    probes = points.filter(is_finite(F.col(position_column))).withColumn(
        "band", _latitude_band(y)
    )
    start, end = F.col("start"), F.col("end")
    intersection_x = start.lon + F.try_divide(
        (y - start.lat) * (end.lon - start.lon), end.lat - start.lat
    )
    crossings = probes.join(_edges_by_band(shapes), "band").filter(
        x.between(F.col("west"), F.col("east"))
        & ((start.lat > y) != (end.lat > y))
        & (x < intersection_x)
    )
    crossing_counts = crossings.groupBy(id_column, "feature_no").count()
    return crossing_counts.filter(F.col("count") % 2 == 1).drop("count")


def is_finite(point: Column) -> Column:
    """Return whether both coordinates are finite (not null, NaN or infinite). The result is never null."""
    return F.coalesce(
        (F.abs(point.lon) < math.inf) & (F.abs(point.lat) < math.inf), F.lit(False)
    )


def _to_scaled_cartesian(position: Column, distance_km: float) -> dict[str, Column]:
    """Convert to 3D Cartesian coordinates, scaled so that points ``distance_km`` apart are 1 unit apart."""
    radius = 1 / (2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM)))
    lon = F.radians(position.lon)
    lat = F.radians(position.lat)
    return {
        "x": radius * F.cos(lat) * F.cos(lon),
        "y": radius * F.cos(lat) * F.sin(lon),
        "z": radius * F.sin(lat),
    }


def _tile_index(coordinate: Column) -> Column:
    return F.floor(coordinate / _RADII_PER_TILE)


def _within_radius(deltas: Iterable[Column]) -> Column:
    return sum(delta * delta for delta in deltas) <= 1


def _find_intersecting_cells(sites: DataFrame, per: Sequence[str]) -> DataFrame:
    """Join each site to the cells whose bounding box intersects its search radius.

    ``whole`` is true if the box lies entirely within the radius.
    """
    bounding_boxes = sites.groupBy(*per, F.col("cell").alias("group_cell")).agg(
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        *(_tile_index(F.min(axis)).alias(f"tile_{axis}") for axis in _AXES),
    )
    # Each site fans out to many rows, so repartition across all cores even when there are few sites.
    num_partitions = sites.sparkSession.sparkContext.defaultParallelism
    probes = sites.select(*per, "site", "cell", *_AXES).repartition(
        num_partitions, "site"
    )
    for axis in _AXES:
        nearby_tiles = F.sequence(
            _tile_index(F.col(axis) - 1), _tile_index(F.col(axis) + 1)
        )
        probes = probes.withColumn(f"tile_{axis}", F.explode(nearby_tiles))

    # Signed distances from the site to the box's two faces on each axis; negative means inside.
    face_distances = [
        (F.col(f"min_{axis}") - F.col(axis), F.col(axis) - F.col(f"max_{axis}"))
        for axis in _AXES
    ]
    intersects_box = _within_radius(
        F.greatest(*pair, F.lit(0.0)) for pair in face_distances
    )
    contains_box = _within_radius(F.least(*pair) for pair in face_distances)
    in_same_tile = probes.join(
        prepare_static_lookup(bounding_boxes),
        [*per, *(f"tile_{axis}" for axis in _AXES)],
    )
    return in_same_tile.filter(intersects_box).withColumn("whole", contains_box)


def _find_neighbour_groups(sites: DataFrame, per: Sequence[str]) -> DataFrame:
    # A cell entirely within the radius is joined as one group; other cells are joined site by site.
    exploded = sites.withColumn("whole", F.explode(F.lit([True, False])))
    groups = exploded.filter(~F.col("whole") | (F.col("site") == F.col("cell"))).select(
        F.col("cell").alias("group_cell"),
        "whole",
        F.col("site").alias("group"),
        F.when(F.col("whole"), F.col("cell_size"))
        .otherwise(F.col("site_size"))
        .alias("size"),
        F.struct(*_AXES).alias("at"),
    )
    joined = _find_intersecting_cells(sites, per).join(
        prepare_static_lookup(groups), ["group_cell", "whole"]
    )
    neighbours = joined.filter(
        _within_radius(F.col(axis) - F.col("at")[axis] for axis in _AXES)
    )
    return neighbours.select("site", "cell", "group", "size", "group_cell")


def _latitude_band(lat: Column) -> Column:
    # Clamp the latitude to bound the number of bands per edge, even for out-of-range coordinates.
    return F.floor(
        F.greatest(F.least(lat, F.lit(90.0)), F.lit(-90.0)) * _BANDS_PER_DEGREE
    )


def _edges_by_band(shapes: DataFrame) -> DataFrame:
    rings = shapes.select("feature_no", F.filter("outline", is_finite).alias("ring"))
    ring = F.col("ring")
    next_vertices = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    polygons = rings.filter(F.size(ring) >= 3).select(
        "feature_no",
        F.array_min(ring.lon).alias("west"),
        F.array_max(ring.lon).alias("east"),
        F.arrays_zip(ring, next_vertices).alias("edges"),
    )
    edges = polygons.select(
        "feature_no", "west", "east", F.inline("edges").alias("start", "end")
    )
    bands = F.sequence(
        _latitude_band(F.col("start.lat")), _latitude_band(F.col("end.lat"))
    )
    return edges.withColumn("band", F.explode(bands))
