"""Read and write department boundaries as GeoJSON. ``geometry`` stays a JSON string to avoid data loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.core import storage
from tallyhall.functions.payloads import to_compact_json
from tallyhall.operators.spatial import is_finite
from tallyhall.sources import documents

_FEATURE_COLLECTION_DDL = "features array<struct<properties: struct<code: string, nom: string>, geometry: string>>"
_POLYGON_DDL = "array<array<array<double>>>"


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature collection as rows of ``feature_no`` (in file order), ``code``, ``nom`` and ``geometry``.

    Raises ``FileNotFoundError`` if the file is missing and ``ValueError`` if it is not a feature collection.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no boundary file at {path}")
    collection = spark.read.schema(_FEATURE_COLLECTION_DDL).json(
        path, multiLine=True, mode="DROPMALFORMED"
    )
    if collection.filter(F.isnotnull("features")).isEmpty():
        raise ValueError(f"The boundary file {path} is no GeoJSON feature collection")
    features = collection.select(F.posexplode("features").alias("position", "feature"))
    feature_no = (F.col("position") + 1).cast("long").alias("feature_no")
    return features.select(feature_no, "feature.properties.*", "feature.geometry")


def explode_boundary_points(features: DataFrame) -> DataFrame:
    """Explode geometries to one row per point, with 1-based polygon, ring and point indexes in file order."""
    geometry_type = F.get_json_object("geometry", "$.type")
    polygon, multipolygon = (
        F.from_json("geometry", f"coordinates {ddl}")
        for ddl in (_POLYGON_DDL, f"array<{_POLYGON_DDL}>")
    )
    polygons = F.when(geometry_type == "Polygon", F.array(polygon.coordinates)).when(
        geometry_type == "MultiPolygon", multipolygon.coordinates
    )
    parts = features.withColumns(
        {"geometry_type": geometry_type, "parts": polygons}
    ).drop("geometry")
    for index_col in ("polygon_no", "ring_no", "point_no"):
        parts = parts.select(
            *parts.drop("parts").columns,
            F.posexplode("parts").alias(index_col, "parts"),
        )
        parts = parts.withColumn(index_col, F.col(index_col) + 1)
    return parts.withColumns({"lon": F.get("parts", 0), "lat": F.get("parts", 1)}).drop(
        "parts"
    )


def outline_to_polygon(outline_col: str) -> Column:
    """Convert a ring of points to a closed GeoJSON polygon, or null if it has fewer than three valid points."""
    ring = F.transform(
        F.filter(outline_col, is_finite), lambda point: F.array(point.lon, point.lat)
    )
    first = F.slice(ring, 1, 1)
    last = F.slice(ring, -1, 1)
    closed_ring = F.when(first == last, ring).otherwise(F.concat(ring, first))
    polygon = F.struct(
        F.lit("Polygon").alias("type"), F.array(closed_ring).alias("coordinates")
    )
    return F.when(F.size(closed_ring) > 3, to_compact_json(polygon))


def write_layer(features: DataFrame, folder: str) -> str:
    """Export features as ``departments.geojson``, and return the file's path.

    All columns but ``feature_no`` and ``geometry`` become properties.
    """
    feature_json = F.format_string(
        '{"type":"Feature","id":%s,"properties":%s,"geometry":%s}',
        "feature_no",
        to_compact_json(F.struct(*features.drop("feature_no", "geometry").columns)),
        F.coalesce("geometry", F.lit("null")),
    )
    envelope = ('{"type":"FeatureCollection","features":[', "]}")
    return documents.write_json_array(
        features, feature_json, "feature_no", folder, "departments.geojson", envelope
    )
