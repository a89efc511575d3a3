"""Publish and read the dashboard report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhall.core.tables import BatchFolder, empty_frame
from tallyhall.operators import reports
from tallyhall.schemas import DOUBLE, LONG, TEXT, Serving, struct
from tallyhall.sources import geojson

logger = logging.getLogger(__name__)

_PANEL_SCHEMA = struct(panel=TEXT, item=TEXT, label=TEXT, votes=LONG, rate=DOUBLE)


def refresh_report(
    tables: Serving[DataFrame],
    candidates: DataFrame,
    communes: DataFrame,
    folder: str,
    header: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the report in ``folder``, partitioned by panel and including any ``header``, and return its rows.

    All panels are replaced atomically. If both city tables are empty, nothing is written and the result is empty.
    """
    spark = candidates.sparkSession
    empty_df = empty_frame(spark, _PANEL_SCHEMA)
    if not reports.has_city_counts(tables):
        logger.warning(
            "No report: the city tables are empty. Are the counts and the loader running?"
        )
        return empty_df
    panels = reports.build_all_panels(tables, candidates, communes).unionByName(
        header or empty_df, allowMissingColumns=True
    )
    BatchFolder(spark, folder).publish(panels.write.partitionBy("panel").parquet)
    return read_report(spark, folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published report."""
    return BatchFolder(spark, folder).read(_PANEL_SCHEMA)


def refresh_map(
    department_block: DataFrame, boundaries_path: str, folder: str
) -> str | None:
    """Publish the department boundaries styled by leading block and return the layer's path.

    Logs a warning and returns None if the boundary file is missing or unreadable, since the report
    is still useful without a map.
    """
    try:
        features = geojson.read_features(department_block.sparkSession, boundaries_path)
    except (FileNotFoundError, ValueError) as error:
        logger.warning("No map layer: %s", error)
        return None
    return geojson.write_layer(reports.map_layer(features, department_block), folder)
