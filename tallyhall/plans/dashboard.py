"""Plans that build the dashboard from the stored serving tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import reports
from tallyhall.plans.inputs import read_stored_tables
from tallyhall.plans.workspace import Workspace
from tallyhall.sources import geojson
from tallyhall.sources.dashboard import refresh_report
from tallyhall.sources.dataset import Dataset


def dashboard_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and publish all dashboard panels in one run."""
    data = Dataset(spark, data_dir)
    report_dir = Workspace(spark, work_dir).path("report")
    return refresh_report(
        read_stored_tables(data), data["candidates"], data["communes"], report_dir
    ).drop("rate")


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vote total and the leading candidate."""
    data = Dataset(spark, data_dir)
    return reports.headline_kpis(data["stored_candidate_city"], data["candidates"])


def candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidates by their stored votes."""
    data = Dataset(spark, data_dir)
    return reports.candidate_ranking(data["stored_candidate_city"], data["candidates"])


def votes_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored votes per political block, with chart labels and colours."""
    data = Dataset(spark, data_dir)
    return reports.votes_by_block(data["stored_candidate_city"], data["candidates"])


def votes_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored votes per party, with chart colours."""
    data = Dataset(spark, data_dir)
    return reports.votes_by_party(
        data["stored_candidate_city"], data["candidates"], data["party_colours"]
    )


def votes_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national time series of stored votes per minute."""
    return reports.votes_per_minute(Dataset(spark, data_dir)["stored_city_minute"])


def top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communes by stored votes."""
    data = Dataset(spark, data_dir)
    return reports.top_communes(data["stored_city_minute"], data["communes"])


def dominant_block_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading block of each department and its vote share."""
    return reports.leading_blocks(Dataset(spark, data_dir)["stored_department_block"])


def dominant_block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary table of leading blocks shown below the map."""
    return reports.leading_block_summary(
        Dataset(spark, data_dir)["stored_department_block"]
    )


def department_map_layer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Style each map feature by its leading block, and publish the layer as GeoJSON."""
    data = Dataset(spark, data_dir)
    layer = reports.map_layer(
        data["department_shapes"], data["stored_department_block"]
    )
    features = layer.withColumn("geometry", geojson.outline_to_polygon("outline")).drop(
        "outline"
    )
    geojson.write_layer(features, Workspace(spark, work_dir).path("map"))
    return layer.drop("outline")


def enriched_serving_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city serving table enriched with timestamps, names and parties."""
    data = Dataset(spark, data_dir)
    return reports.enrich_city_counts(
        data["stored_city_minute"], data["candidates"], data["communes"]
    )
