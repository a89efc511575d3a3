"""Plans that aggregate election results by geography and time."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import geography, results, timelines
from tallyhall.plans.inputs import read_valid_votes
from tallyhall.plans.settings import POLLS_CLOSE, POLLS_OPEN
from tallyhall.sources.dataset import Dataset


def department_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each department's leading block from the typed votes as a batch job."""
    return results.department_leaders(read_valid_votes(Dataset(spark, data_dir)))


def commune_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner, runner-up, margin and vote share for each commune."""
    data = Dataset(spark, data_dir)
    return results.commune_winners(read_valid_votes(data), data["communes"])


def turnout_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute valid votes per inhabitant and reporting communes for each department."""
    data = Dataset(spark, data_dir)
    return results.turnout_by_department(read_valid_votes(data), data["communes"])


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up block totals and shares at the commune, department, region and national levels."""
    data = Dataset(spark, data_dir)
    return results.territory_rollup(
        data["stored_city_minute"], data["communes"], data["candidates"]
    )


def candidate_best_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's top ten communes by vote count."""
    data = Dataset(spark, data_dir)
    return results.top_communes_by_candidate(
        data["stored_candidate_city"], data["communes"]
    )


def cumulative_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative national standings for each minute."""
    return timelines.cumulative_standings(
        Dataset(spark, data_dir)["stored_candidate_city"]
    )


def department_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each department's leading block changed."""
    return timelines.detect_lead_changes(read_valid_votes(Dataset(spark, data_dir)))


def department_activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled, per-minute time series for each department over polling hours."""
    data = Dataset(spark, data_dir)
    return timelines.build_activity_series(
        data["stored_city_minute"], data["communes"], POLLS_OPEN, POLLS_CLOSE
    )


def commune_outline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each commune lies within the boundary of the department its votes are mapped to."""
    data = Dataset(spark, data_dir)
    return geography.check_commune_boundaries(
        data["communes"], data["department_shapes"], data["stored_city_minute"]
    )


def block_strongholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous clusters of neighbouring communes led by the same block."""
    data = Dataset(spark, data_dir)
    return geography.find_strongholds(
        read_valid_votes(data), data["candidates"], data["communes"]
    )


def smoothed_commune_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate block shares per commune, smoothing communes with few votes towards their neighbours."""
    data = Dataset(spark, data_dir)
    return geography.compute_smoothed_shares(
        data["stored_city_minute"], data["candidates"], data["communes"]
    )
