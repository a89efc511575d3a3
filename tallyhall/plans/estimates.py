"""Plans that produce estimates from samples, sketches or models rather than exact counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.models import forecast
from tallyhall.models.block_weights import learn_block_weights
from tallyhall.models.evaluation import is_held_out, publish_metrics
from tallyhall.models.profiles import learn_profiles
from tallyhall.models.projection import project_winners
from tallyhall.models.signature_risk import SignatureRiskModel, signature_failed
from tallyhall.operators import sampling, sketches
from tallyhall.plans.inputs import read_valid_votes
from tallyhall.plans.settings import FORECAST_TIME, POLLS_CLOSE, PROJECTION_TIME, SEED
from tallyhall.plans.workspace import Workspace
from tallyhall.sources.dataset import Dataset


def stratified_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vote a random candidate using its department's block weights, to mask real choices."""
    data = Dataset(spark, data_dir)
    assigned = sampling.assign_candidates(data["votes"], data["candidates"], SEED)
    return assigned.select(
        "vote_id", "department_code", "profile", "drawn_block", "assigned_id"
    )


def quick_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's share, with a margin of error, from a 10% sample of the valid votes."""
    data = Dataset(spark, data_dir)
    return sampling.quick_count(read_valid_votes(data), data["candidates"], SEED)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 valid vote ids per department for manual audit."""
    return sampling.audit_sample(read_valid_votes(Dataset(spark, data_dir)), SEED)


def approx_distinct_voters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write voter sketches per department and hour, and estimate distinct voters at each rollup level."""
    voter_sketches = sketches.build_voter_sketches(
        read_valid_votes(Dataset(spark, data_dir))
    )
    return sketches.estimate_distinct_voters(
        Workspace(spark, work_dir).table("voter_summaries").replace(voter_sketches)
    )


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag between event time and ingestion time, per channel."""
    return sketches.estimate_ingestion_lag(Dataset(spark, data_dir)["votes"])


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter stations that send a disproportionate share of all messages."""
    return sketches.find_heavy_hitter_stations(Dataset(spark, data_dir)["votes"])


def commune_profile_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster communes into three voting profiles, write their block weights and return the assignments."""
    data = Dataset(spark, data_dir)
    profiles = learn_profiles(read_valid_votes(data), data["candidates"], SEED)
    Workspace(spark, work_dir).table("profile_weights").replace(profiles.weights)
    return profiles.communes


def territory_block_weights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and write the block probabilities for each commune, and report the holdout loss."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    fit_result = learn_block_weights(
        read_valid_votes(data), data["candidates"], data["communes"]
    )
    publish_metrics("block weights", fit_result.quality, workspace.path("quality"))
    return workspace.table("block_weights").replace(fit_result.weights)


def signature_risk_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a signature failure model, report its holdout metrics and score every vote."""
    workspace = Workspace(spark, work_dir)
    votes = Dataset(spark, data_dir)["votes"].withColumns(
        {"failed": signature_failed(), "held_out": is_held_out()}
    )
    model = SignatureRiskModel.train(
        votes.filter(~F.col("held_out")), workspace.path("model")
    )
    publish_metrics(
        "signature risk model",
        model.quality(votes.filter("held_out")),
        workspace.path("quality"),
    )
    vote_columns = (
        "vote_id",
        "voter_hash",
        "channel",
        "city_code",
        "polling_station_id",
        "event_time",
    )
    return model.score(votes).select(*vote_columns, "failed", "held_out", "risk")


def vote_volume_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Forecast each region's votes per 15-minute slot until polls close, and report the forecast error."""
    num_slots = (
        int((POLLS_CLOSE - FORECAST_TIME).total_seconds()) // forecast.SLOT_SECONDS
    )
    result = forecast.forecast_volume(
        read_valid_votes(Dataset(spark, data_dir)), FORECAST_TIME, num_slots
    )
    publish_metrics(
        "volume forecast", result.quality, Workspace(spark, work_dir).path("quality")
    )
    return result.forecasts


def department_winner_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each block's probability of winning each department from the morning's votes."""
    data = Dataset(spark, data_dir)
    return project_winners(read_valid_votes(data), data["candidates"], PROJECTION_TIME)
