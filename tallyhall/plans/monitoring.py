"""Streaming plans that monitor the typed votes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators.validation import classify_votes, filter_valid_votes
from tallyhall.plans.workspace import Workspace
from tallyhall.sources.dataset import Dataset
from tallyhall.sources.replay import Replay
from tallyhall.streaming import rankings, watchers
from tallyhall.streaming.portions import start_staging, stream_staged_rows
from tallyhall.streaming.retries import RetryTracker
from tallyhall.streaming.runtime import await_queries


def stream_rejection_rate_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor each channel's rejection rate over 15-minute sliding windows and raise alerts."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    classified = classify_votes(data.stream("votes"), data["candidates"])
    table = workspace.keyed_table("rejection_rates", watchers.REJECTION_RATES)
    await_queries(watchers.start_rejection_alerts(classified, table, workspace.run))
    return table.read()


def stream_station_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each polling station's activity so that outages appear as gaps between sessions."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("station_activity", watchers.STATION_ACTIVITY)
    await_queries(
        watchers.start_station_activity(data.stream("votes"), table, workspace.run)
    )
    return watchers.build_station_sessions(table.read())


def stream_repeat_voter_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of voters who cast more than one valid vote."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    valid_votes = filter_valid_votes(data.stream("votes"), data["candidates"]).select(
        *watchers.SIGHTING_FIELDS
    )
    staging_table = workspace.table("portions")
    await_queries(
        start_staging(valid_votes, staging_table, workspace.run.part("portions"))
    )
    staged_votes = stream_staged_rows(staging_table, valid_votes.schema)
    sightings_table = workspace.table("sightings")
    alerts_table = workspace.keyed_table("repeat_voters", watchers.REPEAT_VOTERS)
    await_queries(
        watchers.start_voter_sightings(
            staged_votes, sightings_table, workspace.run.part("sightings")
        )
    )
    await_queries(
        watchers.start_repeat_voter_alerts(
            sightings_table, alerts_table, workspace.run.part("alerts")
        )
    )
    return alerts_table.read()


def stream_rejected_then_accepted(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check whether each rejected voter cast a valid vote within 15 minutes."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    tracker = RetryTracker(spark, workspace.path("retries"))
    await_queries(
        tracker.start(
            classify_votes(data.stream("votes"), data["candidates"]), workspace.run
        )
    )
    return tracker.read()


def stream_live_rankings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the candidate ranking and the top ten communes on each micro-batch."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    votes = filter_valid_votes(data["votes"], data["candidates"]).select(
        "candidate_id", "city_code", "ingestion_ts"
    )
    rankings_table = workspace.table("rankings")
    for stream in Replay(votes, ["ingestion_ts"], workspace.path("replay")):
        await_queries(
            rankings.start_top_n_rankings(stream, rankings_table, workspace.run)
        )
    return rankings_table.read(rankings.RANKING_SCHEMA)
