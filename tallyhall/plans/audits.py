"""Plans that audit data quality and election integrity."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import integrity, quality
from tallyhall.plans.inputs import read_classified_votes, read_valid_votes
from tallyhall.plans.workspace import Workspace
from tallyhall.sources.dataset import Dataset


def decode_raw_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the raw log to detect producer schema drift."""
    return quality.profile_payload_fields(Dataset(spark, data_dir)["vote_log"])


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw message counts to explain discrepancies in the dashboard totals."""
    data = Dataset(spark, data_dir)
    return quality.reconcile_counts(data["vote_log"], data["candidates"])


def serving_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lost and stale writes that make the two city tables inconsistent."""
    data = Dataset(spark, data_dir)
    return quality.detect_serving_drift(
        data["stored_city_minute"], data["stored_candidate_city"]
    )


def dimension_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the denormalized attributes on votes with the commune and candidate lookup tables."""
    data = Dataset(spark, data_dir)
    return quality.count_lookup_mismatches(
        data["votes"], data["communes"], data["candidates"]
    )


def channel_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected votes by channel and hour, with subtotals."""
    return quality.summarize_channel_quality(
        read_classified_votes(Dataset(spark, data_dir))
    )


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key skew and out-of-order timestamps in each partition of the raw log."""
    return quality.measure_partition_health(Dataset(spark, data_dir)["vote_log"])


def duplicate_vote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vote ids that were counted more than once, distinguishing resends from conflicts."""
    return integrity.duplicate_ids(read_valid_votes(Dataset(spark, data_dir)))


def one_vote_per_voter_recount(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recount with only each voter's first valid vote, and write the removed votes for audit."""
    valid_votes = read_valid_votes(Dataset(spark, data_dir))
    removed_votes = (
        Workspace(spark, work_dir)
        .table("removed_votes")
        .replace(integrity.surplus_votes(valid_votes))
    )
    return integrity.recount_excluding(valid_votes, removed_votes)


def station_rejection_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the stations whose rejection rate is far above the national rate."""
    return integrity.detect_rejection_outliers(
        read_classified_votes(Dataset(spark, data_dir))
    )


def station_vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a station sent a burst of votes, nearly all for one candidate."""
    return integrity.detect_vote_bursts(read_valid_votes(Dataset(spark, data_dir)))


def vote_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vote ids connected by shared voters into cases for investigation."""
    return integrity.find_identity_clusters(read_valid_votes(Dataset(spark, data_dir)))
