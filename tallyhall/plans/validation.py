"""Plans that validate votes from the raw log or a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.operators import sampling, validation
from tallyhall.plans.inputs import read_classified_votes, read_valid_votes
from tallyhall.plans.settings import SEED
from tallyhall.plans.workspace import Workspace
from tallyhall.schemas import REJECTED_TOPIC, TEXT, VALID_TOPIC
from tallyhall.sources.dataset import Dataset
from tallyhall.sources.vote_tables import VoteTables
from tallyhall.streaming.runtime import await_queries
from tallyhall.streaming.validator import start_validator


def validate_raw_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route each raw message to the valid or rejected topic and return the messages from both."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    output_log = workspace.log("validated")
    await_queries(
        start_validator(
            data.stream("vote_log"), data["candidates"], output_log, workspace.run
        )
    )
    return output_log.read(error_reason=TEXT).select(
        "partition_no",
        "msg_offset",
        F.col("topic").alias("out_topic"),
        F.col("msg_key").cast("string").alias("out_key"),
        "error_reason",
        F.col("msg_value").alias("out_value"),
    )


def typed_valid_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the valid messages into a table with the declared vote schema."""
    return _materialize_typed_stream(
        Dataset(spark, data_dir), Workspace(spark, work_dir), VALID_TOPIC
    )


def typed_rejected_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the rejected messages into a table with the columns needed to trace each one."""
    return _materialize_typed_stream(
        Dataset(spark, data_dir), Workspace(spark, work_dir), REJECTED_TOPIC
    )


def classify_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the typed votes into valid and rejected tables and return the rows from both."""
    tables = VoteTables(spark, Workspace(spark, work_dir).path("votes"))
    tables.replace(read_classified_votes(Dataset(spark, data_dir)))
    return tables.classified()


def rule_failure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes per combination of failed validation rules."""
    data = Dataset(spark, data_dir)
    return validation.rule_failure_matrix(data["votes"], data["candidates"])


def rejection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid count, rejected count and rejection rate."""
    return validation.rejection_kpis(read_classified_votes(Dataset(spark, data_dir)))


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects into known fractions of the valid votes and return each vote's validation result."""
    data = Dataset(spark, data_dir)
    corrupted_votes = sampling.inject_defects(read_valid_votes(data), SEED)
    return validation.classify_votes(corrupted_votes, data["candidates"]).select(
        "source_vote_id",
        "source_candidate_id",
        "defect",
        "vote_id",
        "candidate_id",
        "signature_ok",
        "error_reason",
    )


def _materialize_typed_stream(
    data: Dataset, workspace: Workspace, topic: str
) -> DataFrame:
    routed = validation.route_messages(data.stream("vote_log"), data["candidates"])
    parsed = validation.parse_routed_messages(routed, topic).drop("msg_time")
    table = workspace.table(topic)
    await_queries(workspace.run.part(topic).start(parsed, table.append))
    return table.read(parsed.schema)
