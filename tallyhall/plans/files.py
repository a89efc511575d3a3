"""Plans that export lookup tables and votes to files, and ingest votes delivered as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.payloads import parse_typed_fields
from tallyhall.operators import lookups
from tallyhall.plans.inputs import read_valid_votes
from tallyhall.plans.workspace import Workspace
from tallyhall.schemas import LONG, RAW_TOPIC, TEXT, VOTE, struct
from tallyhall.sources import list_files, vote_files
from tallyhall.sources.dataset import Dataset
from tallyhall.sources.ledger import VoteLedger, backfill_departments
from tallyhall.streaming.intake import ENRICHED_FIELDS, start_publisher
from tallyhall.streaming.runtime import await_queries


def load_candidates_file(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the candidate list as CSV, and read it back as a lookup table deduplicated by id."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    path = list_files.write_candidates(data["candidates"], workspace.path("candidates"))
    return lookups.latest_candidates(list_files.read_candidates(spark, path))


def load_communes_file(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the commune register as a JSON array, and read back the records that have a code and name."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    path = list_files.write_communes(data["communes"], workspace.path("communes"))
    valid_communes = lookups.filter_valid_communes(
        list_files.read_communes(spark, path)
    )
    return valid_communes.select(
        "code", "nom", "code_departement", "code_region", "population", "centre.*"
    )


def export_votes_jsonl(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all votes as JSON Lines files, and read them back."""
    export_dir = Workspace(spark, work_dir).path("export")
    vote_files.export_votes(Dataset(spark, data_dir)["votes"], export_dir)
    return vote_files.read_export(spark, export_dir)


def enrich_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the location and candidate attributes of typed votes with values from the lookup tables."""
    data = Dataset(spark, data_dir)
    return lookups.enrich_votes(
        data["votes"], data["communes"], data["candidates"]
    ).select(*VOTE.names)


def publish_file_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich file votes from the lookup tables, publish them to the raw log and return the messages."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    lines = data.stream("vote_file_lines")
    log = workspace.log("raw")
    await_queries(
        start_publisher(lines, data["communes"], data["candidates"], log, workspace.run)
    )
    return log.read(RAW_TOPIC, file_name=TEXT, line_no=LONG).select(
        "file_name",
        "line_no",
        F.col("msg_key").cast("string"),
        "msg_value",
        parse_typed_fields(
            "msg_value", struct(*(VOTE[name] for name in ENRICHED_FIELDS))
        ),
    )


def merge_file_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the ledger of live votes, merge the file votes into it by id, and flag conflicts."""
    data = Dataset(spark, data_dir)
    ledger = VoteLedger(spark, Workspace(spark, work_dir).path("ledger"))
    ledger.merge_live(read_valid_votes(data))
    ledger.merge_files(data["vote_file_lines"], data["candidates"])
    return ledger.read()


def backfill_department_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the stored department counts with valid file votes, applying each file only once."""
    data = Dataset(spark, data_dir)
    return backfill_departments(
        data["stored_department_block"],
        data["vote_file_lines"],
        data["communes"],
        data["candidates"],
        Workspace(spark, work_dir).folder,
    )
