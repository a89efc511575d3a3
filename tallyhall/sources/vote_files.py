"""Read and write votes as JSON Lines files, which omit the candidate name, party and block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.core.tables import BatchFolder
from tallyhall.functions.basics import percent_decode
from tallyhall.schemas import FILE_VOTE
from tallyhall.sources.logs import file_stream_reader

_FILE_NAME_PARTITION_PREFIX = "file_name="


def export_votes(votes_df: DataFrame, folder: str) -> str:
    """Write the votes to ``folder``, replacing any previous export, and return the output path."""
    writer = votes_df.select(*FILE_VOTE.names).write.option("ignoreNullFields", False)
    return BatchFolder(votes_df.sparkSession, folder).publish(writer.json)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the votes from the latest export in ``folder``."""
    latest_path = BatchFolder(spark, folder).latest_path()
    return spark.read.schema(FILE_VOTE).json(latest_path, mode="FAILFAST")


def stream_vote_lines(spark: SparkSession, inbox_path: str) -> DataFrame:
    """Stream the non-blank lines of all files under ``inbox_path`` as ``file_name`` and ``line_text``.

    A file too large for a single writer may be delivered as part files in a directory named
    ``file_name=<percent-encoded name>``.
    """
    lines_df = (
        file_stream_reader(spark).option("recursiveFileLookup", True).text(inbox_path)
    )
    path = F.col("_metadata.file_path")
    parent_dir = percent_decode(
        F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    )
    partition_value = percent_decode(
        F.substr(F.col("parent"), F.lit(len(_FILE_NAME_PARTITION_PREFIX) + 1))
    )
    multipart_name = F.when(
        F.col("parent").startswith(_FILE_NAME_PARTITION_PREFIX), partition_value
    )
    non_blank_df = lines_df.filter(F.trim("value") != "").withColumn(
        "parent", parent_dir
    )
    return non_blank_df.select(
        multipart_name.otherwise(percent_decode(F.col("_metadata.file_name"))).alias(
            "file_name"
        ),
        F.col("value").alias("line_text"),
    )
