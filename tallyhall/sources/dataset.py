"""Reader for an election dataset, stored as one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhall import schemas
from tallyhall.sources.logs import stream_parquet

TABLE_SCHEMAS = {
    "votes": schemas.VOTE,
    "vote_log": schemas.TEXT_KEYED_MESSAGE,
    "vote_file_lines": schemas.FILE_LINE,
    "count_updates": schemas.MESSAGE,
    "stored_city_minute": schemas.CITY_MINUTE,
    "stored_candidate_city": schemas.CANDIDATE_CITY,
    "stored_department_block": schemas.DEPARTMENT_BLOCK,
    "candidates": schemas.CANDIDATE,
    "communes": schemas.COMMUNE,
    "department_shapes": schemas.DEPARTMENT_SHAPE,
    "party_colours": schemas.PARTY_COLOUR,
}


@dataclass(frozen=True)
class Dataset:
    """Tables stored at ``folder/<name>.parquet``. Index by name to read one, e.g. ``dataset["votes"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream. File order is not guaranteed; use ``Replay`` for ordered input."""
        return stream_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])
