"""Read a streaming query's source progress from its checkpoint."""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.core import storage
from tallyhall.functions.basics import percent_decode


class Backlog(NamedTuple):
    """A query's unprocessed message count and the oldest such message's arrival time, in epoch microseconds."""

    messages: int
    since_micros: int | None


@dataclass(frozen=True)
class Progress:
    """The committed progress of a single-source query, which may be running, stopped or not yet started."""

    spark: SparkSession
    checkpoint: str

    def position(self) -> str | None:
        """Return the last committed source offset as JSON, or None if no batch has been committed."""
        commit_files = storage.list_names(self.spark, f"{self.checkpoint}/commits")
        last_batch_id = max(
            (int(name) for name in commit_files if name.isdigit()), default=None
        )
        if last_batch_id is None:
            return None
        return storage.read_text(
            self.spark, f"{self.checkpoint}/offsets/{last_batch_id}"
        ).splitlines()[-1]

    def unread(self, files_df: DataFrame, path_col: str) -> DataFrame:
        """Return the rows whose ``path_col`` refers to a file that no committed batch has processed."""
        offset_json = self.position()
        if offset_json is None:
            return files_df
        # A running query compacts its file source log, so log files may be deleted during the read.
        reader = self.spark.read.schema("path string, batchId long").option(
            "ignoreMissingFiles", True
        )
        source_log_df = reader.json(f"{self.checkpoint}/sources/0")
        processed_df = source_log_df.filter(
            F.col("batchId") <= json.loads(offset_json)["logOffset"]
        )
        return files_df.join(
            processed_df.select(_normalize_path("path").alias("taken")),
            _normalize_path(path_col) == F.col("taken"),
            "anti",
        )


def _normalize_path(path_col: str) -> Column:
    """Percent-decode a file URI and strip its scheme, so paths from different Spark sources compare equal."""
    return F.regexp_replace(percent_decode(F.col(path_col)), "^[^/]*/+", "")
