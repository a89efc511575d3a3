"""Shared readers for the validated votes and serving tables that plans use as input."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyhall.operators import validation
from tallyhall.schemas import Serving
from tallyhall.sources.dataset import Dataset

STORED_TABLES = Serving(
    "stored_city_minute", "stored_candidate_city", "stored_department_block"
)


def read_valid_votes(data: Dataset) -> DataFrame:
    """Read the typed votes that pass validation."""
    return validation.filter_valid_votes(data["votes"], data["candidates"])


def read_classified_votes(data: Dataset) -> DataFrame:
    """Read all typed votes with their ``error_reason``."""
    return validation.classify_votes(data["votes"], data["candidates"])


def read_typed_stream(data: Dataset, topic: str, columns: Collection[str]) -> DataFrame:
    """Stream the selected ``columns`` of the valid or rejected messages in the raw log."""
    return validation.parse_raw_messages(
        data.stream("vote_log"), data["candidates"], topic, columns
    )


def read_stored_tables(data: Dataset) -> Serving[DataFrame]:
    """Read the three serving tables written by a previous load."""
    return Serving._make(data[name] for name in STORED_TABLES)
