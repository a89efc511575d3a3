"""Builders for small test inputs. All votes, voters, candidate lists and places are fictional."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall import schemas
from tallyhall.sources.dataset import TABLE_SCHEMAS
from tallyhall.sources.logs import stream_parquet

NOON = datetime(2026, 5, 10, 12, tzinfo=UTC)
NOON_MILLIS = int(NOON.timestamp()) * 1000

CANDIDATES = [
    (1, "C01", "Liste du Pont", "PONT", "gauche"),
    (2, "C02", "Ancien nom", "VIEUX", "centre"),
    (3, "C03", "Liste sans parti", None, None),
    (4, "", "En attente", "", "autre"),
    (5, "C02", "Élan du Marché", "ELAN", "droite"),
]
COMMUNES = [
    (1, "01001", "Vieux-Bourg", "01", "R1", 100, {"lon": 2.0, "lat": 46.0}),
    (2, "2B031", "Côte-Brève", "2B", "R2", 50, {"lon": 9.0, "lat": 42.0}),
    (3, "01001", "Bourg-Neuf", "01", "R1", 200, {"lon": 2.0, "lat": 46.0}),
    (4, "", "Sans Code", "01", "R1", 10, None),
]


def timestamp_at(seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after noon on polling day."""
    return NOON + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: float = 0) -> str:
    """Return ``timestamp_at(seconds)`` in the ISO 8601 format used by votes."""
    return timestamp_at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def make_vote(**overrides) -> dict:
    """Build a vote from valid defaults and the given field overrides."""
    return {
        "vote_id": "v1",
        "election_id": "test",
        "event_time": iso_timestamp_at(),
        "city_code": "01001",
        "city_name": "Bourg-Neuf",
        "department_code": "01",
        "region_code": "R1",
        "polling_station_id": "PS_001",
        "candidate_id": "C01",
        "candidate_name": "Liste du Pont",
        "candidate_party": "PONT",
        "candidate_block": "gauche",
        "channel": "booth",
        "signature_ok": True,
        "voter_hash": "vh_a",
        "ingestion_ts": iso_timestamp_at(1),
        **overrides,
    }


def message(offset: int, value: dict | str | None, **overrides) -> dict:
    """Build a raw-topic message timestamped ``offset`` milliseconds after noon."""
    return {
        "msg_offset": offset,
        "partition_no": 0,
        "topic": schemas.RAW_TOPIC,
        "msg_time": timestamp_at(offset / 1000),
        "msg_key": None,
        "msg_value": (
            json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else value
        ),
        **overrides,
    }


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from dictionaries or from tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Build a DataFrame from rows and a ``StructType`` or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def votes(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame with the vote schema."""
    return make_df(spark, schemas.VOTE, rows)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame with the message schema."""
    return make_df(spark, schemas.MESSAGE, rows)


def write_dataset(folder: Path, tables: dict[str, list]) -> str:
    """Write a Parquet dataset and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class VoteStreamSource:
    """A file-based stream of typed votes that a test can append to between query runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Path(folder, "feed")
        self._folder.mkdir()
        self.stream = stream_parquet(spark, str(self._folder), schemas.VOTE)

    def send(self, *rows: dict) -> None:
        """Append votes to the stream as a new Parquet file."""
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(schemas.VOTE, rows), self._folder / file_name)
