"""Explicit schemas and topic names. The library never infers a schema from data."""

from typing import Generic, NamedTuple, TypeVar

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

RAW_TOPIC = "vote_events_raw"
VALID_TOPIC = "vote_events_valid"
REJECTED_TOPIC = "vote_events_rejected"
QUARANTINE_TOPIC = "vote_lines_set_aside"


def struct(*base_fields: StructField, **field_types: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by one nullable field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in field_types.items()),
        ]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


VOTE = struct(
    vote_id=TEXT,
    election_id=TEXT,
    event_time=TEXT,
    city_code=TEXT,
    city_name=TEXT,
    department_code=TEXT,
    region_code=TEXT,
    polling_station_id=TEXT,
    candidate_id=TEXT,
    candidate_name=TEXT,
    candidate_party=TEXT,
    candidate_block=TEXT,
    channel=TEXT,
    signature_ok=BOOLEAN,
    voter_hash=TEXT,
    ingestion_ts=TEXT,
)
FILE_VOTE = drop_fields(VOTE, "candidate_name", "candidate_party", "candidate_block")
REJECTED_VOTE = struct(
    *drop_fields(FILE_VOTE, "city_name", "department_code", "region_code"),
    error_reason=TEXT
)
FILE_LINE = struct(file_name=TEXT, line_no=LONG, line_text=TEXT)

MESSAGE = struct(
    msg_offset=LONG,
    partition_no=INT,
    topic=TEXT,
    msg_time=TIMESTAMP,
    msg_key=BinaryType(),
    msg_value=TEXT,
)
TEXT_KEYED_MESSAGE = struct(
    *drop_fields(MESSAGE, "msg_key", "msg_value"), msg_key=TEXT, msg_value=TEXT
)

CITY_MINUTE = struct(
    city_code=TEXT, minute_bucket=TEXT, candidate_id=TEXT, votes_count=LONG
)
CANDIDATE_CITY = struct(
    candidate_id=TEXT, city_code=TEXT, minute_bucket=TEXT, votes_count=LONG
)
DEPARTMENT_BLOCK = struct(department_code=TEXT, block=TEXT, votes_count=LONG)

POINT = struct(lon=DOUBLE, lat=DOUBLE)
CANDIDATE = struct(
    line_no=LONG,
    candidate_id=TEXT,
    candidate_name=TEXT,
    party=TEXT,
    political_block=TEXT,
)
COMMUNE = struct(
    entry_no=LONG,
    code=TEXT,
    nom=TEXT,
    code_departement=TEXT,
    code_region=TEXT,
    population=LONG,
    centre=POINT,
)
DEPARTMENT_SHAPE = struct(
    feature_no=LONG, code=TEXT, nom=TEXT, outline=ArrayType(POINT)
)
PARTY_COLOUR = struct(party=TEXT, colour=TEXT)

Item = TypeVar("Item")


class Serving(NamedTuple, Generic[Item]):
    """Container with one value, such as a DataFrame, per serving table."""

    city_minute: Item
    candidate_city: Item
    department_block: Item
