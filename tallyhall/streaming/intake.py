"""Ingest vote files, either by publishing to the raw log or by importing directly into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.payloads import string_or_null, parse_typed_fields
from tallyhall.operators import lookups, validation
from tallyhall.schemas import FILE_VOTE, RAW_TOPIC, QUARANTINE_TOPIC, TEXT
from tallyhall.sources.logs import MessageLog
from tallyhall.sources.vote_tables import VoteTables
from tallyhall.streaming.runtime import Run

ENRICHED_FIELDS = (
    "city_name",
    "department_code",
    "region_code",
    "candidate_name",
    "candidate_party",
    "candidate_block",
)


def start_publisher(
    lines_df: DataFrame,
    communes_df: DataFrame,
    candidates_df: DataFrame,
    log: MessageLog,
    run: Run,
) -> StreamingQuery:
    """Enrich each JSON line from the lookup tables and publish it to the raw topic, keyed by city.

    Votes are validated downstream. Lines that are not JSON objects go unchanged to the quarantine topic.
    The query reports the metrics ``sent`` (published messages) and ``set_aside`` (quarantined lines).
    """
    payload = validation.LINE_PAYLOAD
    join_keys = {name: payload.text(name) for name in ("city_code", "candidate_id")}
    valid_communes_df = lookups.require_valid_communes(communes_df)
    enriched_df = lookups.enrich_votes(
        payload.parse(lines_df).withColumns(join_keys), valid_communes_df, candidates_df
    )

    city_key = F.when(is_non_empty("city_code"), F.col("city_code"))
    enriched_payload = F.when(payload.is_object, payload.with_fields(*ENRICHED_FIELDS))
    messages_df = enriched_df.select(
        *lines_df.drop("line_text").columns,
        F.when(payload.is_object, RAW_TOPIC).otherwise(QUARANTINE_TOPIC).alias("topic"),
        city_key.otherwise(validation.UNKNOWN_CITY_KEY).alias("msg_key"),
        enriched_payload.otherwise(F.col("line_text")).alias("msg_value"),
    )
    is_raw_topic = F.col("topic") == RAW_TOPIC
    metrics = (
        F.count_if(is_raw_topic).alias("sent"),
        F.count_if(~is_raw_topic).alias("set_aside"),
    )
    return run.start(messages_df.observe("publisher", *metrics), log.append)


def start_importer(
    lines_df: DataFrame, candidates_df: DataFrame, tables: VoteTables, run: Run
) -> StreamingQuery:
    """Validate each line and route it to the valid, rejected or quarantine table.

    The checkpoint tracks processed files, so a rerun imports only new ones.
    """
    payload = validation.LINE_PAYLOAD
    line_text = F.col("line_text")
    classified_df = validation.classify_payloads(
        lines_df, payload, candidates_df
    ).select(
        parse_typed_fields(
            F.when(payload.is_object, line_text).otherwise("{}"), FILE_VOTE
        ),
        "error_reason",
        "file_name",
        string_or_null(payload["candidate_id"]).isNull().alias("mistyped_candidate"),
        F.when(~payload.is_object, line_text).alias("line_text"),
    )
    return run.start(classified_df, tables.add)


def summarize_file_imports(tables: VoteTables) -> DataFrame:
    """Count the lines of each imported file by validation outcome."""
    grouped_by_file = tables.classified(file_name=TEXT).groupBy("file_name")
    return grouped_by_file.agg(
        F.count("*").alias("total_lines"),
        F.count_if(F.col("error_reason") == validation.MALFORMED_PAYLOAD).alias(
            "corrupt_lines"
        ),
        *validation.reason_count_aggregates(),
        F.count_if(F.isnull("error_reason")).alias("valid_votes"),
    )
