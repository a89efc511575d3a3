"""Validate typed votes and raw JSON payloads against three ordered rules.

A vote needs a valid signature, a vote id and a known candidate; the first rule it fails is its
rejection reason. Nothing else is checked, so duplicates and votes without a location or timestamp
pass. Validation does not shuffle the votes and supports both batch and streaming DataFrames.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.joins import prepare_static_lookup
from tallyhall.functions.basics import evaluate_once, is_non_empty
from tallyhall.functions.payloads import (
    Payload,
    is_truthy,
    is_true,
    string_or_null,
    to_compact_json,
    parse_typed_fields,
)
from tallyhall.operators.lookups import distinct_candidate_ids
from tallyhall.schemas import REJECTED_TOPIC, REJECTED_VOTE, VALID_TOPIC, VOTE, struct

MALFORMED_PAYLOAD = "MALFORMED_PAYLOAD"
INVALID_SIGNATURE = "INVALID_SIGNATURE"
MISSING_VOTE_ID = "MISSING_VOTE_ID"
UNKNOWN_CANDIDATE = "UNKNOWN_CANDIDATE"

# Maps each rule's failure flag column to its rejection reason, in order of precedence.
RULES = {
    "bad_signature": INVALID_SIGNATURE,
    "missing_id": MISSING_VOTE_ID,
    "unknown_candidate": UNKNOWN_CANDIDATE,
}

UNKNOWN_CITY_KEY = "UNKNOWN"

# Grouping keys of the count aggregations.
COUNTED_FIELDS = ("city_code", "candidate_id", "department_code", "candidate_block")

MESSAGE_PAYLOAD = Payload("msg_value")
LINE_PAYLOAD = Payload("line_text")

_TOPIC_SCHEMAS = {VALID_TOPIC: VOTE, REJECTED_TOPIC: REJECTED_VOTE}
_SOURCE_METADATA_COLUMNS = ("partition_no", "msg_offset", "msg_time")


def flag_rule_failures(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add one non-null failure flag per rule to typed votes."""
    flags = {
        "bad_signature": ~F.col("signature_ok").eqNullSafe(True),
        "missing_id": ~is_non_empty("vote_id"),
    }
    return _flag_unknown_candidate(
        votes.withColumns(flags), F.col("candidate_id"), candidates
    )


def classify_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``error_reason`` to typed votes; it is null for valid votes."""
    flagged = flag_rule_failures(votes, candidates)
    return flagged.withColumn("error_reason", _first_failure_reason()).drop(*RULES)


def filter_valid_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the typed votes that pass all rules, using filters that push down to the Parquet scan."""
    candidate_ids = candidates.filter(is_non_empty("candidate_id")).select(
        "candidate_id"
    )
    signed_votes = votes.filter(F.col("signature_ok") & is_non_empty("vote_id"))
    return signed_votes.join(
        prepare_static_lookup(candidate_ids), "candidate_id", "semi"
    ).select(*votes.columns)


def classify_payloads(
    df: DataFrame, payload: Payload, candidates: DataFrame
) -> DataFrame:
    """Parse the JSON vote in each row and add its ``error_reason``. Malformed input never raises."""
    flags = {
        "bad_signature": ~is_true(payload["signature_ok"]),
        "missing_id": ~is_truthy(payload["vote_id"]),
    }
    flagged = _flag_unknown_candidate(
        payload.parse(df), string_or_null(payload["candidate_id"]), candidates
    )
    reason = F.when(payload.is_object, _first_failure_reason()).otherwise(
        MALFORMED_PAYLOAD
    )
    return (
        flagged.withColumns(flags)
        .withColumn("error_reason", evaluate_once(reason))
        .drop(*RULES)
    )


def filter_valid_payloads(
    df: DataFrame, payload: Payload, candidates: DataFrame
) -> DataFrame:
    """Return the rows that contain a valid JSON vote, with its fields parsed."""
    classified = classify_payloads(df, payload, candidates)
    return classified.filter(F.col("error_reason").isNull()).drop("error_reason")


def route_messages(raw_messages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Route each raw message to the valid or rejected topic, keyed by city.

    Valid payloads are forwarded byte for byte. Rejected payloads get an ``error_reason`` field, and
    text that is not a JSON object is wrapped in one. Partition, offset and time are kept for tracing.
    The reason and ``COUNTED_FIELDS`` are included as columns so the counts need not parse again.
    """
    payload = MESSAGE_PAYLOAD
    is_valid = F.col("error_reason").isNull()
    wrapped = to_compact_json(
        F.struct("error_reason", F.col("msg_value").alias("raw_payload"))
    )
    key = F.when(is_truthy(payload["city_code"]), payload.text("city_code")).otherwise(
        UNKNOWN_CITY_KEY
    )
    value = (
        F.when(is_valid, F.col("msg_value"))
        .when(payload.is_object, payload.with_fields("error_reason"))
        .otherwise(wrapped)
    )
    return classify_payloads(raw_messages, payload, candidates).select(
        "msg_offset",
        "partition_no",
        F.when(is_valid, VALID_TOPIC).otherwise(REJECTED_TOPIC).alias("topic"),
        "msg_time",
        key.alias("msg_key"),
        value.alias("msg_value"),
        "error_reason",
        *payload.texts(*COUNTED_FIELDS),
    )


def parse_routed_messages(
    routed: DataFrame, topic: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Parse the messages of the valid or rejected topic using that topic's schema.

    Pass ``columns`` to parse only those fields and skip the rest.
    """
    schema = struct(
        *(
            field
            for field in _TOPIC_SCHEMAS[topic]
            if columns is None or field.name in columns
        )
    )
    return routed.filter(F.col("topic") == topic).select(
        *_SOURCE_METADATA_COLUMNS, parse_typed_fields("msg_value", schema)
    )


def parse_raw_messages(
    raw_messages: DataFrame, candidates: DataFrame, topic: str, columns: Collection[str]
) -> DataFrame:
    """Return string ``columns`` as ``route_messages`` then ``parse_routed_messages`` would, parsing only once."""
    is_valid = F.isnull("error_reason")
    classified = classify_payloads(raw_messages, MESSAGE_PAYLOAD, candidates)
    selected_columns = [name for name in _TOPIC_SCHEMAS[topic].names if name in columns]
    fields = {
        name: MESSAGE_PAYLOAD.text(name)
        for name in selected_columns
        if name != "error_reason"
    }
    topic_messages = classified.filter(is_valid if topic == VALID_TOPIC else ~is_valid)
    return topic_messages.withColumns(fields).select(
        *_SOURCE_METADATA_COLUMNS, *selected_columns
    )


def rule_failure_matrix(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count votes per combination of failed rules, including failures masked by the first reason."""
    combinations = (
        flag_rule_failures(votes, candidates)
        .groupBy(*RULES)
        .agg(F.count("*").alias("votes"))
    )
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy())
    return combinations.withColumns(
        {"share": share, "error_reason": _first_failure_reason()}
    )


def rejection_kpis(classified: DataFrame) -> DataFrame:
    """Return one row with the valid total, rejected total and rejection rate."""
    rejected_count = F.count("error_reason")
    return classified.agg(
        (F.count("*") - rejected_count).alias("valid_votes"),
        rejected_count.alias("rejected_votes"),
        F.try_divide(rejected_count, F.count("*")).alias("rejection_rate"),
    )


def reason_count_aggregates() -> list[Column]:
    """Return one aggregate per rule that counts its rejected votes, aliased to the lowercase reason."""
    reason = F.col("error_reason")
    return [F.count_if(reason == name).alias(name.lower()) for name in RULES.values()]


def _flag_unknown_candidate(
    df: DataFrame, candidate_id: Column, candidates: DataFrame
) -> DataFrame:
    candidate_lookup = prepare_static_lookup(
        distinct_candidate_ids(candidates).toDF("listed_id")
    )
    joined = df.join(candidate_lookup, candidate_id == F.col("listed_id"), "left")
    return joined.withColumn("unknown_candidate", F.col("listed_id").isNull()).drop(
        "listed_id"
    )


def _first_failure_reason() -> Column:
    return F.coalesce(*(F.when(F.col(flag), reason) for flag, reason in RULES.items()))
