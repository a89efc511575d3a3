"""Decode count changelogs from producers that use different field names and types.

Each update carries an absolute count. Tombstones and invalid updates are ignored, so they can
never overwrite a valid count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.basics import evaluate_once
from tallyhall.functions.blocks import OTHER_BLOCK
from tallyhall.functions.numbers import parse_count_lenient, parse_count_strict
from tallyhall.functions.payloads import Payload, is_truthy
from tallyhall.operators.counts import BY_CITY_MINUTE, BY_DEPARTMENT_BLOCK
from tallyhall.schemas import MESSAGE

LOADED_TOPICS = (
    BY_CITY_MINUTE.topic,
    BY_DEPARTMENT_BLOCK.topic,
    "vote_agg_city_minute",
)

# Ordering columns for updates to the same row; the greatest value takes precedence.
UPDATE_ORDER = ("msg_offset", "partition_no", "topic")

# Field name aliases used by producers, in order of precedence.
_DEPARTMENT_ALIASES = (
    "DEPARTMENT_CODE_V",
    "department_code_v",
    "DEPARTMENT_CODE",
    "department_code",
)
_BLOCK_ALIASES = ("BLOCK_V", "block_v", "CANDIDATE_BLOCK", "candidate_block")
_DEPARTMENT_VOTES_ALIASES = ("TOTAL_VOTES", "total_votes")
_CITY_ALIASES = ("CITY_CODE_V", "city_code_v", "CITY_CODE", "city_code")
_CANDIDATE_ALIASES = (
    "CANDIDATE_ID_V",
    "candidate_id_v",
    "CANDIDATE_ID",
    "candidate_id",
)
_MINUTE_ALIASES = ("WINDOWSTART", "WINDOW_START", "window_start")
_MINUTE_VOTES_ALIASES = ("VOTES_IN_MINUTE", "votes_in_minute")

# Patterns for extracting the city code and candidate id from a message key.
_CITY_KEY_PATTERN = r"\d{5}"
_CANDIDATE_KEY_PATTERN = r"C\d+"

_PAYLOAD = Payload("msg_value")

_SERVING_ROW_KEYS = ("for_department", "area_code", "minute_bucket", "choice")


def decode_updates(messages: DataFrame, recover_keys: bool = True) -> DataFrame:
    """Normalize changelog messages to a common schema, one row each, with their load ``outcome``.

    ``area_code`` and ``choice`` hold the department and block when ``for_department`` is true, and the
    city and candidate otherwise. The outcome is tombstone, malformed, bad_count, missing_key or stored.
    A missing city or candidate is recovered by searching the entire message key. Disable ``recover_keys``
    for producers whose keys contain other numbers, such as a numeric minute.
    """
    for_department = F.col("topic") == BY_DEPARTMENT_BLOCK.topic
    aliases = F.when(
        for_department,
        _matched_aliases(
            _DEPARTMENT_ALIASES, _BLOCK_ALIASES, _DEPARTMENT_VOTES_ALIASES, ()
        ),
    )
    aliases = aliases.otherwise(
        _matched_aliases(
            _CITY_ALIASES, _CANDIDATE_ALIASES, _MINUTE_VOTES_ALIASES, _MINUTE_ALIASES
        )
    )
    parsed = _PAYLOAD.parse(messages).select("*", F.inline(F.array(aliases)))

    def recover_from_key(pattern: str) -> Column:
        return F.when(~for_department & F.lit(recover_keys), _extract_from_key(pattern))

    area, choice, minute = (
        _PAYLOAD.text(F.col(name))
        for name in ("area_field", "choice_field", "minute_field")
    )
    count = F.when(F.isnull("count_field"), 0).otherwise(
        parse_count_strict(_PAYLOAD[F.col("count_field")])
    )
    values = F.struct(
        F.coalesce(area, recover_from_key(_CITY_KEY_PATTERN)).alias("area_code"),
        F.coalesce(minute, F.lit("")).alias("minute_bucket"),
        F.coalesce(
            choice,
            F.when(for_department, OTHER_BLOCK),
            recover_from_key(_CANDIDATE_KEY_PATTERN),
        ).alias("choice"),
        count.alias("votes_count"),
    )
    normalized = parsed.select("*", F.inline(F.array(values)))
    outcome = (
        F.when(F.isnull("msg_value"), "tombstone")
        .when(~_PAYLOAD.is_object, "malformed")
        .when(F.isnull("votes_count"), "bad_count")
        .when(F.isnull("area_code") | F.isnull("choice"), "missing_key")
        .otherwise("stored")
    )
    return normalized.select(
        *UPDATE_ORDER,
        for_department.alias("for_department"),
        "area_code",
        "minute_bucket",
        "choice",
        "votes_count",
        (F.isnull("area_field") | F.isnull("choice_field")).alias("recovered"),
        outcome.alias("outcome"),
    )


def filter_valid_updates(decoded: DataFrame) -> DataFrame:
    """Return the decoded updates that can be stored."""
    return decoded.filter(F.col("outcome") == "stored").drop("outcome")


def select_city_updates(valid_updates: DataFrame) -> DataFrame:
    """Return the city updates, with columns renamed to match the city tables."""
    renames = {"area_code": "city_code", "choice": "candidate_id"}
    return (
        valid_updates.filter(~F.col("for_department"))
        .withColumnsRenamed(renames)
        .drop("for_department")
    )


def select_department_updates(valid_updates: DataFrame) -> DataFrame:
    """Return the department updates, with columns renamed to match the department table."""
    renames = {"area_code": "department_code", "choice": "block"}
    updates = valid_updates.filter("for_department").withColumnsRenamed(renames)
    return updates.drop("for_department", "minute_bucket", "recovered")


def table_write_count() -> Column:
    """Return the number of serving tables a decoded update is written to."""
    return (
        F.when(F.col("outcome") != "stored", 0)
        .when(F.col("for_department"), 1)
        .otherwise(2)
    )


def count_outcomes(decoded: DataFrame) -> DataFrame:
    """Count messages and the resulting table writes per topic and outcome."""
    grouped = decoded.groupBy("topic", "outcome")
    return grouped.agg(
        F.count("*").alias("messages"), F.sum(table_write_count()).alias("writes")
    )


def coerce_counts(messages: DataFrame) -> DataFrame:
    """Coerce each JSON update's count to an integer, with a ``verdict`` of numeric, missing or junk."""
    parsed = _PAYLOAD.parse(messages).filter(_PAYLOAD.is_object)
    values = (
        _PAYLOAD[name] for name in _MINUTE_VOTES_ALIASES + _DEPARTMENT_VOTES_ALIASES
    )
    first_non_null = F.coalesce(
        *(F.when(~F.is_variant_null(value), value) for value in values)
    )
    raw_counts = parsed.withColumn("sent", evaluate_once(first_non_null))
    verdict = F.when(F.isnull("sent"), "missing").when(F.isnull("whole"), "junk")
    return raw_counts.withColumn("whole", parse_count_lenient(F.col("sent"))).select(
        "topic",
        "partition_no",
        "msg_offset",
        F.coalesce("whole", F.lit(0)).alias("votes_count"),
        verdict.otherwise("numeric").alias("verdict"),
    )


def compact_changelog(messages: DataFrame) -> DataFrame:
    """Return the latest JSON update per topic, partition and key, with the number it ``superseded``.

    Messages with a null key are not deduplicated.
    """
    parsed = _PAYLOAD.parse(messages).filter(_PAYLOAD.is_object)
    null_key_offset = F.when(F.isnull("msg_key"), F.col("msg_offset"))
    compacted = parsed.groupBy("topic", "partition_no", "msg_key", null_key_offset).agg(
        F.max(F.struct("msg_offset", "msg_time", "msg_value")).alias("last"),
        (F.count("*") - 1).alias("superseded"),
    )
    return compacted.select("*", "last.*").select(*MESSAGE.names, "superseded")


def find_count_decreases(
    valid_updates: DataFrame, span_offsets: int = 100_000
) -> DataFrame:
    """Return updates whose count is below their row's ``previous_count``, which new votes cannot cause.

    ``restored`` is true if a later update reached the previous count again. Each row's history is split
    into spans of ``span_offsets`` offsets, so a task needs only one span, plus the last count before it
    and the maximum count after it.
    """
    updates = valid_updates.select(*UPDATE_ORDER, *_SERVING_ROW_KEYS, "votes_count")
    updates = updates.withColumn(
        "span_no", F.expr(f"msg_offset div {span_offsets}")
    ).repartition(*_SERVING_ROW_KEYS, "span_no")
    spans = updates.groupBy(*_SERVING_ROW_KEYS, "span_no").agg(
        F.max_by("votes_count", F.struct(*UPDATE_ORDER)).alias("last"),
        F.max("votes_count").alias("highest"),
    )
    lagged, following_max = _lag_and_following_max(
        "last", "highest", _SERVING_ROW_KEYS, ("span_no",)
    )
    span_context = spans.select(
        *_SERVING_ROW_KEYS,
        "span_no",
        lagged.alias("before_span"),
        following_max.alias("after_span"),
    )
    lagged, following_max = _lag_and_following_max(
        "votes_count", "votes_count", (*_SERVING_ROW_KEYS, "span_no"), UPDATE_ORDER
    )
    previous = F.coalesce(lagged, "before_span")
    restored = F.coalesce(
        F.greatest(following_max, "after_span") >= previous, F.lit(False)
    )
    compared = updates.join(span_context, [*_SERVING_ROW_KEYS, "span_no"]).select(
        *UPDATE_ORDER,
        *_SERVING_ROW_KEYS,
        "votes_count",
        previous.alias("previous_count"),
        restored.alias("restored"),
    )
    return compared.filter(F.col("votes_count") < F.col("previous_count"))


def _lag_and_following_max(
    lag_col: str, max_col: str, keys: tuple[str, ...], order_by: tuple[str, ...]
) -> tuple[Column, Column]:
    """Return the previous row's ``lag_col`` and the maximum of ``max_col`` over all following rows."""
    window = Window.partitionBy(*keys)
    # Reverse the sort: an expanding frame is computed in one pass, while a shrinking one is recomputed per row.
    following_rows = window.orderBy(*map(F.desc, order_by)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.lag(lag_col).over(window.orderBy(*order_by)), F.max(max_col).over(
        following_rows
    )


def _matched_aliases(*alias_groups: tuple[str, ...]) -> Column:
    """Return the first alias with a truthy value for each of area, choice, count and minute, or null if none."""
    matches = (
        F.coalesce(
            *(F.when(is_truthy(_PAYLOAD[name]), name) for name in aliases),
            F.lit(None).cast("string"),
        )
        for aliases in alias_groups
    )
    columns = ("area_field", "choice_field", "count_field", "minute_field")
    return F.struct(
        *(matched.alias(column) for matched, column in zip(matches, columns))
    )


def _extract_from_key(pattern: str) -> Column:
    # Latin-1 maps every byte to one character, so keys with a binary part can be searched too.
    return F.regexp_substr(
        F.decode(F.col("msg_key").cast("binary"), "ISO-8859-1"), F.lit(pattern)
    )
