"""The four vote count aggregations and their changelog messages, shared by batch and streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.core.tables import KeyedLayout
from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.blocks import OTHER_BLOCK
from tallyhall.functions.payloads import to_compact_json
from tallyhall.functions.times import MINUTE, period_start
from tallyhall.schemas import LONG, REJECTED_TOPIC, TEXT, VALID_TOPIC, struct

MINUTE_KEY_BYTES = 8


def count_by_candidate(valid: DataFrame) -> DataFrame:
    """Count all-time votes per candidate."""
    return valid.groupBy("candidate_id").agg(F.count("*").alias("total_votes"))


def count_by_city_minute(valid: DataFrame, time: str = "msg_time") -> DataFrame:
    """Count votes per city, candidate and one-minute window of ``time``, with bounds in epoch milliseconds."""
    window_counts = valid.groupBy(
        "city_code", "candidate_id", F.window(time, "1 minute")
    ).count()
    return window_counts.select(
        "city_code",
        "candidate_id",
        F.unix_millis("window.start").alias("window_start"),
        F.unix_millis("window.end").alias("window_end"),
        F.col("count").alias("votes_in_minute"),
    )


def count_by_department_block(valid: DataFrame) -> DataFrame:
    """Count votes by their own department and block fields. Null keys are dropped; empty strings are kept."""
    non_null_votes = valid.filter(
        F.isnotnull("department_code") & F.isnotnull("candidate_block")
    )
    grouped = non_null_votes.groupBy("department_code", "candidate_block")
    return grouped.agg(F.count("*").alias("total_votes"))


def count_for_map(valid: DataFrame) -> DataFrame:
    """Like ``count_by_department_block``, but count an empty block as "autre".

    The loader stores an empty block as "autre", so separate counts would overwrite each other.
    """
    return count_by_department_block(valid.replace("", OTHER_BLOCK, "candidate_block"))


def count_by_reason(rejected: DataFrame) -> DataFrame:
    """Count rejected votes per error reason."""
    return rejected.groupBy("error_reason").agg(F.count("*").alias("rejected_count"))


@dataclass(frozen=True)
class CountSpec:
    """Definition of a count: its input topic, aggregation, storage layout and message format.

    A row is published only if none of its ``required`` keys is null or empty.
    """

    name: str
    input_topic: str
    aggregate: Callable[[DataFrame], DataFrame]
    layout: KeyedLayout
    message_fields: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def topic(self) -> str:
        """The changelog topic name."""
        return self.name.upper()

    def message(self) -> Column:
        """Serialize a count row as a struct of ``topic``, ``msg_key`` and ``msg_value``.

        A single key is sent as is and a composite key as a JSON object. The window start is appended as eight
        big-endian bytes so that its digits cannot be mistaken for a code. The value holds the absolute count,
        with the layout's columns renamed to ``message_fields``.
        """
        key_cols = [
            F.col(key).alias(key.upper())
            for key in self.layout.keys
            if key != "window_start"
        ]
        key = (
            key_cols[0] if len(key_cols) == 1 else to_compact_json(F.struct(*key_cols))
        ).cast("binary")
        if "window_start" in self.layout.keys:
            key = F.concat(
                key, F.unhex(F.lpad(F.hex("window_start"), 2 * MINUTE_KEY_BYTES, "0"))
            )
        field_mapping = zip(self.layout.schema.names, self.message_fields, strict=True)
        value = to_compact_json(
            F.struct(*(F.col(column).alias(field) for column, field in field_mapping))
        )
        return F.struct(
            F.lit(self.topic).alias("topic"),
            key.alias("msg_key"),
            value.alias("msg_value"),
        )

    def to_messages(self, counts: DataFrame) -> DataFrame:
        """Return one changelog message for each row whose ``required`` keys are non-empty."""
        for key in self.required:
            counts = counts.filter(is_non_empty(key))
        return counts.select(self.message().alias("message")).select("message.*")


BY_CANDIDATE = CountSpec(
    name="vote_count_by_candidate",
    input_topic=VALID_TOPIC,
    aggregate=count_by_candidate,
    layout=KeyedLayout(
        struct(candidate_id=TEXT, total_votes=LONG), keys=("candidate_id",)
    ),
    message_fields=("CANDIDATE_ID_V", "TOTAL_VOTES"),
)
BY_CITY_MINUTE = CountSpec(
    name="vote_count_by_city_minute",
    input_topic=VALID_TOPIC,
    aggregate=count_by_city_minute,
    layout=KeyedLayout(
        struct(
            city_code=TEXT,
            candidate_id=TEXT,
            window_start=LONG,
            window_end=LONG,
            votes_in_minute=LONG,
        ),
        keys=("city_code", "candidate_id", "window_start"),
    ),
    message_fields=(
        "CITY_CODE_V",
        "CANDIDATE_ID_V",
        "WINDOW_START",
        "WINDOW_END",
        "VOTES_IN_MINUTE",
    ),
)
BY_DEPARTMENT_BLOCK = CountSpec(
    name="vote_count_by_dept_block",
    input_topic=VALID_TOPIC,
    aggregate=count_by_department_block,
    layout=KeyedLayout(
        struct(department_code=TEXT, candidate_block=TEXT, total_votes=LONG),
        keys=("department_code", "candidate_block"),
    ),
    message_fields=("DEPARTMENT_CODE_V", "BLOCK_V", "TOTAL_VOTES"),
)
BY_REASON = CountSpec(
    name="rejected_by_reason",
    input_topic=REJECTED_TOPIC,
    aggregate=count_by_reason,
    layout=KeyedLayout(
        struct(error_reason=TEXT, rejected_count=LONG), keys=("error_reason",)
    ),
    message_fields=("ERROR_REASON_V", "REJECTED_COUNT"),
)
ALL_COUNTS = (BY_CANDIDATE, BY_CITY_MINUTE, BY_DEPARTMENT_BLOCK, BY_REASON)

# Variants to use when the loader consumes the changelogs. Otherwise it would fall back to the message key
# when the city code is missing, and would let an empty block overwrite "autre".
SERVED_COUNTS = (
    BY_CANDIDATE,
    replace(BY_CITY_MINUTE, required=("city_code",)),
    replace(BY_DEPARTMENT_BLOCK, aggregate=count_for_map),
    BY_REASON,
)


def build_changelog_messages(classified_votes: DataFrame, cast_at: Column) -> DataFrame:
    """Build the changelog messages for all four counts in a single pass over the classified votes.

    One-minute windows are based on ``cast_at``. Groups with a null key are dropped.
    """
    windowed = classified_votes.withColumn(
        "window_start", F.unix_millis(period_start(cast_at, MINUTE))
    )
    grouping_sets = [
        list(dict.fromkeys(("error_reason", *spec.layout.keys))) for spec in ALL_COUNTS
    ]
    group_cols = list(dict.fromkeys(key for keys in grouping_sets for key in keys))
    count_cols = {spec.layout.schema.names[-1]: F.col("votes") for spec in ALL_COUNTS}
    counts = windowed.groupingSets(grouping_sets, *group_cols).agg(
        F.count("*").alias("votes"), F.grouping_id().alias("set_id")
    )
    counts = counts.withColumns(
        {**count_cols, "window_end": F.col("window_start") + 1000 * MINUTE}
    )

    def build_message(spec: CountSpec, keys: list[str]) -> Column:
        set_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(group_cols))
            if column not in keys
        )
        matches_spec = (F.col("set_id") == set_id) & (
            F.isnull("error_reason") == (spec.input_topic == VALID_TOPIC)
        )
        for key in spec.layout.keys:
            matches_spec &= F.isnotnull(key)
        return F.when(matches_spec, spec.message())

    return counts.select(
        F.inline(
            F.array_compact(F.array(*map(build_message, ALL_COUNTS, grouping_sets)))
        )
    )
