"""Data quality checks that profile incoming messages and reconcile counts across pipeline stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.core.grouping import with_running_max
from tallyhall.core.joins import prepare_static_lookup
from tallyhall.core.storage import checkpoint
from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.blocks import OTHER_BLOCK
from tallyhall.functions.payloads import json_type
from tallyhall.functions.times import HOUR, parse_instant, period_start
from tallyhall.operators import lookups, validation
from tallyhall.schemas import VOTE

# Maps each descriptive vote field to its source column in the commune register or candidate list.
_LOOKUP_COLUMN_BY_FIELD = {
    "city_name": "nom",
    "department_code": "code_departement",
    "region_code": "code_region",
    "candidate_name": "listed_name",
    "candidate_party": "party",
    "candidate_block": "political_block",
}


def profile_payload_fields(raw_messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, and flag the fields in the vote schema."""
    payload = validation.MESSAGE_PAYLOAD
    objects = payload.parse(raw_messages).filter(payload.is_object)
    fields = objects.select(
        F.posexplode_outer(payload.fields).alias("position", "field_name", "value")
    )
    # Every object, even an empty one, has exactly one first row, so the same pass can count objects.
    is_first_row = F.coalesce(F.col("position") == 0, F.lit(True))
    grouped = fields.groupBy("field_name", json_type(F.col("value")).alias("json_type"))
    counts = checkpoint(
        grouped.agg(
            F.count("*").alias("messages"), F.count_if(is_first_row).alias("objects")
        )
    )
    return counts.filter(F.isnotnull("field_name")).select(
        "field_name",
        "json_type",
        "messages",
        (F.col("messages") / counts.agg(F.sum("objects")).scalar()).alias("share"),
        F.col("field_name").isin(VOTE.names).alias("declared"),
    )


def reconcile_counts(raw_messages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row counting the raw messages that reach the serving tables or are dropped at each stage."""
    payload = validation.MESSAGE_PAYLOAD
    fields = ("candidate_id", "city_code", "department_code", "candidate_block")
    classified = validation.classify_payloads(raw_messages, payload, candidates)
    votes = classified.select("error_reason", *payload.texts(*fields))
    votes = lookups.with_block(
        votes.replace("", OTHER_BLOCK, "candidate_block"), candidates
    )

    is_valid = F.isnull("error_reason")
    has_city = is_non_empty("city_code")
    is_mappable = F.isnotnull("department_code") & F.isnotnull("candidate_block")
    in_department_table = is_valid & is_mappable & is_non_empty("department_code")
    conditions = {
        "raw_messages": F.lit(True),
        "rejected_votes": ~is_valid,
        "valid_votes": is_valid,
        "without_city": is_valid & ~has_city,
        "in_city_tables": is_valid & has_city,
        "unmappable": is_valid & ~is_mappable,
        "empty_department": is_valid & is_mappable & ~in_department_table,
        "in_department_table": in_department_table,
        "block_disagreements": in_department_table
        & (F.col("candidate_block") != F.col("block")),
    }
    return votes.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def detect_serving_drift(
    city_minute: DataFrame, candidate_city: DataFrame
) -> DataFrame:
    """Return the keys that are missing or have different counts in the two city tables, which should match."""
    join_keys = ["city_code", "minute_bucket", "candidate_id"]

    def select_counts(table: DataFrame, name: str) -> DataFrame:
        return table.select(
            *join_keys,
            F.col("votes_count").alias(f"{name}_count"),
            F.lit(1).alias(name),
        )

    joined = select_counts(city_minute, "city_minute").join(
        select_counts(candidate_city, "candidate_city"), join_keys, "full"
    )
    mismatch_type = (
        F.when(F.isnull("candidate_city"), "only_city_minute")
        .when(F.isnull("city_minute"), "only_candidate_city")
        .when(
            ~F.equal_null("city_minute_count", "candidate_city_count"),
            "different_count",
        )
    )
    compared = joined.select(
        *join_keys,
        mismatch_type.alias("problem"),
        "city_minute_count",
        "candidate_city_count",
    )
    return compared.filter(F.isnotnull("problem"))


def count_lookup_mismatches(
    votes: DataFrame, communes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compare each descriptive field with its lookup value and count votes per field and outcome."""
    candidate_lookup = lookups.latest_candidates(candidates).withColumnRenamed(
        "candidate_name", "listed_name"
    )
    joined = lookups.with_commune_columns(
        votes, communes, "nom", "code_departement", "code_region"
    )
    joined = joined.join(
        prepare_static_lookup(candidate_lookup), "candidate_id", "left"
    )

    def compare_field(vote_column: str, lookup_column: str) -> Column:
        return (
            F.when(~is_non_empty(lookup_column), "no_reference")
            .when(~is_non_empty(vote_column), "missing")
            .when(F.col(vote_column) == F.col(lookup_column), "equal")
            .otherwise("different")
        )

    # Aggregate by outcome combination first, so the unpivot yields a few rows rather than six per vote.
    counts = joined.groupBy(
        *(
            compare_field(*pair).alias(pair[0])
            for pair in _LOOKUP_COLUMN_BY_FIELD.items()
        )
    ).count()
    per_field = counts.unpivot(
        "count", list(_LOOKUP_COLUMN_BY_FIELD), "field_name", "verdict"
    )
    return per_field.groupBy("field_name", "verdict").agg(F.sum("count").alias("votes"))


def summarize_channel_quality(classified_votes: DataFrame) -> DataFrame:
    """Count valid and rejected votes per channel and event-time hour, with all subtotals."""
    hour_start = period_start(parse_instant("event_time"), HOUR).alias("hour_start")
    hourly_counts = classified_votes.groupBy("channel", hour_start).agg(
        F.count_if(F.isnull("error_reason")).alias("valid_votes"),
        *validation.reason_count_aggregates(),
    )
    count_columns = hourly_counts.columns[2:]
    valid_count, *rejected_counts = map(F.sum, count_columns)
    level_name = F.lit(["channel_hour", "channel", "hour", "all"])[F.grouping_id()]
    totals = hourly_counts.cube("channel", "hour_start").agg(
        level_name.alias("level_name"),
        *(F.sum(column).alias(column) for column in count_columns),
        (sum(rejected_counts) / (valid_count + sum(rejected_counts))).alias(
            "rejection_rate"
        ),
    )
    return totals.select(
        "level_name", "channel", "hour_start", *count_columns, "rejection_rate"
    )


def measure_partition_health(
    message_log: DataFrame, offsets_per_task: int = 1 << 16
) -> DataFrame:
    """Measure key skew and out-of-order timestamps in each partition of a message log."""
    key_counts = message_log.groupBy(
        "partition_no", F.col("msg_key").cast("string").alias("key")
    ).count()
    non_null_key_count = F.when(F.isnotnull("key"), F.col("count"))
    skew_stats = key_counts.groupBy("partition_no").agg(
        F.sum("count").alias("messages"),
        F.count("key").alias("distinct_keys"),
        F.min_by("key", F.struct(F.isnull("key"), -F.col("count"), "key")).alias(
            "top_key"
        ),
        (F.max(non_null_key_count) / F.sum("count")).alias("top_share"),
    )

    timestamps = message_log.select(
        "partition_no", "msg_offset", F.unix_micros("msg_time").alias("sent")
    )
    with_max_time = with_running_max(
        timestamps, ["partition_no"], "msg_offset", "sent", offsets_per_task
    )
    lateness_micros = F.col("running_max") - F.col("sent")
    lateness_stats = with_max_time.groupBy("partition_no").agg(
        F.count_if(lateness_micros > 0).alias("out_of_order"),
        F.floor(F.max(lateness_micros) / 1000).alias("max_behind_ms"),
    )
    return skew_stats.join(lateness_stats, "partition_no")
