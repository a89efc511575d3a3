"""Streaming queries that maintain monitoring tables for channels, stations and voters.

None of them uses a watermark, so results do not depend on the order in which votes arrive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.core.tables import BatchFolder, KeyedLayout, KeyedTable
from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.times import MINUTE, parse_instant, period_index
from tallyhall.operators.integrity import STATION_KEYS, has_station_key
from tallyhall.operators.timelines import with_parsed_time
from tallyhall.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIMESTAMP, struct
from tallyhall.streaming.portions import start_staging, stream_staged_rows
from tallyhall.streaming.runtime import Run

SESSION_GAP_SECONDS = 30 * MINUTE

REJECTION_RATES = KeyedLayout(
    struct(
        channel=TEXT,
        window_start=TIMESTAMP,
        total_votes=LONG,
        rejected_votes=LONG,
        rejection_rate=DOUBLE,
        alert=BOOLEAN,
    ),
    keys=("channel", "window_start"),
)
STATION_ACTIVITY = KeyedLayout(
    struct(
        city_code=TEXT,
        polling_station_id=TEXT,
        slot=LONG,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        votes=LONG,
    ),
    keys=(*STATION_KEYS, "slot"),
)
REPEAT_VOTERS = KeyedLayout(
    struct(
        voter_hash=TEXT,
        ballots=LONG,
        cities=LONG,
        first_cast=TIMESTAMP,
        last_cast=TIMESTAMP,
    ),
    keys=("voter_hash",),
)
_SIGHTING_SCHEMA = REPEAT_VOTERS.schema

# Vote columns required by start_voter_sightings.
SIGHTING_FIELDS = ("voter_hash", "vote_id", "city_code", "event_time")


def start_rejection_alerts(
    classified_df: DataFrame,
    table: KeyedTable,
    run: Run,
    max_rate: float = 0.16,
    min_votes: int = 20,
) -> StreamingQuery:
    """Upsert each channel's rejection rate per 15-minute sliding window into a ``REJECTION_RATES`` table."""
    parsed_df = with_parsed_time(classified_df, "ingestion_ts", "received")
    vote_count = F.count("*")
    rejected_count = F.count("error_reason")
    rates_df = parsed_df.groupBy(
        "channel", F.window("received", "15 minutes", "5 minutes")
    ).agg(
        vote_count.alias("total_votes"),
        rejected_count.alias("rejected_votes"),
        (rejected_count / vote_count).alias("rejection_rate"),
        ((vote_count >= min_votes) & (rejected_count / vote_count > max_rate)).alias(
            "alert"
        ),
    )
    output_df = rates_df.withColumn("window_start", F.col("window.start"))
    return run.start(output_df.select(*REJECTION_RATES.schema.names), table.upsert)


def start_station_activity(
    votes_df: DataFrame,
    table: KeyedTable,
    run: Run,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Upsert each station's activity per time slot into a ``STATION_ACTIVITY`` table, for ``build_station_sessions``.

    Each slot is as long as the session gap, so a slot never spans two sessions. Unlike a
    session window, a slot can be updated in place and needs no watermark.
    """
    parsed_df = with_parsed_time(
        votes_df.filter(has_station_key()), "ingestion_ts", "received"
    )
    slots_df = parsed_df.groupBy(
        *STATION_KEYS, period_index("received", gap_seconds).alias("slot")
    ).agg(
        F.min("received").alias("first_seen"),
        F.max("received").alias("last_seen"),
        F.count("*").alias("votes"),
    )
    return run.start(slots_df, table.upsert)


def build_station_sessions(
    activity_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each station's slots into sessions, split wherever inactivity exceeds ``gap_seconds``."""
    station_window = Window.partitionBy(*STATION_KEYS).orderBy("slot")
    idle_micros = F.unix_micros("first_seen") - F.unix_micros(
        F.lag("last_seen").over(station_window)
    )
    flagged_df = activity_df.withColumn(
        "after_gap", idle_micros > gap_seconds * 1_000_000
    )
    sessions_df = flagged_df.withColumn(
        "session", F.count_if("after_gap").over(station_window)
    )
    return (
        sessions_df.groupBy(*STATION_KEYS, "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("votes").alias("votes"),
        )
        .drop("session")
    )


def start_voter_sightings(
    valid_df: DataFrame, sightings: BatchFolder, run: Run
) -> StreamingQuery:
    """Stage each batch's incremental voter updates (sightings) for ``start_repeat_voter_alerts``.

    The state has one small row per (voter, vote id) and per (voter, city), so a voter with many of either is
    spread across all tasks without skew. A sighting counts as 1 only the first time its vote id or city is seen.
    Each task holds its share of a batch in memory, so read a large backlog through ``stream_staged_rows``.
    """
    parsed_df = valid_df.filter(is_non_empty("voter_hash")).withColumn(
        "cast", parse_instant("event_time")
    )
    unpivoted_df = parsed_df.unpivot(
        ["voter_hash", "cast"], ["vote_id", "city_code"], "kind", "value"
    ).filter(is_non_empty("value"))
    grouped = unpivoted_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        "voter_hash", "kind", "value"
    )
    # Each batch emits the keys it updated. A key is new if no earlier batch has updated it.
    is_new = F.min("batch_time") == F.max("batch_time")
    sightings_df = grouped.agg(
        (is_new & (F.col("kind") == "vote_id")).cast("long").alias("ballots"),
        (is_new & (F.col("kind") == "city_code")).cast("long").alias("cities"),
        F.min("cast").alias("first_cast"),
        F.max("cast").alias("last_cast"),
    )
    return start_staging(sightings_df.select(*_SIGHTING_SCHEMA.names), sightings, run)


def start_repeat_voter_alerts(
    sightings: BatchFolder, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Upsert voters with more than one distinct vote id into a ``REPEAT_VOTERS`` table.

    Only voters with new sightings are updated, and the state holds four values per voter.
    """
    sightings_df = stream_staged_rows(sightings, _SIGHTING_SCHEMA)
    voters_df = sightings_df.groupBy("voter_hash").agg(
        F.sum("ballots").alias("ballots"),
        F.sum("cities").alias("cities"),
        F.min("first_cast").alias("first_cast"),
        F.max("last_cast").alias("last_cast"),
    )
    return run.start(voters_df.filter(F.col("ballots") > 1), table.upsert)
