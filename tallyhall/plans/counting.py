"""Plans that run streaming vote counts and publish the results."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.times import parse_instant
from tallyhall.operators import browsing, counts, reports, validation
from tallyhall.operators.timelines import with_parsed_time
from tallyhall.plans.inputs import (
    read_classified_votes,
    read_typed_stream,
    read_valid_votes,
)
from tallyhall.plans.workspace import Workspace
from tallyhall.schemas import TEXT, VALID_TOPIC
from tallyhall.sources.dashboard import refresh_report
from tallyhall.sources.dataset import Dataset
from tallyhall.sources.logs import ARRIVAL_ORDER, FolderLog
from tallyhall.sources.replay import Replay
from tallyhall.streaming import dedup, event_time, freshness
from tallyhall.streaming.counters import (
    CountStore,
    stream_count_input,
    start_count,
    start_counts,
)
from tallyhall.streaming.election_night import ElectionNight, NightOutputs
from tallyhall.streaming.runtime import await_queries
from tallyhall.streaming.validator import start_validator

logger = logging.getLogger(__name__)


def vote_count_by_candidate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the cumulative count of valid messages per candidate."""
    return _run_count(spark, data_dir, work_dir, counts.BY_CANDIDATE)


def vote_count_by_city_minute(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the count of valid messages per city, candidate and minute of the message timestamp."""
    return _run_count(spark, data_dir, work_dir, counts.BY_CITY_MINUTE)


def vote_count_by_dept_block(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the count of valid messages per department and political block."""
    return _run_count(spark, data_dir, work_dir, counts.BY_DEPARTMENT_BLOCK)


def rejected_by_reason(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the count of rejected messages per reason."""
    return _run_count(spark, data_dir, work_dir, counts.BY_REASON)


def live_rejection_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the valid total, rejected total and rejection rate from the streaming counts."""
    return _run_counts(
        spark, data_dir, work_dir, counts.BY_CANDIDATE, counts.BY_REASON
    ).rejection_kpis()


def preview_count_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all four counts, and return the row count and first rows of each table."""
    store = _run_counts(spark, data_dir, work_dir, *counts.ALL_COUNTS)
    previews = (
        browsing.preview(count.name, store.read(count), count.layout)
        for count in counts.ALL_COUNTS
    )
    return reduce(DataFrame.union, previews)


def write_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the typed votes in one batch, and publish all four counts as changelog messages."""
    data = Dataset(spark, data_dir)
    log = Workspace(spark, work_dir).log("changelog")
    batch_id = log.append(
        counts.build_changelog_messages(
            read_classified_votes(data), parse_instant("event_time")
        )
    )
    key = F.col("msg_key")
    prefix_len = F.length(key) - F.when(
        F.col("topic") == counts.BY_CITY_MINUTE.topic, counts.MINUTE_KEY_BYTES
    ).otherwise(0)
    return (
        log.read(batch=TEXT)
        .filter(F.col("batch") == batch_id)
        .select(
            "topic",
            F.substr(key, F.lit(1), prefix_len).cast("string").alias("msg_key"),
            F.hex(F.substr(key, prefix_len + 1)).alias("key_suffix"),
            "msg_value",
        )
    )


def election_night_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the raw log, and return the leading block of each department."""
    pipeline = _build_pipeline(Dataset(spark, data_dir), Workspace(spark, work_dir))
    pipeline.catch_up()
    return reports.leading_blocks(
        pipeline.outputs.serving.read().department_block
    ).drop("bloc_label")


def election_night_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, and publish the dashboard, including header and rejection panels, from its tables."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    pipeline = _build_pipeline(data, workspace)
    pipeline.catch_up()
    tables = pipeline.outputs.serving.read()
    header = pipeline.outputs.counts.header_panels(
        tables.candidate_city, data["candidates"]
    )
    return refresh_report(
        tables, data["candidates"], data["communes"], workspace.path("report"), header
    )


def stream_freshness_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, recording the backlog and lag of each stage."""
    workspace = Workspace(spark, work_dir)
    pipeline = _build_pipeline(Dataset(spark, data_dir), workspace)
    return freshness.track_catch_up(pipeline, workspace.table("freshness"))


def stream_event_time_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain one-minute counts by event time, updating them when late messages arrive."""
    workspace = Workspace(spark, work_dir)
    valid_votes = read_typed_stream(
        Dataset(spark, data_dir), VALID_TOPIC, event_time.EVENT_TIME_FIELDS
    )
    table = workspace.keyed_table("cast_counts", event_time.EVENT_TIME_COUNTS_LAYOUT)
    await_queries(event_time.start_event_time_counts(valid_votes, table, workspace.run))
    return table.read()


def stream_counts_with_lateness_limit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the valid votes in ingestion order, and count them per minute with a one-hour watermark."""
    workspace = Workspace(spark, work_dir)
    timestamped = with_parsed_time(
        read_valid_votes(Dataset(spark, data_dir)), "event_time", "cast_at"
    )
    votes = with_parsed_time(timestamped, "ingestion_ts", "received_at")
    votes = votes.select("city_code", "candidate_id", "cast_at", "received_at")
    table = workspace.keyed_table("bounded_counts", counts.BY_CITY_MINUTE.layout)
    dropped_count = sum(
        event_time.run_watermarked_counts(
            stream, "cast_at", "1 hour", table, workspace.run
        )
        for stream in Replay(votes, ["received_at"], workspace.path("replay"))
    )
    logger.log(
        logging.WARNING if dropped_count else logging.INFO,
        "Dropped %d late votes",
        dropped_count,
    )
    return table.read().drop("window_end")


def stream_dedup_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the raw log in arrival order, and deduplicate by vote id, keeping the first valid message."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    valid_votes = validation.parse_raw_messages(
        data["vote_log"],
        data["candidates"],
        VALID_TOPIC,
        dedup.DEDUPLICATED_SCHEMA.names,
    )
    output = workspace.table("first_copies")
    for stream in Replay(valid_votes, ARRIVAL_ORDER, workspace.path("replay")):
        await_queries(dedup.start_deduplication(stream, output, workspace.run))
    deduplicated = output.read(dedup.DEDUPLICATED_SCHEMA)
    return deduplicated.select(
        "vote_id", "partition_no", "msg_offset", "candidate_id", "city_code"
    )


def _run_count(
    spark: SparkSession, data_dir: str, work_dir: str | None, count: counts.CountSpec
) -> DataFrame:
    workspace = Workspace(spark, work_dir)
    store = CountStore(spark, workspace.path("counts"))
    votes = read_typed_stream(
        Dataset(spark, data_dir), count.input_topic, count.layout.keys
    )
    await_queries(
        start_count(votes, count, store, workspace.log("changelog"), workspace.run)
    )
    return store.read(count)


def _run_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None, *chosen: counts.CountSpec
) -> CountStore:
    """Validate the raw log once, then run the ``chosen`` counts on the validated output."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    validated_log = workspace.log("validated")
    store = CountStore(spark, workspace.path("counts"))
    raw_stream = data.stream("vote_log")
    await_queries(
        start_validator(
            raw_stream,
            data["candidates"],
            validated_log,
            workspace.run.part("validator"),
        )
    )
    await_queries(
        *start_counts(
            stream_count_input(validated_log),
            store,
            workspace.log("changelog"),
            workspace.run,
            chosen,
        )
    )
    return store


def _build_pipeline(data: Dataset, workspace: Workspace) -> ElectionNight:
    raw_log = FolderLog(data.spark, data.path("vote_log"))
    outputs = NightOutputs(data.spark, workspace.folder)
    return ElectionNight(
        raw_log, data["candidates"], outputs, workspace.run.checkpoint, raw_topics=()
    )
