"""Measure how far the serving tables lag behind the raw log, as backlog size and lag per query."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.core.tables import BatchFolder
from tallyhall.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, TIMESTAMP, struct
from tallyhall.sources.progress import Backlog
from tallyhall.streaming.election_night import LOADER, VALIDATOR, ElectionNight
from tallyhall.streaming.runtime import await_queries

FRESHNESS_SCHEMA = struct(
    reading_no=INT,
    taken_at=TIMESTAMP,
    stage=TEXT,
    backlog=LONG,
    waiting_since=TIMESTAMP,
    seconds_behind=DOUBLE,
    within_goal=BOOLEAN,
)


def record_freshness(
    backlogs: dict[str, Backlog], output: BatchFolder, max_lag_seconds: float = 10.0
) -> DataFrame:
    """Append and return freshness metrics: one row per pipeline query, plus an ``end_to_end`` row.

    ``seconds_behind`` is how long a query's oldest unprocessed message has been in its input, or 0 if there
    is none. The ``end_to_end`` row reports the maximum lag and the combined backlog of the validator,
    the slowest count and the loader.
    """
    count_backlog_sizes = [
        backlog.messages
        for name, backlog in backlogs.items()
        if name not in (VALIDATOR, LOADER)
    ]
    end_to_end = Backlog(
        backlogs[VALIDATOR].messages
        + max(count_backlog_sizes)
        + backlogs[LOADER].messages,
        min(
            (backlog.since_micros for backlog in backlogs.values() if backlog.messages),
            default=None,
        ),
    )
    stage_structs = (
        F.struct(
            F.lit(name),
            F.lit(message_count).cast("long"),
            F.lit(since_micros).cast("long"),
        )
        for name, (message_count, since_micros) in {
            **backlogs,
            "end_to_end": end_to_end,
        }.items()
    )
    now_micros = F.lit(time.time_ns() // 1000)
    lag_seconds = F.greatest((now_micros - F.col("since")) / 1e6, F.lit(0.0))
    metric_cols = {
        "reading_no": F.lit(output.next_number() + 1),
        "taken_at": F.timestamp_micros(now_micros),
        "waiting_since": F.timestamp_micros("since"),
        "seconds_behind": lag_seconds,
        "within_goal": lag_seconds <= max_lag_seconds,
    }
    backlogs_df = output.spark.range(1).select(
        F.inline(F.array(*stage_structs)).alias("stage", "backlog", "since")
    )
    return output.append(
        backlogs_df.withColumns(metric_cols).select(*FRESHNESS_SCHEMA.names)
    )


def track_catch_up(pipeline: ElectionNight, output: BatchFolder) -> DataFrame:
    """Process the backlog, recording freshness at the start and after each stage. Return all recorded metrics."""
    record_freshness(pipeline.backlogs(), output)
    for start_stage in pipeline.stages:
        await_queries(*start_stage())
        record_freshness(pipeline.backlogs(), output)
    return output.read(FRESHNESS_SCHEMA)
