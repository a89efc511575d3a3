"""Per-minute counts by event time (when a vote was cast) rather than ingestion time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.core.tables import KeyedLayout, KeyedTable
from tallyhall.functions.basics import total
from tallyhall.functions.times import MINUTE, parse_instant, period_start
from tallyhall.operators.counts import BY_CITY_MINUTE, count_by_city_minute
from tallyhall.schemas import LONG, struct, drop_fields
from tallyhall.streaming.runtime import Run, await_queries

EVENT_TIME_FIELDS = ("city_code", "candidate_id", "event_time")
EVENT_TIME_COUNTS_LAYOUT = KeyedLayout(
    struct(
        *drop_fields(BY_CITY_MINUTE.layout.schema, "window_end"),
        fallback_votes=LONG,
        moved_votes=LONG
    ),
    keys=BY_CITY_MINUTE.layout.keys,
)


def start_event_time_counts(
    valid_df: DataFrame, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Count parsed messages by ``event_time`` minute into a table with ``EVENT_TIME_COUNTS_LAYOUT``.

    There is no watermark, so late votes always update their window. An unparseable event time falls back to
    the message time; ``moved_votes`` counts votes whose event time and message time are in different minutes.
    """
    bucketed_df = valid_df.withColumn(
        "cast_minute", period_start(parse_instant("event_time"), MINUTE)
    )
    event_minute = F.col("cast_minute")
    message_minute = period_start("msg_time", MINUTE)
    window_start = F.unix_millis(F.coalesce(event_minute, message_minute)).alias(
        "window_start"
    )
    counts_df = bucketed_df.groupBy("city_code", "candidate_id", window_start).agg(
        F.count("*").alias("votes_in_minute"),
        F.count_if(event_minute.isNull()).alias("fallback_votes"),
        F.count_if(event_minute != message_minute).alias("moved_votes"),
    )
    return run.start(counts_df, table.upsert)


def start_watermarked_counts(
    valid_df: DataFrame,
    event_time_col: str,
    watermark_delay: str,
    table: KeyedTable,
    run: Run,
) -> StreamingQuery:
    """Count votes per city and one-minute window of ``event_time_col``, with a watermark of ``watermark_delay``.

    Once the watermark passes a window, its state is evicted and late votes for it are dropped. Open windows are
    upserted as they change, so none is lost when the query stops. The ``received`` metric counts input votes.
    """
    observed_df = valid_df.observe("bounded_counts", F.count("*").alias("received"))
    counts_df = count_by_city_minute(
        observed_df.withWatermark(event_time_col, watermark_delay), event_time_col
    )
    return run.start(counts_df, table.upsert)


def run_watermarked_counts(
    valid_df: DataFrame,
    event_time_col: str,
    watermark_delay: str,
    table: KeyedTable,
    run: Run,
) -> int:
    """Run ``start_watermarked_counts`` to completion and return the number of votes dropped in this run.

    Spark's ``numRowsDroppedByWatermark`` counts partially aggregated rows, so it would undercount dropped votes.
    """

    def count_stored_votes() -> int:
        return table.read().agg(total("votes_in_minute")).first()[0]

    initial_count = count_stored_votes()
    received_count = await_queries(
        start_watermarked_counts(valid_df, event_time_col, watermark_delay, table, run)
    )["received"]
    return received_count - (count_stored_votes() - initial_count)
