"""Tracking of whether a rejected vote is followed shortly by a valid vote from the same voter."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.core.grouping import with_running_max
from tallyhall.core.joins import filter_possible_matches
from tallyhall.core.tables import BatchFolder, KeyedLayout, KeyedTable
from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.times import MINUTE
from tallyhall.operators.timelines import with_parsed_time
from tallyhall.schemas import LONG, TEXT, TIMESTAMP, struct
from tallyhall.streaming.runtime import Run

_MICROS_PER_SECOND = 1_000_000
_MAX_TIME_RANGES = 32

_ATTEMPT_SCHEMA = struct(voter_hash=TEXT, micros=LONG, error_reason=TEXT)
_OUTCOMES_LAYOUT = KeyedLayout(
    struct(
        voter_hash=TEXT, rejected_at=TIMESTAMP, error_reason=TEXT, accepted_at=TIMESTAMP
    ),
    keys=("voter_hash", "rejected_at", "error_reason"),
)


class RetryTracker:
    """Matches each rejected vote with the same voter's next valid vote within a time limit.

    A stream-stream join would pair all of a voter's rejected votes with all their valid votes, and
    delay unmatched rejections until the watermark passes. Instead, each batch is appended to a history
    table, and the rejections it can affect are rematched against the time ranges it covers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 15 * MINUTE
    ):
        self._history = BatchFolder(spark, f"{folder}/attempts")
        self._outcomes = KeyedTable(spark, f"{folder}/outcomes", _OUTCOMES_LAYOUT)
        self._within = within_seconds * _MICROS_PER_SECOND

    def start(self, classified_df: DataFrame, run: Run) -> StreamingQuery:
        """Start tracking a stream of classified votes, which may arrive out of order."""
        parsed_df = with_parsed_time(
            classified_df.filter(is_non_empty("voter_hash")), "ingestion_ts", "received"
        )
        attempts_df = parsed_df.withColumn("micros", F.unix_micros("received")).select(
            *_ATTEMPT_SCHEMA.names
        )
        return run.start(attempts_df, self._update)

    def read(self) -> DataFrame:
        """Return all rejections so far; ``accepted_at`` is null until a valid vote is matched."""
        return self._outcomes.read()

    def _update(self, attempts_df: DataFrame, batch_label: str) -> None:
        # Sort the files so that Parquet statistics let the time filter skip data outside the ranges.
        new_df = self._history.append(
            attempts_df.sortWithinPartitions("micros"), batch_label
        )
        time_ranges = get_covering_time_ranges(new_df, "micros", self._within)
        if not time_ranges:
            return

        def in_ranges(lookahead: int) -> Column:
            return reduce(
                or_,
                (
                    F.col("micros").between(lo - self._within, hi + lookahead)
                    for lo, hi in time_ranges
                ),
            )

        nearby_df = self._history.read(_ATTEMPT_SCHEMA).filter(
            in_ranges(self._within) & (F.isnull("error_reason") | in_ranges(0))
        )
        rejected_df = nearby_df.filter(F.isnotnull("error_reason")).select("voter_hash")
        affected_df = filter_possible_matches(rejected_df, new_df.select("voter_hash"))
        self._outcomes.upsert(
            _match_retries(
                filter_possible_matches(nearby_df, affected_df).distinct(), self._within
            ),
            batch_label,
        )


def get_covering_time_ranges(
    df: DataFrame, time_col: str, min_gap: int
) -> list[tuple[int, int]]:
    """Return a few (first, last) ranges covering ``time_col``, split at the widest gaps longer than ``min_gap``."""
    buckets_df = df.groupBy(F.expr(f"{time_col} div {min_gap}")).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    bounds_df = buckets_df.select(
        "first",
        F.lag("last").over(Window.partitionBy().orderBy("first")).alias("before"),
        F.max("last").over(Window.partitionBy()).alias("end"),
    )
    gap = F.col("first") - F.col("before")
    starts = sorted(
        bounds_df.filter(gap.isNull() | (gap > min_gap))
        .orderBy(gap.desc_nulls_first())
        .take(_MAX_TIME_RANGES)
    )
    ends = [start.before for start in starts[1:]] + [start.end for start in starts[:1]]
    return [(start.first, end) for start, end in zip(starts, ends)]


def _match_retries(attempts_df: DataFrame, within_micros: int) -> DataFrame:
    # With timestamps negated, the next valid vote is the running maximum of the valid positions.
    reversed_df = attempts_df.withColumn("position", -F.col("micros"))
    marked_df = reversed_df.withColumn(
        "valid_position", F.when(F.isnull("error_reason"), F.col("position"))
    )
    running_max_df = with_running_max(
        marked_df, ["voter_hash"], "position", "valid_position", _MICROS_PER_SECOND
    )
    next_valid = -F.col("running_max")
    return running_max_df.filter(F.isnotnull("error_reason")).select(
        "voter_hash",
        F.timestamp_micros("micros").alias("rejected_at"),
        "error_reason",
        F.when(
            next_valid - F.col("micros") <= within_micros,
            F.timestamp_micros(next_valid),
        ).alias("accepted_at"),
    )
