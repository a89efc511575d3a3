"""Per-minute time series of election day voting.

All window functions here run over per-minute aggregates, so window size scales with the length of
the day rather than the number of votes.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.grouping import cross_join_distinct, with_rank
from tallyhall.core.storage import checkpoint
from tallyhall.functions.basics import evaluate_once, is_non_empty, total
from tallyhall.functions.blocks import OTHER_BLOCK
from tallyhall.functions.times import (
    MINUTE,
    parse_instant,
    parse_minute_bucket,
    period_index,
    period_start,
)
from tallyhall.operators.lookups import with_commune_columns


def with_parsed_time(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` as an ISO-8601 timestamp into ``output_col``, dropping unparseable rows."""
    return df.withColumn(output_col, evaluate_once(parse_instant(input_col))).filter(
        F.isnotnull(output_col)
    )


def with_parsed_minute(counts: DataFrame) -> DataFrame:
    """Parse the ``minute_bucket`` of serving rows into ``ts``, dropping unparseable rows."""
    parsed = counts.withColumn(
        "ts", evaluate_once(parse_minute_bucket("minute_bucket"))
    )
    return parsed.filter(F.isnotnull("ts"))


def cumulative_standings(candidate_city: DataFrame) -> DataFrame:
    """Return each candidate's votes, running total, running share and rank at every stored timestamp."""
    buckets = candidate_city.groupBy("minute_bucket", "candidate_id")
    minute_counts = with_parsed_minute(buckets.agg(total("votes_count").alias("votes")))
    minute_counts = checkpoint(
        minute_counts.groupBy("ts", "candidate_id").agg(F.sum("votes").alias("votes"))
    )
    grid = cross_join_distinct(
        minute_counts.select("ts").distinct(), minute_counts, "candidate_id"
    )

    cumulative_window = Window.partitionBy("candidate_id").orderBy("ts")
    total_running_votes = F.sum("running_votes").over(Window.partitionBy("ts"))
    standings = (
        grid.join(minute_counts, ["ts", "candidate_id"], "left")
        .fillna(0, "votes")
        .withColumn("running_votes", F.sum("votes").over(cumulative_window))
        .withColumn("running_share", F.try_divide("running_votes", total_running_votes))
    )
    return with_rank(standings, F.desc("running_votes"), "candidate_id", per=["ts"])


def detect_lead_changes(valid_votes: DataFrame) -> DataFrame:
    """Return the minutes in which a department's leading block first appears or changes."""
    mappable = valid_votes.filter(
        is_non_empty("department_code") & F.isnotnull("candidate_block")
    )
    timestamped = with_parsed_time(
        mappable.replace("", OTHER_BLOCK, "candidate_block"), "event_time", "ts"
    )
    minute_counts = timestamped.groupBy(
        "department_code",
        F.col("candidate_block").alias("block"),
        period_start("ts", MINUTE).alias("minute_start"),
    ).count()

    # Running totals never decrease, so the leader is the block with the highest total seen so far.
    # This avoids gap-filling the minutes in which a block received no votes.
    block_window = Window.partitionBy("department_code", "block").orderBy(
        "minute_start"
    )
    department_window = Window.partitionBy("department_code").orderBy("minute_start")
    leaders = (
        minute_counts.withColumn("deficit", -F.sum("count").over(block_window))
        .withColumn("best", F.min(F.struct("deficit", "block")).over(department_window))
        .select("department_code", "minute_start", "best.*")
        .distinct()
    )
    return leaders.select(
        "department_code",
        "minute_start",
        "block",
        F.lag("block").over(department_window).alias("previous_block"),
        (-F.col("deficit")).alias("running_votes"),
    ).filter(~F.col("block").eqNullSafe(F.col("previous_block")))


def build_activity_series(
    city_minute: DataFrame,
    communes: DataFrame,
    polls_open: datetime,
    polls_close: datetime,
    moving_average_minutes: int = 15,
) -> DataFrame:
    """Return votes per department and polling minute, with a moving average and minutes of inactivity."""
    first_minute = int(polls_open.timestamp()) // MINUTE
    last_minute = int(polls_close.timestamp()) // MINUTE - 1
    enriched = with_commune_columns(city_minute, communes, "code_departement")
    buckets = (
        enriched.filter(is_non_empty("code_departement"))
        .groupBy(F.col("code_departement").alias("department_code"), "minute_bucket")
        .agg(total("votes_count").alias("votes"))
    )
    minute_counts = (
        with_parsed_minute(buckets)
        .groupBy("department_code", period_index("ts", MINUTE).alias("minute"))
        .agg(F.sum("votes").alias("votes"))
        .filter(F.col("minute").between(first_minute, last_minute))
    )

    # Fill gaps: each row expands to the missing minutes after it, and the first row also to those before it.
    window = Window.partitionBy("department_code").orderBy("minute")
    fill_start = F.when(F.lag("minute").over(window).isNull(), first_minute).otherwise(
        F.col("minute")
    )
    fill_end = F.lead("minute", default=last_minute + 1).over(window) - 1
    series = (
        minute_counts.withColumns(
            {"stored": F.col("minute"), "covers": F.sequence(fill_start, fill_end)}
        )
        .withColumn("minute", F.explode("covers"))
        .withColumn(
            "votes",
            F.when(F.col("minute") == F.col("stored"), F.col("votes")).otherwise(0),
        )
    )

    last_active = F.max(F.when(F.col("votes") != 0, F.col("minute"))).over(window)
    return series.select(
        "department_code",
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"),
        "votes",
        F.avg("votes")
        .over(window.rowsBetween(1 - moving_average_minutes, 0))
        .alias("moving_average"),
        (F.col("minute") - F.coalesce(last_active, F.lit(first_minute - 1)))
        .cast("int")
        .alias("silent_minutes"),
    )
