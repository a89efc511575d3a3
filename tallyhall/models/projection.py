"""Project each department's winning block from the votes cast early in the day.

Early and late voters have different preferences. The remaining votes are therefore modelled as a
department's early shares, adjusted by the national trend: the ratio of recent shares to all early
shares. Win probabilities account for both sampling noise and the uncertainty of that trend.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.grouping import top_by_votes, cross_join_distinct
from tallyhall.core.storage import materialize
from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.times import parse_instant
from tallyhall.models.evaluation import to_decimal
from tallyhall.operators.lookups import with_block

_RECENT_WINDOW = timedelta(hours=2)

# Pseudo-counts that shrink department shares toward national shares, and the national trend toward 1.
_DEPARTMENT_PRIOR_VOTES = 20.0
_TREND_PRIOR_VOTES = 100.0


def project_winners(
    valid_votes: DataFrame,
    candidates: DataFrame,
    cutoff: datetime,
    early_share: float = 0.5,
) -> DataFrame:
    """Return each block's ``win_probability`` per department and whether it is the ``final_leader``.

    ``early_share`` is the fraction of the day's votes expected to be cast before ``cutoff``.
    """
    votes = with_block(valid_votes.filter(is_non_empty("department_code")), candidates)
    cast_at = F.col("cast")
    counts = materialize(
        votes.withColumn("cast", parse_instant("event_time"))
        .groupBy("department_code", "block")
        .agg(
            F.count("*").alias("all_votes"),
            F.count_if(cast_at < cutoff).alias("early_votes"),
            F.count_if((cast_at < cutoff) & (cast_at >= cutoff - _RECENT_WINDOW)).alias(
                "recent_votes"
            ),
        )
    )
    early_counts = counts.filter(F.col("early_votes") > 0).drop("all_votes")
    grid = cross_join_distinct(
        early_counts.select("department_code").distinct(), early_counts, "block"
    )
    probabilities = _with_win_probability(
        grid.join(early_counts, ["department_code", "block"], "left").fillna(0),
        early_share,
    )
    winners = counts.groupBy("department_code").agg(
        top_by_votes("block", "all_votes").alias("winner")
    )
    return probabilities.join(winners, "department_code").select(
        "department_code",
        "block",
        "early_votes",
        (F.col("block") == F.col("winner")).alias("final_leader"),
        "win_probability",
    )


def _with_win_probability(early_counts: DataFrame, early_share: float) -> DataFrame:
    """Add ``win_probability`` to a DataFrame with one row per department and block."""
    department_window = Window.partitionBy("department_code")

    def window_sum(value: Column | str, *partition_cols: str) -> Column:
        return (
            F.sum(to_decimal(value))
            .over(Window.partitionBy(*partition_cols))
            .cast("double")
        )

    national_share = window_sum("early_votes", "block") / window_sum("early_votes")
    smoothed_recent_votes = (
        window_sum("recent_votes", "block") + _TREND_PRIOR_VOTES * national_share
    )
    trend = (
        smoothed_recent_votes
        / (window_sum("recent_votes") + _TREND_PRIOR_VOTES)
        / national_share
    )
    adjusted = early_counts.withColumns(
        {
            "tilt": trend,
            "lean": (F.col("early_votes") + _DEPARTMENT_PRIOR_VOTES * national_share)
            * trend,
            "seen": window_sum("early_votes", "department_code"),
        }
    )
    remaining_votes = F.col("seen") * (1 / early_share - 1)
    late_share = F.col("late_share")
    projected = adjusted.withColumn(
        "late_share", F.col("lean") / window_sum("lean", "department_code")
    )
    projected = projected.withColumn(
        "final", F.col("early_votes") + remaining_votes * late_share
    )

    # The variance of the leader's final count combines sampling noise in the remaining votes, estimation
    # error in its share, and further drift of the magnitude observed so far.
    leader_share = F.max(late_share).over(department_window)
    drift = window_sum(late_share * F.log("tilt") ** 2, "department_code")
    variance = (
        remaining_votes
        * leader_share
        * (1 + remaining_votes / (F.col("seen") + _DEPARTMENT_PRIOR_VOTES))
    )
    variance += (remaining_votes * leader_share) ** 2 * drift

    # Assuming Gumbel noise with that variance, the win probabilities are a softmax.
    scale = F.greatest(F.sqrt(6 * variance) / math.pi, F.lit(1e-9))
    odds_df = projected.withColumn(
        "odds", F.exp((F.col("final") - F.max("final").over(department_window)) / scale)
    )
    probability = to_decimal("odds").cast("double") / window_sum(
        "odds", "department_code"
    )
    return odds_df.withColumn("win_probability", probability)
