"""Estimate the probability of each block in each commune from the votes.

Most communes have too few votes for a reliable estimate, so vote shares are smoothed hierarchically:
each commune is shrunk toward its department, each department toward its region, and each region
toward the national shares.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.grouping import cross_join_distinct
from tallyhall.core.storage import materialize
from tallyhall.functions.basics import is_non_empty, total
from tallyhall.models.evaluation import to_decimal, deterministic_sum, is_held_out
from tallyhall.operators import lookups

# Prior strength for a region or department: the pseudo-count, in votes, given to the parent level's shares.
_AREA_PRIOR_VOTES = 20.0

# Candidate prior strengths for a commune. The best is selected by leave-one-out likelihood on the training votes.
_COMMUNE_PRIOR_GRID = (2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0)

# Cap on a commune's effective vote count within its department, so that one large city does not
# dominate the prior for the surrounding villages.
_MAX_COMMUNE_WEIGHT = 15.0

_AREA_COLUMNS = ("code_region", "code_departement")


@dataclass(frozen=True)
class BlockWeights:
    """``weights`` holds a probability per city and block; ``quality`` is a single row of loss metrics."""

    weights: DataFrame
    quality: DataFrame


def learn_block_weights(
    valid_votes: DataFrame, candidates: DataFrame, communes: DataFrame
) -> BlockWeights:
    """Fit block probabilities on the training votes and evaluate the mean log loss on the held-out votes."""
    labelled = lookups.with_block(
        valid_votes.filter(is_non_empty("city_code")), candidates
    )
    counts = materialize(
        labelled.groupBy("city_code", "block").agg(
            F.count_if(~is_held_out()).alias("train_votes"),
            F.count_if(is_held_out()).alias("test_votes"),
        )
    )
    cities = counts.groupBy("city_code").agg(F.sum("train_votes").alias("city_votes"))
    cities = lookups.with_commune_columns(cities, communes, *_AREA_COLUMNS).fillna(
        "", list(_AREA_COLUMNS)
    )
    grid = (
        cross_join_distinct(cities, counts, "block")
        .join(counts, ["city_code", "block"], "left")
        .fillna(0)
    )
    grid = materialize(grid.join(_compute_area_shares(grid), [*_AREA_COLUMNS, "block"]))

    vote_cols = F.col("train_votes"), F.col("city_votes")
    fitted = grid.withColumn(
        "probability",
        _smoothed_share(*vote_cols, F.col("area_share"), _select_prior_votes(grid)),
    )

    def mean_log_loss(probability_col: str) -> Column:
        return F.try_divide(
            F.sum(-F.col("test_votes") * F.log(probability_col)), F.sum("test_votes")
        )

    metrics = fitted.agg(
        total("test_votes").alias("held_out_votes"),
        mean_log_loss("probability").alias("log_loss"),
        mean_log_loss("national_share").alias("national_log_loss"),
    )
    return BlockWeights(
        fitted.select("city_code", "block", "train_votes", "probability"), metrics
    )


def _smoothed_share(
    votes: Column, total_votes: Column, prior_share: Column, prior_votes: float
) -> Column:
    return (votes + prior_votes * prior_share) / (total_votes + prior_votes)


def _compute_area_shares(grid: DataFrame) -> DataFrame:
    """Return, for each department and block, the prior share for its communes and the national share."""
    vote_weight = _MAX_COMMUNE_WEIGHT / (F.col("city_votes") + _MAX_COMMUNE_WEIGHT - 1)
    areas = grid.groupBy(*_AREA_COLUMNS, "block").agg(
        F.sum("train_votes").alias("votes"),
        F.sum(to_decimal(F.col("train_votes") * vote_weight)).alias("evidence"),
    )

    def sum_over(column: str, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*partition_cols)).cast("double")

    uniform_share = 1 / F.count("*").over(Window.partitionBy(*_AREA_COLUMNS))
    share = uniform_share
    for depth in range(len(_AREA_COLUMNS) + 1):
        level_cols = _AREA_COLUMNS[:depth]
        weighted_votes = sum_over("evidence", *level_cols, "block")
        share = _smoothed_share(
            weighted_votes, sum_over("evidence", *level_cols), share, _AREA_PRIOR_VOTES
        )
    national_share = _smoothed_share(
        sum_over("votes", "block"), sum_over("votes"), uniform_share, 1.0
    )
    return areas.select(
        *_AREA_COLUMNS,
        "block",
        share.alias("area_share"),
        national_share.alias("national_share")
    )


def _select_prior_votes(grid: DataFrame) -> float:
    """Return the commune prior strength that maximises the leave-one-out likelihood of the training votes."""
    votes = F.col("train_votes")
    scores = grid.filter(votes > 0).agg(
        *(
            deterministic_sum(
                votes
                * F.log(
                    _smoothed_share(
                        votes - 1, F.col("city_votes") - 1, F.col("area_share"), prior
                    )
                )
            )
            for prior in _COMMUNE_PRIOR_GRID
        )
    )
    return max(zip((score or 0.0 for score in scores.first()), _COMMUNE_PRIOR_GRID))[1]
