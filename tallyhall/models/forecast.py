"""Forecast each region's vote count one 15-minute slot ahead.

Regional counts are noisy, but all regions follow the same daily pattern. The forecast is a linear
autoregression on the national counts, scaled by the region's cumulative share, plus a correction for
the region's deviation from that share in the previous slot.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.grouping import cross_join_distinct
from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.times import MINUTE, period_index
from tallyhall.models.evaluation import deterministic_sum
from tallyhall.operators.timelines import with_parsed_time

SLOT_SECONDS = 15 * MINUTE

_NUM_LAGS = 4
_FEATURES = (*(f"lag_{lag}" for lag in range(1, _NUM_LAGS + 1)), "usual", "deviation")

# Persistence baseline: these coefficients predict the region's count from the previous slot. The ridge
# penalty shrinks the fit toward them, which matters only when training data is sparse.
_PERSISTENCE_COEFFICIENTS = np.array(
    [float(name in ("lag_1", "deviation")) for name in _FEATURES]
)
_RIDGE_PENALTY = 1e-5


@dataclass(frozen=True)
class VolumeForecast:
    """``forecasts`` has one row per region and slot; ``quality`` is a single row of error metrics."""

    forecasts: DataFrame
    quality: DataFrame


def forecast_volume(
    valid_votes: DataFrame, train_until: datetime, num_slots: int
) -> VolumeForecast:
    """Train on votes cast before ``train_until``, then make one-step-ahead forecasts for ``num_slots`` slots."""
    cutoff_slot = int(train_until.timestamp()) // SLOT_SECONDS
    parsed_votes = with_parsed_time(
        valid_votes.filter(is_non_empty("region_code")), "event_time", "cast"
    )
    counts = parsed_votes.groupBy(
        "region_code", period_index("cast", SLOT_SECONDS).alias("slot")
    ).count()
    with scratch_folder(valid_votes.sparkSession, "forecast") as scratch_dir:
        features = materialize(
            _build_features(
                _build_time_series(
                    materialize(counts, f"{scratch_dir}/counts"), cutoff_slot, num_slots
                )
            )
        )

    train_df = features.filter((F.col("slot") < cutoff_slot) & F.col("polls_were_open"))
    prediction = sum(
        weight * F.col(name) for name, weight in zip(_FEATURES, _fit(train_df))
    )
    test_df = features.filter(F.col("slot") >= cutoff_slot).withColumn(
        "forecast", F.greatest(prediction, F.lit(0.0))
    )

    metric_columns = {"rmse": "forecast", "repeat_previous_rmse": "previous"}
    quality = test_df.agg(
        *(
            F.sqrt(F.avg((F.col("votes") - F.col(column)) ** 2)).alias(name)
            for name, column in metric_columns.items()
        )
    )
    slot_start = F.timestamp_seconds(F.col("slot") * SLOT_SECONDS).alias("slot_start")
    forecasts = test_df.select(
        "region_code", slot_start, F.col("votes").alias("actual_votes"), "forecast"
    )
    return VolumeForecast(forecasts, quality)


def _build_time_series(
    counts: DataFrame, cutoff_slot: int, num_slots: int
) -> DataFrame:
    """Return ``votes`` per slot for each region with at least one vote before the cutoff.

    The series covers the forecast slots, every earlier slot with a vote, and the slots whose lag window
    includes one. Longer gaps are omitted because their lag features would all be zero.
    """
    last_slot = cutoff_slot + num_slots - 1
    expanded_slots = counts.select(
        F.explode(F.sequence("slot", F.col("slot") + _NUM_LAGS)).alias("slot")
    )
    slots = expanded_slots.filter(F.col("slot") <= last_slot).union(
        counts.sparkSession.range(cutoff_slot, last_slot + 1)
    )
    regions = (
        counts.filter(F.col("slot") < cutoff_slot).select("region_code").distinct()
    )
    series = cross_join_distinct(regions, slots, "slot").join(
        counts, ["region_code", "slot"], "left"
    )
    return series.select("region_code", "slot", F.zeroifnull("count").alias("votes"))


def _build_features(series: DataFrame) -> DataFrame:
    """Compute the features for each slot using only earlier slots."""
    region_window = Window.partitionBy("region_code").orderBy("slot")
    history_window = region_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_votes = F.sum("votes").over(history_window)
    share = F.try_divide(cumulative_votes, F.sum("national").over(history_window))
    national_lags = [
        F.lag("national", lag, 0).over(region_window) for lag in range(1, _NUM_LAGS + 1)
    ]
    previous_votes = F.lag("votes", 1, 0).over(region_window)
    return series.withColumn(
        "national", F.sum("votes").over(Window.partitionBy("slot"))
    ).select(
        *series.columns,
        previous_votes.alias("previous"),
        (F.least(*national_lags) > 0).alias("polls_were_open"),
        *(
            F.zeroifnull(share * count).alias(name)
            for name, count in zip(_FEATURES, national_lags)
        ),
        F.zeroifnull(
            F.try_divide(
                cumulative_votes, F.count_if(F.col("national") > 0).over(history_window)
            )
        ).alias("usual"),
        F.zeroifnull(previous_votes - share * national_lags[0]).alias("deviation"),
    )


def _fit(train_df: DataFrame) -> list[float]:
    """Fit a ridge regression. Spark sums the cross products; the driver solves only the small normal equations."""
    products = (
        deterministic_sum(F.col(left) * F.col(right))
        for left in _FEATURES
        for right in (*_FEATURES, "votes")
    )
    sums = np.array([value or 0.0 for value in train_df.agg(*products).first()])
    moments = sums.reshape(len(_FEATURES), -1)
    gram, targets = moments[:, :-1], moments[:, -1]
    penalty = _RIDGE_PENALTY * np.trace(gram) / len(_FEATURES) + 1.0
    return np.linalg.solve(
        gram + penalty * np.eye(len(gram)),
        targets + penalty * _PERSISTENCE_COEFFICIENTS,
    ).tolist()
