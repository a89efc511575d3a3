"""Approximate aggregations using compact sketches that are built per task and merge losslessly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.times import HOUR, parse_instant, period_start
from tallyhall.operators.integrity import STATION_KEYS, has_station_key
from tallyhall.operators.timelines import with_parsed_time

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_LOG2_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_voter_sketches(valid_votes: DataFrame) -> DataFrame:
    """Compute exact ``votes`` and a HyperLogLog ``sketch`` of voters per department and event-time hour."""
    hour_start = period_start(parse_instant("event_time"), HOUR).alias("hour_start")
    grouped = valid_votes.filter(is_non_empty("voter_hash")).groupBy(
        "department_code", hour_start
    )
    sketch = F.hll_sketch_agg("voter_hash", _LOG2_REGISTERS)
    return grouped.agg(F.count("*").alias("votes"), sketch.alias("sketch"))


def estimate_distinct_voters(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct voters per department and hour, per department and nationally."""
    level_name = (
        F.when(F.grouping("department_code") == 1, "nation")
        .when(F.grouping("hour_start") == 1, "department")
        .otherwise("department_hour")
    )
    estimates = sketches.rollup("department_code", "hour_start").agg(
        level_name.alias("level_name"),
        F.sum("votes").alias("votes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("voters"),
    )
    return estimates.select(
        "level_name", "department_code", "hour_start", "votes", "voters"
    )


def estimate_ingestion_lag(votes: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of ingestion lag per channel, in seconds."""
    with_timestamps = with_parsed_time(
        with_parsed_time(votes, "event_time", "cast"), "ingestion_ts", "received"
    )
    lags = with_timestamps.withColumn(
        "lag", (F.unix_micros("received") - F.unix_micros("cast")) / 1e6
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx("lag", list(quantiles.values()), _QUANTILE_ACCURACY)
    return lags.groupBy("channel").agg(
        F.count("*").alias("votes"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("lag").alias("max_lag"),
    )


def find_heavy_hitter_stations(votes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the stations that send a disproportionate share of messages, in one pass with fixed memory.

    Every station with at least ``min_share`` of the messages is returned, and none with under half that.
    """
    # At this size, the error of the frequent-items sketch is below a quarter of min_share.
    max_items_tracked = math.ceil(20 / min_share)
    stations = votes.filter(has_station_key()).select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        F.concat_ws(":", F.length("city_code"), *STATION_KEYS).alias("station"),
    )
    partial_sketches = stations.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(station, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count("*").alias("votes"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("votes").alias("total_votes"),
    )
    max_results = math.ceil(2 / min_share)
    top_k = merged.select(
        "total_votes", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})"))
    )
    heavy_hitters = top_k.filter(
        F.col("count") >= 0.75 * min_share * F.col("total_votes")
    )

    key_parts = F.split("item", ":", 2)
    city_code_length = key_parts[0].cast("int")
    station_key = key_parts[1]
    return heavy_hitters.select(
        F.left(station_key, city_code_length).alias("city_code"),
        F.substr(station_key, city_code_length + 2).alias("polling_station_id"),
        F.col("count").alias("estimated_votes"),
        "total_votes",
    )
