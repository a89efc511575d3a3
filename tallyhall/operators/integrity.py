"""Vote integrity audits: duplicate ids, repeat voters, anomalous stations and linked identities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.core.grouping import top_by_votes, with_group_aggregates
from tallyhall.core.joins import join_lookup, filter_possible_matches
from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.functions.basics import is_non_empty, total
from tallyhall.functions.payloads import to_compact_json
from tallyhall.functions.times import MINUTE, parse_instant, period_start
from tallyhall.operators.components import connected_components
from tallyhall.operators.timelines import with_parsed_time

STATION_KEYS = ("city_code", "polling_station_id")

_MAX_TIME_SORT_KEY = (1 << 63) - 1


def has_station_key() -> Column:
    """Return whether both parts of the station key, the city code and the station id, are non-empty."""
    return is_non_empty("city_code") & is_non_empty("polling_station_id")


def time_sort_key(column: str) -> Column:
    """Return a chronological sort key for an ISO-8601 string column, with unparseable values last."""
    return F.coalesce(F.unix_micros(parse_instant(column)), F.lit(_MAX_TIME_SORT_KEY))


def duplicate_ids(valid: DataFrame) -> DataFrame:
    """Return the duplicated vote ids, each classified as ``exact``, ``resent`` or ``conflict``."""
    content_cols = valid.drop("vote_id", "ingestion_ts").columns
    # Only a digest of each duplicate is shuffled, and all copies of an id aggregate to a few values.
    digests = _prefilter_duplicates(valid, "vote_id").select(
        "vote_id",
        "candidate_id",
        _hash_columns(content_cols).alias("content"),
        F.struct("ingestion_ts").alias("arrival"),
    )
    kind = (
        F.when(F.min("content") != F.max("content"), "conflict")
        .when(F.min("arrival") != F.max("arrival"), "resent")
        .otherwise("exact")
    )
    id_stats = digests.groupBy("vote_id").agg(
        F.count("*").alias("copies"),
        F.size(F.collect_set("candidate_id")).cast("long").alias("candidates_named"),
        kind.alias("kind"),
    )
    return id_stats.filter(F.col("copies") > 1)


def surplus_votes(valid: DataFrame) -> DataFrame:
    """Return the valid votes after each voter's first, with the number of identical surplus ``copies``.

    The first vote is the earliest by event time, with ties broken by the lowest candidate id. Votes
    without a voter hash are never surplus.
    """
    possible_duplicates = _prefilter_duplicates(
        valid.filter(is_non_empty("voter_hash")), "voter_hash"
    )
    sort_key = F.struct(
        time_sort_key("event_time"), "candidate_id", _hash_columns(valid.columns)
    )
    copies = F.col("count") - (F.col("rank") == F.col("first_rank")).cast("long")
    with scratch_folder(valid.sparkSession, "recount") as scratch_dir:
        ranked = materialize(
            possible_duplicates.groupBy(*valid.columns)
            .count()
            .withColumn("rank", sort_key),
            f"{scratch_dir}/ranked",
        )
        with_first_rank = with_group_aggregates(
            ranked, "voter_hash", "rank", F.min("rank").alias("first_rank")
        )
        return materialize(
            with_first_rank.select(*valid.columns, copies.alias("copies")).filter(
                F.col("copies") > 0
            )
        )


def recount_excluding(valid: DataFrame, surplus: DataFrame) -> DataFrame:
    """Return each candidate's vote count before and after removing the surplus votes."""
    vote_counts = valid.groupBy("candidate_id").agg(F.count("*").alias("counted_votes"))
    surplus_counts = surplus.groupBy("candidate_id").agg(
        F.sum("copies").alias("removed_votes")
    )
    joined = vote_counts.join(surplus_counts, "candidate_id", "left").fillna(
        0, "removed_votes"
    )
    kept_votes = F.col("counted_votes") - F.col("removed_votes")
    return joined.select(
        "candidate_id", "counted_votes", kept_votes.alias("kept_votes"), "removed_votes"
    )


def detect_rejection_outliers(
    classified_votes: DataFrame, min_votes: int = 20, min_z: float = 3.0
) -> DataFrame:
    """Compute the z-score of each station's rejections against the national rate and flag the outliers."""
    stations = materialize(
        classified_votes.groupBy(*STATION_KEYS).agg(
            F.count("*").alias("total_votes"),
            F.count("error_reason").alias("rejected_votes"),
        )
    )
    national_rate = stations.agg(
        F.try_divide(total("rejected_votes"), total("total_votes"))
    ).scalar()
    rate = F.col("national_rate")
    votes = F.col("total_votes")
    z_score = F.try_divide(
        F.col("rejected_votes") - votes * rate, F.sqrt(votes * rate * (1 - rate))
    )
    is_outlier = F.coalesce((votes >= min_votes) & (z_score > min_z), F.lit(False))
    with_rate = stations.filter(has_station_key()).withColumn(
        "national_rate", national_rate
    )
    return with_rate.select(
        *stations.columns, z_score.alias("z_score"), is_outlier.alias("flagged")
    )


def detect_vote_bursts(
    valid: DataFrame, min_votes: int = 10, min_percent: int = 80
) -> DataFrame:
    """Find minutes in which a station had at least ``min_votes`` votes, ``min_percent``% or more for one candidate."""
    parsed_votes = with_parsed_time(valid.filter(has_station_key()), "event_time", "ts")
    by_candidate = parsed_votes.groupBy(
        *STATION_KEYS, period_start("ts", MINUTE).alias("minute_start"), "candidate_id"
    )
    by_minute = by_candidate.count().groupBy(*STATION_KEYS, "minute_start")
    leaders = by_minute.agg(
        top_by_votes("candidate_id", "count").alias("candidate_id"),
        F.max("count").alias("candidate_votes"),
        F.sum("count").alias("total_votes"),
    )
    votes = F.col("total_votes")
    return leaders.filter(
        (votes >= min_votes) & (F.col("candidate_votes") * 100 >= votes * min_percent)
    )


def find_identity_clusters(valid: DataFrame) -> DataFrame:
    """Cluster vote ids that are transitively linked by a shared voter hash."""
    id_voter_pairs = valid.filter(is_non_empty("voter_hash")).select(
        "vote_id", "voter_hash"
    )
    voters = id_voter_pairs.groupBy("voter_hash").agg(
        F.min("vote_id").alias("lowest_id"),
        (F.min("vote_id") != F.max("vote_id")).alias("has_others"),
    )
    with scratch_folder(valid.sparkSession, "identities") as scratch_dir:
        voters = materialize(voters, f"{scratch_dir}/voters")
        # Linking a voter's ids to the lowest one needs one edge per id instead of one per pair of ids.
        shared_pairs = filter_possible_matches(
            id_voter_pairs, voters.filter("has_others").select("voter_hash")
        ).distinct()
        shared_pairs = materialize(shared_pairs, f"{scratch_dir}/shared")
        edges = with_group_aggregates(
            shared_pairs, "voter_hash", "vote_id", F.min("vote_id").alias("lowest_id")
        )
        members = connected_components(
            edges.drop("voter_hash"), f"{scratch_dir}/members"
        ).toDF("vote_id", "cluster_id")

        # Each voter is counted once, in the cluster of their lowest id.
        voters_per_id = voters.groupBy(F.col("lowest_id").alias("vote_id")).count()
        cluster_sizes = (
            members.join(voters_per_id, "vote_id", "left")
            .groupBy("cluster_id")
            .agg(
                F.count("*").alias("cluster_votes"),
                total("count").alias("cluster_voters"),
            )
        )
        with_sizes = join_lookup(
            members,
            materialize(cluster_sizes, f"{scratch_dir}/sizes"),
            "cluster_id",
            ["vote_id"],
        )
        return materialize(with_sizes.select("vote_id", *cluster_sizes.columns))


def _prefilter_duplicates(votes: DataFrame, key: str) -> DataFrame:
    """Return votes with a duplicated ``key``, plus a few false positives. Only per-key counts are shuffled."""
    return filter_possible_matches(
        votes, votes.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )


def _hash_columns(columns: list[str]) -> Column:
    """Return a SHA-256 of the columns that distinguishes null from an empty string and resists crafted collisions."""
    return F.unhex(
        F.sha2(
            to_compact_json(F.array(*(F.col(c).cast("string") for c in columns))), 256
        )
    )
