"""Election results per territory: winners, turnout, rollups and top communes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.grouping import with_rank
from tallyhall.functions.basics import is_non_empty, total
from tallyhall.operators import lookups
from tallyhall.operators.counts import count_for_map
from tallyhall.operators.reports import leading_blocks
from tallyhall.schemas import DEPARTMENT_BLOCK


def department_leaders(valid_votes: DataFrame) -> DataFrame:
    """Compute the leading block of each department directly from votes, bypassing the serving tables."""
    block_counts = count_for_map(valid_votes.filter(is_non_empty("department_code")))
    return leading_blocks(block_counts.toDF(*DEPARTMENT_BLOCK.names))


def commune_winners(valid_votes: DataFrame, communes: DataFrame) -> DataFrame:
    """Return the winner, runner-up, margin and winner's share for each city with a valid vote."""
    counts = (
        valid_votes.filter(is_non_empty("city_code"))
        .groupBy("city_code", "candidate_id")
        .count()
    )
    # Valid votes only reference known candidates, which bounds the array collected per city.
    ranking_entry = F.struct(
        (-F.col("count")).alias("deficit"),
        "candidate_id",
        F.col("count").alias("votes"),
    )
    city_rankings = counts.groupBy("city_code").agg(
        F.sort_array(F.collect_list(ranking_entry)).alias("ranking"),
        F.sum("count").alias("total_votes"),
    )
    winner = F.get("ranking", 0)
    runner_up = F.get("ranking", 1)
    return lookups.with_commune_name(city_rankings, communes).select(
        "city_code",
        "commune",
        winner.candidate_id.alias("winner_id"),
        winner.votes.alias("winner_votes"),
        runner_up.candidate_id.alias("runner_up_id"),
        (winner.votes - F.zeroifnull(runner_up.votes)).alias("margin"),
        "total_votes",
        (winner.votes / F.col("total_votes")).alias("share"),
    )


def city_block_votes(valid_votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count valid ``votes`` per non-empty city code and block, taking the block from the candidate list."""
    with_block = lookups.with_block(
        valid_votes.filter(is_non_empty("city_code")), candidates
    )
    return with_block.groupBy("city_code", "block").agg(F.count("*").alias("votes"))


def turnout_by_department(valid_votes: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute valid votes per inhabitant and the number of reporting communes for each register department."""
    commune_lookup = lookups.latest_communes(communes, "code_departement", "population")
    populated_communes = commune_lookup.filter(
        (F.col("population") > 0) & is_non_empty("code_departement")
    )
    city_counts = valid_votes.groupBy("city_code").agg(F.count("*").alias("votes"))
    return (
        populated_communes.join(city_counts, "city_code", "left")
        .groupBy(F.col("code_departement").alias("department_code"))
        .agg(
            F.count("*").alias("listed_communes"),
            F.count("votes").alias("reporting_communes"),
            F.sum("population").alias("population"),
            total("votes").alias("valid_votes"),
        )
        .withColumn("turnout", F.col("valid_votes") / F.col("population"))
    )


def territory_rollup(
    city_minute: DataFrame, communes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Roll up block totals and shares at commune, department, region and national level."""
    counts = city_minute.groupBy("city_code", "candidate_id").agg(
        total("votes_count").alias("votes")
    )
    column_renames = {
        "code_region": "region_code",
        "code_departement": "department_code",
    }
    enriched = lookups.with_commune_columns(
        lookups.with_block(counts, candidates), communes, *column_renames
    )
    enriched = enriched.fillna("", list(column_renames)).withColumnsRenamed(
        column_renames
    )

    territory_keys = ["region_code", "department_code", "city_code"]
    level_name = (
        F.when(F.grouping("region_code") == 1, "nation")
        .when(F.grouping("department_code") == 1, "region")
        .when(F.grouping("city_code") == 1, "department")
        .otherwise("commune")
    )
    grouping_sets = [
        [*territory_keys[:depth], "block"] for depth in range(len(territory_keys) + 1)
    ]
    totals = enriched.groupingSets(grouping_sets, *territory_keys, "block").agg(
        level_name.alias("level_name"), F.sum("votes").alias("votes")
    )
    share = F.try_divide(
        "votes", F.sum("votes").over(Window.partitionBy("level_name", *territory_keys))
    )
    return totals.select(
        "level_name", *territory_keys, "block", "votes", share.alias("share")
    )


def top_communes_by_candidate(
    candidate_city: DataFrame, communes: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each candidate's top ``limit`` cities by stored votes, with their vote share in each."""
    counts = candidate_city.groupBy("candidate_id", "city_code").agg(
        total("votes_count").alias("votes")
    )
    share = F.try_divide("votes", F.sum("votes").over(Window.partitionBy("city_code")))
    # Spark pushes the rank filter down as a per-task limit before the shuffle by candidate.
    ranked = with_rank(
        counts.withColumn("share", share),
        F.desc("votes"),
        "city_code",
        per=["candidate_id"],
    )
    top_cities = lookups.with_commune_name(
        ranked.filter(F.col("place") <= limit), communes
    )
    return top_cities.select(
        "candidate_id", "place", "city_code", "commune", "votes", "share"
    )
