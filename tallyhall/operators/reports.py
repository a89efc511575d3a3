"""Dashboard panels, aggregated from the full serving tables without reading individual votes.

Counts are aggregated per candidate or city before any lookup join, so a hot city causes no skew.
Ties are always broken by the lower id or code.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.core.grouping import top_n_rows, top_by_votes, with_rank
from tallyhall.core.joins import prepare_static_lookup
from tallyhall.functions.basics import as_column, total
from tallyhall.functions.blocks import block_colour, block_label
from tallyhall.functions.times import (
    format_iso_timestamp,
    format_minute_label,
    parse_minute_bucket,
)
from tallyhall.operators import lookups
from tallyhall.operators.timelines import with_parsed_minute
from tallyhall.schemas import Serving

TOP_COMMUNES = 10
FALLBACK_COMMUNES = 15

# Map fill styling, and the defaults for departments without a leading block.
MIN_OPACITY = 0.35
OPACITY_RANGE = 0.55
NEUTRAL_FILL = "#cccccc"
NEUTRAL_SHARE = 0.3


def headline_kpis(candidate_city: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row with the total stored votes and the leading candidate, or N/A if there is none."""
    candidate_totals = lookups.with_candidate_details(
        _sum_votes_by(candidate_city, "candidate_id"), candidates
    )
    leader_name = F.min_by(
        "candidate_name", F.struct(-F.col("votes_count"), "candidate_id")
    )
    return candidate_totals.agg(
        total("votes_count").alias("total_valid"),
        F.format_number(total("votes_count"), 0).alias("total_text"),
        F.coalesce(top_by_votes("candidate_id", "votes_count"), F.lit("N/A")).alias(
            "top_candidate_id"
        ),
        F.coalesce(leader_name, F.lit("N/A")).alias("top_candidate_name"),
    )


def candidate_ranking(candidate_city: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rank all candidates that have stored votes by their vote total."""
    candidate_totals = lookups.with_candidate_details(
        _sum_votes_by(candidate_city, "candidate_id"), candidates
    )
    return _rank_by_votes(
        candidate_totals.select("candidate_id", "candidate_name", "votes_count"),
        "candidate_id",
    )


def votes_by_block(candidate_city: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rank the candidate list's blocks by stored votes, adding each block's label and colour."""
    block_totals = _sum_votes_by(
        lookups.with_block(_sum_votes_by(candidate_city, "candidate_id"), candidates),
        "block",
    )
    styled = block_totals.withColumns(
        {"bloc_label": block_label("block"), "colour": block_colour("block")}
    )
    return _rank_by_votes(styled, "block")


def votes_by_party(
    candidate_city: DataFrame, candidates: DataFrame, colours: DataFrame
) -> DataFrame:
    """Rank parties by stored votes, adding each party's colour if the palette has one."""
    party_totals = _party_totals(candidate_city, candidates)
    return _rank_by_votes(
        party_totals.join(prepare_static_lookup(colours), "party", "left"), "party"
    )


def votes_per_minute(city_minute: DataFrame) -> DataFrame:
    """Return the national time series of votes per minute.

    Buckets that parse to the same timestamp are summed, and unparseable buckets are dropped.
    """
    series = _sum_votes_by(_parsed_minute_totals(city_minute), "ts").withColumn(
        "label", format_minute_label("ts")
    )
    return with_rank(series, "ts")


def top_communes(
    city_minute: DataFrame, communes: DataFrame, limit: int = TOP_COMMUNES
) -> DataFrame:
    """Return the top ``limit`` cities by stored votes, with their commune names."""
    top_cities = top_n_rows(
        _sum_votes_by(city_minute, "city_code"),
        limit,
        F.desc("votes_count"),
        "city_code",
    )
    return lookups.with_commune_name(top_cities, communes).select(
        "city_code", "commune", "votes_count", "place"
    )


def leading_blocks(department_block: DataFrame) -> DataFrame:
    """Return the leading block of each department and its share of the department's votes."""
    by_department = department_block.fillna(0, "votes_count").groupBy("department_code")
    leaders = by_department.agg(
        top_by_votes("block", "votes_count").alias("block"),
        F.max("votes_count").alias("votes_count"),
        F.sum("votes_count").alias("total_dept"),
    )
    share = F.col("votes_count") / F.coalesce(F.nullifzero("total_dept"), F.lit(1))
    return leaders.select(
        "department_code",
        "block",
        block_label("block").alias("bloc_label"),
        "votes_count",
        "total_dept",
        share.alias("share"),
    )


def leading_block_summary(department_block: DataFrame) -> DataFrame:
    """Return the leading blocks with the column headers of the summary table below the map."""
    leaders = leading_blocks(department_block).select(
        "department_code", "bloc_label", "votes_count"
    )
    return leaders.toDF("Dept", "Bloc dominant", "Votes")


def map_layer(shapes: DataFrame, department_block: DataFrame) -> DataFrame:
    """Style each map feature with its leading block's colour and an opacity that increases with its share."""
    leaders = leading_blocks(department_block).select(
        F.col("department_code").alias("code"), "block", "share"
    )
    joined = shapes.join(leaders, "code", "left").fillna(NEUTRAL_SHARE, "share")
    return joined.select(
        *shapes.columns,
        "block",
        "share",
        F.coalesce(block_colour("block"), F.lit(NEUTRAL_FILL)).alias("fill"),
        (MIN_OPACITY + OPACITY_RANGE * F.col("share")).alias("opacity"),
    )


def has_city_counts(tables: Serving[DataFrame]) -> bool:
    """Return whether either city table has any rows."""
    return not (tables.city_minute.isEmpty() and tables.candidate_city.isEmpty())


def build_map_panel(tables: Serving[DataFrame], communes: DataFrame) -> DataFrame:
    """Build the map panel, falling back to the top communes if there are no department counts.

    Return a single ``none`` row if both city tables are empty.
    """
    if has_city_counts(tables):
        return _map_or_fallback_panel(tables, communes)
    return _to_panel_rows(
        "none", communes.sparkSession.range(1), item=F.lit(""), votes=F.lit(None)
    )


def build_all_panels(
    tables: Serving[DataFrame], candidates: DataFrame, communes: DataFrame
) -> DataFrame:
    """Union all panels into one DataFrame with columns ``panel``, ``item``, ``label`` and ``votes``."""
    by_candidate = tables.candidate_city
    by_city = tables.city_minute
    panels = [
        _to_panel_rows(
            "total",
            _sum_votes_by(_sum_votes_by(by_candidate, "candidate_id")),
            F.lit("all"),
        ),
        _to_panel_rows(
            "candidate",
            candidate_ranking(by_candidate, candidates),
            "candidate_id",
            "candidate_name",
        ),
        _to_panel_rows("party", _party_totals(by_candidate, candidates), "party"),
        _to_panel_rows("block", votes_by_block(by_candidate, candidates), "block"),
        _to_panel_rows(
            "minute",
            _sum_votes_by(
                _parsed_minute_totals(by_city), F.unix_millis("ts").alias("millis")
            ),
            "millis",
        ),
        _to_panel_rows(
            "commune", top_communes(by_city, communes), "city_code", "commune"
        ),
        _map_or_fallback_panel(tables, communes),
    ]
    return reduce(DataFrame.unionByName, panels)


def header_panels(
    kpis: DataFrame,
    by_reason: DataFrame,
    candidate_city: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Build the ``header`` and ``rejected`` panels, with the ``build_all_panels`` schema plus ``rate``."""
    top_candidate = candidate_ranking(candidate_city, candidates).filter("place = 1")
    rate_row = kpis.select(
        F.lit("header"), F.lit("rejection_rate"), "rejection_rate"
    ).toDF("panel", "item", "rate")
    panels = [
        _to_panel_rows("header", kpis, F.lit("valid"), votes="valid_votes"),
        _to_panel_rows("header", kpis, F.lit("rejected"), votes="rejected_votes"),
        _to_panel_rows(
            "header", top_candidate, F.lit("top_candidate"), "candidate_name"
        ),
        _to_panel_rows("rejected", by_reason, "error_reason", votes="rejected_count"),
    ]
    return reduce(DataFrame.unionByName, panels).unionByName(
        rate_row, allowMissingColumns=True
    )


def enrich_city_counts(
    city_minute: DataFrame, candidates: DataFrame, communes: DataFrame
) -> DataFrame:
    """Enrich each city table row with its parsed timestamp, commune name and candidate details."""
    with_timestamp = city_minute.fillna(0, "votes_count").withColumn(
        "ts", parse_minute_bucket("minute_bucket")
    )
    enriched = lookups.with_candidate_details(
        lookups.with_commune_name(with_timestamp, communes), candidates
    )
    return enriched.select(
        *with_timestamp.columns,
        format_iso_timestamp("ts").alias("ts_text"),
        format_minute_label("ts").alias("minute_label"),
        "commune",
        "candidate_name",
        "party",
        "block",
    )


def _sum_votes_by(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(total("votes_count").alias("votes_count"))


def _rank_by_votes(totals: DataFrame, item: str) -> DataFrame:
    return with_rank(totals, F.desc("votes_count"), item)


def _party_totals(candidate_city: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_totals = lookups.with_candidate_details(
        _sum_votes_by(candidate_city, "candidate_id"), candidates
    )
    return _sum_votes_by(candidate_totals, "party")


def _parsed_minute_totals(city_minute: DataFrame) -> DataFrame:
    # Aggregate by the raw bucket string first, so only a few distinct values need parsing.
    return with_parsed_minute(_sum_votes_by(city_minute, "minute_bucket"))


def _map_or_fallback_panel(
    tables: Serving[DataFrame], communes: DataFrame
) -> DataFrame:
    if tables.department_block.isEmpty():
        top_cities = top_communes(tables.city_minute, communes, FALLBACK_COMMUNES)
        return _to_panel_rows("map_fallback", top_cities, "city_code", "commune")
    return _to_panel_rows(
        "map", leading_blocks(tables.department_block), "department_code", "block"
    )


def _to_panel_rows(
    panel_name: str,
    df: DataFrame,
    item: Column | str,
    label: str | None = None,
    votes: Column | str = "votes_count",
) -> DataFrame:
    return df.select(
        F.lit(panel_name).alias("panel"),
        as_column(item).cast("string").alias("item"),
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        as_column(votes).cast("long").alias("votes"),
    )
