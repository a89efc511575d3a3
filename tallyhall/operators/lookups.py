"""Candidate list and commune register lookups. The joins never duplicate or drop input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.core.grouping import latest_per_key
from tallyhall.core.joins import prepare_static_lookup
from tallyhall.core.storage import materialize
from tallyhall.functions.basics import is_non_empty
from tallyhall.functions.blocks import OTHER_BLOCK


def distinct_candidate_ids(candidates: DataFrame) -> DataFrame:
    """Return the distinct non-empty candidate ids that a vote may reference."""
    return (
        candidates.filter(is_non_empty("candidate_id"))
        .select("candidate_id")
        .distinct()
    )


def latest_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates by non-empty id, keeping the last line since later lines are corrections."""
    valid_candidates = candidates.filter(is_non_empty("candidate_id"))
    return latest_per_key(valid_candidates, ["candidate_id"], ["line_no"]).drop(
        "line_no"
    )


def latest_communes(communes: DataFrame, *columns: str) -> DataFrame:
    """Return ``entry_no``, ``city_code`` and the given columns of the latest entry per non-empty code."""
    entries = communes.filter(is_non_empty("code"))
    entries = entries.select("entry_no", F.col("code").alias("city_code"), *columns)
    return latest_per_key(entries, ["city_code"], ["entry_no"])


def filter_valid_communes(communes: DataFrame) -> DataFrame:
    """Return the communes that have both a code and a name."""
    return communes.filter(is_non_empty("code") & is_non_empty("nom"))


def require_valid_communes(communes: DataFrame) -> DataFrame:
    """Return the valid communes, raising ``ValueError`` if there are none."""
    valid_communes = filter_valid_communes(communes)
    if valid_communes.isEmpty():
        raise ValueError(
            "The commune register has no entry with both a code and a name"
        )
    return valid_communes


def with_commune_columns(
    df: DataFrame, communes: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given register columns on ``city_code``; they are null for unmatched cities."""
    lookup = latest_communes(communes, *columns).drop("entry_no")
    # Materialize the lookup for streaming input, or every micro-batch would deduplicate it again.
    return df.join(
        prepare_static_lookup(materialize(lookup) if df.isStreaming else lookup),
        "city_code",
        "left",
    )


def with_commune_name(df: DataFrame, communes: DataFrame) -> DataFrame:
    """Add the commune name as ``commune``, falling back to ``city_code``."""
    joined = with_commune_columns(df, communes, "nom")
    return joined.withColumn("commune", F.coalesce("nom", "city_code")).drop("nom")


def with_candidate_details(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``candidate_name``, ``party`` and ``block``.

    The name and party default to the candidate id, and the block defaults to ``autre``.
    """
    lookup = prepare_static_lookup(latest_candidates(candidates))
    detail_columns = {
        "candidate_name": F.coalesce("candidate_name", "candidate_id"),
        "party": F.coalesce("party", "candidate_id"),
        "block": F.coalesce("political_block", F.lit(OTHER_BLOCK)),
    }
    return (
        df.join(lookup, "candidate_id", "left")
        .withColumns(detail_columns)
        .drop("political_block")
    )


def with_block(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``block`` from the candidate list, ignoring any block already on the input row."""
    lookup = latest_candidates(
        candidates.select("line_no", "candidate_id", "political_block")
    )
    joined = df.join(prepare_static_lookup(lookup), "candidate_id", "left")
    block = F.coalesce("political_block", F.lit(OTHER_BLOCK))
    return joined.withColumn("block", block).drop("political_block")


def enrich_votes(
    votes: DataFrame, communes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Populate the six descriptive vote fields by looking up ``city_code`` and ``candidate_id``.

    Missing lookup values default to an empty string, except the block, which defaults to ``autre``.
    """
    commune_columns = ("nom", "code_departement", "code_region")
    with_communes = with_commune_columns(
        votes.drop("candidate_name"), filter_valid_communes(communes), *commune_columns
    )
    joined = with_communes.join(
        prepare_static_lookup(latest_candidates(candidates)), "candidate_id", "left"
    )
    empty_string = F.lit("")
    detail_columns = {
        "city_name": F.coalesce("nom", empty_string),
        "department_code": F.coalesce("code_departement", empty_string),
        "region_code": F.coalesce("code_region", empty_string),
        "candidate_name": F.coalesce("candidate_name", empty_string),
        "candidate_party": F.coalesce("party", empty_string),
        "candidate_block": F.coalesce("political_block", F.lit(OTHER_BLOCK)),
    }
    return joined.withColumns(detail_columns).drop(
        *commune_columns, "party", "political_block"
    )
