"""Seeded random sampling of votes.

Random values are derived by hashing each row's values, so they are deterministic across runs and
retries, and identical rows get the same value.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.grouping import with_rank
from tallyhall.core.joins import prepare_static_lookup
from tallyhall.functions.basics import is_non_empty, translate, deterministic_uniform
from tallyhall.operators import lookups

# Department codes per voting profile; all other departments use the default profile.
PROFILE_DEPARTMENTS = {
    "urban": ("31", "33", "44", "59", "67", "69", "75", "76"),
    "south": ("06", "13", "30", "34", "66", "83", "84"),
}

# Probability of each block per profile, in percent.
WEIGHTED_BLOCKS = (
    "extreme_gauche",
    "gauche",
    "centre",
    "droite",
    "droite_nationale",
    "autre",
)
PROFILE_WEIGHTS = {
    "urban": (12, 28, 20, 22, 10, 8),
    "south": (8, 18, 18, 22, 26, 8),
    "default": (10, 22, 22, 22, 16, 8),
}

# Probability of each injected defect in percent, and the placeholder id for an unknown candidate.
DEFECT_WEIGHTS = {"signature": 3, "candidate": 3, "id": 2, "none": 92}
UNKNOWN_CANDIDATE_ID = "C99"

_Z_95_PERCENT = 1.96


def assign_candidates(votes: DataFrame, candidates: DataFrame, seed: int) -> DataFrame:
    """Add ``profile``, ``drawn_block`` and ``assigned_id``, sampled independently of the actual candidate.

    The block is sampled using the weights of the department's profile, then one of its candidates
    is sampled uniformly. If the block has no candidates, all candidates are eligible.
    """
    hash_columns = [name for name in votes.columns if not name.startswith("candidate_")]
    profile_by_department = {
        code: name for name, codes in PROFILE_DEPARTMENTS.items() for code in codes
    }
    with_draws = votes.withColumns(
        {
            "profile": F.coalesce(
                translate("department_code", profile_by_department), F.lit("default")
            ),
            "block_draw": deterministic_uniform(seed, "block", *hash_columns),
            "member_draw": deterministic_uniform(seed, "member", *hash_columns),
        }
    )
    block_choices = (
        F.when(
            F.col("profile") == name,
            _weighted_choice(F.col("block_draw"), dict(zip(WEIGHTED_BLOCKS, weights))),
        )
        for name, weights in PROFILE_WEIGHTS.items()
    )
    with_draws = with_draws.withColumn("drawn_block", F.coalesce(*block_choices))

    with_pools = with_draws.join(
        prepare_static_lookup(_candidate_pools(candidates)), "drawn_block", "left"
    )
    assigned_id = F.get("pool", (F.col("member_draw") * F.size("pool")).cast("int"))
    return with_pools.select(
        *votes.columns, "profile", "drawn_block", assigned_id.alias("assigned_id")
    )


def inject_defects(
    valid: DataFrame, seed: int, weights: dict[str, float] = DEFECT_WEIGHTS
) -> DataFrame:
    """Inject at most one ``defect`` per vote, preserving the original ids in ``source_*`` columns."""
    with_draw = valid.withColumn(
        "draw", deterministic_uniform(seed, "defect", *valid.columns)
    )
    with_defect = with_draw.withColumn(
        "defect", _weighted_choice(F.col("draw"), weights)
    ).drop("draw")

    def corrupt_column(column: str, defect: str, value: object) -> Column:
        return F.when(F.col("defect") == defect, value).otherwise(F.col(column))

    return with_defect.withColumns(
        {
            "source_vote_id": F.col("vote_id"),
            "source_candidate_id": F.col("candidate_id"),
            "signature_ok": corrupt_column("signature_ok", "signature", False),
            "candidate_id": corrupt_column(
                "candidate_id", "candidate", UNKNOWN_CANDIDATE_ID
            ),
            "vote_id": corrupt_column("vote_id", "id", ""),
        }
    )


def quick_count(
    valid: DataFrame, candidates: DataFrame, seed: int, fraction: float = 0.1
) -> DataFrame:
    """Estimate each listed candidate's share from a random sample, with its 95% margin of error."""
    sample = valid.filter(
        deterministic_uniform(seed, "quick count", *valid.columns) < fraction
    )
    sample_counts = sample.groupBy("candidate_id").agg(
        F.count("*").alias("sample_votes")
    )
    candidate_counts = lookups.distinct_candidate_ids(candidates).join(
        sample_counts, "candidate_id", "left"
    )
    sample_size = F.sum("sample_votes").over(Window.partitionBy())
    share = F.try_divide("sample_votes", sample_size)
    margin = _Z_95_PERCENT * F.sqrt(F.try_divide(share * (1 - share), sample_size))
    return candidate_counts.fillna(0, "sample_votes").withColumns(
        {"share": share, "margin": margin}
    )


def audit_sample(valid: DataFrame, seed: int, sample_size: int = 25) -> DataFrame:
    """Sample up to ``sample_size`` distinct vote ids per department, each with its sampling weight."""
    vote_ids = (
        valid.filter(is_non_empty("department_code"))
        .select("department_code", "vote_id")
        .distinct()
    )
    pool_sizes = vote_ids.groupBy("department_code").agg(
        F.count("*").alias("pool_size")
    )
    # Spark pushes the rank filter down as a per-task limit before the shuffle by department.
    sort_key = deterministic_uniform(seed, "audit", "department_code", "vote_id")
    sample = with_rank(vote_ids, sort_key, "vote_id", per=["department_code"]).filter(
        F.col("place") <= sample_size
    )
    return sample.join(pool_sizes, "department_code").select(
        "department_code",
        F.col("place").alias("pick_no"),
        "vote_id",
        "pool_size",
        (F.col("pool_size") / F.least("pool_size", F.lit(sample_size))).alias("weight"),
    )


def _weighted_choice(draw: Column, weights: dict[str, float]) -> Column:
    """Map a uniform draw in [0, 1) to an option, with probability proportional to its weight."""
    bounds = list(accumulate(weights.values()))
    return F.coalesce(
        *(
            F.when(draw < bound / bounds[-1], name)
            for name, bound in zip(weights, bounds)
        )
    )


def _candidate_pools(candidates: DataFrame) -> DataFrame:
    """Return the sorted candidate ids to sample from for each weighted block."""
    candidate_lookup = lookups.latest_candidates(candidates)
    exploded = candidate_lookup.withColumn(
        "drawn_block", F.explode(F.lit(list(WEIGHTED_BLOCKS)))
    )
    ids_in_block = F.collect_list(
        F.when(F.col("political_block") == F.col("drawn_block"), F.col("candidate_id"))
    )
    pool = F.when(F.size(ids_in_block) > 0, ids_in_block).otherwise(
        F.collect_list("candidate_id")
    )
    return exploded.groupBy("drawn_block").agg(F.sort_array(pool).alias("pool"))
