"""Sample a corpus to match target token shares using iterative proportional fitting (raking).

Tokens are summed per *cell*: a combination of one level from each dimension, such as source, language and topic.
Raking then fits one factor per level, so that sampling each document with the product of its factors
meets the targets of all dimensions simultaneously. Targets and factors are DataFrames, so dimensions can have
any cardinality. Cells that pass a size check are raked on the driver; otherwise the same algorithm runs in Spark.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.core.joins import is_small, join_lookup
from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.functions.basics import total, deterministic_uniform
from tallyhall.llm import arrays
from tallyhall.llm.text import Words, hash_slices, apply_text_udf

# Target token share for each value of a dimension, keyed by the value as a string (None for null).
# A DataFrame must have the columns ``value`` and ``share``, with one row per value.
Shares = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Shares]

_MIN_KEYWORD_BYTES = 7
_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-9
_UNLISTED_LEVEL = "unlisted"


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling factors. For each dimension, ``listed`` holds the ``log_factor`` of each ``level``,
    and ``unlisted`` holds the default log factor for values without an explicit target.

    ``gap`` is the maximum absolute error across levels, as a fraction of the token budget. It is close to 0
    unless the targets of different dimensions conflict.
    """

    listed: dict[str, DataFrame]
    unlisted: dict[str, float]
    gap: float


def calibrate(
    docs: DataFrame, targets: Targets, budget_share: float, tokens_col: str = "n_tokens"
) -> Mixture:
    """Fit sampling factors so that a sample containing ``budget_share`` of all tokens meets the targets.

    ``docs`` may hold documents or pre-aggregated token counts; other columns are ignored. Unlisted values are
    pooled and receive the remaining share, and shares summing to more than 1 are normalised. Documents are
    never upsampled: a level with too few tokens is kept in full, and the shortfall is redistributed
    proportionally. Null and negative token counts are treated as 0. A level with no tokens is not downsampled.
    """
    if not targets or not 0 < budget_share <= 1:
        raise ValueError(
            "Mixing needs a dimension, and a budget share above 0 and at most 1"
        )
    spark = docs.sparkSession
    axes = [f"level_{axis}" for axis in range(len(targets))]
    with scratch_folder(spark, "raking") as scratch_dir:
        cells = docs.groupBy(
            *(_level_key(name).alias(axis) for name, axis in zip(targets, axes))
        )
        cells = materialize(
            cells.agg(_token_sum(tokens_col).alias("tokens")), f"{scratch_dir}/cells"
        )
        budget = budget_share * cells.agg(total("tokens")).first()[0]
        target_totals = {}
        for axis, shares in zip(axes, targets.values()):
            cells, target_totals[axis] = _allocate_budget(
                cells,
                axis,
                _build_share_table(spark, shares),
                budget,
                f"{scratch_dir}/{axis}",
            )
        fits_in_memory = is_small(cells) and all(map(is_small, target_totals.values()))
        factors, max_error = (
            _rake_in_memory(cells, target_totals)
            if fits_in_memory
            else _rake_in_spark(cells, target_totals)
        )
    default_factors = (
        levels.filter(F.col("level") == _UNLISTED_LEVEL).first().log_factor
        for levels in factors
    )
    return Mixture(
        dict(zip(targets, factors)),
        dict(zip(targets, default_factors)),
        max_error / (budget or 1),
    )


def rake(
    weights: np.ndarray,
    levels: np.ndarray,
    target_totals: Sequence[np.ndarray],
    max_iterations: int = _MAX_ITERATIONS,
) -> tuple[list[np.ndarray], float]:
    """Return log factors per dimension and level that scale the cells to the target totals, and the maximum error.

    No cell is scaled above its original weight. The first dimension is fitted last, so it takes precedence
    when targets conflict.
    """
    factors = [np.zeros(len(totals)) for totals in target_totals]

    def compute_marginals(axis: int) -> np.ndarray:
        cell_log_factors = sum(factor[level] for factor, level in zip(factors, levels))
        return np.bincount(
            levels[axis],
            weights * np.exp(np.minimum(cell_log_factors, 0)),
            len(target_totals[axis]),
        )

    for _ in range(max_iterations):
        for axis in reversed(range(len(target_totals))):
            marginals = compute_marginals(axis)
            with np.errstate(divide="ignore"):
                factors[axis][marginals > 0] += np.log(
                    target_totals[axis][marginals > 0]
                ) - np.log(marginals[marginals > 0])
        max_error = max(
            np.abs(compute_marginals(axis) - totals).max()
            for axis, totals in enumerate(target_totals)
        )
        if max_error <= _TOLERANCE * weights.sum():
            break
    return factors, float(max_error)


def compute_tempered_targets(
    docs: DataFrame,
    dimensions: Sequence[str],
    exponent: float,
    tokens_col: str = "n_tokens",
) -> Targets:
    """Return target shares proportional to each value's token count raised to ``exponent``.

    An exponent below 1 upweights rare values. Every value with a positive token count gets a target.
    The returned DataFrames are evaluated lazily from ``docs``.
    """
    targets = {}
    for name in dimensions:
        token_counts = docs.groupBy(F.col(name).cast("string").alias("value")).agg(
            _token_sum(tokens_col).alias("tokens")
        )
        weighted = token_counts.filter("tokens > 0").withColumn(
            "weight", F.pow("tokens", exponent)
        )
        share = (
            F.col("weight") / weighted.agg(_deterministic_sum(F.col("weight"))).scalar()
        )
        targets[name] = weighted.select("value", share.alias("share"))
    return targets


def with_selection(
    docs: DataFrame, mixture: Mixture, seed: int = 0, drawn_by=("doc_id", "text")
) -> DataFrame:
    """Add ``probability`` and ``selected`` columns, overwriting any existing columns with those names.

    Null is treated as a distinct value in every dimension and in the sampling key ``drawn_by``. Rows in the
    same cell have the same probability regardless of text length. Duplicate rows are retained and get the same
    ``selected`` value. Empty input returns no rows.
    """
    rows = docs.withColumn("mixing_log", F.lit(0.0))
    for name, levels in mixture.listed.items():
        factors = levels.select(
            F.col("level").alias("mixing_level"),
            F.col("log_factor").alias("mixing_factor"),
        )
        rows = join_lookup(
            rows.withColumn("mixing_level", _level_key(name)),
            factors,
            "mixing_level",
            drawn_by,
            "left",
        )
        factor = F.coalesce("mixing_factor", F.lit(mixture.unlisted[name]))
        rows = rows.withColumn("mixing_log", F.col("mixing_log") + factor).drop(
            *factors.columns
        )
    probability = _sampling_probability(F.col("mixing_log"))
    is_selected = deterministic_uniform(seed, "mixing", *drawn_by) < probability
    return rows.withColumns({"probability": probability, "selected": is_selected}).drop(
        "mixing_log"
    )


def keyword_topic(text: Column | str, topics: int = 8) -> Column:
    """Return a zero-based pseudo-topic for unlabelled corpora: the hash bucket of the text's keyword.

    The keyword is the most frequent word of at least seven bytes, with ties broken by the highest
    hash. The topic is null if the text has no such word.
    """
    return apply_text_udf(partial(_keyword_topics, topics=topics), "long", text)


def _keyword_topics(texts: pa.Array, topics: int) -> pa.Array:
    words = Words.of(texts, lower=True)
    long_words = np.flatnonzero(np.diff(words.bounds) > _MIN_KEYWORD_BYTES)
    codes, vocabulary = arrays.encode(
        arrays.from_bytes(words.data, words.bounds).take(long_words)
    )
    pair_codes, text_word_pairs = arrays.encode(
        arrays.parent_indices(words.text_bounds)[long_words] * len(vocabulary) + codes
    )
    text_indices, word_codes = np.divmod(text_word_pairs.to_numpy(), len(vocabulary))
    data, bounds = arrays.to_ragged_bytes(vocabulary)
    hashes = (hash_slices(data, bounds[:-1], bounds[1:] - 1) >> 32).astype(np.int64)
    max_scores = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_scores, text_indices, np.bincount(pair_codes) << 32 | hashes[word_codes]
    )
    return pa.array((max_scores & 0xFFFFFFFF) % topics, mask=max_scores == 0)


def _level_key(col_name: str) -> Column:
    """Encode a value as a non-null join key that cannot collide with ``_UNLISTED_LEVEL``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit("null")
    )


def _sampling_probability(log_factor: Column) -> Column:
    return F.exp(F.least(log_factor, F.lit(0.0)))


def _token_sum(tokens_col: str) -> Column:
    return F.sum(F.greatest(F.col(tokens_col).cast("long"), F.lit(0)))


def _deterministic_sum(values: Column) -> Column:
    """Sum independently of row order by adding the integer and fractional parts separately as decimals."""
    integer_part = F.rint(values)
    parts = integer_part.cast("decimal(38, 0)"), (values - integer_part).cast(
        "decimal(25, 24)"
    )
    return sum(total(part).cast("double") for part in parts)


def _build_share_table(spark: SparkSession, shares: Shares) -> DataFrame:
    if not isinstance(shares, DataFrame):
        rows = [(value, float(share)) for value, share in shares.items()]
        shares = spark.createDataFrame(rows, "value string, share double")
    return shares.select(
        _level_key("value").alias("level"), F.col("share").cast("double")
    )


def _allocate_budget(
    cells: DataFrame, axis: str, shares: DataFrame, budget: float, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cells with unlisted ``axis`` values pooled into one level, and each level's token target (``wanted``)."""
    shares = materialize(
        shares.withColumnRenamed("level", axis), f"{scratch_dir}/shares"
    )
    cells = join_lookup(cells, shares, axis, cells.columns, "left")
    cells = cells.withColumn(
        axis, F.when(F.isnull("share"), _UNLISTED_LEVEL).otherwise(F.col(axis))
    )
    cells = materialize(cells.drop("share"), f"{scratch_dir}/cells")

    unlisted_share = shares.agg(
        F.lit(_UNLISTED_LEVEL),
        F.greatest(F.round(1 - _deterministic_sum(F.col("share")), 12), F.lit(0.0)),
    )
    levels = shares.union(unlisted_share).unionByName(
        cells.select(axis, "tokens"), allowMissingColumns=True
    )
    levels = levels.groupBy(axis).agg(
        F.max("share").alias("share"), total("tokens").alias("available")
    )
    levels = materialize(levels, f"{scratch_dir}/levels")
    return cells, levels.select(
        axis, _capped_allocation(levels, budget).alias("wanted")
    )


def _capped_allocation(levels: DataFrame, budget: float) -> Column:
    """Allocate the budget in proportion to ``share``, capping each level at its ``available`` tokens."""
    share = F.col("share")
    available = F.col("available")
    scale = 0.0
    while True:
        is_capped = share * scale > available
        totals = levels.agg(
            total(F.when(is_capped, available)),
            _deterministic_sum(F.when(~is_capped, share)),
        )
        capped_tokens, uncapped_share = totals.first()
        if not uncapped_share or (budget - capped_tokens) / uncapped_share <= scale:
            return F.least(share * scale, available)
        scale = (budget - capped_tokens) / uncapped_share


def _rake_in_memory(
    cells: DataFrame, target_totals: Mapping[str, DataFrame]
) -> tuple[list[DataFrame], float]:
    """Rake on the driver, returning a materialized (``level``, ``log_factor``) table per axis and the maximum error."""
    cell_table = cells.toArrow().sort_by(
        [(name, "ascending") for name in cells.columns]
    )
    target_tables = {
        axis: levels.toArrow().sort_by(axis) for axis, levels in target_totals.items()
    }
    codes = np.array(
        [
            pc.index_in(cell_table[axis], levels[axis]).to_numpy()
            for axis, levels in target_tables.items()
        ]
    )
    weights = cell_table["tokens"].to_numpy().astype(float)
    log_factors, max_error = rake(
        weights,
        codes,
        [levels["wanted"].to_numpy() for levels in target_tables.values()],
    )
    factor_tables = (
        pa.table({"level": target_tables[axis][axis], "log_factor": values})
        for axis, values in zip(target_tables, log_factors)
    )
    return [
        materialize(cells.sparkSession.createDataFrame(levels).coalesce(1))
        for levels in factor_tables
    ], max_error


def _rake_in_spark(
    cells: DataFrame, target_totals: Mapping[str, DataFrame]
) -> tuple[list[DataFrame], float]:
    """Compute the same result as ``_rake_in_memory`` without collecting cells or levels to the driver."""
    factors = {
        axis: levels.withColumn("log_factor", F.lit(0.0))
        for axis, levels in target_totals.items()
    }
    tolerance = _TOLERANCE * cells.agg(total("tokens")).first()[0]
    step = F.coalesce(F.log("wanted"), F.lit(-np.inf)) - F.log("reached")
    updated_factor = (
        F.col("log_factor") + F.when(F.col("reached") > 0, step).otherwise(0.0)
    ).alias("log_factor")
    max_error_expr = F.max(F.abs(F.zeroifnull("reached") - F.col("wanted")))

    def compute_marginals(axis: str) -> DataFrame:
        rows = cells.withColumn("log", F.lit(0.0))
        for factor_axis, levels in factors.items():
            rows = join_lookup(rows, levels.drop("wanted"), factor_axis, cells.columns)
            rows = rows.withColumn("log", F.col("log") + F.col("log_factor")).drop(
                "log_factor"
            )
        marginals = rows.groupBy(axis).agg(
            _deterministic_sum(
                F.col("tokens") * _sampling_probability(F.col("log"))
            ).alias("reached")
        )
        return factors[axis].join(marginals.hint("merge"), axis, "left")

    with ExitStack() as stack:
        for _ in range(_MAX_ITERATIONS):
            # Delete the previous iteration's scratch directory only after this iteration has been written.
            with stack.pop_all():
                scratch_dir = stack.enter_context(
                    scratch_folder(cells.sparkSession, "sweep")
                )
                for axis in reversed(list(factors)):
                    factors[axis] = materialize(
                        compute_marginals(axis).select(axis, "wanted", updated_factor),
                        f"{scratch_dir}/{axis}",
                    )
            if all(
                compute_marginals(axis).agg(max_error_expr).first()[0] <= tolerance
                for axis in reversed(factors)
            ):
                break
        max_error = max(
            compute_marginals(axis).agg(max_error_expr).first()[0] for axis in factors
        )
        factor_tables = (
            levels.select(F.col(axis).alias("level"), "log_factor")
            for axis, levels in factors.items()
        )
        return [materialize(levels) for levels in factor_tables], max_error
